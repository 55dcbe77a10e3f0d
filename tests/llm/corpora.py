"""Small test corpora. All words, insults, names and credentials in them are synthetic."""

import random
from itertools import accumulate, product

from halfstar.runtime.frames import create_literal_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñu str ing th".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept label fold draw block slot fingerprint size node hub keys role spans findings "
    "matches found doc n_words n_tokens epoch owner verdict item _salt"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "𝒳 é\u00a0è\u2003\x1c \x00",
    "x" * 70_000,
    "a b " * 30,
]


def words(rng, n_words):
    return rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)


def prose(rng, n_words):
    return " ".join(word + "." * (rng.random() < 0.1) for word in words(rng, n_words))


def apply_random_edits(rng, text, n_edits):
    """Apply `n_edits` random word substitutions, insertions or deletions to the text."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        new_token = f"new{rng.randrange(10**9)}"
        tokens[index : index + 1] = rng.choice(
            [[new_token], [new_token, tokens[index]], []]
        )
    return " ".join(tokens)


def numbered(texts, seed=0):
    """Return (doc_id, text) rows with non-contiguous ids in random order."""
    ids = random.Random(seed).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return [(doc_id * 2**33, text) for doc_id, text in zip(ids, texts)]


def make_docs_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) rows and add the conflicting columns."""
    conflicting_exprs = [f"'extra' AS {name}" for name in CONFLICTING_COLUMNS]
    return create_literal_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", *conflicting_exprs
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id BIGINT, label INT")


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]
