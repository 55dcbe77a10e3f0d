import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from halfstar.llm.wordpieces import PieceCounter, count_tokens, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    VOCABULARY,
    make_docs_df,
    numbered,
    prose,
)
from tests.support import collect_sorted, sort_rows

LETTERS = st.text("abc", min_size=1, max_size=4)


def count_greedy_tokens(pieces, word, max_piece_length=200):
    remaining, count = b" " + word, 0
    while remaining:
        sizes = (
            size
            for size in range(min(max_piece_length, len(remaining)), 0, -1)
            if remaining[:size] in pieces
        )
        if not (size := next(sizes, 0)):
            return 0
        remaining, count = remaining[size:], count + 1
    return count


@given(
    st.sets(LETTERS),
    st.sets(LETTERS | st.just("")),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_matches_greedy_tokenization(continuations, prefixes, word):
    pieces = {piece.encode() for piece in continuations} | {
        f" {piece}".encode() for piece in prefixes
    }
    assert PieceCounter(pieces).count(word.encode()) == count_greedy_tokens(
        pieces, word.encode()
    )


@given(
    st.sets(LETTERS),
    st.sets(LETTERS | st.just("")),
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode)),
    st.integers(0, 3),
)
def test_vectorized_counts_match_greedy_tokenization(
    continuations, prefixes, words, scalar_threshold
):
    pieces = {piece.encode() for piece in continuations} | {
        f" {piece}".encode() for piece in prefixes
    }
    word_bytes = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    for vocabulary in (pieces, pieces | {b" ", b"a", b"b", b"c"}):
        counts = PieceCounter(vocabulary).count_all(
            word_bytes, offsets, scalar_threshold
        )
        assert counts.tolist() == [
            count_greedy_tokens(vocabulary, word) for word in words
        ]


def test_counts_match_wordpiece_tokenizer(tmp_path):
    entries = [
        "[UNK]",
        *VOCABULARY[3:900],
        *(f"##{piece}" for piece in VOCABULARY[2:200]),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(entries), "utf-8")
    tokenizer = Tokenizer(
        models.WordPiece({entry: i for i, entry in enumerate(entries)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    rng = random.Random(1)
    text = " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 9))) for _ in range(900)
    )
    tokens = tokenizer.encode(text).tokens
    counter = PieceCounter(read_vocabulary(str(tmp_path / "vocab.txt")))
    assert counter.measure([text.encode()]) == [
        (900, len(tokens), tokens.count("[UNK]"))
    ]
    assert 0 < tokens.count("[UNK]") < 900


def test_counts_tokens_for_every_row_with_default_vocabulary(spark):
    pieces = set(read_vocabulary())
    rows = (
        numbered([*EDGE_CASE_TEXTS, prose(random.Random(2), 5_000)])
        + [(None, "Hello world")] * 2
    )

    def reference_counts(text):
        counts = [
            count_greedy_tokens(pieces, word) for word in (text or "").encode().split()
        ]
        return len(counts), sum(counts), 0

    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert collect_sorted(count_tokens(make_docs_df(spark, rows), pieces)) == expected
    assert count_tokens(make_docs_df(spark, []), []).collect() == []


def test_rejects_unsupported_vocabulary_format(tmp_path):
    (tmp_path / "merges.json").write_text("{}")
    with pytest.raises(ValueError, match="merges.json"):
        read_vocabulary(str(tmp_path / "merges.json"))


def test_default_vocabulary_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary()
