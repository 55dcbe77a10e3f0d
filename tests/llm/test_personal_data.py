"""All addresses and numbers in this module are synthetic test data."""

import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import personal_data
from halfstar.llm.personal_data import default_tagger, find_spans
from halfstar.llm.personal_examples import FORMATS, KINDS, generate_synthetic_examples
from halfstar.llm.semimarkov import viterbi_decode, fit_tagger
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, numbered
from tests.support import collect_sorted, sort_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.+- ()0é𝒳٣",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "4111 1111",
    "1111-1111",
    "+1 555",
]
OPTION = st.tuples(
    st.integers(0, 6), st.integers(1, 3), st.integers(0, 1), st.integers(-3, 6)
)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    (spans,) = find_spans(default_tagger(), [text.encode()])
    assert [span for span in spans if span[3]] == expected


@given(
    st.lists(OPTION, max_size=7), st.lists(st.integers(-4, 4), min_size=4, max_size=4)
)
def test_viterbi_score_matches_brute_force(raw_candidates, weights):
    candidates = sorted(
        (start + length, start, kind, score)
        for start, length, kind, score in raw_candidates
    )
    transitions = [weights[:2], weights[2:]]

    def score_path(path):
        if any(left[0] > right[1] for left, right in pairwise(path)):
            return -np.inf
        transition_scores = [
            transitions[a[2]][b[2]] for a, b in pairwise(path) if a[0] == b[1]
        ]
        return sum(segment[3] for segment in path) + sum(transition_scores)

    all_paths = (path for size in range(8) for path in combinations(candidates, size))
    assert score_path(viterbi_decode(candidates, transitions)) == max(
        map(score_path, all_paths)
    )


def test_tagger_precision_and_recall_on_held_out_examples():
    examples = generate_synthetic_examples(1_000, seed=99)
    expected = {
        (n, *entity) for n, (_, entities) in enumerate(examples) for entity in entities
    }
    predicted = set(default_tagger().tag([passage for passage, _ in examples]))
    assert len(expected & predicted) > 0.97 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("text", "added"),
    [
        ("Ruf mich an: (212) 555-0142, bitte.", [("phone", "(212) 555-0142")]),
        ("é 9807915762804491$$$ y", [("card", "9807915762804491")]),
        ("with 000-45-6789", [("ssn", "000-45-6789")]),
        ("to jo [at] example [dot] org now", [("email", "jo [at] example [dot] org")]),
        (
            "so " * 200 + "jo at example dot org" + " so" * 200,
            [("email", "jo at example dot org")],
        ),
        ("Meet at noon on the dot and sign.", []),
        ("from fe80::abcd:ef01:2345:6789 on", [("ip", "fe80::abcd:ef01:2345:6789")]),
        ("pay DE00 1234 5678 9012 3456 78.", [("iban", "DE00 1234 5678 9012 3456 78")]),
        ("Mail jo.12@mail7.example.com. Or +1 (017) 555-0142 at 192.0.2.1.", []),
        (
            "Version 2.0. In 1999, 12,500 saw 3.14 [12] at 10:30 on 2024-01-15 (CC BY 4.0).",
            [],
        ),
    ],
)
def test_tagger_adds_only_spans_missed_by_regexes(text, added):
    spans = find_spans(default_tagger(), [text.encode()])[0]
    assert [
        (kind, text[start:end]) for kind, start, end, is_base in spans if not is_base
    ] == added


def test_viterbi_prefers_later_segment_on_tie():
    candidates = [(2, 0, 0, 1.0), (3, 1, 0, 1.0)]
    assert (
        viterbi_decode(candidates, [[0]])
        == viterbi_decode(candidates[::-1], [[0]])
        == candidates[1:]
    )


def test_tagger_learns_anchor_words_for_alphabetic_entities():
    names = ["Ada Vole", "Bo Quist", "Cy Marl", "Di Ronde"]
    examples = [
        (f"we met Doctor {name} today", [(0, 7, 14 + len(name))]) for name in names
    ] * 30
    tagger = fit_tagger(examples, len(KINDS))
    text = "and so " * 100 + "we met Doctor Eli Nunn today"
    assert tagger.anchor_words == ("doctor",)
    assert [span[1:3] for span in find_spans(tagger, [text.encode()])[0]] == [
        (707, 722)
    ]


@pytest.mark.parametrize(
    "example", [("call 5550142", [(0, 7, 12)]), ("1 " * 20, [(0, 0, 39)])]
)
def test_fit_tagger_rejects_invalid_entity_spans(example):
    with pytest.raises(ValueError, match="cannot be an entity"):
        fit_tagger([example], 1)


def test_detects_most_entities_in_unseen_formats(monkeypatch):
    tagger = default_tagger()
    unseen_formats = {
        "email": ("W.W.W@W.T", "W## at W dot T"),
        "ip": ("H::H:H:H", "172.O.O.O"),
        "card": ("#### #### #### #### ##L",),
        "phone": ("+N# ### ### ###", "(0##) #### ####"),
        "ssn": ("### ## ####",),
        "iban": ("UU## #### #### #### ####",),
    }
    for kind, formats in unseen_formats.items():
        monkeypatch.setitem(FORMATS, kind, formats * 5)
    examples = generate_synthetic_examples(500, seed=7)
    predicted = find_spans(tagger, [passage.encode() for passage, _ in examples])
    has_overlap = [
        any(span[1] < end and start < span[2] for span in spans)
        for (_, entities), spans in zip(examples, predicted)
        for _, start, end in entities
    ]
    assert np.mean(has_overlap) > 0.5


def test_detects_phone_numbers_across_chunk_boundaries():
    spans = find_spans(default_tagger(), [b"tel (212) 555-0142, " * 8_000])[0]
    assert spans == [("phone", 20 * n + 4, 20 * n + 18, False) for n in range(8_000)]


def test_scans_and_masks_every_row_without_truncation(spark):
    repetitive_texts = ["7" * 200_000, "a" * 200_000 + "@", "1," * 20_000]
    clean_rows = numbered([*EDGE_CASE_TEXTS, *repetitive_texts])
    long_text = "𝒳 " * 300_000 + "jo@example.com"
    docs = make_docs_df(spark, [*clean_rows, (None, long_text), (None, long_text)])
    expected = [(n, []) for n, _ in clean_rows] + [
        (None, [("email", 600_000, 600_014, True)])
    ] * 2
    assert collect_sorted(personal_data.find_personal_data(docs)) == sort_rows(expected)
    expected_masked = make_docs_df(
        spark,
        [*clean_rows, *[(None, long_text.replace("jo@example.com", "[EMAIL]"))] * 2],
    )
    assert collect_sorted(personal_data.mask_personal_data(docs)) == collect_sorted(
        expected_masked
    )
    assert personal_data.find_personal_data(make_docs_df(spark, [])).collect() == []
