import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm import contamination
from halfstar.llm.contamination import (
    GAP,
    MATCH,
    MISMATCH,
    ContaminationConfig,
    align,
    find_contamination,
)
from halfstar.runtime.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    prose,
    words,
)
from tests.support import collect_sorted, sort_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
SEQUENCE = st.lists(st.integers(0, 3), max_size=14)
MARKED_WORDS = st.lists(st.tuples(st.integers(0, 5), st.booleans()), min_size=1)


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
        scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@given(SEQUENCE, SEQUENCE)
def test_alignment_matches_reference_score(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@given(st.lists(MARKED_WORDS, min_size=1), SEQUENCE)
def test_alignment_score_is_within_item_upper_bound(items, passage):
    item_words, scored_mask = map(np.array, zip(*sum(items, [])))
    passage = np.array(passage, int)
    offsets = np.cumsum([0, *map(len, items)])
    bounds = contamination.item_score_upper_bounds(
        item_words, scored_mask, offsets, passage
    )
    for start, end, bound in zip(offsets, offsets[1:], bounds):
        score, _, _ = align(
            item_words[start:end], passage, np.flatnonzero(~scored_mask[start:end])
        )
        assert score <= bound <= MATCH * (end - start)


@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.floats(0, 1),
    st.lists(st.integers(0, 6)),
)
def test_alignment_score_is_within_passage_upper_bound(
    seed, length, exempt_fraction, passage
):
    rng = np.random.default_rng(seed)
    passage = np.array(passage, int)
    items = rng.integers(0, 6, (40, length))
    scored_mask = rng.random((40, length)) >= exempt_fraction
    scores, _, _ = contamination.align_all(items, scored_mask, passage)
    assert (
        scores <= contamination.passage_score_upper_bounds(items, scored_mask, passage)
    ).all()


def test_recall_against_exhaustive_alignment_for_each_edit_type(spark):
    rng = random.Random(6)
    items = [words(rng, rng.randint(30, 70)) for _ in range(30)]
    edits = {
        "third replaced": lambda n, word: ["other"] if n % 3 == 2 else [word],
        "second replaced": lambda n, word: ["other"] if n % 2 else [word],
        "third left out": lambda n, word: [] if n % 3 == 2 else [word],
        "one added after two": lambda n, word: [word, "other"] if n % 2 else [word],
        "random": lambda n, word: rng.choice(
            [[word]] * 7 + [[], ["other"], ["other", word]]
        ),
    }
    texts = [
        (
            name,
            words(rng, 20)
            + [edited_word for pair in enumerate(item) for edited_word in edit(*pair)],
        )
        for name, edit in edits.items()
        for item in items
    ]
    rows = [(n, " ".join(text)) for n, (_, text) in enumerate(texts)]
    docs = make_docs_df(spark, rows)
    benchmark = [*enumerate(map(" ".join, items)), (-1, "two words"), (-2, None)]
    result = find_contamination(docs, create_literal_df(spark, benchmark, ITEMS_SCHEMA))
    actual = set(
        collect_sorted(
            result.report(docs).selectExpr("doc_id", "explode(matches.item_id)")
        )
    )
    expected = {
        (n, item_id)
        for n, (_, text) in enumerate(texts)
        for item_id, item in enumerate(items)
        if align(*(np.array(list(map(hash, tokens))) for tokens in (item, text)))[0]
        >= MATCH * 13
    }
    assert actual <= expected and collect_sorted(result.unseeded) == [(-2,), (-1,)]
    for name in edits:
        assert (
            np.mean([pair in actual for pair in expected if texts[pair[0]][0] == name])
            >= 0.9
        )


def test_upper_bounds_prune_most_boilerplate_only_matches():
    rng = random.Random(7)
    phrase = [f"stock{n}" for n in range(6)]
    items = [phrase + words(rng, 30) for _ in range(200)]
    passage = words(rng, 100) + phrase + words(rng, 100)
    item_hashes, passage = (
        np.array(list(map(hash, tokens))) for tokens in (sum(items, []), passage)
    )
    offsets = np.arange(201) * 36
    scored_mask = np.ones(len(item_hashes), bool)
    assert (
        np.mean(
            contamination.item_score_upper_bounds(
                item_hashes, scored_mask, offsets, passage
            )
            >= MATCH * 13
        )
        < 0.4
    )
    item_matrices = item_hashes.reshape(200, 36), scored_mask.reshape(200, 36)
    assert (
        np.mean(
            contamination.passage_score_upper_bounds(*item_matrices, passage)
            >= MATCH * 13
        )
        < 0.1
    )


def test_detects_verbatim_and_edited_copies_without_false_positives(
    spark, no_broadcasts
):
    rng = random.Random(1)
    items = [prose(rng, rng.randint(20, 60)) for _ in range(30)]

    def embed_passage(passage, n_prefix_words=60):
        return f"{prose(rng, n_prefix_words)} {passage} {prose(rng, 40)}"

    def replace_every_fifth_word(item):
        return " ".join(
            "other" if n % 5 == 4 else word for n, word in enumerate(item.split())
        )

    contaminated = [
        (embed_passage(items[0], 200_000), {0}),
        (embed_passage(f"{items[1]} {items[2]}"), {1, 2}),
    ]
    contaminated += [(embed_passage(items[3]), {3}) for _ in range(200)]
    for n in range(4, 30):
        reformatted = items[n].upper().replace(" ", ", ")
        copies = (
            apply_random_edits(rng, items[n], 3),
            replace_every_fifth_word(items[n]),
            reformatted,
        )
        contaminated += [(embed_passage(copy), {n}) for copy in copies]
    clean = [*EDGE_CASE_TEXTS, *(prose(rng, 300) for _ in range(300))]
    clean += [embed_passage(" ".join(item.split()[:5])) for item in items]

    def find_incidental_matches(text):
        return (
            {43} if " ba de ba " in re.sub("[.,]", "", f" {text} ".lower()) else set()
        )

    contaminated = [
        (text, item_ids | find_incidental_matches(text))
        for text, item_ids in contaminated
    ]
    contaminated += [
        (text, find_incidental_matches(text))
        for text in clean
        if find_incidental_matches(text)
    ]
    clean = [text for text in clean if not find_incidental_matches(text)]
    labeled_texts = [*contaminated, *((text, set()) for text in clean)]

    rows = [(n, text) for n, (text, _) in enumerate(labeled_texts)]
    rows += [(None, items[0]), (2, contaminated[2][0])]
    edge_case_items = [
        (0, items[0]),
        (40, None),
        (41, ""),
        (42, "one"),
        (43, "ba de ba"),
    ]
    docs = make_docs_df(spark, rows)
    result = find_contamination(
        docs,
        create_literal_df(spark, [*enumerate(items), *edge_case_items], ITEMS_SCHEMA),
    )
    report = result.report(docs).selectExpr(
        "doc_id", "contaminated", "sort_array(matches.item_id)"
    )
    expected = [
        (n, bool(item_ids), sorted(item_ids))
        for n, (_, item_ids) in enumerate(labeled_texts)
    ]
    assert collect_sorted(report) == sort_rows(
        [*expected, (None, True, [0]), expected[2]]
    )
    match = result.report(docs).where("doc_id = 0").first().matches[0]
    assert (match.similarity, match.start) == (1, 200_000)
    assert match.end - match.start == len(items[0].split())
    assert collect_sorted(result.remove(docs)) == collect_sorted(
        docs.where(f"doc_id >= {len(contaminated)}")
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    text = prose(random.Random(2), 30)
    for rows, items in [([], [(1, text)]), ([(1, text)], [])]:
        docs = make_docs_df(spark, rows)
        report = find_contamination(
            docs, create_literal_df(spark, items, ITEMS_SCHEMA)
        ).report(docs)
        assert collect_sorted(report) == [(1, False, [])] * len(rows)


def test_shared_instruction_template_is_not_flagged(spark):
    rng = random.Random(3)
    instruction = prose(rng, 20)
    items = [(n, f"{instruction} {prose(rng, 20)}") for n in range(40)]
    docs = make_docs_df(
        spark, [(1, f"{prose(rng, 50_000)} {instruction}"), (2, items[7][1])]
    )
    config = ContaminationConfig(templates=(instruction,))
    report = find_contamination(
        docs, create_literal_df(spark, items, ITEMS_SCHEMA), config
    ).report(docs)
    assert collect_sorted(report.select("doc_id", "matches.item_id")) == [
        (1, []),
        (2, [7]),
    ]


def test_templates_cause_no_false_positives_or_negatives(spark):
    # The instruction and items are synthetic test data.
    rng = random.Random(5)
    instruction = prose(rng, 20)
    prefix = prose(rng, 6)
    suffix = prose(rng, 6)
    items = [
        f"{prefix} {instruction} {suffix}",
        f"{instruction} two words",
        instruction,
        None,
    ]
    texts = [
        items[0],
        f"{prefix} {suffix}",
        f"{prefix} {instruction}",
        items[1],
        instruction,
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))
    benchmark = create_literal_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    result = find_contamination(
        docs, benchmark, ContaminationConfig(templates=("", instruction.upper()))
    )
    matches = result.report(docs).selectExpr("doc_id", "inline(matches)")
    assert collect_sorted(matches["doc_id", "item_id", "similarity"]) == [
        (0, 0, 1),
        (1, 0, 1),
        (3, 1, 1),
    ]


def test_shared_text_matches_every_item_containing_it(spark, no_broadcasts):
    # The reading passage, its questions and the problem variants are synthetic test data.
    rng = random.Random(4)
    passage, problem = words(rng, 60), words(rng, 40)
    questions = [passage + [f"ask{n}x{k}" for k in range(6)] for n in range(11)]
    variants = [
        apply_random_edits(rng, " ".join(problem), 2).split() for _ in range(60)
    ]
    items = questions + variants
    texts = [
        words(rng, 20) + excerpt
        for excerpt in (passage, questions[3], problem, passage[:6])
    ]
    docs = make_docs_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_literal_df(
        spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    result = find_contamination(docs, benchmark)
    report = result.report(docs).orderBy("doc_id").collect()
    assert [len(row.matches) for row in report] == [11, 11, 60, 0]
    assert report[1].matches[0].item_id == 3
    for text, row in zip(texts, report):
        assert all(
            match.score == reference_score(items[match.item_id], text)
            for match in row.matches
        )
    assert collect_sorted(result.remove(docs).select("doc_id")) == [(3,)]


def test_detects_full_copies_of_short_items_with_common_words(spark):
    # The items and their full and truncated copies are synthetic test data.
    items = {
        size: " ".join(f"w{size}x{n}" for n in range(size)) for size in range(2, 9)
    }
    rows = [(size, f"so {item} too") for size, item in items.items()]
    rows += [(-size, item.rsplit(" ", 1)[0]) for size, item in items.items()]
    # This text makes every word too common for any n-gram to reach `seed_bits`.
    rows += [
        (
            0,
            "".join(
                f"{word} " * 2000 for item in items.values() for word in item.split()
            ),
        )
    ]
    docs = make_docs_df(spark, rows)
    result = find_contamination(
        docs, create_literal_df(spark, list(items.items()), ITEMS_SCHEMA)
    )
    contaminated = (
        result.report(docs).where("contaminated").select("doc_id", "matches.item_id")
    )
    assert collect_sorted(contaminated) == [(size, [size]) for size in range(3, 9)]
    assert collect_sorted(result.remove(docs)) == collect_sorted(
        docs.where("doc_id < 3")
    )


def test_long_item_does_not_widen_passages_for_short_items(spark, monkeypatch):
    staged_dfs = []
    original_stage_summary = contamination.stage_summary
    short_item, long_item = (
        " ".join(f"w{size}x{n}" for n in range(size)) for size in (20, 600)
    )
    filler = "filler " * 3_000

    def stage_summary_spy(*args):
        staged_dfs.append(original_stage_summary(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(contamination, "stage_summary", stage_summary_spy)
    rows = [
        (1, f"{filler} {short_item} {filler} {short_item}"),
        (2, f"{short_item} {long_item}"),
    ]
    docs = make_docs_df(spark, rows)
    benchmark = create_literal_df(
        spark, [(1, short_item), (2, long_item)], ITEMS_SCHEMA
    )
    matches = (
        find_contamination(docs, benchmark)
        .report(docs)
        .selectExpr("doc_id", "inline(matches)")
    )
    # The two copies in the first document tie on score, so the earlier one is reported.
    expected_spans = [(1, 1, 3_000, 3_020), (2, 1, 0, 20), (2, 2, 20, 620)]
    assert (
        collect_sorted(matches.select("doc_id", "item_id", "start", "end"))
        == expected_spans
    )
    (passages,) = (df for df in staged_dfs if "words" in df.columns)
    assert passages.selectExpr("max(size(words))").first()[0] == 620
