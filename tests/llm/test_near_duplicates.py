import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm import blocks, near_duplicates
from halfstar.llm.near_duplicates import join_near_duplicates
from halfstar.llm.parity import Similarity, bit_sketch, fold_sketches, hamming_distances
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    numbered,
    prose,
)
from tests.support import collect_sorted, sort_rows


def make_numbered_text(numbers):
    return " ".join(f"w{number}" for number in numbers)


@given(
    st.integers(1, 300), st.integers(0, 30), st.integers(0, 30), st.integers(50, 100)
)
def test_sketch_filters_have_no_false_negatives(
    n_shared, n_left_only, n_right_only, percent
):
    similarity = Similarity(1, percent)
    texts = make_numbered_text(range(-n_left_only, n_shared)), make_numbered_text(
        range(n_shared + n_right_only)
    )
    shingle_sets = similarity.sets([text.encode() for text in texts])
    difference = n_left_only + n_right_only
    band = (max(map(len, shingle_sets)) - 1).bit_length()
    left, right = (similarity.parities(shingles, band) for shingles in shingle_sets)
    assert np.bitwise_count(left ^ right).sum() <= difference
    left, right = (similarity.segment_keys(shingles, band) for shingles in shingle_sets)
    assert np.count_nonzero(left != right) <= difference
    assert (
        hamming_distances(fold_sketches(list(map(bit_sketch, shingle_sets))), [0], [1])[
            0
        ]
        <= difference
    )
    is_similar = 100 * n_shared >= percent * (n_shared + difference)
    assert similarity.links(*shingle_sets) == is_similar
    assert is_similar == (
        difference <= similarity.max_difference(*map(len, shingle_sets))
    )
    for shingles in shingle_sets if is_similar else ():
        assert difference <= dict(similarity.bands(len(shingles)))[band] < len(left)


def reference_clusters(rows, shingle_size, percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels = np.arange(len(rows))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= percent * (len(left) + len(right) - n_shared):
            labels[labels == labels[i]] = labels[j]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = {rows[index][0] for index in np.flatnonzero(labels == label)} - {
            None
        }
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_edge_case_corpus():
    rng = random.Random(4)
    template = prose(rng, 150)
    boilerplate = prose(rng, 100)
    long_text = prose(rng, 9_000)
    # Variants near the similarity threshold, some of which match only each other.
    texts = [apply_random_edits(rng, template, rng.randint(1, 7)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:40]]
    texts += [f"{boilerplate} {prose(rng, rng.randint(3, 40))}" for _ in range(50)]
    # A transitive chain with disjoint endpoints, and nested texts that cross size band boundaries.
    texts += [make_numbered_text(range(5 * step, 5 * step + 100)) for step in range(40)]
    texts += [
        make_numbered_text(range(1_000, 1_000 + n))
        for n in (20, 23, 27, 58, 68, 88, 103)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 150),
        apply_random_edits(rng, long_text, 400),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "Two Words",
        "two\nwords",
        "two words more",
        "É b",
        "é b",
        "z " * 9,
        "z " * 99,
    ]
    rows = numbered(texts + [texts[0]] * 150)
    return rows + [
        (None, texts[0]),
        (None, "alone"),
        (None, None),
        (1, "again"),
        (1, "again"),
    ]


@pytest.mark.parametrize(
    ("size", "percent", "tile"), [(4, 85, 1 << 17), (5, 80, 4_000), (4, 85, 700)]
)
def test_clusters_match_brute_force(
    spark, monkeypatch, no_broadcasts, size, percent, tile
):
    rows = make_edge_case_corpus()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(near_duplicates, "EDGES_PER_TASK", 50)
    result = join_near_duplicates(
        make_docs_df(spark, rows), Similarity(size, percent), tile
    )
    assert collect_sorted(result.classes()) == sort_rows(
        reference_clusters(rows, size, percent)
    )


def test_clusters_match_brute_force_with_small_fan_in(spark, monkeypatch):
    rows = make_edge_case_corpus()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    clusters = join_near_duplicates(make_docs_df(spark, rows)).classes()
    assert collect_sorted(clusters) == sort_rows(reference_clusters(rows, 5, 80))


def test_cluster_deduplicates_to_one_document_with_few_edges(spark):
    rng = random.Random(5)
    template = prose(rng, 400)
    unrelated_text = prose(rng, 50)
    rows = [
        (doc_id, apply_random_edits(rng, template, 2), "a") for doc_id in range(10, 610)
    ]
    rows += [(None, template, "a"), (3, unrelated_text, "b"), (3, unrelated_text, "a")]
    rows += [(4, None, "a"), (5, " ", None)]
    docs = make_docs_df(spark, rows)
    result = join_near_duplicates(docs)
    deduplicated = result.deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "source")) == [
        (3, "a"),
        (4, "a"),
        (5, None),
        (10, "a"),
    ]
    assert 600 <= result.edges.count() < 600 * 599 / 2 / 10


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(6)
    original_screen = near_duplicates._TiledComparator._screen
    member_counts = []
    template = prose(rng, 170)
    pages = [
        (n, f"{template} {make_numbered_text(range(30 * n, 30 * n + 30))}")
        for n in range(3_000)
    ]

    def screen_spy(comparator, members):
        member_counts.append(
            members.where(members.role != near_duplicates.PROBE).count()
        )
        return original_screen(comparator, members)

    monkeypatch.setattr(near_duplicates._TiledComparator, "_screen", screen_spy)
    clusters = join_near_duplicates(
        make_docs_df(spark, [*pages, (-1, f"{pages[7][1]} x")])
    ).classes()
    assert collect_sorted(
        clusters.where("doc_id != component_id").drop("n_shingles")
    ) == [(7, -1)]
    assert member_counts[0] >= 3_000 and member_counts[1] < 50


def make_binary_variant_pages(n_pages):
    """Return bitmasks and 200-word pages; each bit selects the word in one of 25 slots, eight words apart."""
    bitmasks = np.array(random.Random(7).sample(range(2**25), n_pages))
    return bitmasks, [
        " ".join(
            f"w{i}x{bitmask >> i // 8 & 1}" if i % 8 == 4 else f"w{i}"
            for i in range(200)
        )
        for bitmask in bitmasks.tolist()
    ]


@pytest.mark.parametrize("n_pages", [2_000, 8_000])
def test_shuffles_text_only_for_pairs_passing_sketch_filter(
    spark, monkeypatch, n_pages
):
    (bitmasks, pages), original_verify, candidate_counts = (
        make_binary_variant_pages(n_pages),
        near_duplicates._TiledComparator._verify,
        [],
    )
    # Each slot affects 4 of the 197 shingles, so pages match if they differ in at most three slots.
    labels = np.arange(n_pages)
    for bitmask in bitmasks:
        neighbor_labels = labels[np.bitwise_count(bitmasks ^ bitmask) <= 3]
        labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min()

    def verify_spy(comparator, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(comparator, candidates)

    monkeypatch.setattr(near_duplicates._TiledComparator, "_verify", verify_spy)
    docs = spark.createDataFrame(enumerate(pages), "doc_id BIGINT, text STRING")
    clusters = join_near_duplicates(docs, Similarity(4, 85)).classes()
    assert collect_sorted(clusters.drop("n_shingles")) == sort_rows(
        enumerate(labels.tolist())
    )
    assert n_pages - len(set(labels)) <= sum(candidate_counts) < 2 * n_pages


def test_empty_input_returns_no_clusters(spark):
    docs = make_docs_df(spark, [])
    result = join_near_duplicates(docs)
    assert result.classes().collect() == result.deduplicate(docs).collect() == []
