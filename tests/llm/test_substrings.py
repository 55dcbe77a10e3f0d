import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import blocks, substrings
from halfstar.llm.fmindex import FMIndex
from halfstar.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    numbered,
    prose,
    split_words,
)
from tests.support import collect_sorted, session_settings, sort_rows

PASSAGE = st.lists(st.integers(0, 3), min_size=1, max_size=40)
# Use multiple partitions: a single shard would colocate all passages and hide routing bugs.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@settings(deadline=None)
@given(
    st.lists(st.tuples(PASSAGE, st.integers(0, 4)), min_size=1),
    PASSAGE,
    st.integers(0, 5),
)
def test_matching_statistics_match_brute_force_over_earlier_passages(
    passages, query, cutoff_id
):
    words = np.array([word for passage, _ in passages for word in passage], np.uint64)
    lengths, doc_ids = np.array(
        [(len(passage), doc_id) for passage, doc_id in passages]
    ).T
    earlier = [
        b"",
        *(bytes(passage) for passage, doc_id in passages if doc_id < cutoff_id),
    ]
    ends = np.arange(len(query) + 1)
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(bytes(query[end - n : end]) in passage for passage in earlier)
        )
        for end in ends
    ]
    index, query = FMIndex(words, lengths, doc_ids), np.array(query, np.uint64)
    assert (
        index.matching_statistics(query, 0 * ends, ends, 0 * ends + cutoff_id).tolist()
        == expected
    )


def reference_substring_dedup(rows, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for ngram in extract_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(extract_ngrams(words) if doc_id is not None else [])
        removed_positions = {
            i + n
            for i, ngram in ngrams
            if first_doc_ids[ngram] < doc_id
            for n in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def make_edge_case_corpus():
    rng = random.Random(3)
    shared_passages = [prose(rng, count) for count in (11, 12, 13, 14, 60)]
    texts = [
        f"{prose(rng, rng.randrange(20))}\n{rng.choice(shared_passages)}  {prose(rng, n % 9)}"
        for n in range(150)
    ]
    long_text = prose(rng, 20_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 900),
        shared_passages[4].replace(" ", "\t"),
        shared_passages[4].upper(),
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "z " * 500,
        "z " * 13,
        prose(rng, 20) * 3,
    ]
    rows = numbered(texts + texts[:10] + [texts[0]] * 100)
    same_id_text = prose(rng, 30)
    return rows + [
        (None, texts[0]),
        (None, same_id_text),
        (1, same_id_text),
        (1, same_id_text),
        (1, f"{same_id_text} more"),
    ]


@pytest.mark.parametrize(
    ("window", "crowded"), [(13, 1_000), (13, 3), (3, 20), (50, 1_000)]
)
def test_substring_dedup_matches_brute_force(
    spark, monkeypatch, no_broadcasts, window, crowded
):
    rows = make_edge_case_corpus()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 30_000)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        deduped_df = remove_repeated_substrings(
            make_docs_df(spark, rows), window, crowded=crowded
        )
    assert collect_sorted(deduped_df.drop("removed")) == sort_rows(
        reference_substring_dedup(rows, window)
    )


def test_shards_split_only_at_group_boundaries():
    sizes = [10, 3_000, *[7] * 1_000]
    group_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    table = pa.table(
        {
            "route": group_ids // 2 - 9,
            "heat": group_ids % 2,
            "text": [b"x" * 999] * len(group_ids),
        }
    )
    shards = list(substrings._split_into_shards(table.to_batches(800)))
    assert len(shards) > 2 and pa.concat_tables(shards) == table
    assert all(left[-1:] != right[:1] for left, right in pairwise(shards))


def test_removed_intervals_are_merged_and_use_word_offsets(spark):
    rows = [(1, "a b c d"), (2, "x a b c d y b c z"), (3, "a b c d")]
    deduped_df = remove_repeated_substrings(make_docs_df(spark, rows), window=2).select(
        "doc_id", "removed", "text"
    )
    assert collect_sorted(deduped_df) == [
        (1, [], "a b c d"),
        (2, [(1, 5), (6, 8)], "x y z"),
        (3, [(0, 4)], ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_docs_df(spark, [])).collect() == []
