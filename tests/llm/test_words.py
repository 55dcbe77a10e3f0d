import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm import blocks
from halfstar.llm.batches import as_bytes, aggregate_corpus_counters, make_text_udf
from halfstar.llm.screens import build_text_prefilter
from halfstar.llm.words import Words, normalize_words
from tests.llm.corpora import make_docs_df, numbered, prose
from tests.support import collect_sorted

FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\0", b"abcdefg", b"x" * 15, b" ", b"\n", b"\x1c", b"\xff"]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map(b"".join), max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, size):
    tokenized = [text.split() for text in texts]
    expected = [
        tuple(tokens[i : i + size])
        for tokens in tokenized
        for i in range(len(tokens) - size + 1)
    ]
    words = Words(texts)
    starts, hashes = words.windows(size)
    assert words.counts.tolist() == list(map(len, tokenized))
    assert [
        tuple(passage.split()) for passage in words.passages(starts, size)
    ] == expected
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


def test_normalize_words_ignores_case_and_punctuation():
    left, right = (
        normalize_words([text.encode()]) for text in ("“Éa,” it's—SO!", "éa it s so")
    )
    assert left.hashes.tolist() == right.hashes.tolist()


def test_text_udf_receives_complete_texts_in_bounded_batches(spark):
    docs_df = spark.range(0, 40, 1, 1).selectExpr(
        "id", "repeat('x', int(id * id * 1000)) AS text"
    )
    sizes_udf = make_text_udf(
        lambda texts, ids: [
            (doc_id, len(text), len(texts)) for text, doc_id in zip(texts, ids)
        ],
        "id BIGINT, size BIGINT, together BIGINT",
    )
    rows = collect_sorted(
        docs_df.select(sizes_udf("text", "id").alias("seen")).select("seen.*")
    )
    assert [row[:2] for row in rows] == [(n, n * n * 1000) for n in range(40)]
    assert rows[0][2] > 10 and rows[-1][2] == 1


def test_corpus_counters_aggregate_across_partitions(spark):
    def count_lengths(counters, texts):
        np.add.at(counters, list(map(len, texts)), 1)

    docs_df = spark.range(0, 300, 1, 7).selectExpr("repeat('x', int(id % 3)) AS text")
    assert aggregate_corpus_counters(docs_df, 4, count_lengths).tolist() == [
        100,
        100,
        100,
        0,
    ]
    assert aggregate_corpus_counters(docs_df.limit(0), 2, count_lengths).tolist() == [
        0,
        0,
    ]


@pytest.mark.parametrize("fan_in", [blocks.FAN_IN, 3, 2])
def test_blocks_count_keys_over_distinct_texts_and_preaggregate_duplicates(
    spark, monkeypatch, fan_in
):
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(60)]
    rows = numbered(texts + texts[:5]) + [(7, texts[0])] * 200
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    text_blocks = blocks.TextBlocks.of(make_docs_df(spark, rows))

    def emit_word_counts(block, frequencies):
        block_texts = as_bytes(block["text"])
        yield {
            "word": b" ".join(block_texts).split(),
            "n": frequencies.of(Words(block_texts).hashes),
        }

    counts_df = text_blocks.with_frequencies(
        lambda batch: Words(batch).hashes, emit_word_counts, "word STRING, n INT"
    )
    assert text_blocks.n_blocks > 5
    assert text_blocks.rows.count() == 64
    assert collect_sorted(counts_df.distinct()) == sorted(
        Counter(" ".join(texts).split()).items()
    )


def test_shuffle_bounds_fan_in_and_fan_out_for_hot_keys():
    n_blocks, fan_in = 1_000, 32
    stage = blocks._ShuffleStage(n_blocks, fan_in)
    keys = np.arange(n_blocks) << 32 | 7
    messages = [stage.send(block, keys, np.ones(n_blocks)) for block in range(n_blocks)]
    receiver_counts = Counter(
        receiver for table in messages for receiver in table["receiver"].to_pylist()
    )
    assert (
        max(receiver_counts.values()) <= fan_in
        and max(table.num_rows for table in messages) <= fan_in
    )
    assert all(
        np.array_equal(blocks._unpack_key_counts(table)[0], keys) for table in messages
    )


def test_empty_blocks_send_no_messages_and_unique_keys_get_no_reply():
    stage = blocks._ShuffleStage(9, 3)
    no_keys = np.zeros(0, np.int64)
    empty_table = stage.send(0, no_keys, no_keys)
    unique_table = stage.send(0, np.array([5]), np.array([1]))
    assert empty_table.num_rows == 0
    assert (
        blocks._reply_with_repeated_keys(unique_table)
        == blocks._relay_replies(unique_table, empty_table)
        == empty_table
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(50_000).selectExpr("id", "string(id) AS text")
    fingerprints_df = docs_df.where("id < 1000").select(
        blocks.fingerprint().alias("fingerprint")
    )
    matched_ids = [
        doc_id
        for doc_id, _ in collect_sorted(
            docs_df.where(build_text_prefilter(fingerprints_df))
        )
    ]
    assert matched_ids[:1_000] == list(range(1_000)) and len(matched_ids) < 1_020
