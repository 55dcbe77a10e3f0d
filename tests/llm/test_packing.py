import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import encoding, queries
from halfstar.llm.packing import pack_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, numbered, prose
from tests.support import get_physical_plan, session_settings, sort_rows

FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
        "\x00",
    ),
    *(
        "a",
        "Word",
        "'s",
        "'",
        "ll",
        "12",
        ".",
        "é",
        "中",
        "क",
        "𝒳",
        "<|endoftext|>",
        "<|",
    ),
]


def get_tokenizer_path(name=encoding.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def tokenizer(name=encoding.DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


@cache
def chunked():
    return encoding._ChunkedEncoder(tokenizer())


def ids_of(text, *name):
    return tokenizer(*name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reassemble_documents(pieces, sequence_length):
    """Rebuild each document's token IDs from its pieces, ordered by sequence ID and offset."""
    docs, position = [], 0
    for piece in sorted(
        pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length == len(piece.ids) / 4 <= sequence_length - piece.offset
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (docs[-1][0], len(docs[-1][2]))
        docs[-1][2].extend(unpack_token_ids(piece.ids))
        position += piece.length
    assert all(n_tokens == len(ids) for _, n_tokens, ids in docs)
    return sort_rows((doc_id, ids) for doc_id, _, ids in docs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_chunk_encoding_matches_full_text_encoding(texts):
    ids, offsets = chunked().encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_chunk_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_CHUNKS", 100)
    encoder = encoding._ChunkedEncoder(tokenizer())
    rng = random.Random(0)
    for text in (prose(rng, 40) for _ in range(30)):
        assert encoder.encode([text.encode()])[0].tolist() == ids_of(text)
        assert len(encoder.remembered) <= 100


def test_pieces_fill_sequences_and_round_trip_all_documents(spark):
    rng = random.Random(3)
    rows = numbered(
        [*EDGE_CASE_TEXTS, *(prose(rng, rng.choice([1, 9, 200])) for _ in range(60))]
    )
    rows += [rows[-1], (None, "no id")]
    docs = make_docs_df(spark, rows).selectExpr(
        "*", "0 AS ids", "0 AS part", "0 AS offset"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        packing = pack_documents(docs.repartition(5), length=50, separator_id=7)
        actual = reassemble_documents(packing.pieces(), 50)
    assert actual == sort_rows((doc_id, [*ids_of(text), 7]) for doc_id, text in rows)
    assert packing.n_tokens == sum(len(ids) for _, ids in actual)
    assert "Exchange" not in get_physical_plan(packing.pieces())


@pytest.mark.parametrize(("n_words", "last_length"), [(18, 8), (19, 4), (23, 8)])
def test_pads_last_sequence_only_if_length_is_not_power_of_two(
    spark, n_words, last_length
):
    packing = pack_documents(make_docs_df(spark, [(5, " a" * n_words)]), length=8)
    sequences = packing.sequences(padding_id=9).orderBy("sequence_id").collect()
    ids = [*ids_of(" a" * n_words), 1]
    assert [unpack_token_ids(row.ids) for row in sequences] == [
        ids[:8],
        ids[8:16],
        (ids[16:] + [9] * 8)[:last_length],
    ]
    assert [tuple(row.boundaries[0]) for row in sequences] == [
        (0, row.n_tokens, 5, 8 * row.sequence_id) for row in sequences
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    name = "word_bpe_49k.json"
    rows = [(1, "Some  WORDS\nhere"), (2, None)]
    pieces = pack_documents(
        make_docs_df(spark, rows), str(get_tokenizer_path(name))
    ).pieces()
    assert reassemble_documents(pieces, 2048) == [
        (n, [*ids_of(text, name), 1]) for n, text in rows
    ]


def test_empty_input_returns_no_sequences(spark):
    packing = pack_documents(make_docs_df(spark, []))
    assert (
        packing.n_tokens,
        packing.pieces().count(),
        packing.sequences().count(),
    ) == (0, 0, 0)


def test_rejects_invalid_settings(spark, monkeypatch):
    with pytest.raises(ValueError, match="room"):
        pack_documents(make_docs_df(spark, []), length=0)
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pack_documents(make_docs_df(spark, []))


def test_query_returns_correct_checksum_for_each_piece(spark, data_root):
    docs = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
    tokens_by_doc = {
        row.doc_id: np.array([*ids_of(row.text), 1], "<u4") for row in docs.itertuples()
    }
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.001")).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(piece_tokens)
            and piece.offset + piece.length <= 2048
        )
