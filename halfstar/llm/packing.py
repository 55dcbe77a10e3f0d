"""Pack documents into training sequences by concatenating all tokens and splitting every `length`.

The first pass tokenizes each partition and stores every document with its token offset within the
partition. A prefix sum over the partition totals gives each partition's start offset. The second
pass adds the two to get global offsets and splits at sequence boundaries. No tokens are shuffled.

Token ids are BINARY values of little-endian unsigned 32-bit integers, readable by `numpy.frombuffer`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    as_bytes,
    to_binary_array,
    from_binary_array,
    slice_batches,
)
from halfstar.llm.encoding import ID, Encoder
from halfstar.runtime.parallel import ensure_min_partitions
from halfstar.runtime.scratch import stage

TOKENIZED_SCHEMA = (
    "part INT, before BIGINT, doc_id BIGINT, doc_tokens BIGINT, ids BINARY"
)
PIECES_SCHEMA = """
    doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, ids BINARY
"""


@dataclass(frozen=True)
class PackingResult:
    """The `tokenized` documents and `starts`, the global token offset of each partition."""

    tokenized: DataFrame
    starts: Broadcast
    n_tokens: int
    length: int

    def pieces(self) -> DataFrame:
        """Return one boundary record for each span of a document within a sequence.

        A piece holds `length` of the document's `doc_tokens` token ids, beginning at index `start`.
        It is located at `offset` in sequence `sequence_id`, both zero-based and without gaps.
        """
        return self.tokenized.mapInArrow(
            partial(_split_at_sequence_boundaries, self.starts, self.length),
            PIECES_SCHEMA,
        )

    def sequences(self, padding_id: int = 0) -> DataFrame:
        """Return one row per `sequence_id`, with its `n_tokens`, `ids` and piece `boundaries`.

        Only the last sequence can be short. It is padded unless its length is a power of two.
        Row order is not guaranteed, because grouping the pieces requires a shuffle.
        """
        boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
        sorted_pieces = F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias(
            "pieces"
        )
        rows = (
            self.pieces()
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        )
        pad_length = F.when(
            F.bit_count("n_tokens") > 1, self.length - rows.n_tokens
        ).otherwise(0)
        padding = F.unhex(
            F.repeat(F.lit(np.array(padding_id, ID).tobytes().hex()), pad_length)
        )
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        return rows.select(
            "sequence_id",
            "n_tokens",
            F.concat(ids, padding).alias("ids"),
            F.col("pieces.boundary").alias("boundaries"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = 2048,
    separator_id: int = 1,
) -> PackingResult:
    """Tokenize and concatenate all texts without truncation, appending `separator_id` to each.

    `tokenizer_path` points to a `tokenizers` file; see `Encoder.read`. Documents are packed in
    partition order. That order is materialized, so losing an executor cannot change it.

    A null or empty text produces only a separator, and a long text spans as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must have room for a token.")
    spark = docs.sparkSession
    tokenize = partial(_tokenize, Encoder.read(spark, tokenizer_path), separator_id)
    tokenized = stage(
        ensure_min_partitions(docs.select("doc_id", "text")).mapInArrow(
            tokenize, TOKENIZED_SCHEMA
        )
    )
    partition_totals = dict(
        sorted(tokenized.groupBy("part").agg(F.sum("doc_tokens")).collect())
    )
    starts = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    return PackingResult(
        tokenized,
        spark.sparkContext.broadcast(starts),
        sum(partition_totals.values()),
        length,
    )


def _tokenize(
    encoder: Encoder, separator_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for docs in slice_batches(batches):
        ids, bounds = encoder.encode(as_bytes(docs["text"]))
        ids = np.insert(ids, bounds[1:], separator_id)
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "part": np.full(
                    docs.num_rows, TaskContext.get().partitionId(), np.int32
                ),
                "before": token_offset + bounds[:-1],
                "doc_id": docs["doc_id"],
                "doc_tokens": np.diff(bounds),
                "ids": to_binary_array(ids, bounds * ID.itemsize),
            }
        )
        token_offset += len(ids)


def _split_at_sequence_boundaries(
    starts: Broadcast, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into pieces by adding offsets at sequence boundaries to the same token bytes."""
    for docs in slice_batches(batches, "ids"):
        partition_ids, inverse = np.unique(docs["part"].to_numpy(), return_inverse=True)
        doc_offsets = (
            np.array([starts.value[part] for part in partition_ids])[inverse]
            + docs["before"].to_numpy()
        )
        sizes = docs["doc_tokens"].to_numpy()
        n_pieces = (doc_offsets + sizes - 1) // length - doc_offsets // length + 1
        doc_idx = np.repeat(np.arange(docs.num_rows), n_pieces)
        sequence_ids = (
            doc_offsets[doc_idx] // length
            + np.arange(len(doc_idx))
            - doc_idx.searchsorted(doc_idx)
        )
        piece_starts = np.maximum(sequence_ids * length - doc_offsets[doc_idx], 0)

        ids, bounds = from_binary_array(docs["ids"])
        piece_bounds = np.append(bounds[doc_idx] + piece_starts * ID.itemsize, len(ids))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "start": piece_starts,
                "length": np.diff(piece_bounds) // ID.itemsize,
                "doc_tokens": sizes[doc_idx],
                "sequence_id": sequence_ids,
                "offset": (doc_offsets[doc_idx] + piece_starts) % length,
                "ids": to_binary_array(ids, piece_bounds),
            }
        )
