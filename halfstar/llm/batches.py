"""Arrow helpers for processing text with NumPy in Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.llm.shipping import ship_package
from halfstar.llm.words import lengths_to_bounds, run_starts

# Intermediate arrays use tens of times the memory of a slice. A larger text gets its own slice.
SLICE_BYTES = 1 << 20
NUM_SUM_CHUNKS = 64

Texts = list[bytes]


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decoded(text: bytes) -> str:
    """Decode UTF-8 text, replacing invalid bytes with U+FFFD."""
    return text.decode(errors="replace")


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], column: str = "text", times: int = 1
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Split batches on row boundaries into slices of about `times * SLICE_BYTES` of `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        slice_starts = run_starts(
            np.cumsum(sizes, dtype=np.int64) // (times * SLICE_BYTES)
        ).tolist()
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def make_text_udf(
    batch_fn: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from `batch_fn`, which returns one `return_type` value per text.

    Any columns after the text column are passed to `batch_fn` as additional lists.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(1, len(columns)))]
        results = []
        for batch in slice_batches([pa.table(list(columns), names)]):
            extra_args = [column.to_pylist() for column in batch.columns[1:]]
            results.append(
                pa.array(batch_fn(as_bytes(batch["text"]), *extra_args), arrow_type)
            )
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)


def lists(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_bounds(lengths).astype(np.int32), values)


def flatten_list_column(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a null-free column. Inverse of `to_binary_array`."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def aggregate_corpus_counters(
    docs: DataFrame, n_counters: int, update_fn: Callable[[np.ndarray, Texts], None]
) -> np.ndarray:
    """Aggregate all texts into an array of `n_counters` counters that `update_fn` updates in place.

    Each task fills its own array. These are summed chunk by chunk on the executors, so the driver
    collects only one array regardless of the number of tasks.
    """

    def compress(counters: np.ndarray) -> bytes:
        return zstandard.compress(counters.tobytes(), 1)

    def decompress(compressed: pa.Scalar) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(compressed.as_py()), np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_counters, np.int64)
        for chunk in slice_batches(batches):
            update_fn(counters, as_bytes(chunk["text"]))
        compressed = [
            compress(chunk) for chunk in np.array_split(counters, NUM_SUM_CHUNKS)
        ]
        yield pa.record_batch(
            {"part": np.arange(NUM_SUM_CHUNKS), "counters": compressed}
        )

    def merge_counters(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            decompress(compressed)
            for batch in batches
            for compressed in batch["counters"]
        )
        yield pa.record_batch({"part": [key[0].as_py()], "counters": [compress(total)]})

    ship_package(docs.sparkSession)
    schema = "part BIGINT, counters BINARY"
    partial_counts = docs.select("text").mapInArrow(count_partition, schema)
    merged = (
        partial_counts.groupBy("part")
        .applyInArrow(merge_counters, schema)
        .toArrow()
        .sort_by("part")
    )
    chunks = [decompress(compressed) for compressed in merged["counters"]]
    return np.concatenate(chunks) if chunks else np.zeros(n_counters, np.int64)
