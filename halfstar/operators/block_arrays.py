"""Executor-side logic for `rating_blocks`: serializing ratings, routing rows and joining them.

This module is shipped to the executors, so it must not import anything from its own package.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# IDs are hashed to shards with one step of a Lehmer generator, so Spark and NumPy agree.
PRIME, MULTIPLIER = 2**31 - 1, 950_706_376
# The `source` tag for a block's own ratings. Its lookup tables are numbered from 0.
RATINGS = -1
JOINED_AT_ONCE = 1 << 15
Batches = Iterator[pa.RecordBatch]


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.Scalar) -> pa.Table:
    """Deserialize a table written by `serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()


def partition_by_shard(ids: np.ndarray, n_shards: int) -> list[np.ndarray]:
    """Return the indices into `ids` that belong to each shard."""
    shards = ids.astype(np.int64) % PRIME * MULTIPLIER % PRIME % n_shards
    order = shards.astype(np.min_scalar_type(n_shards)).argsort(stable=True)
    return np.split(order, np.cumsum(np.bincount(shards, minlength=n_shards))[:-1])


def factorize_ids(chunk: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct IDs and each row's index into them.

    Nulls get the index one past the last ID.
    """
    column = chunk[key].chunk(0)
    codes = column.indices.fill_null(len(column.dictionary)).to_numpy()
    return column.dictionary.to_numpy(), codes.astype(np.intp)


def make_chunk(keys: Sequence[str], batches: Batches) -> Batches:
    """Serialize a partition into one row, dictionary-encoding all keys and sorting by the first."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    table = pa.Table.from_batches(batches)
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    for key in keys:
        encoded = pc.dictionary_encode(columns[key])
        ids, codes = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        indices = pa.array(codes, pa.int32()).take(encoded.indices)
        columns[key] = pa.DictionaryArray.from_arrays(indices, ids)
    chunk = pa.table(columns)
    yield pa.record_batch(
        {
            "rows": [
                serialize_table(chunk.take(factorize_ids(chunk, keys[0])[1].argsort()))
            ]
        }
    )


def build_shard_requests(
    key: str, n_shards: int, block: pa.Scalar, batches: Batches
) -> Batches:
    """Yield one request per shard, listing the block's distinct IDs that belong to that shard."""
    chunk_ids = [
        factorize_ids(unpack(payload), key)[0]
        for batch in batches
        for payload in batch["rows"]
    ]
    ids = np.sort(pc.unique(pa.chunked_array(chunk_ids)).to_numpy())
    for shard, indices in enumerate(partition_by_shard(ids, n_shards)):
        serialized_ids = serialize_table(pa.table({key: ids[indices]}))
        yield pa.record_batch(
            {"_shard": np.int32([shard]), "block": [block], "ids": [serialized_ids]}
        )


def build_shard_responses(key: str, requests: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the serialized shard rows that match each block's requested IDs."""
    rows = rows.drop_columns("_shard").sort_by(key).combine_chunks()
    payloads = []
    for requested_ids in requests["ids"]:
        match_indices = _expand_ranges(
            *matches(rows[key].to_numpy(), unpack(requested_ids)[key].to_numpy())
        )
        payloads.append(serialize_table(rows.take(match_indices)))
    return pa.table(
        {"block": requests["block"], "rows": pa.array(payloads, pa.binary())}
    )


def read_block_inputs(
    keys: Sequence[str], batches: Batches
) -> tuple[list[pa.Scalar], list[pa.Table]]:
    """Return a block's serialized chunks and its deserialized lookup tables, sorted by join key."""
    payloads_by_source = {source: [] for source in range(RATINGS, len(keys))}
    for batch in batches:
        for source, payload in zip(batch["source"].to_pylist(), batch["rows"]):
            payloads_by_source[source].append(payload)
    tables = []
    for source, key in enumerate(keys):
        table = pa.concat_tables(map(unpack, payloads_by_source.pop(source)))
        tables.append(table.take(table[key].to_numpy().argsort()).combine_chunks())
    return payloads_by_source[RATINGS], tables


def matches(ids: np.ndarray, probe_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and match count of each probe ID in the sorted `ids`.

    Both arrays end with an extra 0 for null keys, which never match.
    """
    starts = ids.searchsorted(probe_ids)
    return np.append(starts, 0), np.append(
        ids.searchsorted(probe_ids, "right") - starts, 0
    )


def left_join(
    keys: Sequence[str],
    names: Sequence[str],
    chunks: list[pa.Scalar],
    tables: list[pa.Table],
) -> Batches:
    """Left-join a block's ratings to each table on its key and yield the columns in `names`."""
    for chunk in map(unpack, chunks):
        match_ranges = []
        for key, table in zip(keys, tables):
            probe_ids, codes = factorize_ids(chunk, key)
            match_ranges.append(
                [values[codes] for values in matches(table[key].to_numpy(), probe_ids)]
            )
        for start in range(0, len(chunk), JOINED_AT_ONCE):
            take_indices = [np.arange(start, min(start + JOINED_AT_ONCE, len(chunk)))]
            for offsets, counts in match_ranges:
                match_indices, repeats = (
                    offsets[take_indices[0]],
                    counts[take_indices[0]],
                )
                match_indices[repeats == 0] = -1
                if repeats.max() > 1:
                    repeats = np.maximum(repeats, 1)
                    take_indices, match_indices = [
                        np.repeat(indices, repeats) for indices in take_indices
                    ], _expand_ranges(match_indices, repeats)
                take_indices.append(match_indices)
            columns = {
                name: _decode_dictionary(chunk[name].take(take_indices[0]))
                for name in chunk.column_names
            }
            for key, table, match_indices in zip(keys, tables, take_indices[1:]):
                right_rows = table.drop_columns(key).take(
                    pa.array(match_indices, mask=match_indices < 0)
                )
                columns.update(zip(right_rows.column_names, right_rows.columns))
            yield from pa.table(columns).select(names).to_batches()


def _decode_dictionary(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(column.type.value_type)
        if pa.types.is_dictionary(column.type)
        else column
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
