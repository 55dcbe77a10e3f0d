"""Block-partitioned ratings that join to movie and user lookups without being reshuffled.

Model fitting repeatedly joins the same ratings to lookup tables. Once those are too large to
broadcast, every regular join shuffles and sorts all ratings. This module partitions the ratings
once, by user, into compressed chunks, and groups the chunks into a few blocks. Each block then
receives only one lookup row per id it contains, and processes its chunks one at a time.

All ratings of a user are in one chunk, unless the user is a hot key. Users whose ids differ only in
the lowest six bits are co-located, so each bitmap word is also complete within a chunk.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from halfstar.operators import block_arrays, skew
from halfstar.operators.block_arrays import MULTIPLIER, PRIME, RATINGS
from halfstar.operators.skew import HOT_KEY_SAMPLE_FRACTION, Grouped, Lookup
from halfstar.runtime.frames import union_all
from halfstar.runtime.parallel import ship_module_to_executors, estimate_task_count
from halfstar.runtime.scratch import stage
from halfstar.sources.schemas import RATING_KEY_COLUMNS

ship_module_to_executors(block_arrays)

# Below this number of ratings, regular joins are cheaper than building blocks.
BLOCKS_FROM = 2_000_000
RATINGS_PER_CHUNK = 500_000
RATINGS_PER_BLOCK = 24_000_000
# Lookup tables are split into shards, each serving about this many ratings.
RATINGS_PER_SHARD = 6_000_000
USER_BITS = 6
USER_RANGE = f"shiftright(user_id, {USER_BITS})"

# Maps a block's serialized chunks and its subset of each lookup table to output batches.
BlockProcessor = Callable[[list[pa.Scalar], list[pa.Table]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class UnblockedRatings:
    """A ratings table small enough for regular joins."""

    ratings: DataFrame

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Left join the ratings to lookups keyed by movie or user."""
        return skew.attach(self.ratings, *lookups)


@dataclass(frozen=True)
class RatingBlocks:
    """Block-partitioned ratings. Null user ids and those in `hot_ranges` may be in any chunk."""

    schema: StructType
    chunks: DataFrame
    n_blocks: int
    n_shards: int
    hot_ranges: list[int | None]
    _requests: dict[str, DataFrame] = field(default_factory=dict)

    def attach(self, *lookups: Lookup) -> DataFrame:
        """Join as in `UnblockedRatings.attach`. Unused lookup columns are shuffled too."""
        column_types = {column.name: column.dataType for column in self.schema}
        for lookup in lookups:
            column_types |= {
                column.name: column.dataType
                for column in lookup.rows.drop(*lookup.keys).schema
            }
        join = partial(
            block_arrays.left_join, _get_join_keys(lookups), list(column_types)
        )
        return self.visit(
            lookups,
            join,
            StructType([StructField(*item) for item in column_types.items()]),
        )

    def visit(
        self,
        lookups: Sequence[Lookup],
        processor: BlockProcessor,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `processor` to each block and its lookup rows, and return the combined output."""
        keys = _get_join_keys(lookups)

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from processor(*block_arrays.read_block_inputs(keys, batches))

        routed_lookups = union_all(
            self._send(lookup.rows, key).withColumn("source", F.lit(source))
            for source, (key, lookup) in enumerate(zip(keys, lookups))
        )
        block_inputs = self.chunks.unionByName(
            routed_lookups.repartition(self.n_blocks, "block")
        )
        return block_inputs.groupBy("block").applyInArrow(process_block, schema)

    def _send(self, table: DataFrame, key: str) -> DataFrame:
        n_shards = self.n_shards

        def build_requests(
            block_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from block_arrays.build_shard_requests(
                key, n_shards, block_key[0], batches
            )

        def build_responses(requests: pa.Table, rows: pa.Table) -> pa.Table:
            return block_arrays.build_shard_responses(key, requests, rows)

        if key not in self._requests:
            schema = "_shard INT, block BIGINT, ids BINARY"
            self._requests[key] = stage(
                self.chunks.groupBy("block").applyInArrow(build_requests, schema)
            )
        shard = F.expr(
            f"int(pmod({key}, {PRIME}L) * {MULTIPLIER} % {PRIME} % {n_shards})"
        )
        requests, rows = (
            side.repartitionById(n_shards, "_shard").groupBy("_shard")
            for side in (
                self._requests[key],
                table.dropna(subset=key).withColumn("_shard", shard),
            )
        )
        return requests.cogroup(rows).applyInArrow(
            build_responses, "block BIGINT, rows BINARY"
        )


Joinable = UnblockedRatings | RatingBlocks


@contextmanager
def in_blocks(ratings: DataFrame, n: int) -> Iterator[RatingBlocks]:
    """Partition about `n` ratings into blocks and cache them for the duration of the context.

    Spark recomputes blocks that are lost or used after the context exits.
    """
    spark = ratings.sparkSession
    parallelism = min(
        estimate_task_count(spark, n), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(parallelism, math.ceil(n / RATINGS_PER_BLOCK))
    n_chunks = n_blocks * (1 + n // n_blocks // RATINGS_PER_CHUNK)
    n_shards = max(n_blocks, math.ceil(n / RATINGS_PER_SHARD))

    hot_ranges = _find_hot_ranges(ratings) if n > RATINGS_PER_CHUNK else []
    is_hot = skew.is_in_values(
        USER_RANGE, [range_id for range_id in hot_ranges if range_id is not None]
    )
    salt = F.when(
        is_hot | (F.isnull("user_id") & F.lit(None in hot_ranges)),
        skew.compute_row_salt(ratings),
    )
    # Choose block ids that hash to different partitions, so no two blocks share a task.
    candidate_ids = spark.range(32 * n_blocks, numPartitions=1)
    block_ids = (
        candidate_ids.groupBy(F.pmod(F.hash("id"), F.lit(n_blocks))).min("id").collect()
    )
    block = F.lit([block_id for _, block_id in block_ids])[
        F.spark_partition_id() % len(block_ids)
    ]
    chunks = (
        ratings.withColumn("_scatter", salt)
        .repartition(n_chunks, F.expr(USER_RANGE), "_scatter")
        .drop("_scatter")
        .mapInArrow(partial(block_arrays.make_chunk, RATING_KEY_COLUMNS), "rows BINARY")
        .select(
            block.cast("long").alias("block"), "rows", F.lit(RATINGS).alias("source")
        )
    )
    # Make the plan unique. Identical plans share a cache entry, so one fit could otherwise
    # unpersist it while a concurrent fit still needs it.
    isolated_chunks = chunks.where(F.lit(uuid4().hex).isNotNull())
    with Grouped.by(isolated_chunks, "block", None, n_blocks).cached() as cached:
        yield RatingBlocks(ratings.schema, cached.cold, n_blocks, n_shards, hot_ranges)


@contextmanager
def joinable(ratings: DataFrame, n: int) -> Iterator[Joinable]:
    """Yield blocked or unblocked ratings, depending on the approximate row count `n`."""
    if n < BLOCKS_FROM:
        yield UnblockedRatings(ratings)
    else:
        with in_blocks(ratings, n) as blocks:
            yield blocks


def _find_hot_ranges(ratings: DataFrame) -> list[int | None]:
    """Find user id ranges estimated to exceed half a chunk (at most about two per chunk)."""
    counts = (
        ratings.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(F.expr(USER_RANGE))
        .count()
    )
    hot_ranges = counts.where(
        F.col("count") > HOT_KEY_SAMPLE_FRACTION * RATINGS_PER_CHUNK / 2
    )
    return [key for key, _ in hot_ranges.collect()]


def _get_join_keys(lookups: Sequence[Lookup]) -> list[str]:
    if any(
        lookup.nulls_match or lookup.keys not in [[key] for key in RATING_KEY_COLUMNS]
        for lookup in lookups
    ):
        raise ValueError(
            "Only tables per movie or per user can be sent to blocks of ratings."
        )
    return [lookup.keys[0] for lookup in lookups]
