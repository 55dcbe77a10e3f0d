"""Join to a large stored table bucketed by a unique ID, without shuffling that table.

Large inputs are shuffled to match the table's buckets. The stored table cannot be salted, so rows
for the few hot IDs that would skew a bucket are fetched and broadcast. Small batches use this
broadcast path for all their IDs. Fetches use bucket pruning to read only the relevant buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators import skew
from halfstar.operators.skew import Lookup
from halfstar.runtime.parallel import get_shuffle_partitions
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.buckets import Bucketed, BucketLayout

BUCKET_BYTES = 256 << 20
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
SMALL_BATCH_ROWS = 2_000


def bucket_by_key(rows: DataFrame, key: str) -> Bucketed:
    """Choose a bucket layout for `rows`.

    A join runs one task per bucket, so aim for at least one bucket per shuffle partition.
    """
    spark = rows.sparkSession
    n_bytes = skew.measure_bytes(rows)
    target_buckets = max(get_shuffle_partitions(spark), n_bytes // BUCKET_BYTES + 1)
    n_buckets = min(target_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING)))
    return Bucketed(rows, BucketLayout(key, n_buckets, n_bytes))


class BucketedLookup(Lookup):
    """A lookup backed by a bucketed table with one row per integer ID."""

    def __init__(self, rows: DataFrame, layout: BucketLayout):
        super().__init__(rows, layout.key)
        self.layout = layout

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table's recorded size is within the session's broadcast threshold."""
        return self.layout.n_bytes <= skew.get_broadcast_threshold(
            self.rows.sparkSession
        )

    def fetch(self, ids: Sequence[int]) -> Lookup:
        """Return a broadcast lookup filtered to `ids`, which must be bounded in number."""
        lookup = Lookup(
            self.rows.where(skew.is_in_values(self.layout.key, ids)), self.layout.key
        )
        lookup.fits_broadcast = True
        return lookup

    def join(
        self, facts: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join as in `Lookup.join`. A left join shuffles only `facts`, salting its hot keys."""
        if self.fits_broadcast or how != "left":
            return super().join(facts, how, like)
        key = F.col(self.layout.key)
        sample_df = (facts if like is None else like).sample(
            skew.HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        hot_ids = skew.find_hot_keys(sample_df.where(key.isNotNull()), key, F.lit(1))
        is_hot = key.isNull() | skew.is_in_values(self.layout.key, hot_ids)
        value_cols = [name for name in self.rows.columns if name != self.layout.key]

        def nest_values(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                key.alias(f"{name}_id"), F.struct(*value_cols).alias(name)
            )

        # Hot rows use a salt as their join key to avoid skew. Any match on the salt is ignored.
        salted_df = facts.withColumn(
            "_asked", F.when(is_hot, skew.compute_row_salt(facts)).otherwise(key)
        )
        joined_df = salted_df.join(
            nest_values(self.rows, "_cold").hint("merge"),
            F.col("_asked") == F.col("_cold_id"),
            how,
        ).join(
            F.broadcast(nest_values(self.fetch(hot_ids).rows, "_hot")),
            key == F.col("_hot_id"),
            how,
        )
        matched_values = F.when(is_hot, F.col("_hot")).otherwise(F.col("_cold"))
        enriched_df = joined_df.drop(*value_cols).withColumns(
            {name: matched_values[name] for name in value_cols}
        )
        return enriched_df.drop("_asked", "_cold", "_cold_id", "_hot", "_hot_id")


def attach_bucketed(facts: DataFrame, *tables: BucketedLookup) -> DataFrame:
    """Join bucketed tables with `attach`. Small batches use bucket pruning and skip the shuffle."""
    keys = [table.layout.key for table in tables]
    if all(table.fits_broadcast for table in tables):
        return skew.attach(facts, *tables)
    if len(facts.select(*keys).take(SMALL_BATCH_ROWS + 1)) > SMALL_BATCH_ROWS:
        return skew.attach(facts, *tables)
    # Checkpoint so the collected IDs match the joined rows, even if `facts` is nondeterministic.
    batch_df = checkpoint(facts)
    ids_per_table = batch_df.agg(*map(F.collect_set, keys)).first()
    return skew.attach(
        batch_df, *(table.fetch(ids) for table, ids in zip(tables, ids_per_table))
    )
