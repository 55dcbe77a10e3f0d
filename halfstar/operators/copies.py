"""Order-independent numbering of duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.skew import Lookup, hot_key_test
from halfstar.runtime.parallel import get_shuffle_partitions
from halfstar.runtime.scratch import stage

DUPLICATES_PER_CHUNK = 100_000


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number the occurrences of each distinct row from 1 in `output_col`.

    Duplicates are counted and then regenerated in chunks, so a heavily duplicated row cannot
    overload a single task.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    chunk_start = F.col("_first")
    small_groups = counts.where(n_copies <= DUPLICATES_PER_CHUNK).withColumn(
        "_first", F.lit(1)
    )
    large_groups = (
        counts.where(n_copies > DUPLICATES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(DUPLICATES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
    )
    row_numbers = F.sequence(
        chunk_start, F.least(n_copies, chunk_start + (DUPLICATES_PER_CHUNK - 1))
    )
    return small_groups.unionByName(large_groups).select(
        *df.columns, F.explode(row_numbers).alias(output_col)
    )


def number_rows_per_key(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows that share the same `keys` from 1 in `output_col`, in arbitrary order.

    Unlike `number_duplicates`, this does not group by non-key columns, so they can be of any type.
    Rows with a hot key are numbered per partition and offset by the counts of earlier partitions.
    """

    def row_number(*partition_cols: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*partition_cols))
            .cast("long")
        )

    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, row_number(*keys))
    hot_rows = stage(df.where(is_hot).withColumn("_part", F.spark_partition_id()))
    partition_col = "_part"
    offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(partition_col)
    ) - F.col("count")
    offsets = (
        hot_rows.groupBy(*keys, partition_col)
        .count()
        .select(*keys, partition_col, offset.alias("_before"))
    )
    with_offsets = Lookup.computed(
        offsets, *keys, partition_col, nulls_match=True
    ).join(hot_rows)
    numbered_hot = with_offsets.withColumn(
        output_col, F.col("_before") + row_number(*keys, partition_col)
    )
    numbered_cold = df.where(~is_hot).withColumn(output_col, row_number(*keys))
    return numbered_cold.unionByName(numbered_hot.drop(partition_col, "_before"))
