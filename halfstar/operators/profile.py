"""Column-level data profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(
    df: DataFrame, weight_col: str | None = None, start_position: int = 1
) -> DataFrame:
    """Return one row per column with its type, row count, null count and minimum as a string.

    If `weight_col` is given, the counts are weighted by that column.
    """
    row_weight = F.col(weight_col) if weight_col else F.lit(1)
    fields = [field for field in df.schema if field.name != weight_col]
    profiles = [
        F.struct(
            F.lit(position).alias("place"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.zeroifnull(F.sum(row_weight)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(F.isnull(field.name), row_weight))).alias(
                "n_null"
            ),
            F.min(field.name).cast("string").alias("example"),
        )
        for position, field in enumerate(fields, start_position)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
