"""Histograms with a fixed number of bins, used as chart data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values up to this fraction of a bin width above an edge are treated as on the edge.
EDGE_TOLERANCE = 1e-8
# A series that spans less than this is treated as constant and gets a single bin.
MIN_SPAN = 1e-9


def compute_histogram(
    value_counts: DataFrame, series_col: str, n_bins: int, logarithmic: bool = False
) -> DataFrame:
    """Bin rows of (`series_col`, value, n) into (`series_col`, bin, lo, hi, n), keeping empty bins.

    `series_col` identifies one of a small, fixed set of charts, and `n` is the value's frequency.
    Bins are right-closed and centred on multiples of the bin width, span / (`n_bins` - 1).
    Edges are returned in the original units, even on a logarithmic axis.
    `value_counts` is scanned twice.
    """
    if n_bins < 2:
        raise ValueError("A histogram needs at least two bins.")

    def to_axis(col_name: str) -> Column:
        return F.log10(col_name) if logarithmic else F.col(col_name)

    def compute_edge(offset: float, fallback_col: str) -> Column:
        position = (F.col("first") + F.col("bin") + offset) * F.col("width")
        return F.coalesce(
            F.pow(10.0, position) if logarithmic else position, F.col(fallback_col)
        )

    span = to_axis("highest") - to_axis("lowest")
    axes = (
        value_counts.groupBy(series_col)
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .withColumn("width", F.when(span >= MIN_SPAN, span / (n_bins - 1)))
        .withColumn("first", F.floor(to_axis("lowest") / F.col("width") + 0.5))
    )
    centre_index = F.ceil(to_axis("value") / F.col("width") - 0.5 - EDGE_TOLERANCE)
    bin_counts = (
        value_counts.join(F.broadcast(axes), series_col)
        .groupBy(
            *axes.columns,
            F.greatest(centre_index - F.col("first"), F.lit(0)).alias("bin")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*axes.columns)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    )
    last_bin = F.when(F.col("width").isNull(), 0).otherwise(n_bins - 1)
    return bin_counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), last_bin))
    ).select(
        series_col,
        "bin",
        compute_edge(-0.5, "lowest").alias("lo"),
        compute_edge(0.5, "highest").alias("hi"),
        F.zeroifnull(F.try_element_at("counts", F.col("bin").cast("long"))).alias("n"),
    )
