"""Running totals stored in a published summary table instead of the streaming state store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.outputs import Output


def merge_running_totals(
    increments: DataFrame, output: Output, table: str, keys: Sequence[str]
) -> DataFrame:
    """Union `increments` with the table's latest version and sum each non-key column by `keys`."""
    if previous := output.latest():
        increments = increments.unionByName(
            previous.read(table).select(*increments.columns)
        )
    sums = [F.sum(name).alias(name) for name in increments.columns if name not in keys]
    return increments.groupBy(*keys).agg(*sums)
