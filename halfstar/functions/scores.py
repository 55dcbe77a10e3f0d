"""Column expressions for the rating scale, error metrics and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
COMPARISON_DECIMALS = 9


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale, preserving nulls."""
    return (
        F.when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals so that floating-point summation order cannot break ties.

    Avoids `round`, which allocates a decimal object per row. Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**COMPARISON_DECIMALS
    return (
        F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale
        + 0.0
    )


def popularity(count_col: str = "n", sum_col: str = "s") -> Column:
    """Return rating count times rating sum, which favors movies rated both often and highly."""
    return F.col(count_col) * F.col(sum_col)


def residual_terms(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the signed, absolute and squared prediction errors, keyed by column name."""
    residual = actual - predicted
    return {
        "residual": residual,
        "abs_error": F.abs(residual),
        "sq_error": residual * residual,
    }


def rmse(residual: Column) -> Column:
    """Aggregate residuals into the root mean squared error, or null if any residual is null.

    A plain average would skip nulls and understate the error of a model that cannot score hard rows.
    """
    return F.when(F.count(residual) == F.count("*"), F.sqrt(F.avg(residual * residual)))


def rmse_from_totals(sum_squared_error: Column | str, count: Column | str) -> Column:
    """Compute RMSE from a sum of squared errors and a row count. Returns null for zero rows."""
    return F.sqrt(F.try_divide(sum_squared_error, count))


def shrunk_mean(residual: Column, lam: float) -> Column:
    """Aggregate residuals into a regularized mean, equivalent to adding `lam` zero-valued rows."""
    return F.sum(residual) / (F.count("*") + float(lam))
