"""Numeric expressions for counts and sums. Division by zero returns null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenmart.functions.names import column


def exact(col: str | Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` so products of counts don't overflow or lose precision."""
    return column(col).cast("decimal(38,0)")


def sum_or_zero(col: str | Column) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(column(col)), F.lit(0))


def rounded_quotient(
    dividend: str | Column, divisor: str | Column, digits: int
) -> Column:
    """Divide an integer by a count, rounding half away from zero to ``digits`` decimal places.

    Uses integer arithmetic to avoid floating-point error on ties: as a double, 23 / 40 is slightly below 0.575.
    """
    dividend = exact(dividend)
    divisor = exact(divisor)
    scale = 10**digits
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0,
        F.call_function("div", dividend * (2 * scale) + rounding_offset, divisor * 2)
        / scale,
    )


def percentage(
    part: str | Column, total: str | Column, digits: int | None = 1
) -> Column:
    """Return ``part`` as a percentage of ``total``, unrounded if ``digits`` is None."""
    if digits is None:
        return F.try_divide(column(part) * 100.0, column(total))
    return rounded_quotient(exact(part) * 100, total, digits)


def finite_or_null(col: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = col.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def bucketize(
    col: Column, edges: Sequence[float], labels: Sequence[str], null_label: str | None
) -> Column:
    """Map each value to a bucket label. ``edges`` are exclusive upper bounds, and the last bucket is unbounded."""
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            "Bands need ascending edges and one label more than there are edges"
        )
    bucket = F.when(col.isNull(), null_label)
    for edge, label in zip(edges, labels):
        bucket = bucket.when(col < edge, label)
    return bucket.otherwise(labels[-1])


def co_moment(x: Column, y: Column, weight: Column) -> Column:
    """Aggregate function: return the exact population covariance of two integer columns, scaled by n^2.

    Exact sums ensure that a constant column has zero variance and that the result is independent of partitioning.
    """
    weight = exact(weight)
    return F.sum(weight) * F.sum(weight * x * y) - F.sum(weight * x) * F.sum(weight * y)


def correlation(x: Column, y: Column, weight: Column) -> Column:
    """Aggregate function: return the Pearson correlation, using ``weight`` as a frequency weight."""
    variance_product = co_moment(x, x, weight).cast("double") * co_moment(
        y, y, weight
    ).cast("double")
    return F.try_divide(
        co_moment(x, y, weight).cast("double"), F.sqrt(variance_product)
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson (1927) score interval, without continuity correction."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(
        F.try_divide(successes, trials) * (trials - successes) + z * z / 4
    )
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z * z))
    upper = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z * z)
    )
    return lower, upper


def row_hash(cols: Sequence[Column], seed: int = 0) -> Column:
    """Return a 64-bit row hash that is sensitive to null positions, since ``xxhash64`` alone skips nulls."""
    return F.xxhash64(F.lit(seed), *cols, *[F.isnull(col) for col in cols])
