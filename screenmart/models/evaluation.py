"""Binary classification metrics over rows with ``positives`` and ``negatives`` counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.operators.ordering import range_partition_and_sort


def log_loss(probability: Column) -> Column:
    """Return an aggregate expression for the mean log loss, which is null if there are no outcomes."""
    losses = -F.col("positives") * F.log(probability) - F.col("negatives") * F.log1p(
        -probability
    )
    return F.try_divide(F.sum(losses), F.sum("positives") + F.sum("negatives"))


def area_under_roc(outcomes: DataFrame, score: Column) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None unless both classes are present."""
    by_score = outcomes.groupBy(score.alias("level")).agg(
        F.sum("positives").alias("yes"), F.sum("negatives").alias("no")
    )
    ranked = (
        range_partition_and_sort(by_score, ["level"])
        .sum_before({"lower_no": F.col("no")})
        .rows
    )
    return ranked.selectExpr(
        "try_divide(sum(yes * (lower_no + no / 2)), double(sum(yes)) * sum(no))"
    ).first()[0]
