"""Classifiers trained and evaluated on a time-based train/test split."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.execution import map_concurrently, checkpoint_df
from screenmart.functions.dates import timestamp_or_now
from screenmart.models.evaluation import area_under_roc, log_loss
from screenmart.models.logistic import Features, Model, score, train
from screenmart.plans.follow_up import assessment_links
from screenmart.screening import ANSWERS, CLEAN_COLUMNS, OUTCOME
from screenmart.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

Metrics = dict[str, float | None]

PROFILE_MODEL = "models.profile_scores"
DIAGNOSIS_MODEL = "models.diagnosis_scores"

PROFILE_COLUMNS = (
    "age",
    "gender",
    "ethnicity",
    "country",
    "born_with_jaundice",
    "family_history",
    "respondent",
    "used_app_before",
)

_YES_COUNT_SQL = " + ".join(f"int({answer} <=> 1)" for answer in ANSWERS)
_PERSON_FEATURES = {
    "age_decades": "coalesce((age - 30) / 10, 0)",
    "no_age": "int(age IS NULL)",
    "had_jaundice": "int(born_with_jaundice IS TRUE)",
    "has_history": "int(family_history IS TRUE)",
    "used_app": "int(used_app_before IS TRUE)",
}
PROFILE_FEATURES = Features(
    _PERSON_FEATURES, categories=("gender", "respondent", "ethnicity", "country")
)
DIAGNOSIS_FEATURES = Features(
    {
        **_PERSON_FEATURES,
        **{f"{answer}_yes": f"int({answer} <=> 1)" for answer in ANSWERS},
        "yes_answers": _YES_COUNT_SQL,
        "unanswered": " + ".join(f"int({answer} IS NULL)" for answer in ANSWERS),
    },
    categories=("gender", "respondent"),
)


class EvaluationResult(NamedTuple):
    """The test rows with their predicted ``probability``, and metrics for the model and its baselines."""

    scored: DataFrame
    metrics: Metrics


def load_model(warehouse: Warehouse, name: str) -> Model:
    """Load the latest version of the named model for use with ``logistic.score``."""
    release = warehouse.open(name)
    return Model(
        release.notes["coefficients"],
        release.notes["categories"],
        release.read(f"{release.group}_effects"),
    )


def _compute_log_losses(scored: DataFrame, training_rate: float) -> Metrics:
    model_loss = log_loss(F.col("probability"))
    baseline_loss = log_loss(F.lit(training_rate))
    return (
        scored.agg(
            model_loss.alias("log_loss"), baseline_loss.alias("baseline_log_loss")
        )
        .first()
        .asDict()
    )


def _publish_model(release: Release, model: Model, metrics: Metrics) -> None:
    release.replace(f"{release.group}_effects", model.effects)
    release.publish(
        coefficients=model.coefficients, categories=model.categories, metrics=metrics
    )
    log.info("%s: %s", release.name, metrics)


def profile_classifier(
    warehouse: Warehouse, silver: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Train a screening outcome classifier on profiles alone, and score those ingested at or after ``cutoff``."""
    profiles = silver.groupBy(
        (F.col("ingested_at") >= timestamp_or_now(cutoff)).alias("later"),
        *PROFILE_COLUMNS,
    )
    count_exprs = F.count_if(OUTCOME).alias("positives"), F.count_if(
        ~F.col(OUTCOME)
    ).alias("negatives")
    outcomes = checkpoint_df(profiles.agg(*count_exprs))
    model, training_rate = train(outcomes.filter("NOT later"), PROFILE_FEATURES)

    release = warehouse.open(PROFILE_MODEL)
    scored = release.replace(
        release.group, score(model, outcomes.filter("later").drop("later"))
    )
    metrics = _compute_log_losses(scored, training_rate)
    _publish_model(release, model, metrics)
    return EvaluationResult(scored, metrics)


def diagnosis_classifier(
    warehouse: Warehouse, current: DataFrame, assessments: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Train a confirmed-diagnosis classifier on linked screenings, and score assessments at or after ``cutoff``.

    The baselines are the training positive rate for log loss and the number of yes answers for ROC AUC.
    """
    links = assessment_links(current, assessments, CLEAN_COLUMNS).filter(
        "submission_id IS NOT NULL"
    )
    count_exprs = (
        "int(confirmed IS TRUE) AS positives",
        "int(confirmed IS FALSE) AS negatives",
    )
    outcomes = checkpoint_df(links.selectExpr("*", *count_exprs))
    is_test = F.col("assessed_at") >= timestamp_or_now(cutoff)
    model, training_rate = train(outcomes.filter(~is_test), DIAGNOSIS_FEATURES)

    release = warehouse.open(DIAGNOSIS_MODEL)
    scored = release.replace(release.group, score(model, outcomes.filter(is_test)))
    score_cols = {
        "roc_area": F.col("probability"),
        "baseline_roc_area": F.expr(_YES_COUNT_SQL),
    }
    aucs = map_concurrently(
        warehouse.spark,
        lambda score_col: area_under_roc(scored, score_col),
        score_cols.values(),
    )
    metrics = _compute_log_losses(scored, training_rate) | dict(zip(score_cols, aucs))
    _publish_model(release, model, metrics)
    return EvaluationResult(
        scored.select("assessment_id", "submission_id", "confirmed", "probability"),
        metrics,
    )
