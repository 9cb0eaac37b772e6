"""Registry of named queries, statistics and models that run on an existing warehouse without re-cleaning the data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from screenmart.models import answers, classifiers, odds, raking, rules
from screenmart.operators import outliers, profiling
from screenmart.operators.star import Star, key_faults
from screenmart.plans import follow_up, loads, quality, questions
from screenmart.plans.data_catalog import data_catalog
from screenmart.plans.gold import GOLD, read_star
from screenmart.plans.incremental import current_screenings
from screenmart.plans.submissions import read_submissions
from screenmart.screening import DOMAINS
from screenmart.sources.inputs import read_input
from screenmart.sources.warehouse import Warehouse
from screenmart.statistics import associations, questionnaire, validation


@dataclass(frozen=True)
class AnalysisContext:
    """Inputs to an analysis: the warehouse, a cutoff time, and an optional directory of additional input tables."""

    warehouse: Warehouse
    cutoff: datetime
    data_dir: str | None = None

    @property
    def silver(self) -> DataFrame:
        return current_screenings(self.warehouse)

    @property
    def star(self) -> Star:
        return read_star(self.warehouse.open(GOLD))

    @property
    def submissions(self) -> DataFrame:
        return read_submissions(self.warehouse)

    def table(self, name: str) -> DataFrame:
        """Read an input table that is stored in ``data_dir`` rather than in the warehouse."""
        if self.data_dir is None:
            raise LookupError(
                f"This analysis needs a data folder with the table {name}"
            )
        return read_input(self.warehouse.spark, self.data_dir, name)


ANALYSES: dict[str, Callable[[AnalysisContext], DataFrame]] = {
    "analysis_report": lambda ctx: questions.analysis_report(ctx.star),
    "rate_by_age_gender": lambda ctx: questions.rate_by_age_gender(ctx.star),
    "rate_by_family_history": lambda ctx: questions.rate_by_family_history(ctx.star),
    "rate_by_jaundice": lambda ctx: questions.rate_by_jaundice(ctx.star),
    "rate_by_respondent": lambda ctx: questions.rate_by_respondent(ctx.star),
    "top_countries": lambda ctx: questions.top_countries(ctx.star),
    "rate_by_app_use": lambda ctx: questions.rate_by_app_use(ctx.star),
    "rate_by_age_band": lambda ctx: questions.rate_by_age_band(ctx.star),
    "rate_by_country_ethnicity": lambda ctx: questions.rate_by_country_ethnicity(
        ctx.star
    ),
    "rate_by_region": lambda ctx: questions.rate_by_region(
        ctx.star, ctx.table("countries")
    ),
    "rate_cube": lambda ctx: questions.rate_cube(ctx.star),
    "data_catalog": lambda ctx: data_catalog(ctx.star),
    "key_faults": lambda ctx: key_faults(ctx.star),
    "age_box_outliers": lambda ctx: outliers.box_outliers(ctx.silver, "age"),
    "domain_violations": lambda ctx: profiling.domain_violations(ctx.silver, DOMAINS),
    "missing_patterns": lambda ctx: quality.missing_patterns(ctx.silver),
    "form_breakoff": lambda ctx: quality.form_breakoff(ctx.silver),
    "load_score_drift": lambda ctx: loads.load_score_drift(ctx.silver),
    "load_overlap": lambda ctx: loads.load_overlap(ctx.silver),
    "country_rate_intervals": lambda ctx: associations.rate_intervals(
        ctx.silver, "country"
    ),
    "factor_association": lambda ctx: associations.factor_association(ctx.silver),
    "risk_ratios": lambda ctx: associations.risk_ratios(ctx.silver),
    "standardized_country_rates": lambda ctx: associations.standardized_rates(
        ctx.silver, "country"
    ),
    "positive_subgroups": lambda ctx: associations.positive_subgroups(
        ctx.silver, 0.005, 1.5
    ),
    "score_distribution": lambda ctx: questionnaire.score_distribution(ctx.silver),
    "item_statistics": lambda ctx: questionnaire.item_statistics(ctx.silver),
    "item_correlations": lambda ctx: questionnaire.item_correlations(ctx.silver),
    "scale_reliability": lambda ctx: questionnaire.scale_reliability(
        ctx.silver, "country"
    ),
    "raking_weights": lambda ctx: raking.raking_weights(
        ctx.silver, ctx.table("countries"), ctx.table("census_margins")
    ),
    "weighted_rates": lambda ctx: raking.weighted_rates(
        ANALYSES["raking_weights"](ctx)
    ),
    "adjusted_odds_ratios": lambda ctx: odds.adjusted_odds_ratios(ctx.silver),
    "item_difficulty": lambda ctx: answers.item_difficulty(ctx.silver),
    "answer_classes": lambda ctx: answers.answer_classes(ctx.silver),
    "profile_classifier": lambda ctx: classifiers.profile_classifier(
        ctx.warehouse, ctx.silver, ctx.cutoff
    ).scored,
    "referral_rules": lambda ctx: rules.referral_rules(ctx.silver, ctx.cutoff),
    "retest_agreement": lambda ctx: validation.retest_agreement(ctx.submissions),
    "assessment_links": lambda ctx: follow_up.assessment_links(
        ctx.submissions, ctx.table("assessments")
    ),
    "cutoff_accuracy": lambda ctx: validation.cutoff_accuracy(
        ANALYSES["assessment_links"](ctx)
    ),
    "referral_priority": lambda ctx: follow_up.referral_priority(
        ctx.submissions, ctx.table("assessments")
    ),
    "assessment_waits": lambda ctx: follow_up.assessment_waits(
        ctx.submissions, ctx.table("assessments"), ctx.cutoff
    ),
    "diagnosis_classifier": lambda ctx: (
        classifiers.diagnosis_classifier(
            ctx.warehouse, ctx.submissions, ctx.table("assessments"), ctx.cutoff
        ).scored
    ),
}
