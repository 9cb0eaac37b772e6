"""A short, interpretable rule list that assigns people to referral tiers based on their profile.

Rules are learned by sequential covering: select the subgroup whose positive count has the highest z-score, remove
its rows, and repeat on the remainder. Each iteration is one Spark aggregation over the profile counts.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenmart.execution import checkpoint_df, create_summary_df
from screenmart.functions.dates import timestamp_or_now
from screenmart.operators.cleaning import drop_missing
from screenmart.operators.rates import rollup_counts
from screenmart.operators.subgroups import (
    find_frequent_subgroups,
    format_conditions,
    nullify_rare_values,
)
from screenmart.plans.questions import outcome_counts
from screenmart.screening import FACTORS, OUTCOME

# Ethnicity must not affect referral priority.
RULE_FACTORS = tuple(factor for factor in FACTORS if factor != "ethnicity")

# Minimum lift over the overall positive rate for each tier. A rule gets the first tier whose threshold it meets.
TIERS = {"high": 1.5, "medium": 1.1, "routine": 0.0}


@dataclass(frozen=True)
class Rule:
    """A rule's conditions, and counts of the training rows that matched it first. The last rule has no conditions."""

    conditions: Mapping[str, object]
    text: str
    tier: str
    total: int
    positives: int

    def applies(self) -> Column:
        """Return a predicate that is true for rows matching all conditions."""
        predicates = [
            F.col(name).eqNullSafe(value) for name, value in self.conditions.items()
        ]
        return reduce(operator.and_, predicates, F.lit(True))


def learn_rules(
    profiles: DataFrame,
    factors: Sequence[str] = RULE_FACTORS,
    max_rules: int = 6,
    max_conditions: int = 2,
    min_share: float = 0.01,
    min_z: float = 3.0,
) -> list[Rule]:
    """Learn a rule list from checkpointed outcome counts grouped by ``factors``.

    A rule must cover at least ``min_share`` of all rows, and its positive count must be at least ``min_z`` standard
    deviations above the count expected from the positive rate of the uncovered rows.
    """
    all_rows, all_positives = n_rows, n_positives = rollup_counts(profiles, []).first()
    min_support = math.ceil(min_share * all_rows)
    profiles = checkpoint_df(nullify_rare_values(profiles, factors, min_support))

    def build_rule(
        conditions: Mapping[str, object], text: str, total: int, positives: int
    ) -> Rule:
        lift = positives * all_rows / (total * all_positives) if positives else 0.0
        return Rule(
            conditions,
            text,
            next(tier for tier, min_lift in TIERS.items() if lift >= min_lift),
            total,
            positives,
        )

    rules: list[Rule] = []
    while len(rules) < max_rules and 0 < n_positives < n_rows:
        rate = n_positives / n_rows
        z_score = (F.col("positives") - F.col("total") * rate) / F.sqrt(
            F.col("total") * rate * (1 - rate)
        )
        candidates = find_frequent_subgroups(
            profiles, factors, min_support, max_conditions
        )
        significant = candidates.filter(z_score >= min_z).withColumn(
            "text", format_conditions(factors)
        )
        best = significant.orderBy(z_score.desc(), "n_conditions", "text").first()
        if best is None:
            break
        conditions = {name: best[name] for name in factors if best[name] is not None}
        rules.append(build_rule(conditions, best.text, best.total, best.positives))
        profiles = profiles.filter(~rules[-1].applies())
        n_rows = n_rows - best.total
        n_positives = n_positives - best.positives
    return [*rules, build_rule({}, "everyone else", n_rows, n_positives)]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``rule_no`` and ``tier`` of each row's first matching rule. The input must include ``age_band``."""
    rule_no = F.coalesce(
        *[
            F.when(rule.applies(), rule_no)
            for rule_no, rule in enumerate(rules, start=1)
        ]
    )
    return df.withColumns(
        {
            "rule_no": rule_no,
            "tier": F.element_at(F.lit([rule.tier for rule in rules]), rule_no),
        }
    )


def referral_rules(
    silver: DataFrame, cutoff: datetime, factors: Sequence[str] = RULE_FACTORS
) -> DataFrame:
    """Learn rules from the rows ingested before ``cutoff``, and evaluate each rule on the remaining rows."""
    labeled = drop_missing(silver, [OUTCOME]).withColumn(
        "later", F.col("ingested_at") >= timestamp_or_now(cutoff)
    )
    profiles = checkpoint_df(outcome_counts(labeled, ["later", *factors]))
    rules = learn_rules(profiles.filter("NOT later"), factors)
    rules_df = create_summary_df(
        silver.sparkSession,
        [
            (rule_no, rule.text, rule.tier, rule.total, rule.positives)
            for rule_no, rule in enumerate(rules, start=1)
        ],
        "rule_no int, conditions string, tier string, total bigint, positives bigint",
    )
    test_counts = rollup_counts(
        apply_rules(profiles.filter("later"), rules), ["rule_no"], prefix="later_"
    )
    rates = {
        f"{prefix}rate": F.try_divide(f"{prefix}positives", f"{prefix}total")
        for prefix in ("", "later_")
    }
    return (
        rules_df.join(test_counts, "rule_no", "left")
        .fillna(0)
        .withColumns(rates)
        .orderBy("rule_no")
    )
