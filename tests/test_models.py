"""Tests for fitted models against row-level reference implementations, estimating equations and holdout data."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenmart.execution import create_summary_df
from screenmart.models import answers, classifiers, logistic, odds, rules
from screenmart.plans.silver import to_silver
from screenmart.queries import models
from screenmart.queries.base import TRAINING_END, clean_screenings, current_submissions
from screenmart.queries.definitions import expand_includes, load_sql_definition
from screenmart.screening import ANSWERS
from screenmart.sources.inputs import read_input
from tests.comparing import row_multiset, run_duckdb
from tests.made_up import make_df, make_screening


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def answer_matrix(data_dir):
    return (
        run_duckdb(load_sql_definition("fully_answered"), data_dir)
        .select(ANSWERS)
        .to_pandas()
        .to_numpy()
    )


def answer_table(spark, patterns):
    return create_summary_df(
        spark, patterns, ", ".join(f"{answer} int" for answer in ANSWERS)
    )


def mean_log_loss(rows):
    losses = [
        -positives * math.log(prob) - negatives * math.log(1 - prob)
        for positives, negatives, prob in rows
    ]
    return sum(losses) / sum(positives + negatives for positives, negatives, _ in rows)


def test_raking_matches_row_level_reference(spark, tables):
    factors = ["age_band", "gender", "region_name"]
    census = (
        run_duckdb("FROM census_margins WHERE adults > 0", tables)
        .to_pandas()
        .set_index(["factor", "category"])
    )
    sample = run_duckdb(
        expand_includes("FROM {{banded_screenings}} JOIN countries USING (country)"),
        tables,
    ).to_pandas()
    for factor in factors:
        sample = sample[sample[factor].isin(census.loc[factor].index)].assign(
            weight=1.0
        )
    for _ in range(100):
        for factor in factors:
            adults = census.loc[factor].adults[sample[factor].unique()]
            targets = adults / adults.sum() * len(sample)
            sample.weight *= sample[factor].map(
                targets / sample.groupby(factor).weight.sum()
            )
    sample["yes"] = sample.is_positive.eq(True)
    cells = sample.groupby(factors).agg(
        n=("yes", "size"), yes=("yes", "sum"), weight=("weight", "first")
    )
    expected = {
        key: pytest.approx(values, rel=1e-6) for key, *values in cells.itertuples()
    }
    assert {
        row[:3]: row[3:] for row in models.raking_weights(spark, tables).collect()
    } == expected

    rates = {row[:2]: row[2:] for row in models.weighted_rates(spark, tables).collect()}
    for key, group in {
        ("overall", "everyone"): sample,
        ("gender", "f"): sample[sample.gender == "f"],
    }.items():
        weighted_rate = np.average(group.yes, weights=group.weight)
        effective_n = group.weight.sum() ** 2 / (group.weight**2).sum()
        assert rates[key] == pytest.approx(
            (len(group), group.yes.mean(), weighted_rate, effective_n)
        )


def test_odds_ratios_maximise_penalised_likelihood(spark, tables):
    training_sql = expand_includes(
        "FROM {{silver_clean}} WHERE age IS NOT NULL AND is_positive IS NOT NULL"
    )
    rows = run_duckdb(training_sql, tables).to_pylist()
    flags = ["family_history", "born_with_jaundice", "used_app_before"]
    base_features = [
        [1, (row["age"] - 30) / 10, row["gender"] == "f", row["respondent"] == "Self"]
        for row in rows
    ]
    design_matrix = np.hstack(
        [base_features, [[bool(row[flag]) for flag in flags] for row in rows]]
    )
    fitted = models.adjusted_odds_ratios(spark, tables).collect()
    assert [row.term for row in fitted] == [
        "intercept",
        "age_decades",
        "female",
        "self_reported",
        *flags,
    ]
    assert {row.n for row in fitted} == {len(rows)}
    coefficients = np.log([row.odds_ratio for row in fitted])
    residuals = np.array([row["is_positive"] for row in rows]) - 1 / (
        1 + np.exp(-design_matrix @ coefficients)
    )
    assert residuals @ design_matrix == pytest.approx(coefficients, abs=1e-8)


def test_odds_ratios_stay_finite_under_perfect_separation(spark):
    rows = [
        make_screening(day=day, austim=flag, class_asd=flag, age="100")
        for flag in ("yes", "no")
        for day in range(500)
    ]
    ratios = dict(
        odds.adjusted_odds_ratios(to_silver(make_df(spark, "screening_raw", rows)))
        .drop("n")
        .collect()
    )
    assert 100 < ratios["family_history"] < 10_000
    assert ratios["used_app_before"] == 1


def test_easiness_reproduces_observed_item_totals(spark, tables):
    matrix = answer_matrix(tables)
    matrix = matrix[(matrix.sum(1) > 0) & (matrix.sum(1) < 10)]
    items = models.item_difficulty(spark, tables).collect()
    assert [row[:3] for row in items] == [
        (item_no, len(matrix), n_yes)
        for item_no, n_yes in enumerate(matrix.sum(0), start=1)
    ]
    easiness = [row.easiness for row in items]
    expected = np.zeros(10)
    for score, n_rows in Counter(matrix.sum(1)).items():
        weights = {
            subset: math.prod(easiness[item] for item in subset)
            for subset in combinations(range(10), score)
        }
        for subset, weight in weights.items():
            expected[list(subset)] += n_rows * weight / sum(weights.values())
    assert expected == pytest.approx(matrix.sum(0), rel=1e-9)
    assert math.prod(easiness) == pytest.approx(1)


def test_easiness_is_null_when_items_are_perfectly_separated(spark):
    one_hot = np.eye(5, dtype=int).tolist()
    patterns = [[*row, 0, 0, 0, 0, 0] for row in one_hot] + [
        [1, 1, 1, 1, 1, *row] for row in one_hot
    ]
    assert {
        row.easiness
        for row in answers.item_difficulty(answer_table(spark, patterns)).collect()
    } == {None}
    connected_df = answer_table(spark, [*patterns, [0] * 9 + [1]])
    assert None not in {
        row.easiness for row in answers.item_difficulty(connected_df).collect()
    }


def test_latent_classes_match_row_level_expectation_maximisation(spark, tables):
    matrix, priors, item_probs = (
        answer_matrix(tables),
        np.array([0.5, 0.5]),
        np.repeat([[0.3], [0.7]], 10, axis=1),
    )
    for _ in range(1_000):
        posteriors = priors * np.exp(
            matrix @ np.log(item_probs.T) + (1 - matrix) @ np.log(1 - item_probs.T)
        )
        posteriors /= posteriors.sum(1, keepdims=True)
        priors, item_probs = (
            posteriors.mean(0),
            (matrix.T @ posteriors / posteriors.sum(0)).T,
        )
    expected = [
        (k + 1, item + 1, priors[k], item_probs[k, item])
        for k in range(2)
        for item in range(10)
    ]
    assert np.array(models.answer_classes(spark, tables).collect()) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_latent_classes_handle_constant_answers(spark):
    fitted = answers.answer_classes(answer_table(spark, [[1] * 9 + [0]] * 3)).collect()
    assert [row.chance_yes for row in fitted] == ([1.0] * 9 + [0.0]) * 2


def test_models_handle_empty_input(spark, empty_tables):
    assert {
        row[1:] for row in models.adjusted_odds_ratios(spark, empty_tables).collect()
    } == {(1.0, 0)}
    assert row_multiset(
        models.item_difficulty(spark, empty_tables).drop("item_no")
    ) == {(0, 0, None): 10}
    assert [
        row.conditions for row in models.referral_rules(spark, empty_tables).collect()
    ] == ["everyone else"]
    for query in (
        models.raking_weights,
        models.answer_classes,
        models.diagnosis_classifier,
    ):
        assert query(spark, empty_tables).collect() == []


def test_profile_classifier_beats_baseline_and_reproduces_scores_after_reload(
    spark, warehouse, medium_tables
):
    scored_df, metrics = classifiers.profile_classifier(
        warehouse, clean_screenings(spark, medium_tables), TRAINING_END
    )
    assert metrics["log_loss"] == pytest.approx(
        mean_log_loss([row[-3:] for row in scored_df.collect()])
    )
    assert metrics["log_loss"] < 0.93 * metrics["baseline_log_loss"]
    model = classifiers.load_model(warehouse, classifiers.PROFILE_MODEL)
    assert row_multiset(
        logistic.score(model, scored_df.drop("probability"))
    ) == row_multiset(scored_df)


def test_rare_category_gets_its_own_coefficient(spark):
    counts = [("Common", 20_000, 179_900), ("Rare", 90, 10)]
    outcomes_df = create_summary_df(
        spark, counts, "country string, positives bigint, negatives bigint"
    )
    model, _ = logistic.train(outcomes_df, logistic.Features({}, ["country"]))
    probs = dict(
        logistic.score(
            model, create_summary_df(spark, zip(["rare!", "Unseen"]), "country string")
        ).collect()
    )
    assert probs["rare!"] > 0.6 and probs["Unseen"] == pytest.approx(0.1, abs=0.01)


def test_fit_raises_on_non_convergence(spark, small_tables, monkeypatch):
    monkeypatch.setattr(answers, "_MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(odds, "_MAX_STEPS", 1)
    for query in (models.item_difficulty, models.adjusted_odds_ratios):
        with pytest.raises(ArithmeticError, match="did not converge"):
            query(spark, small_tables)


def test_probabilities_are_independent_of_holdout_labels_and_partitioning(
    spark, strained, warehouse, awkward_tables
):
    def predict_probabilities(silver_df):
        scored_df = classifiers.profile_classifier(
            warehouse, silver_df, TRAINING_END
        ).scored
        return {row[:8]: row.probability for row in scored_df.collect()}

    flipped_label = F.col("is_positive") != (
        F.col("ingested_at") >= F.lit(TRAINING_END)
    )
    baseline = predict_probabilities(clean_screenings(spark, awkward_tables))
    assert baseline == predict_probabilities(
        clean_screenings(strained, awkward_tables).withColumn(
            "is_positive", flipped_label
        )
    )
    assert baseline and all(0 < prob < 1 for prob in baseline.values())


def test_diagnosis_classifier_beats_baselines(spark, warehouse, medium_tables):
    submissions_df = current_submissions(spark, medium_tables)
    assessments_df = read_input(spark, medium_tables, "assessments")
    scored_df, metrics = classifiers.diagnosis_classifier(
        warehouse, submissions_df, assessments_df, TRAINING_END
    )
    rows = scored_df.collect()
    holdout_sql = expand_includes(
        "FROM {{assessment_links}} WHERE submission_id IS NOT NULL AND assessed_at >= '2025-07-01'"
    )
    assert sorted(row.assessment_id for row in rows) == sorted(
        run_duckdb(holdout_sql, medium_tables)[0].to_pylist()
    )
    pos_probs, neg_probs = (
        np.array([row.probability for row in rows if row.confirmed is label])
        for label in (True, False)
    )
    assert metrics["roc_area"] == pytest.approx(
        (np.sign(pos_probs[:, np.newaxis] - neg_probs).mean() + 1) / 2
    )
    assert metrics["roc_area"] > metrics["baseline_roc_area"] - 0.03
    assert metrics["log_loss"] < 0.9 * metrics["baseline_log_loss"]


def test_learn_rules_finds_only_the_injected_high_risk_profile(spark):
    cells = [
        (a, b, 1_000, 700 if a == "x" and b else 100)
        for a in ("x", "y", None)
        for b in (True, False)
    ]
    profiles_df = create_summary_df(
        spark, cells, "a string, b boolean, total bigint, positives bigint"
    )
    learned_rules = rules.learn_rules(profiles_df, ["a", "b"])
    assert [(rule.text, rule.tier, rule.total) for rule in learned_rules] == [
        ("a=x & b=true", "high", 1_000),
        ("everyone else", "routine", 5_000),
    ]
    assert row_multiset(
        rules.apply_rules(profiles_df, learned_rules).select("rule_no", "tier")
    ) == {(1, "high"): 1, (2, "routine"): 5}


def test_referral_tiers_generalise_to_holdout_data(spark, medium_tables):
    rule_stats = models.referral_rules(spark, medium_tables).toPandas()
    labelled = run_duckdb(
        expand_includes("FROM {{silver_clean}} WHERE is_positive IS NOT NULL"),
        medium_tables,
    )
    assert rule_stats.total.sum() + rule_stats.later_total.sum() == labelled.num_rows
    tiers = rule_stats.groupby("tier").sum()
    rates = tiers.later_positives / tiers.later_total
    assert rates["high"] > rates["medium"] > rates["routine"]
    assert rates["high"] > 2 * rates["routine"]
