"""Test ranks, quantiles, statistical tests and metrics on known examples and degenerate groups."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, when

from cellcohort.operators import (
    adjusted,
    features,
    inference,
    longitudinal,
    metrics,
    ranks,
    summaries,
)
from cellcohort.operators.quantiles import hazen, linear, quantiles
from cellcohort.operators.reshape import to_long, to_wide
from cellcohort.operators.sketches import approximate_cohort_sizes, approximate_roc_auc
from cellcohort.schemas import COUNT_COLUMNS, SAMPLE_SHEET
from cellcohort.workspace import create_parameter_table
from tests import brute_force
from tests.studies import sheet_row
from tests.support import create_df, records, tuples

TWO_SAMPLE_CASES = {
    "untied": ([19, 22, 16, 29, 24], [20, 11, 17, 12]),
    "tied": ([1, 2, 2, 3, 5], [2, 3, 3, 6, 9, 9]),
    "nine each": (range(9), np.arange(9) + 2.5),
    "one arm": ([1, 2, 3], []),
    "single value": ([4], [1, 2, 7]),
    "all equal": ([0.1] * 7, [0.1] * 3),
    "two constants": ([0.1] * 7, [0.3] * 3),
    "one constant": ([0.1] * 7, [0.3, 0.5, 0.6]),
    "two pairs": ([0.1, 0.7], [0.2, 1.3]),
    "signed zeros": ([0.0, -0.0, 1], [-0.0, -1, 0.0]),
}


def create_long_format_df(spark, groups: dict):
    rows = [
        (group, response, float(value), f"{response} {index}")
        for group, arms in groups.items()
        for response, arm in zip(("yes", "no"), arms)
        for index, value in enumerate(arm)
    ]
    schema = "g string, response string, percentage double, sample string"
    return create_parameter_table(spark, rows, schema)


def collect_by_group(df) -> dict[str, dict]:
    return {row.pop("g"): row for row in records(df)}


@pytest.mark.parametrize(
    "operator, plain, worked",
    [
        (inference.welch_t_test, brute_force.welch, (0.0567509, 0.0989536)),
        (inference.levene_test, brute_force.levene, (0.951532, 0.0750173)),
        (inference.mann_whitney_u, brute_force.mann_whitney, (0.111111, 0.11305)),
    ],
)
def test_two_sample_tests_on_small_and_degenerate_groups(
    spark, operator, plain, worked
):
    groups = TWO_SAMPLE_CASES | {
        f"{name} swapped": arms[::-1] for name, arms in TWO_SAMPLE_CASES.items()
    }
    actual = collect_by_group(operator(create_long_format_df(spark, groups), ["g"]))
    assert (actual["untied"]["p_value"], actual["tied"]["p_value"]) == pytest.approx(
        worked, rel=1e-5
    )
    for name, (yes, no) in groups.items():
        expected = plain(list(yes), list(no))
        assert {column: actual[name][column] for column in expected} == pytest.approx(
            expected
        ), name


def test_stratified_rank_test_controls_for_lab_confounding(spark):
    labs = {"high": ([11, 12, 13] * 9, [11, 12, 13]), "low": ([1, 2, 3], [1, 2, 3] * 9)}
    labs |= {"one arm": ([50, 60], []), "all equal": ([5], [5, 5])}
    values_df = create_long_format_df(spark, labs).withColumn(
        "population", lit("b_cell")
    )
    assert inference.mann_whitney_u(values_df, ["population"]).first().p_value < 1e-6
    stratified_df = adjusted.stratified_rank_test(values_df, ["population"], ["g"])
    assert tuples(stratified_df) == [("b_cell", 2, 30, 30, 0.5, 0.0, 1.0)]


def test_duplicate_samples_do_not_narrow_confidence_intervals(spark):
    values_df = create_long_format_df(spark, TWO_SAMPLE_CASES).withColumnRenamed(
        "sample", "subject"
    )
    baseline = collect_by_group(adjusted.difference_intervals(values_df, ["g"]))
    pending_df = values_df.withColumns(
        {"response": lit("pending"), "subject": lit("another")}
    )
    actual = collect_by_group(
        adjusted.difference_intervals(
            values_df.union(values_df).union(pending_df), ["g"]
        )
    )
    assert baseline.keys() == TWO_SAMPLE_CASES.keys() - {"one arm", "single value"}
    assert actual == {name: pytest.approx(row) for name, row in baseline.items()}


@pytest.mark.parametrize(
    "groups, expected",
    [
        (
            {"a": ([0] * 30, [0] * 10), "b": ([0] * 10, [0] * 30)},
            (80, 1, 20.0, 7.744216e-6, 0.5),
        ),
        ({"a": ([0], [0])}, (2, 0, None, None, None)),
        ({"a": ([0], []), "b": ([0], [])}, (2, 1, None, None, None)),
    ],
)
def test_independence_test_requires_two_groups_and_both_responses(
    spark, groups, expected
):
    result_df = inference.independence_test(create_long_format_df(spark, groups), "g")
    assert tuples(result_df) == [pytest.approx(expected)]


def test_q_values_use_cumulative_minimum_within_each_family(spark):
    families = {
        "a": [0.17, 0.005, 0.77, 0.47, 0.19],
        "b": [0.04, None, 0.04, 1.0, 0.0],
        "c": [None],
    }
    rows = [
        (name, index, p)
        for name, p_values in families.items()
        for index, p in enumerate(p_values)
    ]
    tests_df = create_parameter_table(
        spark, rows, "family string, at int, p_value double"
    )
    actual = [row[-1] for row in tuples(inference.with_q_values(tests_df, ["family"]))]
    assert actual[0] == actual[4] == pytest.approx(0.19 * 5 / 3)
    assert actual == pytest.approx(
        [q for p in families.values() for q in brute_force.q_values(p)]
    )


def test_pooled_q_values_handle_tied_p_values(spark):
    p_values = np.r_[np.random.default_rng(0).random(2000) ** 3, [0.2] * 1000].tolist()
    tests_df = create_parameter_table(
        spark, enumerate([*p_values, None]), "test int, p_value double"
    )
    actual = [
        row.q_value
        for row in sorted(inference.with_pooled_q_values(tests_df).collect())
    ]
    assert actual == pytest.approx(brute_force.q_values(p_values), rel=1e-12)
    assert len(set(actual[2000:])) == 1 and all(
        p <= q <= 1 for p, q in zip(p_values, actual)
    )


@pytest.mark.parametrize("rule", [linear, hazen])
def test_quantiles_are_exact(spark, rule):
    rng = np.random.default_rng(1)
    groups = {str(n): rng.normal(size=n) for n in (1, 2, 3, 4, 5, 1000)}
    groups |= {
        "ties": rng.integers(4, size=3000),
        "narrow": 1 + rng.random(500) * 1e-12,
    }
    levels = {"least": 0.0, "low": 0.1, "q1": 0.25, "median": 0.5, "greatest": 1.0}
    values_df = create_long_format_df(
        spark, {name: [values] for name, values in groups.items()}
    )
    actual = collect_by_group(quantiles(values_df, ["g"], levels, rule=rule))
    for name, group_values in groups.items():
        expected = np.quantile(
            group_values, list(levels.values()), method=rule.__name__
        )
        assert list(actual[name].values()) == pytest.approx(
            [len(group_values), *expected], abs=1e-14
        )


def test_salting_spreads_skewed_value_across_buckets(spark):
    skewed_value = when(col("id") < 10_000, 12_345.0).otherwise(col("id"))
    bucketed_df = ranks.bucket_with_salting(
        spark.range(20_000).withColumn("x", skewed_value), "x", col("id")
    )
    ranked_pdf = (
        ranks.with_row_number(bucketed_df, [], ["x"]).toPandas().sort_values("position")
    )
    assert ranked_pdf.position.tolist() == list(range(1, 20_001))
    assert ranked_pdf.x.is_monotonic_increasing
    assert ranked_pdf[
        ranks.BUCKET_COLUMN
    ].value_counts().max() < 2 * 20_000 / ranks.bucket_count(bucketed_df)


def test_probability_metrics_match_known_values(spark):
    rows = [("mixed", 0, 0.1), ("mixed", 0, 0.4), ("mixed", 1, 0.35), ("mixed", 1, 0.8)]
    rows += [("tied", 0, 0.5), ("tied", 1, 0.5), ("one class", 1, 0.2)]
    scored_df = create_parameter_table(
        spark, rows, "g string, label int, probability double"
    )
    assert tuples(metrics.probability_metrics(scored_df, ["g"])) == [
        ("mixed", 2, 2, 0.75, pytest.approx(5 / 6)),
        ("one class", 1, 0, None, None),
        ("tied", 1, 1, 0.5, 0.5),
    ]


def test_classification_report_handles_class_with_no_predictions(spark):
    scored_df = create_parameter_table(
        spark, [(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int"
    )
    expected = {
        "0": (0.75, 1.0, 6 / 7, 3, 4, 3),
        "1": (0.0, 0.0, 0.0, 1, 0, 0),
        "accuracy": (0.75, 0.75, 0.75, 4, 4, 3),
        "macro avg": (0.375, 0.5, 3 / 7, 4, 4, 3),
        "weighted avg": (0.5625, 0.75, 9 / 14, 4, 4, 3),
    }
    actual = {
        label: tuple(values)
        for label, *values in metrics.classification_report(scored_df).collect()
    }
    assert actual == {
        label: pytest.approx(values) for label, values in expected.items()
    }


def test_effect_sizes_use_unrounded_means(spark):
    groups = {"a": ([10, 10, 15], [15]), "zero": ([1], [0]), "one arm": ([1], [])}
    effects_df = summaries.effect_sizes(create_long_format_df(spark, groups), ["g"])
    assert tuples(effects_df.select("g", "absolute_diff", "percent_change")) == [
        ("a", -3.333, -22.22),
        ("one arm", None, None),
        ("zero", 1.0, None),
    ]


@pytest.mark.parametrize("size, held_out", [(1, 1), (15, 3), (16, 4)])
def test_split_holds_out_20_percent_rounded_up(spark, size, held_out):
    samples_df = spark.range(size).select(col("id").cast("string").alias("sample"))
    assert features.with_split(samples_df).where("split = 'test'").count() == held_out


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    samples_df = spark.range(500).selectExpr(
        "lpad(id, 3, '0') AS sample", "int(id < 123) AS label"
    )
    assignments = tuples(features.with_folds(samples_df))
    assert assignments == tuples(
        features.with_folds(samples_df.orderBy(desc("sample")).repartition(7))
    )
    assert assignments != tuples(features.with_folds(samples_df, seed=18))
    assert np.bincount(np.diff([fold for *_, fold in assignments]) % 5).max() < 150


def test_to_wide_inverts_to_long_and_rejects_conflicting_values(spark):
    rows = [sheet_row("a", (1, None, 3, 4, 5)), sheet_row("b")]
    wide_df = create_df(spark, SAMPLE_SHEET, rows).select("sample", *COUNT_COLUMNS)
    long_df = to_long(wide_df, ["sample"], "count")
    assert tuples(to_wide(long_df.union(long_df), "sample", "count")) == tuples(wide_df)
    with pytest.raises(Exception, match="two values of"):
        to_wide(long_df.withColumn("sample", lit("a")), "sample", "count").collect()


def test_sketches_stay_within_error_bounds_after_compaction(spark):
    rng = np.random.default_rng(6)
    yes = rng.lognormal(-9, 2, 150_000)
    no = rng.lognormal(-10, 1, 150_000)
    yes[:50_000] = no[:60_000] = 5e-5
    values_pdf = pd.DataFrame(
        {"response": np.repeat(["yes", "no"], 150_000), "percentage": [*yes, *no]}
    )
    exact_auc = (
        values_pdf.percentage.rank()[: len(yes)].mean() - (len(yes) + 1) / 2
    ) / len(no)
    actual = approximate_roc_auc(spark.createDataFrame(values_pdf), []).first()
    assert actual.roc_auc == pytest.approx(exact_auc, abs=0.004)

    columns = ["string(id) AS sample", "string(id div 4) AS subject", "'M' AS sex"]
    sheet_df = spark.range(200_000).selectExpr(columns)
    sizes = approximate_cohort_sizes(sheet_df, ["sex"]).where("sex IS NULL").first()
    assert (sizes.samples, sizes.subjects) == pytest.approx((200_000, 50_000), rel=0.05)
    sizes_with_duplicates = approximate_cohort_sizes(
        sheet_df.union(sheet_df).repartition(5), ["sex"]
    ).first()
    assert (sizes_with_duplicates.samples, sizes_with_duplicates.subjects) == (
        sizes.samples,
        sizes.subjects,
    )


def test_small_sample_signed_rank_test_matches_exact_enumeration(spark):
    rng = np.random.default_rng(0)
    group_specs = product(range(1, 13), (4, 999))
    groups = [
        rng.integers(1, upper_bound, n) * rng.choice([-1, 1, 1], n)
        for n, upper_bound in group_specs
    ]
    rows = [
        (group_id, float(change))
        for group_id, changes in enumerate(groups)
        for change in changes
    ]
    changes_df = create_parameter_table(spark, rows, "g int, change double")
    result_df = longitudinal.signed_rank_test(changes_df, ["g"])
    for row, changes in zip(sorted(result_df.collect()), groups, strict=True):
        abs_ranks = brute_force.mid_ranks(np.abs(changes))
        rank_sums = np.array([*product((-1, 1), repeat=len(changes))]) @ abs_ranks
        assert row.p_value == np.mean(
            np.abs(rank_sums) >= abs(np.sign(changes) @ abs_ranks)
        )
        assert row.method == "exact"
