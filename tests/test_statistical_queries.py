"""Check query p-values, normal quantiles and estimates against brute-force implementations."""

import math
from itertools import product

import numpy as np
import pytest

from cellcohort.queries import cohorts, comparisons, distributions, frequencies, streams
from cellcohort.queries import shared_sql as sql
from cellcohort.queries.frequencies_sql import STORED_FREQUENCIES
from cellcohort.schemas import POPULATIONS
from tests import brute_force
from tests.support import assert_same_rows, group_rows, records, run_sql

STORED_VALUES = f"""(
    FROM ({STORED_FREQUENCIES}) JOIN samples ON sample = sample_id JOIN subjects USING (subject_id)
    WHERE percentage IS NOT NULL)"""


def group_by_population(rows: list[dict]) -> dict[tuple, list[dict]]:
    return {(name,): [] for name in POPULATIONS} | group_rows(rows, "population")


def percentages(rows: list[dict], response: str | None = None) -> list[float]:
    matching_rows = [row for row in rows if response in (None, row["response"])]
    return [row["percentage"] for row in matching_rows if row["percentage"] is not None]


def compared(groups: dict[tuple, list[dict]], keys: list[str], test_fn) -> list[dict]:
    results = []
    for key, rows in groups.items():
        yes = percentages(rows, "yes")
        no = percentages(rows, "no")
        sizes = {"n_yes": len(yes), "n_no": len(no)}
        means = {"mean_yes": brute_force.mean(yes), "mean_no": brute_force.mean(no)}
        results.append(dict(zip(keys, key)) | sizes | means | test_fn(yes, no))
    return results


def apply_fdr_correction(results: list[dict]) -> list[dict]:
    q_values = brute_force.q_values([result["p_value"] for result in results])
    return [
        result | {"q_value": q, "significant": None if q is None else q < 0.05}
        for result, q in zip(results, q_values)
    ]


def assert_matches_expected(result_df, expected: list[dict]) -> None:
    projected_rows = [
        {name: row[name] for name in result_df.columns} for row in expected
    ]
    assert_same_rows(result_df, projected_rows, rel=1e-7, near=1e-300)


def build_expected_report(rows: list[dict]) -> list[dict]:
    mw_results, welch_results = (
        apply_fdr_correction(
            compared(group_by_population(rows), ["population"], test_fn)
        )
        for test_fn in (brute_force.mann_whitney, brute_force.welch)
    )
    return [
        {
            "population": mw["population"],
            "mw_p_value": mw["p_value"],
            "mw_q_value": mw["q_value"],
            "significant_mw_fdr": mw["significant"],
            "welch_p_value": welch["p_value"],
            "welch_q_value": welch["q_value"],
        }
        for mw, welch in zip(mw_results, welch_results)
    ]


@pytest.fixture
def arm_values(study) -> list[dict]:
    return run_sql(study, sql.cohort_values_sql(sql.COMPARISON_FILTER))


@pytest.fixture
def pooled_values(study) -> dict[str, list[float]]:
    groups = group_by_population(
        run_sql(study, sql.cohort_values_sql(sql.ANALYSIS_FILTER))
    )
    return {name: percentages(rows) for (name,), rows in groups.items()}


def test_welch_t_test(spark, study, arm_values):
    expected = compared(
        group_by_population(arm_values), ["population"], brute_force.welch
    )
    assert_matches_expected(comparisons.welch_t_test(spark, study), expected)


def test_mann_whitney_u(spark, study, arm_values):
    expected = compared(
        group_by_population(arm_values), ["population"], brute_force.mann_whitney
    )
    assert_matches_expected(comparisons.mann_whitney_u(spark, study), expected)


def test_levene_test(spark, study, arm_values):
    expected = compared(
        group_by_population(arm_values), ["population"], brute_force.levene
    )
    verdicts = {
        None: "Insufficient data",
        True: "Equal Variance",
        False: "Unequal Variance",
    }
    for row in expected:
        row["verdict"] = verdicts[None if row["w"] is None else row["p_value"] > 0.05]
    assert_matches_expected(comparisons.levene_test(spark, study), expected)


def test_shapiro_wilk(spark, study, pooled_values):
    verdicts = {None: None, True: "Normal", False: "Non-Normal"}
    expected = []
    for name, values in pooled_values.items():
        row = {"population": name, "n": len(values), **brute_force.shapiro_wilk(values)}
        row["verdict"] = verdicts[None if row["w"] is None else row["p_value"] > 0.05]
        expected.append(row | {"calibrated": 3 <= len(values) <= 5000})
    assert_matches_expected(distributions.shapiro_wilk(spark, study), expected)


def test_normal_qq(spark, study, pooled_values):
    expected = []
    for name, values in (
        (name, sorted(observed)) for name, observed in pooled_values.items() if observed
    ):
        n = len(values)
        levels = [(position - 0.3175) / (n + 0.365) for position in range(1, n + 1)]
        levels[0], levels[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        normal_quantiles = [
            brute_force.STANDARD_NORMAL.inv_cdf(level) for level in levels
        ]
        fit = dict(
            zip(
                ["slope", "intercept"], np.polyfit(normal_quantiles, values, 1).tolist()
            )
        )
        fit |= {
            "population": name,
            "r": float(np.corrcoef(normal_quantiles, values)[0, 1]),
        }
        for position, (x, y) in enumerate(zip(normal_quantiles, values), 1):
            expected.append(
                fit | {"position": position, "normal_quantile": x, "percentage": y}
            )
    assert_same_rows(distributions.normal_qq(spark, study), expected)


def test_response_comparison(spark, study, arm_values):
    assert_matches_expected(
        comparisons.response_comparison(spark, study), build_expected_report(arm_values)
    )


def test_treatment_response_screen(spark, study):
    family_keys = ["condition", "treatment", "sample_type"]
    groups = group_rows(
        run_sql(study, sql.cohort_frequencies_sql(sql.LABELLED_FILTER)), *family_keys
    )
    expected = [
        dict(zip(family_keys, key)) | row
        for key, rows in groups.items()
        if None not in key
        for row in build_expected_report(rows)
    ]
    assert_matches_expected(
        comparisons.treatment_response_screen(spark, study), expected
    )


def test_project_visit_fdr_screen(spark, study, arm_values):
    keys = ["project", sql.TIME_COLUMN, "population"]
    groups = {
        key: rows
        for key, rows in group_rows(arm_values, *keys).items()
        if None not in key
    }
    results = [
        row for row in compared(groups, keys, brute_force.mann_whitney) if row["method"]
    ]
    assert_matches_expected(
        comparisons.project_visit_fdr_screen(spark, study),
        apply_fdr_correction(results),
    )


def test_panel_response_screen(spark, study):
    groups = group_rows(
        run_sql(study, f"FROM {STORED_VALUES} WHERE {sql.COMPARISON_FILTER}"),
        "population",
    )
    expected = apply_fdr_correction(
        compared(groups, ["population"], brute_force.mann_whitney)
    )
    assert_matches_expected(comparisons.panel_response_screen(spark, study), expected)


def test_subject_level_comparison(spark, study, arm_values):
    subject_means = [
        rows[0] | {"percentage": brute_force.mean(percentages(rows))}
        for key, rows in group_rows(
            arm_values, "subject", "response", "population"
        ).items()
        if None not in key
    ]
    expected = apply_fdr_correction(
        compared(group_by_population(subject_means), ["population"], brute_force.welch)
    )
    assert_matches_expected(
        comparisons.subject_level_comparison(spark, study), expected
    )


def test_effect_size_intervals(spark, study, arm_values):
    valid_rows = [row for row in arm_values if row["subject"] is not None]
    expected = []
    for (population,), rows in group_rows(valid_rows, "population").items():
        arms, subjects = zip(
            *((row["response"] == "yes", row["subject"]) for row in rows)
        )
        diff, std_error = brute_force.clustered_slope(arms, percentages(rows), subjects)
        margin = std_error * brute_force.STANDARD_NORMAL.inv_cdf(0.975)
        interval = {
            "difference": diff,
            "std_error": std_error,
            "low": diff - margin,
            "high": diff + margin,
        }
        expected.append(
            {"population": population, "subjects": len(set(subjects))} | interval
        )
    assert_same_rows(
        comparisons.effect_size_intervals(spark, study), expected, near=1e-9
    )


def test_project_adjusted_comparison(spark, study, arm_values):
    valid_rows = [row for row in arm_values if row["project"] is not None]
    expected = []
    for (population,), rows in group_rows(valid_rows, "population").items():
        projects = group_rows(rows, "project").values()
        arms = [
            (percentages(project_rows, "yes"), percentages(project_rows, "no"))
            for project_rows in projects
        ]
        strata = [
            (yes, no) for yes, no in arms if yes and no and len(set(yes + no)) > 1
        ]
        m, n, u = np.array(
            [
                (*map(len, stratum), brute_force.u_statistic(*stratum))
                for stratum in strata
            ]
        ).T
        win_share = float(np.average(u / m / n, weights=m * n / (m + n + 1)))
        sizes = {"strata": len(strata), "n_yes": int(m.sum()), "n_no": int(n.sum())}
        test_result = brute_force.van_elteren(strata)
        expected.append(
            {"population": population, "win_share": win_share} | sizes | test_result
        )
    result_df = comparisons.project_adjusted_comparison(spark, study)
    assert_same_rows(result_df, apply_fdr_correction(expected), rel=1e-7)


def test_paired_change_test(spark, study, arm_values):
    keys = ["response", sql.TIME_COLUMN, "population"]
    visits = group_rows(arm_values, "subject", *keys).items()
    means = {key: np.mean(percentages(rows)) for key, rows in visits if None not in key}
    changes = {}
    for (subject, response, time, population), follow_up in means.items():
        baseline = means.get((subject, response, 0, population))
        if (
            time > 0
            and baseline is not None
            and (change := np.round(follow_up - baseline, 9))
        ):
            changes.setdefault((response, time, population), []).append(change)
    results = [
        dict(zip(keys, key)) | brute_force.signed_rank(changes[key]) for key in changes
    ]
    assert_same_rows(
        comparisons.paired_change_test(spark, study),
        apply_fdr_correction(results),
        rel=1e-7,
    )


def test_stream_response_monitor(spark, study):
    keys = ["condition", "treatment", "population"]
    values_sql = f"""
        FROM {sql.wide_frequencies_sql(sql.DISTINCT_ROWS)}
        WHERE {sql.DASHBOARD_FILTER} AND {sql.LABELLED_FILTER} AND percentage IS NOT NULL"""
    expected = compared(
        group_rows(run_sql(study, values_sql), *keys), keys, brute_force.welch
    )
    assert_matches_expected(streams.stream_response_monitor(spark, study), expected)


def test_approximate_quartiles_stay_within_rank_error_bound(spark, study):
    keys = ["project", "population"]
    groups = group_rows(
        run_sql(study, sql.cohort_values_sql("project IS NOT NULL")), *keys
    )
    actual = group_rows(
        records(distributions.approx_project_quartiles(spark, study)), *keys
    )
    assert actual.keys() == groups.keys()
    for key, (row,) in actual.items():
        values = sorted(percentages(groups[key]))
        n = row["n"]
        assert (n, row["min"], row["max"]) == (len(values), values[0], values[-1])
        for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n) + 1, n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approximate_density_matches_exact_kde_within_tolerance(spark, study):
    keys = ["condition", "treatment", "population"]
    groups = group_rows(
        run_sql(study, sql.cohort_values_sql(sql.DASHBOARD_FILTER)), *keys
    )
    curves = group_rows(
        records(distributions.approx_density_curves(spark, study)), *keys
    )
    assert curves.keys() == {
        key for key, rows in groups.items() if len(set(percentages(rows))) > 1
    }
    for key, curve in curves.items():
        curve.sort(key=lambda row: row["point"])
        values = np.array(percentages(groups[key]))
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        exact = (
            np.exp(-(((grid - values[:, None]) / bandwidth) ** 2) / 2).mean(axis=0)
            / bandwidth
            / math.tau**0.5
        )
        assert np.allclose(
            [(row["x"], row["bandwidth"]) for row in curve],
            [(point, bandwidth) for point in grid],
        )
        density = np.array([row["density"] for row in curve])
        assert (
            density.min() >= 0 and np.abs(density - exact).max() <= 0.001 * exact.max()
        )


def test_approximate_auc_stays_within_error_bound(spark, study):
    keys = ["condition", "treatment", "population"]
    values = run_sql(
        study,
        f"FROM {STORED_VALUES} WHERE {sql.DASHBOARD_FILTER} AND {sql.LABELLED_FILTER}",
    )
    expected = []
    for key, rows in group_rows(values, *keys).items():
        if (yes := percentages(rows, "yes")) and (no := percentages(rows, "no")):
            auc = brute_force.u_statistic(yes, no) / len(yes) / len(no)
            sizes = {"positives": len(yes), "negatives": len(no)}
            expected.append(dict(zip(keys, key)) | sizes | {"roc_auc": auc})
    assert_same_rows(comparisons.approx_marker_auc(spark, study), expected, near=0.004)


def test_approximate_cohort_sizes_stay_within_five_percent(spark, study):
    dimensions = cohorts.FILTER_DIMENSIONS
    members = {}
    for key, rows in group_rows(
        run_sql(study, "FROM sample_sheet"), *dimensions
    ).items():
        for filters in product(*({value, None} for value in key)):
            members.setdefault(filters, []).extend(rows)
    actual = group_rows(records(cohorts.approx_cohort_sizes(spark, study)), *dimensions)
    assert actual.keys() == members.keys()
    for key, (row,) in actual.items():
        assert row["sheet_rows"] == len(members[key])
        for name in ("sample", "subject"):
            distinct_ids = {member[name] for member in members[key]} - {None}
            assert row[f"{name}s"] == pytest.approx(len(distinct_ids), rel=0.05)


def test_panel_matrix_contains_all_stored_frequencies(spark, study):
    long_rows = run_sql(study, STORED_FREQUENCIES)
    matrix_df = frequencies.panel_feature_matrix(spark, study)
    populations = [name.removesuffix(" (2)") for name in matrix_df.columns[1:]]
    assert set(populations) == {row["population"] for row in long_rows}
    assert populations == sorted(populations, key=str.lower)
    assert len({name.lower() for name in matrix_df.columns}) == len(matrix_df.columns)
    actual = {
        sample: dict(zip(populations, values))
        for sample, *values in matrix_df.collect()
    }
    assert actual == {
        sample: dict.fromkeys(populations)
        | {row["population"]: row["percentage"] for row in rows}
        for (sample,), rows in group_rows(long_rows, "sample").items()
    }
