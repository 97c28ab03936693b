import numpy as np
import pandas as pd
import pytest
from cellcohort.models.decision_tree import fit_decision_tree
from cellcohort.operators.features import CLINICAL_FEATURES, with_folds
from cellcohort.plans.prediction import build_forest_samples
from cellcohort.queries import prediction
from cellcohort.queries.prediction_sql import FEATURE_MATRIX
from cellcohort.sources.tables import read_sheet
from tests import brute_force
from tests.studies import sheet_row, write_study
from tests.support import assert_same_rows, records, run_sql, tuples

FEATURES = list(CLINICAL_FEATURES)


@pytest.fixture(scope="module")
def planted(spark):
    """Return an imbalanced dataset whose label depends nonlinearly on two of the seven features."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(1500, 7)), columns=FEATURES)
    signal = (pdf.b_cell.abs() > 1) & (pdf.age > -0.5)
    pdf["label"] = (signal ^ (rng.random(1500) < 0.05)).astype(int)
    pdf["sample"], pdf["fold"] = [f"s{i}" for i in range(1500)], np.arange(1500) % 5
    return spark.createDataFrame(pdf)


def test_constant_features_give_even_odds_and_zero_importance(spark, tmp_path):
    responses = ["yes"] * 10 + ["no"] * 40 + [None]
    sheet = [sheet_row(f"s{i}", response=value) for i, value in enumerate(responses)]
    study = write_study(tmp_path, sample_sheet=sheet)
    expected = [
        (name, 0.0, position) for position, name in enumerate(sorted(FEATURES), 1)
    ]
    assert tuples(prediction.forest_feature_importance(spark, study)) == expected
    (scored,) = prediction.score_unassessed_samples(spark, study).collect()
    assert scored.probability == pytest.approx(0.5, abs=0.05)


def test_skips_training_when_class_is_missing_or_too_small(spark, tmp_path_factory):
    sheet = [sheet_row(f"s{i}", (i, 5, 5, 5, 5)) for i in range(20)]
    sheet.append(sheet_row("open", response=None))
    single_class_study = write_study(tmp_path_factory.mktemp("one"), sample_sheet=sheet)
    assert prediction.forest_feature_importance(spark, single_class_study).isEmpty()
    assert prediction.score_unassessed_samples(spark, single_class_study).isEmpty()
    assert tuples(prediction.model_comparison(spark, single_class_study)) == [
        ("delta", None, None, None, None),
        ("forest", "cross_validation", 20, None, None),
        ("logistic", "holdout", 20, None, None),
    ]
    sheet += [sheet_row(f"n{i}", response="no") for i in range(4)]
    small_class_study = write_study(tmp_path_factory.mktemp("tiny"), sample_sheet=sheet)
    assert prediction.forest_response_model(spark, small_class_study).isEmpty()


def test_skips_training_when_sheet_is_empty(spark, built_studies):
    assert prediction.forest_cross_validation(spark, built_studies["empty"]).isEmpty()


def test_binned_forest_matches_exact_split_trees(spark, medium_study):
    features_sql = FEATURE_MATRIX.replace("AND response IS NOT NULL", "")
    pdf = (
        pd.DataFrame(run_sql(medium_study, features_sql))
        .dropna(subset=FEATURES)
        .sort_values("sample")
    )
    train = pdf.dropna(subset="label")
    unassessed = pdf[pdf.response.isna()]
    x = train[FEATURES].to_numpy()
    y = train.label.to_numpy(int)
    probabilities, importances = brute_force.forest(
        x, y, unassessed[FEATURES].to_numpy()
    )

    scored = (
        prediction.score_unassessed_samples(spark, medium_study)
        .orderBy("sample")
        .toPandas()
    )
    assert scored["sample"].tolist() == unassessed["sample"].tolist()
    assert np.abs(scored.probability - probabilities).mean() < 0.02
    assert (scored.prediction == (scored.probability > 0.5)).all()
    expected = [
        {"feature": name, "importance": value}
        for name, value in zip(FEATURES, importances.tolist())
    ]
    actual = prediction.forest_feature_importance(spark, medium_study)
    assert_same_rows(actual.drop("position"), expected, near=0.04)


def assert_cv_matches_exact_split_trees(spark, study, tolerance):
    pdf = with_folds(build_forest_samples(read_sheet(spark, study))).toPandas()
    pdf, expected = pdf.sort_values("sample"), []
    for fold in range(5):
        train = pdf[pdf.fold != fold]
        test = pdf[pdf.fold == fold]
        x = train[FEATURES].to_numpy()
        y = train.label.to_numpy()
        probabilities, _ = brute_force.forest(x, y, test[FEATURES].to_numpy())
        expected.append(
            brute_force.roc_auc_and_average_precision(test.label, probabilities)
        )
    actual = (
        prediction.forest_cross_validation(spark, study).toPandas().sort_values("fold")
    )
    assert actual.positives.tolist() == pdf.groupby("fold").label.sum().tolist()
    means = actual[["mean_roc_auc", "mean_pr_auc"]]
    assert np.allclose(means, np.mean(expected, axis=0), atol=tolerance)
    assert np.allclose(actual.std_roc_auc, actual.roc_auc.std(ddof=0))


def test_cross_validation_matches_exact_split_trees(spark, medium_study):
    assert_cv_matches_exact_split_trees(spark, medium_study, 0.01)


@pytest.mark.parametrize("responders", [slice(-42, None), slice(0, 42)])
def test_detects_responders_in_tail_of_feature_distribution(
    spark, tmp_path, responders
):
    rng = np.random.default_rng(4)
    counts = rng.integers(500, 9000, (6000, 5))
    ages = rng.integers(20, 80, 6000).tolist()
    responses = np.full(6000, "no", object)
    responses[np.argsort(counts[:, 0] / counts.sum(axis=1))[responders]] = "yes"
    sheet = [
        sheet_row(f"s{i}", row, age=ages[i], sex="MF"[i % 2], response=responses[i])
        for i, row in enumerate(counts.tolist())
    ]
    study = write_study(tmp_path, sample_sheet=sheet)
    assert_cv_matches_exact_split_trees(spark, study, 0.03)


def test_decision_tree_matches_exhaustive_search(spark, study):
    pdf = pd.DataFrame(
        run_sql(study, FEATURE_MATRIX), columns=[*FEATURES, "label"]
    ).dropna()
    expected = brute_force.decision_tree(
        dict(pdf[FEATURES].items()), pdf.label.to_numpy(int)
    )
    assert_same_rows(prediction.response_decision_tree(spark, study), expected)


def test_tied_splits_use_first_feature_and_identical_rows_are_not_split(spark):
    pdf = pd.DataFrame(
        {"b": [1, 2, 3, 3, 3], "a": [9, 8, 7, 7, 7], "label": [1, 0, 1, 1, 0]}
    )
    actual = fit_decision_tree(spark.createDataFrame(pdf), ["b", "a"], max_depth=40)
    assert tuples(actual.select("node", "feature", "threshold", "n_yes", "n_no")) == [
        (1, "a", 8.5, 3, 2),
        (2, "a", 7.5, 2, 2),
        (3, None, None, 1, 0),
        (4, None, None, 2, 1),
        (5, None, None, 0, 1),
    ]


def test_model_comparison_matches_individual_model_metrics(spark, built_studies):
    study = built_studies["awkward"]
    candidates = records(prediction.forest_response_model(spark, study))
    (best,) = [row for row in candidates if row["is_best"]]
    hyperparams = ("max_depth", "min_leaf", "min_split", "trees")
    assert len({tuple(row[name] for name in hyperparams) for row in candidates}) == 108
    assert best == min(
        candidates, key=lambda row: (-row["mean_roc_auc"], *map(row.get, hyperparams))
    )

    scores = {
        row["model"]: row for row in records(prediction.model_comparison(spark, study))
    }
    test = (
        prediction.logistic_response_model(spark, study)
        .where("split = 'test'")
        .toPandas()
    )
    roc_auc, pr_auc = brute_force.roc_auc_and_average_precision(
        test.label, test.probability
    )
    assert scores["logistic"]["roc_auc"] == pytest.approx(roc_auc)
    assert scores["forest"]["roc_auc"] == pytest.approx(best["mean_roc_auc"])
    assert scores["delta"]["pr_auc"] == pytest.approx(
        scores["forest"]["pr_auc"] - pr_auc
    )
