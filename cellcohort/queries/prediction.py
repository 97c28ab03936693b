"""Treatment response prediction: model inputs, the logistic baseline and the random forest."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.models.decision_tree import MAX_DEPTH, fit_decision_tree
from cellcohort.models.forest import ForestSettings, fit_forest, importance_table
from cellcohort.models.forest_search import cross_validate
from cellcohort.models.grouped_logistic import fit_per_group
from cellcohort.models.logistic import coefficient_table, fit_logistic
from cellcohort.models.training_set import TrainingSet
from cellcohort.operators import features, metrics
from cellcohort.operators.cohorts import ALL_SAMPLES, TRIAL, Trial
from cellcohort.operators.integrity import consistent_samples
from cellcohort.plans import prediction
from cellcohort.plans.panel import run_panel_logistic
from cellcohort.plans.scoring import validate_on_store
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.sources.tables import read_sheet
from cellcohort.workspace import materialize, scratch_dir


def _read_labels(spark: SparkSession, data_dir: str, trial: Trial) -> DataFrame:
    samples = consistent_samples(read_sheet(spark, data_dir), trial.compared)
    return materialize(samples.select("sample", features.response_label()))


def _compute_holdout_predictions(
    spark: SparkSession, data_dir: str, trial: Trial
) -> DataFrame:
    samples = prediction.build_logistic_samples(
        read_sheet(spark, data_dir), trial=trial
    )
    _, predictions = prediction.train_logistic_with_holdout(samples)
    return prediction.held_out(predictions)


def _run_store_validation(
    spark: SparkSession, data_dir: str, trial: Trial
) -> OutputFolder:
    sheet = read_sheet(spark, data_dir)
    store = Store.open(spark, data_dir)
    return validate_on_store(
        sheet, store, scratch_dir(spark, "validation"), trial=trial
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return the five percentages, age, male indicator and response for each analysis sample."""
    matrix = features.feature_matrix(read_sheet(spark, data_dir), trial.analysis)
    return matrix.select("sample", *features.CLINICAL_FEATURES, "response", "label")


def train_test_split(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return the logistic model's features and labels with an 80/20 train/test assignment."""
    samples = prediction.build_logistic_samples(
        read_sheet(spark, data_dir), trial=trial
    )
    return features.with_split(samples)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    trial: Trial = TRIAL,
    seed: int = features.FOLD_SEED,
) -> DataFrame:
    """Assign the labelled analysis samples to five folds, stratified by response."""
    return features.with_folds(_read_labels(spark, data_dir, trial), seed=seed)


def balanced_weights(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute a balanced class weight for each labelled analysis sample."""
    return features.with_balanced_weights(_read_labels(spark, data_dir, trial))


def logistic_response_model(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run the logistic job and return every sample's split, probability and prediction."""
    sheet = read_sheet(spark, data_dir)
    output_dir = scratch_dir(spark, "logistic")
    return prediction.run_logistic(sheet, output_dir, trial=trial)["predictions"]


def panel_response_model(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run the logistic job on the store's full panel and return every sample's prediction."""
    store = Store.open(spark, data_dir)
    output_dir = scratch_dir(spark, "panel")
    return run_panel_logistic(store, output_dir, trial)["predictions"]


def classification_report(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the logistic model's holdout precision, recall and F1 per class, with averages."""
    return metrics.classification_report(
        _compute_holdout_predictions(spark, data_dir, trial)
    )


def logistic_holdout_metrics(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute the logistic model's holdout ROC-AUC and average precision."""
    return metrics.probability_metrics(
        _compute_holdout_predictions(spark, data_dir, trial)
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Fit a logistic model on all labelled samples and rank populations by signed coefficient."""
    samples = prediction.build_logistic_samples(
        read_sheet(spark, data_dir), trial=trial
    )
    return coefficient_table(spark, fit_logistic(samples))


def subject_grouped_validation(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Return out-of-fold logistic probabilities from cross-validation grouped by subject."""
    sheet = read_sheet(spark, data_dir)
    output_dir = scratch_dir(spark, "validation")
    return prediction.validate_by_subject(sheet, output_dir, trial=trial)["predictions"]


def treatment_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate logistic model for each condition and treatment."""
    keys = ["condition", "treatment"]
    cohort = ALL_SAMPLES.labelled().with_known(*keys)
    samples = features.complete_features(
        read_sheet(spark, data_dir), cohort, *keys, "label"
    )
    return fit_per_group(materialize(samples.drop("sample")), keys)


def forest_response_model(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run the forest job and return each hyperparameter candidate's cross-validated ROC-AUC."""
    sheet = read_sheet(spark, data_dir)
    output_dir = scratch_dir(spark, "forest")
    return prediction.run_forest(sheet, output_dir, trial=trial)["candidates"]


def forest_cross_validation(
    spark: SparkSession,
    data_dir: str,
    trial: Trial = TRIAL,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute per-fold ROC-AUC and average precision for a forest with the given settings."""
    samples = prediction.build_forest_samples(read_sheet(spark, data_dir), trial=trial)
    training_set = TrainingSet.of(materialize(features.with_folds(samples)))
    return cross_validate(training_set, [settings]).fold_table(spark)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trial: Trial = TRIAL,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest with the given settings and rank its seven features by importance."""
    samples = prediction.build_forest_samples(read_sheet(spark, data_dir), trial=trial)
    return importance_table(spark, fit_forest(TrainingSet.of(samples), settings))


def score_unassessed_samples(
    spark: SparkSession,
    data_dir: str,
    trial: Trial = TRIAL,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the forest's predictions for treated samples whose response is not yet known."""
    return prediction.score_unassessed(
        read_sheet(spark, data_dir), trial=trial, settings=settings
    )


def response_decision_tree(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Fit an interpretable decision tree on the forest's features, using unbinned thresholds."""
    samples = prediction.build_forest_samples(read_sheet(spark, data_dir), trial=trial)
    return fit_decision_tree(samples, max_depth=max_depth)


def model_comparison(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Run both prediction jobs and compare metrics for the tuned forest and the logistic model."""
    sheet = read_sheet(spark, data_dir)
    output_dir = scratch_dir(spark, "models")
    return prediction.compare_models(sheet, output_dir, trial=trial)["model_metrics"]


def store_model_validation(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compute both models' ROC-AUC and average precision on unseen stored subjects."""
    return _run_store_validation(spark, data_dir, trial)["metrics"]


def model_calibration(
    spark: SparkSession, data_dir: str, trial: Trial = TRIAL
) -> DataFrame:
    """Compare predicted and observed response rates for both models on unseen stored subjects."""
    return _run_store_validation(spark, data_dir, trial)["calibration"]
