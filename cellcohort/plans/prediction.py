"""Jobs that predict treatment response from cell frequencies.

Each job takes the sheet and an optional ``saved`` frequency table of precomputed percentages.
Trained models are saved alongside their results for use by :func:`.scoring.score_sheet`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnull, lit

from cellcohort.models import logistic
from cellcohort.models.forest import (
    ForestModel,
    ForestSettings,
    fit_forest,
    importance_table,
)
from cellcohort.models.forest_search import GRID, cross_validate
from cellcohort.models.saved import save_model
from cellcohort.models.training_set import TrainingSet
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.features import (
    CLINICAL,
    CLINICAL_FEATURES,
    complete_features,
    with_folds,
    with_group_folds,
    with_split,
)
from cellcohort.operators.frequencies import SavedFrequencies
from cellcohort.operators.metrics import (
    classification_report,
    probability_metrics,
    with_prediction,
)
from cellcohort.schemas import POPULATIONS
from cellcohort.sources.outputs import OutputFolder
from cellcohort.workspace import (
    run_concurrently,
    materialize,
    create_parameter_table,
    scratch_scope,
)


def predict(
    model: logistic.LogisticModel | ForestModel | None, samples: DataFrame
) -> DataFrame:
    """Add the response ``probability`` and ``prediction``; return no rows if ``model`` is None."""
    if model is None:
        return with_prediction(
            samples.where(lit(False)).select("*", logistic.probability(None))
        )
    return with_prediction(model.with_probability(samples))


def build_logistic_samples(
    sheet: DataFrame,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return labelled samples of any sample type that have a percentage for every population."""
    cohort = trial.treated.labelled()
    return materialize(
        complete_features(sheet, cohort, "label", features=populations, saved=saved)
    )


def build_forest_samples(
    sheet: DataFrame,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return labelled analysis samples that have an age and a percentage for every population."""
    cohort = trial.compared
    features = [*populations, *CLINICAL]
    return materialize(
        complete_features(sheet, cohort, "label", features=features, saved=saved)
    )


def train_logistic_with_holdout(
    samples: DataFrame, features: Sequence[str] = POPULATIONS
) -> tuple[logistic.LogisticModel | None, DataFrame]:
    """Train with an 80/20 train/test split; return the model and predictions for all samples."""
    split_samples = materialize(with_split(samples))
    model = logistic.fit_logistic(
        split_samples.where(col("split") == "train"), features
    )
    scored = split_samples.select(
        "sample", "split", "label", logistic.probability(model)
    )
    return model, with_prediction(scored)


def held_out(predictions: DataFrame) -> DataFrame:
    return predictions.where(col("split") == "test")


@scratch_scope()
def run_logistic(
    sheet: DataFrame,
    output_dir: str,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Train the baseline logistic regression. Writes ``predictions`` and ``coefficients``, plus
    ``metrics`` and ``classification_report`` for the test set."""
    spark = sheet.sparkSession
    samples = build_logistic_samples(sheet, saved, trial, populations)
    model, predictions = train_logistic_with_holdout(samples, populations)
    save_model(spark, output_dir, model)
    return write_logistic_report(
        predictions, logistic.coefficient_table(spark, model), output_dir
    )


def write_logistic_report(
    predictions: DataFrame, coefficients: DataFrame, output_dir: str
) -> OutputFolder:
    """Write a model's results and evaluate it on the held-out test set."""
    outputs = OutputFolder(output_dir)
    test_df = held_out(outputs.parquet("predictions", predictions))
    run_concurrently(
        test_df.sparkSession,
        lambda: outputs.report("metrics", probability_metrics(test_df)),
        lambda: outputs.report(
            "classification_report", classification_report(test_df), "line"
        ),
        lambda: outputs.report("coefficients", coefficients, "position"),
    )
    return outputs


@scratch_scope()
def run_forest(
    sheet: DataFrame,
    output_dir: str,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    grid: Sequence[ForestSettings] = GRID,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Tune the random forest by grid search. Writes all ``candidates``, the best candidate's
    ``folds``, and its feature ``importances`` after refitting on all samples.

    The same folds are used for model selection and evaluation, so scores are slightly optimistic.
    """
    spark = sheet.sparkSession
    samples = materialize(
        with_folds(build_forest_samples(sheet, saved, trial, populations))
    )
    training_set = TrainingSet.of(samples, [*populations, *CLINICAL])
    search = cross_validate(training_set, grid, refit=True)
    best_model = search.refitted
    save_model(spark, output_dir, best_model)
    class_sizes = [training_set.training_sizes().tolist()]
    class_sizes_df = create_parameter_table(
        spark, class_sizes, "negatives bigint, positives bigint"
    )
    outputs = OutputFolder(output_dir)
    run_concurrently(
        spark,
        lambda: outputs.report("cohort", class_sizes_df),
        lambda: outputs.report("candidates", search.candidate_table(spark)),
        lambda: outputs.report("folds", search.fold_table(spark), "fold"),
        lambda: outputs.report(
            "importances", importance_table(spark, best_model), "position"
        ),
    )
    return outputs


def compare_models(
    sheet: DataFrame,
    output_dir: str,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    grid: Sequence[ForestSettings] = GRID,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Run both jobs in the ``logistic`` and ``forest`` subfolders and write ``model_metrics``.

    The jobs differ in cohort, features and evaluation protocol, so the ``delta`` row is only a
    rough comparison.
    """
    spark = sheet.sparkSession
    outputs = OutputFolder(output_dir)

    def evaluate_logistic() -> list:
        job_outputs = run_logistic(
            sheet, outputs.path("logistic"), saved, trial, populations
        )
        metrics = job_outputs["metrics"].first()
        return [job_outputs["predictions"].count(), metrics.roc_auc, metrics.pr_auc]

    def evaluate_forest() -> list:
        job_outputs = run_forest(
            sheet, outputs.path("forest"), saved, trial, grid, populations
        )
        mean_aucs = job_outputs["folds"].agg(avg("roc_auc"), avg("pr_auc")).first()
        return [sum(job_outputs["cohort"].first()), *mean_aucs]

    logistic_metrics, forest_metrics = run_concurrently(
        spark, evaluate_logistic, evaluate_forest
    )
    deltas = [
        None if None in pair else pair[1] - pair[0]
        for pair in zip(logistic_metrics[1:], forest_metrics[1:])
    ]
    metrics_df = create_parameter_table(
        spark,
        [
            ("logistic", "holdout", *logistic_metrics),
            ("forest", "cross_validation", *forest_metrics),
            ("delta", None, None, *deltas),
        ],
        "model string, protocol string, samples bigint, roc_auc double, pr_auc double",
    )
    outputs.csv("model_metrics", metrics_df.coalesce(1))
    return outputs


@scratch_scope()
def validate_by_subject(
    sheet: DataFrame,
    output_dir: str,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    populations: Sequence[str] = POPULATIONS,
) -> OutputFolder:
    """Cross-validate the logistic model with folds grouped by subject to prevent data leakage.

    Writes the out-of-fold ``predictions`` and per-fold ``metrics``.
    """
    cohort = trial.treated.labelled().with_known("subject")
    samples = materialize(
        complete_features(
            sheet, cohort, "subject", "label", features=populations, saved=saved
        )
    )
    samples_with_folds = materialize(with_group_folds(samples, "subject"))
    scored = logistic.out_of_fold_probabilities(samples_with_folds, populations)
    outputs = OutputFolder(output_dir)
    outputs.parquet("predictions", scored.drop(*populations))
    outputs.report(
        "metrics", probability_metrics(outputs["predictions"], ["fold"]), "fold"
    )
    return outputs


def score_unassessed(
    sheet: DataFrame,
    saved: SavedFrequencies | None = None,
    trial: Trial = TRIAL,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a random forest and score samples with a null response; empty if a class is missing."""
    extra_cols = ("subject", "response", "label")
    samples = materialize(
        complete_features(
            sheet, trial.sampled, *extra_cols, features=CLINICAL_FEATURES, saved=saved
        )
    )
    forest = fit_forest(TrainingSet.of(samples.dropna(subset="label")), settings)
    scored = predict(forest, samples.where(isnull("response")))
    return scored.select("sample", "subject", "probability", "prediction")
