"""Jobs that apply fitted models to unseen samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cellcohort.models.forest import ForestModel, ForestSettings, fit_forest
from cellcohort.models.logistic import LogisticModel, fit_logistic
from cellcohort.models.pca import PrincipalComponents
from cellcohort.models.saved import load_model
from cellcohort.models.subtypes import Subtypes
from cellcohort.models.training_set import TrainingSet
from cellcohort.operators.cohorts import TRIAL, Trial
from cellcohort.operators.features import CLINICAL_FEATURES, complete_features
from cellcohort.operators.metrics import calibration, probability_metrics
from cellcohort.operators.reshape import rebuild_sheet
from cellcohort.plans.prediction import build_forest_samples, predict
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import Store
from cellcohort.workspace import run_concurrently, scratch_scope


def score_sheet(
    sheet: DataFrame,
    model_dir: str,
    output_dir: str,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
) -> DataFrame:
    """Score the trial's samples with a saved model and write ``scored_samples``.

    Response models output a probability and a prediction, PCA outputs component scores, and subtype
    models assign the nearest cluster. Samples need the model's features, but not a response.
    """
    model = load_model(sheet.sparkSession, model_dir)
    if model is None:
        raise ValueError(
            f"the job that wrote {model_dir} had too few samples to fit a model"
        )
    cohort = trial.treated if isinstance(model, LogisticModel) else trial.sampled
    features = (model if isinstance(model, ForestModel) else model.scaler).features
    samples = complete_features(
        sheet, cohort, "subject", features=features, saved=saved
    )
    match model:
        case LogisticModel() | ForestModel():
            scored = predict(model, samples)
        case PrincipalComponents():
            scored = model.scores(samples, "subject")
        case Subtypes():
            scored = model.place(samples)
    return OutputFolder(output_dir).parquet("scored_samples", scored.drop(*features))


def _exclude_subjects_and_samples(sheet: DataFrame, store: Store) -> Store:
    """Return the store without the subjects and samples that appear in ``sheet``."""

    def anti_join(df: DataFrame, key: str, sheet_col: str) -> DataFrame:
        return df.join(
            sheet.select(col(sheet_col).alias(key)).distinct(), key, "left_anti"
        )

    subjects = anti_join(store.subjects, "subject_id", "subject")
    return Store(
        subjects, anti_join(store.samples, "sample_id", "sample"), store.cell_counts
    )


@scratch_scope()
def validate_on_store(
    sheet: DataFrame,
    store: Store,
    output_dir: str,
    saved: DataFrame | None = None,
    trial: Trial = TRIAL,
    settings: ForestSettings = ForestSettings(),
) -> OutputFolder:
    """Train both response models on the sheet and evaluate them on unseen subjects from the store.

    The models share the same training and test sets, so their scores are directly comparable.
    Writes ``predictions``, ``metrics`` and ``calibration`` for each ``model``.
    """
    spark = sheet.sparkSession
    holdout_store = _exclude_subjects_and_samples(
        sheet.where(trial.compared.predicate()), store
    )
    train_df, test_df = run_concurrently(
        spark,
        lambda: build_forest_samples(sheet, saved, trial),
        lambda: build_forest_samples(rebuild_sheet(holdout_store), trial=trial),
    )
    logistic, forest = run_concurrently(
        spark,
        lambda: fit_logistic(train_df),
        lambda: fit_forest(TrainingSet.of(train_df), settings),
    )

    def score_test_set(
        name: str, model: LogisticModel | ForestModel | None
    ) -> DataFrame:
        return (
            predict(model, test_df)
            .select(lit(name).alias("model"), "*")
            .drop(*CLINICAL_FEATURES)
        )

    predictions = score_test_set("logistic", logistic).union(
        score_test_set("forest", forest)
    )
    outputs = OutputFolder(output_dir)
    scored = outputs.parquet("predictions", predictions)
    run_concurrently(
        spark,
        lambda: outputs.report("metrics", probability_metrics(scored, ["model"])),
        lambda: outputs.report("calibration", calibration(scored, ["model"])),
    )
    return outputs
