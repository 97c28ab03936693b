"""Streaming jobs over incoming sheet rows.

Rows have no timestamp and can be redelivered at any time, so these jobs keep state without a
watermark. Each job filters and projects its input before the stateful operator.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from cellcohort.models.logistic import LogisticModel, fit_logistic, probability
from cellcohort.models.saved import load_model, model_file, to_json
from cellcohort.operators.cohorts import PBMC_SAMPLES, TRIAL, Trial
from cellcohort.operators.enrolment import per_measure
from cellcohort.operators.features import response_label, stored_features
from cellcohort.operators.frequencies import as_percentages, wide_frequencies
from cellcohort.operators.inference import with_welch_test
from cellcohort.operators.reshape import join_samples_with_subjects
from cellcohort.operators.summaries import compute_arm_moments
from cellcohort.schemas import (
    FREQUENCIES,
    POPULATIONS,
    SHEET_TO_STORE_COLUMNS,
    SUBJECT_ATTRIBUTES,
)
from cellcohort.sources.store import Store
from cellcohort.streaming.dedupe import deduplicate_stream
from cellcohort.streaming.sinks import LiveTable, StreamFolder
from cellcohort.workspace import materialize, create_parameter_table


def append_frequencies(sheet: DataFrame, folder: StreamFolder) -> LiveTable:
    """Append the five ``frequencies`` of each distinct row with a non-null sample id."""
    deduped_df = deduplicate_stream(sheet.dropna(subset="sample"))
    return folder.append(FREQUENCIES.name, wide_frequencies(deduped_df))


def monitor_response(sheet: DataFrame, folder: StreamFolder) -> LiveTable:
    """Maintain ``response_monitor``: Welch's t-test per condition, treatment and population."""
    keys = ["condition", "treatment", "population"]
    cohort = PBMC_SAMPLES.labelled().with_known("sample", "condition", "treatment")
    deduped_df = deduplicate_stream(sheet.where(cohort.predicate()))
    frequency_df = wide_frequencies(
        deduped_df, carry=["condition", "treatment", "response"]
    )
    welch_df = with_welch_test(
        compute_arm_moments(frequency_df.dropna(subset="percentage"), keys)
    )
    result_df = welch_df.select(
        *keys, "n_yes", "n_no", "mean_yes", "mean_no", "p_value"
    )
    return folder.upsert("response_monitor", result_df, keys)


def track_baseline(
    sheet: DataFrame, folder: StreamFolder, trial: Trial = TRIAL
) -> LiveTable:
    """Maintain ``baseline_breakdown``: distinct counts of samples per project, subjects per
    response and subjects per sex."""
    baseline_df = sheet.where(
        trial.baseline.with_known("sample", "subject").predicate()
    )
    ids = {name: col(name) for name in ("sample_id", "subject_id")}
    deduped_df = deduplicate_stream(
        per_measure(baseline_df.withColumnsRenamed(SHEET_TO_STORE_COLUMNS), **ids)
    )
    keys = ["measure", "group_value"]
    counts_df = deduped_df.groupBy(keys).agg(count("*").alias("n"))
    return folder.upsert("baseline_breakdown", counts_df, keys)


def flag_subject_conflicts(sheet: DataFrame, folder: StreamFolder) -> LiveTable:
    """Maintain ``subject_conflicts``: subject attributes with more than one distinct value.

    Null counts as a value. Each subject's rows are aggregated into value sets before the shuffle.
    """

    def summarize_attribute(attribute: str):
        values = sort_array(collect_set(col(attribute).cast("string")))
        distinct_count = size(values) + F.max(isnull(attribute)).cast("bigint")
        name_col = lit(attribute).alias("attribute")
        return struct(
            name_col, distinct_count.alias("versions"), values.alias("seen_values")
        )

    conflicts_df = (
        sheet.dropna(subset="subject")
        .groupBy("subject")
        .agg(array(*map(summarize_attribute, SUBJECT_ATTRIBUTES)).alias("details"))
        .select("subject", inline("details"))
        .where(col("versions") > 1)
    )
    return folder.upsert("subject_conflicts", conflicts_df, ["subject", "attribute"])


def train_on_store(store: Store, trial: Trial = TRIAL) -> LogisticModel | None:
    """Fit the logistic model on the store's labelled samples of the trial."""
    labelled_df = join_samples_with_subjects(store).where(
        trial.treated.labelled().predicate()
    )
    label_df = labelled_df.select("sample_id", response_label())
    return fit_logistic(
        materialize(stored_features(store.cell_counts).join(label_df, "sample_id"))
    )


def score_arrivals(
    sheet: DataFrame, store: Store, folder: StreamFolder, trial: Trial = TRIAL
) -> LiveTable:
    """Append the predicted response probability of each distinct treated row to ``scores``.

    The model is trained on the store on the first run and saved as ``model.json``; later runs
    reuse it, so all scores are comparable. If the store lacks a class, no input is consumed.
    """
    spark = sheet.sparkSession
    if not model_file(spark, folder.root).exists():
        trained_model = train_on_store(store, trial)
        if trained_model is None:
            empty_df = create_parameter_table(
                spark, [], "sample string, probability double"
            )
            return LiveTable([], lambda: empty_df)
        model_file(spark, folder.root).publish_text(to_json(trained_model))
    model = load_model(spark, folder.root)
    deduped_df = deduplicate_stream(
        sheet.where(trial.treated.with_known("sample").predicate())
    )
    features_df = as_percentages(deduped_df).dropna(subset=list(POPULATIONS))
    return folder.append("scores", features_df.select("sample", probability(model)))
