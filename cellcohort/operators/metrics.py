"""Binary classification metrics for scores and predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cellcohort.operators import balance
from cellcohort.operators.ranks import BUCKET_COLUMN, running_totals, bucket_by_value
from cellcohort.workspace import materialize


def count_labels_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    label: Column,
    is_materialized: bool = False,
) -> DataFrame:
    """Count ``tied_positives`` and ``tied_negatives`` per group and distinct score (``threshold``).

    Most scores are distinct, so map-side aggregation would buffer a task's entire input. Only hot
    scores are pre-aggregated; the rest are repartitioned into tasks of bounded size. This takes
    several scans, so the scores are materialized unless ``is_materialized`` says ``df`` already is.
    """
    group_keys = [*keys, "threshold"]
    is_positive = col("is_positive")
    is_hot = col("is_crowded")

    def count_labels(subset: DataFrame) -> DataFrame:
        return subset.groupBy(group_keys).agg(
            count_if(is_positive).alias("tied_positives"),
            count_if(~is_positive).alias("tied_negatives"),
        )

    columns = [*keys, col(score_col).alias("threshold"), label.alias("is_positive")]
    scored = df.dropna(subset=score_col).select(columns)
    scored = scored if is_materialized else materialize(scored)
    if (row_count := scored.count()) <= balance.ROWS_PER_TASK:
        return count_labels(scored)
    flagged = balance.flag_hot_keys(scored, "threshold")
    non_hot = flagged.where(~is_hot).repartition(
        balance.task_count(df.sparkSession, row_count), *group_keys
    )
    return count_labels(non_hot).unionByName(count_labels(flagged.where(is_hot)))


def sweep_thresholds(label_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative label counts per group in descending threshold order.

    Adds the threshold's ``position``, the ``true_positives`` and ``false_positives`` at or above
    it, and the group's ``positives`` and ``negatives``. Groups may be of any size. A threshold's
    counts may span several rows only if the result is used for :func:`curve_areas`.
    """
    order = desc("threshold")
    measures = {
        "position": lit(1),
        "true_positives": col("tied_positives"),
        "false_positives": col("tied_negatives"),
    }
    bucketed = bucket_by_value(materialize(label_counts), "threshold").withColumn(
        BUCKET_COLUMN, -col(BUCKET_COLUMN)
    )
    sweep = running_totals(bucketed, keys, [order], with_ties=True, **measures).drop(
        BUCKET_COLUMN
    )
    renames = {
        "true_positives_total": "positives",
        "false_positives_total": "negatives",
    }
    return sweep.withColumnsRenamed(renames).drop("position_total")


def concordant_pairs() -> Column:
    """Count concordant (positive, negative) pairs in a threshold sweep, weighting ties by 0.5."""
    concordant = col("tied_positives").cast("double") * (
        col("negatives") - col("false_positives")
    )
    concordant_or_tied = col("tied_negatives").cast("double") * col("true_positives")
    return F.sum(concordant + concordant_or_tied) / 2


def tie_term() -> Column:
    """Sum t^3 - t over a sweep's ties of size t. This correction lowers a rank test's variance."""
    ties = (col("tied_positives") + col("tied_negatives")).cast("double")
    return F.sum((ties - 1) * ties * (ties + 1)).alias("tie_term")


def _precision() -> Column:
    return col("true_positives") / (col("true_positives") + col("false_positives"))


def threshold_curves(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curves of a sweep, with one point per threshold."""
    return sweep.select(
        *keys,
        "position",
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "positives").alias("recall"),
        try_divide("false_positives", "negatives").alias("false_positive_rate"),
        _precision().alias("precision"),
    )


def curve_areas(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` and ``pr_auc`` per group of a sweep. Both are null if a class is empty.

    ``pr_auc`` is the step-wise average precision, not the trapezoid area that MLlib reports.
    """
    positives = coalesce(F.max("positives"), lit(0))
    negatives = coalesce(F.max("negatives"), lit(0))
    precision_sum = when(negatives > 0, F.sum(col("tied_positives") * _precision()))
    return sweep.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs(), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        try_divide(precision_sum, positives).alias("pr_auc"),
    )


def probability_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`curve_areas` for a ``probability`` column against a 0/1 ``label`` column."""
    label_counts = count_labels_by_score(scored, keys, "probability", col("label") == 1)
    return curve_areas(sweep_thresholds(label_counts, keys), keys)


def with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))


def calibration(
    scored: DataFrame, keys: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute ``predicted`` and ``observed`` positive rates per non-empty probability ``bin``."""
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return scored.groupBy(*keys, bin_index.alias("bin")).agg(
        count("*").alias("samples"),
        avg("probability").alias("predicted"),
        avg("label").alias("observed"),
    )


def with_fold_summary(fold_metrics: DataFrame) -> DataFrame:
    """Add the mean and population standard deviation of both AUCs across folds to each row."""
    all_folds = Window.partitionBy()
    return fold_metrics.withColumns(
        {
            f"{name}_{metric}": statistic(metric).over(all_folds)
            for metric in ("roc_auc", "pr_auc")
            for name, statistic in (("mean", avg), ("std", stddev_pop))
        }
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Report precision, recall and F1 per ``label``, plus accuracy and averages.

    Expects a 0/1 ``prediction`` column. A zero denominator yields 0. The report is empty if there
    are no predictions.
    """
    classes = (0, 1)
    count_names = ("support", "predicted", "correct")
    label = col("label")
    prediction = col("prediction")
    confusion = scored.dropna(subset="prediction").agg(
        *(count_if(label == c).alias(f"support_{c}") for c in classes),
        *(count_if(prediction == c).alias(f"predicted_{c}") for c in classes),
        *(
            count_if((label == c) & (prediction == c)).alias(f"correct_{c}")
            for c in classes
        ),
    )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    def compute_metrics(
        support: Column, predicted: Column, correct: Column
    ) -> dict[str, Column]:
        return {
            "precision": safe_divide(correct, predicted),
            "recall": safe_divide(correct, support),
            "f1": safe_divide(2 * correct, support + predicted),
        }

    neg_counts, pos_counts = (
        {name: col(f"{name}_{c}") for name in count_names} for c in classes
    )
    totals = {name: neg_counts[name] + pos_counts[name] for name in count_names}

    def average_metrics(neg_weight: Column, pos_weight: Column) -> dict[str, Column]:
        neg_metrics = compute_metrics(**neg_counts)
        pos_metrics = compute_metrics(**pos_counts)
        return {
            name: safe_divide(
                neg_metrics[name] * neg_weight + pos_metrics[name] * pos_weight,
                neg_weight + pos_weight,
            )
            for name in neg_metrics
        }

    report = {
        "0": compute_metrics(**neg_counts) | neg_counts,
        "1": compute_metrics(**pos_counts) | pos_counts,
        "accuracy": compute_metrics(**totals) | totals,
        "macro avg": average_metrics(lit(1), lit(1)) | totals,
        "weighted avg": average_metrics(neg_counts["support"], pos_counts["support"])
        | totals,
    }
    rows = [
        struct(
            lit(line).alias("line"),
            *(expr.alias(name) for name, expr in columns.items()),
        )
        for line, columns in report.items()
    ]
    return confusion.where(totals["support"] > 0).select(inline(array(*rows)))
