"""DuckDB SQL equivalents of the queries in :mod:`.comparisons` that need no tail probability."""

from cellcohort.queries.shared_sql import (
    COMPARISON_FILTER,
    ALL_POPULATIONS,
    TIME_COLUMN,
    arm_moments_sql,
    cohort_values_sql,
    round_sql,
)

_COMPARISON_VALUES = cohort_values_sql(COMPARISON_FILTER)

_EFFECT_SIZE_EXPRS = f"""
    {round_sql("mean_yes - mean_no", 3)} AS absolute_diff,
    {round_sql("(mean_yes - mean_no) / nullif(mean_no, 0) * 100", 2)} AS percent_change"""

EFFECT_SIZES = f"""
    SELECT population, mean_no AS no, mean_yes AS yes, {_EFFECT_SIZE_EXPRS}
    FROM {ALL_POPULATIONS} LEFT JOIN {arm_moments_sql(_COMPARISON_VALUES, "population")} USING (population)"""

EFFECT_SIZES_OVER_TIME = f"""
    SELECT *, {_EFFECT_SIZE_EXPRS} FROM {arm_moments_sql(_COMPARISON_VALUES, f"{TIME_COLUMN}, population")}
    WHERE {TIME_COLUMN} IS NOT NULL"""

THRESHOLD_CURVES = f"""
    SELECT population, row_number() OVER downwards AS position, threshold,
           (sum(yes) OVER downwards)::BIGINT AS true_positives,
           (sum(no) OVER downwards)::BIGINT AS false_positives,
           true_positives / nullif(sum(yes) OVER whole, 0) AS recall,
           false_positives / nullif(sum(no) OVER whole, 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS precision
    FROM (SELECT population, percentage AS threshold,
                 count(*) FILTER (response = 'yes') AS yes, count(*) FILTER (response = 'no') AS no
          FROM {_COMPARISON_VALUES} GROUP BY ALL)
    WINDOW whole AS (PARTITION BY population),
           downwards AS (PARTITION BY population ORDER BY threshold DESC)"""

MARKER_RANKING = f"""
    WITH steps AS (
        SELECT *, lag(recall, 1, 0) OVER curve AS last_recall,
               lag(false_positive_rate, 1, 0) OVER curve AS last_rate
        FROM ({THRESHOLD_CURVES}) WINDOW curve AS (PARTITION BY population ORDER BY position)
    ), areas AS (
        SELECT population, coalesce(max(true_positives), 0) AS positives,
               coalesce(max(false_positives), 0) AS negatives,
               sum((false_positive_rate - last_rate) * (recall + last_recall) / 2) AS roc_auc,
               if(negatives > 0, sum((recall - last_recall) * precision), NULL) AS average_precision
        FROM {ALL_POPULATIONS} LEFT JOIN steps USING (population) GROUP BY population)
    SELECT *, row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 12) DESC, population)::INT
              AS position
    FROM areas"""
