"""DuckDB SQL equivalents of the queries in :mod:`.distributions`."""

from cellcohort.queries.shared_sql import (
    ANALYSIS_FILTER,
    boxplot_stats_sql,
    cohort_frequencies_sql,
    cohort_values_sql,
    iqr_bounds_sql,
    round_sql,
)

_ANALYSIS_VALUES = cohort_values_sql(ANALYSIS_FILTER)
_VALUES_WITH_IQR_BOUNDS = iqr_bounds_sql(
    _ANALYSIS_VALUES, "population, response", "(n - 1) * p + 1"
)

GROUP_SUMMARIES = f"""
    SELECT population, response, count(percentage) AS count,
           {round_sql("avg(percentage)", 3)} AS mean, {round_sql("stddev_samp(percentage)", 3)} AS std,
           {round_sql("median(percentage)", 3)} AS median,
           {round_sql("min(percentage)", 3)} AS min, {round_sql("max(percentage)", 3)} AS max
    FROM {cohort_frequencies_sql(ANALYSIS_FILTER)} GROUP BY population, response"""

HISTOGRAMS = f"""
    WITH layout AS (
        SELECT population, count(*) AS n, max(percentage) - min(percentage) AS span,
               quantile_cont(percentage, 0.75) - quantile_cont(percentage, 0.25) AS iqr,
               least(span / (log2(n) + 1), greatest(2 * iqr / cbrt(n), span / (2 * sqrt(n)))) AS w,
               if(span = 0, 1, ceil(span / w))::INT AS k,
               min(percentage) - if(span = 0, 0.5, 0) AS low,
               max(percentage) + if(span = 0, 0.5, 0) AS high
        FROM {_ANALYSIS_VALUES} GROUP BY population
    ), bins AS (
        SELECT population, bin, bin = k - 1 AS is_last, low + bin * ((high - low) / k) AS bin_low,
               if(is_last, high, low + (bin + 1) * ((high - low) / k)) AS bin_high
        FROM (SELECT *, unnest(range(k))::INT AS bin FROM layout))
    SELECT b.population, bin, bin_low, bin_high, count(percentage) AS samples
    FROM bins b LEFT JOIN {_ANALYSIS_VALUES} v ON v.population = b.population
         AND percentage >= bin_low AND percentage < if(is_last, 'infinity'::DOUBLE, bin_high)
    GROUP BY ALL"""

DENSITY_CURVES = f"""
    WITH grid AS (
        SELECT population, point, low + point * ((high - low) / 199) AS x, bandwidth
        FROM (SELECT population, min(percentage) AS low, max(percentage) AS high,
                     stddev_samp(percentage) * pow(count(*), -0.2) AS bandwidth,
                     unnest(range(200))::INT AS point
              FROM {_ANALYSIS_VALUES} GROUP BY population HAVING low < high))
    SELECT population, point, x, bandwidth,
           avg(exp(-pow((x - percentage) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())
           AS density
    FROM grid JOIN {_ANALYSIS_VALUES} USING (population) GROUP BY population, point, x, bandwidth"""

HISTOGRAM_OVERLAYS = f"""
    SELECT curves.*, density * area AS samples_per_bin
    FROM ({DENSITY_CURVES}) curves
    JOIN (SELECT population, sum(samples * (bin_high - bin_low)) AS area
          FROM ({HISTOGRAMS}) GROUP BY population) USING (population)"""

BOXPLOT_STATS = boxplot_stats_sql(_VALUES_WITH_IQR_BOUNDS, "population, response")

OUTLIERS = f"""
    SELECT sample, population, response, percentage, if(percentage < low, 'low', 'high') AS side,
           if(percentage < low, low, high) AS fence
    FROM {_VALUES_WITH_IQR_BOUNDS} WHERE percentage NOT BETWEEN low AND high"""
