"""DuckDB SQL fragments and builders shared by the ``*_sql`` modules."""

POPULATION_COLUMNS = "b_cell, cd4_t_cell, cd8_t_cell, monocyte, nk_cell"
POPULATION_NAMES_ARRAY = "['b_cell', 'cd4_t_cell', 'cd8_t_cell', 'monocyte', 'nk_cell']"
ALL_POPULATIONS = f"(SELECT unnest({POPULATION_NAMES_ARRAY}) AS population)"
TIME_COLUMN = "time_from_treatment_start"

TRIAL_FILTER = "condition = 'melanoma' AND treatment = 'miraclib'"
LABELLED_FILTER = "response IN ('yes', 'no')"
ANALYSIS_FILTER = f"{TRIAL_FILTER} AND sample_type = 'PBMC' AND response IS NOT NULL"
COMPARISON_FILTER = f"{ANALYSIS_FILTER} AND {LABELLED_FILTER}"
BASELINE_FILTER = f"{TRIAL_FILTER} AND sample_type = 'PBMC' AND {TIME_COLUMN} = 0"
DASHBOARD_FILTER = (
    "sample_type = 'PBMC' AND condition IS NOT NULL AND treatment IS NOT NULL "
    "AND response IS NOT NULL"
)

DISTINCT_ROWS = "(SELECT DISTINCT * FROM sample_sheet WHERE sample IS NOT NULL)"

NON_CONFLICTING_ROWS = (
    f"(FROM {DISTINCT_ROWS} QUALIFY count(*) OVER (PARTITION BY sample) = 1)"
)

LATEST_ENTRIES = """(
    FROM count_entries WHERE sample_id IS NOT NULL AND population IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sample_id, population ORDER BY entered_at DESC, entry_id DESC) = 1)"""


def round_sql(expr: str, decimals: int) -> str:
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


def wide_frequencies_sql(source: str) -> str:
    """Build SQL that unpivots the five population columns and adds totals and percentages."""
    return f"""(
        SELECT *, count::DOUBLE / nullif(total_count, 0) * 100 AS percentage
        FROM (SELECT *, coalesce(list_sum([{POPULATION_COLUMNS}]), 0)::BIGINT AS total_count,
                     unnest({POPULATION_NAMES_ARRAY}) AS population, unnest([{POPULATION_COLUMNS}]) AS count
              FROM {source}))"""


def long_frequencies_sql(source: str) -> str:
    return f"""(
        SELECT sample_id AS sample,
               coalesce(sum(cell_count) OVER (PARTITION BY sample_id), 0)::BIGINT AS total_count,
               population, cell_count AS count,
               cell_count::DOUBLE / nullif(total_count, 0) * 100 AS percentage
        FROM {source})"""


def cohort_frequencies_sql(cohort_filter: str) -> str:
    return wide_frequencies_sql(f"(FROM {NON_CONFLICTING_ROWS} WHERE {cohort_filter})")


def cohort_values_sql(cohort_filter: str) -> str:
    return (
        f"(FROM {cohort_frequencies_sql(cohort_filter)} WHERE percentage IS NOT NULL)"
    )


def arm_moments_sql(source: str, keys: str) -> str:
    agg_exprs = ", ".join(
        f"{agg_func}(percentage) FILTER (response = '{arm}') AS {prefix}_{arm}"
        for prefix, agg_func in (("n", "count"), ("mean", "avg"))
        for arm in ("yes", "no")
    )
    return f"(SELECT {keys}, {agg_exprs} FROM {source} GROUP BY {keys})"


def iqr_bounds_sql(source: str, keys: str, position_expr: str) -> str:
    """Build SQL that joins each row to its group's quartiles and 1.5 * IQR outlier bounds.

    ``position_expr`` is the 1-based interpolation index of quantile ``p`` in ``n`` sorted values.
    """
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM {source} JOIN (
            SELECT {keys}, n, q[1] AS q1, q[2] AS median, q[3] AS q3
            FROM (SELECT *, [s[floor(h)::INT] + (s[ceil(h)::INT] - s[floor(h)::INT]) * (h % 1)
                             FOR h IN [({position_expr})::DOUBLE FOR p IN [0.25, 0.5, 0.75]]] AS q
                  FROM (SELECT {keys}, count(*) AS n, list(percentage ORDER BY percentage) AS s
                        FROM {source} GROUP BY {keys}))
        ) USING ({keys}))"""


def boxplot_stats_sql(source_with_bounds: str, keys: str) -> str:
    return f"""
        SELECT {keys}, n, q1, median, q3,
               min(percentage) FILTER (percentage BETWEEN low AND high) AS whisker_low,
               max(percentage) FILTER (percentage BETWEEN low AND high) AS whisker_high,
               count(*) FILTER (percentage NOT BETWEEN low AND high) AS outliers
        FROM {source_with_bounds} GROUP BY ALL"""
