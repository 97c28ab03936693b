"""DuckDB SQL equivalents of the queries in :mod:`.cohorts`."""

from cellcohort.operators.cohorts import CRITERIA
from cellcohort.queries.shared_sql import (
    ANALYSIS_FILTER,
    BASELINE_FILTER,
    DASHBOARD_FILTER,
    NON_CONFLICTING_ROWS,
    boxplot_stats_sql,
    cohort_values_sql,
    iqr_bounds_sql,
    round_sql,
)


def breakdown_sql(members_query: str, keys: str = "") -> str:
    """Build SQL counting distinct samples per project and subjects per response and per sex.

    ``keys`` lists extra grouping columns and must end with a comma if it is not empty.
    """
    return " UNION ALL ".join(
        f"""SELECT {keys} '{measure}' AS measure, {group_col} AS group_value, count(DISTINCT {id_col}) AS n
            FROM ({members_query}) WHERE {group_col} IS NOT NULL GROUP BY ALL"""
        for measure, group_col, id_col in (
            ("samples_per_project", "project_id", "sample_id"),
            ("subjects_per_response", "response", "subject_id"),
            ("subjects_per_sex", "sex", "subject_id"),
        )
    )


_BASELINE_COUNTS_SOURCE = f"""
    cell_counts JOIN samples USING (sample_id) JOIN subjects USING (subject_id) WHERE {BASELINE_FILTER}"""

_MEAN_B_CELLS = f"""(
    SELECT avg(cell_count) FROM {_BASELINE_COUNTS_SOURCE}
    AND sex = 'M' AND response = 'yes' AND population = 'b_cell')"""

ANALYSIS_ROWS = f"SELECT * FROM {NON_CONFLICTING_ROWS} WHERE {ANALYSIS_FILTER}"

BASELINE_COUNTS = f"SELECT * FROM {_BASELINE_COUNTS_SOURCE}"

BASELINE_SAMPLES = f"""
    SELECT sample_id, subject_id, project_id, response, sex
    FROM samples JOIN subjects USING (subject_id) WHERE {BASELINE_FILTER}"""

BASELINE_REPORT = f"""
    SELECT measure, group_value, n::DOUBLE AS value FROM ({breakdown_sql(BASELINE_SAMPLES)})
    UNION ALL SELECT 'mean_b_cells', 'male_responders', {round_sql(_MEAN_B_CELLS, 2)}"""

BASELINE_MEAN_COUNTS = f"""
    SELECT population, response, sex, count(cell_count) AS n, avg(cell_count) AS mean_count
    FROM {_BASELINE_COUNTS_SOURCE} GROUP BY ALL"""

BASELINE_DIGEST = f"""
    SELECT coalesce(string_agg(group_value || ' (' || n || ')', ' - ' ORDER BY group_value)
                    FILTER (measure = 'samples_per_project'), '') AS projects,
           format('Responders: {{}} - Non-responders: {{}}',
                  coalesce(max(n) FILTER (key = 'subjects_per_response yes'), 0),
                  coalesce(max(n) FILTER (key = 'subjects_per_response no'), 0)) AS responses,
           format('Males ({{}}) - Females ({{}})',
                  coalesce(max(n) FILTER (key = 'subjects_per_sex M'), 0),
                  coalesce(max(n) FILTER (key = 'subjects_per_sex F'), 0)) AS sexes,
           coalesce(format('{{:,.2f}}', nullif({_MEAN_B_CELLS}, 0)), 'N/A') AS mean_b_cells
    FROM (SELECT *, measure || ' ' || group_value AS key FROM ({breakdown_sql(BASELINE_SAMPLES)}))"""

_COHORT_JOIN_CONDITION = " AND ".join(
    f"(d.{name} IS NULL OR d.{name} = s.{name})" for name in CRITERIA
)

COHORT_MEMBERS = f"""
    SELECT cohort_name, sample_id, subject_id, project_id, s.response, s.sex
    FROM (FROM samples JOIN subjects USING (subject_id)) s JOIN cohort_definitions d
    ON {_COHORT_JOIN_CONDITION} AND (NOT needs_response OR s.response IS NOT NULL)"""

COHORT_BREAKDOWNS = breakdown_sql(COHORT_MEMBERS, "cohort_name,")

COHORT_MEAN_COUNTS = f"""
    SELECT cohort_name, population, count(cell_count) AS n, avg(cell_count) AS mean_count
    FROM ({COHORT_MEMBERS}) JOIN cell_counts USING (sample_id) GROUP BY ALL"""

# DuckDB has no initcap, so this assumes the first letter is the same in title case and upper case.
FILTER_OPTIONS = """
    SELECT DISTINCT field, value, upper(value[1]) || lower(value[2:]) AS label
    FROM (SELECT unnest(['condition', 'treatment']) AS field,
                 unnest([condition, treatment]) AS value
          FROM sample_sheet WHERE sample IS NOT NULL)
    WHERE value IS NOT NULL"""

_BOXPLOT_KEYS = "condition, treatment, population, response"

DASHBOARD_BOXPLOT_STATS = boxplot_stats_sql(
    iqr_bounds_sql(
        cohort_values_sql(DASHBOARD_FILTER),
        _BOXPLOT_KEYS,
        "least(greatest(n * p + 0.5, 1), n)",
    ),
    _BOXPLOT_KEYS,
)
