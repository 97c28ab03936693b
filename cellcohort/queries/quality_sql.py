"""DuckDB SQL equivalents of the queries in :mod:`.quality`."""

from cellcohort.queries.shared_sql import (
    POPULATION_COLUMNS,
    TIME_COLUMN,
    cohort_values_sql,
)

QUARANTINED_ROWS = """
    SELECT *, concat_ws(', ',
        CASE WHEN sample IS NULL THEN 'null_sample'
             WHEN count(*) OVER (PARTITION BY sample) > 1 THEN 'conflicting_sample' END,
        CASE WHEN subject IS NULL THEN 'null_subject'
             WHEN count(DISTINCT (project, condition, age, sex, treatment, response))
                  OVER (PARTITION BY subject) > 1 THEN 'conflicting_subject' END) AS reason
    FROM (SELECT DISTINCT * FROM sample_sheet) QUALIFY reason <> ''"""

ROWS_PER_OUTCOME = f"""
    SELECT project, outcome, count(*) AS sheet_rows
    FROM (SELECT project, CASE
              WHEN row_number() OVER (PARTITION BY sheet_row) > 1 THEN 'repeated_row'
              WHEN sample IS NULL THEN 'null_sample'
              WHEN count(DISTINCT sheet_row) OVER (PARTITION BY sample) > 1
              THEN 'conflicting_sample'
              WHEN condition IS DISTINCT FROM 'melanoma' THEN 'other_condition'
              WHEN treatment IS DISTINCT FROM 'miraclib' THEN 'other_treatment'
              WHEN sample_type IS DISTINCT FROM 'PBMC' THEN 'other_sample_type'
              WHEN response IS NULL THEN 'null_response'
              WHEN list_count([{POPULATION_COLUMNS}]) < 5 THEN 'null_count'
              WHEN list_sum([{POPULATION_COLUMNS}]) = 0 THEN 'zero_total'
              ELSE 'kept' END AS outcome
          FROM sample_sheet AS sheet_row)
    GROUP BY ALL"""

SPELLING_VARIANTS = """
    SELECT *, first_value(value) OVER (PARTITION BY field, strip_accents(lower(trim(value)))
                                       ORDER BY sheet_rows DESC, value) AS usual_value
    FROM (SELECT field, value, count(*) AS sheet_rows
          FROM (UNPIVOT sample_sheet ON project, condition, sex, treatment, response, sample_type
                INTO NAME field VALUE value)
          GROUP BY ALL)
    QUALIFY value <> usual_value"""

_VISIT_KEYS = f"project, subject, sample_type, {TIME_COLUMN}"
_VISIT_KEYS_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in _VISIT_KEYS.split(", ")
)

REPEATABILITY = f"""
    SELECT project, population, count(DISTINCT ({_VISIT_KEYS})) AS visits, count(*) AS samples,
           avg(percentage) AS mean, sqrt(sum(gap * gap) / (samples - visits)) AS repeat_std,
           repeat_std / nullif(mean, 0) * 100 AS repeat_cv
    FROM (SELECT *, percentage - avg(percentage) OVER visit AS gap
          FROM {cohort_values_sql(_VISIT_KEYS_NOT_NULL)}
          WINDOW visit AS (PARTITION BY {_VISIT_KEYS}, population) QUALIFY count(*) OVER visit > 1)
    GROUP BY project, population"""
