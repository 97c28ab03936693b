"""DuckDB SQL batch queries that reproduce the final results of :mod:`.streams`."""

from cellcohort.queries.cohorts_sql import breakdown_sql
from cellcohort.queries.shared_sql import (
    BASELINE_FILTER,
    DISTINCT_ROWS,
    POPULATION_NAMES_ARRAY,
    LATEST_ENTRIES,
    wide_frequencies_sql,
)
from cellcohort.schemas import POPULATIONS

DISTINCT_ROW_FREQUENCIES = f"""
    SELECT sample, total_count, population, count, percentage
    FROM {wide_frequencies_sql(DISTINCT_ROWS)}"""

SHEET_BASELINE_BREAKDOWN = breakdown_sql(
    f"""
    SELECT sample AS sample_id, subject AS subject_id, project AS project_id, response, sex
    FROM sample_sheet WHERE {BASELINE_FILTER} AND sample IS NOT NULL AND subject IS NOT NULL"""
)

SUBJECT_CONFLICTS = """
    SELECT subject, attribute, count(*) AS versions,
           list(value ORDER BY value) FILTER (value IS NOT NULL) AS seen_values
    FROM (SELECT DISTINCT subject,
                 unnest(['project', 'condition', 'age', 'sex', 'treatment', 'response'])
                 AS attribute,
                 unnest([project, condition, age::VARCHAR, sex, treatment, response]) AS value
          FROM sample_sheet WHERE subject IS NOT NULL)
    GROUP BY subject, attribute HAVING count(*) > 1"""

_PERCENTAGE_EXPRS = ", ".join(
    f"max(cell_count) FILTER (population = '{name}') / nullif(total_count, 0) * 100 AS {name}"
    for name in POPULATIONS
)

COMPLETE_SAMPLES = f"""
    SELECT sample_id, sum(cell_count)::BIGINT AS total_count, {_PERCENTAGE_EXPRS},
           max(entered_at) AS last_entered_at
    FROM {LATEST_ENTRIES} WHERE population IN {POPULATION_NAMES_ARRAY} AND NOT retracted
    GROUP BY sample_id HAVING count(cell_count) = 5"""

DAILY_ENTRIES = """
    SELECT make_timestamp(epoch_us(entered_at))::DATE AS entry_date, project_id,
           count(*) AS entries, count(*) FILTER (retracted) AS retractions,
           count(*) FILTER (epoch_us(received_at) - epoch_us(entered_at) > 86400000000)
           AS late_entries,
           count(DISTINCT sample_id) AS samples
    FROM (SELECT DISTINCT * FROM count_entries)
    LEFT JOIN samples USING (sample_id) LEFT JOIN subjects USING (subject_id)
    GROUP BY ALL"""
