"""DuckDB SQL equivalents of the queries in :mod:`.store`."""

from cellcohort.queries.shared_sql import (
    TIME_COLUMN,
    NON_CONFLICTING_ROWS,
    wide_frequencies_sql,
)
from cellcohort.schemas import COUNT_COLUMNS, INTEGER, SAMPLE_SHEET

SUBJECT_VERSIONS = """
    SELECT DISTINCT subject AS subject_id, project AS project_id,
           condition, age, sex, treatment, response
    FROM sample_sheet"""

SAMPLE_VERSIONS = f"""
    SELECT DISTINCT sample AS sample_id, subject AS subject_id, sample_type, {TIME_COLUMN}
    FROM sample_sheet"""

LONG_COUNTS = f"""
    SELECT sample AS sample_id, population, count AS cell_count
    FROM {wide_frequencies_sql("sample_sheet")}"""

PRIMARY_KEY_VIOLATIONS = f"""
    SELECT *, count(*) AS row_count, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem
    FROM (SELECT 'subjects' AS table_name, subject_id AS key_value, NULL AS population
          FROM ({SUBJECT_VERSIONS})
          UNION ALL SELECT 'samples', sample_id, NULL FROM ({SAMPLE_VERSIONS})
          UNION ALL SELECT 'cell_counts', sample_id, population FROM ({LONG_COUNTS}))
    GROUP BY table_name, key_value, population HAVING key_value IS NULL OR count(*) > 1"""

FOREIGN_KEY_VIOLATIONS = """
    SELECT 'samples' AS child_table, sample_id, NULL AS population, subject_id AS missing_id
    FROM samples ANTI JOIN subjects USING (subject_id) WHERE subject_id IS NOT NULL
    UNION ALL
    SELECT 'cell_counts', sample_id, population, sample_id
    FROM cell_counts ANTI JOIN samples USING (sample_id)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NULL_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"
)
_INTEGER_COLUMNS = [
    name for name, dtype in SAMPLE_SHEET.types.items() if dtype == INTEGER
]
_RAW_COLUMN_EXPRS = ", ".join(
    f"given[list_position(names, '{c}')] AS {c}" for c in SAMPLE_SHEET.columns
)
_TYPED_COLUMN_EXPRS = ", ".join(
    f"split_part({c}, '.', 1)::BIGINT AS {c}" if c in _INTEGER_COLUMNS else c
    for c in SAMPLE_SHEET.columns
)

_VALIDATED_RECORDS_CTE = rf"""
    WITH lines AS (
        SELECT file_name, line_no, line_text,
               if(line_no = 1, regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS text,
               if(regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
                  [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1)], NULL) AS fields
        FROM upload_lines
    ), files AS (
        SELECT *, [c FOR c IN {sorted(SAMPLE_SHEET.columns)}
                   IF len([n FOR n IN names IF n = c]) IS DISTINCT FROM 1] AS bad_columns
        FROM (SELECT file_name, max(fields) FILTER (line_no = 1) AS names FROM lines GROUP BY 1)
    ), records AS MATERIALIZED (
        SELECT *, CASE
            WHEN len(bad_columns) > 0 THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) > len(names) THEN 'malformed'
            WHEN len([x FOR x IN [{", ".join(_INTEGER_COLUMNS)}] IF x IS NOT NULL AND (
                NOT regexp_full_match(x, '-?[0-9]+(\.0)?')
                OR try_cast(split_part(x, '.', 1) AS BIGINT) IS NULL)]) > 0 THEN 'bad_number'
            ELSE 'accepted' END AS outcome
        FROM (SELECT *, [if(f IN {_NULL_TOKENS}, NULL, f) FOR f IN fields] AS given, {_RAW_COLUMN_EXPRS}
              FROM lines JOIN files USING (file_name) WHERE line_no > 1 AND line_text <> ''))"""

ACCEPTED_RECORDS = f"""{_VALIDATED_RECORDS_CTE}
    SELECT file_name, line_no, {_TYPED_COLUMN_EXPRS} FROM records WHERE outcome = 'accepted'"""

FILE_OUTCOMES = f"""{_VALIDATED_RECORDS_CTE}
    SELECT file_name, files.bad_columns, count(outcome) AS records,
           count(*) FILTER (outcome = 'bad_header') AS bad_header,
           count(*) FILTER (outcome = 'malformed') AS malformed,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           count(*) FILTER (outcome = 'accepted') AS accepted
    FROM files LEFT JOIN records USING (file_name) GROUP BY ALL"""

MERGED_SUBJECTS = f"""
    WITH incoming AS (
        FROM ({SUBJECT_VERSIONS}) WHERE subject_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY subject_id) = 1
    ), changed AS (FROM incoming EXCEPT FROM subjects)
    SELECT *, if(subject_id IN (SELECT subject_id FROM subjects), 'updated', 'inserted') AS outcome
    FROM changed
    UNION ALL SELECT *, 'unchanged' FROM subjects ANTI JOIN changed USING (subject_id)"""

MERGED_COUNTS = f"""
    WITH new_samples AS (
        SELECT sample AS sample_id, subject AS subject_id, sample_type, {TIME_COLUMN} FROM {NON_CONFLICTING_ROWS}
    ), new_counts AS (
        SELECT sample AS sample_id, population, count FROM {wide_frequencies_sql(NON_CONFLICTING_ROWS)}
    ), merged_samples AS (
        FROM new_samples UNION ALL FROM samples ANTI JOIN new_samples USING (sample_id))
    SELECT sample_id, population, if(n.population IS NULL, o.cell_count, n.count) AS cell_count,
           subject_id, sample_type, {TIME_COLUMN},
           CASE WHEN o.population IS NULL THEN 'inserted'
                WHEN n.population IS NULL OR n.count IS NOT DISTINCT FROM o.cell_count
                THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM cell_counts o FULL JOIN new_counts n USING (sample_id, population)
    LEFT JOIN merged_samples USING (sample_id)"""

MERGED_STORE = f"""
    WITH changed AS (
        SELECT sample AS sample_id, subject AS subject_id, sample_type, {TIME_COLUMN} FROM {NON_CONFLICTING_ROWS}
        EXCEPT FROM samples)
    SELECT 'subjects' AS table_name, * FROM ({MERGED_SUBJECTS})
    UNION ALL BY NAME
    SELECT 'samples' AS table_name, *,
           if(sample_id IN (SELECT sample_id FROM samples), 'updated', 'inserted') AS outcome
    FROM changed
    UNION ALL BY NAME
    SELECT 'samples' AS table_name, *, 'unchanged' AS outcome
    FROM samples ANTI JOIN changed USING (sample_id)
    UNION ALL BY NAME
    SELECT 'cell_counts' AS table_name, sample_id, population, cell_count, outcome
    FROM ({MERGED_COUNTS})"""

COUNT_VERSIONS = """
    SELECT *, row_number() OVER in_order AS version, lead(valid_from) OVER in_order AS valid_to
    FROM (SELECT *, false AS retracted FROM cell_counts
          UNION ALL BY NAME
          SELECT DISTINCT sample_id, population, if(retracted, NULL, cell_count) AS cell_count,
                 retracted, entry_id, technician, entered_at AS valid_from
          FROM count_entries WHERE sample_id IS NOT NULL AND population IS NOT NULL)
    WINDOW in_order AS (
        PARTITION BY sample_id, population ORDER BY valid_from NULLS FIRST, entry_id)"""

ROWS_PER_PROJECT = """
    SELECT project_id, count(*) FILTER (kind = 'subject') AS subject_rows,
           count(*) FILTER (kind = 'sample') AS sample_rows,
           count(*) FILTER (kind = 'count') AS count_rows,
           coalesce(sum(cells), 0)::BIGINT AS cell_total
    FROM (SELECT project_id, 'subject' AS kind, NULL AS cells FROM subjects
          UNION ALL
          SELECT project_id, 'sample', NULL FROM samples LEFT JOIN subjects USING (subject_id)
          UNION ALL
          SELECT project_id, 'count', cell_count
          FROM cell_counts
          LEFT JOIN samples USING (sample_id) LEFT JOIN subjects USING (subject_id))
    GROUP BY project_id"""

_PIVOT_COUNT_EXPRS = ", ".join(
    f"max(cell_count) FILTER (population = '{name}') AS {name}"
    for name in COUNT_COLUMNS
)

REBUILT_SHEET = f"""
    SELECT project_id AS project, subject_id AS subject, condition, age, sex, treatment, response,
           sample_id AS sample, sample_type, {TIME_COLUMN}, {_PIVOT_COUNT_EXPRS}
    FROM samples LEFT JOIN subjects USING (subject_id) LEFT JOIN cell_counts USING (sample_id)
    GROUP BY ALL"""
