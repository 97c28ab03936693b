"""DuckDB SQL equivalents of the queries in :mod:`.frequencies`."""

from cellcohort.queries.shared_sql import (
    POPULATION_COLUMNS,
    TIME_COLUMN,
    LATEST_ENTRIES,
    long_frequencies_sql,
    wide_frequencies_sql,
)

SAMPLE_TOTALS = f"""
    SELECT sample, coalesce(list_sum([{POPULATION_COLUMNS}]), 0)::BIGINT AS total_count FROM sample_sheet"""

SAMPLE_METADATA = """
    SELECT DISTINCT sample, condition, treatment, sample_type, response
    FROM sample_sheet WHERE sample IS NOT NULL"""

SHEET_FREQUENCIES = f"""
    SELECT sample, total_count, population, count, percentage
    FROM {wide_frequencies_sql("sample_sheet")}"""

STORED_FREQUENCIES = f"SELECT * FROM {long_frequencies_sql('cell_counts')}"

FREQUENCIES_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY sample, population, total_count, count)::INT AS position, *
    FROM ({SHEET_FREQUENCIES}) QUALIFY position <= 10"""

FREQUENCIES_WITH_METADATA = f"""
    SELECT * FROM ({SHEET_FREQUENCIES}) JOIN ({SAMPLE_METADATA}) USING ("sample")"""

CORRECTED_COUNTS = f"""
    SELECT sample_id, population, cell_count, entry_id FROM {LATEST_ENTRIES} WHERE NOT retracted
    UNION ALL
    SELECT *, NULL FROM cell_counts ANTI JOIN {LATEST_ENTRIES} USING (sample_id, population)"""

CORRECTED_FREQUENCIES = f"""
    SELECT * FROM {long_frequencies_sql(f"({CORRECTED_COUNTS})")}
    WHERE sample IN (SELECT sample_id FROM {LATEST_ENTRIES})"""

CHANGES_FROM_BASELINE = f"""
    WITH measured AS (
        FROM {long_frequencies_sql("cell_counts")} JOIN samples ON sample = sample_id
        WHERE percentage IS NOT NULL
    ), baselines AS (
        SELECT subject_id, sample_type, population,
               count(*) AS baseline_samples, avg(percentage) AS baseline_percentage
        FROM measured WHERE {TIME_COLUMN} = 0 GROUP BY ALL)
    SELECT sample_id, population, subject_id, {TIME_COLUMN}, baseline_samples, baseline_percentage,
           percentage, if(abs(percentage - baseline_percentage) < 1e-9,
                          0, percentage - baseline_percentage) AS change
    FROM measured JOIN baselines USING (subject_id, sample_type, population) WHERE {TIME_COLUMN} > 0"""
