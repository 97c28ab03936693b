"""Parse raw lines of uploaded CSV files into typed sheet rows, using each file's own header."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from cellcohort.functions.fields import null_if_missing, parse_integer, written_fields
from cellcohort.schemas import INTEGER, SAMPLE_SHEET
from cellcohort.sources.csv_records import file_layouts, named_fields

# In priority order: only the first matching reason is reported for a record.
REJECTION_REASONS = ("bad_header", "malformed", "bad_number")

_INTEGER_COLUMNS = [
    name for name, dtype in SAMPLE_SHEET.types.items() if dtype == INTEGER
]


def parse_records(
    lines: DataFrame, layouts: DataFrame | None = None, stray_quotes: bool = False
) -> DataFrame:
    """Parse records into sheet columns, setting ``reason`` and ``line_text`` on rejected ones."""
    if layouts is None:
        layouts = file_layouts(lines, SAMPLE_SHEET.columns, stray_quotes)
    field_exprs = named_fields(SAMPLE_SHEET.columns)
    non_null_raw_numbers = array_compact(array(*_INTEGER_COLUMNS))
    bad_header, malformed, bad_number = REJECTION_REASONS
    reason = (
        when(isnull("bad_columns") | (size("bad_columns") > 0), bad_header)
        .when(isnull("fields") | (size("fields") > col("width")), malformed)
        .when(size(array_compact("numbers")) < size(non_null_raw_numbers), bad_number)
    )
    return (
        lines.where((col("line_no") > 1) & (col("line_text") != ""))
        .join(layouts, "file_name", "left")
        .withColumn("fields", written_fields(col("line_text"), stray_quotes))
        .withColumns(field_exprs)
        .withColumns({name: null_if_missing(col(name)) for name in field_exprs})
        .withColumn("numbers", transform(array(*_INTEGER_COLUMNS), parse_integer))
        .withColumn("reason", reason)
        .withColumns(
            {name: get("numbers", index) for index, name in enumerate(_INTEGER_COLUMNS)}
        )
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
        .select("file_name", "line_no", *SAMPLE_SHEET.columns, "reason", "line_text")
    )


def accepted(records: DataFrame) -> DataFrame:
    return records.where(isnull("reason")).drop("reason", "line_text")


def rejected(records: DataFrame) -> DataFrame:
    return records.dropna(subset="reason").select(
        "file_name", "line_no", "reason", "line_text"
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Report each file's invalid header columns and its record counts by outcome."""
    layouts = file_layouts(lines, SAMPLE_SHEET.columns, stray_quotes=False)
    outcome_counts = (
        parse_records(lines, layouts)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            count_if(isnull("reason")).alias("accepted"),
        )
    )
    all_columns = lit(sorted(SAMPLE_SHEET.columns))
    return (
        lines.select("file_name")
        .distinct()
        .join(layouts, "file_name", "left")
        .select("file_name", coalesce("bad_columns", all_columns).alias("bad_columns"))
        .join(outcome_counts, "file_name", "left")
        .fillna(0)
    )


def build_load_report(
    layouts: DataFrame,
    file_errors: DataFrame,
    records: DataFrame,
    merged_samples: DataFrame,
) -> DataFrame:
    """Report each file's error or, if it loaded, its parsed record and merged sample counts."""
    record_counts = records.groupBy("file_name").agg(
        count("*").alias("records"), count("reason").alias("bad_number")
    )
    is_new = col("outcome") == "inserted"
    sample_counts = (
        accepted(records)
        .select("file_name", col("sample").alias("sample_id"))
        .distinct()
        .join(merged_samples, "sample_id")
        .groupBy("file_name")
        .agg(count("*").alias("merged_samples"), count_if(is_new).alias("new_samples"))
    )
    loaded = (
        layouts.join(file_errors, "file_name", "left_anti")
        .select("file_name", lit("loaded").alias("status"))
        .join(record_counts, "file_name", "left")
        .join(sample_counts, "file_name", "left")
    )
    failed = file_errors.withColumnRenamed("fault", "status")
    return loaded.unionByName(failed, allowMissingColumns=True).fillna(
        0, loaded.columns
    )
