"""Read CSV files by header name and write them so that values round-trip unchanged.

Nulls are written as empty fields and empty strings as ``""``. Whitespace is preserved and embedded
quotes are escaped by doubling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    every,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from cellcohort.functions.fields import (
    field_count,
    null_if_missing,
    parse_integer,
    written_fields,
)
from cellcohort.schemas import COUNT_COLUMNS, FREQUENCIES, INTEGER, TEXT, sheet_schema
from cellcohort.sources import csv_records
from cellcohort.sources.upload_files import read_lines_with_ends

# Fields may span lines, so each output file is read back by a single task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so keep them small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}
# Spark reads "" as null unless nullValue is set to another string, so use a Unicode noncharacter.
_NULL_SENTINEL = "\ufdd0"


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite the CSV directory at ``path``, preserving row order across part files."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.options(**_GZIP_OPTIONS if gzip else {}).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_text_as_null: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from the CSV files at ``path``, using each file's own header.

    Columns may be in any order, extra columns are ignored, quoted fields may span lines, and short
    records are padded with nulls. A missing column, malformed quoting or a record with too many
    fields raises an error with the file name and line number before any rows are returned. A value
    that cannot be cast to its declared type fails the job. Tokens such as ``NA`` are read as null
    in non-string columns, and also in string columns if ``missing_text_as_null`` is set. Every
    file is read in parallel across tasks.
    """
    raw_df = (
        _build_csv_reader(spark, multiline=False).csv(path)
        if _can_use_native_reader(spark, path)
        else None
    )
    if raw_df is not None and set(schema.names) <= set(raw_df.columns):
        raw_cols = {name: col(f"`{name}`") for name in schema.names}
    else:
        raw_df = _read_validated_records(spark, path, schema.names)
        raw_cols = csv_records.named_fields(schema.names)
    typed_cols = [
        _cast_field(raw_cols[field.name], field, missing_text_as_null)
        for field in schema
    ]
    return raw_df.select(typed_cols).toDF(*schema.names)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`, as strings or with its original ``schema``."""
    return _build_csv_reader(spark, multiline=True).csv(path, schema, mode="FAILFAST")


def read_sheet_csv(
    spark: SparkSession,
    path: str,
    missing_text_as_null: bool = False,
    populations: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Read the wide-format lab export, with one count column for each of ``populations``."""
    return read_csv(spark, path, sheet_schema(populations), missing_text_as_null)


def read_frequencies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a frequency table from the frequency job's part files or a single file of any size."""
    return read_csv(spark, path, FREQUENCIES.schema)


def _can_use_native_reader(spark: SparkSession, path: str) -> bool:
    """Check whether Spark's native CSV reader can split the files without data loss.

    All files must have the same header, and every line must be a complete record with no more
    fields than the header. The check costs one scan.
    """
    line = col("value")
    in_first_block = col("_metadata.file_block_start") == 0
    file_stats = (
        spark.read.text(path)
        .where(trim(line) != "")
        .select(
            col("_metadata.file_path").alias("address"),
            when(in_first_block, monotonically_increasing_id()).alias("read_order"),
            xxhash64(line).alias("digest"),
            field_count(line).alias("fields"),
        )
        .groupBy("address")
        .agg(
            min_by("digest", "read_order").alias("header"),
            (F.max("fields") == min_by("fields", "read_order")).alias("fits"),
            every(isnotnull("fields")).alias("whole"),
        )
    )
    headers_match = F.min("header") == F.max("header")
    return bool(
        file_stats.agg(headers_match & every(col("fits") & col("whole"))).first()[0]
    )


def _read_validated_records(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Validate the files and return each record's raw ``fields`` with its file's column layout."""
    records = csv_records.join_lines(read_lines_with_ends(spark, path))
    text = col("line_text")
    is_header = col("line_no") == 1
    # A file with CR-only line endings would otherwise be parsed as one long header.
    layouts = csv_records.file_layouts(records.where(~text.rlike(r"\r(?!\n)")), columns)
    csv_records.refuse_malformed(csv_records.first_faults(records, layouts), layouts)
    if layouts.isEmpty():
        raise csv_records.MalformedFileError(f"no file at {path} has a header")
    data_records = records.where(~is_header & (trim(text) != ""))
    return data_records.join(layouts, "file_name").withColumn(
        "fields", written_fields(text)
    )


def _build_csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    reader = spark.read.options(
        **_CSV_OPTIONS, nullValue=_NULL_SENTINEL, enforceSchema=False
    )
    return reader.option("multiLine", multiline)


def _cast_field(text: Column, field: StructField, missing_text_as_null: bool) -> Column:
    if field.dataType == TEXT:
        return null_if_missing(text) if missing_text_as_null else text
    value = null_if_missing(text)
    cast_attempts = [value.try_cast(field.dataType)]
    if field.dataType == INTEGER:
        cast_attempts.append(parse_integer(text))
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), text
    )
    return coalesce(*cast_attempts, when(value.isNotNull(), raise_error(error_message)))
