"""Batch and streaming readers for a study's Parquet tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.schemas import SAMPLE_SHEET, Table
from cellcohort.sources.filesystem import SharedPath

# Micro-batch size limit when processing a backlog. This also bounds how much data a single key can
# shuffle to the task that holds its state.
BATCH_BYTES = 8 << 30


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAMPLE_SHEET)


def stream_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table)


def stream_parquet(
    spark: SparkSession, path: str, table: Table, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read existing and newly added Parquet files at ``path`` as a stream."""
    if SharedPath(spark, path).is_file():
        # The file stream source only accepts directories and globs, so convert the path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
