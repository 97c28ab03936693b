"""Jobs that export the store in other layouts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace

from cellcohort.operators.reshape import rebuild_sheet, with_project_id
from cellcohort.schemas import SAMPLE_SHEET, TEXT, Table
from cellcohort.sources.outputs import OutputFolder
from cellcohort.sources.store import STORE_TABLES, Store
from cellcohort.workspace import run_concurrently


def export_sheet(store: Store, output_dir: str) -> DataFrame:
    """Write the store as a wide CSV ``sample_sheet`` that the sheet-based jobs can run on."""
    return OutputFolder(output_dir).csv(SAMPLE_SHEET.name, rebuild_sheet(store))


def _escape_partition_value(project_id: Column) -> Column:
    """Prefix an underscore to IDs that are empty or start with one. Spark would otherwise treat
    an empty ID or ``__HIVE_DEFAULT_PARTITION__`` as a null partition value."""
    return regexp_replace(project_id, r"\A(?=_|\z)", "_")


def partition_by_project(store: Store, output_dir: str) -> Store:
    """Write the three tables partitioned by project to enable partition pruning on read.

    Rebalancing writes a small project to one file and splits a large one across many tasks.
    """
    spark = store.subjects.sparkSession

    def write_table(table: Table, df: DataFrame) -> None:
        escaped_df = df.withColumn(
            "project_id", _escape_partition_value(col("project_id"))
        )
        (
            escaped_df.hint("rebalance", "project_id")
            .write.option("partitionOverwriteMode", "static")
            .parquet(
                f"{output_dir}/{table.name}", mode="overwrite", partitionBy="project_id"
            )
        )

    run_concurrently(
        spark,
        *(
            partial(write_table, *item)
            for item in with_project_id(store).tables().items()
        ),
    )
    return read_partitioned_store(spark, output_dir)


def read_partitioned_store(
    spark: SparkSession, store_dir: str, project_id: str | None = None
) -> Store:
    """Read the output of :func:`partition_by_project`, optionally only one project's partition."""

    def read_table(table: Table) -> DataFrame:
        schema = table.with_columns(project_id=TEXT).schema
        df = spark.read.schema(schema).parquet(f"{store_dir}/{table.name}")
        if project_id is not None:
            df = df.where(col("project_id") == _escape_partition_value(lit(project_id)))
        unescaped_df = df.withColumn(
            "project_id", regexp_replace("project_id", r"\A_", "")
        )
        return unescaped_df.select(schema.names)

    return Store(*map(read_table, STORE_TABLES))
