"""Streaming ingestion of the CSV files that sites upload to a watched folder."""

from pyspark.sql import DataFrame, SparkSession

from cellcohort.operators.reshape import count_rows
from cellcohort.operators.uploads import accepted, parse_records, rejected
from cellcohort.schemas import INTEGER, TEXT, Table
from cellcohort.sources.filesystem import SharedPath
from cellcohort.sources.tables import BATCH_BYTES
from cellcohort.sources.upload_files import number_lines, watch_inbox
from cellcohort.streaming.sinks import LiveTable, StreamFolder
from cellcohort.workspace import materialize, scratch_scope

UPLOAD_COUNTS = Table.of(
    "upload_counts",
    file_name=TEXT,
    line_no=INTEGER,
    population=TEXT,
    sample_id=TEXT,
    cell_count=INTEGER,
)


def append_upload_counts(
    spark: SparkSession,
    inbox: str,
    folder: StreamFolder,
    batch_bytes: int = BATCH_BYTES,
) -> LiveTable:
    """Append each new file's counts to ``upload_counts`` and its invalid lines to ``rejected``.

    A file must be complete when it appears in ``inbox``. Each batch writes its own partition of
    both tables and overwrites it on replay, so each file is ingested exactly once.
    """

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(parse_records(number_lines(batch_df)))
        counts_df = count_rows(accepted(records_df), ids=["file_name", "line_no"])
        for name, df in (
            (UPLOAD_COUNTS.name, counts_df),
            ("rejected", rejected(records_df)),
        ):
            df.write.mode("overwrite").parquet(folder.path(f"{name}/batch={batch_id}"))

    def read_counts() -> DataFrame:
        path = folder.path(UPLOAD_COUNTS.name)
        existing_paths = [path] if SharedPath(spark, path).exists() else []
        df = spark.read.schema(UPLOAD_COUNTS.schema).parquet(*existing_paths)
        return df.select(UPLOAD_COUNTS.columns)

    writer = watch_inbox(spark, inbox, batch_bytes).writeStream.foreachBatch(
        ingest_batch
    )
    return LiveTable([folder.start(spark, UPLOAD_COUNTS.name, writer)], read_counts)
