"""Streaming table sinks. Checkpoints are stored alongside the tables, so a stopped job resumes
without losing or duplicating input."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellcohort.schemas import INTEGER, Table
from cellcohort.session import ROCKSDB_STATE_STORE_CONF, unless_set
from cellcohort.sources.versioned import DELETED, VersionedTables
from cellcohort.workspace import scratch_scope


@dataclass(frozen=True)
class LiveTable:
    """A handle to running streaming ``queries``, with ``read`` returning their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate, then read the table. Raise if any query fails."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamFolder:
    """The root folder for a streaming job's tables and checkpoints, and its trigger interval.

    With an ``interval`` such as ``"1 minute"`` the job runs until stopped. Without one it processes
    the available input and terminates, which suits scheduled runs.
    """

    root: str
    interval: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start a query, using the RocksDB state store unless the session configures another."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self.path(f"_checkpoints/{name}")
        with unless_set(spark, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )

    def append(self, name: str, df: DataFrame) -> LiveTable:
        """Append each row exactly once to a Parquet table."""
        writer = df.writeStream.format("parquet").option("path", self.path(name))
        query = self.start(df.sparkSession, name, writer)
        reader = df.sparkSession.read.schema(df.schema)
        return LiveTable([query], lambda: reader.parquet(self.path(name)))

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> LiveTable:
        """Upsert only the aggregate rows that each micro-batch updates.

        A replayed batch yields the same rows, so the write is idempotent.
        """
        table = Table(name, df.drop(DELETED).schema, tuple(key))

        def upsert_batch(
            tables: VersionedTables, batch_df: DataFrame, batch_id: int
        ) -> None:
            tables.upsert({table: batch_df})

        return self._maintain(table, df, "update", upsert_batch)

    def accumulate(
        self,
        table: Table,
        df: DataFrame,
        increment_fn: Callable[[DataFrame], DataFrame],
    ) -> LiveTable:
        """Add the result of ``increment_fn`` for each micro-batch to a small table of running sums.

        The table records the last applied batch id, so replaying a batch is idempotent.
        """
        totals_table = table.with_columns(batch=INTEGER)
        sums = [F.sum(name).alias(name) for name in table.values]

        @scratch_scope()
        def accumulate_batch(
            tables: VersionedTables, batch_df: DataFrame, batch_id: int
        ) -> None:
            prev_df = tables.read(totals_table)
            if prev_df.where(col("batch") >= batch_id).isEmpty():
                union_df = prev_df.drop("batch").union(
                    increment_fn(batch_df).select(table.columns)
                )
                totals_df = union_df.groupBy(*table.key).agg(
                    *sums, lit(batch_id).cast(INTEGER)
                )
                tables.replace({totals_table: totals_df.toDF(*totals_table.columns)})
            else:
                # The stream's state advances only if the whole batch is consumed.
                batch_df.write.format("noop").mode("append").save()

        return self._maintain(table, df, "append", accumulate_batch)

    def _maintain(
        self, table: Table, df: DataFrame, mode: str, write_batch: Callable
    ) -> LiveTable:
        def load_tables() -> VersionedTables:
            return VersionedTables(df.sparkSession, self.root)

        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, batch_id: write_batch(load_tables(), batch_df, batch_id)
        )
        query = self.start(df.sparkSession, table.name, writer)
        return LiveTable([query], lambda: load_tables().read(table))
