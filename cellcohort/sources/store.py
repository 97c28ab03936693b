"""The normalized data store: subjects, samples and long-format cell counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellcohort.schemas import CELL_COUNTS, SAMPLES, SUBJECTS, Table
from cellcohort.sources.tables import read_table
from cellcohort.sources.versioned import VersionedTables

STORE_TABLES = (SUBJECTS, SAMPLES, CELL_COUNTS)


@dataclass(frozen=True)
class Store:
    subjects: DataFrame
    samples: DataFrame
    cell_counts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Store":
        """Read the load job's versioned store, falling back to a study's three Parquet tables."""
        versioned = VersionedTables(spark, data_dir)
        if versioned.version:
            return cls(*(versioned.read(table) for table in STORE_TABLES))
        return cls(*(read_table(spark, data_dir, table) for table in STORE_TABLES))

    def tables(self) -> dict[Table, DataFrame]:
        return {table: getattr(self, table.name) for table in STORE_TABLES}

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Query ``{subjects}``, ``{samples}`` and ``{cell_counts}``, with ``:name`` parameters."""
        views = {table.name: df for table, df in self.tables().items()}
        return self.subjects.sparkSession.sql(statement, args=parameters, **views)
