"""Output directory for a batch job's tables and reports."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cellcohort.sources.csv_files import read_written_csv, write_csv


@dataclass
class OutputFolder:
    """Writes each named output to a subdirectory, overwriting the output of any previous run.

    ``folder[name]`` reads a saved output back, so downstream steps don't recompute it.
    """

    root: str
    written: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.written[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        self.written[name] = df.sparkSession.read.schema(df.schema).parquet(
            self.path(name)
        )
        return self[name]

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        write_csv(df, self.path(name))
        self.written[name] = read_written_csv(
            df.sparkSession, self.path(name), df.schema
        )
        return self[name]

    def report(self, name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Write a small summary report (e.g. one row per population) as a single sorted CSV."""
        return self.csv(
            name, df.repartition(1).sortWithinPartitions(*sort_cols or df.columns)
        )
