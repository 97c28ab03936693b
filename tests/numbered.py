"""Generate sample sheets of any size. All subjects and samples are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, pmod, when, xxhash64

from cellcohort.schemas import COUNT_COLUMNS, SAMPLE_SHEET
from tests.studies import sheet_row


def generate_sample_sheet(spark: SparkSession, n_samples: int) -> DataFrame:
    """Generate distinct samples, three per subject. A smaller sheet is a prefix of a larger one."""
    subject_id = floor(col("id") / 3)
    columns = {name: lit(value) for name, value in sheet_row("").items()}
    columns |= {
        name: pmod(xxhash64("id", lit(name)), 9000) + 1 for name in COUNT_COLUMNS
    }
    columns |= {
        "sample": concat(lit("s"), "id"),
        "subject": concat(lit("u"), subject_id),
        "response": when(subject_id % 3 == 0, "yes").otherwise("no"),
    }
    return (
        spark.range(n_samples, numPartitions=4)
        .withColumns(columns)
        .to(SAMPLE_SHEET.schema)
    )
