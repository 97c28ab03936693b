"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``docs``.
Empty input produces empty output. Texts are never truncated, and extra columns pass through
unchanged, whatever their names. Other edge cases are documented on each stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from cellcohort.llm.credentials import redact_secrets
from cellcohort.llm.language_id import UNDETERMINED, fit_language_model, has_letter
from cellcohort.llm.mixing import repeat_by_copies
from cellcohort.llm.queries import read_corpus_table, standard_mix, standard_packing
from cellcohort.llm.text_duplicates import drop_near_duplicates
from cellcohort.session import build_session
from cellcohort.workspace import scratch_dir, scratch_scope

# A score below 0.5 means that no language family matches, or that the predicted language loses a
# pairwise comparison. The threshold is lower to keep borderline predictions.
MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` with a model fitted on the labelled documents; drop unclassified documents.

    Texts that are null, empty or have no letters are dropped. If no document is labelled, all
    others are kept. Predictions use only the text, so duplicates and null ids need no special case.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.where(has_letter(col("text")))
    predictions_df = model.predict(_with_row_struct(docs, "text"))
    is_accepted = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    relabelled_row = col("row").withField("lang", col("lang_pred"))
    return (
        predictions_df.where(is_accepted)
        .withColumn("row", relabelled_row)
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at a similarity threshold of 0.8, keeping the smallest id per cluster.

    Null and blank texts never match and are kept, as are rows with a null id. Exact duplicate rows
    are kept once.
    """
    return drop_near_duplicates(docs, threshold=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, returning 0, 1 or 2 copies of each document with the same id.

    A null source is ordered last. A null or empty text is sampled once if its source has words.
    Duplicate rows are counted separately and get the same number of copies.
    """
    mixed_df = standard_mix(_with_row_struct(docs, "doc_id", "text", "source"))
    return repeat_by_copies(mixed_df).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks, with their token ids and positions in the packed sequences.

    A null or empty text yields only its end token. Every copy of a row is packed, regardless of id.
    """
    return standard_packing(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Each stage writes to a new ``output_dir`` subfolder named after it, or to scratch by default.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{output_dir}/{name}" if output_dir else scratch_dir(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus all columns as a ``row`` struct, to avoid output name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="a new folder for the stages' results"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data, options.out)
