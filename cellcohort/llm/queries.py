"""Table-level queries over the corpus operators, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``embeddings``, ``pages`` and ``labels`` as ``<name>.parquet``.
Queries that train on the documents hold out a fixed fraction for evaluation, flagged in the
``held_out`` column.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    row_number,
    sha2,
    size,
    transform,
)

from cellcohort.llm.credentials import CREDENTIAL_PATTERNS, find_secrets
from cellcohort.llm.language_id import fit_language_model
from cellcohort.llm.mixing import mix_sources
from cellcohort.llm.packing import SequenceLimits, pack_examples
from cellcohort.llm.ppm import fit_ppm
from cellcohort.llm.text_duplicates import near_duplicate_texts
from cellcohort.llm.tokens import WordEncoder
from cellcohort.llm.top_k import top_inner_products
from cellcohort.llm.toxicity import fit_toxicity_model
from cellcohort.llm.url_examples import generate_starter_examples
from cellcohort.llm.url_filter import ALLOW, BLOCK, fit_url_model
from cellcohort.llm.vector_duplicates import near_duplicate_vectors
from cellcohort.llm.vectors import is_finite
from cellcohort.llm.word_baseline import baseline_scores
from cellcohort.workspace import prepare_lookup

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_texts(read_corpus_table(spark, data_dir), threshold=0.85)


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine threshold of 0.95."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th id, quantizing to ``floor(64 * x)``."""
    quantized = transform("embedding", lambda x: floor(64 * x.cast("double")))
    finite_vectors = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite("embedding")
    )
    vectors = finite_vectors.withColumn("embedding", quantized)
    return top_inner_products(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and under a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(7, 2)
    train_docs = docs.where(~held_out)
    ppm_scores = fit_ppm(train_docs, fold=True).score(docs)
    return (
        baseline_scores(docs, train_docs)
        .join(ppm_scores, "doc_id")
        .select(
            "doc_id",
            held_out,
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            col("log10_probability").alias("score"),
            "bits_per_byte",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words :func:`standard_mix` samples from each document."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    mixed = standard_mix(read_corpus_table(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to a model trained on the starter examples."""
    model = fit_url_model(generate_starter_examples(spark))
    verdicts = model.judge(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`standard_packing` layout, with a checksum in place of the token ids."""
    return standard_packing(read_corpus_table(spark, data_dir)).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence secrets, plus all spans found."""
    strong_kinds = [
        pattern.kind for pattern in CREDENTIAL_PATTERNS if not pattern.is_weak
    ]

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_secrets(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a threshold of 0.7."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = _is_held_out(3, 1)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", "toxic")
    )
    scored = fit_toxicity_model(docs.join(prepare_lookup(labels), "doc_id")).score(docs)
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, "density")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with a budget of 150% of the total word count and at most two copies per document.

    ``SOURCE_WEIGHTS`` are assigned round-robin to the sources, sorted by code point, nulls last.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mix_sources(docs, weights, budget=1.5, max_copies=2)


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack into 2,048-token sequences, splitting a document rather than leaving over 16 unused."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    encoder = WordEncoder.load(docs.sparkSession, path)
    return pack_examples(
        docs, encoder, END_ID, SequenceLimits(tokens=2048), max_gap=16
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % modulus == remainder).alias("held_out")
