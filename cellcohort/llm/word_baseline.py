"""Unigram model with add-one (Laplace) smoothing, used as a baseline for language model scores."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from cellcohort.llm.key_tables import MAX_FREQUENT_KEYS, count_keys, sum_key_values
from cellcohort.llm.words import word_hashes
from cellcohort.workspace import materialize


def baseline_scores(
    docs: DataFrame, train_df: DataFrame, frequent_rows: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per ``doc_id``.

    Tokens are a text's ASCII-lowercased words, identified by 64-bit hashes, plus one end-of-text
    token. With N training tokens and vocabulary size V, a token seen c times contributes
    log10((c + 1) / (N + V + 1)).

    Null text is treated as empty. Rows with the same id, including null, are summed. With no
    training rows, all tokens are out of vocabulary and every score is 0.
    """
    counts_df = materialize(count_keys(train_df, word_hashes))
    n_end_tokens = train_df.count()
    n_words, vocab_size = counts_df.agg(F.sum("count"), count("*")).first()
    n_train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = vocab_size + min(n_end_tokens, 1)

    log_counts_df = counts_df.withColumn("value", log10(col("count") + 1))
    n_tokens = col("keys") + col("texts")
    log_numerator = col("total") + col("texts") * math.log10(n_end_tokens + 1)
    return sum_key_values(
        docs, word_hashes, log_counts_df, frequent_rows=frequent_rows
    ).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("known") + col("texts") * min(n_end_tokens, 1)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (log_numerator - n_tokens * math.log10(n_train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
    )
