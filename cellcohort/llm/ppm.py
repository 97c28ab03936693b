"""Compute text code lengths using prediction by partial matching (PPM; Cleary and Witten, 1984).

A byte is predicted from the longest context seen in training. If it never followed that context,
the coder emits an *escape* and backs off to the next shorter one, *excluding* the bytes predicted
by the longer one. Below the empty context all remaining bytes are equally likely. A context's
escape count is its number of distinct successors (Moffat's method C).

The trie is stored as two tables, so it does not need to fit on one machine. A node's id is a 1 bit
followed by the bytes of its path; dropping the last byte gives its context.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log10,
    max_by,
    posexplode,
    shiftright,
    when,
)

from cellcohort.llm.key_tables import MAX_FREQUENT_KEYS, count_keys, sum_key_values
from cellcohort.llm.ragged import byte_windows, string_bytes
from cellcohort.llm.words import split_words
from cellcohort.workspace import materialize

ALPHABET = 256
MAX_ORDER = 6
# Never occurs in UTF-8. Pads the context before a text and is encoded once as its end marker.
BOUNDARY = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """A pretrained PPM model.

    ``symbols`` has each observed ``node`` with its ``order``, ``count`` and ``log_p`` given its
    context. ``escapes`` has each observed ``context`` with ``log_escape``: the log10 escape
    probability plus the correction for excluding its successors from the next shorter context.
    """

    order: int
    fold: bool
    symbols: DataFrame
    escapes: DataFrame

    def score(
        self, docs: DataFrame, frequent_rows: int = MAX_FREQUENT_KEYS
    ) -> DataFrame:
        """Return ``n_bytes`` encoded, ``log10_probability`` and ``bits_per_byte`` per ``doc_id``.

        Texts are encoded without truncation, including the end marker. A null text is treated as
        empty, so only its end marker is scored. Rows with the same id, including null, are summed
        as one document. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        lookup = self.symbols.where(col("order") == self.order).select(
            col("node").alias("key"), "count", col("log_p").alias("value")
        )
        extract = partial(_extract_full_context_nodes, self.order, self.fold)
        return sum_key_values(
            docs, extract, lookup, self._escape_down, frequent_rows
        ).select(
            "doc_id",
            col("keys").alias("n_bytes"),
            col("total").alias("log10_probability"),
            (-col("total") / math.log10(2) / col("keys")).alias("bits_per_byte"),
        )

    def _escape_down(self, unseen_keys: DataFrame) -> DataFrame:
        """Score bytes unseen in their full context by backoff: escapes plus the longest match."""
        backoff_steps = (
            unseen_keys.select("key", _explode_suffixes("key", self.order))
            .withColumn("context", shiftright("node", 8))
            .join(
                self.symbols.where(col("order") < self.order).drop("order"),
                "node",
                "left",
            )
            .join(self.escapes, "context", "left")
        )
        is_unseen = col("log_p").isNull()
        log_escape = F.sum(when(is_unseen, col("log_escape")))
        log_p = max_by("log_p", when(~is_unseen, col("order")))
        value = coalesce(log_escape, lit(0.0)) + coalesce(
            log_p, lit(-math.log10(ALPHABET))
        )
        return backoff_steps.groupBy("key").agg(value.alias("value"))


def fit_ppm(docs: DataFrame, order: int = 5, fold: bool = False) -> PpmModel:
    """Fit a PPM model by counting all contexts of up to ``order`` bytes, with no sampling or pruning.

    With ``fold``, text is normalized to ASCII-lowercased words separated by single spaces. Null
    texts are treated as empty, and duplicate rows are counted separately. A model fitted on empty
    input assigns eight bits to every byte.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    max_order_counts = count_keys(
        docs, partial(_extract_full_context_nodes, order, fold)
    )
    # A context has at most 256 successors and 256 one-byte extensions, so there is no key skew.
    context_total = F.sum(col("count") + 1).over(
        Window.partitionBy(shiftright("node", 8))
    )
    nodes = materialize(
        max_order_counts.select(_explode_suffixes("key", order), "count")
        .groupBy("order", "node")
        .agg(F.sum("count").alias("count"))
        .withColumn("mass", context_total)
    )

    lower_order_nodes = nodes.where(col("order") < order).select(
        "node", "count", "mass"
    )
    contexts = (
        nodes.withColumn("suffix", _suffix_node(col("node"), col("order") - 1))
        .join(
            lower_order_nodes.toDF("suffix", "count_below", "mass_below"),
            "suffix",
            "left",
        )
        .fillna({"count_below": 1, "mass_below": ALPHABET})
        .groupBy(shiftright("node", 8).alias("context"), "mass", "mass_below")
        .agg(count("*").alias("followers"), F.sum("count_below").alias("excluded"))
    )
    remaining_mass = greatest(col("mass_below") - col("excluded"), lit(1))
    escape_weight = col("followers") / col("mass") * col("mass_below") / remaining_mass
    escapes = materialize(
        contexts.select("context", log10(escape_weight).alias("log_escape"))
    )
    symbols = nodes.withColumn("log_p", log10(col("count") / col("mass"))).drop("mass")
    return PpmModel(order, fold, symbols, escapes)


def _suffix_node(node: Column, order: Column) -> Column:
    """Return the node for the same byte with its context truncated to the last ``order`` bytes."""
    leading_bit = call_function("shiftleft", lit(1).cast("long"), 8 * (order + 1))
    return node % leading_bit + leading_bit


def _explode_suffixes(node_col: str, max_order: int) -> Column:
    nodes = [_suffix_node(col(node_col), lit(order)) for order in range(max_order + 1)]
    return posexplode(array(*nodes)).alias("order", "node")


def _extract_full_context_nodes(
    order: int, fold: bool, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-context node id of every byte and end marker, and each text's offsets."""
    if fold:
        words, bounds = split_words(pc.ascii_lower(texts))
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words), pa.scalar(" ", words.type)
        )
    content = texts.fill_null("").cast(pa.binary())
    padded = pc.binary_join_element_wise(BOUNDARY * order, content, BOUNDARY, b"")
    data, bounds = string_bytes(padded)
    bits = 8 * (order + 1)
    nodes = byte_windows(data, ">u8") >> (64 - bits)
    nodes |= 1 << bits
    within_text = np.ones(len(data), bool)
    within_text[bounds[1:, None] - np.arange(1, order + 1)] = False
    return nodes[within_text], bounds - order * np.arange(len(bounds))
