"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

A text's *density* is the total weight of its matched terms divided by its smoothed word count. A
term is a whole word, a phrase, or a stem such as ``idiot*`` that matches by prefix. When matches
share a start offset only the highest weight counts, and matches inside an exception phrase are
ignored. A logistic calibration curve maps density to a score. Training on labelled texts can add
terms in any language, down-weight harmless ones and fit the curve.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exp,
    from_json,
    greatest,
    lit,
    log,
    try_element_at,
    when,
    xxhash64,
)

from cellcohort.llm.batches import Batches, limit_arrow_batch_size, slice_text_batches
from cellcohort.llm.folding import TextNormalizer
from cellcohort.llm.ragged import row_indices
from cellcohort.llm.words import shingle_sets, split_words
from cellcohort.workspace import prepare_lookup, materialize

# Common English insults. Terms with fewer benign uses have higher weights.
INSULTS = {
    "asshole": 1.0,
    "bastard": 1.0,
    "bitch": 1.0,
    "clown": 0.6,
    "cretin": 1.0,
    "dimwit": 1.0,
    "disgusting": 0.7,
    "dumb": 0.7,
    "dumbass": 1.0,
    "fool": 0.6,
    "fuck off": 1.5,
    "fuck you": 1.5,
    "go to hell": 1.0,
    "idiot": 1.0,
    "idiots": 1.0,
    "imbecile": 1.0,
    "jerk": 0.7,
    "kill yourself": 3.0,
    "loser": 0.8,
    "losers": 0.8,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.8,
    "piece of shit": 1.5,
    "scum": 1.0,
    "scumbag": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.6,
    "worthless": 0.8,
}
# Everyday phrases in which one of those words is harmless.
HARMLESS_PHRASES = (
    "april fool",
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "fool proof",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Added to every word count so that a single match does not inflate a short text's density.
SMOOTHING_WORDS = 100
STEM_MARK = "*"
# Prefix lengths of the stems learned in addition to whole words.
STEM_LETTERS = (4, 5, 6, 7)
_NEUTRAL_DENSITY, _DENSITY_FLOOR = 0.005, 0.001
# Prior log odds that a term is abusive, for seed lexicon terms and for all other terms.
_LISTED_ODDS, _UNLISTED_ODDS = 6.0, -6.0
# Assumed toxic rate among texts that contain an abusive word.
_ABUSIVE_PRECISION = 0.9
_MIN_WEIGHT = 0.1
_CURVE_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    intercept: float = 0.0
    slope: float = 3.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``density`` and ``score`` (0 to 1) columns.

        Each row is scored independently on its full ``text``. Null or empty text gets density 0
        and the minimum score. Empty input returns an empty DataFrame.
        """
        density = _lexicon_density(self.exceptions, [self.weights], lit(0))
        score = _sigmoid(
            self.intercept + self.slope * _log_density_ratio(col("density"))
        )
        return (
            limit_arrow_batch_size(docs)
            .withColumn("density", density)
            .withColumn("score", score)
        )


def fit_toxicity_model(
    labelled_df: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_terms: int = 50_000,
) -> ToxicityModel:
    """Update ``base_model`` using all rows of ``doc_id``, ``text`` and ``toxic`` (1 or 0).

    A term's weight is its posterior probability of being abusive, given its toxic and clean
    document counts, discounted for clean occurrences. The top ``max_terms`` words and stems by
    weight are added to the lexicon.

    Rows with any other label or null text are skipped. Exact duplicates and most near-duplicates
    count once; otherwise every word of a heavily duplicated text could be learned as abusive.
    Returns ``base_model`` unchanged if either class is missing.
    """
    examples_df = materialize(
        _deduplicate_examples(limit_arrow_batch_size(labelled_df))
    )
    class_counts = dict(examples_df.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base_model
    normalizer = TextNormalizer()
    seed_lexicon = _normalize_lexicon(base_model.weights, normalizer)

    base_rate = class_counts[1] / (class_counts[0] + class_counts[1])
    toxic, clean = col("toxic"), col("clean")
    weights_df = _count_terms(examples_df, normalizer).select(
        "term",
        _term_weight(toxic, greatest(clean - 1, lit(0)), base_rate, seed_lexicon).alias(
            "less_one_clean"
        ),
        _term_weight(greatest(toxic - 1, lit(0)), clean, base_rate, seed_lexicon).alias(
            "less_one_toxic"
        ),
        _term_weight(toxic, clean, base_rate, seed_lexicon).alias("weight"),
    )
    is_seed_term = col("term").isin(*seed_lexicon)
    top_terms = (
        weights_df.where(is_seed_term | (col("less_one_clean") > 0))
        .orderBy(~is_seed_term, desc("weight"), "term")
        .limit(max_terms + len(seed_lexicon))
        .collect()
    )
    *leave_one_out_weights, weights = (
        seed_lexicon | {row.term: row[name] for row in top_terms}
        for name in weights_df.columns[1:]
    )

    # Calibrate on leave-one-out weights so that a text's own label does not leak into its density.
    log_ratio = _log_density_ratio(
        _lexicon_density(base_model.exceptions, leave_one_out_weights, toxic)
    )
    bins = examples_df.groupBy(F.round(log_ratio, 2), "toxic").count().collect()
    intercept, slope = _fit_calibration_curve(
        np.array(sorted(bins)), np.array([base_model.intercept, base_model.slope])
    )
    weights = {term: weight for term, weight in weights.items() if weight}
    return replace(
        base_model, weights=weights, intercept=float(intercept), slope=float(slope)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _log_density_ratio(density: Column) -> Column:
    return log((density + _DENSITY_FLOOR) / (_NEUTRAL_DENSITY + _DENSITY_FLOOR))


def _normalize_lexicon(
    weights: Mapping[str, float], normalizer: TextNormalizer
) -> dict[str, float]:
    return {
        normalized + STEM_MARK * term.endswith(STEM_MARK): weights[term]
        for term, normalized in zip(weights, map(str.strip, normalizer(list(weights))))
        if normalized
    }


def _lexicon_density(
    exceptions: Sequence[str],
    lexicons: Sequence[Mapping[str, float]],
    lexicon_index_col: Column,
) -> Column:
    """Compute the density of ``text`` using the lexicon selected by ``lexicon_index_col``."""
    normalizer = TextNormalizer()
    lexicons = [_normalize_lexicon(lexicon, normalizer) for lexicon in lexicons]
    exception_phrases = _normalize_lexicon(dict.fromkeys(exceptions, 0.0), normalizer)
    # The automaton needs at least one pattern; "." is safe as it never occurs in normalized text.
    phrases = sorted({".", *exception_phrases, *chain(*lexicons)})
    weights = np.array(
        [[lexicon.get(phrase, 0.0) for phrase in phrases] for lexicon in lexicons]
    )
    is_exception = np.array([phrase in exception_phrases for phrase in phrases])
    patterns = [f" {phrase} ".removesuffix(f"{STEM_MARK} ") for phrase in phrases]
    lengths = np.array([*map(len, patterns)])
    automaton = ahocorasick.Automaton()
    for pattern_id, pattern in enumerate(patterns):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()

    def compute_density(normalized_text: str, lexicon_index: int) -> float:
        matches = np.fromiter(
            chain.from_iterable(automaton.iter(normalized_text)), np.int64
        )
        ends, pattern_ids = matches.reshape(-1, 2).T
        starts = ends + 1 - lengths[pattern_ids]
        exception_mask = is_exception[pattern_ids]
        match_weights = weights[lexicon_index, pattern_ids]
        if exception_mask.any():
            exception_ends = np.zeros(len(normalized_text), np.int32)
            np.maximum.at(exception_ends, starts[exception_mask], ends[exception_mask])
            match_weights *= np.maximum.accumulate(exception_ends)[starts] < ends
        max_weights = np.zeros(len(starts))
        np.maximum.at(
            max_weights, np.unique(starts, return_inverse=True)[1], match_weights
        )
        return max_weights.sum() / (normalized_text.count(" ") - 1 + SMOOTHING_WORDS)

    @arrow_udf("double")
    def density_udf(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts, "choice": lexicon_indices})]
        )
        densities = (
            map(
                compute_density,
                normalizer(batch["text"].to_pylist()),
                batch["choice"].to_pylist(),
            )
            for batch in batches
        )
        return pa.array(chain.from_iterable(densities), pa.float64())

    # Mark as nondeterministic to prevent filter pushdown, which would evaluate the UDF twice.
    return density_udf.asNondeterministic()(
        col("text").cast("string"), lexicon_index_col
    )


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, which near-duplicates usually share."""

    @arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        min_hashes = []
        for batch in slice_text_batches([pa.record_batch({"text": texts})]):
            shingles, bounds = shingle_sets(batch["text"], 5)
            min_hashes.append(
                np.append(shingles.view(np.int64), 0)[bounds[:-1]]
                * (np.diff(bounds) > 0)
            )
        return pa.array(np.concatenate(min_hashes))

    valid_df = labelled_df.where(
        col("toxic").isin(0, 1) & col("text").isNotNull()
    ).select(
        xxhash64("doc_id", "text").alias("row"),
        col("text").cast("string"),
        col("toxic").cast("int"),
    )
    canonical_df = valid_df.groupBy(minhash_udf("text"), "toxic").agg(
        F.min("row").alias("row")
    )
    selected_df = valid_df.join(
        prepare_lookup(canonical_df.select("row", "toxic")),
        ["row", "toxic"],
        "left_semi",
    )
    return selected_df.select("text", "toxic").distinct()


def _count_terms(examples_df: DataFrame, normalizer: TextNormalizer) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each normalized word or stem ``term``."""

    def count_partition(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            terms, bounds = split_words(pa.array(normalizer(batch["text"].to_pylist())))
            row_ids, term_ids = row_indices(bounds), np.arange(len(terms))
            # Derive each stem length's terms and distinct (row, term) pairs from the next longer one.
            for stem_length in (None, *sorted(STEM_LETTERS, reverse=True)):
                prefixes = (
                    pc.utf8_slice_codeunits(terms, 0, stem_length)
                    if stem_length
                    else terms
                )
                encoded = prefixes.dictionary_encode()
                terms, vocab_size = encoded.dictionary, len(encoded.dictionary)
                pairs = np.sort(
                    row_ids * vocab_size + encoded.indices.to_numpy()[term_ids]
                )
                row_ids, term_ids = np.divmod(
                    pairs[np.diff(pairs, prepend=-1) > 0], max(vocab_size, 1)
                )
                is_toxic = batch["toxic"].to_numpy()[row_ids] == 1
                counts = [
                    np.bincount(term_ids[mask], minlength=vocab_size)
                    for mask in (is_toxic, ~is_toxic)
                ]
                marked_terms = pc.binary_join_element_wise(
                    terms, STEM_MARK if stem_length else "", ""
                )
                counts_batch = pa.record_batch(
                    [marked_terms, *counts], names=["term", "toxic", "clean"]
                )
                yield counts_batch.filter(
                    pc.utf8_length(terms).to_numpy() >= (stem_length or 0)
                )

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "term string, toxic long, clean long"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _term_weight(
    n_toxic: Column,
    n_clean: Column,
    base_rate: float,
    seed_lexicon: Mapping[str, float],
) -> Column:
    """Weight ``term`` by the evidence that it is abusive rather than toxic only at ``base_rate``."""
    precision = max(_ABUSIVE_PRECISION, (1 + base_rate) / 2)
    log_likelihood_ratio = n_toxic * math.log(
        precision / base_rate
    ) + n_clean * math.log((1 - precision) / (1 - base_rate))
    seed_weights = from_json(lit(json.dumps(seed_lexicon)), "map<string, double>")
    raw_weight = greatest(
        _sigmoid(log_likelihood_ratio + _UNLISTED_ODDS),
        _sigmoid(log_likelihood_ratio + _LISTED_ODDS)
        * try_element_at(seed_weights, "term"),
    )
    weight = raw_weight * ((n_toxic + 1) / (n_toxic + n_clean + 1)) ** 2
    return when(weight >= _MIN_WEIGHT, weight).otherwise(0.0)


def _fit_calibration_curve(bins: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Fit a logistic intercept and slope to (log ratio, label, count) bins, shrunk to ``prior``."""
    log_ratios, labels, counts = bins.T
    design = np.column_stack([np.ones(len(bins)), log_ratios])
    params = prior
    for _ in range(_CURVE_STEPS):
        probabilities = (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (counts * (probabilities - labels)) + params - prior
        hessian = design.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(np.abs(step).max(), 1)
    return params
