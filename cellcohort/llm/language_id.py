"""Hierarchical language identification: predict the family, then the language within it.

Features are hashed byte n-grams. One-vs-rest linear SVMs select the family. Within that family,
a one-vs-one SVM for each pair of languages can focus on the features that separate the pair. The
language with the largest minimum pairwise margin is predicted.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    row_number,
    when,
)

from cellcohort.llm.batches import (
    SLICE_BYTES,
    Batches,
    limit_arrow_batch_size,
    map_groups,
    broadcast_per_worker,
    slice_text_batches,
)
from cellcohort.llm.ragged import byte_windows
from cellcohort.llm.sampling import OVERSAMPLING_FACTOR, hash_uniform
from cellcohort.workspace import prepare_lookup, create_parameter_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# ISO 639-1 codes of languages that are easily confused. Any other label is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPARSE_DTYPE = np.dtype([("place", "<u2"), ("value", "<f4")])
_NGRAM_MASKS = np.uint32([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF])[:, None]
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ONLY_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_EXCERPT_CHARACTERS = 48
_EPOCHS = 12
# Maps an SVM margin of 1 to a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0

Languages = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """SVM weights with one row per feature and one column per family or in-family language pair."""

    families: Sequence[Languages]
    family_weights: np.ndarray
    duel_weights: Sequence[np.ndarray]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (0 to 1), replacing any columns with those names.

        Each row is classified independently, using only its full ``text``. Null texts and texts
        without letters get ``und`` with score 0, as do all texts if the model has no languages.
        Ties go to the first label in code point order. Empty input returns an empty DataFrame.
        """
        get_model = broadcast_per_worker(docs.sparkSession, self)

        @arrow_udf("lang string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            result_type = pa.struct([("lang", pa.string()), ("score", pa.float64())])
            return pa.array(
                [get_model().classify(text.as_py()) for text in texts], result_type
            )

        text = col("text").cast("string")
        # Mark the UDF nondeterministic to block filter pushdown, which would evaluate it twice.
        prediction = classify.asNondeterministic()(when(has_letter(text), text))
        return (
            limit_arrow_batch_size(docs)
            .withColumn("lang_pred", prediction)
            .withColumns(
                {"lang_pred": col("lang_pred.lang"), "score": col("lang_pred.score")}
            )
        )

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return a text's language and a confidence from its smallest margin across both levels."""
        if text is None or not self.families:
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        family, family_margin = 0, math.inf
        if len(self.families) > 1:
            margins = values @ self.family_weights[indices]
            family = margins.argmax()
            family_margin = margins.max()
        members = self.families[family]
        scores = [math.inf] * len(members)
        pairs = combinations(range(len(members)), 2)
        for (i, j), margin in zip(pairs, values @ self.duel_weights[family][indices]):
            scores[i], scores[j] = min(scores[i], margin), min(scores[j], -margin)
        min_margin = min(family_margin, max(scores))
        confidence = (1 + math.tanh(_CONFIDENCE_SLOPE * min_margin / 2)) / 2
        return members[scores.index(max(scores))], confidence


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_class: int = 2000,
    cost: float = 1.0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, training each binary SVM in its own task.

    Each SVM uses at most ``examples_per_class`` texts per class, split evenly among that class's
    languages, plus a short excerpt of each so that it generalizes to short texts. Rows with no
    label or no letters are skipped, and rows are deduplicated. Other columns are ignored.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).where(col("lang").isNotNull() & has_letter(col("text")))
    counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds over {MAX_LANGUAGES} labels")
    family_of = {
        lang: tuple(members) for members in families.values() for lang in members
    }
    groups = sorted(
        {tuple(sorted(counts.keys() & family_of.get(lang, [lang]))) for lang in counts}
    )

    one_vs_rest = [
        (members, tuple(sorted(counts.keys() - members))) for members in groups
    ]
    one_vs_one = [
        [((pos,), (neg,)) for pos, neg in combinations(members, 2)]
        for members in groups
    ]
    problem_sets = [one_vs_rest if len(groups) > 1 else [], *one_vs_one]
    problems = [problem for subset in problem_sets for problem in subset]
    examples = _build_training_examples(labelled, counts, examples_per_class)
    weights = _train_classifiers(examples, problems, examples_per_class, cost)
    family_weights, *pairwise_weights = (
        np.ascontiguousarray(block.T)
        for block in np.split(
            weights, np.cumsum([len(subset) for subset in problem_sets])[:-1]
        )
    )
    return LanguageModel(groups, family_weights, pairwise_weights)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed 1- to 4-byte n-gram indices and square roots of their relative frequencies."""
    letters = f" {text.lower()} ".encode().translate(_ONLY_LETTERS)
    windows = byte_windows(np.frombuffer(letters, np.uint8), "<u4")
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for start in range(0, len(windows), SLICE_BYTES):
        chunk = windows[start : start + SLICE_BYTES]
        ngrams = chunk[chunk & 0xFFFF != 0x2020] & _NGRAM_MASKS
        counts += np.bincount(
            (ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).ravel(),
            minlength=_NUM_FEATURES,
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


def _build_training_examples(
    labelled: DataFrame, counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Sample texts per language, featurize them and their excerpts, and add the sample ``rank``."""
    rates = [
        (lang, OVERSAMPLING_FACTOR * per_language / count)
        for lang, count in counts.items()
    ]
    rates = create_parameter_table(
        labelled.sparkSession, rates, "lang string, share double"
    )
    hashed = labelled.withColumn("draw", hash_uniform("text")).join(
        broadcast(rates), "lang"
    )

    def encode(text: str) -> bytes:
        return np.rec.fromarrays(_extract_features(text), _SPARSE_DTYPE).tobytes()

    def featurize(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            starts = [max(len(text) - _EXCERPT_CHARACTERS, 0) // 2 for text in texts]
            excerpts = [
                text[i : i + _EXCERPT_CHARACTERS] for text, i in zip(texts, starts)
            ]
            features = {
                "whole": [*map(encode, texts)],
                "excerpt": [*map(encode, excerpts)],
            }
            yield pa.record_batch(
                {"lang": batch["lang"], "draw": batch["draw"], **features}
            )

    sampled = (
        hashed.where(col("draw") < col("share"))
        .select("lang", "draw", "text")
        .distinct()
    )
    rows = sampled.mapInArrow(
        featurize, "lang string, draw double, whole binary, excerpt binary"
    )
    return rows.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )


def _train_classifiers(
    examples: DataFrame,
    problems: Sequence[tuple[Languages, Languages]],
    per_class: int,
    cost: float,
) -> np.ndarray:
    """Return one row of SVM weights per binary problem, treating its first class as positive."""
    quotas = create_parameter_table(
        examples.sparkSession,
        [
            (problem_id, lang, sign, max(per_class // len(languages), 1))
            for problem_id, classes in enumerate(problems)
            for sign, languages in zip((1, -1), classes)
            for lang in languages
        ],
        "contest int, lang string, sign int, seats int",
    )
    train_set = examples.join(prepare_lookup(quotas), "lang").where(
        col("rank") <= col("seats")
    )
    fitted = map_groups(
        train_set, ["contest"], partial(_fit_svm, cost), "contest int, weights binary"
    )
    weights = np.zeros((len(problems), _NUM_FEATURES), np.float32)
    for problem_id, serialized in fitted.collect():
        weights[problem_id] = np.frombuffer(serialized, np.float32)
    return weights


def _fit_svm(cost: float, contest: pa.RecordBatch) -> list:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = list(
        _iter_signed_rows(
            contest.sort_by([("lang", "ascending"), ("rank", "ascending")])
        )
    )
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(rows))
    diagonal = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = values @ weights[indices] - 1 + diagonal * duals[i]
            if step := max(-gradient / (1 + diagonal), -duals[i]):
                duals[i] += step
                weights[indices] += step * values
    return [contest["contest"][:1], [weights.astype(np.float32).tobytes()]]


def _iter_signed_rows(
    contest: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for column in ("whole", "excerpt"):
        for sign, serialized in zip(contest["sign"].to_pylist(), contest[column]):
            row = np.frombuffer(serialized.as_buffer(), _SPARSE_DTYPE)
            yield row["place"], sign * row["value"]
