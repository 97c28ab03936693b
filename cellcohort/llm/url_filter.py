"""URL allow/block classification using only built-in Spark functions.

Explicit rules take precedence. All other URLs are classified by logistic regression on hashed
character n-grams of the host and path. The fixed-size weight vector is embedded in the query plan
as a single literal, so inference needs no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from cellcohort.llm.sampling import bounded_sample

ALLOW, BLOCK = "allow", "block"
NUM_FEATURES = 1 << 15
NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on L2-normalized hashed features. The last weight is the intercept."""

    weights: np.ndarray

    def log_odds(self, features: Column) -> Column:
        weights_csv = ",".join(f"{weight:.9g}" for weight in self.weights)
        weights = split(lit(weights_csv), ",").cast("array<double>")
        total = aggregate(features, lit(0.0), lambda acc, index: acc + weights[index])
        return total / sqrt(greatest(size(features), lit(1))) + float(self.weights[-1])

    def judge(
        self,
        pages: DataFrame,
        rules: Mapping[str, str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add or overwrite the ``host``, ``path``, ``rule``, ``score`` and ``verdict`` columns.

        ``rules`` maps a host and path prefix, such as ``example.net/en/``, to a verdict. A rule
        matches its host and all subdomains. The longest matching rule applies, with ties broken by
        host length. If no rule matches, a URL is blocked when ``score``, the predicted block
        probability, exceeds ``threshold``.

        A URL that is null or lacks ``://`` is classified by the model with an empty host and path.
        Long URLs are not truncated. Rows are classified independently, and empty input returns an
        empty DataFrame.
        """
        sorted_rules = sorted(
            rules or {}, key=lambda rule: (-len(rule), -rule.index("/"), rule)
        )
        rule_matches = [when(_matches_rule(rule), rule) for rule in sorted_rules]
        rule_verdicts = [
            when(col("rule") == rule, rules[rule]) for rule in sorted_rules
        ]
        model_verdict = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        return (
            _with_host_and_path(pages)
            .withColumn("rule", coalesce(*rule_matches, lit(None).cast("string")))
            .withColumn("score", _feature_indices())
            .withColumn("score", 1 / (1 + exp(-self.log_odds(col("score")))))
            .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
        )


def fit_url_model(
    labelled_df: DataFrame,
    penalty: float = 0.1,
    max_examples: int = 20_000,
    tolerance: float = 1e-6,
) -> UrlModel:
    """Fit a model to ``url`` and ``verdict`` by minimising summed log-loss plus an L2 penalty.

    The input is sampled down to at most ``max_examples`` rows, whose features are collected to the
    driver. Rows with an unknown verdict are skipped, and duplicates are not removed. Empty input
    gives all-zero weights, which block nothing.
    """
    valid_df = labelled_df.select("url", "verdict").where(
        col("verdict").isin(ALLOW, BLOCK)
    )
    sample_df = _with_host_and_path(
        bounded_sample(valid_df, max_examples, "url", "verdict")
    )
    examples = sample_df.select(_feature_indices(), col("verdict") == BLOCK).collect()
    labels = np.array([1.0 if is_blocked else -1.0 for _, is_blocked in examples])
    feature_counts = np.array([len(features) for features, _ in examples], int)
    row_ids = np.repeat(np.arange(len(examples)), feature_counts)
    feature_ids = np.fromiter(
        chain.from_iterable(features for features, _ in examples), int
    )
    values = 1 / np.sqrt(feature_counts[row_ids])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = labels * (
            np.bincount(row_ids, weights[feature_ids] * values, len(labels))
            + weights[-1]
        )
        residuals = labels * (np.tanh(margins / 2) - 1) / 2
        gradient = np.append(
            np.bincount(feature_ids, residuals[row_ids] * values, NUM_FEATURES),
            residuals.sum(),
        )
        loss = np.logaddexp(0, -margins).sum()
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    return UrlModel(
        _minimise_lbfgs(loss_and_gradient, np.zeros(NUM_FEATURES + 1), tolerance)
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )


def _matches_rule(rule: str) -> Column:
    host, path = rule.split("/", 1)
    in_domain = concat(lit("."), "host").endswith(f".{host.lower()}")
    return in_domain & col("path").startswith(f"/{path}")


def _feature_indices() -> Column:
    """Return the distinct hashed n-gram indices, normalizing separators to "." and digits to 0."""

    def hash_ngrams(column: str, length: int) -> Column:
        padded = concat(lit("."), lower(column), lit("."))
        normalized = translate(padded, "-_/+123456789", "....000000000")
        ngrams = regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(column), ngram), lit(NUM_FEATURES))
        )

    index_arrays = [
        hash_ngrams(column, length)
        for column in ("host", "path")
        for length in NGRAM_LENGTHS
    ]
    return array_distinct(concat(*index_arrays))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a strictly convex objective with L-BFGS, halving steps that do not reduce the loss."""
    loss, gradient = objective(params)
    step = -gradient / max(np.linalg.norm(gradient), 1)
    history = []
    for _ in range(_MAX_ITERATIONS):
        if -gradient @ step <= tolerance * loss:
            break
        new_loss, new_gradient = objective(params + step)
        if not new_loss < loss:
            step = step / 2
            continue
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, new_gradient - gradient)]
        params = params + step
        loss = new_loss
        gradient = new_gradient

        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        param_delta, grad_delta = history[-1]
        step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
    return params
