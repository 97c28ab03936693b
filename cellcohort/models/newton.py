"""Newton's method for L2-regularised logistic regression, with one Spark aggregation per step.

The objective is the summed log-loss plus half the sum of squared coefficients; the intercept is not
penalised. With few features the full Hessian is cheap to aggregate, and about five passes converge
to machine precision. MLlib's L-BFGS takes a dozen passes and stalls at seven digits.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, greatest, lit, log1p, struct

from cellcohort.functions.numbers import sum_columns

MAX_ITERATIONS = 100
# Convergence is quadratic: after a step this small, the remaining error is about its square.
STEP_TOLERANCE = 1e-5


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def start(features: Sequence[str]) -> dict:
    """Return the initial solver state. ``trial`` and ``best`` are [intercept, *coefficients]."""
    initial_weights = [0.0] * (len(features) + 1)
    return {
        "trial": initial_weights,
        "best": initial_weights,
        "best_loss": np.inf,
        "done": False,
    }


def with_margin(df: DataFrame, features: Sequence[str], weights: Column) -> DataFrame:
    """Add the ``margin`` and ``chance`` (predicted probability) used by :func:`objective_sums`."""
    margin = weights[0] + sum_columns(
        col(name) * weights[i] for i, name in enumerate(features, 1)
    )
    return df.withColumn("margin", margin).withColumn("chance", sigmoid(col("margin")))


def objective_sums(features: Sequence[str]) -> Column:
    """Aggregate the ``loss``, its ``gradient`` and the upper triangle of its ``hessian``."""
    x = [lit(1.0), *map(col, features)]
    margin, probability, label = map(col, ("margin", "chance", "label"))
    loss = log1p(exp(-F.abs(margin))) + greatest(margin, lit(0.0)) - label * margin
    residual = probability - label
    curvature = probability * (1 - probability)
    hessian = [F.sum(curvature * x[i] * x[j]) for i, j in zip(*np.triu_indices(len(x)))]
    return struct(
        F.sum(loss).alias("loss"),
        array(*(F.sum(residual * column) for column in x)).alias("gradient"),
        array(*hessian).alias("hessian"),
    )


def local_objective_sums(
    feature_matrix: np.ndarray, labels: np.ndarray, weights: Sequence[float]
) -> np.ndarray:
    """Compute the three :func:`objective_sums` for in-memory rows, concatenated into one array."""
    x = np.column_stack([np.ones(len(feature_matrix)), feature_matrix])
    margin = x @ weights
    probability = (1 + np.tanh(margin / 2)) / 2
    loss = np.sum(np.logaddexp(0, margin) - labels * margin)
    hessian = (x.T * (probability * (1 - probability)) @ x)[
        np.triu_indices(len(weights))
    ]
    return np.concatenate([[loss], (probability - labels) @ x, hessian])


def advance(search: Mapping, sums: Mapping) -> dict:
    """Take a Newton step from the trial weights, or halve the last step if the loss increased."""
    weights = np.asarray(search["trial"])
    penalty_mask = np.arange(len(weights)) > 0
    loss = sums["loss"] + weights**2 @ penalty_mask / 2
    if loss > search["best_loss"] * (1 + 1e-9):
        return {**search, "trial": (weights + search["best"]) / 2}
    hessian = np.empty((len(weights), len(weights)))
    i, j = np.triu_indices(len(weights))
    hessian[i, j] = hessian[j, i] = sums["hessian"]
    step = np.linalg.solve(
        hessian + np.diag(penalty_mask), sums["gradient"] + weights * penalty_mask
    )
    converged = np.abs(step).max() < STEP_TOLERANCE
    return {
        "trial": weights - step,
        "best": weights,
        "best_loss": loss,
        "done": converged,
    }
