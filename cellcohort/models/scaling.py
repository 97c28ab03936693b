"""Z-score standardisation with the population standard deviation (MLlib's scaler uses n - 1)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    when,
)

from cellcohort.schemas import POPULATIONS


def scaling_moments(features: Sequence[str]) -> list[Column]:
    """Build the aggregate arrays ``means``, ``deviations`` and ``varies``, one element per feature.

    A constant feature uses its exact value as the mean and a deviation of 1, so it scales to 0.
    """
    varies = {
        name: coalesce(F.min(name) < F.max(name), lit(False)) for name in features
    }
    means = [
        coalesce(when(varies[name], avg(name)), F.min(name), lit(0.0))
        for name in features
    ]
    deviations = [
        when(varies[name], stddev_pop(name)).otherwise(1.0) for name in features
    ]
    return [
        array(*means).alias("means"),
        array(*deviations).alias("deviations"),
        array(*varies.values()).alias("varies"),
    ]


def z_scores(
    features: Sequence[str],
    means: Column | Sequence[float],
    deviations: Column | Sequence[float],
) -> dict[str, Column]:
    """Build a z-score expression per feature from lists or array columns. Nulls become 0."""
    return {
        name: coalesce((col(name) - means[i]) / deviations[i], lit(0.0))
        for i, name in enumerate(features)
    }


@dataclass(frozen=True)
class Scaler:
    features: Sequence[str]
    samples: int
    means: Sequence[float]
    deviations: Sequence[float]
    varies: Sequence[bool]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = POPULATIONS) -> "Scaler":
        return cls(
            list(features), *df.agg(count("*"), *scaling_moments(features)).first()
        )

    def columns(self) -> list[Column]:
        return list(z_scores(self.features, self.means, self.deviations).values())

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(z_scores(self.features, self.means, self.deviations))

    def transform_matrix(self, x: np.ndarray) -> np.ndarray:
        return np.nan_to_num((x - self.means) / self.deviations)
