"""Per-group logistic regression, with all models fitted together in a few passes over the data.

Group sizes are skewed by orders of magnitude, so no group is assigned to a single task. Each
:mod:`.newton` iteration is one aggregation over all unconverged groups, and the model state stays
in a DataFrame.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least, lit, pandas_udf, struct

from cellcohort.functions.numbers import zero_if_negligible
from cellcohort.models import newton
from cellcohort.models.newton import advance
from cellcohort.models.scaling import scaling_moments, z_scores
from cellcohort.schemas import POPULATIONS
from cellcohort.workspace import prepare_lookup

NEGLIGIBLE_COEFFICIENT = 1e-6


def fit_per_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return class counts, ``intercept`` and coefficients for every group that has both labels.

    Features are standardised within their group.
    """
    keys = list(keys)
    initial_state = [
        lit(value).alias(name) for name, value in newton.start(features).items()
    ]
    models_df = prepare_lookup(
        df.groupBy(keys)
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            *scaling_moments(features),
        )
        .where(least("positives", "negatives") > 0)
        .withColumn("search", struct(*initial_state))
    )
    scaled_features = z_scores(features, col("means"), col("deviations"))
    weights = col("search.trial")
    sums = newton.objective_sums(features)

    @pandas_udf(models_df.schema["search"].dataType)
    def newton_step_udf(states: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            map(advance, states.to_dict("records"), totals.to_dict("records"))
        )

    for _ in range(newton.MAX_ITERATIONS):
        unconverged_df = models_df.where(~col("search.done"))
        if unconverged_df.isEmpty():
            coefficients = [
                zero_if_negligible(weights[i], NEGLIGIBLE_COEFFICIENT).alias(name)
                for i, name in enumerate(["intercept", *features])
            ]
            return models_df.select(*keys, "positives", "negatives", *coefficients)
        updated_df = (
            newton.with_margin(
                df.join(unconverged_df, keys).withColumns(scaled_features),
                features,
                weights,
            )
            .groupBy(keys)
            .agg(sums.alias("sums"))
            .join(unconverged_df, keys)
            .withColumn("search", newton_step_udf("search", "sums"))
            .drop("sums")
        )
        models_df = prepare_lookup(
            updated_df.unionByName(models_df.where("search.done"))
        )
    raise RuntimeError(
        f"some models have not converged after {newton.MAX_ITERATIONS} passes"
    )
