"""Model inputs: feature rows, deterministic splits and folds, and class weights."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, when, xxhash64

from cellcohort.operators.cohorts import MALE, NON_RESPONDER, RESPONDER, Cohort
from cellcohort.operators.frequencies import (
    SavedFrequencies,
    as_percentages,
    cohort_percentages,
)
from cellcohort.operators.ranks import BUCKET_COLUMN, with_row_number, bucket_count
from cellcohort.operators.reshape import to_wide
from cellcohort.schemas import POPULATIONS
from cellcohort.workspace import prepare_lookup

CLINICAL = ("age", "is_male")
CLINICAL_FEATURES = (*POPULATIONS, *CLINICAL)

TEST_SHARE = 0.2
SPLIT_SEED = 42
FOLDS = 5
FOLD_SEED = 17


def response_label() -> Column:
    """Encode the response as 1 for responders, 0 for non-responders and null otherwise."""
    response = col("response")
    return (
        when(response == RESPONDER, 1).when(response == NON_RESPONDER, 0).alias("label")
    )


def feature_matrix(
    sheet: DataFrame,
    cohort: Cohort,
    saved: SavedFrequencies | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Return the cohort's sheet rows with counts as percentages, plus ``is_male`` and ``label``."""
    is_male = col("sex").eqNullSafe(MALE).cast("int").alias("is_male")
    percentages = cohort_percentages(sheet, cohort, saved, populations)
    return percentages.select("*", is_male, response_label())


def complete_features(
    sheet: DataFrame,
    cohort: Cohort,
    *carry: str,
    features: Sequence[str] = POPULATIONS,
    saved: SavedFrequencies | None = None,
) -> DataFrame:
    """Select ``sample``, ``features`` and ``carry`` for cohort samples with no missing features."""
    populations = [name for name in features if name not in CLINICAL]
    required_columns = list(features)
    if saved is None:
        # With no null counts, the percentages are all null or all non-null, so check only one.
        cohort = cohort.with_known(*populations)
        required_columns = [name for name in features if name not in populations[1:]]
    matrix = feature_matrix(sheet, cohort, saved, populations)
    return matrix.dropna(subset=required_columns).select("sample", *features, *carry)


def stored_features(cell_counts: DataFrame) -> DataFrame:
    """Return the five populations as percentages of their sum, for stored samples with all five."""
    return as_percentages(
        to_wide(cell_counts, "sample_id", "cell_count", POPULATIONS)
    ).dropna()


def with_random_position(
    df: DataFrame, key: str, seed: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Add a ``position`` from 1 to ``n``, ordered by stratum and randomly within each stratum.

    The order comes from a hash of the unique ``key``, so it is independent of partitioning and
    deterministic across task retries.
    """
    key_hash = xxhash64(lit(seed), key)
    bucketed = df.withColumn(
        BUCKET_COLUMN, struct(*strata, pmod(key_hash, bucket_count(df)))
    )
    return with_row_number(bucketed, [], [key_hash, key]).drop(BUCKET_COLUMN)


def with_split(
    df: DataFrame,
    key: str = "sample",
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for exactly ceil(test_share * n) random rows, else ``train``."""
    numerator, denominator = (
        Fraction(test_share).limit_denominator(10_000).as_integer_ratio()
    )
    is_test = (col("position") - 1) * denominator < col("n") * numerator
    split = when(is_test, "test").otherwise("train")
    return with_random_position(df, key, seed).select(*df.columns, split.alias("split"))


def with_folds(
    df: DataFrame,
    key: str = "sample",
    strata: Sequence[str] = ("label",),
    num_folds: int = FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, overall and in each stratum."""
    fold = pmod(col("position") - 1, num_folds).cast("int")
    return with_random_position(df, key, seed, strata).select(
        *df.columns, fold.alias("fold")
    )


def with_group_folds(
    df: DataFrame, group: str, num_folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a random ``fold``, keeping all rows of a ``group`` in the same fold."""
    group_folds = with_folds(df.select(group).distinct(), group, (), num_folds, seed)
    return df.join(prepare_lookup(group_folds), group).select(*df.columns, "fold")


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add a class ``weight`` with a mean of 1 and the same total for every ``label``."""
    global_window = Window.partitionBy()
    weight = F.sum("count").over(global_window) / (
        count("*").over(global_window) * col("count")
    )
    weights = df.groupBy("label").count().select("label", weight.alias("weight"))
    return df.join(prepare_lookup(weights), "label").select(*df.columns, "weight")
