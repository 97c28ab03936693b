"""An interpretable decision tree using class-weighted Gini impurity and exact split search.

Each level takes one pass over the bucketed values (see :mod:`..operators.ranks`) of every active
node and feature. Only the selected splits are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from cellcohort.operators.features import CLINICAL_FEATURES
from cellcohort.operators.ranks import (
    BUCKET_COLUMN,
    running_totals,
    bucket_by_value,
    sample_bucket_boundaries,
)
from cellcohort.workspace import create_parameter_table

MAX_DEPTH = 6
# Splits whose impurities differ by no more than this are tied.
TIE_TOLERANCE = 1e-12

# Maps node id to (feature index, maximum feature value in the left child).
Splits = dict[int, tuple[int, float]]


def fit_decision_tree(
    df: DataFrame,
    features: Sequence[str] = CLINICAL_FEATURES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Fit a decision tree and return one row per ``node``.

    ``df`` must be materialized, with no missing feature values and a 0/1 ``label``.

    The root is node 1. Node k routes values <= ``threshold`` to node 2k and the rest to 2k + 1,
    where the threshold is the midpoint of two adjacent values in that node. Ties are broken by
    ``feature`` name, then by lowest threshold. Class weights are balanced, and ``probability`` is
    the weighted fraction of label 1. Returns an empty DataFrame if either class is missing.
    """
    if not 0 <= max_depth < 63:
        raise ValueError("node numbers fit 64 bits only for depths from 0 to 62")
    features, label = sorted(features), col("label")
    df = df.select(label, *(col(name).cast("double") for name in features))
    class_counts = tuple(df.agg(count_if(label == 1), count_if(label == 0)).first())
    node_counts = {1: class_counts} if all(class_counts) else {}
    splits = {}

    exploded_features = posexplode(array(*features)).alias("feature", "value")
    boundaries = sample_bucket_boundaries(df.select(exploded_features), "value")
    for depth in range(max_depth):
        active_nodes = [
            node
            for node, counts in node_counts.items()
            if node >> depth == 1 and all(counts)
        ]
        if not active_nodes:
            break
        active_df = df.withColumn("node", _leaf_id(splits, features)).where(
            col("node").isin(active_nodes)
        )
        bucketed_df = bucket_by_value(
            active_df.select("node", label, exploded_features), "value", boundaries
        )
        for node, (feature, value, left_pos, left_neg) in _find_best_splits(
            bucketed_df, *class_counts
        ).collect():
            splits[node], node_counts[2 * node] = (feature, value), (left_pos, left_neg)
            node_counts[2 * node + 1] = (
                node_counts[node][0] - left_pos,
                node_counts[node][1] - left_neg,
            )

    rules = _compute_split_thresholds(df, splits, features)

    def build_node_row(node: int) -> tuple:
        pos_weight, neg_weight = (
            count / total for count, total in zip(node_counts[node], class_counts)
        )
        rule = rules.get(node, (None, None))
        return (
            node,
            node.bit_length() - 1,
            *rule,
            *node_counts[node],
            pos_weight / (pos_weight + neg_weight),
        )

    return create_parameter_table(
        df.sparkSession,
        map(build_node_row, sorted(node_counts)),
        "node bigint, depth int, feature string, threshold double, n_yes bigint, n_no bigint, "
        "probability double",
    )


def _leaf_id(splits: Splits, features: Sequence[str], node: int = 1) -> Column:
    if node not in splits:
        return lit(node).cast("long")
    feature, value = splits[node]
    left, right = (
        _leaf_id(splits, features, child) for child in (2 * node, 2 * node + 1)
    )
    return when(col(features[feature]) <= value, left).otherwise(right)


def _find_best_splits(
    bucketed_df: DataFrame, total_pos: int, total_neg: int
) -> DataFrame:
    """Return each splittable node's best feature, with its left child's max value and class counts."""

    def weighted_gini(n_pos: Column, n_neg: Column) -> Column:
        return try_divide(
            2 * (n_pos / total_pos) * (n_neg / total_neg),
            n_pos / total_pos + n_neg / total_neg,
        )

    def filter_min_impurity(splits_df: DataFrame, *partition_cols: str) -> DataFrame:
        min_impurity = F.min("impurity").over(Window.partitionBy(*partition_cols))
        return splits_df.withColumn("least", min_impurity).where(
            col("impurity") - col("least") <= TIE_TOLERANCE
        )

    keys = ["node", "feature"]
    counts_df = bucketed_df.groupBy(*keys, BUCKET_COLUMN, "value").agg(
        F.sum("label").alias("positives"), F.sum(1 - col("label")).alias("negatives")
    )
    cumulative_df = running_totals(
        counts_df, keys, ["value"], yes=col("positives"), no=col("negatives")
    )
    left_pos, left_neg, node_pos, node_neg = map(
        col, ("yes", "no", "yes_total", "no_total")
    )
    children_gini = weighted_gini(left_pos, left_neg) + weighted_gini(
        node_pos - left_pos, node_neg - left_neg
    )
    impurity = children_gini / (node_pos / total_pos + node_neg / total_neg)
    # Prune within each bucket first so that the per-node task receives few candidates.
    candidates_df = filter_min_impurity(
        cumulative_df.withColumn("impurity", impurity), *keys, BUCKET_COLUMN
    )
    best_split = F.min(struct("feature", "value", left_pos, left_neg))
    return filter_min_impurity(candidates_df, "node").groupBy("node").agg(best_split)


def _compute_split_thresholds(
    df: DataFrame, splits: Splits, features: Sequence[str]
) -> dict[int, tuple]:
    """Return each split's feature and threshold, midway between the left max and the right min."""
    leaves_df = df.groupBy(_leaf_id(splits, features).alias("node")).agg(
        *map(F.min, features)
    )
    min_values = {node: values for node, *values in leaves_df.collect()}
    rules = {}
    for node, (feature, left_max) in sorted(splits.items(), reverse=True):
        min_values[node] = np.minimum(
            min_values[2 * node], min_values[2 * node + 1]
        ).tolist()
        right_min = min_values[2 * node + 1][feature]
        midpoint = (left_max + right_min) / 2
        rules[node] = features[feature], midpoint if midpoint < right_min else left_max
    return rules
