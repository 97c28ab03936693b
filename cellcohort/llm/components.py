"""Connected components of a graph given as an edge list of integer ids, ``left`` and ``right``.

The graph is reduced by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): every node merges
into the neighbour with the minimum hash, which removes a constant fraction of the nodes per
iteration regardless of topology. Once the edge count is small enough, a single task resolves the
remaining graph in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    xxhash64,
)

from cellcohort.llm.batches import Batches
from cellcohort.workspace import prepare_lookup, materialize

EDGE_SCHEMA = "left long, right long"
EDGES_PER_TASK = 250_000


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids of an in-memory edge list and the minimum id in each node's component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[parent]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per ``id`` with its ``component``, the minimum id reachable from it.

    Self-loops are ignored. The result is materialized for use as the lookup side of a join.
    """
    edges = materialize(
        edges.where(col("left") != col("right")).select("left", "right")
    )
    if edges.count() <= edges_per_task:
        return prepare_lookup(
            edges.coalesce(1).mapInArrow(
                _resolve_partition_components, "id long, component long"
            )
        )

    # Hashing a long is one-to-one, so a leader's hash can serve as its id in the next iteration.
    min_hash = least(xxhash64("left"), xxhash64("right")).alias("leader")
    endpoints = edges.select(explode(array("left", "right")).alias("id"), min_hash)
    leaders = prepare_lookup(
        endpoints.groupBy("id").agg(F.min("leader").alias("leader"))
    )
    contracted = (
        edges.join(leaders.toDF("left", "one"), "left")
        .join(leaders.toDF("right", "other"), "right")
        .select(
            least("one", "other").alias("left"), greatest("one", "other").alias("right")
        )
        .distinct()
    )
    leader_labels = connected_components(contracted, edges_per_task).toDF(
        "leader", "label"
    )
    node_labels = materialize(
        leaders.join(leader_labels, "leader", "left").select(
            "id", coalesce("label", "leader").alias("label")
        )
    )
    min_ids = prepare_lookup(
        node_labels.groupBy("label").agg(F.min("id").alias("component"))
    )
    return prepare_lookup(node_labels.join(min_ids, "label").select("id", "component"))


def _resolve_partition_components(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        components = local_connected_components(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch(list(components), names=["id", "component"])
