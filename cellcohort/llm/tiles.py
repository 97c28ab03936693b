"""Pairwise comparison within groups of any size, in task-sized tiles, without materializing pairs."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cellcohort.llm.batches import map_groups
from cellcohort.llm.components import EDGE_SCHEMA, connected_components
from cellcohort.workspace import prepare_lookup, materialize

TILE_KEYS = ("group", "left_block", "right_block")
BLOCK_BYTES = 4 << 20
BLOCK_ROWS = 256
# A group's anchor rows take up about 1 / _ANCHOR_FRACTION of a block.
_ANCHOR_FRACTION = 8

# Takes one item's index and the indices of other items, and returns a mask of those that match it.
Comparator = Callable[[int, np.ndarray], np.ndarray]


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    capacity: tuple[int, int],
    weight: Column | None = None,
) -> DataFrame:
    """Assign rows to tiles so that each left-right pair within a ``group`` is in exactly one tile.

    Each side of a group is hash-partitioned by ``id`` into blocks whose total ``weight`` (1 per row
    by default) is about that side's ``capacity``. A tile pairs a left block with a right block.
    Adds the ``TILE_KEYS`` columns and ``is_left``. Both inputs are scanned twice.
    """
    is_left = col("is_left")
    weight = lit(1) if weight is None else weight
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    block_counts = combined.groupBy("group").agg(
        ceil(F.sum(when(is_left, weight)) / capacity[0]).alias("left_blocks"),
        ceil(F.sum(when(~is_left, weight)) / capacity[1]).alias("right_blocks"),
    )
    large_groups = prepare_lookup(
        block_counts.where(greatest("left_blocks", "right_blocks") > 1)
    )

    def assign_blocks(is_own_side: Column, count_col: str) -> Column:
        n_blocks = coalesce(count_col, lit(1))
        own_block = array(pmod(xxhash64("id"), n_blocks))
        return explode(
            when(is_own_side, own_block).otherwise(sequence(lit(0), n_blocks - 1))
        )

    return (
        combined.join(large_groups, "group", "left")
        .withColumn("left_block", assign_blocks(is_left, "left_blocks"))
        .withColumn("right_block", assign_blocks(~is_left, "right_blocks"))
        .drop("left_blocks", "right_blocks")
    )


def find_spanning_edges(
    members: DataFrame,
    compare: Callable[[pa.Array], Comparator],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return a sparse edge set with the same components as an all-pairs comparison per group.

    ``members`` has ``group``, ``id`` and a string or binary ``item``; ``compare`` builds a
    comparator from a tile's items. A group larger than one block is split into several, with a few
    *anchor* members replicated to each, so a large cluster of similar items is connected in linear
    time. Members left outside the group's largest component are then compared with the whole group,
    tile by tile.
    """
    members = materialize(members.select("group", "id", "item").distinct())
    find_edges = partial(_spanning_forest, compare)
    weight = least(
        greatest(octet_length("item"), lit(BLOCK_BYTES // block_rows)), lit(BLOCK_BYTES)
    )
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(weight) / BLOCK_BYTES).alias("blocks")
    )
    large_groups = prepare_lookup(block_counts.where(col("blocks") > 1))

    n_blocks = coalesce("blocks", lit(1))
    id_hash = xxhash64("id")
    is_anchor = pmod(id_hash, n_blocks * _ANCHOR_FRACTION) == 0
    anchor_blocks = when(is_anchor, sequence(lit(0), n_blocks - 1))
    partitioned = members.join(large_groups, "group", "left").withColumn(
        "block", explode(anchor_blocks.otherwise(array(pmod(id_hash, n_blocks))))
    )
    edges = map_groups(partitioned, ["group", "block"], find_edges, EDGE_SCHEMA)
    if large_groups.isEmpty():
        return edges

    components = connected_components(edges)
    large_group_members = members.join(large_groups, "group", "left_semi")
    labelled = large_group_members.join(components, "id", "left").withColumn(
        "part", coalesce("component", "id")
    )
    component_sizes = labelled.groupBy("group", "part").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "part"))["part"].alias("part")
    )
    unresolved = labelled.join(prepare_lookup(largest), ["group", "part"], "left_anti")
    unresolved = materialize(unresolved.select(*members.columns))
    edges = components.toDF("left", "right")
    if unresolved.isEmpty():
        return edges
    candidates = large_group_members.join(
        prepare_lookup(unresolved.select("group").distinct()), "group", "left_semi"
    )
    tiles = assign_tiles(unresolved, candidates, (BLOCK_BYTES, BLOCK_BYTES), weight)
    return edges.unionByName(map_groups(tiles, TILE_KEYS, find_edges, EDGE_SCHEMA))


def _spanning_forest(
    compare: Callable[[pa.Array], Comparator], tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Link items to their component roots by breadth-first search, skipping visited items."""
    ids = tile["id"].to_numpy()
    roots, unvisited = ids.copy(), np.arange(len(ids))
    comparator = compare(tile["item"])
    while len(unvisited) > 1:
        frontier = [unvisited[0]]
        unvisited = unvisited[1:]
        for node in frontier:
            if not len(unvisited):
                break
            is_match = comparator(node, unvisited)
            roots[unvisited[is_match]] = roots[node]
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
    non_root = roots != ids
    return ids[non_root], roots[non_root]
