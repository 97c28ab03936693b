"""Near-duplicate embedding detection with an inverted multi-index and exact cosine verification.

Identical vectors are counted and indexed once. Each distinct vector is assigned to its nearest cell
and also probes the next nearest cells. Within a cell, query vectors are compared with the assigned
vectors by matrix multiplication, with large cells split into tiles. Each tile emits only a link
count and one connecting edge per linked vector.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
)

from cellcohort.llm.batches import map_groups
from cellcohort.llm.components import connected_components, local_connected_components
from cellcohort.llm.multi_index import MultiIndex
from cellcohort.llm.sampling import bounded_sample
from cellcohort.llm.tiles import TILE_KEYS, assign_tiles
from cellcohort.llm.vectors import as_matrix, normalize_rows, deduplicate_vectors
from cellcohort.workspace import prepare_lookup, materialize

BLOCK_ROWS = 1024
_SAMPLES_PER_CENTROID = 16


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.995,
    rows_per_cell: int = 64,
    sample_size: int = 20_000,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in its connected component) and ``kept`` (whether it has that id).
    Pairs below the threshold are never linked. Recall is about ``target_recall`` at the threshold
    and higher for more similar pairs. Codebooks are fitted on at most ``sample_size`` vectors, but
    every vector is indexed.

    Null, empty and zero vectors, and those with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate
    ids are reduced to their minimum finite vector. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors_df = materialize(deduplicate_vectors(embeddings, "double"))
    distinct_df = materialize(
        _drop_zero_vectors(vectors_df)
        .groupBy("vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    indexed_df = _assign_index_cells(
        distinct_df, threshold, target_recall, rows_per_cell, sample_size, seed
    )

    # Search for each pair only from its lower-numbered cell, so it is counted in at most one tile.
    assigned_df = indexed_df.withColumn("home", col("cells")[0])
    queries_df = assigned_df.withColumn("group", explode("cells")).where(
        "group >= home"
    )
    candidates_df = assigned_df.withColumn("group", col("home"))
    tiled_df = assign_tiles(
        queries_df.drop("cells"), candidates_df.drop("cells"), (block_rows, block_rows)
    )
    edges_df = materialize(
        map_groups(
            tiled_df,
            TILE_KEYS,
            partial(_link_tile, threshold),
            "left long, right long, links long",
        )
    )
    link_counts_df = edges_df.groupBy(col("left").alias("first")).agg(
        F.sum("links").alias("links")
    )
    exact_duplicates_df = distinct_df.where(col("copies") > 1).withColumnRenamed(
        "id", "first"
    )

    component_id = coalesce("component", "first")
    return (
        vectors_df.join(prepare_lookup(exact_duplicates_df), "vector", "left")
        .select("id", "copies", coalesce("first", "id").alias("first"))
        .join(prepare_lookup(link_counts_df), "first", "left")
        .join(
            connected_components(edges_df).toDF("first", "component"), "first", "left"
        )
        .fillna({"links": 0, "copies": 1})
        .select(
            col("id").alias("vec_id"),
            (col("links") + col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("id")).alias("kept"),
        )
    )


def measure_recall(
    embeddings: DataFrame,
    duplicates_df: DataFrame,
    threshold: float = 0.95,
    sample_every: int = 50,
) -> float | None:
    """Estimate the fraction of true links found by :func:`near_duplicate_vectors`.

    Vectors whose id is divisible by ``sample_every`` are compared with all others by brute force.
    Returns None if the sampled vectors have no true links.
    """
    vectors_df = materialize(
        _drop_zero_vectors(deduplicate_vectors(embeddings, "double"))
    )
    vectors_df = vectors_df.withColumn("group", lit(0))

    def count_links(tile: pa.RecordBatch) -> list[list[int]]:
        ids, (left, right) = tile["id"].to_numpy(), _find_similar_pairs(threshold, tile)
        return [[np.count_nonzero(ids[left] != ids[right])]]

    tiled_df = assign_tiles(
        vectors_df.where(col("id") % sample_every == 0),
        vectors_df,
        (BLOCK_ROWS, BLOCK_ROWS),
    )
    true_links = (
        map_groups(tiled_df, TILE_KEYS, count_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    found_links = (
        duplicates_df.where(col("vec_id") % sample_every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else None


def _drop_zero_vectors(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.where(exists("vector", lambda x: x != 0))


def _assign_index_cells(
    distinct_df: DataFrame,
    threshold: float,
    target_recall: float,
    rows_per_cell: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Add ``cells``: the nearest cell, followed by the cells to probe to reach ``target_recall``."""
    sample = (
        bounded_sample(distinct_df, sample_size, "id")
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        return distinct_df.withColumn("cells", array(lit(0)))
    points = normalize_rows(as_matrix(sample.combine_chunks()))
    rng = np.random.default_rng(seed)
    codebook_size = min(
        math.sqrt(distinct_df.count() / rows_per_cell),
        len(points) / _SAMPLES_PER_CENTROID,
    )
    index = MultiIndex.fit(points, math.ceil(codebook_size), rng)
    n_probes = index.visits_for_recall(points, threshold, target_recall, rng)

    @arrow_udf("array<long>")
    def nearest_cells_udf(vectors: pa.Array) -> pa.Array:
        cells = index.nearest_cells(
            normalize_rows(as_matrix(vectors, index.width)), n_probes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * n_probes, cells.ravel()
        )

    return materialize(distinct_df.withColumn("cells", nearest_cells_udf("vector")))


def _find_similar_pairs(
    threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile row indices of left/right pairs with cosine similarity >= ``threshold``."""
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    rows, columns = np.nonzero(
        unit_vectors[is_left] @ unit_vectors[~is_left].T >= threshold
    )
    left = np.flatnonzero(is_left)[rows]
    right = np.flatnonzero(~is_left)[columns]
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    same_length = lengths[left] == lengths[right]
    return left[same_length], right[same_length]


def _link_tile(threshold: float, tile: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each linked vector's id, component root id and link count within this tile."""
    ids, assigned_cells, copy_counts = (
        tile[name].to_numpy() for name in ("id", "home", "copies")
    )
    left, right = _find_similar_pairs(threshold, tile)
    is_canonical_pair = (assigned_cells[left] != assigned_cells[right]) | (
        ids[left] < ids[right]
    )
    left = left[is_canonical_pair]
    right = right[is_canonical_pair]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    nodes, roots = local_connected_components(left, right)
    return ids[nodes], ids[roots], link_counts[nodes]
