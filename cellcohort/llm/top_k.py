"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards. Each tile multiplies one block by
one shard and keeps each query's top ``k`` by partial selection. These lists are then tree-reduced,
so neither side is broadcast and no step holds more than ``fan_in`` lists per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    posexplode,
    sort_array,
    transform,
)
from pyspark.sql.types import IntegralType

from cellcohort.llm.batches import map_groups
from cellcohort.llm.tiles import TILE_KEYS, assign_tiles
from cellcohort.llm.vectors import as_matrix, deduplicate_vectors
from cellcohort.workspace import materialize

_SCORE_BATCH_SIZE = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_same_id: bool = True,
    block_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer): ``query_id, rank, vec_id, score``.

    Ranks start at 1, and ties are broken by the smaller ``vec_id``. If both sides hold integers,
    scores are exact longs, clamped to the int64 range; otherwise they are finite doubles.

    Rows with a null id, a null vector or a null or non-finite component are excluded. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the minimum
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, candidates = (
        materialize(deduplicate_vectors(df, score_type).dropna()).withColumn(
            "group", lit(0)
        )
        for df in (queries, candidates)
    )
    tile_results = map_groups(
        assign_tiles(queries, candidates, (block_rows, shard_rows)),
        TILE_KEYS,
        partial(_search_tile, k + skip_same_id),
        f"query_id long, shard long, ids array<long>, scores array<{score_type}>",
    )

    # Bitwise-invert the ids so one descending sort orders by highest score, then smallest id.
    inverted_ids = transform("ids", lambda vec_id: bitwise_not(vec_id))
    hits = arrays_zip(col("scores").alias("score"), inverted_ids.alias("flipped"))
    if skip_same_id:
        hits = F.filter(hits, lambda hit: hit["flipped"] != bitwise_not("query_id"))
    top_hits = tile_results.select(
        "query_id", "shard", F.slice(hits, 1, k).alias("best")
    )
    merged_hits = F.slice(sort_array(flatten(collect_list("best")), asc=False), 1, k)
    n_shards = math.ceil(candidates.count() / shard_rows)
    while n_shards > 1:
        parent_shard = floor(col("shard") / fan_in).alias("shard")
        top_hits = top_hits.groupBy("query_id", parent_shard).agg(
            merged_hits.alias("best")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return top_hits.select("query_id", posexplode("best").alias("place", "hit")).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        bitwise_not("hit.flipped").alias("vec_id"),
        "hit.score",
    )


def _search_tile(k: int, tile: pa.RecordBatch) -> list:
    tile = tile.sort_by("id")
    is_query = tile["is_left"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return [[], [], [], []]
    ids = tile["id"].to_numpy()
    vectors = as_matrix(tile["vector"])
    operands = vectors.astype(_choose_exact_dtype(vectors))
    block = operands[is_query]
    shard = operands[~is_query]
    k = min(k, len(shard))

    indices, scores = [], []
    batch_rows = max(_SCORE_BATCH_SIZE // len(shard), 1)
    for start in range(0, len(block), batch_rows):
        products = _cast_scores(
            block[start : start + batch_rows] @ shard.T, vectors.dtype
        )
        indices.append(_top_k_indices(products, k))
        scores.append(np.take_along_axis(products, indices[-1], axis=1))
    bounds = np.arange(len(block) + 1) * k
    return [
        ids[is_query],
        tile["right_block"].filter(is_query),
        pa.ListArray.from_arrays(bounds, ids[~is_query][np.vstack(indices)].ravel()),
        pa.ListArray.from_arrays(bounds, np.vstack(scores).ravel()),
    ]


def _choose_exact_dtype(vectors: np.ndarray) -> type:
    """Choose the matmul dtype. float64 is fastest, and is exact for integer sums below 2 ** 53."""
    if vectors.dtype.kind == "f":
        return np.float64
    max_sum = (
        vectors.shape[1]
        * max(int(vectors.max(initial=0)), -int(vectors.min(initial=0))) ** 2
    )
    return (
        np.float64
        if max_sum < 1 << 53
        else np.int64 if max_sum <= _INT64_INFO.max else object
    )


def _cast_scores(products: np.ndarray, score_type: np.dtype) -> np.ndarray:
    if score_type.kind == "f":
        return np.nan_to_num(products, copy=False)
    if products.dtype == object:
        products = products.clip(_INT64_INFO.min, _INT64_INFO.max)
    return products.astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, ordered by highest score, then lowest index."""
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    selected = scores >= cutoff
    tied_rows = np.flatnonzero(np.count_nonzero(selected, axis=1) > k)
    above = scores[tied_rows] > cutoff[tied_rows]
    tied = scores[tied_rows] == cutoff[tied_rows]
    n_remaining = k - np.count_nonzero(above, axis=1, keepdims=True)
    selected[tied_rows] = above | (tied & (tied.cumsum(axis=1) <= n_remaining))
    indices = np.nonzero(selected)[1].reshape(-1, k)[:, ::-1]
    sort_order = np.argsort(
        np.take_along_axis(scores, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, sort_order, axis=1)[:, ::-1]
