"""Near-duplicate text detection using HyperMinHash, verified against the full shingle sets.

1. Sketch every text in one scan. Link documents with identical shingle sets immediately and pass
   on only the one with the smallest id.
2. Group documents that share an LSH band of registers.
3. Within each group, find candidate pairs by the collision-corrected Jaccard estimate and merge
   them into *candidate clusters*. No text is shuffled up to this point.
4. Within each candidate cluster, compute exact intersections to determine the final edges.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    min_by,
    sort_array,
    struct,
    to_json,
)

from cellcohort.hashing import mix64
from cellcohort.llm.batches import Batches, limit_arrow_batch_size, slice_text_batches
from cellcohort.llm.components import connected_components
from cellcohort.llm.hyperminhash import (
    BUCKETS,
    Banding,
    binomial_lower_bound,
    estimate_jaccard,
    compute_sketches,
)
from cellcohort.llm.ragged import (
    to_binary_array,
    lengths_to_bounds,
    concat_ranges,
    row_sums,
    string_bytes,
)
from cellcohort.llm.tiles import BLOCK_ROWS, Comparator, find_spanning_edges
from cellcohort.llm.words import shingle_sets
from cellcohort.workspace import prepare_lookup, materialize

_SKETCH_SCHEMA = "id long, n_shingles long, digest long, digest2 long, item binary, bands array<long>"
_SKETCH_DTYPE = np.dtype([("size", "<i8"), ("registers", "<u2", BUCKETS)])


def near_duplicate_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether it has that id). A-Z are lower-cased, and shingles
    are compared by 64-bit hash. No edge is below the threshold. LSH banding and the Jaccard
    estimate each miss a pair exactly at the threshold with a probability of about ``miss_rate``,
    and more similar pairs far less often.

    Null or blank texts have no shingles and no edges. A text with fewer than ``shingle_words``
    words forms a single shingle, and long texts are not truncated. Rows with a null id are dropped.
    Rows sharing an id are treated as one document, which can match on any of its texts and reports
    the largest shingle count. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    banding = Banding.for_threshold(threshold, miss_rate)
    # Allow one register of slack to cover the collision correction, which is always smaller.
    least_estimate = (binomial_lower_bound(BUCKETS, threshold, miss_rate) - 1) / BUCKETS
    compare_exact = partial(
        _make_exact_comparator,
        Fraction(threshold).limit_denominator(10**6),
        shingle_words,
    )

    texts = (
        limit_arrow_batch_size(docs)
        .select(
            col("doc_id").cast("long").alias("id"),
            col("text").cast("string").alias("item"),
        )
        .dropna(subset="id")
    )
    sketches = materialize(
        texts.mapInArrow(
            partial(_sketch_batches, shingle_words, banding), _SKETCH_SCHEMA
        )
    )
    deduped, duplicate_edges = _split_exact_duplicates(
        sketches.where(col("n_shingles") > 0)
    )

    grouped = deduped.select("id", "item").join(
        prepare_lookup(_assign_lsh_groups(deduped, banding)), "id"
    )
    candidate_edges = find_spanning_edges(
        grouped, partial(_make_sketch_comparator, least_estimate), block_rows
    )
    candidate_clusters = connected_components(candidate_edges).toDF("id", "group")
    edges = find_spanning_edges(
        texts.join(candidate_clusters, "id"), compare_exact, block_rows
    )

    component = coalesce("component", "id")
    return (
        sketches.groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(connected_components(edges.unionByName(duplicate_edges)), "id", "left")
        .select(
            col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            (component == col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id are kept. Rows with the same retained id and text are deduplicated.
    """
    dropped_ids = (
        near_duplicate_texts(docs, threshold).where(~col("kept")).select("doc_id")
    )
    retained = docs.join(prepare_lookup(dropped_ids), "doc_id", "left_anti")
    id_counts = docs.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = prepare_lookup(id_counts.where(col("count") > 1).select("doc_id"))
    if not duplicate_ids.isEmpty():
        grouped = retained.join(duplicate_ids, "doc_id", "left_semi").groupBy(
            "doc_id", "text"
        )
        deduped = grouped.agg(min_by(struct("*"), to_json(struct("*"))).alias("row"))
        retained = retained.join(duplicate_ids, "doc_id", "left_anti").unionByName(
            deduped.select("row.*")
        )
    return retained.to(docs.schema.toNullable())


def _sketch_batches(shingle_words: int, banding: Banding, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        shingles, bounds = shingle_sets(batch["item"], shingle_words)
        sketches = np.empty(len(batch), _SKETCH_DTYPE)
        sketches["size"], sketches["registers"] = np.diff(bounds), compute_sketches(
            shingles, bounds
        )
        bands = banding.keys(sketches["registers"])
        row_bounds = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": np.diff(bounds),
                "digest": row_sums(shingles, bounds).view(np.int64),
                "digest2": row_sums(mix64(shingles), bounds).view(np.int64),
                "item": to_binary_array(sketches, row_bounds),
                "bands": pa.ListArray.from_arrays(
                    row_bounds * bands.shape[1], bands.ravel()
                ),
            }
        )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest-id sketch per distinct shingle set, and edges from its duplicates to it."""
    digest_cols = ["digest", "digest2"]
    id_ranges = sketches.groupBy(digest_cols).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    duplicate_digests = prepare_lookup(
        id_ranges.where(col("first") != col("last")).drop("last")
    )
    joined = sketches.join(duplicate_digests, digest_cols, "left")
    is_canonical = coalesce("first", "id") == col("id")
    edges = joined.where(~is_canonical).select("id", "first").toDF("left", "right")
    return joined.where(is_canonical), edges


def _assign_lsh_groups(sketches: DataFrame, banding: Banding) -> DataFrame:
    """Return ``(id, group)`` rows such that similar documents share at least one group.

    Similar documents share at least ``banding.shared`` bands, so each document can skip its
    ``banding.shared - 1`` most frequent bands and a similar pair still keeps its rarest common
    band. Bands with the same minimum id are merged into one group, to avoid comparing the same
    documents once per band.
    """
    bands = sketches.select("id", explode("bands").alias("band"))
    band_stats = bands.groupBy("band").agg(
        count("*").alias("crowd"), F.min("id").alias("group"), F.max("id").alias("last")
    )
    shared_bands = prepare_lookup(
        band_stats.where(col("group") != col("last")).drop("last")
    )
    ranked_bands = sort_array(collect_set(struct("crowd", "band", "group")), asc=False)
    groups = array_distinct(F.slice(ranked_bands["group"], banding.shared, BUCKETS))
    doc_groups = (
        bands.join(shared_bands, "band").groupBy("id").agg(groups.alias("groups"))
    )
    return doc_groups.select("id", explode("groups").alias("group"))


def _make_sketch_comparator(least_estimate: float, items: pa.Array) -> Comparator:
    sketches = string_bytes(items)[0].view(_SKETCH_DTYPE)
    sizes = sketches["size"]
    registers = sketches["registers"]

    def is_candidate(row: int, others: np.ndarray) -> np.ndarray:
        estimates = estimate_jaccard(
            registers[row], sizes[row], registers[others], sizes[others]
        )
        return estimates >= least_estimate

    return is_candidate


def _make_exact_comparator(
    threshold: Fraction, shingle_words: int, texts: pa.Array
) -> Comparator:
    shingles, bounds = shingle_sets(texts, shingle_words)
    sizes = np.diff(bounds)
    dict_encoded = pa.array(shingles).dictionary_encode()
    shingle_ids = dict_encoded.indices.to_numpy()

    def is_match(row: int, others: np.ndarray) -> np.ndarray:
        has_shingle = np.zeros(len(dict_encoded.dictionary), np.int32)
        has_shingle[shingle_ids[bounds[row] : bounds[row + 1]]] = 1
        is_shared = has_shingle[
            shingle_ids[concat_ranges(bounds[others], sizes[others])]
        ]
        intersection = row_sums(is_shared, lengths_to_bounds(sizes[others])).astype(
            np.int64
        )
        union = sizes[row] + sizes[others] - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    return is_match
