"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with three capacities: tokens, segments and loss tokens. It is filled using the
dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit, pick the one whose
demand vector has the largest weighted dot product with the remaining capacity.

Pieces are hash-partitioned into pools of about a thousand, which are packed independently, so the
token ids are shuffled once and only each pool's last sequence is left underfilled.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cellcohort.llm.batches import (
    Batches,
    map_groups,
    broadcast_per_worker,
    slice_text_batches,
)
from cellcohort.llm.ragged import to_binary_array, lengths_to_bounds, string_bytes
from cellcohort.llm.tokens import TextEncoder

PIECES_PER_POOL = 2048
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "copy", "doc_tokens", "start", "length", "unscored")
    ]
    + [("ids", pa.binary())]
)
_PLACEMENT_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, loss_tokens long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    max_gap: int | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Encode examples and assign every token to exactly one sequence.

    An example consists of the token ids of ``prompt_col``, if given, followed by those of ``text``
    and ``eos_id``. Only the prompt is masked from the loss. An example is split only if it cannot
    fit an empty sequence or, when ``max_gap`` is set, to fill a sequence that would otherwise
    leave more than ``max_gap`` tokens unused.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` and ``length`` in
    its example, ``loss_tokens`` (the number of trailing unmasked tokens), ``sequence_id``,
    ``offset`` and ``ids``, encoded as little-endian unsigned 32-bit integers. Sequence ids are
    distinct but not consecutive.

    A null text or prompt is treated as empty, so every row yields at least the EOS token. Rows are
    not deduplicated, and duplicate or null ids are allowed. Ties go to the smaller id. Other
    columns are ignored, and empty input returns an empty DataFrame. With unique ids the result
    does not depend on partitioning.
    """
    texts = examples.select(
        col("doc_id").cast("long"),
        (col(prompt_col) if prompt_col else lit("")).cast("string").alias("prompt"),
        col("text").cast("string"),
    ).fillna("")
    # A token generally spans at least one byte, so byte length bounds the piece count up front.
    num_bytes = octet_length("prompt").cast("long") + octet_length("text")
    max_pieces = floor(num_bytes / min(limits.tokens, limits.loss_tokens)) + 1
    pools = math.ceil((texts.agg(F.sum(max_pieces)).first()[0] or 1) / pool_pieces)

    id_type = np.min_scalar_type(max(encoder.largest_id, eos_id))
    get_encoder = broadcast_per_worker(examples.sparkSession, encoder)
    encode_pieces = partial(
        _encode_and_split_examples, get_encoder, id_type.type(eos_id), limits
    )
    pieces = texts.mapInArrow(encode_pieces, from_arrow_schema(_PIECE_SCHEMA))
    # Copy numbers repeat across tasks, so salt all but the first copy with the partition id.
    key = xxhash64(
        "doc_id", "start", "copy", when(col("copy") > 1, spark_partition_id())
    )
    pooled = pieces.withColumn("pool", pmod(key, lit(pools)))
    pack = partial(_pack_pool, id_type, limits, max_gap, pools)
    return map_groups(pooled, ["pool"], pack, _PLACEMENT_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``padding`` and ordered ``segments``.

    A sequence is padded to ``max_length`` unless its length is a power of two, in which case a
    trainer can batch it unpadded with others of the same length.
    """
    fields = ("offset", "length", "loss_tokens", "doc_id", "start")
    ordered = sort_array(collect_list(struct(*fields, "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        ordered.alias("parts"), F.sum("length").alias("n")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = when(bit_count("n") == 1, 0).otherwise(max_length - col("n")).cast("int")
    pad_ids = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), padding))
    return grouped.select(
        "sequence_id",
        concat(token_ids, pad_ids).alias("ids"),
        padding.alias("padding"),
        transform("parts", lambda part: part.dropFields("ids")).alias("segments"),
    )


def fill_sequences(
    lengths: np.ndarray,
    num_masked: np.ndarray,
    limits: SequenceLimits,
    max_gap: int | None,
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Assign pieces to sequences using the dot-product heuristic.

    Each piece must fit an empty sequence, and its first ``num_masked`` tokens are masked from the
    loss. Yields (piece index, start within piece, length, loss tokens, sequence index, offset).
    """
    capacity = np.array(astuple(limits))
    demands = np.stack([lengths, np.ones_like(lengths), lengths - num_masked]).astype(
        np.float64
    )
    # Weight each dimension by the pieces' average demand for it.
    weights = demands.mean(axis=1) / capacity**3
    tokens, _, loss_tokens = demands
    pending, sequence = np.ones(len(lengths), bool), 0
    while pending.any():
        available = capacity.copy()
        while available[0] and available[1]:
            fits = pending & (tokens <= available[0]) & (loss_tokens <= available[2])
            can_split = (
                max_gap is not None and available[0] > max_gap and available[2] > 0
            )
            candidates = np.flatnonzero(
                pending if can_split and not fits.any() else fits
            )
            if not len(candidates):
                break
            piece = candidates[((weights * available) @ demands)[candidates].argmax()]
            remaining = int(tokens[piece])
            masked = int(tokens[piece] - loss_tokens[piece])
            length = min(remaining, available[0], masked + available[2])
            unmasked = max(length - masked, 0)
            yield piece, lengths[
                piece
            ] - remaining, length, unmasked, sequence, capacity[0] - available[0]
            available -= (length, 1, unmasked)
            demands[:, piece] -= (length, 0, unmasked)
            pending[piece] = length < remaining
        sequence += 1


def _encode_and_split_examples(
    encoder: Callable[[], TextEncoder],
    end: np.integer,
    limits: SequenceLimits,
    batches: Batches,
) -> Batches:
    """Encode each example and split it into pieces that fit an empty sequence."""
    copy_counts = Counter()
    for batch in slice_text_batches(batches):
        prompts, texts = (
            np.split(ids.astype(end.dtype), bounds[1:-1])
            for ids, bounds in map(encoder().encode, (batch["prompt"], batch["text"]))
        )
        pieces, doc_ids = [], batch["doc_id"].to_pylist()
        copy_counts = Counter({doc_id: copy_counts[doc_id] for doc_id in doc_ids})
        for doc_id, prompt, text in zip(doc_ids, prompts, texts):
            ids, start = np.concatenate([prompt, text, [end]]), 0
            copy_counts[doc_id] += 1
            while start < len(ids):
                num_masked = min(max(len(prompt) - start, 0), limits.tokens)
                chunk = ids[
                    start : start + min(limits.tokens, num_masked + limits.loss_tokens)
                ]
                metadata = (
                    doc_id,
                    copy_counts[doc_id],
                    len(ids),
                    start,
                    len(chunk),
                    num_masked,
                )
                pieces.append((*metadata, chunk.tobytes()))
                start += len(chunk)
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)


def _pack_pool(
    id_type: np.dtype,
    limits: SequenceLimits,
    max_gap: int | None,
    pools: int,
    pool: pa.RecordBatch,
) -> list:
    pool = pool.sort_by([(name, "ascending") for name in _PIECE_SCHEMA.names])
    plan = fill_sequences(
        pool["length"].to_numpy(), pool["unscored"].to_numpy(), limits, max_gap
    )
    piece, piece_offset, lengths, loss_tokens, sequence, offset = np.array(list(plan)).T
    data, bounds = string_bytes(pool["ids"])
    ids = data.view(id_type)
    starts = bounds[piece] // id_type.itemsize + piece_offset
    packed = np.concatenate(
        [ids[i : i + count] for i, count in zip(starts, lengths)], dtype="<u4"
    )
    return [
        pool["doc_id"].take(piece),
        pool["doc_tokens"].take(piece),
        pool["start"].to_numpy()[piece] + piece_offset,
        lengths,
        loss_tokens,
        sequence * pools + pool["pool"][0].as_py(),
        offset,
        to_binary_array(packed, lengths_to_bounds(lengths)),
    ]
