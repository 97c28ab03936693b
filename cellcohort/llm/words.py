"""Word tokenization, hashing and shingling. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from cellcohort.hashing import GOLDEN, mix64
from cellcohort.llm.ragged import (
    lengths_to_bounds,
    byte_windows,
    run_start_mask,
    concat_ranges,
    row_sums,
    string_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * count) - 1 for count in range(9)])


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and per-text offsets. Null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_nonempty),
        lengths_to_bounds(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text offsets."""
    words, text_bounds = split_words(pc.ascii_lower(texts))
    return hash_strings(words), text_bounds


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, bounds = string_bytes(strings)
    lengths = np.diff(bounds)
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = byte_windows(data, "<u8")[
        np.repeat(bounds[:-1], chunk_counts) + chunk_offsets
    ]
    chunk_hashes = mix64(chunks & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
    positional_hashes = mix64(chunk_hashes + remaining_bytes.view(np.uint64) * GOLDEN)
    return row_sums(positional_hashes, lengths_to_bounds(chunk_counts))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A text shorter than ``width`` words yields one shingle; a text with no words yields none.
    """
    hashes, word_bounds = word_hashes(texts)
    word_counts = np.diff(word_bounds)
    # Zero-pad each text so that a short text's only shingle can safely extend past its end.
    starts = word_bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN + padded[offset : offset + len(window_hashes)]
        )

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes[concat_ranges(starts, shingle_counts)])
    bounds = lengths_to_bounds(shingle_counts)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        shingles[start:stop].sort()
    is_first_occurrence = run_start_mask(shingles, bounds)
    return shingles[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
