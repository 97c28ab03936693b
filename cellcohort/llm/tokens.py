"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from collections.abc import Iterator
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from cellcohort.llm.ragged import to_binary_array, lengths_to_bounds, string_bytes
from cellcohort.llm.words import split_words, hash_strings
from cellcohort.sources.filesystem import SharedPath

REMEMBERED_BYTES = 48 << 20
_SLOT_BITS = 22
_WORD_BATCH_SIZE = 256
# Latin-1 letters, which the normalizer only lower-cases, and common trailing punctuation.
_LETTERS = "".join(
    c for c in map(chr, [*range(0x80), *range(0xC0, 0x100)]) if c.isalpha()
)
_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.largest_id = max(tokenizer.get_vocab().values())
        self._id_type = np.min_scalar_type(self.largest_id)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load from a local file or any URL Spark can read. Executors do not need the file."""
        if "://" in path:
            return cls(Tokenizer.from_str(SharedPath(spark, path).read_text()))
        return cls(Tokenizer.from_file(path))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and each text's bounds. Null texts produce no tokens."""
        rows = [self._ids(self._tokenizer, text or "") for text in texts.to_pylist()]
        return np.concatenate([np.empty(0, self._id_type), *rows]), lengths_to_bounds(
            [*map(len, rows)]
        )

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, self._id_type)


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster, for byte-level BPE with an end-of-word suffix.

    Such a tokenizer lower-cases, drops whitespace and never merges letters with punctuation, so
    ``Word,`` splits into ``word`` and ``,`` and each distinct word can be encoded once and cached.
    Words containing only Latin-1 letters also bypass the tokenizer's normalizer and regexes, which
    dominate its run time.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        if not (suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError("this tokenizer marks no word ends; use TextEncoder")
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_word[token_id] = token.endswith(suffix)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merges_only = Tokenizer(tokenizer.model)
        self._merges_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._remembered: pa.RecordBatch | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_bounds = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(
            distinct, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(distinct, _PUNCTUATION)), distinct
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(distinct, _LETTERS), "")
        parts = self._look_up(pa.concat_arrays([stems, punctuation]))
        packed = pc.binary_join_element_wise(
            parts[: len(stems)], parts[len(stems) :], b""
        )
        data, bounds = string_bytes(packed.take(dict_encoded.indices))
        return data.view(self._id_type), bounds[text_bounds] // self._id_type.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as raw bytes, using a hash table of cache row indices."""
        if self._remembered is None or self._remembered.nbytes > REMEMBERED_BYTES:
            self._remembered = pa.record_batch({"word": [""], "ids": [b""]})
            self._row_at = np.zeros(1 << _SLOT_BITS, np.int32)
        slots = (hash_strings(words) >> 64 - _SLOT_BITS).astype(np.intp)
        rows = self._row_at[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._remembered["word"].take(rows), words)
        )
        is_plain = np.array(
            pc.match_substring_regex(words.take(misses), f"^[{_LETTERS}]+$")
        )

        batches = [self._remembered]
        for indices, encode in (misses[is_plain], self._plain), (
            misses[~is_plain],
            self._other,
        ):
            new_words = words.take(indices).dictionary_encode()
            rows[indices] = sum(map(len, batches)) + new_words.indices.to_numpy()
            ids = pa.concat_arrays(
                [
                    pa.array([], pa.binary()),
                    *map(encode, _batch_words(new_words.dictionary)),
                ]
            )
            batches.append(pa.record_batch({"word": new_words.dictionary, "ids": ids}))
        self._remembered = pa.concat_batches(batches)
        # Frequent words tend to appear early, so keep the existing entry on a hash collision.
        to_insert = misses[self._row_at[slots[misses]] == 0]
        self._row_at[slots[to_insert]] = rows[to_insert]
        return self._remembered["ids"].take(rows)

    def _plain(self, words: list[str]) -> pa.Array:
        ids = self._ids(self._merges_only, " ".join(words))
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _other(self, words: list[str]) -> pa.Array:
        """Encode with the full tokenizer, mapping tokens back to words by their offsets."""
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        word_bounds = token_starts.searchsorted(
            lengths_to_bounds([len(word) + 1 for word in words])
        )
        return to_binary_array(np.array(encoded.ids, self._id_type), word_bounds)


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return (
        word_list[i : i + _WORD_BATCH_SIZE]
        for i in range(0, len(word_list), _WORD_BATCH_SIZE)
    )
