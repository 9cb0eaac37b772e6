"""Encode text as token IDs with a pretrained tokenizer."""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from screenmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sliding_uint64,
    numbered,
    splitmix64,
    split_words,
)

# The dtype of token IDs in the binary columns that the operators return.
ID_TYPE = np.dtype("<u4")

# The word cache uses about 100 MB per worker. A word and its IDs must each fit in one fixed-width entry.
_CACHE_SLOTS = 1 << 21
_CACHE_ENTRY_BYTES = 24
# Masks that pad 0 to 8 bytes of a word to a uint64 with 0xFF, a byte that never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * length) for length in range(9)], np.uint64
)
_WORDS_PER_CALL = 256
_PROBE_TEXT = "Two  WORDS, it's\nthem... (12+3)"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """A vectorized, direct-mapped cache from words to their serialized token IDs."""

    def __init__(self, n_slots: int) -> None:
        self._words = np.zeros((n_slots, _CACHE_ENTRY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_slots, _CACHE_ENTRY_BYTES), np.uint8)
        self._sizes = np.zeros(n_slots, np.uint8)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up token IDs for distinct words. Misses use ``encode`` and, if they fit, overwrite their slots."""
        data, offsets = flatten_bytes(words)
        positions = np.minimum(
            offsets[:-1, None] + np.arange(0, _CACHE_ENTRY_BYTES, 8), offsets[1:, None]
        )
        keys = (
            sliding_uint64(data)[positions]
            | _PADDING_MASKS[np.minimum(offsets[1:, None] - positions, 8)]
        )
        slots = splitmix64(splitmix64(keys[:, 0]) + keys[:, 1:].sum(axis=1)).view(
            np.int64
        ) % len(self._sizes)
        is_short = np.diff(offsets) < _CACHE_ENTRY_BYTES
        is_hit = is_short & (self._words.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        sizes = self._sizes[slots[hits]]
        cached = self._ids.take(slots[hits], axis=0)[
            np.arange(_CACHE_ENTRY_BYTES) < sizes[:, None]
        ]
        encoded = encode(words.take(misses))
        cacheable = np.flatnonzero(
            is_short[misses]
            & (pc.binary_length(encoded).to_numpy() <= _CACHE_ENTRY_BYTES)
        )
        cacheable = cacheable[np.unique(slots[misses[cacheable]], return_index=True)[1]]
        self._store(
            slots[misses[cacheable]], keys[misses[cacheable]], encoded.take(cacheable)
        )

        input_order = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays(
            [to_binary_array(cached, lengths_to_offsets(sizes)), encoded]
        ).take(input_order)

    def _store(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        data, offsets = flatten_bytes(encoded)
        padded = np.zeros((len(slots), _CACHE_ENTRY_BYTES), np.uint8)
        padded[np.arange(_CACHE_ENTRY_BYTES) < np.diff(offsets)[:, None]] = data
        self._words[slots], self._ids[slots], self._sizes[slots] = (
            keys,
            padded,
            np.diff(offsets),
        )


class Encoder:
    """A tokenizer wrapper. Both encoding methods return a batch's flattened token IDs and per-text offsets."""

    def __init__(
        self, definition: str, id_type: np.dtype, memory_slots: int = _CACHE_SLOTS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._memory = _WordCache(memory_slots)
        # Special tokens and the composition of combining accents are case-sensitive.
        special = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._case_sensitive = "|".join([r"[\x{300}-\x{36F}]", *special])

    def highest_id(self) -> int:
        """Return the highest token ID in the vocabulary, including special tokens."""
        return max(self._tokenizer.get_vocab().values())

    def text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text in full. Works with any tokenizer."""
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        ids = [np.array(text_ids, self._id_type) for text_ids in encoded]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For a tokenizer of uncased words. It only sees the words that aren't remembered."""
        words, text_offsets = split_words(self._with_fewer_spellings(texts))
        word_indices, distinct_words = numbered(words)
        data, byte_offsets = flatten_bytes(
            self._memory.recall(distinct_words, self._encode_words).take(word_indices)
        )
        return (
            data.view(self._id_type),
            byte_offsets[text_offsets] // self._id_type.itemsize,
        )

    def _with_fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Lowercase ASCII letters and split off trailing punctuation, matching the tokenizer's own preprocessing."""
        data, offsets = flatten_bytes(pc.ascii_lower(texts))
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        is_punctuation = (data >= ord("!")) & (data <= ord("/"))
        splits = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
        normalized = to_binary_array(
            np.insert(data, splits, ord(" ")),
            offsets + np.searchsorted(splits, offsets),
        ).view(pa.string())
        return pc.if_else(
            pc.match_substring_regex(texts, self._case_sensitive, ignore_case=True),
            texts,
            normalized,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.to_numpy(zero_copy_only=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = [], []
        for index in range(0, len(words), _WORDS_PER_CALL):
            chunk, chunk_start = " ".join(
                strings[index : index + _WORDS_PER_CALL]
            ), int(word_starts[index])
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [chunk_start + start for start, _ in encoding.offsets]
        return to_binary_array(
            np.array(ids, self._id_type), np.searchsorted(token_starts, word_starts)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: np.dtype) -> Encoder:
    return Encoder(definition, id_type)


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer for Spark tasks that appends ``end_id`` to every document.

    ``encode`` returns a batch's token IDs and per-text offsets. The IDs use ``compact_type``, the narrowest dtype
    that holds all ``n_ids`` IDs, which halves the shuffle size for most vocabularies.
    """

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    end_id: int
    n_ids: int
    compact_type: np.dtype


def load_tokenizer(
    spark: SparkSession, path: str, end_id: int, uncased_words: bool = False
) -> DocumentTokenizer:
    """Load a ``tokenizers`` JSON file and broadcast it to the executors.

    Set ``uncased_words`` if the tokenizer lowercases, splits letters from punctuation, and drops whitespace. A
    word's token IDs are then context-independent and can be cached, which makes encoding many times faster.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    probe_encoder = Encoder(definition.value, ID_TYPE, memory_slots=1)
    probe = pa.array([_PROBE_TEXT])
    if uncased_words and not np.array_equal(
        probe_encoder.word_by_word(probe)[0], probe_encoder.text_by_text(probe)[0]
    ):
        raise ValueError(f"{path} is not a tokenizer of uncased words")
    n_ids = max(end_id, probe_encoder.highest_id()) + 1
    compact_type = np.dtype("<u2") if n_ids <= 1 << 16 else ID_TYPE

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoder = _get_encoder(definition.value, compact_type)
        ids, offsets = (
            encoder.word_by_word(texts)
            if uncased_words
            else encoder.text_by_text(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return DocumentTokenizer(encode, end_id, n_ids, compact_type)
