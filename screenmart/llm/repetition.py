"""Quality filters based on repetition within a document."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenmart.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    numbered,
    parent_indices,
    splitmix64,
    split_words,
    segment_sums,
)
from screenmart.llm.corpus import document_id
from screenmart.llm.tasks import apply_text_udf

BASE_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Base of the polynomial rolling hash, modulo 2 ** 64. Any large odd number works.
_HASH_BASE = np.uint64(0x2545F4914F6CDD1D)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """Per-document repetition thresholds. The default fractions come from Rae et al. 2021, table A1."""

    min_words: int = 10
    repeat_word_percent: int = 20
    line_share: float = 0.20
    ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def _find_repeated_ngrams(
    word_ids: np.ndarray, offsets: np.ndarray, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, all_starts, duplicate_starts)`` for the n-grams that repeat within a document.

    ``duplicate_starts`` excludes each n-gram's first occurrence. The rolling hash grows by one word per iteration.
    Unique n-grams are pruned because they cannot be the prefix of a longer repeated n-gram.
    """
    word_hashes = splitmix64(word_ids)
    doc_indices = parent_indices(offsets)
    starts = np.arange(len(word_ids))
    doc_ends = offsets[1:][doc_indices]
    hashes = splitmix64(~doc_indices)
    for length in range(1, max(lengths) + 1):
        in_bounds = starts + length <= doc_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + length - 1]
        if length in lengths:
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_repeated = counts[inverse] > 1
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            yield length, starts, np.delete(
                starts, np.unique(hashes, return_index=True)[1]
            )


def _compute_coverage(
    starts: np.ndarray, length: int, prefix_sums: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return n-gram coverage per document, counting overlaps once. ``prefix_sums`` holds cumulative word weights."""
    ends = np.minimum(starts + length, np.append(starts[1:], offsets[-1]))
    return segment_sums(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, offsets)
    )


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_doc = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(lines_per_doc).to_numpy())
    line_ids, unique_lines = numbered(lines_per_doc.flatten())
    line_lengths = pc.utf8_length(pc.ascii_trim_whitespace(unique_lines)).to_numpy()[
        line_ids
    ]
    is_duplicate = line_lengths > 0
    is_duplicate[
        np.unique(
            parent_indices(offsets) * len(unique_lines) + line_ids, return_index=True
        )[1]
    ] = False
    dup_fraction = segment_sums(line_lengths * is_duplicate, offsets) / np.maximum(
        segment_sums(line_lengths, offsets), 1
    )
    return {
        "n_dup_lines": segment_sums(is_duplicate, offsets),
        "dup_line_share": dup_fraction,
    }


def repetition_measures(
    texts: pa.Array, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the metrics used by ``apply_repetition_rules`` for a batch of texts."""
    words, word_offsets = split_words(texts)
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    data, byte_offsets = flatten_bytes(texts)
    metrics = _compute_line_metrics(texts) | {
        "n_words": np.diff(word_offsets),
        "word_chars": np.diff(char_offsets[word_offsets]),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), byte_offsets)
        ),
    }
    for length, all_starts, duplicate_starts in _find_repeated_ngrams(
        numbered(words)[0], word_offsets, [BASE_WINDOW, *lengths]
    ):
        if length == BASE_WINDOW:
            metrics["n_repeat_words"] = _compute_coverage(
                all_starts, length, np.arange(len(words) + 1), word_offsets
            )
        duplicate_chars = _compute_coverage(
            duplicate_starts, length, char_offsets, word_offsets
        )
        metrics[f"dup_{length}gram_share"] = duplicate_chars / np.maximum(
            metrics["word_chars"], 1
        )
    return metrics


def apply_repetition_rules(
    docs: DataFrame, limits: RepetitionLimits | None = None
) -> DataFrame:
    """Compute repetition metrics and filter flags per row, without a shuffle. Words are split on ASCII whitespace.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by repeated 5-grams, including the first occurrence.
    - ``dup_line_share`` and ``dup_<n>gram_share`` are the fractions of characters in duplicate lines or n-grams,
      excluding the first occurrence.
    - ``base_failed`` flags documents with too few words or too many repeated words.
    - ``kept`` is true if the base check passes and every fraction is within its limit.

    Null or empty text scores zero on every metric and fails. Thresholds are inclusive.
    """
    limits = limits or RepetitionLimits()
    thresholds = {"dup_line_share": limits.line_share}
    thresholds |= {
        f"dup_{length}gram_share": limit
        for length, limit in limits.ngram_shares.items()
    }
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    metrics = apply_text_udf(
        docs.sparkSession,
        partial(repetition_measures, lengths=list(limits.ngram_shares)),
        schema,
    )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.repeat_word_percent * n_words
    )
    passes_all = reduce(
        and_, (F.col(name) <= limit for name, limit in thresholds.items()), ~base_failed
    )
    metrics_df = docs.select(document_id(), metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        passes_all.alias("kept"),
        *thresholds,
    )
