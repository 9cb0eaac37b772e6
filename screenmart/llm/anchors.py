"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window is a fixed-length byte range. Its anchor is the minimum hash of its n-grams, so it depends only on the window's
content (winnowing, Schleimer et al. 2003). Adjacent windows usually share an anchor, and a segment is the text covered
by a run of such windows. Every window belongs to exactly one segment.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from screenmart.llm.arrays import sliding_uint64, ranges, splitmix64


class Segments(NamedTuple):
    """Per-segment arrays: text index, start offset, length, anchor, and whether it may contain a repeated window."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    width = min(gram, 8)
    packed = sliding_uint64(data)[: len(data) - width + 1] & np.uint64(
        (1 << 8 * width) - 1
    )
    return splitmix64(
        _widen_windows(
            packed, width, gram, lambda left, right: splitmix64(left) + right
        )
    )


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Segments:
    """Split texts into segments at most two windows long. Each text must have at least ``window`` bytes."""
    hashes = _hash_ngrams(data, gram)
    anchors = _widen_windows(hashes, 1, window - gram + 1, np.minimum)
    same_anchor = anchors[1:] == anchors[:-1]

    windows_end = offsets[1:] - window + 1
    boundaries = np.unique(
        np.concatenate([np.flatnonzero(~same_anchor) + 1, offsets[:-1], windows_end])
    )
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    segment_counts = np.where(
        boundaries[:-1] < windows_end[text_idx], -(-np.diff(boundaries) // window), 0
    )
    text_idx = np.repeat(text_idx, segment_counts)
    starts = (
        np.repeat(boundaries[:-1], segment_counts)
        + ranges(np.zeros_like(segment_counts), segment_counts) * window
    )
    ends = np.minimum(starts + window, np.repeat(boundaries[1:], segment_counts))

    # A window can only repeat within a segment if the anchor is unchanged after its n-gram slides out of the window.
    anchor_repeats = np.flatnonzero(
        same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
    )
    periodic = np.searchsorted(anchor_repeats, ends - 1) > np.searchsorted(
        anchor_repeats, starts
    )
    return Segments(
        text_idx,
        starts - offsets[text_idx],
        ends - starts + window - 1,
        anchors[starts].view(np.int64),
        periodic,
    )
