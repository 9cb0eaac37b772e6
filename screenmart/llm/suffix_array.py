"""Suffix array construction for one shard of bytes by two-stage sorting (Itoh and Tanaka 1999; Ko and Aluru 2003).

Only S-type suffixes (those smaller than the next suffix, about half of the total) are sorted directly. The order of
the L-type suffixes is induced from them in a single scan over the first-byte buckets.
"""

import numpy as np

from screenmart.llm.arrays import sliding_uint64, ranges

_SYMBOL_BITS = 10
_SYMBOLS_PER_KEY = 4
_KEY_BITS = _SYMBOL_BITS * _SYMBOLS_PER_KEY
MAX_BYTES = (1 << 64 - _KEY_BITS) - 1


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal bytes, the byte after the run determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _break_ties(
    order: np.ndarray, ranks: np.ndarray, tied_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the tied groups by key, updating ``order`` and ``ranks`` in place, and return the indices still tied."""
    suffix_ids = order[tied_indices]
    keys = ranks[suffix_ids] << _KEY_BITS | keys
    sort_indices = np.argsort(keys)
    suffix_ids = suffix_ids[sort_indices]
    keys = keys[sort_indices]
    is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    order[tied_indices] = suffix_ids
    ranks[suffix_ids] = np.maximum.accumulate(tied_indices * is_group_start[:-1]) + 1
    return tied_indices[~(is_group_start[:-1] & is_group_start[1:])]


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes (stage one): rank by bytes up to the next S-type suffix, then refine by prefix doubling.

    Prefix doubling keeps long repeats cheap. It requires tied suffixes to be the same distance from their next S-type
    suffix, so each symbol also encodes its suffix type.
    """
    starts = np.flatnonzero(is_s_type)
    gaps = np.diff(starts, append=len(text))
    symbols = np.append(
        2 * text.astype(np.uint16) + is_s_type + 1,
        np.zeros(_SYMBOLS_PER_KEY, np.uint16),
    )
    order = np.arange(len(starts))
    ranks = np.zeros(len(starts) + 1, np.uint64)

    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        positions = starts[order[tied]] + depth
        keys = np.zeros(len(tied), np.uint64)
        for offset in range(_SYMBOLS_PER_KEY):
            keys = keys << _SYMBOL_BITS | symbols[positions + offset]
        tied = _break_ties(order, ranks, tied, keys)
        depth = depth + _SYMBOLS_PER_KEY
        tied = tied[gaps[order[tied]] >= depth]

    tied, prefix_length = np.arange(len(starts)), 1
    while len(tied):
        tied = _break_ties(
            order,
            ranks,
            tied,
            ranks[np.minimum(order[tied] + prefix_length, len(starts))],
        )
        prefix_length *= 2
    return starts[order]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``text`` must have 1 to ``MAX_BYTES`` bytes."""
    if not 0 < len(text) <= MAX_BYTES:
        raise ValueError(f"A shard must have 1 to {MAX_BYTES} bytes")
    is_s_type = _s_type_mask(text)
    bucket_sizes = np.bincount(text, minlength=256)
    s_type_counts = np.bincount(text[is_s_type], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array[ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        _sort_s_type_suffixes(text, is_s_type)
    )
    follows_l_type = np.append(False, ~is_s_type)

    def induce_from(sorted_starts: np.ndarray) -> None:
        l_type_starts = sorted_starts[follows_l_type[sorted_starts]] - 1
        first_bytes = text[l_type_starts]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[ranges(bucket_heads, counts)] = l_type_starts[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of this byte add L-type suffixes to the bucket while it is being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_ends[byte]])
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each suffix array entry and the previous entry.

    If the same byte precedes both suffixes, the LCP is one less than at the previous text position. Only the remaining
    (irreducible) pairs are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi 2009).
    """
    preceding_bytes = np.append(-1, text.astype(np.int16))[suffix_array]
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = suffix_array[irreducible + 1]
    curr_pos = suffix_array[irreducible + 1]
    prev_pos = suffix_array[irreducible]
    words = sliding_uint64(text)
    match_ends = np.arange(len(text))
    while len(starts):
        diff_bits = words[curr_pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        step = np.minimum(equal_bytes, len(text) - np.maximum(curr_pos, prev_pos))
        match_ends[starts] = curr_pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        curr_pos = curr_pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def find_repeat_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a repeated substring of ``length`` bytes starts."""
    suffix_array = build_suffix_array(text)
    matches = np.flatnonzero(build_lcp_array(text, suffix_array) >= length)
    is_repeat_start = np.zeros(len(text), bool)
    is_repeat_start[suffix_array[matches]] = is_repeat_start[
        suffix_array[matches - 1]
    ] = True
    return is_repeat_start
