"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction for one shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009),
and Karkkainen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from __future__ import annotations

import numpy as np

from coldshelf.llm.arrays import expand_ranges, lengths_to_offsets, run_bounds

# Limits on suffixes per vectorized induction step. Below the minimum, a scalar loop is used.
_MAX_STEP_SIZE = 1 << 15
_MIN_STEP_SIZE = 24
_WORDS_PER_COMPARISON = 1 << 16


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, indexed by position."""
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    # A reducible match continues the match to its left, so both end at the same offset.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (
        data[:-1] == data.take(previous[1:] - 1)
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text``, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_starts = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    lms_index = np.full(len(text), -1, np.int32)
    lms_index[lms_starts] = np.arange(len(lms_starts), dtype=np.int32)
    order = lms_index.take(
        buckets.induce(lms_starts[text[lms_starts].argsort(kind="stable")])
    )
    order = order.compress(order >= 0)
    ranks = _rank_lms_substrings(text, lms_starts, order)
    if ranks[order[-1]] < len(lms_starts) - 1:
        order = _sort_suffixes(ranks)
    return buckets.induce(lms_starts.take(order))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which are smaller than the next suffix. The last counts as S-type."""
    bounds = run_bounds(text)
    symbols = text.take(bounds[:-1])
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, given their sorted ``order``."""
    starts = lms_starts.take(order)
    lengths = np.diff(lms_starts, append=len(text) - 1).take(order) + 1
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~is_new_rank)[1:]
    lengths = lengths[candidates]
    curr_idx = expand_ranges(starts[candidates], lengths)
    prev_idx = curr_idx + np.repeat(
        starts[candidates - 1] - starts[candidates], lengths
    )
    is_new_rank[
        np.repeat(candidates, lengths).compress(
            text.take(curr_idx) != text.take(prev_idx)
        )
    ] = True
    ranks = np.empty(len(lms_starts), np.int32)
    ranks[order] = np.cumsum(is_new_rank, dtype=np.int32)
    return ranks


class _Buckets:
    """Suffix array buckets, one contiguous range per leading symbol."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        self._bounds = lengths_to_offsets(np.bincount(text))
        max_symbol = len(self._bounds) - 2
        self._larger_before = np.roll((text + 1) * ~is_s_type - 1, 1)
        self._smaller_before = np.roll((max_symbol + 1 - text) * is_s_type - 1, 1)
        self._smaller_before[0] = -1
        self._larger_counts = np.bincount(
            self._larger_before + 1, minlength=max_symbol + 2
        )[1:]

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS suffixes sorted at least by leading symbol.

        L-type suffixes fill each bucket from the head, then S-type suffixes fill it from the tail.
        """
        starts = self._bounds[:-1]
        ends = self._bounds[1:]
        size = len(self._text)
        counts = np.column_stack(
            [self._larger_counts, ends - starts - self._larger_counts]
        )
        l_type_slots = np.repeat(
            np.tile(np.int32([-1, 0]), len(starts)), counts.ravel()
        )
        suffixes = l_type_slots.copy()
        symbols = self._text.take(lms_starts)
        slot_offsets = ends - np.cumsum(np.bincount(symbols, minlength=len(ends)))
        suffixes[slot_offsets.take(symbols) + np.arange(len(lms_starts))] = lms_starts
        _scan(suffixes, starts.copy(), self._larger_before)
        suffixes[1:] |= ~l_type_slots[1:]
        _scan(suffixes[::-1], (size - ends)[::-1].copy(), self._smaller_before)
        return suffixes


def _scan(slots: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan the slots, inserting each suffix's predecessor at the head of its bucket, if it has one.

    Slots that have yet to be filled hold -1. All slots before the first unfilled one are final, so
    they are processed in a single vectorized step.
    """
    cursor = 0
    lookahead = _MIN_STEP_SIZE
    indices = np.arange(_MAX_STEP_SIZE)
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead].astype(np.int64)
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        lookahead = min(2 * (len(batch) + _MIN_STEP_SIZE), _MAX_STEP_SIZE)
        if len(batch) < _MIN_STEP_SIZE:
            for suffix in slots[cursor : cursor + _MIN_STEP_SIZE]:
                if (bucket := prev_buckets[suffix]) >= 0:
                    slots[heads[bucket]] = suffix - 1
                    heads[bucket] += 1
            cursor += _MIN_STEP_SIZE
            continue
        cursor += len(batch)
        keys = (
            prev_buckets.take(batch) * np.int64(_MAX_STEP_SIZE) + indices[: len(batch)]
        )
        keys = keys.compress(keys >= 0)
        keys.sort()
        buckets = keys // _MAX_STEP_SIZE
        positions = indices[: len(keys)]
        run_starts = positions.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        targets = heads.take(buckets) + positions - np.maximum.accumulate(run_starts)
        slots[targets] = batch.take(keys & _MAX_STEP_SIZE - 1) - 1
        heads[buckets] = targets + 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs by 8-byte words, widening steps as fewer pairs remain."""
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    max_lengths = len(data) - np.maximum(left, right)
    lengths, pairs, n_compared = np.zeros(len(left), np.int64), np.arange(len(left)), 0
    while len(pairs):
        n_words = max(1, min(n_compared // 8, _WORDS_PER_COMPARISON // len(pairs)))
        offsets = n_compared + 8 * np.arange(n_words)
        a, b = (
            words[np.minimum(side[pairs, None] + offsets, len(data))]
            for side in (left, right)
        )
        equal_bytes = np.bitwise_count(~(a ^ b) & ((a ^ b) - 1)) >> 3
        n_compared += 8 * n_words
        match_lengths = np.where(
            equal_bytes < 8, offsets + equal_bytes, n_compared
        ).min(axis=1)
        lengths[pairs] = match_lengths
        pairs = pairs[(match_lengths == n_compared) & (max_lengths[pairs] > n_compared)]
    return np.minimum(lengths, max_lengths)
