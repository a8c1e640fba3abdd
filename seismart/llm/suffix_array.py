"""Build suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted longest common
prefix arrays (PLCP; Kärkkäinen, Manzini and Puglisi, 2009) for the bytes of one shard.
"""

from __future__ import annotations

import numpy as np

from seismart.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

_WAVE_BITS = 16
_WAVE_INDEXES = np.arange(1 << _WAVE_BITS)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). A run of equal symbols shares one type."""
    starts, lengths = find_runs(symbols)
    run_symbols = symbols[starts]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], True), lengths)


def _scan_buckets(
    symbols: np.ndarray, alphabet_size: int, is_induced: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan the buckets in ascending order, inserting each suffix's predecessor at the head of its bucket.

    Each bucket holds its induced suffixes followed by its seeds. The scan advances in batches that stop
    at the first empty slot, so the work is vectorized while each suffix is still visited only once.
    """
    induced_counts = np.bincount(symbols[is_induced], minlength=alphabet_size)
    seed_symbols = symbols[seeds]
    bucket_heads = sizes_to_offsets(
        induced_counts + np.bincount(seed_symbols, minlength=alphabet_size)
    )
    order = np.full(bucket_heads[-1], -1, np.int32)
    order[np.cumsum(induced_counts)[seed_symbols] + np.arange(len(seeds))] = seeds
    predecessor_buckets = np.append(
        np.int32(-1), np.where(is_induced, symbols, -1)[:-1]
    )

    cursor, batch_size = 0, 64
    while cursor < len(order):
        batch = order[cursor : cursor + batch_size]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 64, 1 << _WAVE_BITS)
        buckets = predecessor_buckets.take(batch)
        inducing_indexes = (buckets >= 0).nonzero()[0]
        if len(inducing_indexes):
            sort_keys = np.sort(
                buckets.take(inducing_indexes).astype(np.int64) << _WAVE_BITS
                | inducing_indexes
            )
            buckets = sort_keys >> _WAVE_BITS
            indexes = _WAVE_INDEXES[: len(sort_keys)]
            group_starts = indexes.copy()
            group_starts[1:] *= buckets[1:] != buckets[:-1]
            slots = (
                bucket_heads.take(buckets)
                + indexes
                - np.maximum.accumulate(group_starts)
            )
            order[slots] = batch.take(sort_keys & ((1 << _WAVE_BITS) - 1)) - 1
            np.add.at(bucket_heads, buckets, 1)
    return order


def _induced_sort(
    symbols: np.ndarray,
    alphabet_size: int,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of L-type suffixes from the leftmost S-type (LMS) suffixes, then S-type from L-type."""
    forward_order = _scan_buckets(symbols, alphabet_size, ~is_s_type, lms_positions)
    is_induced = np.append(is_s_type[:-1], False)
    seeds = forward_order[~is_induced.take(forward_order)]
    return _scan_buckets(
        alphabet_size - 1 - symbols, alphabet_size, is_induced, seeds[::-1]
    )[::-1]


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return dense ranks for sorted substrings, so that equal substrings share a rank."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~differs)[1:]
    if len(same_length):
        sizes = lengths[same_length]
        current = concat_ranges(starts[same_length], sizes)
        previous = current + np.repeat(
            starts[same_length - 1] - starts[same_length], sizes
        )
        differs[same_length] = np.logical_or.reduceat(
            symbols.take(current) != symbols.take(previous),
            sizes_to_offsets(sizes)[:-1],
        )
    return np.cumsum(differs, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    order = _induced_sort(
        symbols,
        alphabet_size,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions])],
    )
    sorted_lms = order[is_lms.take(order)]
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(sorted_lms)
    ranks = _rank_substrings(
        symbols,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1,
    )
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty_like(ranks)
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced, int(ranks[-1]) + 1)
    return _induced_sort(symbols, alphabet_size, is_s_type, lms_positions[lms_order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of the lexicographically sorted suffixes. ``data`` must be under 2 ** 31 bytes."""
    if len(data) == 0:
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)), 257)[1:]


def _lcp_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix pair, comparing 64-bit words in blocks of doubling size."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths, active_pairs = max_lengths.astype(np.int64), np.arange(len(left))
    compared_bytes = 0
    while len(active_pairs):
        offsets = np.arange(
            compared_bytes, max(compared_bytes + 8, 2 * compared_bytes), 8
        )
        left_words, right_words = (
            words.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        first_mismatch = (left_words != right_words).argmax(axis=1)
        diff_bits = (left_words ^ right_words)[
            np.arange(len(first_mismatch)), first_mismatch
        ]
        has_mismatch = diff_bits != 0
        equal_bits = (
            np.bitwise_count(diff_bits[has_mismatch] ^ (diff_bits[has_mismatch] - 1))
            - 1
        )
        lengths[active_pairs[has_mismatch]] = (
            offsets[first_mismatch[has_mismatch]] + equal_bits // 8
        )
        compared_bytes = offsets[-1] + 8
        active_pairs = active_pairs[
            ~has_mismatch & (max_lengths[active_pairs] > compared_bytes)
        ]
    return np.minimum(lengths, max_lengths)


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``order``, indexed by text position.

    Only irreducible positions are compared. When both suffixes are preceded by the same byte, the
    value is one less than at the previous position.
    """
    if len(data) == 0:
        return np.empty(0, np.int64)
    predecessors = np.empty_like(order)
    predecessors[order] = np.append(np.int32(len(data)), order[:-1])
    is_reducible = (
        (np.roll(data, 1) == data.take(predecessors - 1))
        & (predecessors > 0)
        & (predecessors < len(data))
    )
    is_reducible[0] = False
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(len(data), np.int64)
    match_ends[irreducible] = irreducible + _lcp_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(data))
