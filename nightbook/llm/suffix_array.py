"""Enhanced suffix array and longest common prefix (LCP) interval tree for a shard of byte strings.

Based on Abouelhoda, Kurtz and Ohlebusch. The suffixes that start with a repeat form an interval of
the suffix array, and a single stack-based scan finds all right-maximal intervals. Such an interval
is a maximal repeat if it is also left-diverse: its suffixes are not all preceded by the same byte.
"""

from array import array

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from nightbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)

_ROOT = 0


class EnhancedSuffixArray:
    """The sorted ``suffixes`` of concatenated strings. Suffixes do not cross string boundaries.

    For each suffix and its predecessor, ``common`` is their LCP length and ``differs_left`` is true
    if they are preceded by different bytes. The start of a string always counts as different.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.owners = offsets_to_row_indices(offsets)
        self._data, self._rest = data, offsets[1:][self.owners] - np.arange(len(data))
        self.suffixes = self._sort()
        prev_bytes = np.roll(data, 1).astype(np.int16)
        prev_bytes[run_start_mask(self.owners)] = -1
        prev_bytes = prev_bytes[self.suffixes]
        self.differs_left = run_start_mask(prev_bytes) | (prev_bytes < 0)
        self.common = self._common_prefixes()

    def _sort(self) -> np.ndarray:
        """Rank all suffixes by their leading bytes, then refine only the branching ones.

        Tied suffixes stay tied until they reach a branching prefix (one with several different
        continuations), so ranking the branches resolves the ties. Long duplicates have few branches.
        """
        size, depth = len(self._data), 7
        prefixes = np.ndarray(size, ">u8", np.pad(self._data, (0, 8)), strides=(1,))
        prefix_lens = np.minimum(self._rest, depth).astype(np.uint8)
        unused_bits = 64 - 8 * prefix_lens
        ranks = _prefix_doubling(
            prefixes >> unused_bits << unused_bits | prefix_lens,
            self.owners,
            depth,
            rounds=2,
        )
        pair_keys = _rank_pair_keys(ranks, np.arange(size), self.owners, 1)
        key_by_rank = np.empty(size, np.int64)
        is_branch_rank = np.zeros(size, bool)
        key_by_rank[ranks] = pair_keys
        is_branch_rank[ranks[(pair_keys != key_by_rank[ranks]) | (self._rest == 1)]] = (
            True
        )
        is_branch = is_branch_rank[ranks]
        branch_ranks = _prefix_doubling(
            pair_keys[is_branch], self.owners[is_branch], 1, size.bit_length() + 1
        )
        return np.argsort(ranks << 32 | branch_ranks[np.cumsum(is_branch) - is_branch])

    def _common_prefixes(self) -> np.ndarray:
        """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi).

        Only pairs preceded by different bytes are compared. For any other pair, the match ends at
        the same position as for the pair that starts one byte earlier.
        """
        irreducible = np.flatnonzero(self.differs_left)[1:]
        starts = self.suffixes[irreducible]
        prev_starts = self.suffixes[irreducible - 1]
        match_ends = np.arange(len(self._data))
        match_ends[starts] += self._agreement(starts, prev_starts)
        return np.maximum.accumulate(match_ends)[self.suffixes] - self.suffixes

    def _agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._rest[left], self._rest[right])
        padded = np.pad(self._data, (0, len(self._data) + 16))
        step = 16
        lengths = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        while len(pending):
            windows = sliding_window_view(padded, step)
            n_matched = lengths[pending]
            mismatches = (
                windows[left[pending] + n_matched]
                != windows[right[pending] + n_matched]
            )
            all_equal = ~mismatches.any(axis=1)
            lengths[pending] += np.where(all_equal, step, mismatches.argmax(axis=1))
            pending = pending[all_equal & (n_matched + step < limits[pending])]
            step = 2 * step
        return np.minimum(lengths, limits)


class RepeatTree:
    """The LCP intervals of ``suffixes`` that share at least ``min_length`` bytes, under one root.

    Interval n covers ``suffixes[lows[n]:highs[n]]``, which are all the occurrences of a substring
    of ``lengths[n]`` bytes. Subtrees with no maximal repeat are pruned.
    """

    def __init__(self, suffix_array: EnhancedSuffixArray, min_length: int):
        shares_prefix = suffix_array.common >= min_length
        subtree_ids = np.cumsum(~shares_prefix)
        is_left_diverse = np.zeros(len(subtree_ids) + 1, bool)
        is_left_diverse[subtree_ids[shares_prefix & suffix_array.differs_left]] = True
        keep_mask = is_left_diverse[subtree_ids]
        self.suffixes = suffix_array.suffixes[keep_mask]
        self._scan(np.append((suffix_array.common * shares_prefix)[keep_mask], 0))
        cum_left_diffs = lengths_to_offsets(
            np.append(suffix_array.differs_left[keep_mask], False)
        )
        self.is_maximal = cum_left_diffs[self.highs] > cum_left_diffs[self.lows + 1]
        self.is_maximal[_ROOT] = False

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval, given one value per suffix."""
        minima = np.full(len(self.lows), np.iinfo(np.int64).max)
        np.minimum.at(minima, self._innermost, values)
        minima_view = minima.data
        for node in self._bottom_up:
            parent = self._parents[node]
            minima_view[parent] = min(minima_view[parent], minima_view[node])
        return minima

    def longest_after_smaller(self, values: np.ndarray) -> np.ndarray:
        """Return each suffix's longest maximal repeat length with a smaller-valued suffix, or 0.

        The repeat must be a prefix of both suffixes. The result is also 0 if the match extends to
        the left, since an earlier suffix reports it.
        """
        minima = self.minima(values)
        parent_has_smaller = (minima[self._parents] < minima).data
        smaller_ancestors = array("i", [_ROOT]) * len(minima)
        for node in reversed(self._bottom_up):
            parent = self._parents[node]
            smaller_ancestors[node] = (
                parent if parent_has_smaller[node] else smaller_ancestors[parent]
            )
        nodes = self._innermost
        nodes = np.where(
            minima[nodes] < values, nodes, np.array(smaller_ancestors)[nodes]
        )
        return self.lengths[nodes] * self.is_maximal[nodes]

    def _scan(self, lcp: np.ndarray) -> None:
        """Build the tree with a stack: a larger LCP opens an interval, a smaller one closes deeper ones."""
        lengths, lows, highs, parents = (
            array("i", [n]) for n in (0, 0, len(lcp) - 1, _ROOT)
        )
        stack = [_ROOT]
        postorder = array("i")
        stack_tops = array("i")
        is_run_start = run_start_mask(lcp)
        for position, length in zip(
            np.flatnonzero(is_run_start).data, lcp[is_run_start].data
        ):
            child = None
            while lengths[stack[-1]] > length:
                child = stack.pop()
                highs[child] = position
                postorder.append(child)
            if lengths[stack[-1]] < length:
                parents.append(stack[-1])
                stack.append(len(lengths))
                lengths.append(length)
                lows.append(lows[child] if child else position - 1)
                highs.append(position)
                if child:
                    parents[child] = stack[-1]
            stack_tops.append(stack[-1])
        self.lengths, self.lows, self.highs = map(np.array, (lengths, lows, highs))
        self._parents, self._bottom_up = parents, postorder
        enclosing = np.array(stack_tops)[np.cumsum(is_run_start) - 1]
        self._innermost = np.where(lcp[:-1] > lcp[1:], enclosing[:-1], enclosing[1:])


def _prefix_doubling(
    keys: np.ndarray, string_ids: np.ndarray, depth: int, rounds: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling, given sort keys for their first ``depth`` symbols."""
    ranks = np.empty(len(keys), np.int64)
    slots = tied = np.arange(len(keys))
    for round_idx in range(rounds):
        if round_idx:
            keys = _rank_pair_keys(ranks, tied, string_ids, depth << round_idx - 1)
        # After the first round the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=round_idx > 0)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        slots, tied = slots[is_tied], tied[is_tied]
    return ranks


def _rank_pair_keys(
    ranks: np.ndarray, positions: np.ndarray, string_ids: np.ndarray, step: int
) -> np.ndarray:
    """Pack each position's rank and the rank ``step`` positions ahead into one sort key.

    Among equal ranks, suffixes that end within ``step`` sort first, ordered by string id.
    """
    next_positions = positions + step
    current_ids = string_ids[positions]
    in_same_string = (next_positions < len(string_ids)) & (
        string_ids.take(next_positions, mode="clip") == current_ids
    )
    secondary_keys = np.where(
        in_same_string, 1 << 31 | ranks.take(next_positions, mode="clip"), current_ids
    )
    return ranks[positions] << 32 | secondary_keys
