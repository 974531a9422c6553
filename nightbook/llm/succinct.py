"""Succinct data structures with vectorized queries, for use within a Spark task."""

from collections.abc import Collection

import numpy as np

from nightbook.llm.arrays import lengths_to_offsets

# Lookup table: the excess (opens minus closes) after each bit of a byte, least significant first.
_EXCESS_IN_BYTE = np.cumsum(
    2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1, 1, np.int8
)


class BitVector:
    """A packed bit vector with a precomputed rank at every 64-bit word boundary."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.bytes = np.pad(packed, (0, 8 - len(packed) % 8))
        self._words = self.bytes.view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & masks
        )


class WaveletMatrix:
    """A small-alphabet sequence stored as one bit vector per bit (Claude, Navarro and Ordóñez).

    Each level stably partitions the symbols for the next, placing those with a 0 bit first.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = []
        for shift in reversed(range(n_bits)):
            bits = symbols & (1 << shift) != 0
            zeros = symbols[~bits]
            self._levels.append((1 << shift, BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols[bits]])

    def count(
        self, symbols: Collection[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` in each range."""
        return sum(self._descend(s, ends) - self._descend(s, starts) for s in symbols)

    def select(
        self,
        symbols: Collection[int],
        starts: np.ndarray,
        ends: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the position just after ``counts`` occurrences of ``symbols`` in each range.

        Ranges with fewer occurrences return their end position.
        """
        low, high = starts, ends
        while (low < high).any():
            mid = np.minimum((low + high) // 2, high)
            count_reached = self.count(symbols, starts, mid) >= counts
            low = np.where(count_reached, low, mid + 1)
            high = np.where(count_reached, mid, high)
        return high

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Return the rank of ``symbol`` at each position, plus a constant offset."""
        for mask, bits, n_zeros in self._levels:
            positions = (
                n_zeros + bits.rank(positions)
                if symbol & mask
                else positions - bits.rank(positions)
            )
        return positions


class BalancedParentheses:
    """A tree encoded as balanced parentheses, where True is an opening one (Navarro and Sadakane).

    The excess at a position is the number of unclosed parentheses there. A range min-max tree stores
    the minimum and maximum excess for each 8-bit block, each pair of blocks, and so on.
    """

    def __init__(self, bits: np.ndarray):
        self.opens = BitVector(bits)
        self.leaves = BitVector(bits[:-1] & ~bits[1:])
        blocks = self.opens.bytes
        self._first_block = 1 << len(blocks).bit_length()
        excess = (
            self.excess(8 * np.arange(len(blocks)))[:, None] + _EXCESS_IN_BYTE[blocks]
        )
        self._least, self._greatest = (
            self._heap(excess, f) for f in (np.minimum, np.maximum)
        )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess before each position, which is the depth of a node opening there."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, positions: np.ndarray) -> np.ndarray:
        """Find each matching close: the first position where the excess returns to its prior value."""
        targets = self.excess(positions)
        closes = self._find_in_block(positions, targets)
        unresolved = np.flatnonzero(closes < 0)
        blocks = self._find_block(positions[unresolved] // 8 + 1, targets[unresolved])
        closes[unresolved] = self._find_in_block(8 * blocks, targets[unresolved])
        return closes

    def _heap(self, excess: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        """Build a segment tree in heap layout: node n has children 2n and 2n + 1; blocks are leaves."""
        padding = (0, self._first_block - len(excess))
        levels = [np.pad(reducer.reduce(excess, axis=1), padding, "edge")]
        while len(levels[-1]) > 1:
            levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate([[0], *reversed(levels)])

    def _find_in_block(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Scan each block from the given position for the first bit at the target excess, or -1."""
        block_starts = positions & ~7
        is_match = _EXCESS_IN_BYTE[
            self.opens.bytes[positions // 8]
        ].T == targets - self.excess(block_starts)
        is_match &= np.arange(8)[:, None] >= positions - block_starts
        return np.where(
            is_match.any(axis=0), block_starts + is_match.argmax(axis=0), -1
        )

    def _find_block(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Find the first block at or after each given block that contains its target excess.

        The search moves up and to the right in the min-max tree, then descends to a leaf.
        """
        nodes = blocks + self._first_block
        pending = np.arange(len(blocks))
        while len(pending):
            current, target = nodes[pending], targets[pending]
            in_range = (self._least[current] <= target) & (
                target <= self._greatest[current]
            )
            next_nodes = np.where(current % 2, (current + 1) // 2, current + 1)
            is_active = ~in_range | (current < self._first_block)
            pending = pending[is_active]
            nodes[pending] = np.where(in_range, 2 * current, next_nodes)[is_active]
        return nodes - self._first_block
