"""Vectorized word tokenization and 64-bit n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from nightbook.llm.arrays import flatten, concat_ranges, offsets_to_row_indices


class TokenizedWords:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = flatten(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.first_bytes = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._lengths = (
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - self.first_bytes
        )
        self.offsets = np.searchsorted(self.first_bytes, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = offsets_to_row_indices(self.offsets)
        self.positions = np.arange(len(self.rows)) - self.offsets[self.rows]

    def hashes(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
            return mix64(
                mix64(uint64_view[starts] << unused_bits) + bytes_left.view(np.uint64)
            )

        hashes = hash_chunks(self.first_bytes, self._lengths)
        long_word_ids = np.flatnonzero(self._lengths > 8)
        n_tail_chunks = (self._lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_word_ids), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.first_bytes[word_ids] + offsets, self._lengths[word_ids] - offsets
        )
        np.add.at(hashes, word_ids, tail_hashes)
        return hashes

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return self.positions + width <= self.counts[self.rows]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the hashed span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span += step
    return hashes
