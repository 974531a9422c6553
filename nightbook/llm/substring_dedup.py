"""Remove passages that appear in an earlier document, using difference-cover anchors to find them.

A difference cover modulo v is a set of residues whose pairwise differences produce every residue.
For any match between two texts, one of its first v positions is therefore on the cover in both.
Only short anchors at cover positions are shuffled for the full corpus, about one per five words.
Anchors that occur more than once are then extended to every full window containing them, and
duplicates are confirmed by comparing those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from nightbook.llm import arrays
from nightbook.llm.frames import (
    left_join,
    repartition_for_skew_join,
    row_key,
    stored,
    unique_column_name,
    expand_struct,
)
from nightbook.llm.words import TokenizedWords, mix64, window_hashes

# Perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_OCCURRENCES_SCHEMA = (
    "doc_id long, digest long, hash long, check int, position int, settled boolean"
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, using 96-bit window
    hashes. Matched words and their trailing whitespace are removed from ``text``. The result adds
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (end-exclusive word ranges).

    Every input row is returned. Null text stays null and has zero words; text shorter than a window
    is unchanged. Repeats within one text or between rows with the same id are not removed. Rows
    with a null id are unchanged and do not affect other rows. Very long texts are processed in
    full, using a few dozen times their size in memory. Empty input produces empty output.
    """
    passes = _AnchorPasses.for_window(window)
    texts = docs.select("doc_id", "text", row_key().alias("key"))
    duplicate_keys = _exact_duplicate_keys(texts)

    anchors = texts.join(duplicate_keys, "key", "left_anti").mapInArrow(
        passes.find, _OCCURRENCES_SCHEMA
    )
    shared_anchors = _collect_positions(
        anchors, count("*").over(_occurrence_window("hash")) > 1
    )
    candidates = texts.join(
        repartition_for_skew_join(shared_anchors), "key"
    ).mapInArrow(passes.extend, _OCCURRENCES_SCHEMA)
    repeats = _collect_positions(
        candidates,
        col("doc_id") > F.min("doc_id").over(_occurrence_window("hash", "check")),
    )

    marks_col = unique_column_name(docs, "marks")
    removals = repeats.unionByName(
        duplicate_keys.withColumn("whole", lit(True)), allowMissingColumns=True
    )
    joined = left_join(
        docs, removals.select("key", struct("positions", "whole").alias(marks_col))
    )

    @arrow_udf(_RESULT_SCHEMA)
    def remove_passages(
        text: pa.Array, positions: pa.Array, remove_all: pa.Array
    ) -> pa.Array:
        chunks = [
            passes.cut(text[s], positions[s], remove_all[s])
            for s in arrays.iter_slices(text)
        ]
        return pa.concat_arrays(chunks)

    return expand_struct(
        joined, remove_passages("text", col(marks_col).positions, col(marks_col).whole)
    ).drop(marks_col)


def _exact_duplicate_keys(texts: DataFrame) -> DataFrame:
    """Return the keys of rows that exactly duplicate a text with a smaller id. These skip the search."""
    text_hashes = stored(
        texts.select("key", "doc_id", unhex(sha2("text", 256)).alias("sha"))
    )
    first_ids = repartition_for_skew_join(
        text_hashes.groupBy("sha").agg(F.min("doc_id").alias("first_id"))
    )
    return stored(
        text_hashes.join(first_ids, "sha")
        .filter("doc_id > first_id")
        .select("key")
        .distinct()
    )


def _occurrence_window(*hash_cols: str) -> WindowSpec:
    """Partition occurrences by hash, salting ``settled`` rows with ``doc_id`` to avoid skew."""
    return Window.partitionBy(*hash_cols, when(col("settled"), col("doc_id")))


def _collect_positions(occurrences: DataFrame, condition: Column) -> DataFrame:
    selected = occurrences.withColumn("wanted", col("settled") | condition).filter(
        "wanted"
    )
    by_key = selected.groupBy(struct("doc_id", "digest").alias("key"))
    return by_key.agg(collect_set("position").alias("positions"))


@dataclass(frozen=True)
class _AnchorPasses:
    """The three passes over the text: find anchors, extend them to windows, remove duplicates."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> Self:
        """Choose the sparsest cover whose anchors are at least a third of the window length."""
        if window < 1:
            raise ValueError("A window has at least one word")
        return cls(
            window,
            max(
                period for period in DIFFERENCE_COVERS if 3 * (period - 1) <= 2 * window
            ),
        )

    @property
    def width(self) -> int:
        return self.window - self.period + 1

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the anchors of each text that is at least one window long."""
        for batch in _sort_batches_by_id(batches):
            words = TokenizedWords(batch["text"])
            starts = np.flatnonzero(self._is_anchor(words))
            hashes = window_hashes(words.hashes(), self.width)[starts]
            yield _first_occurrences(
                batch, words, starts, hashes, np.zeros(len(starts), np.int32)
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the windows that contain a shared anchor."""
        for batch in _sort_batches_by_id(batches):
            words = TokenizedWords(batch["text"])
            word_hashes = words.hashes()
            anchor_hashes = window_hashes(word_hashes, self.width)
            anchor_starts = _match_by_hash(
                words, self._is_anchor(words), anchor_hashes, batch["positions"]
            )
            near_anchor = _coverage_mask(
                np.maximum(anchor_starts + 1 - self.period, 0),
                anchor_starts + 1,
                len(word_hashes),
            )
            starts = np.flatnonzero(near_anchor & words.starts_window(self.window))
            hashes = window_hashes(word_hashes, self.window)[starts]
            checksums = window_hashes(mix64(~word_hashes), self.window)[starts].astype(
                np.int32
            )
            yield _first_occurrences(batch, words, starts, hashes, checksums)

    def cut(
        self, texts: pa.Array, positions: pa.Array, remove_all: pa.Array
    ) -> pa.Array:
        """Remove the windows matching those at ``positions``, or every window if ``remove_all``."""
        words = TokenizedWords(texts)
        is_window_start = words.starts_window(self.window)
        repeat_starts = _match_by_hash(
            words,
            is_window_start,
            window_hashes(words.hashes(), self.window),
            positions,
        )
        is_duplicate = remove_all.fill_null(False).to_numpy(zero_copy_only=False)
        starts = np.concatenate(
            [repeat_starts, np.flatnonzero(is_window_start & is_duplicate[words.rows])]
        )
        return _remove_words(
            texts,
            words,
            _coverage_mask(starts, starts + self.window, len(is_window_start)),
        )

    def _is_anchor(self, words: TokenizedWords) -> np.ndarray:
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        has_full_window = (words.counts >= self.window)[words.rows]
        return (
            on_cover[words.positions % self.period]
            & words.starts_window(self.width)
            & has_full_window
        )


def _sort_batches_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        yield batch.filter(batch["doc_id"].is_valid()).sort_by("doc_id")


def _first_occurrences(
    batch: pa.RecordBatch,
    words: TokenizedWords,
    starts: np.ndarray,
    hashes: np.ndarray,
    checksums: np.ndarray,
) -> pa.RecordBatch:
    """Return the first occurrence of each hash in each text. ``batch`` must be sorted by id.

    From the third text with a given hash onward, occurrences are flagged ``settled``: they are
    already known to duplicate an earlier document. This limits skew, since a batch sends only two
    rows to the task that resolves the hash, however common the passage is.
    """
    doc_ids, digests = (field.to_numpy() for field in batch["key"].flatten())
    order = np.argsort(hashes, kind="stable")
    rows = words.rows[starts[order]]
    order = order[
        arrays.run_start_mask(
            hashes[order], checksums[order], doc_ids[rows], digests[rows]
        )
    ]
    starts = starts[order]
    hashes = hashes[order]
    checksums = checksums[order]
    rows = words.rows[starts]
    indices = np.arange(len(order))
    run_starts = np.maximum.accumulate(
        np.where(arrays.run_start_mask(hashes, checksums), indices, 0)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "digest": digests[rows],
            "hash": hashes.view(np.int64),
            "check": checksums,
            "position": words.positions[starts].astype(np.int32),
            "settled": (indices - run_starts >= 2)
            & (doc_ids[rows] > doc_ids[rows[run_starts]]),
        }
    )


def _match_by_hash(
    words: TokenizedWords, mask: np.ndarray, hashes: np.ndarray, positions: pa.Array
) -> np.ndarray:
    """Return the word indices in ``mask`` whose hash also occurs at ``positions`` in the same text."""
    flat_positions, offsets = arrays.list_values(positions)
    targets = words.offsets[arrays.offsets_to_row_indices(offsets)] + flat_positions
    candidates = np.flatnonzero(mask)
    salted_hashes = hashes + words.rows[: len(hashes)].astype(np.uint64)
    is_match = pc.is_in(salted_hashes[candidates], pa.array(salted_hashes[targets]))
    return candidates[is_match.to_numpy(zero_copy_only=False)]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _remove_words(
    texts: pa.Array, words: TokenizedWords, is_removed: np.ndarray
) -> pa.Array:
    run_bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(is_removed, words.rows)), len(is_removed)
    )
    is_removed_run = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_removed_run]
    ends = run_bounds[1:][is_removed_run]
    rows = words.rows[starts]

    byte_offsets = np.append(words.first_bytes, len(words.data))
    byte_starts = byte_offsets[starts]
    byte_ends = np.minimum(byte_offsets[ends], words.text_offsets[rows + 1])
    n_removed_bytes = np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    remaining = np.delete(
        words.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    remaining = arrays.binary_column(
        remaining, words.text_offsets - arrays.lengths_to_offsets(n_removed_bytes)
    )

    spans = [starts - words.offsets[rows], ends - words.offsets[rows]]
    columns = {
        "text": pc.if_else(texts.is_valid(), remaining.cast(texts.type), texts),
        "n_words": words.counts,
        "n_removed": np.bincount(words.rows[is_removed], minlength=len(texts)),
        "removed": arrays.list_column(
            pa.StructArray.from_arrays(spans, ["start", "end"]), rows, len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()
