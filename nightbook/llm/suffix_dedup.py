"""Exact substring deduplication: find and remove byte strings that repeat across documents.

The corpus suffix array is built in shards. Suffixes with a common ``min_length``-byte prefix have
the same minimizer (the ``home`` column, see ``minimizers``). A shard that holds all segments of its
minimizers therefore sees every occurrence of its repeats and resolves them locally with its
interval tree. A skewed minimizer that is too large for one shard is salted across several. Each of
those resolves all but its own first occurrence of a string, and only the remaining windows are then
compared across shards.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nightbook.cluster import get_parallelism
from nightbook.llm import arrays
from nightbook.llm.bloom import left_join_sparse
from nightbook.llm.components import connected_components, rename
from nightbook.llm.expressions import let
from nightbook.llm.frames import (
    KEY_FIELD_DDL,
    broadcast_if_small,
    stored,
    stores_only_its_result,
)
from nightbook.llm.minimizers import find_candidate_segments
from nightbook.llm.suffix_array import EnhancedSuffixArray, RepeatTree

_SHARDS_PER_TASK = 8
_MIN_BUCKETS = 1024
_SMALL_BUCKET_BYTES = 1 << 15
_OCCURRENCES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum repeat length and approximate input size of each suffix array, both in bytes.

    A task needs a few hundred times ``shard_bytes`` of memory.
    """

    min_length: int = 50
    shard_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if min(self.min_length, self.shard_bytes) < 1:
            raise ValueError("A repeat and a shard have at least one byte")


def remove_repeated_bytes(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove every byte of each repeat that also occurs in a document with a smaller id.

    Adds ``n_bytes`` (the original size), ``removed`` (half-open byte ranges), ``n_removed`` and
    ``kept`` (the remaining bytes). Partially removed characters are dropped from ``text`` so that
    it stays valid UTF-8. Matches are decided by comparing bytes, never by hash.

    All rows are returned. A null text stays null and counts as zero bytes; a text shorter than
    ``min_length`` is unchanged. Repeats within one text or between rows with the same id are not
    removed. Rows with a null id are excluded from matching. A very long text is searched in full,
    across as many shards as needed. Empty input gives empty output.
    """
    intra_shard, cross_shard = _resolve_spans(
        _find_duplicate_spans(docs, repeats), repeats
    )
    spans = intra_shard.union(
        cross_shard.filter("key.doc_id > first_id").select(intra_shard.columns)
    )
    span_set = collect_set(struct("start", "end"))
    bounds = struct(
        *[sort_array(span_set[name]).alias(name) for name in ("start", "end")]
    )
    spans_by_key = spans.groupBy("key").agg(let(bounds, _merge_spans).alias("removed"))

    data = col("text").cast("binary")
    removed = coalesce("removed", array())
    text = let(
        data, lambda raw: _remove_spans(raw, _align_to_char_boundaries(raw, removed))
    )
    columns = {
        "text": when(data.isNotNull(), text),
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "removed": removed,
        "n_removed": aggregate(
            removed, expr("0L"), lambda acc, span: acc + span.end - span.start
        ),
        "kept": let(data, lambda raw: _remove_spans(raw, removed)).cast("binary"),
    }
    return left_join_sparse(docs, spans_by_key).withColumns(columns)


def find_repeat_groups(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return every occurrence of each maximal repeat shared by documents with different ids.

    The columns are ``repeat`` (the SHA-256 of its bytes), ``length``, ``doc_id`` and ``start``.
    A repeat is maximal if it cannot be extended at either end without losing an occurrence.

    The result is exact when a connected component of overlapping passages, including all copies,
    fits in one shard. In a larger component, a repeat is split into overlapping parts where its
    minimizer changes; each shard of a salted minimizer reports its own groups, and groups of
    ``min_length`` bytes link the shards. Either way, the occurrences whose group contains a smaller
    id cover exactly the bytes that ``remove_repeated_bytes`` removes. Edge cases are handled as in
    that function, and duplicate rows are listed once.
    """
    intra_shard, cross_shard = _resolve_spans(_find_occurrences(docs, repeats), repeats)
    spans = intra_shard.union(cross_shard.select(intra_shard.columns))
    return spans.selectExpr(
        "repeat", "end - start AS length", "key.doc_id", "start"
    ).distinct()


@stores_only_its_result
def _find_duplicate_spans(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Find the spans to remove, limiting each bucket to a small fraction of the total bytes.

    This balances tasks and salts a passage by its relative frequency, regardless of corpus size.
    """
    segments = _build_segments(docs, repeats)
    balanced_bytes = max(_total_bytes(segments) // _MIN_BUCKETS, _SMALL_BUCKET_BYTES)
    buckets = _assign_buckets(
        segments, repeats, min(repeats.shard_bytes, balanced_bytes)
    )
    return _map_shards(buckets, repeats, _Shard.late_spans)


@stores_only_its_result
def _find_occurrences(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    passages = stored(_merge_adjacent_segments(_build_segments(docs, repeats), repeats))
    buckets = _assign_buckets(passages, repeats, repeats.shard_bytes)
    return _map_shards(buckets, repeats, _Shard.occurrences)


def _build_segments(docs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    segments = find_candidate_segments(
        docs_with_id, repeats.min_length, repeats.shard_bytes // 4 + 1
    )
    extra_columns = {"size": octet_length("data"), "row": monotonically_increasing_id()}
    return stored(segments.withColumns(extra_columns))


def _total_bytes(segments: DataFrame) -> int:
    return segments.agg(F.sum("size")).first()[0] or 0


def _merge_adjacent_segments(segments: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Merge consecutive segments if their connected component of minimizers fits in one shard."""
    doc_window = Window.partitionBy("key").orderBy("start")
    overlap = repeats.min_length - 1
    is_adjacent = lag(col("start") + col("size") - overlap).over(doc_window) == col(
        "start"
    )
    linked = stored(
        segments.dropDuplicates(["key", "start", "size"])
        .withColumn("home_before", when(is_adjacent, lag("home").over(doc_window)))
        .withColumn("passage", count_if(isnull("home_before")).over(doc_window))
    )
    roots = connected_components(
        linked.selectExpr("home_before AS a", "home AS b").distinct()
    )
    linked = rename(linked.withColumn("tangle", col("home")), "tangle", stored(roots))
    new_bytes = substr("data", when(isnull("home_before"), 1).otherwise(1 + overlap))
    fits_shard = F.sum(octet_length(new_bytes)) <= repeats.shard_bytes
    linked = linked.join(
        stored(linked.groupBy("tangle").agg(fits_shard.alias("fits"))), "tangle"
    )

    sorted_parts = sort_array(
        collect_list(struct("start", new_bytes.alias("added")))
    ).added
    data = array_join(sorted_parts.cast("array<string>"), "").cast("binary")
    merged = (
        linked.filter("fits")
        .groupBy("key", "passage", col("tangle").alias("home"))
        .agg(
            F.min("start").alias("start"), data.alias("data"), F.min("row").alias("row")
        )
        .withColumn("size", octet_length("data"))
    )
    oversized = linked.filter("NOT fits")
    return merged.select(segments.columns).union(oversized.select(segments.columns))


def _assign_buckets(
    segments: DataFrame, repeats: RepeatConfig, lot_bytes: int
) -> DataFrame:
    """Bucket and sort segments by minimizer, salting skewed keys to about ``lot_bytes`` each."""
    n_buckets = ceil(F.sum("size") / lot_bytes).alias("n_lots")
    skewed_keys = broadcast_if_small(
        segments.groupBy("home").agg(n_buckets).filter("n_lots > 1")
    )
    n_tasks = _total_bytes(segments) // (_SHARDS_PER_TASK * repeats.shard_bytes)
    bucket = xxhash64("home", pmod(xxhash64("row"), "n_lots")).alias("lot")
    return (
        segments.join(skewed_keys, "home", "left")
        .select(
            bucket, col("n_lots").isNotNull().alias("is_dealt"), "key", "start", "data"
        )
        .repartition(max(n_tasks, get_parallelism(segments.sparkSession)), "lot")
        .sortWithinPartitions("lot")
    )


def _map_shards(
    buckets: DataFrame, repeats: RepeatConfig, find_spans: Callable
) -> DataFrame:
    """Return each shard's ``find_spans`` output, plus its unresolved spans with their ``data``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in arrays.rebatch_by_key(
            batches, "lot", "data", repeats.shard_bytes // 2 + 1
        ):
            shard = _Shard(segments, repeats.min_length)
            yield from find_spans(shard)
            yield shard.open_spans()

    schema = f"{KEY_FIELD_DDL}, start long, end long, repeat string, data binary"
    return buckets.mapInArrow(process_partition, schema)


def _resolve_spans(
    spans: DataFrame, repeats: RepeatConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the spans resolved within shards and the windows that repeat across shards."""
    unresolved = spans.filter("data IS NOT NULL")
    return spans.filter("data IS NULL").drop("data"), _find_cross_shard_repeats(
        unresolved, repeats.min_length
    )


def _find_cross_shard_repeats(spans: DataFrame, window: int) -> DataFrame:
    """Return the windows of ``spans`` shared by different ids, with the lowest as ``first_id``."""
    offset = explode(sequence(lit(0), octet_length("data") - window)).alias("place")
    start = col("start") + col("place")
    windows = spans.select("*", offset).select(
        "key",
        start.alias("start"),
        (start + window).alias("end"),
        substring("data", col("place") + 1, window).alias("data"),
    )
    id_bounds = F.min("key.doc_id").alias("first_id"), F.max("key.doc_id").alias(
        "last_id"
    )
    shared = windows.groupBy("data").agg(*id_bounds).filter("first_id < last_id")
    first_ids = shared.selectExpr(
        "data AS key", "sha2(data, 256) AS repeat", "first_id"
    )
    return left_join_sparse(windows, first_ids, col("data")).filter(
        "first_id IS NOT NULL"
    )


class _Shard:
    """A batch of segments, its repeat tree, and a mask of windows also found under a smaller id."""

    def __init__(self, segments: pa.RecordBatch, window: int):
        self.stretches, self.window = segments, window
        self.data, self.offsets = arrays.flatten(segments["data"])
        suffix_array = EnhancedSuffixArray(self.data, self.offsets)
        self.owners = suffix_array.owners
        self.tree = RepeatTree(suffix_array, window)
        suffixes = self.tree.suffixes
        match_ends = np.zeros(len(self.data), np.int64)
        self.doc_ids = segments["key"].field("doc_id").to_numpy()[self.owners[suffixes]]
        match_ends[suffixes] = suffixes + self.tree.longest_after_smaller(self.doc_ids)
        window_ends = np.arange(len(match_ends)) + window
        self.is_window = window_ends <= self.offsets[1:][self.owners]
        self.is_late = window_ends <= np.maximum.accumulate(match_ends)

    def late_spans(self) -> Iterator[pa.RecordBatch]:
        """Yield the runs of windows that also occur under a smaller id in this shard."""
        yield self._spans(*self._runs(self.is_late))

    def open_spans(self) -> pa.RecordBatch:
        """Return runs of windows, with ``data``, that may match a smaller id in another shard."""
        is_salted = self.stretches["is_dealt"].to_numpy(zero_copy_only=False)[
            self.owners
        ]
        runs = self._runs(is_salted & self.is_window & ~self.is_late)
        return self._spans(*runs, data=arrays.extract_byte_ranges(self.data, *runs))

    def occurrences(self) -> Iterator[pa.RecordBatch]:
        """Yield all occurrences of each maximal ``repeat`` shared by more than one id."""
        tree, ids = self.tree, self.doc_ids
        groups = np.flatnonzero(
            tree.is_maximal & (tree.minima(ids) < ~tree.minima(~ids))
        )
        counts = tree.highs - tree.lows
        batch_ids = np.cumsum(counts[groups]) // _OCCURRENCES_PER_BATCH
        for batch in np.split(groups, np.flatnonzero(np.diff(batch_ids)) + 1):
            lows, lengths, sizes = tree.lows[batch], tree.lengths[batch], counts[batch]
            strings = (
                self.data[pos : pos + n] for pos, n in zip(tree.suffixes[lows], lengths)
            )
            digests = pa.array(
                [hashlib.sha256(s).hexdigest() for s in strings], pa.string()
            )
            positions = tree.suffixes[arrays.concat_ranges(lows, sizes)]
            group_indices = np.repeat(np.arange(len(batch)), sizes)
            yield self._spans(
                positions, lengths[group_indices], repeat=digests.take(group_indices)
            )

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and byte length of each run of windows selected by ``mask``."""
        is_start = arrays.run_start_mask(mask, self.owners)
        firsts, lasts = (
            np.flatnonzero(edges & mask) for edges in (is_start, np.roll(is_start, -1))
        )
        return firsts, lasts - firsts + self.window

    def _spans(
        self, positions: np.ndarray, lengths: np.ndarray, **overrides: pa.Array
    ) -> pa.RecordBatch:
        segment_indices = self.owners[positions]
        starts = (
            self.stretches["start"].to_numpy()[segment_indices]
            + positions
            - self.offsets[segment_indices]
        )
        columns = {
            "key": self.stretches["key"].take(segment_indices),
            "start": starts,
            "end": starts + lengths,
            "repeat": pa.nulls(len(positions), pa.string()),
            "data": pa.nulls(len(positions), pa.binary()),
        }
        return pa.record_batch(columns | overrides)


def _merge_spans(bounds: Column) -> Column:
    """Merge overlapping or adjacent spans, given their independently sorted starts and ends."""
    starts, ends = bounds.start, bounds.end
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i + 1 == size(ends)) | (end < get(starts, i + 1))
    )
    return zip_with(merged_starts, merged_ends, _span_struct)


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Widen each span to the nearest UTF-8 character boundaries in ``data``."""

    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + n * step for n in range(4)]
        is_continuation = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
        ]
        return coalesce(
            *[when(~flag, pos) for flag, pos in zip(is_continuation, candidates)],
            offset,
        )

    return transform(
        spans,
        lambda span: _span_struct(
            find_boundary(span.start, -1), find_boundary(span.end, 1)
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted ``spans`` as a string, which may be invalid UTF-8."""
    starts = array_prepend(spans.end, 0)
    ends = concat(spans.start, array(length(data)))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(data, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "")
