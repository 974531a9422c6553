"""Extract candidate duplicate segments from a corpus, keyed so that copies are co-partitioned.

A window's minimizer is the smallest hash among its shorter substrings (Roberts et al.). Identical
windows have the same minimizer, and so do several adjacent windows, which makes minimizers cheap
to compare across the corpus. A page is a block of a few kilobytes of one document. A window whose
minimizer occurs on no other page cannot be duplicated in another document. Every other window gets
a partition key (``home``): the id of one fixed page among those containing its minimizer. Identical
windows share a partition key, and so does an entire duplicated passage, which is therefore shuffled
as a single segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, xxhash64

from nightbook.cluster import get_parallelism
from nightbook.llm import arrays
from nightbook.llm.bloom import left_join_sparse
from nightbook.llm.frames import KEY_FIELD_DDL, most_frequent, row_key, stored
from nightbook.llm.words import mix64

# A minimizer is common if it occurs at least this often in a batch. The partition keys of the most
# common ones are broadcast to avoid skewed buckets. This does not affect the results.
_COMMON_MIN_BATCH_COUNT = 4
_MAX_COMMON_MINIMIZERS = 1 << 18
_MINIMIZERS_PER_BUCKET = 2_000_000
# Number of windows hashed at a time, small enough to keep their hashes in the CPU cache.
_CHUNK_SIZE = 1 << 15
# A page id is the document hash with its lowest bits replaced by the page number.
_PAGE_BYTES = 1 << 13
_PAGE_NUMBER_MASK = 0xFFF
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows with the same minimizer, with their row index and byte range."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    minimizers: np.ndarray


def find_candidate_segments(
    docs: DataFrame, window: int, max_windows: int
) -> DataFrame:
    """Return ``key``, ``start``, ``data`` and ``home`` per run of windows sharing a partition key.

    A window that occurs in two different rows is contained in one segment from each row. Segments
    are split after about ``max_windows`` windows.
    """
    spark, key = docs.sparkSession, row_key()
    doc_hash = xxhash64(key).bitwiseAND(~_PAGE_NUMBER_MASK).alias("document")
    texts = docs.select(key.alias("key"), doc_hash, "text")

    def count_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _iter_batch_runs(batches, window):
            yield from _count_minimizers(batch, runs).to_batches()

    partial_counts = texts.drop("key").mapInArrow(
        count_minimizers, "minimizer long, home long, count long"
    )
    agg_exprs = F.min("home").alias("home"), F.sum("count").alias("count")
    counts = stored(partial_counts.groupBy("minimizer").agg(*agg_exprs))
    common = spark.sparkContext.broadcast(
        most_frequent(counts.dropna(), _MAX_COMMON_MINIMIZERS).toArrow()
    )
    n_minimizers = counts.agg(F.sum("count")).first()[0] or 0
    n_buckets = max(n_minimizers // _MINIMIZERS_PER_BUCKET, get_parallelism(spark))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_into_buckets(*pair, common.value, n_buckets)
            for pair in _iter_batch_runs(batches, window)
        )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, runs in _iter_batch_runs(batches, window):
            yield _build_segments(
                batch,
                runs,
                _assign_partition_keys(batch, runs, common.value, n_buckets),
                max_windows,
            )

    label_entries = collect_list(struct("label", "home"))
    shared_labels = (
        texts.drop("key")
        .mapInArrow(assign_buckets, "bucket int, fingerprints binary, pages binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_labels, "key long, label long, home long")
        .groupBy("key")
        .agg(label_entries.label.alias("labels"), label_entries.home.alias("homes"))
    )
    texts_with_labels = left_join_sparse(texts, shared_labels, col("document"))
    return texts_with_labels.mapInArrow(
        extract_segments, f"{KEY_FIELD_DDL}, start long, data binary, home long"
    )


def minimizer_runs(texts: pa.Array, window: int) -> MinimizerRuns:
    """Split the texts into minimizer runs that together cover every window exactly once."""
    data, offsets = arrays.flatten(texts)
    n_windows = max(len(data) - window + 1, 0)
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    chunk_runs = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        min_hashes = _minimizers(
            data[chunk_start : chunk_start + _CHUNK_SIZE + window - 1], window
        )
        run_starts = np.flatnonzero(
            arrays.run_start_mask(min_hashes)
            | is_boundary[chunk_start : chunk_start + len(min_hashes)]
        )
        chunk_runs.append((chunk_start + run_starts, min_hashes[run_starts]))
    starts, minimizers = map(np.concatenate, zip(*chunk_runs))
    ends = np.append(starts, n_windows)[1:] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    columns = (
        rows,
        starts - offsets[rows],
        ends - offsets[rows],
        mix64(minimizers).view(np.int64),
    )
    return MinimizerRuns(*(column[starts < start_limits[rows]] for column in columns))


def _minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's smallest k-mer hash, with k large enough to make chance matches rare."""
    kmer_length = window - 2 * window // 7
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    span = min(kmer_length, 8)
    hashes = uint64_view[: len(data) - span + 1].copy()
    hashes <<= np.uint64(64 - 8 * span)
    hashes = mix64(hashes)
    while step := min(span, kmer_length - span):
        odd_multiplier = np.uint64(_GOLDEN_RATIO + 2 * span)
        hashes = hashes[:-step] * odd_multiplier + hashes[step:]
        span = span + step
    span, n_kmers = 1, window - kmer_length + 1
    while step := min(span, n_kmers - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _iter_batch_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, MinimizerRuns]]:
    for batch in arrays.split_batches(batches, "text"):
        yield batch, minimizer_runs(batch["text"], window)


def _page_ids(batch: pa.RecordBatch, runs: MinimizerRuns) -> np.ndarray:
    return (
        batch["document"].to_numpy()[runs.rows]
        | runs.starts // _PAGE_BYTES & _PAGE_NUMBER_MASK
    )


def _count_minimizers(batch: pa.RecordBatch, runs: MinimizerRuns) -> pa.Table:
    """Return each common minimizer's count and smallest page id, grouping all others under null."""
    sorted_minimizers = np.sort(runs.minimizers)
    lag = _COMMON_MIN_BATCH_COUNT - 1
    is_common = arrays.is_in(
        runs.minimizers,
        sorted_minimizers[lag:][sorted_minimizers[lag:] == sorted_minimizers[:-lag]],
    )
    columns = {
        "minimizer": pa.array(runs.minimizers, mask=~is_common),
        "home": _page_ids(batch, runs),
    }
    groups = pa.table(columns).group_by("minimizer", use_threads=False)
    return groups.aggregate([("home", "min"), ([], "count_all")]).rename_columns(
        [*columns, "count"]
    )


def _bucket_labels(minimizers: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each minimizer's bucket id and 32-bit fingerprint into a label.

    Collisions are harmless: minimizers with the same label just share a partition key.
    """
    return (minimizers >> 32) % n_buckets << 32 | minimizers & 0xFFFFFFFF


def _partition_into_buckets(
    batch: pa.RecordBatch, runs: MinimizerRuns, common: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Pack the fingerprints and page ids of the rare minimizers into one row per bucket.

    The stable sort keeps equal page ids adjacent so that they compress well.
    """
    is_rare = ~arrays.is_in(runs.minimizers, common["minimizer"].to_numpy())
    labels = _bucket_labels(runs.minimizers[is_rare], n_buckets)
    order = np.argsort(
        (labels >> 32).astype(np.min_scalar_type(n_buckets)), stable=True
    )
    labels = labels[order]
    page_ids = _page_ids(batch, runs)[is_rare][order]
    entries = {"fingerprints": labels.astype(np.uint32), "pages": page_ids}
    return arrays.pack_runs("bucket", (labels >> 32).astype(np.int32), entries)


def _find_shared_labels(bucket: pa.Table) -> pa.Table:
    """Return each label found on multiple pages and its partition key, keyed by document hash."""
    fingerprints = arrays.flatten(bucket["fingerprints"].combine_chunks(), np.uint32)[0]
    sorted_fingerprints = np.sort(fingerprints)
    duplicate_indices = np.flatnonzero(
        arrays.is_in(
            fingerprints,
            sorted_fingerprints[~arrays.run_start_mask(sorted_fingerprints)],
        )
    )
    duplicate_indices = duplicate_indices[np.argsort(fingerprints[duplicate_indices])]
    labels = bucket["bucket"][0].as_py() << 32 | fingerprints[duplicate_indices].astype(
        np.int64
    )
    page_ids = arrays.flatten(bucket["pages"].combine_chunks(), np.int64)[0][
        duplicate_indices
    ]
    is_group_start = arrays.run_start_mask(labels)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    min_page_ids, max_page_ids = (
        ufunc.reduceat(page_ids, group_starts)[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )
    doc_labels = pa.table(
        {"key": page_ids & ~_PAGE_NUMBER_MASK, "label": labels, "home": min_page_ids}
    )
    return doc_labels.filter(min_page_ids != max_page_ids)


def _assign_partition_keys(
    batch: pa.RecordBatch, runs: MinimizerRuns, common: pa.Table, n_buckets: int
) -> pa.Array:
    """Return each run's partition key, or null if its minimizer occurs on no other page."""
    labels, partition_keys = (
        pc.list_flatten(batch[name]) for name in ("labels", "homes")
    )
    joined_keys = partition_keys.take(
        pc.index_in(_bucket_labels(runs.minimizers, n_buckets), labels)
    )
    broadcast_keys = common["home"].take(
        pc.index_in(runs.minimizers, common["minimizer"])
    )
    return pc.coalesce(broadcast_keys.combine_chunks(), joined_keys)


def _build_segments(
    batch: pa.RecordBatch,
    runs: MinimizerRuns,
    partition_keys: pa.Array,
    max_windows: int,
) -> pa.RecordBatch:
    has_key = partition_keys.is_valid().to_numpy(zero_copy_only=False)
    partition_keys = partition_keys.fill_null(0).to_numpy()
    is_segment_start = arrays.run_start_mask(
        runs.rows, has_key, partition_keys, runs.starts // max_windows
    )
    first_runs, last_runs = (
        np.flatnonzero(mask & has_key)
        for mask in (is_segment_start, np.roll(is_segment_start, -1))
    )
    rows = runs.rows[first_runs]
    starts = runs.starts[first_runs]
    data, offsets = arrays.flatten(batch["text"])
    columns = {
        "key": batch["key"].take(rows),
        "start": starts,
        "data": arrays.extract_byte_ranges(
            data, offsets[rows] + starts, runs.ends[last_runs] - starts
        ),
        "home": partition_keys[first_runs],
    }
    return pa.record_batch(columns)
