"""Represent documents as word shingle sets, keeping only shingles shared with other documents.

Shingles that occur in exactly the same sets are interchangeable in any comparison, so they are
merged into one token weighted by their count. A shingle that occurs in only one set contributes
only to that set's size. The result is far smaller than the corpus text and is lossless for set
comparisons.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, xxhash64

from nightbook.cluster import get_fixed_shuffle_partitions
from nightbook.llm import arrays
from nightbook.llm.bloom import BlockedBloomFilter
from nightbook.llm.frames import (
    KEY_FIELD_DDL,
    most_frequent,
    repartition_for_skew_join,
    row_key,
    stored,
)
from nightbook.llm.words import TokenizedWords, mix64, window_hashes

# A shingle is common if it occurs in at least this many sets within a batch. The most common ones
# are broadcast and salted across buckets to avoid skew. This does not affect the results.
_COMMON_MIN_BATCH_COUNT = 4
_MAX_COMMON_SHINGLES = 1 << 18
_SHINGLES_PER_BUCKET = 2_000_000


class ShingleSets(NamedTuple):
    """The shingle sets of a corpus and their shared tokens.

    ``rows`` has the ``key``, ``set_id`` and ``size`` of every input row; identical sets share an id.
    ``bitmap`` is populated for at least one row per set and empty for the rest. Each shingle sets
    the bit at its hash modulo the bitmap length, a power of two at least twice the set size.

    ``tokens`` has ``set_id``, ``token``, ``weight`` and ``rarity``, which is lower for tokens that
    occur in fewer sets. Weights are additive across rows with the same set and token.
    """

    rows: DataFrame
    tokens: DataFrame


def build_shingle_sets(docs: DataFrame, width: int) -> ShingleSets:
    """Build sets of ASCII-lowercased ``width``-word shingles. A shorter text yields one shingle."""
    texts = docs.select(row_key().alias("key"), "text")
    schema = f"{KEY_FIELD_DDL}, set_id long, size long, bitmap array<long>, common array<long>"
    summaries = stored(
        texts.mapInArrow(lambda batches: _summarize_batches(batches, width), schema)
    )

    counts = (
        summaries.select(explode("common").alias("shingle")).groupBy("shingle").count()
    )
    common_table = (
        most_frequent(counts, _MAX_COMMON_SHINGLES).toArrow().sort_by("shingle")
    )
    common_arrays = (
        common_table["shingle"].to_numpy(),
        common_table["count"].to_numpy(),
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(common_arrays)
    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        n_shingles // _SHINGLES_PER_BUCKET,
        get_fixed_shuffle_partitions(docs.sparkSession),
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            yield _partition_into_buckets(
                *_compute_shingle_sets(batch["text"], width)[2:],
                common_bc.value[0],
                n_buckets,
            )

    def build_tokens(bucket: pa.Table) -> pa.Table:
        columns = (bucket[name].combine_chunks() for name in ("shingles", "set_ids"))
        return _build_bucket_tokens(
            *(arrays.flatten(column, np.int64)[0] for column in columns),
            *common_bc.value,
        )

    tokens = (
        _deduplicate_by_set(docs, summaries, width)
        .mapInArrow(bucket_shingles, "bucket int, shingles binary, set_ids binary")
        .repartitionById(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(build_tokens, "set_id long, token long, rarity long, weight long")
    )
    return ShingleSets(summaries.drop("common"), tokens)


def _deduplicate_by_set(docs: DataFrame, summaries: DataFrame, width: int) -> DataFrame:
    """Keep one text per shingle set.

    Only possible duplicates are shuffled, and each task sends at most one row per set.
    """
    duplicate_sets = summaries.groupBy("set_id").count().filter("count > 1")
    digests = stored(
        summaries.join(repartition_for_skew_join(duplicate_sets), "set_id")
        .select("key.digest")
        .distinct()
    )
    bloom_filter = BlockedBloomFilter(digests, col("digest"))
    candidates, unique_texts = bloom_filter.split(docs.select("text"), xxhash64("text"))

    @arrow_udf("long")
    def compute_set_id(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_shingle_sets(texts[s], width)[0]
                    for s in arrays.iter_slices(texts)
                ]
            )
        )

    with_set_id = candidates.withColumn("set_id", compute_set_id("text"))
    return unique_texts.union(with_set_id.dropDuplicates(["set_id"]).select("text"))


def _compute_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's set id and size, plus the shingles of distinct sets and their set ids."""
    words = TokenizedWords(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0
    )
    n_windows = np.maximum(words.counts + pad_counts - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts + pad_counts)[:-1], n_windows
    )
    shingles = mix64(window_hashes(padded_hashes, width)[starts]).view(np.int64)

    offsets = arrays.lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    rows = arrays.offsets_to_row_indices(offsets)
    is_distinct = arrays.run_start_mask(shingles, rows)
    shingles = shingles[is_distinct]
    rows = rows[is_distinct]
    set_ids = np.zeros(len(texts), np.int64)
    np.add.at(set_ids, rows, shingles)
    sizes = np.bincount(rows, minlength=len(texts))
    is_first = _first_occurrence_mask(set_ids)[rows]
    return set_ids, sizes, shingles[is_first], set_ids[rows[is_first]]


def _first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    is_first = np.zeros(len(values), bool)
    is_first[np.unique(values, return_index=True)[1]] = True
    return is_first


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text"):
        set_ids, sizes, shingles, _ = _compute_shingle_sets(batch["text"], width)
        sorted_shingles = np.sort(shingles)
        lag = _COMMON_MIN_BATCH_COUNT - 1
        is_common = arrays.is_in(
            shingles,
            sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]],
        )
        rows = np.repeat(np.arange(len(batch)), sizes * _first_occurrence_mask(set_ids))
        columns = {
            "key": batch["key"],
            "set_id": set_ids,
            "size": sizes,
            "bitmap": _build_bitmaps(shingles, rows, len(batch)),
            "common": arrays.list_column(
                shingles[is_common], rows[is_common], len(batch)
            ),
        }
        yield pa.record_batch(columns)


def _build_bitmaps(shingles: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    sizes = np.bincount(rows, minlength=n_rows)
    bit_lengths = (sizes > 0) * 64 << np.frexp((sizes - 1) // 32)[1]
    offsets = arrays.lengths_to_offsets(bit_lengths)
    bits = np.zeros(offsets[-1], bool)
    bits[offsets[rows] + (shingles & (bit_lengths - 1)[rows])] = True
    return pa.ListArray.from_arrays(
        (offsets // 64).astype(np.int32), np.packbits(bits).view("<i8")
    )


def _partition_into_buckets(
    shingles: np.ndarray,
    set_ids: np.ndarray,
    common_shingles: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Hash-partition shingles into one row per bucket, salting common shingles with the set id.

    The stable sort keeps equal set ids adjacent so that they compress well.
    """
    buckets = (
        shingles ^ np.where(arrays.is_in(shingles, common_shingles), set_ids, 0)
    ) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    columns = {"shingles": shingles[order], "set_ids": set_ids[order]}
    return arrays.pack_runs("bucket", buckets[order].astype(np.int32), columns)


def _build_bucket_tokens(
    shingles: np.ndarray,
    set_ids: np.ndarray,
    common_shingles: np.ndarray,
    common_counts: np.ndarray,
) -> pa.Table:
    """Merge a bucket's shared shingles into weighted tokens.

    Common shingles are spread across buckets, so each one remains its own token.
    """
    sorted_shingles = np.sort(shingles)
    is_shared = arrays.is_in(
        shingles,
        np.append(
            sorted_shingles[~arrays.run_start_mask(sorted_shingles)], common_shingles
        ),
    )
    shingles = shingles[is_shared]
    set_ids = set_ids[is_shared]
    order = np.lexsort((set_ids, shingles))
    order = order[arrays.run_start_mask(shingles[order], set_ids[order])]
    shingles = shingles[order]
    set_ids = set_ids[order]

    group_ids = np.cumsum(arrays.run_start_mask(shingles)) - 1
    posting_hashes = np.zeros(len(group_ids), np.uint64)
    np.add.at(posting_hashes, group_ids, mix64(set_ids.view(np.uint64)))
    common_idx = arrays.find(common_shingles, shingles)
    is_common = common_idx < len(common_shingles)
    columns = {
        "set_id": set_ids,
        "token": np.where(
            is_common, shingles, posting_hashes.view(np.int64)[group_ids]
        ),
        "rarity": np.where(
            is_common,
            np.append(common_counts, 0)[common_idx],
            np.bincount(group_ids)[group_ids],
        ),
    }
    shared_tokens = pa.table(columns).filter(columns["rarity"] > 1)
    token_counts = shared_tokens.group_by(list(columns), use_threads=False).aggregate(
        [([], "count_all")]
    )
    return token_counts.rename_columns({"count_all": "weight"})
