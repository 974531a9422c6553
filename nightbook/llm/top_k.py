"""Exact top-k inner product search by histogram selection.

Queries are broadcast in bounded blocks, so the vectors are never shuffled. Each task scores its
vectors one tile at a time with a matrix product and emits histograms instead of individual scores.
Each pass sums the histograms to narrow the range of every query's k-th highest score, until it is
known exactly. A final pass selects the vectors above that threshold and fills the remaining slots
with the smallest ids tied at it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from nightbook.llm import arrays
from nightbook.llm.frames import stored, with_exclusive_cumsum
from nightbook.sources.parquet import scan_parquet
from nightbook.sources.scratch import create_scratch_dir

# Limits on the scores a task holds in memory at once and on the components in a query block.
_SCORES_PER_BATCH = 1 << 20
_BLOCK_COMPONENTS = 1 << 22
# Scores are clamped to this range.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Maximum tile dimensions and the number of bits of the k-th score resolved per pass."""

    queries: int = 16_384
    vectors: int = 8192
    bits_per_pass: int = 10


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` of each component as doubles, or null unless all are finite."""

    def floor(x: Column) -> Column:
        return when(rint(x) > x, rint(x) - 1).otherwise(rint(x))

    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(scaled, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(is_finite, transform(scaled, floor))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs need a ``vec_id`` and an integer-valued ``vector``. Ties go to the smaller id, and a
    query with fewer than ``k`` candidates returns them all. Rows with a null id, vector or
    component are skipped, and shorter vectors are zero-padded. Duplicate rows count separately, as
    queries and as candidates. Other columns are ignored; if either input is empty, so is the result.
    Components may have any magnitude; the search fails only if a returned score overflows a long.
    """
    if k < 1 or tiling.bits_per_pass < 1:
        raise ValueError("k and the bits per pass are at least 1")
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    uri = (create_scratch_dir(spark) / "best").uri
    for block in _blocks(_filter_valid_vectors(queries), tiling.queries):
        broadcast_block = spark.sparkContext.broadcast(
            block.select("vec_id", "vector").toArrow()
        )
        top_k = _TopKSearch(broadcast_block, exclude_own_id, tiling).best(vectors, k)
        top_k.write.parquet(uri, mode="append")
        broadcast_block.destroy()
    results = scan_parquet(spark, uri, top_k.schema)
    if overflow := results.filter(col("score").isin(_LOWEST, _HIGHEST)).first():
        raise OverflowError(
            f"The score of {overflow.query_id} and {overflow.vec_id} exceeds a long"
        )
    return results


@dataclass(frozen=True)
class _TopKSearch:
    """Multi-pass top-k search for one block of queries.

    The search state is a table of targets: each ``query``'s k-th score is the ``needed``-th highest
    score between ``low`` and ``high``.
    """

    block: Broadcast
    exclude_own_id: bool
    tiling: TilingConfig

    def best(self, vectors: DataFrame, k: int) -> DataFrame:
        query_indices = np.arange(len(self.block.value))
        bounds = {"low": _LOWEST, "high": _HIGHEST, "needed": k}
        columns = {
            name: np.full(len(query_indices), value) for name, value in bounds.items()
        }
        targets = pa.table({"query": query_indices, **columns})
        resolved = [targets[:0]]
        histogram_fn = partial(_tile_histograms, self.tiling.bits_per_pass)
        while len(targets):
            schema = (
                "query long, needed long, bin long, count long, low long, high long"
            )
            targets = _narrow_score_ranges(
                self._each_tile(vectors, targets, histogram_fn, schema)
            ).toArrow()
            is_resolved = targets["low"].to_numpy() == targets["high"].to_numpy()
            resolved.append(targets.filter(is_resolved))
            targets = targets.filter(~is_resolved)

        targets = pa.concat_tables(resolved, promote_options="default")
        schema = "query long, query_id long, vec_id long, score long"
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        candidates = self._each_tile(vectors, targets, _tile_candidates, schema)
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(f"rank <= {k}")

    def _each_tile(
        self,
        vectors: DataFrame,
        targets: pa.Table,
        tile_fn: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Call ``tile_fn`` per tile with targets, ascending ids, scores and an eligibility mask."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries = self.block.value.take(targets["query"])
            tile_size = self.tiling.vectors
            query_matrix = _to_matrix(queries["vector"])
            targets_with_id = targets.append_column("id", queries["vec_id"])
            for tile in (
                b.slice(i, tile_size)
                for b in batches
                for i in range(0, len(b), tile_size)
            ):
                tile = pa.table(tile).sort_by("vec_id")
                vector_matrix = _to_matrix(tile["vector"])
                ids = tile["vec_id"].to_numpy()
                step = (
                    _SCORES_PER_BATCH // max(len(tile), 1 << self.tiling.bits_per_pass)
                    + 1
                )
                for start in range(0, len(targets_with_id), step):
                    rows = targets_with_id[start : start + step]
                    target_batch = {
                        name: rows[name].to_numpy()[:, None]
                        for name in rows.column_names
                    }
                    scores = _inner_products(
                        query_matrix[start : start + step], vector_matrix
                    )
                    is_eligible = scores >= target_batch["low"]
                    if self.exclude_own_id:
                        is_eligible &= target_batch["id"] != ids
                    yield pa.record_batch(
                        tile_fn(target_batch, ids, scores, is_eligible)
                    )

        return vectors.mapInArrow(process_partition, schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop rows with a null id, vector or component."""
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return stored(df.select(col("vec_id").cast("long"), vector).filter(is_valid))


def _blocks(queries: DataFrame, max_rows: int) -> list[DataFrame]:
    """Split the queries into blocks small enough to broadcast."""
    n_queries, n_dims = queries.agg(count("*"), F.max(F.size("vector"))).first()
    size = max(min(max_rows, _BLOCK_COMPONENTS // (n_dims or 1)), 1)
    if n_queries <= size:
        return [queries]
    rows = queries.withColumns({"row": monotonically_increasing_id(), "one": lit(1)})
    indexed = stored(with_exclusive_cumsum(rows, [col("row")], "one", "place"))
    return [
        indexed.filter(indexed.place.between(i, i + size - 1))
        for i in range(0, n_queries, size)
    ]


def _narrow_score_ranges(histograms: DataFrame) -> DataFrame:
    """Narrow each query's range to the bin holding its k-th score (its lowest, if it has fewer).

    If every score in that bin is needed, the k-th score is the bin's minimum.
    """
    bins_desc = Window.partitionBy("query").orderBy(desc("bin"))
    aggregates = (
        F.sum("count").alias("count"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    high = when(col("count") > col("needed"), col("high")).otherwise(col("low"))
    return (
        histograms.groupBy("query", "needed", "bin")
        .agg(*aggregates)
        .withColumn(
            "needed", col("needed") - F.sum("count").over(bins_desc) + col("count")
        )
        .filter("needed > 0")
        .groupBy("query")
        .agg(F.min(struct("low", high.alias("high"), "needed")).alias("target"))
        .select("query", "target.*")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = arrays.list_values(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all inner products, each with the fastest numeric type that keeps it exact.

    By the Cauchy-Schwarz inequality, the product of the two norms bounds every partial sum.
    """
    n_dims = min(queries.shape[1], vectors.shape[1])
    queries = queries[:, :n_dims]
    vectors = vectors[:, :n_dims]
    queries_f64 = queries.astype(np.float64, copy=False)
    vectors_f64 = vectors.astype(np.float64, copy=False)
    tiers = [
        (2.0**52, partial(np.asarray, dtype=np.int64)),
        (2.0**62, np.frompyfunc(int, 1, 1)),
    ]
    # Overflow is safe to ignore: affected scores are recomputed in the next precision tier.
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (queries_f64 @ vectors_f64.T).astype(np.int64)
        query_norms = np.linalg.norm(queries_f64, axis=1)
        vector_norms = np.linalg.norm(vectors_f64, axis=1)
        for threshold, to_exact in tiers:
            for row in np.flatnonzero(query_norms * vector_norms.max() >= threshold):
                columns = query_norms[row] * vector_norms >= threshold
                exact = to_exact(vectors[columns]) @ to_exact(queries[row])
                scores[row, columns] = exact.clip(_LOWEST, _HIGHEST)
    return scores


def _tile_histograms(
    bits: int, targets: dict, ids: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> dict:
    """Return count, min and max for the top bins that cover ``needed`` scores in this tile."""
    low = targets["low"]
    high = targets["high"]
    needed = targets["needed"]
    widths = (high - low).view(np.uint64).ravel().tolist()
    shifts = np.array(
        [[max(width.bit_length() - bits, 0)] for width in widths], np.uint64
    )
    # Bin 0 of each query collects out-of-range scores and those excluded by the ``counts`` mask.
    n_bins = (1 << bits) + 1
    bin_ids = ((scores - low).view(np.uint64) >> shifts).view(np.int64) + 1
    bin_ids = (
        bin_ids * (counts & (scores <= high)) + n_bins * np.arange(len(low))[:, None]
    ).ravel()
    bin_counts = np.bincount(bin_ids, minlength=len(low) * n_bins).reshape(-1, n_bins)
    bin_min = np.full(bin_counts.size, _HIGHEST)
    bin_max = np.full(bin_counts.size, _LOWEST)
    np.minimum.at(bin_min, bin_ids, scores.ravel())
    np.maximum.at(bin_max, bin_ids, scores.ravel())

    bin_counts[:, 0] = 0
    n_above = bin_counts.sum(axis=1, keepdims=True) - bin_counts.cumsum(axis=1)
    top_bins = np.flatnonzero((bin_counts > 0) & (n_above < needed))
    return {
        "query": targets["query"][top_bins // n_bins, 0],
        "needed": needed[top_bins // n_bins, 0],
        "bin": top_bins % n_bins,
        "count": bin_counts.ravel()[top_bins],
        "low": bin_min[top_bins],
        "high": bin_max[top_bins],
    }


def _tile_candidates(
    targets: dict, ids: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> dict:
    """Return a tile's candidates above the k-th score, plus up to ``needed`` ties with it."""
    is_tie = counts & (scores == targets["low"])
    is_excess_tie = is_tie & (is_tie.cumsum(axis=1, dtype=np.int32) > targets["needed"])
    rows, columns = np.nonzero(counts & ~is_excess_tie)
    return {
        "query": targets["query"][rows, 0],
        "query_id": targets["id"][rows, 0],
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }
