"""Pairwise Pearson correlation of numeric columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    sqrt,
    when,
)

from nightbook.functions.numbers import snap_to_zero, sum_or_zero
from nightbook.operators.columns import quoted

_MOMENTS_SCHEMA = "a long, b long, n long, mean_a double, mean_b double, aa double, ab double, bb double"


class _PairMoments:
    """Running count, means and co-moments of two columns, merged following Chan et al. (1979)."""

    def __init__(self) -> None:
        self.n = 0
        self.means = np.zeros(2)
        self.products = np.zeros((2, 2))

    def add(self, pair: np.ndarray) -> None:
        count = pair.shape[1]
        if not count:
            return
        # Shift by the first value so that the co-moments of a constant column are exactly 0.
        centred = pair - pair[:, :1]
        shifted_mean = centred.mean(axis=1)
        centred -= shifted_mean[:, None]
        delta = pair[:, 0] + shifted_mean - self.means
        weight = count / (self.n + count)
        self.products += centred @ centred.T + np.outer(delta, delta) * (
            self.n * weight
        )
        self.means += delta * weight
        self.n += count

    def to_row(self) -> dict[str, float]:
        (mean_a, mean_b), ((aa, ab), (_, bb)) = self.means, self.products
        return {
            "n": self.n,
            "mean_a": mean_a,
            "mean_b": mean_b,
            "aa": aa,
            "ab": ab,
            "bb": bb,
        }


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments: dict[tuple[int, int], _PairMoments] = {}
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_valid = ~np.isnan(values)
        for a, b in combinations_with_replacement(range(len(values)), 2):
            pair = values[[a, b]].compress(is_valid[a] & is_valid[b], axis=1)
            moments.setdefault((a, b), _PairMoments()).add(pair)
    if moments:
        rows = [
            {"a": a, "b": b, **pair_moments.to_row()}
            for (a, b), pair_moments in moments.items()
        ]
        yield pa.RecordBatch.from_pylist(rows)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one correlation per ordered pair of columns, using rows where both have a value.

    The correlation is null if either column is constant. Each task computes partial moments per
    pair in NumPy, because a query with hundreds of built-in aggregates falls back from whole-stage
    code generation and runs many times slower. Spark then merges the partial moments.
    """
    numeric_df = df.selectExpr(
        *[f"double({quoted(n)}) AS c{i}" for i, n in enumerate(columns)]
    )
    last_index = len(columns) - 1
    all_pairs = df.sparkSession.range(last_index + 1, numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id, {last_index})) AS b"
    )
    moments = numeric_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA).filter(
        "n > 0"
    )

    def mean_delta(mean_col: str) -> Column:
        window = Window.partitionBy("a", "b")
        return col(mean_col) - F.sum(col("n") * col(mean_col)).over(window) / F.sum(
            "n"
        ).over(window)

    def comoment(x: str, y: str) -> Column:
        return expr(f"sum({x}{y} + n * gap_{x} * gap_{y})")

    def has_variance(x: str) -> Column:
        return expr(f"sum({x}{x}) > 0 OR min(mean_{x}) < max(mean_{x})")

    pearson = comoment("a", "b") / sqrt(comoment("a", "a") * comoment("b", "b"))
    correlations = (
        moments.unionByName(all_pairs, allowMissingColumns=True)
        .withColumns({"gap_a": mean_delta("mean_a"), "gap_b": mean_delta("mean_b")})
        .groupBy("a", "b")
        .agg(
            sum_or_zero("n").alias("pair_count"),
            snap_to_zero(when(has_variance("a") & has_variance("b"), pearson)).alias(
                "correlation"
            ),
        )
    )
    names = lit(list(columns))
    indices = col("places")
    ordered_pairs = explode(array_distinct(array(array("a", "b"), array("b", "a"))))
    return correlations.withColumn("places", ordered_pairs).select(
        names[indices[0]].alias("column_a"),
        names[indices[1]].alias("column_b"),
        "pair_count",
        "correlation",
    )
