"""Seeded sampling from a distribution, and normality testing on the samples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from nightbook.functions.shapiro import MAX_SAMPLE_SIZE, shapiro_wilk
from nightbook.operators.distribution import Distribution

SAMPLE_SIZE = 1000


def _sample_positions(total: Column, seed: Column, size: int) -> Column:
    """Sample up to ``size`` distinct integers from ``[0, total)``, in random order."""

    @arrow_udf("array<bigint>")
    def sample_positions_udf(totals: pa.Array, seeds: pa.Array) -> pa.Array:
        positions = [
            np.random.default_rng(abs(group_seed)).choice(
                count, min(size, count), replace=False
            )
            for count, group_seed in zip(totals.to_pylist(), seeds.to_pylist())
        ]
        return pa.array(positions, pa.list_(pa.int64()))

    return sample_positions_udf(total, seed)


def bounded_sample(
    distribution: Distribution, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` values per column, uniformly and without replacement.

    Positions in the sort order are sampled rather than rows, so the result does not depend on row
    order, partitioning or task retries, and duplicate rows are sampled independently.
    """
    group_columns = distribution.group
    values = distribution.rows.dropna(subset=["number"])
    positions = _sample_positions(
        col("total"), xxhash64(lit(seed), *group_columns), size
    )

    # Bucket the range join: `size` equal-width buckets of the sort order, about one draw in each.
    def get_bucket(position: Column) -> Column:
        return call_function("div", position * size, col("total"))

    draws = (
        values.select(*group_columns, "total")
        .distinct()
        .select("*", posexplode(positions).alias("draw", "place"))
        .select(
            *group_columns, "draw", "place", get_bucket(col("place")).alias("stretch")
        )
    )
    first_pos = col("before")
    last_pos = col("before") + col("frequency") - 1
    bucketed = values.withColumn(
        "stretch", explode(sequence(get_bucket(first_pos), get_bucket(last_pos)))
    )
    sampled = bucketed.join(draws, [*group_columns, "stretch"]).filter(
        col("place").between(first_pos, last_pos)
    )
    return sampled.select(
        *group_columns,
        (col("draw") + 1).alias("draw_no"),
        col("number").cast("double").alias("value"),
    )


def normality_test(
    distribution: Distribution,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    alpha: float = 0.05,
) -> DataFrame:
    """Run the Shapiro-Wilk test on each column's sample from ``bounded_sample``."""
    if size > MAX_SAMPLE_SIZE:
        raise ValueError(f"The test is only valid for up to {MAX_SAMPLE_SIZE} values")

    @arrow_udf("array<double>")
    def shapiro_wilk_udf(samples: pa.Array) -> pa.Array:
        results = [shapiro_wilk(sample.values.to_numpy()) for sample in samples]
        return pa.array(results, pa.list_(pa.float64()))

    group_columns = distribution.group
    groups_with_nulls = distribution.rows.filter(col("number").isNull()).select(
        group_columns
    )
    samples = (
        bounded_sample(distribution, size, seed)
        .unionByName(groups_with_nulls, allowMissingColumns=True)
        .groupBy(group_columns)
        .agg(collect_list("value").alias("sample"))
    )
    result = col("result")
    return samples.withColumn("result", shapiro_wilk_udf("sample")).select(
        *group_columns,
        F.size("sample").alias("sample_size"),
        result[0].alias("w"),
        result[1].alias("p_value"),
        (result[1] > alpha).alias("is_normal"),
    )
