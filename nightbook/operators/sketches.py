"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    to_date,
    trunc,
)

from nightbook.cluster import get_fixed_shuffle_partitions
from nightbook.operators.columns import quoted
from nightbook.operators.distribution import QUARTILES
from nightbook.operators.quality import aggregate_per_column
from nightbook.sources.scratch import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%; small counts are nearly exact.
_HLL_LG_CONFIG_K = 14
# At this size, a KLL sketch has a rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
_MAX_FINAL_MERGE_SKETCHES = 1024


def _build_partial_sketches(
    df: DataFrame, columns: Sequence[str], value_sql: str, sketch_sql: str
) -> DataFrame:
    """Pre-aggregate to a few rows of ``all_rows`` and each column's count ``n`` and ``sketch``.

    ``value_sql`` and ``sketch_sql`` are SQL templates with ``{}`` as the column placeholder. Merging
    in two stages avoids a plain global aggregate, which sends a sketch per file split to one task.
    """
    num_groups = min(
        get_fixed_shuffle_partitions(df.sparkSession), _MAX_FINAL_MERGE_SKETCHES
    )
    quoted_names = list(map(quoted, columns))
    values_df = df.selectExpr(
        f"spark_partition_id() % {num_groups} AS _group",
        *[f"{value_sql.replace('{}', name)} AS {name}" for name in quoted_names],
    )
    agg_template = f"struct(count({{}}) AS n, {sketch_sql} AS sketch) AS {{}}"
    agg_exprs = [expr(agg_template.replace("{}", name)) for name in quoted_names]
    return values_df.groupBy("_group").agg(count("*").alias("all_rows"), *agg_exprs)


def _distinct_estimate_sql(sketch_sql: str) -> str:
    # Union the sketch with itself: without a union, the estimate depends on update order.
    return f"nvl(hll_sketch_estimate(hll_union({sketch_sql}, {sketch_sql})), 0)"


def approx_unique_bookings(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct booking ids per channel and booking month."""
    month = trunc(to_date("booked_on"), "month").alias("booking_month")
    estimate_sql = _distinct_estimate_sql(
        f"hll_sketch_agg(booking_id, {_HLL_LG_CONFIG_K})"
    )
    return df.groupBy("channel", month).agg(
        count("*").alias("row_count"), expr(estimate_sql).alias("unique_bookings")
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    # Hash the values first, as HLL sketches support few types and ignore empty strings.
    hash_sql = "if({} IS NULL, NULL, xxhash64({}))"
    partial_sketches = _build_partial_sketches(
        df, df.columns, hash_sql, f"hll_sketch_agg({{}}, {_HLL_LG_CONFIG_K})"
    )
    return aggregate_per_column(
        partial_sketches,
        df.columns,
        value_count="nvl(sum({}.n), 0)",
        distinct_count=_distinct_estimate_sql("hll_union_agg({}.sketch)"),
    ).drop("position")


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's frequent values, as strings, with approximate counts.

    Every value in at least a ``support`` fraction of rows is reported, and none below half of that.
    The cutoff is midway between the two, and the sketches are sized for an error well within it.
    """
    k = round(2 / support)
    max_items_tracked = round(30 / support)
    partial_sketches = _build_partial_sketches(
        df, columns, "{}", f"approx_top_k_accumulate({{}}, {max_items_tracked})"
    )

    def estimate_top_k(name: str) -> Column:
        merged_sql = f"approx_top_k_combine({quoted(name)}.sketch, {max_items_tracked})"
        top_k = expr(f"approx_top_k_estimate({merged_sql}, {k})")
        return top_k.cast("array<struct<value: string, row_count: bigint>>")

    top_k_by_column = map_from_arrays(
        lit(list(columns)), array(*map(estimate_top_k, columns))
    )
    # Group by a constant so that an empty table, whose sketches cannot be merged, yields no rows.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(F.sum("all_rows").alias("all_rows"), top_k_by_column.alias("leaders"))
        .select("all_rows", explode("leaders").alias("column_name", "values"))
        .select("all_rows", "column_name", inline("values"))
        .filter(col("row_count") >= col("all_rows") * 0.75 * support)
        .dropna(subset=["value"])
        .drop("all_rows")
    )


def approx_iqr_outliers(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return approximate quartiles and the exact count of values outside their IQR fences.

    Takes two passes and shuffles only sketches and counts.
    """
    sketch_sql = f"kll_sketch_agg_double({{}}, {_QUANTILE_SKETCH_SIZE})"
    probabilities_sql = f"array({', '.join(f'{p}D' for p in QUARTILES.values())})"
    estimates_sql = f"kll_sketch_get_quantile_double(kll_merge_agg_double({{}}.sketch), {probabilities_sql})"
    merged = aggregate_per_column(
        _build_partial_sketches(df, columns, "double({})", sketch_sql),
        columns,
        value_count="nvl(sum({}.n), 0)",
        estimates=f"if(sum({{}}.n) > 0, {estimates_sql}, NULL)",
    )
    quartile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUARTILES)
    ]
    quartiles = checkpoint(
        merged.select("column_name", "value_count", *quartile_columns)
    )

    def is_outlier(row: Row) -> Column:
        q1 = lit(row.q1).cast("double")
        q3 = lit(row.q3).cast("double")
        margin = iqr_multiplier * (q3 - q1)
        return ~col(quoted(row.column_name)).between(q1 - margin, q3 + margin)

    flags = df.withColumns(
        {row.column_name: is_outlier(row) for row in quartiles.collect()}
    )
    outliers = aggregate_per_column(flags, columns, outlier_count="count_if({})").drop(
        "position"
    )
    return quartiles.join(outliers, "column_name")
