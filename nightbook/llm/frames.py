"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from nightbook.sources.files import StoragePath
from nightbook.sources.parquet import scan_parquet
from nightbook.sources.scratch import create_scratch_dir, scratch_scope

KEY_FIELD_DDL = "key struct<doc_id: long, digest: long>"
_MAX_BROADCAST_ROWS = 500_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, output_dir: StoragePath | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in a shared scratch directory that survives executor loss."""
    uri = ((output_dir or create_scratch_dir(df.sparkSession)) / "table").uri
    df.write.parquet(uri, compression="zstd")
    return scan_parquet(df.sparkSession, uri, df.schema)


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object) -> DataFrame:
        output_dir = create_scratch_dir(df.sparkSession)
        with scratch_scope(df.sparkSession), _arrow_batch_limit(df.sparkSession):
            return stored(step(df, *args), output_dir)

    return wrapper


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 8 << 20) -> bool:
    """Cap the Arrow batch size unless already configured, and return whether the cap was set.

    Both the JVM (off-heap) and the Python worker hold several copies of each batch.
    """
    is_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    if is_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, max_bytes)
    return is_unset


@contextmanager
def _arrow_batch_limit(spark: SparkSession) -> Iterator[None]:
    was_unset = limit_arrow_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has few rows. Assumes narrow rows."""
    materialized = stored(df)
    return (
        broadcast(materialized)
        if materialized.count() <= _MAX_BROADCAST_ROWS
        else materialized
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def row_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("digest")
    )


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back, on its grouping key, to potentially skewed rows.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. A generator hides the aggregate's existing partitioning, forcing a new shuffle.
    """
    return aggregated_df.select(inline(array(F.struct("*"))))


def left_join(
    docs: DataFrame, lookup_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``docs`` to ``lookup_df``, which must have at most one row per ``key``."""
    key_col = unique_column_name(docs, "key")
    lookup_df = repartition_for_skew_join(lookup_df).withColumnRenamed("key", key_col)
    keyed = docs.drop(*lookup_df.columns).withColumn(
        key_col, row_key() if key is None else key
    )
    return keyed.join(lookup_df, key_col, "left").drop(key_col)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as top-level columns.

    Using a generator prevents the optimizer from inlining an expensive ``struct`` expression into
    every projection and filter that references one of its fields.
    """
    struct_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, explode(array(struct)))
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``.

    The cutoff comes from a log-scale histogram with eight bins per power of two, which has at most
    504 rows. Each bin is kept or dropped as a whole.
    """
    cutoff = (
        counts.groupBy(floor(8 * log2("count")))
        .agg(count("*").alias("rows"), F.min("count").alias("cut"))
        .withColumn("rows", F.sum("rows").over(Window.orderBy(desc("cut"))))
        .filter(col("rows") <= limit)
        .agg(F.min("cut"))
    )
    return counts.filter(col("count") >= cutoff.scalar())


def with_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, avoiding a single-partition sort."""
    partition_col = unique_column_name(df, "slab")
    offset_col = unique_column_name(df, "base")
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn(partition_col, spark_partition_id())
    )

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value_col).over(running_window) - col(value_col)

    partition_totals = partitioned.groupBy(partition_col).agg(
        F.sum(value_col).alias(value_col)
    )
    # Small enough to broadcast: one row per shuffle partition.
    offsets = broadcast(
        partition_totals.select(
            partition_col,
            sum_preceding(Window.orderBy(partition_col)).alias(offset_col),
        )
    )
    cumsum = col(offset_col) + sum_preceding(
        Window.partitionBy(partition_col).orderBy(*order_by)
    )
    return (
        partitioned.join(offsets, partition_col)
        .withColumn(output_col, cumsum)
        .drop(partition_col, offset_col)
    )


def with_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    crowd: int = 100_000,
) -> DataFrame:
    """Add a zero-based row number within each ``key``, which must not be null.

    Ties are broken arbitrarily. Keys with more than ``crowd`` rows are treated as skewed and use a
    distributed sort, even if all their rows are tied.
    """
    size_col, one_col, tiebreak_col, offset_col = (
        unique_column_name(df, name) for name in ("size", "one", "tie", "first")
    )
    key_counts = df.groupBy(key).agg(count("*").alias(size_col))
    skewed_keys = broadcast_if_small(key_counts.filter(col(size_col) > crowd))
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("long") - 1
    )
    if skewed_keys.isEmpty():
        return df.withColumn(output_col, row_number)
    regular_df, skewed_df = (
        df.join(skewed_keys, key, how) for how in ("left_anti", "left_semi")
    )
    skewed_df = stored(
        skewed_df.withColumns(
            {one_col: lit(1), tiebreak_col: monotonically_increasing_id()}
        )
    )
    key_offsets = broadcast_if_small(
        with_exclusive_cumsum(skewed_keys, [col(key)], size_col, offset_col)
    )
    return (
        with_exclusive_cumsum(
            skewed_df,
            [col(column) for column in (key, *order_by, tiebreak_col)],
            one_col,
            output_col,
        )
        .join(key_offsets, key)
        .withColumn(output_col, col(output_col) - col(offset_col))
        .drop(size_col, one_col, tiebreak_col, offset_col)
        .unionByName(regular_df.withColumn(output_col, row_number))
    )
