"""Sorting, ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    nullif,
    row_number,
    spark_partition_id,
)

from nightbook.cluster import get_fixed_shuffle_partitions
from nightbook.functions.numbers import percent
from nightbook.sources.scratch import checkpoint


def parse_sort_order(by: Sequence[str]) -> list[Column]:
    """Convert column names to nulls-last sort expressions. A ``-`` prefix means descending."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in by
    ]


def sort_rows(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort by the given columns, using the syntax of ``parse_sort_order``."""
    return df.orderBy(parse_sort_order(by))


def sort_by_category(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Sort labels as they are listed in ``order``, with unlisted ones last."""
    position = nullif(array_position(lit(list(order)), col(column)), lit(0))
    return df.orderBy(position.asc_nulls_last(), asc_nulls_last(column))


def rank_by(*by: str) -> Column:
    """Return 1-based row numbers over a global window, for reports with one row per label.

    Use ``add_running_total`` instead to number a table that grows with the data.
    """
    return row_number().over(Window.orderBy(parse_sort_order(by)))


def percent_of_total(column: str) -> Column:
    """Return each row's percentage of the column total, for reports with one row per label."""
    return percent(col(column), F.sum(column).over(Window.partitionBy()))


def top_k(df: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    return sort_rows(df, by).limit(k).withColumn("rank", rank_by(*by))


def keep_top_groups(df: DataFrame, key: str, size: Column, k: int) -> DataFrame:
    """Filter to the ``k`` groups with the largest aggregate ``size``, breaking ties by key."""
    group_sizes = df.dropna(subset=[key]).groupBy(key).agg(size.alias("size"))
    top_groups = sort_rows(group_sizes, ["-size", key]).limit(k)
    return df.join(broadcast(top_groups), key, "left_semi")


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows in ascending ``order``, each side numbered from 1."""
    head = sort_rows(df, order).limit(n)
    tail = df.orderBy([desc_nulls_first(name) for name in order]).limit(n)
    position = rank_by(*order).alias("position")
    return head.select(lit("head").alias("side"), position, "*").union(
        tail.select(lit("tail"), position, "*")
    )


class RangeBuckets:
    """A DataFrame range-partitioned into buckets for computing distributed running totals.

    A plain window would process each group in a single task. Here only per-bucket subtotals are
    combined across buckets, and a bucket is sorted only if its row offsets are needed. The
    ``groups`` columns must not be null. Set ``few_groups`` if the number of groups does not grow
    with the data, so that the subtotals can be broadcast.
    """

    def __init__(
        self,
        df: DataFrame,
        weight: Column,
        order: Sequence[str],
        groups: Sequence[str] = (),
        few_groups: bool = False,
    ):
        self._order = order
        self._groups = groups
        self._slab = [*groups, "_slab"]
        self._few_groups = few_groups or not groups
        # Without an explicit partition count, AQE coalesces buckets and more rows must be sorted.
        self._n_slabs = get_fixed_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(
            self._n_slabs, *groups, *parse_sort_order(order)
        )
        # Range bounds are sampled, so checkpoint to keep the buckets stable across both reads.
        helper_columns = {"_slab": spark_partition_id(), "_weight": weight}
        self._rows = checkpoint(partitioned.withColumns(helper_columns))
        self.rows = self._rows.select(df.columns)

    def placed(self, needed: Column | None = None, **sums: Column) -> DataFrame:
        """Return the rows with ``before`` (exclusive running weight) and ``total`` per group.

        ``needed`` is a predicate on ``slab_start``, ``slab_weight`` and ``total`` that selects the
        buckets to sort; ``before`` is null in the others. Each expression in ``sums`` is also
        summed per group.
        """
        group_window = Window.partitionBy(*self._groups)
        sums = {"total": col("_weight"), **sums}
        subtotals = self._rows.groupBy(self._slab).agg(
            F.sum("_weight").alias("slab_weight"),
            *[F.sum(v).alias(n) for n, v in sums.items()],
        )
        subtotals = subtotals.select(
            *self._slab,
            "slab_weight",
            _exclusive_cumsum("slab_weight", self._groups, ["_slab"]).alias(
                "slab_start"
            ),
            *[F.sum(name).over(group_window).alias(name) for name in sums],
        )
        if self._few_groups:
            subtotals = broadcast(subtotals)
        rows = self._rows.join(subtotals, self._slab)
        rows_to_sort = rows if needed is None else rows.filter(needed)
        # Partition by bucket id: hashing so few keys would assign several buckets to some tasks.
        result = rows_to_sort.repartitionById(self._n_slabs, "_slab").withColumn(
            "before",
            col("slab_start") + _exclusive_cumsum("_weight", self._slab, self._order),
        )
        if needed is not None:
            result = result.unionByName(rows.filter(~needed), allowMissingColumns=True)
        return result.select(*self.rows.columns, "before", *sums)


def _exclusive_cumsum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(parse_sort_order(order_by))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)


def add_running_total(
    df: DataFrame, weight: Column, order: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` (``before``) and its ``total``."""
    return RangeBuckets(df, weight, order, groups).placed()
