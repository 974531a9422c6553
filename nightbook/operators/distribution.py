"""Exact order statistics and moments of numeric columns.

Spark's built-in ``percentile`` collects all distinct values of a column in one task. This module
instead scans the table once into value counts, which stay distributed and are assigned their
position in the sort order. Every statistic is then a regular aggregate over those counts. Integers
and decimals use exact arithmetic, so values on an outlier fence or bin edge are classified correctly.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import cached_property, reduce
from operator import or_
from types import MappingProxyType
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from nightbook.functions.numbers import decimal_lit, percent, snap_to_zero, sum_or_zero
from nightbook.operators.columns import cast_columns
from nightbook.operators.frequencies import value_counts
from nightbook.operators.ordering import RangeBuckets
from nightbook.sources.scratch import checkpoint

QUARTILES = MappingProxyType({"q1": 0.25, "median": 0.5, "q3": 0.75})


def _interpolate_quantile(p: float) -> Column:
    """Linearly interpolate the sorted values at position ``p * (n - 1)``."""
    # Scale positions by the denominator of p so that per-row arithmetic is exact and cheap.
    numerator, denominator = Fraction(str(p)).as_integer_ratio()
    position = (col("total") - 1) * numerator
    start = col("before") * denominator
    low = F.max(when(start <= position, col("number")))
    high = F.max(when(start < position + denominator, col("number")))
    return low + (high - low) * (decimal_lit(p) * (F.max("total") - 1) % 1)


def _bucket_contains_quantile(p: float) -> Column:
    """Return whether a range bucket is within one rank of position ``p * (n - 1)``."""
    numerator, denominator = Fraction(str(p)).as_integer_ratio()
    start = col("slab_start")
    end = col("slab_start") + col("slab_weight")
    return ((col("total") - 1) * numerator).between(
        (start - 1) * denominator, end * denominator
    )


def _count_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("frequency")))


def _shape_statistics() -> list[Column]:
    """Compute stddev, skewness and kurtosis from the central moment sums ``m2`` to ``m4``."""
    n = col("value_count").cast("double")
    m2, m3, m4 = (col(name) / n for name in ("m2", "m3", "m4"))
    is_constant = col("minimum") == col("maximum")

    def when_defined(statistic: Column, min_count: int) -> Column:
        return when(n >= min_count, when(is_constant, 0.0).otherwise(statistic))

    skewness = m3 / m2**1.5 * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * (m4 / m2**2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return [
        when_defined(sqrt(m2 * n / (n - 1)), min_count=2).alias("stddev"),
        snap_to_zero(when_defined(skewness, min_count=3)).alias("skewness"),
        snap_to_zero(when_defined(kurtosis, min_count=4)).alias("kurtosis"),
    ]


def _select_numeric_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the numeric part of ``value_counts``, widening integers so ranges cannot overflow."""
    numeric_counts = counts.select(*group_cols, "number", "frequency")
    is_integer = isinstance(numeric_counts.schema["number"].dataType, IntegralType)
    return (
        cast_columns(numeric_counts, {"number": DecimalType(20, 0)})
        if is_integer
        else numeric_counts
    )


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return cast_columns(df, dict.fromkeys(columns, "double"))


class Distribution:
    """The sorted distinct values of numeric columns, optionally grouped by ``keys``.

    Missing values have a null ``number``. Rows with a null key are excluded.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str] = ()):
        self.keys = list(keys)
        self.group = [*keys, "column_name"]
        weight = when(col("number").isNull(), 0).otherwise(col("frequency"))
        numeric_counts = _select_numeric_counts(counts, self.group)
        self._slabs = RangeBuckets(
            numeric_counts, weight, ["number"], self.group, few_groups=not keys
        )

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
    ) -> Self:
        """Build the distribution of ``columns`` in a single scan of ``df``."""
        return cls(value_counts(df, columns, keys), keys)

    @cached_property
    def rows(self) -> DataFrame:
        """Each ``number`` with its ``frequency``, preceding count (``before``) and group ``total``."""
        return self._slabs.placed()

    def quantiles(self, levels: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Return exact, linearly interpolated quantiles, one column per name in ``levels``."""
        quantile_cols = [
            _interpolate_quantile(p).cast("double").alias(name)
            for name, p in levels.items()
        ]
        return self._placed_around(levels).groupBy(self.group).agg(*quantile_cols)

    @cached_property
    def statistics(self) -> DataFrame:
        """Counts, min, max, quartiles, mean and bias-corrected higher moments."""
        value = col("number")
        frequency = col("frequency")
        rows = self._placed_around(
            QUARTILES, value_sum=value.cast("double") * frequency
        )
        mean = try_divide("value_sum", "total")
        deviation = col("deviation")
        squared = deviation * deviation
        powers = {"m2": squared, "m3": squared * deviation, "m4": squared * squared}
        grouped = rows.withColumns({"mean": mean, "deviation": value - mean}).groupBy(
            self.group
        )
        aggregated = grouped.agg(
            F.max("total").alias("value_count"),
            percent(_count_where(value.isNull()), F.sum(frequency)).alias("null_pct"),
            _count_where(value == 0).alias("zero_count"),
            _count_where(value < 0).alias("negative_count"),
            snap_to_zero(F.max("mean")).alias("mean"),
            *[F.sum(frequency * power).alias(name) for name, power in powers.items()],
            F.min(value).alias("minimum"),
            *[_interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()],
            F.max(value).alias("maximum"),
        )
        count_cols = ["value_count", "null_pct", "zero_count", "negative_count"]
        order_stats = [
            col(name).cast("double") for name in ("minimum", *QUARTILES, "maximum")
        ]
        return aggregated.select(
            *self.group, *count_cols, "mean", *_shape_statistics(), *order_stats
        )

    def describe_numeric(self) -> DataFrame:
        """Return the count, mean, sample standard deviation, min, max and quartiles."""
        names = ["value_count", "mean", "stddev", "minimum", *QUARTILES, "maximum"]
        return self.statistics.select(*self.group, *names)

    def moment_summary(self) -> DataFrame:
        """Return mean, median, stddev, min, max, skewness, excess kurtosis and null percentage."""
        names = [
            "mean",
            "median",
            "stddev",
            "minimum",
            "maximum",
            "skewness",
            "kurtosis",
        ]
        return self.statistics.select(*self.group, *names, "null_pct")

    def box_stats(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return quartiles, whiskers (the outermost values within the fences) and outlier counts."""
        value, side = col("number"), col("side")
        inlier = when(side.isNull(), value)
        grouped = self._fenced(iqr_multiplier).groupBy(self.group)
        stats = grouped.agg(
            *[F.max(name).alias(name) for name in QUARTILES],
            least(F.min(inlier), F.max("q1")).alias("whisker_low"),
            greatest(F.max(inlier), F.max("q3")).alias("whisker_high"),
            _count_where(side == "low").alias("outliers_low"),
            _count_where(side == "high").alias("outliers_high"),
        )
        return _cast_to_double(stats, *QUARTILES, "whisker_low", "whisker_high")

    def outlier_values(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return each distinct value outside the IQR fences, with its side and frequency."""
        outliers = self._fenced(iqr_multiplier).filter(col("side").isNotNull())
        value = col("number").cast("double").alias("value")
        return outliers.select(*self.group, "side", value, "frequency")

    def iqr_outliers(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return the IQR fences, the outlier count and outliers as a percentage of all rows."""
        outlier_count = _count_where(col("side").isNotNull())
        grouped = self._fenced(iqr_multiplier).groupBy(self.group)
        return grouped.agg(
            F.max("lower_fence").cast("double").alias("lower_fence"),
            F.max("upper_fence").cast("double").alias("upper_fence"),
            outlier_count.alias("outlier_count"),
            percent(outlier_count, F.sum("frequency")).alias("outlier_pct"),
        )

    def _placed_around(self, levels: Mapping[str, float], **sums: Column) -> DataFrame:
        """Return all values, sorting only the range buckets that contain the given quantiles."""
        return self._slabs.placed(
            reduce(or_, map(_bucket_contains_quantile, levels.values())), **sums
        )

    def _beside(self, summary: DataFrame) -> DataFrame:
        """Join rows to their group's summary. Without keys it has one row per column and is broadcast."""
        return self._slabs.rows.join(
            summary if self.keys else broadcast(summary), self.group
        )

    def _fenced(self, iqr_multiplier: float) -> DataFrame:
        """Add fences ``iqr_multiplier`` IQRs beyond the quartiles, and each outlier's ``side``."""
        quartiles = [
            _interpolate_quantile(p).alias(name) for name, p in QUARTILES.items()
        ]
        margin = decimal_lit(iqr_multiplier) * (col("q3") - col("q1"))
        fences = {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
        summary = self._placed_around(QUARTILES).groupBy(self.group).agg(*quartiles)
        is_low = expr("number < lower_fence")
        is_high = expr("number > upper_fence")
        side = when(is_low, "low").when(is_high, "high")
        return self._beside(summary.withColumns(fences)).withColumn("side", side)


def histograms(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Compute equal-width bins, including empty ones, for each numeric column of ``value_counts``.

    A value on an edge goes in the upper bin, and the maximum goes in the last bin. A constant
    column has a single bin, and a column with no values has none.
    """
    values = checkpoint(_select_numeric_counts(counts, ["column_name"]).dropna())
    low, span = col("low"), col("span")
    ranges = values.groupBy("column_name").agg(
        F.min("number").alias("low"), (F.max("number") - F.min("number")).alias("span")
    )
    scaled_offset = (col("number") - low) * bins
    is_decimal = isinstance(values.schema["number"].dataType, DecimalType)
    bin_index = (
        call_function("div", scaled_offset, span)
        if is_decimal
        else floor(scaled_offset / span)
    )
    bin_no = when(span == 0, 1).otherwise(least(bin_index + 1, lit(bins))).cast("int")
    binned = values.join(broadcast(ranges), "column_name").withColumn("bin_no", bin_no)
    all_bins = explode(sequence(lit(1), when(span == 0, 1).otherwise(bins)))

    def bin_edge(index: Column) -> Column:
        return snap_to_zero((low * bins + span * index).cast("double") / bins, 1e-9)

    return (
        binned.unionByName(
            ranges.withColumn("bin_no", all_bins), allowMissingColumns=True
        )
        .groupBy("column_name", "low", "span", "bin_no")
        .agg(sum_or_zero("frequency").alias("value_count"))
        .select(
            "column_name",
            "bin_no",
            bin_edge(col("bin_no") - 1).alias("lower_edge"),
            bin_edge(col("bin_no")).alias("upper_edge"),
            "value_count",
        )
    )
