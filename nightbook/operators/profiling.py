"""Profile every column of a table in a single scan."""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    map_from_arrays,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from nightbook.functions.numbers import percent, sum_or_zero
from nightbook.operators.columns import cast_columns
from nightbook.operators.distribution import Distribution, histograms
from nightbook.operators.frequencies import non_null_frequency, top_values, value_counts
from nightbook.sources.scratch import checkpoint

# Maps each warning to its SQL condition and the metric reported with it.
WARNING_RULES = {
    "no_values": ("value_count = 0", "missing_count"),
    "missing_values": ("missing_pct > 1", "missing_pct"),
    "constant": ("distinct_count = 1", "value_count"),
    "all_unique": ("value_count > 1 AND top_count = 1", "distinct_count"),
    "high_cardinality": ("kind = 'category' AND distinct_count > 50", "distinct_count"),
    "dominant_value": ("distinct_count > 1 AND top_pct > 50", "top_pct"),
    "many_zeros": ("zero_count > 0.01 * value_count", "zero_count"),
    "negative_values": ("negative_count > 0", "negative_count"),
    "highly_skewed": ("abs(skewness) > 20", "skewness"),
}

_METRICS_BY_SECTION = {
    "overview": "value_count missing_count missing_pct distinct_count singleton_count top_pct",
    "statistics": "zero_count negative_count mean stddev skewness kurtosis",
    "quantiles": "minimum p5 q1 median q3 p95 maximum",
    "text": "min_length mean_length max_length blank_count",
}
_METRIC_FIELDS = ("position", "item", "figure")


def column_kind(field: StructField) -> str:
    """Classify a field as ``numeric``, ``timestamp`` or ``category``. IDs count as categories."""
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return "timestamp"
    is_measure = isinstance(field.dataType, NumericType) and not field.name.endswith(
        "_id"
    )
    return "numeric" if is_measure else "category"


class TableProfile:
    """Profiling reports derived from the checkpointed value counts of each column."""

    def __init__(self, df: DataFrame):
        kind_by_column = map_from_arrays(
            lit(df.columns), lit(list(map(column_kind, df.schema)))
        )
        counts = checkpoint(value_counts(df, df.columns))
        self._counts = counts.withColumn("kind", kind_by_column[col("column_name")])
        self._numeric_counts = self._counts.filter("kind = 'numeric'")
        self._distribution = Distribution(self._numeric_counts)

    @cached_property
    def _columns(self) -> DataFrame:
        frequency = non_null_frequency()
        value_count = sum_or_zero(frequency)
        missing_count = F.sum("frequency") - value_count
        text = when(col("kind") == "category", col("text"))
        general_stats = self._counts.groupBy("column_name", "kind").agg(
            value_count.alias("value_count"),
            missing_count.alias("missing_count"),
            percent(missing_count, F.sum("frequency")).alias("missing_pct"),
            count(frequency).alias("distinct_count"),
            count_if(frequency == 1).alias("singleton_count"),
            coalesce(F.max(frequency), lit(0)).alias("top_count"),
            percent(F.max(frequency), value_count).alias("top_pct"),
            F.min(length(text)).alias("min_length"),
            try_divide(F.sum(length(text) * frequency), value_count).alias(
                "mean_length"
            ),
            F.max(length(text)).alias("max_length"),
            F.sum((trim(text) == "").cast("long") * frequency).alias("blank_count"),
        )
        numeric_stats = self._distribution.statistics.drop("value_count")
        return general_stats.join(numeric_stats, "column_name", "left")

    def table(self) -> DataFrame:
        """Return one row per column: kind, missing and distinct counts, and numeric statistics."""
        general_columns = [
            "kind",
            "missing_count",
            "missing_pct",
            "distinct_count",
            "top_count",
        ]
        numeric_columns = [
            "zero_count",
            "mean",
            "stddev",
            "minimum",
            "median",
            "maximum",
        ]
        return self._columns.select("column_name", *general_columns, *numeric_columns)

    def report(
        self, n_frequent: int = 10, n_extremes: int = 5, bins: int = 10
    ) -> DataFrame:
        """Return the profile in long format: ``column_name, section, position, item, figure``.

        In the ``overview``, ``statistics``, ``quantiles``, ``text`` and ``warnings`` sections,
        ``item`` is a metric or warning name and ``figure`` its value. In ``frequent_values``,
        ``lowest_values``, ``highest_values`` and ``histogram``, ``item`` is a value or range and
        ``figure`` its count.
        """
        tail_quantiles = self._distribution.quantiles({"p5": 0.05, "p95": 0.95})
        column_stats = checkpoint(
            self._columns.join(tail_quantiles, "column_name", "left")
        )
        sortable_counts = self._counts.filter("kind != 'category' AND text IS NOT NULL")
        warnings = {
            name: f"if({condition}, {metric}, NULL)"
            for name, (condition, metric) in WARNING_RULES.items()
        }
        sections = {
            **{
                section: _unpivot_metrics(
                    column_stats, {name: name for name in names.split()}
                )
                for section, names in _METRICS_BY_SECTION.items()
            },
            "warnings": _unpivot_metrics(column_stats, warnings),
            "frequent_values": top_values(self._counts, n_frequent),
            "lowest_values": top_values(
                sortable_counts, n_extremes, by=["number", "text"]
            ),
            "highest_values": top_values(
                sortable_counts, n_extremes, by=["-number", "-text"]
            ),
            "histogram": histograms(self._numeric_counts, bins).selectExpr(
                "column_name",
                "bin_no",
                "concat(lower_edge, ' to ', upper_edge)",
                "value_count",
            ),
        }
        section_dfs = [
            df.select(lit(name), "*").toDF("section", "column_name", *_METRIC_FIELDS)
            for name, df in sections.items()
        ]
        report = cast_columns(
            reduce(DataFrame.union, section_dfs), {"figure": "double"}
        )
        return report.select("column_name", "section", *_METRIC_FIELDS)


def _unpivot_metrics(column_stats: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Unpivot named SQL expressions into rows, dropping metrics that are null for a column."""
    stack_args = ", ".join(
        f"{position}, '{name}', double({sql})"
        for position, (name, sql) in enumerate(metrics.items(), start=1)
    )
    stack_expr = f"stack({len(metrics)}, {stack_args}) AS (position, item, figure)"
    return column_stats.selectExpr("column_name", stack_expr).dropna()
