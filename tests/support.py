"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightbook.schemas import RESERVATIONS

Record = Mapping[str, Any]


def make_reservation(**overrides: Any) -> dict[str, Any]:
    """Build a valid raw reservation (two adults, two nights) and apply any field overrides."""
    defaults = {
        "booking_id": 1,
        "property_id": 1,
        "booked_on": "2020-02-01",
        "arrival": "2020-03-01",
        "departure": "2020-03-03",
        "guests": 2,
        "adults": 2,
        "children": 0,
        "nights": 2,
        "rooms": 1,
        "room_type_id": 1,
        "channel_id": 1,
        "amount": Decimal("100.00"),
        "country_id": 157,
        "status_id": 1,
        "alt_adults": 0,
        "alt_children": 0,
    }
    return defaults | overrides


def make_arrow_table(rows: Iterable[Record | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Record | Sequence],
    schema: StructType | str = RESERVATIONS,
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[Record | Sequence], schema: StructType
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_records(table: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *keys: str) -> dict[Any, dict[str, Any]]:
    """Index records by a key column, or by a tuple for composite keys. Keys must be unique."""
    rows = collect_records(table)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def collect_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float and then float scalar columns, nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def is_close(actual: Any, expected: Any) -> bool:
    """Check equality within a floating-point tolerance, recursing into lists and tuples."""
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    return actual == expected


def assert_rows_equal(table: DataFrame | pa.Table, expected: Sequence[tuple]) -> None:
    """Assert that the rows match ``expected``, which must be in ``collect_sorted_tuples`` order."""
    actual = collect_sorted_tuples(table)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both tables have the same columns, scalar types and rows, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    for actual_field, expected_field in zip(actual_table.schema, expected_table.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(actual_table, collect_sorted_tuples(expected_table))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows broadcast."""
    return _sum_plan_metric(df, "BroadcastExchange", "numOutputRows")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        total += node.metrics().apply(metric).value() if name == operator else 0
        stack += [children.apply(i) for i in range(children.size())]
        stack += [node.executedPlan()] if name == "AdaptiveSparkPlan" else []
        stack += [node.plan()] if name.endswith("QueryStage") else []
    return total


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Simulate large inputs: multiple partitions and Arrow batches, and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.shuffle.partitions": 5,
}
