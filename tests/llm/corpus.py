"""Helpers for building small synthetic corpora with edge-case rows."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import make_df, collect_records, write_parquet

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key Key_ hash block lanes fields marks copy row count size digest position value kind start "
    "candidates words rules ids component a.b"
).split()

EDGE_CASE_ROWS: list[Document] = [
    (-5, None),
    (9001, None),
    (9002, ""),
    (9003, ""),
    (9004, " \t\r\n\x0b\x0c "),
    (9005, "\x00"),
    (9006, "one"),
    (9007, "Éa 日本語 🙂 no\u00a0break \ufeff İ ſ"),
    (9008, "the same row twice"),
    (9008, "the same row twice"),
    (9009, "one id and one text"),
    (9009, "one id and another text"),
    (None, "a text without an id"),
    (None, None),
    (2**62, "a very large id"),
]


def generate_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return [
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a documents DataFrame with three partitions. Each extra column holds its own name."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return make_df(spark, [(*row, *extra_cols) for row in rows], schema).repartition(3)


def assert_extra_columns_preserved(
    rows: Sequence[dict], overwritten_cols: Sequence[str] = ()
) -> None:
    for name in set(CONFLICTING_COLUMNS) - set(overwritten_cols):
        assert {row[name] for row in rows} == {name}


def count_rows_by_value(table: DataFrame | Sequence[dict], *columns: str) -> Counter:
    """Count rows per distinct combination of values in ``columns`` (all columns by default)."""
    rows = collect_records(table) if isinstance(table, DataFrame) else table
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def write_data_dir(folder: Path, **tables: tuple[str, Iterable[Sequence]]) -> str:
    """Write each table, given as a (DDL schema, rows) pair, to Parquet."""
    for name, (schema, rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, StructType.fromDDL(schema))
    return str(folder)


def write_corpus_dir(folder: Path, rows: Iterable[Document]) -> str:
    return write_data_dir(folder, documents=("doc_id long, text string", rows))
