"""Helpers for reading, validating and safely overwriting Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from nightbook.sources.files import StoragePath

# Matches Spark's data files, partition directories, marker files and staging directories.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def scan_parquet(
    spark: SparkSession, uri: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(uri)


def is_write_complete(table_path: StoragePath) -> bool:
    """Return whether the table's last write completed, based on its ``_SUCCESS`` marker."""
    return (table_path / "_SUCCESS").exists()


def create_overwrite_writer(df: DataFrame, uri: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``uri`` and adds a ``_SUCCESS`` marker.

    Raises ``FileExistsError`` if the target contains anything other than Spark output.
    """
    target = StoragePath(df.sparkSession, uri)
    if target.exists() and not target.holds_only(_SPARK_OUTPUT_GLOB):
        raise FileExistsError(
            f"{uri} is not a table written by Spark and will not be replaced"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_parquet(
    df: DataFrame, uri: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``uri`` with ``df`` and return it read back from storage."""
    create_overwrite_writer(df, uri).parquet(
        uri, partitionBy=list(partition_by) or None
    )
    if partition_by and StoragePath(df.sparkSession, uri).holds_only("[_.]*"):
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        create_overwrite_writer(df.limit(0), uri).parquet(uri)
    return scan_parquet(df.sparkSession, uri, df.schema)


def require_non_empty(df: DataFrame, table_name: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is empty. The check stops at the first row."""
    if df.isEmpty():
        raise ValueError(f"The table of {table_name} is empty")
    return df
