"""Streaming sources that read Parquet files from landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightbook.schemas import RESERVATIONS, SCORING_REQUESTS


def _read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(str(input_dir))


def read_reservations_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read raw reservations from ``input_dir`` as a stream."""
    return _read_parquet_stream(spark, input_dir, RESERVATIONS, files_per_batch)


def read_requests_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read scoring requests from ``input_dir`` as a stream."""
    return _read_parquet_stream(spark, input_dir, SCORING_REQUESTS, files_per_batch)
