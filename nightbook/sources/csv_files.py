"""Read and write UTF-8 CSV files with headers, preserving quotes, whitespace and line breaks."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructType

from nightbook.functions.csv_text import QUOTE_ESCAPE_OPTIONS
from nightbook.schemas import fields
from nightbook.sources.files import StoragePath
from nightbook.sources.parquet import create_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    **QUOTE_ESCAPE_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable (one task per file), so exports cap the file size:
# the wider the table, the fewer records per file.
_RECORDS_PER_FILE = 1_000_000
_FIELDS_PER_FILE = 10_000_000


def _create_reader(
    spark: SparkSession, uri: str, single_line: bool = False
) -> DataFrameReader:
    if not StoragePath(spark, uri).exists():
        raise FileNotFoundError(f"There is no CSV input at {uri}")
    # The parser only validates a record's field count when column pruning is disabled.
    parser_options = {"columnPruning": False} if single_line else {"multiLine": True}
    return spark.read.options(**_CSV_OPTIONS, **parser_options, mode="FAILFAST")


def scan_csv(
    spark: SparkSession, uri: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory whose headers match the field names of ``schema``.

    Empty fields are read as null. Without a schema, types are inferred in an extra pass.
    """
    return _create_reader(spark, uri).csv(
        uri, schema, inferSchema=True, enforceSchema=schema is None
    )


def scan_csv_text(
    spark: SparkSession,
    uri: str,
    validate_headers: bool = True,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV as string columns, taking the column names from the header.

    With ``validate_headers``, a file whose header differs from the others fails the job.
    Set ``single_line`` only if no field contains a line break; it makes the files splittable.
    A line with too few or too many fields fails the job.
    """
    reader = _create_reader(spark, uri, single_line)
    names = reader.csv(uri).columns
    # Spark generates a name for an unnamed column, but validates against the raw header values.
    header_names = [
        "" if name == f"_c{index}" else name for index, name in enumerate(names)
    ]
    schema = StructType(fields(StringType(), *header_names))
    df = reader.csv(uri, schema, enforceSchema=not validate_headers)
    return df.toDF(*[name.removeprefix("\N{BYTE ORDER MARK}") for name in names])


def export_csv(df: DataFrame, uri: str) -> None:
    """Write ``df`` as a directory of CSV files, overwriting any previous export."""
    max_records = min(_RECORDS_PER_FILE, _FIELDS_PER_FILE // max(len(df.columns), 1))
    create_overwrite_writer(df, uri).options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_records
    ).csv(uri)
