"""Read and write named tables in a job's output directory."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from nightbook.cluster import run_concurrently
from nightbook.sources.commits import CommitLog
from nightbook.sources.files import StoragePath
from nightbook.sources.keyed_table import KeyedTable
from nightbook.sources.parquet import is_write_complete, scan_parquet, write_parquet
from nightbook.sources.scratch import create_scratch_dir

logger = logging.getLogger(__name__)

_KEYED_TABLES_DIR = "current"


class Workspace:
    """Named tables under ``output_dir``, or under a scratch directory if it is omitted.

    A table is either fully overwritten as plain Parquet or maintained incrementally as a keyed
    table under ``updated``. An incremental update publishes all of its table versions in a single
    commit, so readers see it atomically. Reads use whichever of the two layouts completed last.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            StoragePath(spark, str(output_dir))
            if output_dir
            else create_scratch_dir(spark)
        )
        self.updated = self.root / _KEYED_TABLES_DIR
        self._releases = CommitLog(self.root / "releases")

    @cached_property
    def released(self) -> dict[str, int]:
        """The published version of each keyed table, cached so a job never mixes two updates."""
        latest_release = self._releases.latest()
        return self._releases.read(latest_release) if latest_release else {}

    def release(self, versions: Mapping[str, int]) -> None:
        """Publish these keyed table versions to readers, replacing the entire previous release."""
        self._releases.append(dict(versions))
        self.released = dict(versions)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it read back from storage."""
        written_df = write_parquet(df, (self.root / name).uri, partition_by)
        if name in self.released:
            logger.warning(
                "%s was rebuilt, and lacks the extracts until the next update", name
            )
            self.release(
                {
                    table: version
                    for table, version in self.released.items()
                    if table != name
                }
            )
        return written_df

    def write_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        tables = run_concurrently(
            self.spark, *[partial(build_and_write, name) for name in builders]
        )
        return dict(zip(builders, tables))

    def has(self, name: str) -> bool:
        """Return whether a table exists. An interrupted write or first update does not count."""
        return name in self.released or is_write_complete(self.root / name)

    def read(self, name: str) -> DataFrame:
        """Read a table stored as either a keyed table or plain Parquet."""
        if version := self.released.get(name):
            return KeyedTable.open(self.updated / name, version).read(version)
        if not self.has(name):
            raise FileNotFoundError(f"There is no complete table {name} in {self.root}")
        return scan_parquet(self.spark, (self.root / name).uri)


def read_stage(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` from a workspace root, its directory in one, or any Parquet path."""
    for table_subdir in (name, f"{_KEYED_TABLES_DIR}/{name}"):
        root = re.sub(rf"(?<![^/]){table_subdir}/*$", "", str(location))
        if (workspace := Workspace(spark, root or ".")).has(name):
            return workspace.read(name)
    return scan_parquet(spark, str(location))
