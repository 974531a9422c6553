"""A versioned, merge-on-read Parquet table that supports upserts and deletes by key."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, rank
from pyspark.sql.types import BooleanType, StructType

from nightbook.cluster import get_fixed_shuffle_partitions
from nightbook.schemas import fields
from nightbook.sources.commits import CommitLog
from nightbook.sources.files import StoragePath
from nightbook.sources.key_filter import semi_join, anti_join
from nightbook.sources.scratch import checkpoint

TOMBSTONE_COLUMN = "is_deleted"

# Compaction rewrites the snapshot only when the change sets reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A base snapshot plus the change sets committed after it. Keys must not be null.

    Applying changes writes only the changed rows, regardless of table size; reads merge them with
    the snapshot. Once ``max_change_sets`` have accumulated, they are compacted into a single change
    set, or into a new snapshot if they are large relative to the current one. Every commit creates
    a new version, and earlier versions remain readable.

    Snapshots are hash-partitioned on the first key, with one partition per shuffle partition of the
    writing session, so key lookups read only the relevant partitions. With ``partition_by`` they
    are partitioned by that column instead, and filters on it benefit from partition pruning.
    Neither lookups nor merge-on-read shuffle the rows of unrelated keys.
    """

    def __init__(
        self,
        root: StoragePath,
        schema: StructType,
        keys: Sequence[str],
        max_change_sets: int = 16,
        partition_by: str | None = None,
    ):
        self.schema = schema
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.partition_by = partition_by
        self._log = CommitLog(root)

    @classmethod
    def open(cls, root: StoragePath, version: int | None = None) -> Self:
        """Open an existing table with the schema and layout of ``version`` (default: latest)."""
        commit_log = CommitLog(root)
        if not (version := version or commit_log.latest()):
            raise FileNotFoundError(f"There is no keyed table in {root}")
        commit = commit_log.read(version)
        schema = StructType.fromJson(commit["schema"])
        return cls(
            root, schema, commit["keys"], partition_by=commit.get("partition_by")
        )

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._log.latest()

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata stored with the latest commit."""
        version = self.version()
        return self._log.read(version)["notes"] if version else {}

    def load(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``."""
        self._commit(df.select(self.schema.names), [], notes)

    def apply(self, changes_df: DataFrame, **notes: Any) -> None:
        """Upsert each key's rows, or delete them where ``is_deleted`` is true.

        Rows carry full values rather than increments, so the operation is idempotent.
        """
        is_deleted = (
            col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes_df.columns
            else lit(False)
        )
        data_dirs = self._folders(self.version())
        if not data_dirs:
            self.load(changes_df.filter(~is_deleted), **notes)
            return
        self._commit(
            changes_df.select(*self.schema.names, is_deleted.alias(TOMBSTONE_COLUMN)),
            data_dirs,
            notes,
        )
        if len(data_dirs) >= self.max_change_sets:
            self._compact(notes)

    def replace(self, keys: DataFrame, df: DataFrame, **notes: Any) -> None:
        """Upsert the rows of ``df`` for the distinct ``keys``, deleting keys that have no rows."""
        # Force a sort-merge join: data from highly compressed files looks small enough to broadcast.
        changes_df = keys.join(
            df.withColumn(TOMBSTONE_COLUMN, lit(False)).hint("merge"), self.keys, "left"
        )
        self.apply(changes_df.fillna(True, [TOMBSTONE_COLUMN]), **notes)

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest).

        ``only`` restricts the result to the keys it contains and must include at least the first
        key column. It is evaluated more than once, so it should be materialized.
        """
        version = self.version() if version is None else version
        data_dirs = self._folders(version)
        snapshot_df = self._snapshot(version, only).select(self.schema.names)
        if len(data_dirs) < 2:
            return snapshot_df
        changed_keys_df = self._scan(data_dirs[1:], only).select(self.keys)
        if only is None:
            unchanged_df = anti_join(snapshot_df, changed_keys_df)
        else:
            unchanged_df = snapshot_df.join(
                changed_keys_df.hint("merge"), self.keys, "left_anti"
            )
        return self._surviving(data_dirs[1:], only).unionByName(unchanged_df)

    def changed_rows(self, from_version: int, to_version: int) -> DataFrame:
        """Return the rows of ``changed_keys`` at ``to_version`` without reading older snapshots."""
        data_dirs = []
        for version in range(from_version + 1, to_version + 1):
            commit = self._log.read(version)
            if not commit["is_compaction"]:
                is_overwrite = len(commit["folders"]) == 1
                data_dirs = [
                    *([] if is_overwrite else data_dirs),
                    commit["folders"][-1],
                ]
        return self._surviving(data_dirs, None)

    def changed_keys(self, from_version: int, to_version: int) -> DataFrame:
        """Return the keys whose rows may differ between two versions, possibly with duplicates."""
        data_dirs = []
        for version in range(from_version + 1, to_version + 1):
            commit = self._log.read(version)
            if not commit["is_compaction"]:
                is_overwrite = len(commit["folders"]) == 1
                data_dirs += self._folders(version - 1) if is_overwrite else []
                data_dirs.append(commit["folders"][-1])
        return self._scan(sorted(set(data_dirs))).select(self.keys)

    def _folders(self, version: int) -> list[str]:
        """Return a version's snapshot directory, then its change set directories, oldest first."""
        return self._log.read(version)["folders"] if version else []

    def _scan(
        self, data_dirs: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        root = self._log.root
        schema = StructType(
            self.schema.fields + fields(BooleanType(), TOMBSTONE_COLUMN)
        )
        if not data_dirs:
            return root.spark.createDataFrame([], schema).limit(0)
        reader = root.spark.read.schema(schema).option("recursiveFileLookup", True)
        return self._limited(
            reader.parquet(*[(root / name).uri for name in data_dirs]), only
        )

    def _limited(self, df: DataFrame, only: DataFrame | None) -> DataFrame:
        if only is None:
            return df
        return semi_join(
            df, only.select([key for key in self.keys if key in only.columns])
        )

    def _snapshot(self, version: int, only: DataFrame | None) -> DataFrame:
        root = self._log.root
        snapshot_dirs = self._folders(version)[:1]
        if snapshot_dirs and self.partition_by:
            partition_fields = fields(self.schema[self.partition_by].dataType, "part")
            reader = root.spark.read.schema(
                StructType(self.schema.fields + partition_fields)
            )
            df = reader.parquet((root / snapshot_dirs[0]).uri)
            return self._limited(df.withColumn(self.partition_by, col("part")), only)
        is_lookup = snapshot_dirs and only is not None
        return self._scan(
            self._snapshot_parts(version, only) if is_lookup else snapshot_dirs, only
        )

    def _part(self, num_partitions: int) -> Column:
        key_field = self.schema[self.keys[0]]
        return pmod(
            F.hash(col(key_field.name).cast(key_field.dataType)), lit(num_partitions)
        )

    def _in_parts(self, df: DataFrame, num_partitions: int) -> DataFrame:
        if self.partition_by:
            return df.withColumn("part", col(self.partition_by)).hint(
                "rebalance", "part"
            )
        return df.repartition(num_partitions, self.keys[0]).withColumn(
            "part", self._part(num_partitions)
        )

    def _snapshot_parts(self, version: int, only: DataFrame) -> list[str]:
        """Return the snapshot's partition directories that may contain a key from ``only``."""
        commit = self._log.read(version)
        snapshot_dir = commit["folders"][0]
        partition_rows = only.select(self._part(commit["parts"])).distinct().collect()
        required_dirs = {f"part={partition_id}" for (partition_id,) in partition_rows}
        existing_dirs = (self._log.root / snapshot_dir).names()
        return [
            f"{snapshot_dir}/{name}"
            for name in sorted(required_dirs.intersection(existing_dirs))
        ]

    def _last_changes(
        self, data_dirs: Sequence[str], only: DataFrame | None
    ) -> DataFrame:
        if len(data_dirs) < 2:
            return self._scan(data_dirs, only)
        change_set_dfs = [
            self._scan([name], only).withColumn("change_set", lit(index))
            for index, name in enumerate(data_dirs)
        ]
        recency_window = Window.partitionBy(self.keys).orderBy(desc("change_set"))
        changes_df = reduce(DataFrame.union, change_set_dfs)
        ranked_df = changes_df.withColumn("recency", rank().over(recency_window))
        return ranked_df.filter("recency = 1")

    def _surviving(self, data_dirs: Sequence[str], only: DataFrame | None) -> DataFrame:
        changes_df = self._last_changes(data_dirs, only)
        return changes_df.filter(~col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            self.schema.names
        )

    def _compact(self, notes: dict[str, Any]) -> None:
        snapshot_dir, *change_set_dirs = self._folders(self.version())
        changed_bytes = sum((self._log.root / name).size() for name in change_set_dirs)
        if (
            changed_bytes
            < _COMPACTION_THRESHOLD * (self._log.root / snapshot_dir).size()
        ):
            compacted_df = self._last_changes(change_set_dirs, None).select(
                *self.schema.names, TOMBSTONE_COLUMN
            )
            self._commit(compacted_df, [snapshot_dir], notes, is_compaction=True)
        else:
            self._commit(self.read(), [], notes, is_compaction=True)

    def _commit(
        self,
        df: DataFrame,
        base_dirs: list[str],
        notes: dict[str, Any],
        is_compaction: bool = False,
    ) -> None:
        version = self.version() + 1
        data_dir = self._log.new_folder()
        uri = (self._log.root / data_dir).uri
        if base_dirs:
            num_partitions = self._log.read(version - 1)["parts"]
            df.write.parquet(uri)
        else:
            num_partitions = get_fixed_shuffle_partitions(df.sparkSession)
            self._in_parts(df, num_partitions).write.parquet(uri, partitionBy="part")
        layout = {"schema": self.schema.jsonValue(), "keys": self.keys}
        layout |= {"parts": num_partitions, "partition_by": self.partition_by}
        commit = {
            "folders": [*base_dirs, data_dir],
            "is_compaction": is_compaction,
            "notes": notes,
        }
        self._log.commit(version, layout | commit)


def refresh_derived_table(
    source: KeyedTable,
    root: StoragePath,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    settings: str = "",
    partition_by: str | None = None,
) -> KeyedTable:
    """Incrementally refresh the table at ``root`` by applying ``transform`` to ``source``.

    ``keys`` must be a prefix of the source keys, and ``transform`` must process each key value
    independently. Only keys that changed since the last call are recomputed. ``settings`` describes
    everything else ``transform`` depends on, and changing it triggers a full refresh. Each commit
    records the source version it processed, so an interrupted call is safe to retry. If ``keys``
    includes all source keys, only the source's changes are read.
    """
    notes = {"source_version": source.version(), "settings": settings}
    full_df = transform(source.read())
    table = KeyedTable(root, full_df.schema, keys, partition_by=partition_by)
    previous_notes = table.notes()
    if previous_notes.get("settings") != settings:
        table.load(full_df, **notes)
    elif previous_notes != notes:
        version_range = previous_notes["source_version"], notes["source_version"]
        changed_keys_df = source.changed_keys(*version_range).select(*keys).distinct()
        if list(keys) == source.keys:
            source_df = source.changed_rows(*version_range)
        else:
            changed_keys_df = checkpoint(changed_keys_df)
            source_df = source.read(only=changed_keys_df)
        table.replace(changed_keys_df, transform(source_df), **notes)
    return table
