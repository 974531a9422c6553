"""Streaming table sinks with exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nightbook.cluster import SHUFFLE_PARTITIONS_CONF
from nightbook.sources.files import StoragePath
from nightbook.sources.keyed_table import KeyedTable
from nightbook.sources.parquet import scan_parquet

# Late data is always accepted, so state is never evicted. RocksDB keeps the state off-heap, and
# changelog checkpointing writes only what each micro-batch changed.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_state_store_defaults(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily default any unset state store configs so that a starting query inherits them."""
    query_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    if partitions is not None:
        query_conf[SHUFFLE_PARTITIONS_CONF] = partitions
    original_conf = {name: spark.conf.get(name, None) for name in query_conf}
    try:
        for name, value in query_conf.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class StreamingTable(ABC):
    """The output table of a streaming query, stored in ``folder`` along with its checkpoint."""

    def __init__(self, stream_df: DataFrame, folder: StoragePath):
        self._rows = stream_df
        self._root = folder

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer configured for this sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists.

        With a ``trigger_interval`` such as ``"1 minute"``, the query polls for new files; otherwise
        it processes the available files and stops. ``state_partitions`` defaults to Spark's shuffle
        partition count and cannot change after the first start, so allow for state growth.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer().option(
            "checkpointLocation", (self._root / "checkpoint").uri
        )
        with _apply_state_store_defaults(self._root.spark, state_partitions):
            return writer.trigger(**trigger).start()

    def run(
        self, trigger_interval: str | None = None, state_partitions: int | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the table."""
        self.start(trigger_interval, state_partitions).awaitTermination()
        return self.read()


class AppendOnlyTable(StreamingTable):
    """An append-only table. The file sink's metadata log hides files from uncommitted batches."""

    def _writer(self) -> DataStreamWriter:
        return self._rows.writeStream.format("parquet").option(
            "path", (self._root / "table").uri
        )

    def read(self) -> DataFrame:
        return scan_parquet(
            self._root.spark, (self._root / "table").uri, self._rows.schema
        )


class AggregateTable(StreamingTable):
    """A streaming aggregate. Each micro-batch upserts the totals of only the keys it updated.

    Writes are idempotent: a batch replayed after a failure cannot cause double counting.
    """

    def __init__(self, totals: DataFrame, folder: StoragePath, keys: Sequence[str]):
        super().__init__(totals, folder)
        self._table = KeyedTable(self._root / "table", totals.schema, keys)

    def _writer(self) -> DataStreamWriter:
        writer = self._rows.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch_df, _: self._table.apply(batch_df))

    def read(self) -> DataFrame:
        return self._table.read()
