"""Token id storage, ranked by frequency and encoded as Stream VByte (Lemire, Kurz and Rupp).

Each id is stored as its frequency rank in the corpus, in one to four little-endian ``data`` bytes.
Its length takes two bits of a separate ``control`` stream, four ids per byte starting from the low
bits, so a reader gets all lengths by table lookup instead of branching on every byte.

A token directory holds three Parquet tables:

- ``shards``: files in ascending id order, with one row per document holding both streams;
- ``vocabulary``: ``rank``, ``id`` and ``count``;
- ``manifest``: each shard's first token offset. Written last, it marks the directory as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    row_number,
    spark_partition_id,
)

from nightbook.llm import arrays
from nightbook.llm.frames import stored
from nightbook.llm.tokenizing import TokenEncoder
from nightbook.sources.files import StoragePath

_CONTROL_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of which of its four values' 16 bytes are in the data stream.
_DATA_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CONTROL_SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def write_token_files(
    docs: DataFrame, encoder: TokenEncoder, uri: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write a new token directory in ascending id order.

    A null or empty text yields only ``end_id``. All rows are written, including duplicates; rows
    with the same id are ordered by a hash of their text, and null ids sort last. A very long text
    is encoded in one piece and needs a few dozen times its size in memory. Other columns are
    ignored, and empty input produces empty tables.
    """
    directory = StoragePath(docs.sparkSession, uri)
    if directory.names():
        raise FileExistsError(f"{uri} is not empty")
    tokens = stored(encoder.encode(docs, end_id))
    _build_vocabulary(tokens, encoder.dtype).write.parquet(
        (directory / "vocabulary").uri
    )
    ids_by_rank = _read_ids_by_rank(directory)
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, "<u4")
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in arrays.split_batches(batches, "ids"):
            ids, offsets = arrays.flatten(batch["ids"], encoder.dtype)
            index_columns = [
                batch["doc_id"],
                tokens_written + offsets[:-1],
                batch["n_tokens"],
            ]
            names = ["doc_id", "offset", "n_tokens", "control", "data"]
            yield pa.record_batch(
                [*index_columns, *encode_streams(ranks[ids], offsets)], names
            )
            tokens_written += len(ids)

    schema = "doc_id long, offset long, n_tokens long, control binary, data binary"
    shards = (
        tokens.orderBy(asc_nulls_last("doc_id"), "digest")
        .mapInArrow(encode_shard, schema)
        .withColumn("shard", spark_partition_id())
    )
    shards.write.parquet((directory / "shards").uri, compression="zstd")
    shard_sizes = (
        _table(directory, "shards")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.withColumn("first_token", first_token).write.parquet(
        (directory / "manifest").uri
    )


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (stream offset), ``n_tokens`` and little-endian uint32 ``ids``."""
    directory = StoragePath(spark, uri)
    manifest = _table(directory, "manifest").select("shard", "first_token")
    ids_by_rank = _read_ids_by_rank(directory)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "data"):
            counts = batch["n_tokens"].to_numpy()
            ids = ids_by_rank[decode_streams(batch["control"], batch["data"], counts)]
            packed = arrays.binary_column(ids, arrays.lengths_to_offsets(counts))
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", packed
            )

    start = (col("first_token") + col("offset")).alias("start")
    # Safe to broadcast: the manifest has one row per shuffle partition of the writer.
    shards = _table(directory, "shards").join(broadcast(manifest), "shard")
    streams = shards.select("doc_id", start, "n_tokens", "control", "data")
    return streams.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_streams(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode each row as control and data bytes, zero-padded to a multiple of four values."""
    padding = -np.diff(offsets) % 4
    padded = np.insert(
        values.astype("<u4", copy=False), np.repeat(offsets[1:], padding), 0
    )
    length_codes = (
        (padded >= 1 << 8).view(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    )
    control = np.bitwise_or.reduce(
        [length_codes[i::4] << shift for i, shift in enumerate(_CONTROL_SHIFTS)]
    )
    data = padded.view(np.uint8)[_DATA_BYTE_MASKS.take(control, axis=0).ravel()]
    control_offsets = arrays.lengths_to_offsets(np.diff(offsets) + padding) // 4
    data_offsets = arrays.lengths_to_offsets(_DATA_BYTE_MASKS.sum(axis=1)[control])[
        control_offsets
    ]
    return arrays.binary_column(control, control_offsets), arrays.binary_column(
        data, data_offsets
    )


def decode_streams(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all rows into one flat array, given the number of values in each row."""
    byte_mask = _DATA_BYTE_MASKS.take(arrays.flatten(control)[0], axis=0).ravel()
    padded = np.zeros(len(byte_mask), np.uint8)
    padded[byte_mask] = arrays.flatten(data)[0]
    padding = -counts % 4
    return np.delete(
        padded.view("<u4"),
        arrays.concat_ranges(np.cumsum(counts + padding) - padding, padding),
    )


def _build_vocabulary(tokens: DataFrame, dtype: np.dtype) -> DataFrame:
    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids"):
            counts = np.bincount(arrays.flatten(batch["ids"], dtype)[0])
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    partial_counts = tokens.select("ids").mapInArrow(count_ids, "id long, count long")
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count"))
    # An unpartitioned window is safe here: there is only one row per token id.
    rank = row_number().over(Window.orderBy(desc("count"), "id")) - 1
    return totals.select(rank.alias("rank"), "id", "count")


def _table(directory: StoragePath, name: str) -> DataFrame:
    return directory.spark.read.parquet((directory / name).uri)


def _read_ids_by_rank(directory: StoragePath) -> np.ndarray:
    return (
        _table(directory, "vocabulary")
        .toArrow()
        .sort_by("rank")["id"]
        .to_numpy()
        .astype("<u4")
    )
