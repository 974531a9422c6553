"""Scratch directories and checkpoints, kept on shared storage to survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nightbook.sources.files import StoragePath

_current_scope: ContextVar[StoragePath | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> StoragePath:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nightbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return StoragePath(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession) -> StoragePath:
    """Create an empty shared directory, deleted when the application or ``scratch_scope`` exits."""
    return (_current_scope.get() or get_checkpoint_dir(spark)).new_temporary_folder(
        "nightbook"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the context.

    Data needed afterwards must be written to a directory created outside the scope.
    """
    with get_checkpoint_dir(spark).temporary_folder("nightbook") as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, for plans that read it repeatedly."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
