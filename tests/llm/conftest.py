import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.support import settings


@pytest.fixture(scope="package", autouse=True)
def small_batches_and_no_broadcasts(spark) -> Iterator[None]:
    """Configure Spark so that small inputs exercise the same code paths as large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with byte_bpe_50k.json and word_bpe_49k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"])
