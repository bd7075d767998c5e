import pytest

from insightmill.llm import blocks
from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def many_blocks(monkeypatch):
    """Shrink blocks and shards so that a few short texts span many of them, as a large corpus would."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(blocks, "SHARD_KEYS", 500)
