"""Tests for streaming ingestion of downloaded files. Corrupt and misnamed files are synthetic."""

from pathlib import Path

import pytest
from grantloom.plans.sql import build_statement
from grantloom.sinks.tables import KeyedTable
from tests.building import make_timestamp
from tests.comparing import rows
from tests.plans import get_executed_plan


@pytest.fixture
def downloads(tmp_path) -> Path:
    return tmp_path / "down loads"


def save(path: Path, content: str | bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def test_large_upsert_keys_are_not_broadcast(spark, tmp_path):
    batch_df = spark.range(400_000).selectExpr("xxhash64(id) AS key", "2 AS batch")
    keyed_table = KeyedTable(spark, str(tmp_path / "kept"), ["key"], batch_df.schema)
    keyed_table.upsert(
        spark.range(-5, 5).selectExpr("xxhash64(id) AS key", "1 AS batch")
    )
    keyed_table.upsert(batch_df)
    assert "Broadcast" not in get_executed_plan(keyed_table.read())
    assert rows(keyed_table.read().groupBy("batch").count()) == [(1, 5), (2, 400_000)]
