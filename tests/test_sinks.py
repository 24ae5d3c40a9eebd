"""Tests for table sinks: file formats, atomic commits, upserts and scratch space."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from grantloom import scratch
from grantloom.filesystem import HadoopPath
from grantloom.sinks.folder import OutputFolder
from grantloom.sinks.tables import AppendOnlyTable, KeyedTable, LookupTable
from tests.comparing import assert_same, rows
from tests.plans import count_shuffled_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "back\\slash\\",
    "#1",
    "Ωμέγα",
]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_write_read_round_trip(spark, tmp_path, file_format):
    values = [
        (text, [text, None], (1, text), Decimal("-0.10"), date(2024, 2, 29), "NA")
        for text in EDGE_CASE_STRINGS
    ]
    schema = "text string, list array<string>, pair struct<a:int,b:string>, amount decimal(30,2), day date, code string"
    df = spark.createDataFrame([*values, (*[None] * 5, "007")], schema)
    folder = OutputFolder(spark, str(tmp_path))
    folder.commit(
        {"full": df, "empty": df.limit(0)},
        partition_by=["code"],
        file_format=file_format,
    )
    assert_same(folder.read("full"), df)
    assert folder.read("empty").dtypes == df.dtypes and folder.read("empty").isEmpty()


def test_overwriting_table_from_itself_retains_superseded_files(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("numbers")
    folder.commit({"numbers": spark.range(3)}, note={"a": 1})
    (original_path,) = folder.locations("numbers")
    folder.commit({"numbers": folder.read("numbers").filter("id > 1")}, note={"b": 2})
    assert rows(folder.read("numbers")) == [(2,)] and folder.note == {"a": 1, "b": 2}
    assert (
        folder.superseded() == [str(Path(original_path).parent)]
        and Path(original_path).exists()
    )


def test_latest_commit_is_visible_to_existing_and_new_readers(spark, tmp_path):
    existing_reader = OutputFolder(spark, str(tmp_path))
    for count in range(1, 12):
        OutputFolder(spark, str(tmp_path)).commit({}, note={"count": count})
        assert (
            OutputFolder(spark, str(tmp_path)).note
            == existing_reader.note
            == {"count": count}
        )


def test_manifest_is_never_overwritten(spark, tmp_path):
    manifest = HadoopPath(spark, str(tmp_path / "1.json"))
    manifest.create_text("première")
    with pytest.raises(FileExistsError):
        manifest.create_text("second")
    assert manifest.read_text() == "première"


def test_compaction_preserves_upserts_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("grantloom.sinks.tables.MAX_PARTS", 3)
    schema, expected = "key int, value int", {}
    table = KeyedTable(spark, str(tmp_path), ["key"], schema)
    assert table.read().isEmpty()
    for value, keys in enumerate(
        [[*range(5000), None], [2], [None, -3], [1], [2, None]]
    ):
        table.upsert(spark.createDataFrame([(key, value) for key in keys], schema))
        expected |= dict.fromkeys(keys, value)
        assert set(rows(table.read())) == expected.items()
    base_path, *delta_paths = table.folder.locations("rows")
    assert "v000001" in base_path and len(delta_paths) <= 2


def test_lookup_returns_latest_rows_without_full_scan(spark, tmp_path):
    session = spark.newSession()
    schema = "key bigint, value int"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = LookupTable(session, str(tmp_path), ["key"], schema)
    keys_df = session.createDataFrame(
        [(key, 9) for key in (None, 3, 5, 5, 999_990, 2_000_000)], schema
    )
    assert table.matching(keys_df).isEmpty()
    table.upsert(
        session.range(1_000_000, numPartitions=1).selectExpr(
            "id * 7919 % 1000000 AS key", "0 AS value"
        )
    )
    table.upsert(session.createDataFrame([(5, 1), (6, 1)], schema))
    table.upsert(session.createDataFrame([(None, 2)], schema))
    matched_df = table.matching(keys_df)
    assert sorted(matched_df.collect(), key=str) == [
        (3, 0),
        (5, 1),
        (999_990, 0),
        (None, 2),
    ]
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 100_000
    )
    assert table.matching(keys_df.limit(0)).isEmpty()


def test_sparse_key_lookup_avoids_shuffling_full_history(strained, tmp_path):
    table = LookupTable(strained, str(tmp_path), ["key"], "key bigint, value int")
    for value in range(3):
        table.upsert(
            strained.range(50_000).selectExpr("id AS key", f"{value} AS value")
        )
    matched_df = table.matching(strained.range(0, 50_000, 250).toDF("key"))
    assert rows(matched_df) == [(key, 2) for key in range(0, 50_000, 250)]
    assert count_shuffled_rows(matched_df) < 5000


def test_append_is_idempotent_for_replayed_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("grantloom.sinks.tables.MAX_PARTS", 2)
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,), (2,), (3,)]


def test_staged_tables_use_scratch_root_and_are_cleaned_up(spark):
    with scratch.staged(spark.range(1)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(scratch.get_scratch_root(spark)).path
        )
    assert not staged_file.parent.exists()


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint()
    first_df = checkpoint.advance(spark.range(1))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert (
        rows(checkpoint.advance(first_df.selectExpr("id + 1 AS id"))) == [(1,)]
        and not first_file.parent.exists()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"


def test_draft_is_hidden_until_committed_in_place(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    abandoned_draft = folder.draft("numbers", spark.range(9))
    draft = folder.draft("numbers", spark.range(3))
    assert folder.tables() == folder.superseded() == []
    folder.commit({"numbers": draft, "doubled": draft.rows.selectExpr("id * 2 AS id")})
    assert folder.locations("numbers") == [f"{tmp_path}/{draft.part}"]
    assert_same(folder.read("numbers"), [{"id": n} for n in (0, 1, 2)])
    assert_same(folder.read("doubled"), [{"id": n} for n in (0, 2, 4)])
    assert folder.superseded() == [str((tmp_path / abandoned_draft.part).parent)]
