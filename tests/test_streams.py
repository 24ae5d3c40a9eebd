"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grantloom.plans import streams
from grantloom.plans.sql import build_statement
from grantloom.schemas import TABLES
from grantloom.sinks.folder import OutputFolder
from tests import brute_force
from tests.building import make_arrow_table, make_timestamp, make_topic
from tests.comparing import assert_same, to_records, rows


@pytest.fixture
def run_in_pieces(spark, data_dir, tmp_path, monkeypatch):
    """Return a runner that streams randomly ordered input in two halves, fails during the second, then restarts."""

    def run_with_restart(query, *streamed_tables: str):
        batches_by_path = {}
        for name in TABLES:
            source, target = (
                Path(data_dir, f"{name}.parquet"),
                tmp_path / f"{name}.parquet",
            )
            if name in streamed_tables:
                source_table = pq.read_table(source)
                permutation = pa.array(
                    random.Random(name).sample(
                        range(len(source_table)), len(source_table)
                    ),
                    pa.int64(),
                )
                batches_by_path[target] = source_table.take(
                    permutation[::2]
                ), source_table.take(permutation[1::2])
                target.mkdir()
            else:
                target.symlink_to(source)

        def ingest_batch(batch_index: int):
            for target, batches in batches_by_path.items():
                pq.write_table(batches[batch_index], target / f"{batch_index}.parquet")
            return query(spark, str(tmp_path), str(tmp_path / "out"))

        original_commit = OutputFolder.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise OSError("stopped")

        ingest_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(OutputFolder, "commit", commit_then_fail)
            ingest_batch(1)
        return query(spark, str(tmp_path), str(tmp_path / "out"))

    return run_with_restart


@pytest.mark.parametrize(
    "name, streamed",
    [
        ("stream_deadline_changes", ["feed_topics"]),
        ("stream_feed_health", ["release_feeds"]),
        ("stream_missing_downloads", ["release_feeds", "export_archives"]),
        ("stream_country_totals", ["participations"]),
    ],
)
def test_stream_matches_reference_sql(name, streamed, run_in_pieces, db):
    assert_same(
        run_in_pieces(getattr(streams, name), *streamed), db.sql(build_statement(name))
    )


def test_feed_catalogue(run_in_pieces, data_dir):
    topics = brute_force.feed_topics(data_dir)
    latest_by_topic_id = {}
    for row in to_records(
        brute_force.build_feed_database(data_dir)
        .sql(build_statement("catalogues"))
        .order("polled_at")
    ):
        latest_by_topic_id[row["ccm2_id"]] = {
            "doc_id": topics[row.pop("row_id") - 1]["doc_id"],
            **row,
        }
    assert_same(
        run_in_pieces(streams.stream_feed_catalogue, "feed_documents"),
        list(latest_by_topic_id.values()),
    )


def test_late_row_retracts_emitted_change(spark, tmp_path):
    landing_dir = tmp_path / "feed_topics.parquet"
    landing_dir.mkdir()

    def ingest_batch(*records: tuple[int, int, str]) -> list[tuple]:
        topics = [
            make_topic(
                1, make_timestamp(day), row_id=row_id, status={"abbreviation": status}
            )
            for row_id, day, status in records
        ]
        pq.write_table(
            make_arrow_table("feed_topics", topics),
            landing_dir / f"{records[0][0]}.parquet",
        )
        changes_df = streams.stream_deadline_changes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return rows(changes_df, "previous_at", "polled_at", "new_status")

    assert ingest_batch((10, 1, "Open"), (31, 3, "Closed")) == [
        (make_timestamp(1), make_timestamp(3), "Closed")
    ]
    assert ingest_batch((21, 2, "Closed")) == [
        (make_timestamp(1), make_timestamp(2), "Closed")
    ]
    assert ingest_batch((20, 2, "Open")) == [
        (make_timestamp(2), make_timestamp(3), "Closed")
    ]
