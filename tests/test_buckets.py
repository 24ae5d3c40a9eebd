"""Tests for bucketing stored tables by project."""

import pytest
from grantloom.operators.versions import last_downloads
from grantloom.plans import exports as plans
from grantloom.sources.tables import Tables
from tests.building import (
    make_timestamp,
    make_export_archive,
    make_rss_feed,
    write_tables,
)
from tests.comparing import rows
from tests.plans import get_executed_plan


@pytest.fixture
def tables(spark, tmp_path):
    """Sixty projects in three programmes, plus a newer source 2 export with one existing and three new projects."""
    programmes = ["FP7", "H2020", "HORIZON"]
    stored_rows = [
        {"source_id": n % 3, "programme": programmes[n % 3], "project_id": n or None}
        for n in range(60)
    ]
    return Tables(
        spark,
        write_tables(
            tmp_path / "data",
            participations=stored_rows * 2,
            projects=stored_rows,
            release_feeds=[
                {
                    "source_id": 2,
                    "checked_at": make_timestamp(1),
                    "rss": make_rss_feed("Mon, 5 May 2025 10:00:00 +0000"),
                }
            ]
            * 2,
            export_archives=[
                {"source_id": 2, "content": archive}
                for archive in (
                    make_export_archive(1, 70, 71, 72),
                    make_export_archive(*[9] * 30),
                )
            ],
        ),
    )


def test_scheme_funding_shuffles_only_for_final_aggregation(tables, strained):
    assert (
        get_executed_plan(plans.scheme_funding(strained, tables.folder)).count(
            "Exchange"
        )
        == 1
    )
