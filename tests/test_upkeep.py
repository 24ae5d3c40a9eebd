"""Tests that summaries maintained by retracting and adding partial aggregates match a full recompute each week."""

import random
from datetime import date
from pathlib import Path

import pytest
from grantloom.plans import reports
from grantloom.plans.sql import build_statement
from grantloom.sinks import folder
from grantloom.sources.tables import Tables
from tests import brute_force
from tests.building import (
    make_timestamp,
    make_rss_feed,
    workbook,
    write_tables,
    make_zip,
)
from tests.comparing import assert_same, to_records, rows

COUNTRY_SET_NAMES = reports.MEMBERS_AND_ASSOCIATES
COUNTRY_CODES_SQL = (
    f"SELECT country FROM country_sets WHERE set_name IN {COUNTRY_SET_NAMES}"
)
HEADER_TO_COLUMN = {
    "projectID": "project_id",
    "projectAcronym": "project_acronym",
    "organisationID": "organisation_id",
    "name": "org_name",
    "country": "country",
    "ecContribution": "ec_contribution",
}
# Week start dates (Mondays) in January 2025.
FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (6, 13, 20))


def recompute_summaries(
    data_dir: str, weeks: list[date]
) -> tuple[list[dict], list[dict], dict]:
    """Return both summaries, recomputed in SQL after loading `weeks`, and each entity's four change log values."""
    db = brute_force.build_refreshed_database(
        data_dir, brute_force.simulate_refresh(data_dir, weeks=weeks)
    )
    organisations, countries, participations = (
        db.sql(build_statement(name, home_codes=COUNTRY_CODES_SQL))
        for name in ("organisation_summary", "country_summary", "home_region")
    )
    funded_counts = dict(
        participations.aggregate(
            "pic, count(*) FILTER (ec_contribution > 0)"
        ).fetchall()
    )
    organisation_rows = rows(
        organisations, "pic", "org_name", "project_count", "total_funding"
    )
    country_rows = rows(
        countries,
        "country",
        "country_name",
        "total_projects",
        "total_funded",
        "total_funding",
    )
    log_values = {
        ("Orgs_summary", str(pic)): (name, count, funded_counts[pic], funding)
        for pic, name, count, funding in organisation_rows
    }
    return (
        to_records(organisations),
        to_records(countries),
        log_values | {("Countries_summary", row[0]): row[1:] for row in country_rows},
    )


def expected_log(data_dir: str, weeks: list[date]) -> list[dict]:
    change_log, previous = [], {}
    for week_count, week in enumerate([None, *weeks]):
        current = recompute_summaries(data_dir, weeks[:week_count])[2]
        for key in {
            key
            for key in previous.keys() | current.keys()
            if previous.get(key) != current.get(key)
        }:
            change_type = (
                "added"
                if key not in previous
                else "changed" if key in current else "removed"
            )
            change_log.append((week, *key, change_type, *current.get(key, [None] * 4)))
        previous = current
    columns = "week_start report entity change_type label project_count funded_count funding".split()
    return [dict(zip(columns, entry)) for entry in change_log]


@pytest.fixture
def landed_by(spark, tmp_path):
    """Return a factory for table snapshots as of a day in January. All sources share a few projects and organisations."""
    rng = random.Random(3)

    def make_participations(count: int) -> list[list]:
        choices = (
            [*range(9), None],
            [*"ABC", None],
            [*range(12), None],
            [*"xy", None],
            ["DE", "NZ", "UK", "FJ"],
        )
        return [
            [*map(rng.choice, choices), rng.choice(["5", "-2.5", "0", None])]
            for _ in range(count)
        ]

    stored_rows = [
        dict(
            zip(HEADER_TO_COLUMN.values(), row),
            source_id=source_id,
            programme=rng.choice(["FP7", "HORIZON", "Other"]),
        )
        for source_id in (2, 3, 4)
        for row in make_participations(12)
        + [[50, "Only", 99, "Alone", "XK", "7"]] * (source_id == 3)
    ]
    # (source ID, version day, landing day, landing hour, row count). One export is empty and one is outdated.
    exports = [
        (2, 2, 7, 6, 9),
        (3, 2, 12, 23.9, 0),
        (1, 2, 13, 0, 9),
        (2, 3, 14, 6, 5),
        (2, 1, 21, 6, 9),
    ]
    archives = [
        {
            "source_id": source_id,
            "landed_at": make_timestamp(day, hour),
            "rss": make_rss_feed(f"Mon, {version_day} May 2025 10:00:00 +0000"),
            "content": make_zip(
                {
                    "organization.xlsx": workbook(
                        HEADER_TO_COLUMN, *make_participations(row_count)
                    ),
                    "project.xlsx": workbook(),
                }
            ),
        }
        for source_id, version_day, day, hour, row_count in exports
    ]

    def make_snapshot(day: int) -> Tables:
        landed_archives = [
            archive
            for archive in archives
            if archive["landed_at"] < make_timestamp(day, 0)
        ]
        downloads = {
            "release_feeds": landed_archives,
            "export_archives": landed_archives,
        }
        return Tables(
            spark,
            write_tables(
                tmp_path / f"day{day}", participations=stored_rows, **downloads
            ),
        )

    return make_snapshot


def write_replacement_scenario(
    path: Path, stored_rows: list[tuple], source_id: int, export_rows: list[list]
) -> str:
    """Write `stored_rows` (prefixed with source ID and programme) and any `export_rows` as a week-one HORIZON export."""
    participations = [
        dict(zip(["source_id", "programme", *HEADER_TO_COLUMN.values()], row))
        for row in stored_rows
    ]
    archive = {
        "source_id": source_id,
        "programme": "HORIZON",
        "landed_at": make_timestamp(7, 6),
        "rss": make_rss_feed("Mon, 2 May 2025 10:00:00 +0000"),
        "content": make_zip(
            {
                "organization.xlsx": workbook(HEADER_TO_COLUMN, *export_rows),
                "project.xlsx": workbook(),
            }
        ),
    }
    landed_archives = [archive] if export_rows else []
    return write_tables(
        path,
        participations=participations,
        release_feeds=landed_archives,
        export_archives=landed_archives,
    )


def test_summary_upkeep_job(spark, data_dir):
    weeks = sorted(
        {
            brute_force.get_week_start(row["landed_at"])
            for row in brute_force.load(data_dir, "export_archives")
        }
    )
    assert_same(
        reports.summary_upkeep_job(spark, data_dir), expected_log(data_dir, weeks)
    )
