"""Test every query on a small synthetic dataset, with expected results calculated by hand rather than by SQL."""

from datetime import UTC, date, datetime

import pytest

from grantloom.cli import get_named_queries
from grantloom.sinks.folder import OutputFolder
from tests.building import (
    make_timestamp,
    epoch_ms,
    make_rss_feed,
    make_topic,
    write_tables,
)
from tests.comparing import assert_same, rows

PARTICIPATIONS = [
    ("FP7", 1, "ALPHA", 10, "NZ", "participant", "true", "100", "200"),
    ("FP7", 1, "ALPHA", 20, "DE", "coordinator", None, "300", "600"),
    ("H2020", 2, "ALPHA", 20, "DE", "coordinator", None, "-50", None),
    ("HORIZON", 3, "BETA", 10, "NZ", "participant", None, "60", None),
    ("HORIZON", 3, "BETA", 11, "NZ", "coordinator", None, "40", None),
    ("HORIZON", 3, "BETA", None, "UK", "participant", None, "n/a", None),
    ("HORIZON", 3, "BETA", 11, "NZ", "coordinator", None, "40", None),
    ("HORIZON", 9, None, 30, "nz", "participant", None, "5", None),
]
PROJECTS = [
    (
        1,
        "One",
        "HORIZON-HLTH-2010-X",
        date(2010, 5, 1),
        date(2010, 6, 21),
        date(2010, 7, 30),
    ),
    (2, "Two", None, date(2012, 3, 1), date(2012, 5, 1), date(2012, 4, 1)),
    (
        3,
        "Three",
        "HORIZON-CL5-2025-D1-01",
        date(2025, 4, 20),
        date(2025, 8, 22),
        date(2025, 9, 10),
    ),
    (3, "Again", None, None, None, None),
]
RAIL = {
    "call": "RAIL-2025-01",
    "planned_opening_ms": epoch_ms("2025-01-02"),
    "deadlines_ms": [epoch_ms("2025-01-03"), epoch_ms("2025-04-03")],
    "topic_actions": [{"abbreviation": "RIA"}, None],
    "programme_division": [
        {"abbreviation": "HORIZON.2.5"},
        {"abbreviation": "HORIZON.2.5.1", "description": "Rail"},
    ],
}
TOPICS = [
    make_topic(1, make_timestamp(1)),
    make_topic(2, make_timestamp(1)),
    make_topic(4, make_timestamp(1)),
    make_topic(1, make_timestamp(2)),
    make_topic(1, make_timestamp(3), deadlines_ms=[epoch_ms("2025-04-10")]),
    make_topic(2, make_timestamp(3)),
    make_topic(3, make_timestamp(3), **RAIL),
    make_topic(3, make_timestamp(3), "UNDATED", deadlines_ms=[]),
    make_topic(
        5,
        make_timestamp(3),
        "CL5-2025-D2-01",
        planned_opening_ms=epoch_ms("2025-04-10"),
        deadlines_ms=[epoch_ms("2025-04-17")],
    ),
]
REQUESTS = [
    (1, ["nz", "GB"]),
    (1, ["nz", "GB"]),
    (2, ["Pacific", None, "DE"]),
    (3, []),
    (4, ["pacific"]),
]
RELEASED = datetime(2025, 5, 14, 8, tzinfo=UTC)

# Query name -> (columns to compare, row filter, expected rows).
EXPECTED = {
    "participation_report": (
        "row_id title pic country_name ec_contribution",
        "row_id NOT IN (5, 7)",
        [
            (1, "One", 10, "New Zealand", 100),
            (4, "Three", 10, "New Zealand", 60),
            (4, "Again", 10, "New Zealand", 60),
            (6, "Three", -1, "United Kingdom", None),
            (6, "Again", -1, "United Kingdom", None),
        ],
    ),
    "project_summary_by_id": (
        "title country_ec_contribution total_ec_contribution all_countries",
        "true",
        [
            ("One", 300, 400, ["NZ", "DE"]),
            ("Two", 0, 0, ["DE"]),
        ],
    ),
    "entity_links": (
        "kind formula",
        "entity_id IN ('-1', '9', 'Topic-3', 'Topic-4')",
        [
            (
                "organisation",
                '=HYPERLINK("https://portal.example/org-details/-1", "-1")',
            ),
            ("project", '=HYPERLINK("https://results.example/project/id/9", "9")'),
            (
                "topic",
                '=HYPERLINK("https://portal.example/topic-details/topic-3", "Topic-3")',
            ),
        ],
    ),
    "resolve_countries": (
        "*",
        "true",
        [
            (1, "nz_GB", ["NZ", "UK"], 0, True),
            (2, "Pacific_DE", ["DE"], 2, False),
            (3, "NZ", ["NZ"], 0, True),
            (4, "pacific", ["FJ", "WS"], 0, True),
        ],
    ),
    "request_totals": (
        "*",
        "true",
        [(1, 5, 2, 2, 240), (3, 4, 2, 2, 240), (4, 0, 0, 0, 0)],
    ),
    "country_programme_metrics": (
        "*",
        "programme != 'FP7'",
        [
            ("DE", "H2020", "Germany", 1, 0, -50, 0),
            ("NZ", "HORIZON", "New Zealand", 1, 3, 140, 140),
            ("UK", "HORIZON", "United Kingdom", 1, 0, 0, 0),
            ("nz", "HORIZON", "New Zealand", 1, 1, 5, 5),
        ],
    ),
    "funding_cube": (
        "*",
        "grouping_level IN (5, 7)",
        [
            (5, None, "DE", None, 2, 2, 1, 1, 250),
            (5, None, "NZ", None, 4, 2, 2, 4, 240),
            (5, None, "UK", None, 1, 1, 0, 0, 0),
            (5, None, "nz", None, 1, 1, 1, 1, 5),
            (7, None, None, None, 8, 4, 4, 6, 495),
        ],
    ),
    "country_funding_trend": (
        "*",
        "signature_year NOT BETWEEN 2013 AND 2024",
        [
            ("DE", 2010, 1, 300, None, 300, 1),
            ("DE", 2011, 0, 0, -300, 300, 1),
            ("DE", 2012, 1, -50, -50, 250, 2),
            ("NZ", 2010, 1, 100, None, 100, 2),
            ("NZ", 2011, 0, 0, -100, 100, 1),
            ("NZ", 2012, 0, 0, 0, 100, 1),
            ("NZ", 2025, 1, 140, 140, 240, 1),
            ("UK", 2025, 1, 0, None, 0, 2),
        ],
    ),
    "monthly_funding_profile": (
        "*",
        "country != 'DE'",
        [
            ("NZ", date(2010, 6, 1), 1, 25),
            ("NZ", date(2010, 7, 1), 1, 75),
            ("NZ", date(2025, 8, 1), 1, 70),
            ("NZ", date(2025, 9, 1), 1, 70),
            ("UK", date(2025, 8, 1), 1, 0),
            ("UK", date(2025, 9, 1), 1, 0),
        ],
    ),
    "top_organisations": (
        "*",
        "programme != 'FP7'",
        [
            ("DE", "H2020", 1, 20, "Org 20", 1, -50, None),
            ("NZ", "HORIZON", 1, 11, "Org 11", 1, 80, 4 / 7),
            ("NZ", "HORIZON", 2, 10, "Org 10", 1, 60, 3 / 7),
            ("nz", "HORIZON", 1, 30, "Org 30", 1, 5, 1),
        ],
    ),
    "funding_concentration": (
        "*",
        "true",
        [
            ("DE", 1, 300, 300, 1, 0),
            ("NZ", 2, 240, 80, 2 / 3, 1 / 6),
            ("nz", 1, 5, 5, 1, 0),
        ],
    ),
    "country_collaboration": (
        "*",
        "true",
        [("DE", "NZ", 1, 300, 100, 1 / 3), ("NZ", "UK", 1, 140, 0, 1 / 2)],
    ),
    "country_specialisation": (
        "*",
        "true",
        [
            ("DE", "1. Care", 1, 300, 1, 1.35),
            ("NZ", "1. Care", 1, 100, 5 / 12, 0.5625),
            ("NZ", "5. Power", 1, 140, 7 / 12, 2.25),
        ],
    ),
    "consortium_profiles": (
        "*",
        "true",
        [
            (1, 1, 2, 2, 1, 20, "DE", 400, 800, 0.5),
            (2, 1, 1, 1, 0, 20, "DE", 0, 0, None),
            (3, 2, 2, 2, 0, 11, "NZ", 140, 0, None),
            (9, 0, 1, 1, 0, None, None, 5, 0, None),
        ],
    ),
    "programme_retention": (
        "*",
        "country != 'nz'",
        [
            ("DE", "FP7", 1, 0, 1, 0, 0),
            ("DE", "H2020", 1, 1, 0, 0, 0),
            ("DE", "HORIZON", 0, 0, 0, 0, 1),
            ("NZ", "FP7", 1, 0, 1, 0, 0),
            ("NZ", "H2020", 0, 0, 0, 0, 1),
            ("NZ", "HORIZON", 2, 0, 1, 1, 0),
        ],
    ),
    "newcomers_by_year": (
        "*",
        "true",
        [("DE", 2010, 1, 0, 1), ("NZ", 2010, 1, 1, 1), ("NZ", 2025, 1, 0, 0)],
    ),
    "foreign_coordinators": ("*", "true", [(20, "Org 20", "DE", 1, 1, 100)]),
    "funding_runway": (
        "organisation_id project_count last_end_date funding_left",
        "true",
        [
            (10, 1, date(2025, 9, 10), 30),
            (11, 1, date(2025, 9, 10), 40),
        ],
    ),
    "new_topics": (
        "polled_at compared_with ccm2_id",
        "true",
        [(make_timestamp(3), make_timestamp(2), number) for number in (2, 3, 5)],
    ),
    "all_topic_actions": (
        "row_id action_index action_type division1_name",
        "ccm2_id = 3",
        [
            (7, 0, "RIA", "Rail"),
            (7, 1, None, "Rail"),
            (8, None, None, None),
        ],
    ),
    "catalogue_changes": (
        "polled_at ccm2_id change_type changed_columns",
        "true",
        [
            (make_timestamp(2), 2, "removed", []),
            (make_timestamp(2), 4, "removed", []),
            (make_timestamp(3), 1, "edited", ["close_date"]),
            (make_timestamp(3), 2, "added", []),
            (make_timestamp(3), 3, "added", []),
            (make_timestamp(3), 5, "added", []),
        ],
    ),
    "catalogue_upsert": (
        "ccm2_id close_date first_seen last_seen poll_count withdrawn",
        "ccm2_id != 5",
        [
            (1, date(2025, 4, 10), make_timestamp(1), make_timestamp(3), 3, False),
            (2, date(2025, 4, 1), make_timestamp(1), make_timestamp(3), 2, False),
            (3, date(2025, 1, 3), make_timestamp(3), make_timestamp(3), 1, False),
            (4, date(2025, 4, 1), make_timestamp(1), make_timestamp(1), 1, True),
        ],
    ),
    "saved_catalogue_drift": (
        "missing_count withdrawn_count moved_count",
        "true",
        [(2, 1, 1)],
    ),
    "call_outcomes": (
        "*",
        "call_id NOT LIKE '%D2%'",
        [
            ("HORIZON-CL5-2025-D1-01", 2, date(2025, 4, 10), 1, 2, 140, 10),
            ("HORIZON-RAIL-2025-01", 1, date(2025, 1, 3), 0, 0, 0, None),
        ],
    ),
    "new_topic_leads": (
        "ccm2_id place organisation_id project_count",
        "true",
        [
            (2, 1, 10, 1),
            (2, 2, 11, 1),
            (5, 1, 10, 1),
            (5, 2, 11, 1),
        ],
    ),
    "upcoming_deadlines": (
        "ccm2_id stage days_left already_open",
        "true",
        [
            (2, 1, 88, False),
            (3, 1, 0, True),
            (3, 2, 90, True),
        ],
    ),
    "open_topics_by_day": (
        "*",
        "calendar_day < '2025-01-05' OR calendar_day = '2025-04-10'",
        [
            ("5. Power", date(2025, 1, 2), 1, 1, 0),
            ("5. Power", date(2025, 1, 3), 1, 0, 1),
            ("5. Power", date(2025, 1, 4), 0, 0, 0),
            ("5. Power", date(2025, 4, 10), 2, 1, 1),
        ],
    ),
    "overlapping_calls": (
        "call_id overlap_count clash_count",
        "true",
        [
            ("HORIZON-CL5-2025-D1-01", 1, 1),
            ("HORIZON-CL5-2025-D2-01", 1, 1),
            ("HORIZON-RAIL-2025-01", 0, 0),
        ],
    ),
    "deadline_slippage": ("*", "true", [("5. Power", 5, 1, 0, 9)]),
    "acronym_collisions": ("*", "true", [("ALPHA", 2, 2, 1, 400, 0)]),
    "funding_reconciliation": ("*", "true", [(380, 240, 240, 240, 140, 0, 0, True)]),
    "organisation_register_upsert": (
        "organisation_id sme first_programme last_programme row_count",
        "true",
        [
            (10, "true", "FP7", "HORIZON", 2),
            (11, None, "HORIZON", "HORIZON", 2),
            (20, None, "FP7", "H2020", 2),
            (30, None, "HORIZON", "HORIZON", 1),
        ],
    ),
    "stream_country_totals": (
        "*",
        "programme != 'FP7'",
        [
            ("DE", "H2020", 1, 1, 0, -50),
            ("NZ", "HORIZON", 3, 1, 3, 140),
            ("UK", "HORIZON", 1, 1, 0, 0),
            ("nz", "HORIZON", 1, 1, 1, 5),
        ],
    ),
    "stream_feed_health": (
        "*",
        "true",
        [
            ("HORIZON", date(2025, 1, 1), 3, 0, 2, RELEASED),
            ("HORIZON", date(2025, 1, 2), 1, 1, 0, None),
        ],
    ),
    "stream_missing_downloads": (
        "check_id published_at landed_at missed",
        "true",
        [
            (1, RELEASED, make_timestamp(1, 7), False),
            (2, RELEASED, None, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    participation_columns = "programme project_id project_acronym organisation_id country partner_role sme ec_contribution total_cost"
    project_columns = "project_id title sub_call ec_signature_date start_date end_date"
    feed_checks = [
        {
            "source_id": n,
            "checked_at": make_timestamp(1),
            "rss": make_rss_feed("Wed, 14 May 2025 10:00:00 +0200"),
        }
        for n in (1, 2, 3)
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        participations=[
            dict(zip(participation_columns.split(), row), org_name=f"Org {row[3]}")
            for row in PARTICIPATIONS
        ],
        projects=[dict(zip(project_columns.split(), row)) for row in PROJECTS],
        feed_topics=TOPICS,
        catalogue_files=[
            {
                "folder": "ours",
                "file_name": "HE_calls.xlsx",
                "modified_at": make_timestamp(1),
                "polled_at": make_timestamp(1),
            }
        ],
        report_requests=[
            {"request_id": n, "requested_at": make_timestamp(n), "tokens": tokens}
            for n, tokens in REQUESTS
        ],
        release_feeds=[
            *feed_checks,
            {"checked_at": make_timestamp(2), "rss": "<rss><chan"},
        ],
        stored_versions=[
            {"source_id": 1, "version_text": "2025-05-01 10:00:00 +0200"},
            {"source_id": 3, "version_text": "2025-05-14 08:00:00 +0000"},
        ],
        export_archives=[
            {"landed_at": make_timestamp(1, 7)},
            {"source_id": 2, "landed_at": make_timestamp(1, 7.1)},
        ],
    )
    return lambda name, **options: get_named_queries()[name](
        spark, input_dir, **options
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    columns, condition, expected = EXPECTED[name]
    result_df = run(name).filter(condition).select(*columns.split())
    assert_same(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_participation_checks_write_quarantine_and_issue_counts(spark, run, tmp_path):
    assert rows(
        run("participation_checks", output=str(tmp_path)), "row_id", "issue"
    ) == [
        (3, "negative_amount"),
        (4, "repeated_project"),
        (5, "repeated_project"),
        (6, "bad_amount"),
        (6, "missing_organisation_id"),
        (6, "repeated_project"),
        (7, "repeated_project"),
        (7, "repeated_row"),
        (8, "bad_country"),
        (8, "unknown_project"),
    ]
    output_folder = OutputFolder(spark, str(tmp_path))
    assert rows(output_folder.read("quarantine"), "row_id") == [
        (row_id,) for row_id in range(3, 9)
    ]
    assert rows(output_folder.read("issue_counts").filter("issue LIKE 'rep%'")) == [
        (1, "repeated_project", 4),
        (1, "repeated_row", 1),
    ]


def test_project_checks_quarantine_invalid_rows(spark, run, tmp_path):
    assert rows(run("project_checks", output=str(tmp_path)), "row_id", "issue") == [
        (2, "ends_before_start"),
        (4, "missing_date"),
        (4, "repeated_id"),
    ]
    assert rows(OutputFolder(spark, str(tmp_path)).read("quarantine"), "title") == [
        ("Again",),
        ("Two",),
    ]


def test_topic_checks_quarantine_invalid_rows(spark, run, tmp_path):
    expected_issues = [
        "no_action",
        "no_deadline",
        "no_year",
        "one_division",
        "repeated_id",
        "unknown_cluster",
    ]
    issues_df = run("topic_checks", output=str(tmp_path)).filter("ccm2_id = 3")
    assert rows(issues_df, "row_id", "issue") == [
        (7, "several_actions"),
        *((8, issue) for issue in expected_issues),
    ]
    assert rows(
        OutputFolder(spark, str(tmp_path)).read("quarantine").filter("ccm2_id = 3"),
        "row_id",
    ) == [(7,), (8,)]


def test_reappearing_topic_is_announced_once(spark, run, tmp_path):
    first_seen = rows(
        run("stream_new_topics", output=str(tmp_path)), "ccm2_id", "first_seen"
    )
    assert first_seen == [
        (1, make_timestamp(1)),
        (2, make_timestamp(1)),
        (3, make_timestamp(3)),
        (4, make_timestamp(1)),
        (5, make_timestamp(3)),
    ]
    announcements_df = OutputFolder(spark, str(tmp_path / "announcements")).read("rows")
    assert rows(announcements_df, "ccm2_id") == [(1,), (2,), (3,), (4,), (5,)]


def test_requests_are_answered_once_or_rejected(spark, run, tmp_path):
    assert rows(
        run("stream_request_answers", output=str(tmp_path)).drop("requested_at")
    ) == [
        (1, "NZ", 2, 4, 240),
        (1, "UK", 1, 0, 0),
        (3, "NZ", 2, 4, 240),
        (4, "FJ", 0, 0, 0),
        (4, "WS", 0, 0, 0),
    ]
    assert rows(
        OutputFolder(spark, str(tmp_path / "rejected")).read("rows"), "request_id"
    ) == [(2,)]
