"""Tests for the four participation reports and the job that refreshes and writes them."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from grantloom.operators import reports
from grantloom.operators.countries import resolve_countries, select_countries
from grantloom.operators.curation import parse_amounts, union_programmes
from grantloom.plans import funding
from grantloom.plans import reports as plans
from grantloom.plans.sql import build_statement
from grantloom.schemas import MONEY_COLUMNS
from grantloom.sources.tables import Tables
from tests import brute_force
from tests.building import (
    LOOKUPS,
    make_arrow_table,
    make_timestamp,
    make_export_archive,
    make_rss_feed,
    write_tables,
)
from tests.comparing import assert_same, create_database, rows

COLUMNS = (
    "programme",
    "project_id",
    "project_acronym",
    "organisation_id",
    "org_name",
    "country",
    "ec_contribution",
)
PARTICIPATIONS = [
    dict(zip(COLUMNS, values))
    for values in [
        ("FP7", 1, "ALPHA", 100, "Uni A", "NZ", "100"),
        ("FP7", 1, "ALPHA", 200, "Lab B", "NZ", "50"),
        ("FP7", 1, "ALPHA", 300, "Inst C", "DE", "400"),
        ("H2020", 2, "BETA", 100, "University A", "NZ", "0"),
        ("H2020", 2, "BETA", 400, "College D", "UK", "-20"),
        ("H2020", 2, "BETA", 500, "Body E", None, "30"),
        ("HORIZON", 3, "ALPHA", 400, "College D", "UK", "70"),
        ("HORIZON", 3, "ALPHA", 600, "Centre F", "FR", "10"),
        ("HORIZON", 4, "GAMMA", None, "Trust G", "NZ", "1,5"),
        ("HORIZON", 5, None, None, "Trust H", "UK", "25"),
    ]
]
PROJECTS = [
    {"project_id": project_id, "title": f"Project {project_id}"}
    for project_id in (1, 2, 3, 5)
]
RUN_DATE = date(2025, 9, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Build tables with the ten sample participations and a newer, not yet loaded export from another source."""
    input_dir = write_tables(
        tmp_path / "data",
        participations=PARTICIPATIONS,
        projects=PROJECTS,
        stored_versions=[{"version_text": "2025-05-01 00:30:00 +1200"}],
        release_feeds=[
            {
                "source_id": 2,
                "checked_at": make_timestamp(1),
                "rss": make_rss_feed("Wed, 14 May 2025 23:00:00 -0330"),
            }
        ],
        export_archives=[
            {
                "source_id": 2,
                "landed_at": make_timestamp(1),
                "content": make_export_archive(8, 9),
            }
        ],
    )
    return Tables(spark, input_dir)


def test_organisation_summary_keeps_first_name_and_groups_null_ids(tables):
    summary_df = reports.organisation_summary(
        tables.selected(["NZ", "GB"]), tables["countries"]
    )
    columns = [
        "pic",
        "org_name",
        "project_count",
        "programmes",
        "total_funding",
        "h2020_funding",
        "heu_funded",
    ]
    assert rows(summary_df, *columns) == [
        (-1, "Trust G", 2, "HORIZON", 25, 0, 1),
        (100, "Uni A", 2, "FP7, H2020", 100, 0, 0),
        (200, "Lab B", 1, "FP7", 50, 0, 0),
        (400, "College D", 2, "H2020, HORIZON", 50, -20, 1),
    ]


def test_project_summary_groups_by_acronym(tables):
    summary_df = reports.project_summary(
        tables.selected(["NZ", "GB"]), tables.curated(), tables["projects"]
    )
    assert rows(
        summary_df, "project_id", "project_acronym", *summary_df.columns[-4:]
    ) == [
        (1, "ALPHA", 150, 550, ["NZ", "UK"], ["NZ", "DE", "UK", "FR"]),
        (2, "BETA", 0, 30, ["NZ", "UK"], ["NZ", "UK", None]),
        (4, "GAMMA", 0, 0, ["NZ"], ["NZ"]),
        (5, None, 25, 25, None, None),
    ]


def test_country_summary_counts_funded_rows_and_includes_repayments(tables):
    summary_df = reports.country_summary(
        tables.selected(["NZ", "GB", "DE", "FJ"]), tables["countries"]
    )
    columns = [
        "country_name",
        "project_acronyms",
        "fp7_projects",
        "fp7_funded",
        "heu_funding",
        "total_funding",
    ]
    assert rows(summary_df, *columns) == [
        ("Germany", ["ALPHA"], 1, 1, 0, 400),
        ("New Zealand", ["ALPHA", "BETA", "GAMMA"], 1, 2, 0, 150),
        ("United Kingdom", ["BETA", "ALPHA", None], 0, 0, 95, 75),
    ]


def test_union_programmes_preserves_order_and_all_columns(table):
    row = {"organisation_id": 1, "country": "NZ", "sme": "true"}
    union_df = union_programmes(
        {
            "FP7": table(
                "participations", [row | {"row_id": 9, "org_name": "Old"}]
            ).drop("sme"),
            "H2020": table("participations", [row | {"row_id": 2, "org_name": "New"}]),
        }
    )
    summary_df = reports.organisation_summary(
        parse_amounts(union_df), table("countries", LOOKUPS["countries"])
    )
    assert rows(summary_df, "org_name", "sme", "programmes") == [
        ("Old", None, "FP7, H2020")
    ]


def test_tokens_expand_to_country_codes(tables):
    lookups = tables["country_sets"], tables["countries"]
    assert select_countries(["nz", "gb", "pacific", "FJ", "XK"], *lookups) == [
        "FJ",
        "NZ",
        "UK",
        "WS",
        "XK",
    ]
    assert select_countries([], *lookups) == ["NZ"]


@pytest.mark.parametrize(
    "query",
    [plans.country_summary, plans.project_summary_by_id, funding.foreign_coordinators],
)
@pytest.mark.parametrize("token", ["Pacific", "ZZ"])
def test_report_queries_reject_invalid_token(tables, query, token):
    with pytest.raises(ValueError, match=token):
        query(tables.spark, tables.folder, tokens=["NZ", token])


def test_single_and_bulk_token_resolution_are_consistent(tables, table):
    countries_df = table("countries", [{"country": "IT"}, {"country": "GR"}])
    country_sets_df = tables["country_sets"]
    requests_df = table(
        "report_requests", [{"tokens": ["ıt"]}, {"tokens": ["gr", "it"]}]
    )
    resolved_df = resolve_countries(
        requests_df, countries_df, country_sets_df, {"GR": "EL"}
    )
    assert rows(resolved_df, "valid", "country_codes") == [
        (False, []),
        (True, ["EL", "IT"]),
    ]
    assert select_countries(
        ["gr", "it"], country_sets_df, countries_df, {"GR": "EL"}
    ) == ["EL", "IT"]
    with pytest.raises(ValueError):
        select_countries(["ıt"], country_sets_df, countries_df)


def expected_report_totals(
    db,
    country_codes: list[str],
    project_funding_column: str = "country_ec_contribution",
    **labels,
) -> list[dict]:
    """Compute the row count and funding total of each of the four reports from its reference SQL."""
    report_queries = {
        "FP_participation": ("participation_report", "ec_contribution"),
        "Orgs_summary": ("organisation_summary", "total_funding"),
        "FP_projects": ("project_summary", project_funding_column),
        "Countries_summary": ("country_summary", "total_funding"),
    }
    totals = []
    for report, (query, funding_column) in report_queries.items():
        result = db.sql(
            build_statement(
                query, home_codes=f"SELECT unnest({country_codes}) AS country"
            )
        )
        ((row_count, total_funding),) = result.aggregate(
            f"count(*), coalesce(sum({funding_column}), 0)"
        ).fetchall()
        totals.append(
            {
                "report": report,
                "row_count": row_count,
                "funding": total_funding,
                **labels,
            }
        )
    return totals


def expected_data_date(versions: dict, source_rows: list[dict]) -> str | None:
    horizon_versions = [
        versions.get(row["source_id"])
        for row in source_rows
        if row["programme"] == "HORIZON"
    ]
    return max(
        (f"{version:%Y%m%d}" for version in horizon_versions if version), default=None
    )


def test_country_report_job(spark, data_dir):
    state = brute_force.simulate_refresh(data_dir)
    db = create_database(data_dir)
    for name in ("participations", "projects"):
        sorted_rows = sorted(
            state[name], key=lambda row: (row["source_id"], row["position"])
        )
        stringified_rows = [
            row | {column: str(row.get(column)) for column in MONEY_COLUMNS}
            for row in sorted_rows
        ]
        db.from_arrow(make_arrow_table(name, stringified_rows)).create_view(name)
    data_date = expected_data_date(
        state["versions"], brute_force.load(data_dir, "release_feeds")
    )
    expected = expected_report_totals(
        db, ["NZ"], selection="NZ", data_date=data_date, run_date="20250901"
    )
    assert_same(plans.country_report_job(spark, data_dir), expected)


def test_local_report_bundle(spark, data_dir, db):
    set_names = ["eu_members", "associated_countries"]
    country_codes = [
        row["country"]
        for row in brute_force.load(data_dir, "country_sets")
        if row["set_name"] in set_names
    ]
    data_date = expected_data_date(
        brute_force.stored_versions(data_dir),
        brute_force.load(data_dir, "participations"),
    )
    expected = expected_report_totals(
        db,
        country_codes,
        selection="_".join(set_names),
        data_date=data_date,
        run_date="20250901",
    )
    assert_same(plans.local_report_bundle(spark, data_dir), expected)


def test_per_country_bundles(spark, data_dir, db):
    country_codes = db.sql(
        f"SELECT country FROM ({build_statement('country_names')}) SEMI JOIN participations USING (country)"
    )
    expected = []
    for (code,) in country_codes.fetchall():
        expected += expected_report_totals(
            db, [code], "total_ec_contribution", country=code
        )
    assert_same(plans.per_country_bundles(spark, data_dir), expected)
