"""Tests for user-supplied catalogue workbooks, plain feed files and spreadsheet exports. Corrupt files are synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from grantloom.cli import main
from grantloom.plans import reports
from grantloom.session import configured
from grantloom.sinks.folder import OutputFolder
from tests.building import make_timestamp, make_topic, workbook, write_tables
from tests.comparing import rows


def test_sheets_use_report_columns_and_first_seen_row_order(spark, tmp_path):
    columns = (
        "row_id",
        "country",
        "organisation_id",
        "org_name",
        "project_id",
        "project_acronym",
    )
    participations = [
        (30, "NZ", 1, "Late", 1, "A"),
        (10, "UK", 9, ' "Q",\né ', 2, None),
        (20, "NZ", None, "", 1, "A"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        participations=[dict(zip(columns, row)) for row in participations],
        projects=[
            {"row_id": 2, "project_id": 1, "title": "Again"},
            {"row_id": 1, "project_id": 1, "title": "One"},
        ],
        feed_topics=[
            make_topic(8, make_timestamp(1)),
            make_topic(3, make_timestamp(1)),
        ],
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="ZZ"):
        reports.export_report_sheets(spark, input_dir, output_dir, ["ZZ"])
    assert not Path(output_dir).exists()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_rows = rows(reports.export_report_sheets(spark, input_dir, output_dir))
    assert result_rows == [
        ("Countries_summary", 0, 15, None, "UK"),
        ("Countries_summary", 1, 15, None, "NZ"),
        ("FP_participation", 0, 21, 9, None),
        ("FP_participation", 1, 21, -1, "One"),
        ("FP_participation", 2, 21, -1, "Again"),
        ("FP_participation", 3, 21, 1, "One"),
        ("FP_participation", 4, 21, 1, "Again"),
        ("FP_projects", 0, 13, 2, None),
        ("FP_projects", 1, 13, 1, "A"),
        ("Orgs_summary", 0, 19, 9, ' "Q",\né '),
        ("Orgs_summary", 1, 19, -1, None),
        ("Orgs_summary", 2, 19, 1, "Late"),
        ("Sheet1", 0, 17, 8, "Topic-8"),
        ("Sheet1", 1, 17, 3, "Topic-3"),
    ]
    csv_files = sorted(
        Path(*OutputFolder(spark, output_dir).locations("Orgs_summary")).glob("*.csv")
    )
    csv_rows = [
        row
        for file in csv_files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]
    assert len(csv_files) > 1 and [row["PIC"] for row in csv_rows] == ["9", "-1", "1"]
    assert "Total EU funding (€)" in csv_rows[0]
