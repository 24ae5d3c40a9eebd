"""End-to-end CLI tests that use downloaded files as input."""

import csv
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from grantloom import cli
from tests.building import (
    LOOKUPS,
    make_arrow_table,
    make_timestamp,
    make_export_archive,
    make_feed_page,
    make_rss_feed,
    make_topic,
    workbook,
)


@pytest.fixture
def folders(spark, tmp_path, monkeypatch) -> list[str]:
    """Set up a first run with lookup tables and one download of each type, and return the CLI folder options."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    check_dir = "downloads/exports/programme=HORIZON/source_id=1/check_id=1"
    page = make_feed_page(
        [make_topic(ccm2_id, make_timestamp(1)) for ccm2_id in (1, 2, 3)], indent=1
    )
    files = {
        f"{check_dir}/export.zip": make_export_archive(1, 2),
        f"{check_dir}/release.rss": make_rss_feed(
            "Wed, 14 May 2025 10:00:00 +0200"
        ).encode(),
        "downloads/topics/poll=20250826T230000Z/doc_id=1/page.json": page.encode(),
        "saved/HE_calls_2025-01-01.xlsx": workbook(["ccm2Id"], [1]),
        "saved/HE_calls_2025-02-01.xlsx": workbook(["ccm2Id"], [1], [2], [2]),
        "saved/broken.xlsx": b"not a workbook; made up for the test",
    }
    for modified_at, (name, content) in enumerate(files.items()):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (modified_at, modified_at))
    for name, rows in LOOKUPS.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    return [
        "--data",
        str(tmp_path),
        "--downloads",
        str(tmp_path / "downloads"),
        "--output",
        str(tmp_path / "out"),
    ]


def test_builds_reports_from_downloads_only(folders, capsys):
    cli.main(
        [
            "reports",
            "nz",
            "pacific",
            "-n",
            "--format",
            "csv",
            "--run-date",
            "2025-09-01",
            *folders,
        ]
    )
    countries_dir = Path(capsys.readouterr().out.splitlines()[-1])
    assert "selection=nz_pacific/data_date=20250514/run_date=20250901" in str(
        countries_dir
    )
    (csv_path,) = countries_dir.glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text(encoding="utf-8").splitlines())
    assert (row["countryName"], row["HEU projects"], row["Total funding (€)"]) == (
        "New Zealand",
        "2",
        "20.00",
    )


@pytest.mark.parametrize(
    "named, expected",
    [
        ([], "02-01.xlsx|3|1|true"),
        (["HE_calls_2025-01-01.xlsx"], "01-01.xlsx|3|2|true"),
    ],
)
def test_calls_command_compares_against_saved_workbook(
    folders, tmp_path, capsys, named, expected
):
    cli.main(["calls", *named, "-n", "--workbooks", str(tmp_path / "saved"), *folders])
    assert f"{expected}|2025-08-26" in capsys.readouterr().out.replace(" ", "")


def test_unreadable_comparison_workbook_raises(folders, tmp_path):
    with pytest.raises(Exception, match="Unreadable workbook .*broken.xlsx"):
        cli.main(
            ["calls", "broken.xlsx", "--workbooks", str(tmp_path / "saved"), *folders]
        )


def test_invalid_selection_token_exits_with_error_message(folders, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["reports", "ZZ", *folders])
    assert exc_info.value.code == 1 and "'ZZ'" in capsys.readouterr().err


def test_lists_query_and_saves_result(folders, supplied_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "programme_retention" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "programme_retention",
            "--data",
            supplied_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert "left_count" in pq.read_table(tmp_path / "result").column_names
