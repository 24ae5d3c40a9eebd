"""Tests for export archives, their workbooks and release feeds. Corrupt files are synthetic."""

from hashlib import sha256
from zipfile import ZIP_STORED

import pytest

from grantloom.plans import exports as plans
from grantloom.sinks.folder import OutputFolder
from grantloom.sources import exports
from grantloom.sources.release_feeds import feed_versions
from tests import brute_force
from tests.building import (
    make_export_archive,
    make_rss_feed,
    workbook_from_xml,
    make_zip,
)
from tests.comparing import assert_same, rows


def make_inline_string_cell(cell_ref: str, text: str) -> str:
    return f'<c r="{cell_ref}" t="inlineStr"><is><t>{text}</t></is></c>'


def decode(table, *contents: bytes):
    archives_df = table(
        "export_archives", [{"content": content} for content in contents]
    ).select("check_id", "content")
    return exports.decode_exports(archives_df, [exports.ORGANISATION_SHEET])


def test_parses_all_cell_types(table):
    headers = (
        make_inline_string_cell("A1", "name")
        + make_inline_string_cell("B1", "SME")
        + make_inline_string_cell("C1", "name")
        + make_inline_string_cell("AA1", "country")
    )
    sheet = f"""
        <row r="1">{headers}</row>
        <row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="b"><v>1</v></c>{make_inline_string_cell("AA3", "NA")}</row>
        <row><c t="str"><f>A3</f><v> by formula </v></c><c t="b"><v>0</v></c><c><v>5</v></c></row>
        <row r="5"><c r="A5" s="1"/>{make_inline_string_cell("B5", "")}</row>
        <row r="6">{make_inline_string_cell("Z6", "under no header")}</row>"""
    shared_strings = "<si><r><rPr><b/></rPr><t>Rich </t></r><r><t>&amp; bold</t></r><rPh><t>hint</t></rPh></si>"
    decoded_df = decode(
        table, make_zip({"organization.xlsx": workbook_from_xml(sheet, shared_strings)})
    )
    assert rows(
        exports.extract_sheet_rows(decoded_df, exports.ORGANISATION_SHEET),
        "sheet_row",
        "org_name",
        "sme",
        "country",
    ) == [
        (3, "Rich & bold", "true", "NA"),
        (4, " by formula ", "false", None),
        (6, None, None, None),
    ]
    assert (
        rows(
            exports.extract_sheet_rows(decoded_df, exports.ORGANISATION_SHEET, ["NA"]),
            "country",
        )
        == [(None,)] * 3
    )


def test_workbook_decoding_is_all_or_nothing(table):
    large_sheet = (
        f'<row>{make_inline_string_cell("A1", "projectID")}</row>'
        + "<row><c><v>1</v></c></row>" * 25_000
    )
    corrupt_archive = bytearray(make_export_archive(1))
    corrupt_archive[80] ^= 0xFF
    decoded_df = decode(
        table,
        make_zip({"organization.xlsx": workbook_from_xml(large_sheet)}),
        make_zip({"organization.xlsx": workbook_from_xml(large_sheet + "<row>")}),
        make_zip({"Organization.xlsx": b""}),
        bytes(corrupt_archive),
        b"",
        make_zip({"organization.xlsx": workbook_from_xml("")}, ZIP_STORED)[:-40],
    )
    assert rows(
        exports.extract_workbook_statuses(decoded_df), "check_id", "status", "data_rows"
    ) == [
        (1, "ok", 25_000),
        (2, "unreadable", None),
        (3, "missing", None),
        (4, "bad_archive", None),
        (5, "bad_archive", None),
        (6, "bad_archive", None),
    ]
    assert rows(
        exports.extract_sheet_rows(decoded_df, exports.ORGANISATION_SHEET)
        .groupBy("check_id")
        .count()
    ) == [(1, 25_000)]


def test_feed_version_uses_last_item_of_well_formed_feed(table):
    earlier_date = "Mon, 05 May 2025 10:00:00 +0200"
    later_date = "Wed, 14 May 2025 10:00:00 +0200"
    feeds = [
        make_rss_feed(later_date, earlier_date),
        f"<a><b><item><pubDate><![CDATA[{later_date}]]></pubDate></item></b><!-- <item/> --></a>",
        f"<rss><pubDate>{later_date}</pubDate><item><x><pubDate>{later_date}</pubDate></x></item></rss>",
        make_rss_feed(),
        make_rss_feed(later_date) + "<rss/>",
        make_rss_feed(later_date).replace("</title>", ""),
        None,
    ]
    versions_df = feed_versions(
        table("release_feeds", [{"rss": feed} for feed in feeds])
    )
    assert [
        row[1:] for row in rows(versions_df, "check_id", "item_count", "version_text")
    ] == [
        (2, "2025-05-05 10:00:00 +0200"),
        (1, "2025-05-14 10:00:00 +0200"),
        (1, None),
        (0, None),
        *[(None, None)] * 3,
    ]


def test_expand_archives(spark, data_dir, tmp_path):
    archive_rows = brute_force.load(data_dir, "export_archives")
    archives = {
        row["check_id"]: brute_force.archive_members(row["content"])
        for row in archive_rows
    }
    expected = [
        (check_id, name, path, index, len(content), sha256(content).hexdigest())
        for check_id, members in archives.items()
        for name, (path, index, content) in (members or {}).items()
    ]
    assert rows(plans.expand_archives(spark, data_dir, str(tmp_path))) == sorted(
        expected
    )
    quarantined_df = OutputFolder(spark, str(tmp_path)).read("quarantine")
    assert rows(quarantined_df, "check_id") == sorted(
        (check_id,) for check_id in archives if archives[check_id] is None
    )


@pytest.mark.parametrize(
    "query, layout",
    [
        (plans.ingest_participation_exports, exports.ORGANISATION_SHEET),
        (plans.ingest_project_exports, exports.PROJECT_SHEET),
    ],
)
def test_ingest_exports(query, layout, spark, data_dir, tmp_path):
    archives = brute_force.load(data_dir, "export_archives")
    expected = [
        row
        for archive in archives
        for row in brute_force.read_export_rows(archive, layout)
    ]
    assert_same(query(spark, data_dir, str(tmp_path)), expected)
    statuses = [
        (archive["check_id"], brute_force.sheet(archive["content"], layout)[0])
        for archive in archives
    ]
    quarantined_df = (
        OutputFolder(spark, str(tmp_path)).read("quarantine").filter("reason != ''")
    )
    assert rows(quarantined_df, "check_id", "status") == sorted(
        pair for pair in statuses if pair[1] != "ok"
    )


def test_export_schema_drift(spark, data_dir):
    expected = []
    for archive in brute_force.load(data_dir, "export_archives"):
        for layout in exports.EXPORT_SHEETS:
            status, sheet = brute_force.sheet(archive["content"], layout)
            actual_cols = {text for text, _ in sheet.pop(1, {}).values()}
            expected_cols = set(layout.columns)
            details = (
                (
                    len(sheet),
                    sorted(expected_cols - actual_cols),
                    sorted(actual_cols - expected_cols),
                )
                if status == "ok"
                else (None,) * 3
            )
            expected.append(
                (
                    archive["check_id"],
                    layout.workbook,
                    archive["programme"],
                    status,
                    *details,
                )
            )
    assert rows(plans.export_schema_drift(spark, data_dir)) == sorted(expected)
