"""Test data builders. All names, feeds and corrupt files here are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from io import BytesIO
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantloom.schemas import TABLES
from grantloom.sources.topic_feed import FEED_KEYS

LOOKUPS = {
    "countries": [
        {"country": code, "country_name": name}
        for code, name in {
            "NZ": "New Zealand",
            "GB": "United Kingdom",
            "DE": "Germany",
            "FR": "France",
            "FJ": "Fiji",
            "NA": "Namibia",
            "XK": "Kosovo",
        }.items()
    ],
    "country_sets": [
        {"set_name": name, "country": code}
        for name, codes in {
            "pacific": "FJ WS",
            "eu_members": "DE FR",
            "associated_countries": "NZ UK XK",
        }.items()
        for code in codes.split()
    ],
    "call_clusters": [
        {
            "cluster_code": "HORIZON-HLTH",
            "cluster_name": "1. Care",
            "parent_name": "1. Care",
            "colour": "#111111",
        },
        {
            "cluster_code": "HORIZON-JU-SNS",
            "cluster_name": "Networks",
            "parent_name": "4. Data",
            "colour": "#444444",
        },
        {
            "cluster_code": "HORIZON-CL5",
            "cluster_name": "5. Power",
            "parent_name": "5. Power",
            "colour": "#555555",
        },
        {
            "cluster_code": "HORIZON-RAIL",
            "cluster_name": "Rail",
            "parent_name": "5. Power",
            "colour": "#565656",
        },
    ],
}

_REQUIRED_COLUMN_DEFAULTS = {"source_id": 1, "programme": "HORIZON"}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
_DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_timestamp(day: int, hour: float = 6) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day, tzinfo=UTC) + timedelta(hours=hour)


def epoch_ms(iso_date: str) -> int:
    return int(datetime.fromisoformat(iso_date).replace(tzinfo=UTC).timestamp() * 1000)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table in Arrow. The first column defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    return pa.Table.from_pylist(
        [
            {schema.names[0]: n, **_REQUIRED_COLUMN_DEFAULTS, **row}
            for n, row in enumerate(rows, 1)
        ],
        schema,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and default lookups as Parquet, with all other tables empty, and return the directory."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, (LOOKUPS | tables).get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_topic(
    ccm2_id: int | None, polled_at: datetime, call: str = "CL5-2025-D1-01", **columns
) -> dict:
    """Build a topic listing in the thematic pillar."""
    listing = {
        "polled_at": polled_at,
        "ccm2_id": ccm2_id,
        "topic_identifier": f"Topic-{ccm2_id}",
        "call_identifier": f"HORIZON-{call}",
        "planned_opening_ms": epoch_ms("2025-01-20"),
        "deadlines_ms": [epoch_ms("2025-04-01")],
        "programme_division": [{"abbreviation": "HORIZON.2.5", "description": "Power"}],
    }
    return listing | columns


def make_feed_page(listings: list[dict], **json_options) -> str:
    topics = [
        {key: listing[name] for key, name in FEED_KEYS.items() if name in listing}
        for listing in listings
    ]
    return json.dumps(
        {"fundingData": {"GrantTenderObj": topics}, "other": [1]}, **json_options
    )


def make_rss_feed(*dates: str) -> str:
    items = "".join(
        f"<item><title>Export</title><pubDate>{pub_date}</pubDate></item>"
        for pub_date in dates
    )
    return (
        f'<?xml version="1.0" encoding="UTF-8"?><rss><channel>{items}</channel></rss>'
    )


def make_zip(members: dict[str, bytes | str], compression: int = ZIP_DEFLATED) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as sheet2.xml, after a notes sheet."""

    def relationships_xml(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="r{index}" Type="{_DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'

    def worksheet_xml(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    sheets = '<sheet name="data" sheetId="2" r:id="r1"/><sheet name="notes" sheetId="1" r:id="r0"/>'
    return make_zip(
        {
            "_rels/.rels": relationships_xml(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": worksheet_xml(
                '<row r="2"><c r="A2"><v>999</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": worksheet_xml(rows_xml),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def workbook(*rows: list) -> bytes:
    """Build a workbook with text as shared strings, numbers as numeric cells, and None as an omitted cell."""
    shared_strings, rows_xml = [], ""
    for row_number, row in enumerate(rows, 1):
        rows_xml += f'<row r="{row_number}">'
        for column, value in zip("ABCDEFGHIJKLMNOP", row):
            if isinstance(value, str):
                rows_xml += f'<c r="{column}{row_number}" t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                rows_xml += f'<c r="{column}{row_number}"><v>{value}</v></c>'
        rows_xml += "</row>"
    return workbook_from_xml(rows_xml, "".join(shared_strings))


def make_export_archive(*project_ids: int) -> bytes:
    """Build a valid archive with one funded New Zealand participation per project."""
    organisations = workbook(
        ["projectID", "country", "ecContribution"],
        *([n, "NZ", 10] for n in project_ids),
    )
    projects = workbook(["id"], *([n] for n in project_ids))
    return make_zip(
        {"xlsx/organization.xlsx": organisations, "xlsx/project.xlsx": projects}
    )
