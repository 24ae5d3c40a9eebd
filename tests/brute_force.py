"""Brute-force Python reference implementations for logic that SQL cannot express."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from io import BytesIO
from itertools import permutations
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import duckdb
import pyarrow.parquet as pq

from grantloom.schemas import AMOUNT_TYPE, MONEY_COLUMNS
from grantloom.sources.exports import EXPORT_SHEETS, SheetLayout
from grantloom.sources.topic_feed import FEED_KEYS
from tests.building import make_arrow_table
from tests.comparing import create_database


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_number(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
        )
        else None
    )


def parse_amount(text: str | None) -> Decimal | None:
    value = parse_number(text)
    return (
        None
        if value is None or abs(value) >= 10**18
        else value.quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def archive_members(content: bytes) -> dict[str, tuple[str, int, bytes]] | None:
    try:
        archive = ZipFile(BytesIO(content))
    except BadZipFile:
        return None
    entries = [
        (entry.filename, index, archive.read(entry))
        for index, entry in enumerate(archive.infolist())
    ]
    return {
        entry[0].split("/")[-1]: entry
        for entry in entries
        if not entry[0].endswith("/")
    }


def sheet(
    content: bytes, layout: SheetLayout
) -> tuple[str, dict[int, dict[str, tuple[str, bool]]]]:
    """Return a workbook's status and non-empty rows as {row number: {column letters: (text, is numeric)}}."""
    members = archive_members(content)
    if members is None or layout.workbook not in members:
        return "bad_archive" if members is None else "missing", {}
    parts = archive_members(members[layout.workbook][2])
    if parts is None:
        return "unreadable", {}

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(parts[part][2]).getElementsByTagName(tag)
            if part in parts
            else []
        )

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    first_sheet = targets[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].split("/")[-1]
    strings = [
        extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = defaultdict(dict)
    for cell in find_elements(first_sheet, "c"):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v")
        if text := (
            strings[int(value)]
            if cell_type == "s"
            else value or extract_text(cell, "t")
        ):
            rows[int(row_number)][column] = (text, cell_type == "")
    return "ok", rows


def is_readable(content: bytes) -> bool:
    return all(sheet(content, layout)[0] == "ok" for layout in EXPORT_SHEETS)


def parse_cell(text: str | None, is_numeric: bool, data_type: str):
    if text is None or data_type == "string":
        return text
    if data_type == AMOUNT_TYPE:
        return parse_amount(text)
    if data_type != "date":
        value = parse_number(text)
        return (
            int(value)
            if value is not None and value % 1 == 0 and value < 2**63
            else None
        )
    if is_numeric:
        return date(1899, 12, 30) + timedelta(int(float(text)))
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def read_export_rows(archive: dict, layout: SheetLayout) -> list[dict]:
    _, rows = sheet(archive["content"], layout)
    column_by_header = {
        text: column for column, (text, _) in reversed(rows.pop(1, {}).items())
    }
    parsed_rows = []
    for row_number, cells in rows.items():
        row = {
            name: archive[name] for name in ("check_id", "source_id", "programme")
        } | {"sheet_row": row_number}
        for header, (name, data_type) in layout.columns.items():
            row[name] = parse_cell(
                *cells.get(column_by_header.get(header), (None, False)), data_type
            )
        parsed_rows.append(row)
    return parsed_rows


def parse_published_at(rss: str | None) -> datetime | None:
    try:
        last = minidom.parseString(rss or "").getElementsByTagName("item")[-1]
        return datetime.strptime(
            last.getElementsByTagName("pubDate")[0].firstChild.data,
            "%a, %d %b %Y %H:%M:%S %z",
        )
    except (ExpatError, IndexError, ValueError):
        return None


def stored_versions(data_dir: str) -> dict[int, datetime | None]:
    versions = {}
    for entry in sorted(
        load(data_dir, "stored_versions"), key=lambda entry: entry["load_seq"]
    ):
        try:
            version = datetime.strptime(
                (entry["version_text"] or "").strip(), "%Y-%m-%d %H:%M:%S %z"
            )
        except ValueError:
            version = None
        versions[entry["source_id"]] = version
    return versions


def get_week_start(timestamp: datetime) -> date:
    day = timestamp.astimezone(UTC).date()
    return day - timedelta(day.weekday())


def simulate_refresh(
    data_dir: str, force: bool = False, weeks: list[date] | None = None
) -> dict:
    """Return the post-refresh `participations` and `projects`, plus `versions` and `loaded` check IDs by source.

    If `weeks` is given, load only the archives that landed in those weeks, one week at a time.
    """
    checks = {check["check_id"]: check for check in load(data_dir, "release_feeds")}
    versions = stored_versions(data_dir)
    archives = [
        checks[row["check_id"]] | row
        for row in load(data_dir, "export_archives")
        if row["check_id"] in checks
    ]
    loaded = {}
    archives.sort(key=lambda row: (force and row["checked_at"], row["check_id"]))
    if weeks is not None:
        archives = [
            row
            for week in weeks
            for row in archives
            if get_week_start(row["landed_at"]) == week
        ]
    for archive in archives:
        version = parse_published_at(archive["rss"])
        watermark = versions.get(archive["source_id"])
        if (
            version
            and (force or watermark is None or version > watermark)
            and is_readable(archive["content"])
        ):
            versions[archive["source_id"]], loaded[archive["source_id"]] = (
                version,
                archive,
            )

    state = {
        "versions": versions,
        "loaded": {source: archive["check_id"] for source, archive in loaded.items()},
    }
    for name, layout in zip(("participations", "projects"), EXPORT_SHEETS):
        retained_rows = [
            row | {"check_id": None}
            for row in load(data_dir, name)
            if row["source_id"] not in loaded
        ]
        for row in retained_rows:
            row.update(
                {
                    column: parse_amount(row[column])
                    for column in MONEY_COLUMNS
                    if column in row
                }
            )
            row["position"] = row.pop("row_id")
        new_rows = [
            row
            for archive in loaded.values()
            for row in read_export_rows(archive, layout)
        ]
        for row in new_rows:
            row["position"] = row.pop("sheet_row")
        state[name] = retained_rows + new_rows
    return state


def build_refreshed_database(data_dir: str, state: dict) -> duckdb.DuckDBPyConnection:
    """Build a database with the participations and projects from `simulate_refresh`, sorted and numbered from 1."""
    db = create_database(data_dir)
    for name in ("participations", "projects"):
        state[name].sort(key=lambda row: (row["source_id"], row["position"]))
        serialized_rows = [
            row | {column: str(row.get(column)) for column in MONEY_COLUMNS}
            for row in state[name]
        ]
        db.from_arrow(make_arrow_table(name, serialized_rows)).create_view(name)
    return db


def feed_topics(data_dir: str) -> list[dict]:
    """Return the topics from all parseable documents, in feed order."""
    topics = []
    for document in sorted(
        load(data_dir, "feed_documents"), key=lambda document: document["doc_id"]
    ):
        try:
            entries = json.loads(document["body"])["fundingData"]["GrantTenderObj"]
        except (TypeError, KeyError, ValueError):
            continue
        for position, entry in enumerate(entries):
            values = {name: entry.get(key) for key, name in FEED_KEYS.items()}
            metadata = {
                "doc_id": document["doc_id"],
                "position": position,
                "polled_at": document["polled_at"],
            }
            topics.append(metadata | values)
    return topics


def build_feed_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Build a database with `feed_topics` parsed from the raw documents. Empty polls keep a placeholder row."""
    placeholders = [
        {"polled_at": document["polled_at"]}
        for document in load(data_dir, "feed_documents")
    ]
    db = create_database(data_dir)
    db.from_arrow(
        make_arrow_table("feed_topics", feed_topics(data_dir) + placeholders)
    ).create_view("feed_topics")
    return db


def build_partner_graph(participations: list[dict]) -> dict[int, Counter]:
    """Count the projects that each organisation shares with each of its partners."""
    graph, members = {}, defaultdict(set)
    for row in participations:
        if row["organisation_id"] is not None:
            graph[row["organisation_id"]] = Counter()
            members[row["project_id"]].add(row["organisation_id"])
    members.pop(None, None)
    for consortium in members.values():
        for src, dst in permutations(consortium, 2):
            graph[src][dst] += 1
    return graph


def bfs_distances(graph: dict, start: int) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(graph: dict) -> dict[int, list[int]]:
    """Map each node to the sorted members of its connected component."""
    components = {}
    for node in graph:
        if node not in components:
            members = sorted(bfs_distances(graph, node))
            components |= dict.fromkeys(members, members)
    return components
