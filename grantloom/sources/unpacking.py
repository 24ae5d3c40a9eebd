"""ZIP extraction and XLSX parsing for exports, which Spark does not support natively.

This code runs on executors, one file at a time, and returns cells as strings; Spark does all type casting.
The module is pickled by value, so it must not import anything from this package.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from io import BytesIO
from itertools import batched
from shutil import copyfileobj
from string import digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa

OK = "ok"
BAD_ARCHIVE = "bad_archive"
MISSING = "missing"
UNREADABLE = "unreadable"

_CHUNK_BYTES = 65_536
_ROWS_PER_BATCH = 10_000
_EMPTY_CELL = (None, False)

Decoder = Callable[[bytes, pa.Schema], Iterable[pa.RecordBatch]]


def decode_files(
    decode: Decoder, schema: pa.Schema, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each file's `content` with its decoded records, repeating the file's other columns."""
    for batch in files:
        metadata = batch.drop_columns(["content"])
        for index, content in enumerate(batch["content"]):
            for records in decode(content.as_py(), schema):
                repeated_metadata = metadata.take(pa.repeat(index, len(records)))
                yield pa.record_batch(
                    repeated_metadata.columns + records.columns,
                    metadata.schema.names + schema.names,
                )


def members(content: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield one record per archive member, or a single record with a `reason` if the archive is unreadable.

    Members are decompressed and yielded one at a time, so peak memory depends on the largest member, not the total.
    """
    try:
        archive, entries = _open_archive(content)
    except Exception as error:
        yield pa.RecordBatch.from_pylist([{"reason": _describe(error)}], schema)
        return
    for name, (index, entry) in entries.items():
        record = {
            "member_name": name,
            "entry_path": entry.filename,
            "entry_index": index,
        }
        yield pa.RecordBatch.from_pylist(
            [record | {"member_bytes": _read_member(archive, entry)}], schema
        )


def archived_workbooks(
    headers: Mapping[str, Sequence[str]], content: bytes, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the `workbook` records for each archive member named in `headers`."""
    try:
        (archive, entries), error_status = _open_archive(content), {
            "status": MISSING,
            "reason": "not in the archive",
        }
    except Exception as error:
        entries, error_status = {}, {"status": BAD_ARCHIVE, "reason": _describe(error)}
    for name, wanted in headers.items():
        if name in entries:
            yield from workbook(
                name, wanted, _read_member(archive, entries[name][1]), schema
            )
        else:
            yield pa.RecordBatch.from_pylist(
                [{"workbook": name, **error_status}], schema
            )


def workbook(
    name: str, wanted: Sequence[str], content: bytes, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Return one record per data row with the cells under the `wanted` headers, followed by a `status` record.

    Rows are buffered until the whole sheet has been parsed, so a corrupt workbook produces no partial output.
    The XLSX format limits a sheet to about a million rows.
    """
    headers_by_column: dict[int, str] = {}

    def iter_data_rows() -> Iterator[dict]:
        selected_columns = [None] * len(wanted)
        for row_number, cells in _read_first_sheet(ZipFile(BytesIO(content))):
            if row_number == 1:
                headers_by_column.update(
                    (column, text) for column, (text, _) in cells.items()
                )
                first_column_by_header = {
                    text: column for column, text in reversed(headers_by_column.items())
                }
                selected_columns = [first_column_by_header.get(text) for text in wanted]
            elif cells:
                values, numeric_flags = zip(
                    *(cells.get(column, _EMPTY_CELL) for column in selected_columns)
                )
                yield {
                    "workbook": name,
                    "sheet_row": row_number,
                    "cells": values,
                    "numeric": numeric_flags,
                }

    try:
        batches = [
            pa.RecordBatch.from_pylist(list(rows), schema)
            for rows in batched(iter_data_rows(), _ROWS_PER_BATCH)
        ]
        status_fields = {
            "status": OK,
            "headers": list(headers_by_column.values()),
            "data_rows": sum(map(len, batches)),
        }
    except Exception as error:
        batches, status_fields = [], {"status": UNREADABLE, "reason": _describe(error)}
    return [
        *batches,
        pa.RecordBatch.from_pylist([{"workbook": name, **status_fields}], schema),
    ]


def _describe(error: Exception) -> str:
    """Format any error raised by a corrupt file. MemoryError is not a data error, so re-raise it to fail the task."""
    if isinstance(error, MemoryError):
        raise error
    return f"{type(error).__name__}: {error}"


def _open_archive(content: bytes) -> tuple[ZipFile, dict[str, tuple[int, ZipInfo]]]:
    """Open an archive and map each file's base name to its index and entry. The last duplicate name takes precedence.

    Every file is validated up front by reading and discarding it, so a corrupt archive fails before emitting any rows.
    """
    archive, entries = ZipFile(BytesIO(content)), {}
    # An archive truncated just after an uncompressed workbook would be mistaken for that workbook, which is also a ZIP.
    if content.startswith(b"PK") and min(
        (entry.header_offset for entry in archive.infolist()), default=0
    ):
        raise BadZipFile("File is cut off")
    for index, entry in enumerate(archive.infolist()):
        if name := posixpath.basename(entry.filename):
            entries[name] = index, entry
            with archive.open(entry) as file:
                while file.read(_CHUNK_BYTES):
                    pass
    return archive, entries


def _read_member(archive: ZipFile, entry: ZipInfo) -> bytes:
    """Read a member's bytes in chunks, because a single read would hold several copies of it in memory."""
    with archive.open(entry) as file, BytesIO() as buffer:
        copyfileobj(file, buffer, _CHUNK_BYTES)
        return buffer.getvalue()


def _read_first_sheet(
    package: ZipFile,
) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Yield each row's number and its non-empty cells as (text, is_numeric) pairs keyed by column number."""
    (workbook_path,) = [
        path
        for _, rel_type, path in _read_relationships(package, "")
        if rel_type == "officeDocument"
    ]
    relationships = _read_relationships(package, workbook_path)
    sheet, *_ = _children(package, workbook_path, "*/{*}sheets")
    (sheet_id,) = [value for key, value in sheet.items() if key.endswith("}id")]
    (sheet_path,) = [path for rel_id, _, path in relationships if rel_id == sheet_id]
    cell_tag, value_tag, run_tag, text_tag = (
        sheet.tag.removesuffix("sheet") + name for name in "cvrt"
    )

    def extract_text(item: Element) -> str:
        return item.findtext(text_tag) or "".join(
            run.findtext(text_tag, "") for run in item.findall(run_tag)
        )

    shared_string_paths = [
        path for _, rel_type, path in relationships if rel_type == "sharedStrings"
    ]
    shared_strings = [
        extract_text(item)
        for path in shared_string_paths
        for item in _children(package, path)
    ]
    row_number = 0
    get_column_number = cache(_column_number)
    for row in _children(package, sheet_path, "*/{*}sheetData"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            column = (
                get_column_number(address.rstrip(digits)) if address else column + 1
            )
            if cell_type == "inlineStr":
                text = "".join(map(extract_text, cell))
            elif text and cell_type == "s":
                text = shared_strings[int(text)]
            elif text and cell_type == "b":
                text = "false" if text == "0" else "true"
            if text:
                cells[column] = (text, cell_type == "n")
        yield row_number, cells


def _read_relationships(package: ZipFile, part_path: str) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of the package part at `part_path`."""
    folder, name = posixpath.split(part_path)
    return [
        (
            relationship.get("Id"),
            posixpath.basename(relationship.get("Type")),
            posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/"),
        )
        for relationship in _children(
            package, posixpath.join(folder, "_rels", f"{name}.rels")
        )
    ]


def _children(
    package: ZipFile, part_path: str, parent_path: str = "*"
) -> Iterator[Element]:
    """Stream the children of an XML element (the root by default), discarding them once yielded to save memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with package.open(part_path) as file:
        while chunk := file.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_path}/*")


def _column_number(letters: str) -> int:
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
