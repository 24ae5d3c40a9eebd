"""Atomic multi-table writes.

Spark's overwrite mode deletes the old data before the new data is complete, handles one table at a time, and
cannot replace a table that the job is reading. Instead, every write goes to a new subfolder, and a small manifest,
written last, lists the subfolders that make up each table. An interrupted run leaves the previous state intact,
and nothing is ever deleted. Concurrent writers to the same folder are not supported.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantloom.filesystem import HadoopPath
from grantloom.session import run_concurrently
from grantloom.sinks.buckets import Buckets
from grantloom.sinks.formats import read_files, write_files

# Tables that are appended to compact their small parts once they reach this many parts.
MAX_PARTS = 16

_SUBFOLDER_PATTERN = re.compile(r"v(?P<number>\d+)-[0-9a-f]{8}")


class StagedWrite(NamedTuple):
    """Uncommitted `rows` written to the relative path `part`. They are added to a table only when committed."""

    part: str
    rows: DataFrame


class OutputFolder:
    """A folder of named tables that are committed atomically, with job-defined JSON metadata in `note`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last_seen = {"number": 0, "note": {}, "tables": {}}

    @property
    def note(self) -> dict:
        return self._manifest()["note"]

    def tables(self) -> list[str]:
        """Return the names of the committed tables."""
        return list(self._manifest()["tables"])

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's parts, oldest first, or an empty list if it was never committed."""
        return self._locations(self._manifest()["tables"].get(name))

    def read(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read the table as of the latest commit in a single scan, optionally limited to a slice of its parts."""
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        buckets = table.get("buckets") and Buckets(*table["buckets"])
        return read_files(
            self.spark, self._locations(table)[parts], table["format"], schema, buckets
        )

    def read_parts(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per part committed since the table was last overwritten, oldest first."""
        return [
            self.read(name, slice(index, index + 1))
            for index in range(len(self._table(name)["parts"]))
        ]

    def large_parts(self, name: str) -> int:
        """Count the oldest parts that are not worth compacting, as each is larger than all later parts combined."""
        sizes = [
            HadoopPath(self.spark, location).size() for location in self.locations(name)
        ]
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 1,
        )

    def draft(self, name: str, rows: DataFrame) -> StagedWrite:
        """Stage rows as plain Parquet for the next commit, so that its other tables can be derived from them."""
        part = f"{_new_subfolder_name(self._manifest()['number'] + 1)}/{name}"
        write_files(rows, f"{self.path}/{part}", "parquet")
        return StagedWrite(
            part,
            read_files(self.spark, [f"{self.path}/{part}"], "parquet", rows.schema),
        )

    def commit(
        self,
        tables: Mapping[str, DataFrame | StagedWrite],
        *,
        exclusive: bool = False,
        keep_parts: int | Sequence[int] | None = 0,
        appended: Collection[str] = (),
        partition_by: Sequence[str] = (),
        buckets: Buckets | None = None,
        file_format: str = "parquet",
        note: Mapping | None = None,
    ) -> None:
        """Write the tables concurrently, then publish them and any `note` updates atomically.

        `keep_parts` selects the existing parts to retain: an int retains that many of the oldest, a sequence
        retains those indices, and None retains all. Tables in `appended` always retain all their parts. Tables
        not in this commit are preserved unless `exclusive` is set. Each table is partitioned and bucketed by
        whichever `partition_by` and `buckets` columns it contains.
        Staged writes are committed without being rewritten, so use them only in plain Parquet commits.
        """
        manifest = self._manifest()
        commit_number = manifest["number"] + 1
        subfolder = _new_subfolder_name(commit_number)

        def write_table(name: str, rows: DataFrame | StagedWrite) -> dict:
            if isinstance(rows, StagedWrite):
                part, rows = rows
            else:
                part = f"{subfolder}/{name}"
                partition_columns = [
                    column for column in partition_by if column in rows.columns
                ]
                write_files(
                    rows, f"{self.path}/{part}", file_format, partition_columns, buckets
                )
            parts = manifest["tables"].get(name, {}).get("parts", [])
            retained_parts = (
                [parts[index] for index in keep_parts]
                if isinstance(keep_parts, Sequence)
                else parts[:keep_parts]
            )
            layout = {
                "format": file_format,
                "buckets": buckets,
                "schema": rows.schema.jsonValue(),
            }
            return {
                "parts": [*(parts if name in appended else retained_parts), part],
                **layout,
            }

        table_entries = run_concurrently(
            self.spark,
            *(partial(write_table, name, rows) for name, rows in tables.items()),
        )
        new_manifest = {
            "number": commit_number,
            "note": {**manifest["note"], **(note or {})},
            "tables": ({} if exclusive else manifest["tables"])
            | dict(zip(tables, table_entries)),
        }
        self._manifest_file(commit_number).create_text(json.dumps(new_manifest))

    def superseded(self) -> list[str]:
        """List unreferenced subfolders of completed or abandoned commits, for a retention policy to expire."""
        manifest = self._manifest()
        referenced = {
            part.split("/")[0]
            for table in manifest["tables"].values()
            for part in table["parts"]
        }
        matches = filter(
            None,
            map(
                _SUBFOLDER_PATTERN.fullmatch, HadoopPath(self.spark, self.path).names()
            ),
        )
        candidates = [
            match[0] for match in matches if int(match["number"]) <= manifest["number"]
        ]
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def _manifest(self) -> dict:
        """Return the latest manifest. Numbers are contiguous, so exponential search avoids a directory listing."""
        number, step = self._last_seen["number"], 1
        while step:
            exists = self._manifest_file(number + step).exists()
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        if number != self._last_seen["number"]:
            self._last_seen = json.loads(self._manifest_file(number).read_text())
        return self._last_seen

    def _manifest_file(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{number:012d}.json")

    def _table(self, name: str) -> dict:
        tables = self._manifest()["tables"]
        if name not in tables:
            raise FileNotFoundError(
                f"No complete table {name!r} has been written to {self.path}"
            )
        return tables[name]

    def _locations(self, table: dict | None) -> list[str]:
        return [f"{self.path}/{part}" for part in table["parts"]] if table else []


def _new_subfolder_name(number: int) -> str:
    return f"v{number:06d}-{uuid4().hex[:8]}"
