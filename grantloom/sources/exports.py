"""Readers for export archives: ZIP files containing an organisations workbook and a projects workbook.

The decoders take a DataFrame of files with a binary `content` column and pass its other columns through.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grantloom.functions.dates import parse_sheet_date
from grantloom.functions.numbers import to_amount, to_integer
from grantloom.operators.relational import repartition_small_input
from grantloom.schemas import AMOUNT_TYPE
from grantloom.sources import unpacking

cloudpickle.register_pickle_by_value(unpacking)


@dataclass(frozen=True)
class SheetLayout:
    """A workbook's file name and the mapping from its source headers to output column names and types."""

    workbook: str
    columns: Mapping[str, tuple[str, str]]


ORGANISATION_SHEET = SheetLayout(
    "organization.xlsx",
    {
        "projectID": ("project_id", "bigint"),
        "projectAcronym": ("project_acronym", "string"),
        "organisationID": ("organisation_id", "bigint"),
        "name": ("org_name", "string"),
        "shortName": ("short_name", "string"),
        "country": ("country", "string"),
        "activityType": ("activity_type", "string"),
        "SME": ("sme", "string"),
        "order": ("partner_order", "int"),
        "role": ("partner_role", "string"),
        "ecContribution": ("ec_contribution", AMOUNT_TYPE),
        "netEcContribution": ("net_ec_contribution", AMOUNT_TYPE),
        "totalCost": ("total_cost", AMOUNT_TYPE),
    },
)
PROJECT_SHEET = SheetLayout(
    "project.xlsx",
    {
        "id": ("project_id", "bigint"),
        "title": ("title", "string"),
        "fundingScheme": ("funding_scheme", "string"),
        "subCall": ("sub_call", "string"),
        "ecSignatureDate": ("ec_signature_date", "date"),
        "startDate": ("start_date", "date"),
        "endDate": ("end_date", "date"),
    },
)
EXPORT_SHEETS = (ORGANISATION_SHEET, PROJECT_SHEET)

ARCHIVE_COLUMNS = ("check_id", "source_id", "programme")

_MEMBER_FIELDS = {
    "member_name": "string",
    "entry_path": "string",
    "entry_index": "int",
    "member_bytes": "binary",
    "reason": "string",
}
_ROW_FIELDS = {
    "sheet_row": "int",
    "cells": "array<string>",
    "numeric": "array<boolean>",
}
_STATUS_FIELDS = {
    "status": "string",
    "reason": "string",
    "headers": "array<string>",
    "data_rows": "bigint",
}
_SHEET_FIELDS = {"workbook": "string", **_ROW_FIELDS, **_STATUS_FIELDS}


def expand_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive and member base name. An unreadable archive yields one row with a `reason`."""
    return _decode(archives_df, unpacking.members, _MEMBER_FIELDS).withColumns(
        {
            "size_bytes": F.length("member_bytes").cast("bigint"),
            "sha256": F.sha2("member_bytes", 256),
        }
    )


def decode_exports(
    archives_df: DataFrame, layouts: Sequence[SheetLayout] = EXPORT_SHEETS
) -> DataFrame:
    """Decode each archive once. Split the result with `extract_sheet_rows` and `extract_workbook_statuses`."""
    headers = {layout.workbook: list(layout.columns) for layout in layouts}
    return _decode(
        archives_df, partial(unpacking.archived_workbooks, headers), _SHEET_FIELDS
    )


def decode_workbooks(files_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Decode standalone workbooks into the same format as `decode_exports`."""
    return _decode(
        files_df,
        partial(unpacking.workbook, layout.workbook, list(layout.columns)),
        _SHEET_FIELDS,
    )


def read_workbooks(files_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Read standalone workbooks as typed rows. An unreadable workbook fails the job."""
    decoded_df = decode_workbooks(files_df, layout)
    error = F.raise_error(
        F.concat_ws(
            " ",
            F.lit("Unreadable workbook"),
            *files_df.drop("content").columns,
            "reason",
        )
    )
    validated_sheet_row = F.when(F.col("status") != unpacking.OK, error).otherwise(
        F.col("sheet_row")
    )
    return extract_sheet_rows(
        decoded_df.withColumn("sheet_row", validated_sheet_row), layout
    )


def extract_sheet_rows(
    decoded_df: DataFrame, layout: SheetLayout, null_values: Sequence[str] = ()
) -> DataFrame:
    """Return the typed data rows for one layout. Strings are null only for empty cells and `null_values`."""
    columns = [
        _parse_cell(index, data_type, null_values).alias(name)
        for index, (name, data_type) in enumerate(layout.columns.values())
    ]
    rows_df = decoded_df.where(
        (F.col("workbook") == layout.workbook) & F.col("sheet_row").isNotNull()
    )
    return rows_df.select(
        *decoded_df.drop(*_SHEET_FIELDS).columns, "sheet_row", *columns
    )


def extract_workbook_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per archive and workbook with its `status`, plus a `reason` if the status is not "ok"."""
    return decoded_df.where(F.col("status").isNotNull()).drop(*_ROW_FIELDS)


def find_unreadable_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the workbooks that produced no rows because they, or their archives, are missing or corrupt."""
    return (
        extract_workbook_statuses(decoded_df)
        .where(F.col("status") != unpacking.OK)
        .drop("headers", "data_rows")
    )


def detect_schema_drift(
    decoded_df: DataFrame, layouts: Sequence[SheetLayout] = EXPORT_SHEETS
) -> DataFrame:
    """Return the workbook statuses with the missing and extra headers of each readable workbook."""
    expected_headers = F.coalesce(
        *(
            F.when(F.col("workbook") == layout.workbook, F.lit(list(layout.columns)))
            for layout in layouts
        )
    )
    return extract_workbook_statuses(decoded_df).withColumns(
        {
            "missing_headers": F.sort_array(
                F.array_except(expected_headers, "headers")
            ),
            "extra_headers": F.sort_array(F.array_except("headers", expected_headers)),
        }
    )


def _decode(
    files_df: DataFrame, decoder: unpacking.Decoder, fields: Mapping[str, str]
) -> DataFrame:
    record_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    output_schema = StructType(
        files_df.drop("content").schema.fields + record_schema.fields
    )
    return repartition_small_input(files_df).mapInArrow(
        partial(unpacking.decode_files, decoder, to_arrow_schema(record_schema)),
        output_schema,
    )


def _parse_cell(index: int, data_type: str, null_values: Sequence[str]) -> Column:
    text = F.get("cells", index)
    if null_values:
        text = F.when(~text.isin(list(null_values)), text)
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_sheet_date(text, F.get("numeric", index))
    if data_type == AMOUNT_TYPE:
        return to_amount(text)
    return to_integer(text, data_type)
