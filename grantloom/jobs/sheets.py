"""Export the reports and the catalogue as CSV sheets for spreadsheet users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.jobs.country_reports import ReportStyle, build_reports
from grantloom.operators import reports
from grantloom.operators.catalogue import calls_catalogue, select_published_columns
from grantloom.operators.headings import with_headings
from grantloom.operators.relational import union_all, with_position
from grantloom.scratch import staged
from grantloom.sinks.folder import OutputFolder
from grantloom.sources.tables import Tables

CATALOGUE_SHEET = "Sheet1"

# Maps each sheet to its (entity id column, label column).
_SUBJECT_COLUMNS = {
    reports.PARTICIPATION_REPORT: ("pic", "title"),
    reports.ORGANISATION_REPORT: ("pic", "org_name"),
    reports.PROJECT_REPORT: ("project_id", "project_acronym"),
    reports.COUNTRY_REPORT: (None, "country"),
    CATALOGUE_SHEET: ("ccm2_id", "topic_id"),
}


def write_sheets(tables: Tables, tokens: Sequence[str], output: str) -> OutputFolder:
    """Overwrite the five sheets under `output`. An invalid token raises ValueError before anything is written.

    Sheets omit internal metadata columns. Reading a sheet's files in name order yields its rows in first-seen order.
    """
    inputs = (
        tables.selected(tokens),
        tables.curated(),
        tables["projects"],
        tables["countries"],
    )
    topics_df = select_published_columns(
        calls_catalogue(tables["feed_topics"]),
        tables["call_clusters"],
        after=("row_id",),
    )
    sheets = build_reports(*inputs, ReportStyle("csv"))
    sheets[CATALOGUE_SHEET] = with_headings(topics_df.orderBy("row_id").drop("row_id"))
    folder = OutputFolder(tables.spark, output)
    folder.commit(sheets, exclusive=True, file_format="csv")
    return folder


def read_sheet_rows(folder: OutputFolder) -> DataFrame:
    """Read the sheets back and return each row's position as written, column count, entity id and label."""

    def read_sheet(sheet: str, id_col: str | None, label_col: str) -> DataFrame:
        sheet_df = folder.read(sheet)
        return sheet_df.select(
            F.lit(sheet).alias("sheet"),
            # Multiline CSV files are not splittable, so a single task reads each file's rows in order.
            F.struct("_metadata.file_name", F.monotonically_increasing_id()).alias(
                "place"
            ),
            F.lit(len(sheet_df.columns)).alias("column_count"),
            (F.col(id_col) if id_col else F.lit(None).cast("bigint")).alias(
                "entity_id"
            ),
            F.nullif(label_col, F.lit("")).alias("label"),
        )

    with staged(
        union_all(
            read_sheet(sheet, *columns) for sheet, columns in _SUBJECT_COLUMNS.items()
        )
    ) as rows_df:
        numbered_df = with_position(rows_df, ["sheet"], ["place"])
    return numbered_df.select("sheet", "position", "column_count", "entity_id", "label")
