"""Ingest downloaded files into typed tables and quarantine unreadable input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.scratch import staged
from grantloom.session import configured
from grantloom.sinks.folder import OutputFolder
from grantloom.sources import exports, topic_feed

# Rows can be large. By default Parquet buffers 100 rows before checking the page size and reads thousands per batch.
_SINGLE_ROW_BATCH_CONF = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}


def unpack_archives(archives_df: DataFrame, output: str) -> OutputFolder:
    """Write archive members and their binary content to `members`, and unreadable archives to `quarantine`."""
    folder = OutputFolder(archives_df.sparkSession, output)
    is_unreadable = F.col("reason").isNotNull()
    expanded_df = exports.expand_archives(
        archives_df.select(*exports.ARCHIVE_COLUMNS, "content")
    )
    with configured(archives_df.sparkSession, _SINGLE_ROW_BATCH_CONF), staged(
        expanded_df
    ) as members_df:
        folder.commit(
            {
                "members": members_df.filter(~is_unreadable).drop("reason"),
                "quarantine": members_df.filter(is_unreadable).select(
                    *exports.ARCHIVE_COLUMNS, "reason"
                ),
            }
        )
    return folder


def ingest_exports(
    archives_df: DataFrame, layout: exports.SheetLayout, output: str
) -> OutputFolder:
    """Load one workbook per archive into `rows`, partitioned by programme, and write unreadable ones to `quarantine`."""
    folder = OutputFolder(archives_df.sparkSession, output)
    with staged(
        exports.decode_exports(
            archives_df.select(*exports.ARCHIVE_COLUMNS, "content"), [layout]
        )
    ) as decoded_df:
        tables = {
            "rows": exports.extract_sheet_rows(decoded_df, layout),
            "quarantine": exports.find_unreadable_workbooks(decoded_df),
        }
        folder.commit(tables, partition_by=["programme"])
    return folder


def ingest_topic_feed(documents_df: DataFrame, output: str) -> OutputFolder:
    """Write the topics from readable feed pages to `topics`, and unreadable pages to `quarantine`."""
    folder = OutputFolder(documents_df.sparkSession, output)
    with staged(topic_feed.parse_pages(documents_df)) as pages_df:
        folder.commit(
            {
                "topics": topic_feed.explode_page_topics(pages_df),
                "quarantine": topic_feed.filter_unreadable_pages(pages_df),
            }
        )
    return folder
