"""Parsing of release feeds: RSS documents that announce the published version of an export."""

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.dates import rss_date_to_version, version_to_timestamp


def feed_versions(checks_df: DataFrame) -> DataFrame:
    """Replace each check's `rss` column with its `item_count` and the version announced by its last item.

    The version is returned both as the `published_at` timestamp and as the `version_text` recorded in the load log.
    The last item is used even if an earlier one is newer. Supports streaming DataFrames.
    """

    # Use a UDF because Spark's xpath functions fail the whole job on truncated XML, which is common in downloads.
    @F.arrow_udf("item_count int, last_date string")
    def read_items(documents: pa.Array) -> pa.Array:
        def parse_feed(rss: str | None) -> tuple[int, str | None] | None:
            try:
                items = list(ElementTree.fromstring(rss or "").iter("item"))
            except ElementTree.ParseError:
                return None
            return len(items), items[-1].findtext("pubDate") if items else None

        result_type = pa.struct(
            [("item_count", pa.int32()), ("last_date", pa.string())]
        )
        return pa.array([parse_feed(rss) for rss in documents.to_pylist()], result_type)

    # Exploding a single-element array blocks predicate pushdown, which would otherwise parse each document twice.
    return (
        checks_df.select("*", F.inline_outer(F.array(read_items("rss"))))
        .withColumn("version_text", rss_date_to_version(F.col("last_date")))
        .withColumn("published_at", version_to_timestamp(F.col("version_text")))
        .drop("rss", "last_date")
    )
