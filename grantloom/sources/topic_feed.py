"""The topic feed: JSON pages of the form {"fundingData": {"GrantTenderObj": [topic, ...]}}."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from grantloom.functions.variants import variant_to_array, whole_number
from grantloom.operators.relational import repartition_small_input
from grantloom.schemas import TABLES

# Maps a topic's JSON keys, spelled exactly as in the feed, to output column names.
FEED_KEYS = {
    "ccm2Id": "ccm2_id",
    "identifier": "topic_identifier",
    "title": "title",
    "callIdentifier": "call_identifier",
    "callTitle": "call_title",
    "plannedOpeningDateLong": "planned_opening_ms",
    "publicationDateLong": "publication_ms",
    "deadlineDatesLong": "deadlines_ms",
    "programmeDivision": "programme_division",
    "topicActions": "topic_actions",
    "status": "status",
    "sumbissionProcedure": "submission_procedure",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_pages(documents_df: DataFrame) -> DataFrame:
    """Return one row per document with either its `topics` as VARIANT values or a failure `reason`.

    Spark's JSON parser returns partial results on error and ignores trailing content after a complete value.
    Each body is therefore parsed twice, once as an object field and once as an array element. Both parses get
    past the body only if it is exactly one complete JSON value. Supports streaming DataFrames.

    Duplicate keys in an object resolve to the last value. This requires a session config that Spark reads at
    execution time, so this function enables it and does not restore it.
    """
    documents_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = "page struct<fundingData:struct<GrantTenderObj:array<variant>>>, complete boolean"
    envelope = F.concat(F.lit('{"page":'), "body", F.lit(',"complete":true}'))
    is_single_element = (
        F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    )
    parsed = F.struct(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS).alias("field"),
        is_single_element.alias("element"),
    )
    topics = F.col("field.page.fundingData.GrantTenderObj")
    reason = (
        F.when(F.col("body").isNull(), "no body")
        .when(
            ~F.coalesce(F.col("field.complete") & F.col("element"), F.lit(False)),
            "not complete JSON",
        )
        .when(topics.isNull(), "no list of topics")
    )
    # Exploding a single-element array blocks predicate pushdown, which would otherwise repeat the parsing.
    return (
        repartition_small_input(documents_df)
        .select("*", F.inline_outer(F.array(parsed)))
        .select(
            "doc_id",
            "polled_at",
            F.when(reason.isNull(), topics).alias("topics"),
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("body")).alias("body"),
        )
    )


def parse_pages(documents_df: DataFrame) -> DataFrame:
    """Apply `split_pages` and cast the topics to typed structs. All fields of a non-object topic are null.

    Numeric, array and struct fields are null on a type mismatch, whereas string fields accept any value.
    """
    topic_schema = StructType.fromDDL(TABLES["feed_topics"])

    def cast_topic(topic: Column) -> Column:
        return F.struct(
            *(
                _extract_field(topic, key, topic_schema[name].dataType).alias(key)
                for key, name in FEED_KEYS.items()
            )
        )

    return split_pages(documents_df).withColumn(
        "topics", F.transform("topics", cast_topic)
    )


def explode_page_topics(pages_df: DataFrame) -> DataFrame:
    """Explode the output of `parse_pages` into one row per topic, with its `position` on the page."""
    exploded_df = pages_df.select(
        "doc_id", "polled_at", F.posexplode("topics").alias("position", "topic")
    )
    return exploded_df.select(
        "doc_id",
        "position",
        "polled_at",
        *(F.col("topic")[key].alias(name) for key, name in FEED_KEYS.items()),
    )


def filter_unreadable_pages(pages_df: DataFrame) -> DataFrame:
    """Return the documents from `parse_pages` to quarantine, with their raw body and failure reason."""
    return pages_df.filter(F.col("reason").isNotNull()).drop("topics")


def read_topic_feed(documents_df: DataFrame) -> DataFrame:
    """Return the topics of all readable documents in the format the catalogue expects."""
    return with_feed_row_id(explode_page_topics(parse_pages(documents_df)))


def with_feed_row_id(topics_df: DataFrame) -> DataFrame:
    """Add a `row_id` tie-breaker that orders listings by page, then by position."""
    return topics_df.withColumn("row_id", F.struct("doc_id", "position"))


def poll_label(polled_at: Column) -> Column:
    """Return a poll's label for paths and commit metadata: epoch microseconds, which are time zone independent."""
    return F.unix_micros(polled_at)


def _extract_field(topic: Column, key: str, data_type: DataType) -> Column:
    value = F.try_variant_get(topic, f"$.{key}", "variant")
    type_name = data_type.simpleString()
    if type_name == "bigint":
        return whole_number(value)
    if type_name == "array<bigint>":
        return F.transform(variant_to_array(value), whole_number)
    return F.try_variant_get(topic, f"$.{key}", type_name)
