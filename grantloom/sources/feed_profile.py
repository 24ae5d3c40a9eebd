"""Schema profiling for the raw topic feed, including keys and types that the declared schema would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.variants import variant_to_map, extract_typed_paths
from grantloom.operators.relational import join_null_safe
from grantloom.scratch import materialise
from grantloom.sources.topic_feed import FEED_KEYS, split_pages


def profile_json_keys(documents_df: DataFrame) -> DataFrame:
    """Return the topic count, topic share and first document ID per poll, `key_path` and `json_type`.

    Paths separate keys with "." and mark array elements with "[]". An expected key missing from a topic gets the
    type "absent", and a non-object topic is missing all of them. Topics have few distinct shapes (sets of typed
    paths), so they are pre-aggregated by shape before the paths are exploded.
    """
    topic = F.col("topic")
    missing_keys = F.array_except(
        F.lit(list(FEED_KEYS)), F.coalesce(F.map_keys(variant_to_map(topic)), F.array())
    )
    absent_paths = F.transform(
        missing_keys,
        lambda key: F.struct(key.alias("key_path"), F.lit("absent").alias("json_type")),
    )
    topics_df = split_pages(documents_df).select(
        "doc_id", "polled_at", F.explode("topics").alias("topic")
    )
    shape_counts_df = materialise(
        topics_df.groupBy(
            "polled_at",
            F.concat(extract_typed_paths(topic), absent_paths).alias("shape"),
        ).agg(F.count("*").alias("topics"), F.min("doc_id").alias("doc_id"))
    )
    path_counts_df = (
        shape_counts_df.select("*", F.inline("shape"))
        .groupBy("polled_at", "key_path", "json_type")
        .agg(
            F.sum("topics").alias("topic_count"), F.min("doc_id").alias("first_doc_id")
        )
    )
    poll_totals_df = shape_counts_df.groupBy("polled_at").agg(
        F.sum("topics").alias("all_topics")
    )
    topic_share = (F.col("topic_count") / F.col("all_topics")).alias("topic_share")
    return join_null_safe(path_counts_df, poll_totals_df, ["polled_at"]).select(
        *path_counts_df.columns[:-1], topic_share, "first_doc_id"
    )
