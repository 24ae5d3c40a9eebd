"""Clustering and removal of near-duplicate documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import map_column, counts_to_offsets
from grantloom.llm.jaccard.answers import find_links
from grantloom.llm.jaccard.crowds import Crowds, with_common_shingles_last
from grantloom.llm.jaccard.index import find_candidate_family_pairs
from grantloom.llm.jaccard.shingles import (
    SET_SUMMARY_SCHEMA,
    ShingleOrder,
    compute_shingle_sets,
)
from grantloom.llm.text import row_key
from grantloom.llm.verdicts import repeat_rows, split_by_bloom_filter
from grantloom.network.components import find_component_roots
from grantloom.operators.relational import join_skewed, first_per_key
from grantloom.scratch import IterationCheckpoint, materialise, staged
from grantloom.session import configured

# Each step of the join materialises its output, after which its large shuffle files only waste disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return one row per input row, with `n_shingles`, `n_links` and the lowest id in its connected component.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`.
    Texts that are null or contain no words are never linked. Duplicate rows are linked to each other. `component_id`
    is null only if every id in the cluster is null. Long texts are not truncated, extra columns are ignored, and
    empty input produces empty output.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    texts = docs.select(row_key("text").alias("row_key"), "text")
    order, summaries, hot_shingles = _describe(
        texts, ShingleOrder.learn(texts, width, percent)
    )
    first_row = F.min(
        F.struct(F.isnull("row_key.doc_id").alias("nameless"), "row_key")
    ).alias("first")
    grouped_by_set = summaries.filter("size > 0").groupBy(
        "set_id", "family", "size", "oddities"
    )
    sets = materialise(grouped_by_set.agg(F.count("*").alias("copies"), first_row))
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        edges = _find_candidate_links(
            docs.select("doc_id", "text"), sets, order, hot_shingles
        )

    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    roots = find_component_roots(edges.select("set_id", "linked_id")).toDF(
        "set_id", "root"
    )
    linked_sets = (
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "set_id",
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    linked_sets = materialise(linked_sets.filter("n_links > 0"))
    clusters = join_skewed(
        linked_sets,
        linked_sets.groupBy("root").agg(F.min("first")["row_key"].alias("class_key")),
        "root",
    )
    cluster_key = F.coalesce("class_key", "row_key")
    return join_skewed(summaries, clusters, "set_id", "left").select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        cluster_key["doc_id"].alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row_key",
        cluster_key.alias("class_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate `docs` by keeping the row with the lowest id in each cluster. All columns are preserved."""
    copy_counts = cluster_near_duplicates(docs, width, percent).selectExpr(
        "row_key", "int(row_key = class_key) AS copies"
    )
    return repeat_rows(docs, row_key("text"), copy_counts, most=1)


def _describe(
    texts: DataFrame, order: ShingleOrder
) -> tuple[ShingleOrder, DataFrame, Crowds]:
    """Summarise each shingle set. If common shingles skew the prefixes, order them last and recompute once."""
    checkpoint = IterationCheckpoint()
    summaries = checkpoint.advance(
        map_column(texts, "text", SET_SUMMARY_SCHEMA, order.describe)
    )
    if (hot_shingles := Crowds.of(summaries)).tiles:
        order = with_common_shingles_last(order, summaries)
        summaries = checkpoint.advance(
            map_column(texts, "text", SET_SUMMARY_SCHEMA, order.describe)
        )
        hot_shingles = Crowds.of(summaries)
    return order, summaries, hot_shingles


def _find_candidate_links(
    texts: DataFrame, sets: DataFrame, order: ShingleOrder, hot_shingles: Crowds
) -> DataFrame:
    """Find candidate family pairs and verify them, recomputing shingle sets only for those families."""
    width = order.width

    def compute_shingle_arrays(text_batch: pa.Array) -> list[pa.Array]:
        shingle_sets = compute_shingle_sets(text_batch, width)
        return [
            pa.ListArray.from_arrays(
                counts_to_offsets([len(shingles) for shingles in shingle_sets]),
                np.concatenate(shingle_sets),
            )
        ]

    (total_shingles,) = sets.agg(F.sum("size")).first()
    leader = F.min(F.struct("oddities", "set_id"))["set_id"].alias("leader")
    families = sets.groupBy("family").agg(F.count("*").alias("sets"), leader)
    self_pairs = families.filter("sets > 1").select("family", "family")
    with staged(
        find_candidate_family_pairs(
            texts, order, hot_shingles, total_shingles or 0
        ).union(self_pairs)
    ) as pairs:
        endpoints = pairs.select(
            F.explode(F.array("family", "other")), F.expr("family != other")
        ).toDF("family", "related")
        candidate_families = endpoints.groupBy("family").agg(
            F.bool_or("related").alias("related")
        )
        candidate_sets = materialise(
            join_skewed(
                sets, families.join(candidate_families, "family"), "family"
            ).select(
                "first.row_key",
                "family",
                "set_id",
                F.expr("set_id = leader AS leads"),
                "related",
                "size",
                "copies",
            )
        )
        prefiltered = split_by_bloom_filter(texts, row_key("text"), candidate_sets)[
            0
        ].select("row_key", "doc.text")
        candidate_texts = (
            first_per_key(prefiltered, ["row_key"], ["row_key"])
            .join(candidate_sets.hint("merge"), "row_key")
            .drop("row_key")
        )
        with staged(
            map_column(
                candidate_texts,
                "text",
                "shingles array<bigint>",
                compute_shingle_arrays,
            )
        ) as shingled:
            return find_links(shingled, pairs, order.percent)
