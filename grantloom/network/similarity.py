"""Find organisations with similar project portfolios.

This is an exact similarity join with prefix filtering, after Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008). Portfolios are ordered from the smallest consortium to the largest. The
first common project of two similar portfolios must occur while both still have enough projects remaining.
If that project is very large, the join key also includes their second common project, so that membership
of one such project alone never produces a candidate pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import get_memberships_with_size
from grantloom.network.partners import PAIR_LIMIT
from grantloom.operators.relational import union_all, with_position

# Keeps floating-point error from tightening a bound. Candidates are verified exactly afterwards.
_EPSILON = 1e-6


def similar_organisations(
    participations: DataFrame,
    threshold: float = 0.5,
    min_projects: int = 3,
    pair_limit: int = PAIR_LIMIT,
) -> DataFrame:
    """Return all pairs whose project portfolios have a Jaccard similarity of at least `threshold`."""
    members = with_position(
        get_memberships_with_size(participations),
        ["organisation_id"],
        ["size", "project_id"],
    )
    portfolios = members.select("organisation_id", "project_id")
    overlap = F.col("shared_projects")
    return (
        _find_candidate_pairs(
            _build_prefix_index(members, threshold, min_projects, pair_limit), threshold
        )
        .join(portfolios.toDF("smaller", "project_id"), "smaller")
        .join(
            portfolios.toDF("larger", "project_id"),
            ["larger", "project_id"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "both_sizes")
        .agg(F.count("*").alias("shared_projects"))
        .select(
            F.least("smaller", "larger").alias("organisation_a"),
            F.greatest("smaller", "larger").alias("organisation_b"),
            overlap,
            (overlap / (F.col("both_sizes") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _build_prefix_index(
    members: DataFrame, threshold: float, min_projects: int, pair_limit: int
) -> DataFrame:
    """Return each portfolio's join keys (`place`), with an upper bound (`left`) on the overlap from a first match there."""
    entries = (
        members.withColumnRenamed("group_size", "projects")
        .filter((F.col("size") > 1) & (F.col("projects") >= min_projects))
        .withColumn("left", F.col("projects") - F.col("position"))
    )
    is_large = F.col("size") > pair_limit
    min_overlap = F.col("projects") * threshold - _EPSILON
    single_key_entries = entries.filter(~is_large | (min_overlap <= 1)).withColumn(
        "second_id", F.col("project_id")
    )
    second_projects = entries.filter(is_large & (F.col("left") + 1 >= min_overlap))
    composite_key_entries = (
        entries.filter(is_large & (F.col("left") >= min_overlap))
        .join(
            second_projects.selectExpr(
                "organisation_id", "project_id AS second_id", "left AS later"
            ),
            "organisation_id",
        )
        .filter("later < left")
        .withColumn("left", F.col("later") + 1)
    )
    join_key = F.struct("project_id", "second_id").alias("place")
    return union_all([single_key_entries, composite_key_entries]).select(
        join_key, "organisation_id", "projects", "left"
    )


def _find_candidate_pairs(prefix_index: DataFrame, threshold: float) -> DataFrame:
    """Return the (`smaller`, `larger`) portfolio pairs that pass the prefix and positional filters."""

    def select_prefix(side: str, min_remaining_ratio: float) -> DataFrame:
        prefix = prefix_index.filter(
            F.col("left") + _EPSILON >= F.col("projects") * min_remaining_ratio
        )
        return prefix.toDF("place", side, f"{side}_projects", f"{side}_left")

    # The overlap of two similar portfolios is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold)
    combined_size = F.col("smaller_projects") + F.col("larger_projects")
    return (
        select_prefix("smaller", 2 * min_overlap_ratio)
        .join(select_prefix("larger", threshold), "place")
        .filter(
            F.array("smaller_projects", "smaller")
            < F.array("larger_projects", "larger")
        )
        .filter(
            F.least("smaller_left", "larger_left") + _EPSILON
            >= combined_size * min_overlap_ratio
        )
        .select("smaller", "larger", combined_size.alias("both_sizes"))
        .distinct()
    )
