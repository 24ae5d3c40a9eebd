"""Recommendations of new consortium partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.communities import community_labels
from grantloom.network.membership import get_memberships_with_size
from grantloom.network.partners import PAIR_LIMIT, Partnerships
from grantloom.network.rosters import (
    RANGE_QUERY_COLUMNS,
    MembershipBitmaps,
    get_first_positions,
)
from grantloom.network.teams import build_partner_pairs
from grantloom.operators.relational import (
    join_skewed,
    top_per_key,
    union_all,
    with_position,
)
from grantloom.scratch import materialise
from grantloom.session import measured_broadcasts

_PAIR_KEYS = ["organisation_id", "partner_id"]


def recommend_partners(
    participations: DataFrame, count: int = 5, pair_limit: int = PAIR_LIMIT
) -> DataFrame:
    """Return, for each organisation, the top-scoring organisations with which it shares no project yet.

    The score is 1 for being in the same community, plus n/(n+1) for having n projects. Every organisation is a
    candidate: if a community has too few non-partners, the most experienced organisations outside it fill the gap.
    """
    with measured_broadcasts(participations.sparkSession):
        return materialise(
            _build_recommendations(
                get_memberships_with_size(participations), count, pair_limit
            )
        )


def hit_rate(recommendations: DataFrame, later_participations: DataFrame) -> DataFrame:
    """Return one row with the number of recommendations, their distinct partners and the share that later partnered."""
    later_partnerships = Partnerships(get_memberships_with_size(later_participations))
    with_large_projects = later_partnerships.with_giants(
        later_partnerships.with_giants(recommendations, "organisation_id", "ours"),
        "partner_id",
        "theirs",
    )
    is_hit = F.col("shared_projects").isNotNull() | F.arrays_overlap("ours", "theirs")
    report = with_large_projects.join(later_partnerships.pairs, _PAIR_KEYS, "left").agg(
        F.count("*").alias("suggestions"),
        F.count_distinct("partner_id").alias("distinct_partners"),
        F.avg(is_hit.cast("int")).alias("hit_share"),
    )
    with measured_broadcasts(recommendations.sparkSession):
        return materialise(report)


def _build_recommendations(
    members: DataFrame, count: int, pair_limit: int
) -> DataFrame:
    partnerships = Partnerships(members, pair_limit)
    small_project_members = members.filter(F.col("size") <= pair_limit)
    experience_scores = members.groupBy("organisation_id").agg(
        (F.count("*") / (F.count("*") + 1)).alias("score")
    )
    communities = community_labels(members, iterations=1)
    profiles = experience_scores.join(communities, "organisation_id", "left")
    profiles = materialise(
        partnerships.with_giants(profiles, "organisation_id", "giants")
    )

    score_order = [F.desc("score"), "organisation_id"]
    by_community = with_position(
        profiles.filter(F.col("community").isNotNull()), [], ["community", *score_order]
    )
    community_ranges = by_community.groupBy("community").agg(
        F.min("position"), F.max("position") + 1
    )
    community_ranking = materialise(
        join_skewed(
            by_community,
            community_ranges.toDF("community", "start", "end"),
            "community",
        )
    )
    community_partners = build_partner_pairs(
        materialise(join_skewed(small_project_members, communities, "organisation_id")),
        ["project_id", "community"],
    )
    community_candidates = materialise(
        _find_top_non_partners(
            community_ranking,
            community_ranking,
            community_partners,
            count,
            partnerships.has_giants,
        )
    )

    global_ranking = with_position(profiles, [], score_order).withColumns(
        {"start": F.lit(0), "end": F.col("group_size")}
    )
    fallback_orgs = materialise(
        global_ranking.join(
            community_candidates.filter(F.col("place") == count),
            "organisation_id",
            "left_anti",
        )
    )
    global_partners = build_partner_pairs(
        small_project_members, ["project_id"], fallback_orgs
    )
    fallback_candidates = _find_top_non_partners(
        fallback_orgs, global_ranking, global_partners, count, partnerships.has_giants
    )
    candidates = union_all(
        [
            community_candidates.withColumn("score", F.col("score") + 1),
            fallback_candidates,
        ]
    )
    return _best(
        candidates.groupBy(*_PAIR_KEYS).agg(F.max("score").alias("score")), count
    )


def _find_top_non_partners(
    query_orgs: DataFrame,
    ranking: DataFrame,
    partners: DataFrame,
    count: int,
    has_large_projects: bool,
) -> DataFrame:
    """Return each query organisation's top `count` non-partners among the ranking positions in [`start`, `end`).

    Members of its large projects are excluded using bitmaps. Of the remaining entries it reads only `count`, plus
    one for itself and one for each of its small-project `partners` in that range, so no top candidate is missed.
    """
    ranked_entries = ranking.select(
        "position", F.col("organisation_id").alias("partner_id"), "score"
    )
    partners = materialise(partners.select(*_PAIR_KEYS))
    partner_counts = partners.groupBy("organisation_id").count()
    fetch_limit = F.coalesce("count", F.lit(0)) + count + 1
    queries = query_orgs.join(partner_counts, "organisation_id", "left").withColumn(
        "wanted", fetch_limit
    )
    queries = materialise(queries.select("organisation_id", *RANGE_QUERY_COLUMNS))
    positions = get_first_positions(queries.filter(F.size("giants") == 0))
    if has_large_projects:
        non_members = MembershipBitmaps(ranking).first_outsiders(
            queries.filter(F.size("giants") > 0).select(*RANGE_QUERY_COLUMNS).distinct()
        )
        positions = positions.unionByName(
            join_skewed(queries, non_members, RANGE_QUERY_COLUMNS)
        )
    candidates = join_skewed(
        positions.select("organisation_id", "position"), ranked_entries, "position"
    )
    return _best(
        candidates.filter("organisation_id != partner_id").join(
            partners, _PAIR_KEYS, "left_anti"
        ),
        count,
    )


def _best(candidates: DataFrame, count: int) -> DataFrame:
    top_candidates = top_per_key(
        candidates, ["organisation_id"], [F.desc("score"), "partner_id"], count
    )
    return top_candidates.select("organisation_id", "place", "partner_id", "score")
