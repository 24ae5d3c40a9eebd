"""The k-core of the collaboration network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import STEPS_PER_PLAN, get_memberships_with_size
from grantloom.network.partners import PAIR_LIMIT, Partnerships
from grantloom.operators.relational import join_skewed, union_all
from grantloom.scratch import IterationCheckpoint, materialise


def collaboration_core(
    participations: DataFrame, min_partners: int = 20, pair_limit: int = PAIR_LIMIT
) -> DataFrame:
    """Return the largest set of organisations in which each has at least `min_partners` partners within the set.

    Members of a project larger than `min_partners` are anchored: they are always in the core. Only the other
    organisations can be pruned, and each of their memberships produces fewer than `min_partners` edges.
    """
    memberships = get_memberships_with_size(participations)
    anchored = materialise(
        memberships.filter(F.col("size") > min_partners)
        .select("organisation_id")
        .distinct()
    )
    edges = _build_unanchored_edges(
        memberships.filter(F.col("size") <= min_partners), anchored
    )
    core = union_all([anchored, _prune_to_k_core(edges, min_partners)])
    core_memberships = materialise(
        join_skewed(memberships, core, "organisation_id", "left_semi")
    )
    core_degrees = (
        Partnerships(core_memberships, pair_limit)
        .partner_counts()
        .toDF("organisation_id", "core_partners")
    )
    total_degrees = (
        Partnerships(memberships, pair_limit)
        .partner_counts()
        .toDF("organisation_id", "all_partners")
    )
    return core_degrees.join(total_degrees, "organisation_id")


def _build_unanchored_edges(
    small_memberships: DataFrame, anchored: DataFrame
) -> DataFrame:
    """Build the edges of unanchored organisations, each weighted by the number of `partners` it represents.

    Anchored partners are never pruned, so an organisation's edges to them are collapsed into a single self-loop.
    """
    flagged = join_skewed(
        small_memberships,
        anchored.withColumn("anchored", F.lit(True)),
        "organisation_id",
        "left",
    )
    partners = flagged.select(
        "project_id", F.col("organisation_id").alias("partner_id"), "anchored"
    )
    depends_on = F.when(F.col("anchored"), F.col("organisation_id")).otherwise(
        F.col("partner_id")
    )
    return materialise(
        flagged.filter(F.col("anchored").isNull())
        .select("project_id", "organisation_id")
        .join(partners, "project_id")
        .filter(F.col("organisation_id") != F.col("partner_id"))
        .groupBy("organisation_id", depends_on.alias("depends_on"))
        .agg(F.count_distinct("partner_id").alias("partners"))
    )


def _prune_to_k_core(edges: DataFrame, min_partners: int) -> DataFrame:
    """Iteratively remove organisations with fewer than `min_partners` remaining partners until convergence."""

    def check_min_degree(df: DataFrame) -> DataFrame:
        return df.groupBy("organisation_id").agg(
            (F.sum("partners") >= min_partners).alias("stays")
        )

    checkpoint = IterationCheckpoint()
    while not check_min_degree(edges).filter(~F.col("stays")).isEmpty():
        active_edges = edges
        for _ in range(STEPS_PER_PLAN):
            active_nodes = (
                check_min_degree(active_edges).filter("stays").select("organisation_id")
            )
            active_edges = join_skewed(
                edges, active_nodes.toDF("depends_on"), "depends_on"
            )
        edges = checkpoint.advance(
            join_skewed(active_edges, active_nodes, "organisation_id")
        )
    return edges.select("organisation_id").distinct()
