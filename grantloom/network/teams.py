"""Generate the pairs within teams of bounded size, keeping the work per task independent of the network's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed, estimate_num_partitions
from grantloom.scratch import materialise

# An organisation with more pairs than this is treated as a hub (a skewed key).
HUB_PAIRS = 100_000


def build_partner_pairs(
    members: DataFrame, team_keys: Sequence[str], query_orgs: DataFrame | None = None
) -> DataFrame:
    """Pair each organisation, or only `query_orgs`, with every `partner_id` in its teams and count `shared_projects`.

    A team is a group of at most `size` rows of `members` with equal `team_keys`. Teams are shuffled to an organisation's
    task as arrays and only exploded into pairs there. A hub's pairs are spread over all tasks instead, to avoid skew.
    """
    org_id = F.col("organisation_id")
    hub_partner = F.col("single")
    is_queried = F.lit(True)
    if query_orgs is not None:
        members = join_skewed(
            members,
            query_orgs.select(org_id, is_queried.alias("asks")),
            "organisation_id",
            "left",
        )
        is_queried = F.col("asks")
    (total_pairs,) = members.filter(is_queried).agg(F.sum("size")).first()
    pair_counts = (
        members.filter(is_queried).groupBy(org_id).agg(F.sum("size").alias("load"))
    )
    hubs = materialise(pair_counts.filter(F.col("load") > HUB_PAIRS))
    agg_exprs = F.collect_list(F.when(is_queried, org_id)).alias(
        "askers"
    ), F.collect_list(org_id).alias("team")
    return (
        materialise(members.groupBy(*team_keys).agg(*agg_exprs).drop(*team_keys))
        .select(F.explode("askers").alias("organisation_id"), "team")
        .join(F.broadcast(hubs), "organisation_id", "left")
        .withColumn(
            "single", F.explode_outer(F.when(F.col("load").isNotNull(), F.col("team")))
        )
        .filter(~hub_partner.eqNullSafe(org_id))
        .select(
            org_id,
            hub_partner,
            F.when(hub_partner.isNull(), F.col("team")).alias("team"),
        )
        .repartition(
            estimate_num_partitions(members.sparkSession, total_pairs),
            org_id,
            hub_partner,
        )
        .select(
            org_id,
            hub_partner,
            F.explode(F.coalesce("team", F.array(hub_partner))).alias("partner_id"),
        )
        .filter(org_id != F.col("partner_id"))
        .groupBy(org_id, hub_partner, "partner_id")
        .agg(F.count("*").alias("shared_projects"))
        .drop("single")
    )
