"""Approximate k-hop neighbourhood size of each organisation in the partner network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import get_memberships, get_organisations
from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise

# 2**10 registers: about 600 bytes per sketch, with a standard error of 3 %.
SKETCH_BITS = 10


def approx_partner_reach(participations: DataFrame, steps: int = 2) -> DataFrame:
    """Estimate the number of organisations within `steps` hops of each organisation, including itself.

    HyperLogLog sketches are propagated from projects to members and back, so no exact set of organisations is stored.
    """
    members = materialise(get_memberships(participations))
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    project_sketches = members.groupBy("project_id").agg(
        F.hll_sketch_agg("organisation_id", SKETCH_BITS).alias("sketch")
    )
    for _ in range(steps - 1):
        org_sketches = (
            join_skewed(members, project_sketches, "project_id")
            .groupBy("organisation_id")
            .agg(merged_sketch)
        )
        project_sketches = (
            join_skewed(members, org_sketches, "organisation_id")
            .groupBy("project_id")
            .agg(merged_sketch)
        )
    reach = (
        join_skewed(members, project_sketches, "project_id")
        .groupBy("organisation_id")
        .agg(
            F.count("*").alias("project_count"),
            F.hll_sketch_estimate(merged_sketch).alias("reach_estimate"),
        )
    )
    all_organisations = get_organisations(participations).join(
        reach, "organisation_id", "left"
    )
    return all_organisations.fillna({"project_count": 0, "reach_estimate": 1})
