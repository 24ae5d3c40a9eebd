"""Shortest-path distance from each organisation to the organisations of a home country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import (
    STEPS_PER_PLAN,
    get_memberships,
    get_organisations,
)
from grantloom.operators.countries import HOME_COUNTRY, filter_countries
from grantloom.operators.relational import join_skewed, union_all
from grantloom.scratch import IterationCheckpoint, materialise


def partner_distance(
    participations: DataFrame, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return each organisation's `hops` to the nearest home organisation and its `nearest_id` (lowest id on ties).

    Runs a multi-source breadth-first search from all home organisations, a few hops per round. After each round,
    visited organisations behind the frontier are pruned, which keeps long, narrow paths cheap. Both columns are
    null for unreachable organisations.
    """
    hops, depth = F.col("hops"), 0
    memberships = get_memberships(participations)
    sources = get_organisations(filter_countries(participations, [home_country]))
    frontier = materialise(
        sources.withColumns({"hops": F.lit(0), "nearest_id": F.col("organisation_id")})
    )
    visited = [frontier]
    checkpoint = IterationCheckpoint()
    while not frontier.isEmpty():
        memberships = checkpoint.advance(memberships)
        reached = frontier
        for _ in range(STEPS_PER_PLAN):
            projects = _select_shortest_routes(
                join_skewed(memberships, reached, "organisation_id"), "project_id"
            )
            candidates = join_skewed(memberships, projects, "project_id").withColumn(
                "hops", hops + 1
            )
            reached = _select_shortest_routes(
                union_all([frontier, candidates]), "organisation_id"
            )
        reached = materialise(reached)
        visited.append(reached.filter(hops > depth))
        depth += STEPS_PER_PLAN
        frontier = reached.filter(hops == depth)
        memberships = memberships.join(
            reached.filter(hops < depth), "organisation_id", "left_anti"
        )
    return get_organisations(participations).join(
        union_all(visited), "organisation_id", "left"
    )


def _select_shortest_routes(routes: DataFrame, key: str) -> DataFrame:
    return (
        routes.groupBy(key)
        .agg(F.min(F.struct("hops", "nearest_id")).alias("route"))
        .select(key, "route.*")
    )
