"""PageRank over partnerships, weighted by the number of shared projects.

In each iteration, members contribute a share of their score to each of their projects, and each receives the
project total minus its own contribution. This is equivalent to sending contributions along every partnership
edge, but needs at most one value per membership.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import (
    STEPS_PER_PLAN,
    get_memberships_with_size,
    get_organisations,
)
from grantloom.network.partners import Partnerships
from grantloom.network.pools import PartitionedGraph
from grantloom.scratch import IterationCheckpoint, materialise


def organisation_pagerank(
    participations: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each organisation's `partner_count` and PageRank `score`. Scores sum to 1."""
    organisations = materialise(get_organisations(participations))
    memberships = get_memberships_with_size(participations).filter(F.col("size") > 1)
    graph = PartitionedGraph(memberships)
    num_nodes = organisations.count()
    # Isolated organisations (those without partners) all have the same score, so it is tracked as a scalar.
    num_isolated = num_nodes - graph.member_count()
    uniform_score = 1 / max(num_nodes, 1)

    checkpoint = IterationCheckpoint()
    isolated_score = uniform_score
    contributions = graph.first_payments(uniform_score)
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * num_isolated * isolated_score
        ) * uniform_score
        contributions = graph.next_payments(contributions, isolated_score, damping)
        if iteration % STEPS_PER_PLAN == 0:
            contributions = checkpoint.advance(contributions)
    return (
        organisations.join(
            Partnerships(memberships).partner_counts(), "organisation_id", "left"
        )
        .join(graph.scores(contributions), "organisation_id", "left")
        .fillna({"partner_count": 0, "score": isolated_score})
    )
