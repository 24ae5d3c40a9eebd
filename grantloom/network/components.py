"""Connected components of the organisation graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.membership import get_memberships, get_organisations
from grantloom.operators.relational import join_skewed
from grantloom.scratch import IterationCheckpoint, materialise


def collaboration_components(participations: DataFrame) -> DataFrame:
    """Return the id (lowest member id) and size of each organisation's connected component in the partner graph."""
    roots = connect_by_shared_columns(get_memberships(participations), ["project_id"])
    labelled = materialise(
        get_organisations(participations)
        .join(roots, "organisation_id", "left")
        .select(
            "organisation_id",
            F.coalesce("root_id", "organisation_id").alias("component_id"),
        )
    )
    return join_skewed(
        labelled,
        labelled.groupBy("component_id").agg(F.count("*").alias("component_size")),
        "component_id",
    )


def connect_by_shared_columns(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Link organisations whose rows match on `key_cols`, and map each to the lowest id in its component.

    Returns `organisation_id` and `root_id`, with no rows for the roots themselves.
    """
    centres = df.groupBy(*key_cols).agg(F.min("organisation_id").alias("centre"))
    star_edges = join_skewed(df, centres, key_cols).select("organisation_id", "centre")
    return find_component_roots(star_edges).toDF("organisation_id", "root_id")


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the lowest node in its connected component.

    Roots themselves have no row. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and a path collapses to
    a star in a logarithmic number of steps.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    ordered = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    checkpoint = IterationCheckpoint()
    edges = checkpoint.advance(
        ordered.filter(high != low).distinct().withColumn("moved", F.lit(True))
    )

    while not edges.filter("moved").isEmpty():
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller.
        large_star = join_skewed(
            edges, _find_min_neighbours(edges, "low"), "low", "left"
        ).select(
            high,
            F.coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        # Small-star: connect each node and its lower neighbours to the minimum of those neighbours.
        edges = checkpoint.advance(
            join_skewed(large_star, _find_min_neighbours(large_star, "high"), "high")
            .groupBy(
                F.when(low == lowest, high).otherwise(low).alias("high"),
                lowest.alias("low"),
            )
            .agg(F.bool_or(F.col("moved") | (low != lowest)).alias("moved"))
        )
    return edges.select(high.alias("node"), low.alias("root"))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
