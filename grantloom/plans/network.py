"""Graph analytics on the project collaboration network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.jobs.models import publish_with_report
from grantloom.network import (
    communities,
    components,
    core,
    distance,
    pagerank,
    reach,
    recommendations,
    similarity,
)
from grantloom.network.membership import get_memberships_with_size
from grantloom.network.partners import Partnerships
from grantloom.schemas import PROGRAMMES
from grantloom.scratch import new_scratch_path
from grantloom.sources.tables import Tables


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's five most frequent partners and its total partner count."""
    return Partnerships(
        get_memberships_with_size(Tables(spark, data_dir)["participations"])
    ).top_partners()


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of organisations linked by shared projects."""
    return components.collaboration_components(
        Tables(spark, data_dir)["participations"]
    )


def organisation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's PageRank in the collaboration graph."""
    return pagerank.organisation_pagerank(Tables(spark, data_dir)["participations"])


def approx_partner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of organisations within two hops of each organisation."""
    return reach.approx_partner_reach(Tables(spark, data_dir)["participations"])


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core in which every organisation has at least 20 partners that are also in the core."""
    return core.collaboration_core(Tables(spark, data_dir)["participations"])


def partner_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's shortest-path distance to any organisation in the home country."""
    return distance.partner_distance(Tables(spark, data_dir)["participations"])


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of organisations that collaborate repeatedly."""
    return communities.collaboration_communities(
        Tables(spark, data_dir)["participations"]
    )


def similar_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of organisations that share at least half of their projects, such as affiliates."""
    return similarity.similar_organisations(Tables(spark, data_dir)["participations"])


def recommend_partners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five new partners per organisation from earlier programmes; evaluate the hit rate on the latest."""
    participations_df = Tables(spark, data_dir)["participations"]
    *train_programmes, test_programme = PROGRAMMES
    train_df, test_df = (
        participations_df.filter(F.col("programme").isin(names))
        for names in (train_programmes, [test_programme])
    )
    return publish_with_report(
        recommendations.recommend_partners(train_df),
        lambda suggestions: recommendations.hit_rate(suggestions, test_df),
        output or new_scratch_path(spark, "partner-suggestions"),
    )
