"""Outreach reports for national support offices: newcomers, foreign partners and expiring grants."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import count_distinct_projects, positive_funding
from grantloom.functions.numbers import safe_ratio
from grantloom.operators.bloom import bloom_semi_join
from grantloom.operators.countries import filter_countries
from grantloom.operators.curation import get_project_coordinators, unique_projects
from grantloom.operators.relational import join_skewed
from grantloom.schemas import COORDINATOR_ROLE


def newcomers_by_year(participations: DataFrame, projects: DataFrame) -> DataFrame:
    """Count first-time grant recipients per country and year, and how many of them signed another grant later.

    Each organisation is attributed to the country of its first grant.
    """
    signature_dates = (
        unique_projects(projects).select("project_id", "ec_signature_date").dropna()
    )
    has_later_grant = F.col("last_signature") > F.col("first.ec_signature_date")
    return (
        join_skewed(
            participations.filter(F.col("organisation_id").isNotNull()),
            signature_dates,
            "project_id",
        )
        .groupBy("organisation_id")
        .agg(
            F.min(F.struct("ec_signature_date", "row_id", "country", "sme")).alias(
                "first"
            ),
            F.max("ec_signature_date").alias("last_signature"),
        )
        .groupBy("first.country", F.year("first.ec_signature_date").alias("first_year"))
        .agg(
            F.count("*").alias("newcomer_count"),
            F.count_if(F.col("first.sme") == "true").alias("sme_count"),
            F.count_if(has_later_grant).alias("returned_count"),
        )
    )


def foreign_coordinators(
    participations: DataFrame, country_codes: Sequence[str]
) -> DataFrame:
    """Aggregate the projects, partners and funding of `country_codes` by foreign coordinator."""
    coordinators = (
        get_project_coordinators(participations)
        .filter(
            F.col("organisation_id").isNotNull()
            & ~F.col("country").isin(list(country_codes))
        )
        .withColumn("lead", F.struct("row_id", "org_name", "country"))
        .select("project_id", F.col("organisation_id").alias("coordinator_id"), "lead")
    )
    return (
        join_skewed(
            filter_countries(participations, country_codes), coordinators, "project_id"
        )
        .groupBy("coordinator_id")
        .agg(
            F.min("lead").alias("lead"),
            count_distinct_projects().alias("project_count"),
            F.count_distinct("organisation_id").alias("partner_count"),
            positive_funding().alias("funding"),
        )
        .select(
            "coordinator_id",
            "lead.org_name",
            "lead.country",
            "project_count",
            "partner_count",
            "funding",
        )
    )


def foreign_partners(
    participations: DataFrame, country_codes: Sequence[str]
) -> DataFrame:
    """Aggregate projects, coordinator roles and funding per foreign partner in projects involving `country_codes`."""
    foreign_participations = participations.filter(
        F.col("organisation_id").isNotNull()
        & ~F.col("country").isin(list(country_codes))
    )
    return (
        bloom_semi_join(
            foreign_participations,
            filter_countries(participations, country_codes),
            "project_id",
        )
        .groupBy("organisation_id", "project_id")
        .agg(
            F.min(F.struct("row_id", "org_name", "country")).alias("first"),
            F.bool_or(F.col("partner_role") == COORDINATOR_ROLE).alias("leads"),
            positive_funding().alias("funding"),
        )
        .groupBy("organisation_id")
        .agg(
            F.min("first").alias("first"),
            F.count("*").alias("project_count"),
            F.count_if("leads").alias("coordinated_count"),
            positive_funding("funding").alias("funding"),
        )
        .select(
            "organisation_id",
            "first.org_name",
            "first.country",
            "project_count",
            "coordinated_count",
            "funding",
        )
    )


def funding_runway(
    selected: DataFrame, projects: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the next and last end dates and remaining funding for each organisation with unfinished projects.

    Grants are assumed to be spent evenly over the project's days, with `as_of_date` counted as unspent.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    as_of = F.lit(as_of_date)
    remaining_share = safe_ratio(
        F.datediff(end, F.greatest(start, as_of)) + 1, F.datediff(end, start) + 1
    )
    unfinished_projects = unique_projects(projects).filter(
        (start <= end) & (end >= as_of)
    )
    return (
        join_skewed(
            selected.filter(F.col("organisation_id").isNotNull()),
            unfinished_projects.select(
                "project_id", end, remaining_share.alias("share_left")
            ),
            "project_id",
        )
        .groupBy("organisation_id")
        .agg(
            count_distinct_projects().alias("project_count"),
            F.min(end).alias("next_end_date"),
            F.max(end).alias("last_end_date"),
            F.sum(F.greatest("ec_contribution", F.lit(0)) * F.col("share_left")).alias(
                "funding_left"
            ),
        )
    )
