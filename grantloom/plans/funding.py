"""Queries for funding analysis across all countries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grantloom.operators import funding, outreach, sketches
from grantloom.operators.aggregates import programme_metrics
from grantloom.operators.countries import HOME_REGION, with_country_name
from grantloom.plans.reports import RUN_DATE
from grantloom.sources.tables import Tables


def country_programme_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projects and funding by country code and programme. Unknown codes have an empty country name."""
    tables = Tables(spark, data_dir)
    metrics = programme_metrics(tables.curated(), ["country"])
    metric_columns = metrics.drop("country", "programme").columns
    return with_country_name(metrics, tables["countries"]).select(
        "country", "programme", "country_name", *metric_columns
    )


def funding_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projects, organisations and funding by programme, country and activity type, with all subtotals."""
    return funding.funding_cube(Tables(spark, data_dir).curated())


def country_funding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's funding by signature year, with its change, running total and rank."""
    tables = Tables(spark, data_dir)
    return funding.country_funding_trend(tables.curated(), tables["projects"])


def monthly_funding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active projects and pro-rata funding per country and month."""
    tables = Tables(spark, data_dir)
    return funding.monthly_funding_profile(tables.curated(), tables["projects"])


def top_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organisations by funding for each country and programme."""
    return funding.top_organisations(Tables(spark, data_dir).curated())


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each country's funding across its organisations."""
    return funding.funding_concentration(Tables(spark, data_dir).curated())


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country pair, summarise the shared projects and the funding each country receives from them."""
    return funding.country_collaboration(Tables(spark, data_dir).curated())


def country_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's share of each thematic cluster with its overall share."""
    tables = Tables(spark, data_dir)
    return funding.country_specialisation(
        tables.curated(), tables["projects"], tables["call_clusters"]
    )


def consortium_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each project's consortium: size, countries, SMEs, coordinator and funding rate."""
    tables = Tables(spark, data_dir)
    return funding.consortium_profiles(tables.curated(), tables["projects"])


def programme_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's organisations retained from one programme to the next."""
    return funding.programme_retention(Tables(spark, data_dir)["participations"])


def approx_contribution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grant size quantiles per programme, country and activity type."""
    return sketches.contribution_quantiles(Tables(spark, data_dir).curated())


def newcomers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time grant recipients per country and year, and how many of them received another grant."""
    tables = Tables(spark, data_dir)
    return outreach.newcomers_by_year(tables["participations"], tables["projects"])


def foreign_coordinators(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Return the foreign coordinators whose projects include organisations from the selected countries."""
    tables = Tables(spark, data_dir)
    return outreach.foreign_coordinators(tables.curated(), tables.country_codes(tokens))


def foreign_partners(
    spark: SparkSession, data_dir: str, tokens: Sequence[str] = HOME_REGION
) -> DataFrame:
    """Summarise foreign organisations' participation in projects shared with the selected countries."""
    tables = Tables(spark, data_dir)
    return outreach.foreign_partners(tables.curated(), tables.country_codes(tokens))


def funding_runway(
    spark: SparkSession,
    data_dir: str,
    tokens: Sequence[str] = HOME_REGION,
    today: date = RUN_DATE,
) -> DataFrame:
    """Return the end dates and remaining funding of each selected organisation's active grants."""
    tables = Tables(spark, data_dir)
    return outreach.funding_runway(tables.selected(tokens), tables["projects"], today)
