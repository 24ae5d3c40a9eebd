"""Compute exact metrics for many country selections in one batch.

Requests are deduplicated by selection and participations are pre-aggregated before the two are joined,
so participation rows are never replicated per request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import sum_amounts, total_funding
from grantloom.operators.relational import join_skewed, union_all
from grantloom.scratch import materialise


def filter_valid_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the id and country codes of each valid request in the output of `countries.resolve_countries`."""
    return materialise(
        resolved_requests.filter("valid").select("request_id", "country_codes")
    )


def explode_selection_countries(requests: DataFrame) -> DataFrame:
    """Explode each distinct selection (`country_codes`) into one row per `country`."""
    return (
        requests.select("country_codes")
        .distinct()
        .withColumn("country", F.explode("country_codes"))
    )


def join_request_metrics(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each request to the metrics for its selection, filling missing values with zero."""
    return (
        join_skewed(requests, metrics, "country_codes", "left")
        .drop("country_codes")
        .fillna(0)
    )


def request_totals(
    resolved_requests: DataFrame, participations: DataFrame
) -> DataFrame:
    """Compute the row count, distinct project and organisation counts, and funding for each valid request.

    Ids that occur in the same set of countries are counted as a group. Each group is counted only under the
    first country it shares with the selection, so summing the group counts gives exact distinct counts.
    """
    requests = filter_valid_requests(resolved_requests)
    totals = participations.groupBy("country").agg(
        F.count("*").alias("row_count"), total_funding().alias("funding")
    )
    partial_aggs = union_all([totals, _count_ids_by_country_set(participations)])
    already_counted = F.coalesce(
        F.arrays_overlap("earlier_countries", "country_codes"), F.lit(False)
    )
    metrics = (
        join_skewed(partial_aggs, explode_selection_countries(requests), "country")
        .filter(~already_counted)
        .groupBy("country_codes")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "project_count", "organisation_count")
            ),
            sum_amounts("funding").alias("funding"),
        )
    )
    return join_request_metrics(requests, metrics)


def _count_ids_by_country_set(participations: DataFrame) -> DataFrame:
    """Count projects and organisations by country and `earlier_countries`, the id's country codes that sort before it."""
    ids = F.stack(
        F.lit(2), F.lit(True), "project_id", F.lit(False), "organisation_id"
    ).alias("is_project", "id")
    return (
        participations.select("country", ids)
        .dropna()
        .groupBy("is_project", "id")
        .agg(F.sort_array(F.collect_set("country")).alias("countries"))
        .select(
            "is_project",
            "countries",
            F.posexplode("countries").alias("index", "country"),
        )
        .groupBy(
            "country",
            F.slice("countries", 1, F.col("index")).alias("earlier_countries"),
        )
        .agg(
            F.count_if("is_project").alias("project_count"),
            F.count_if(~F.col("is_project")).alias("organisation_count"),
        )
    )
