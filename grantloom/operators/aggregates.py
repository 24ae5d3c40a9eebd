"""Project counts and funding aggregated per key, in the long and wide formats that reports use."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.measures import (
    count_distinct_projects,
    funded_count,
    collect_ordered_list,
    sum_amounts,
    positive_funding,
    total_funding,
)
from grantloom.schemas import PROGRAMMES


def first_seen(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct value of `value_col` per key, with the `first_row_id` at which it occurs."""
    return df.groupBy(*keys, value_col).agg(F.min("row_id").alias("first_row_id"))


def collect_ordered_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's distinct values, including null, into the array `output_col` in first-seen order."""
    return (
        first_seen(df, keys, value_col)
        .groupBy(*keys)
        .agg(collect_ordered_list(value_col, "first_row_id").alias(output_col))
    )


def programme_metrics(participations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return project and funding metrics in long format, with one row per key and programme."""
    return participations.groupBy(*keys, "programme").agg(
        count_distinct_projects().alias("project_count"),
        funded_count().alias("funded_count"),
        total_funding().alias("funding"),
        positive_funding().alias("positive_funding"),
    )


def programme_pivot(
    participations: DataFrame,
    keys: Sequence[str],
    programmes: Mapping[str, str] = PROGRAMMES,
    further: Sequence[tuple[Column, Column]] = (),
    funded_rows: Column | None = None,
) -> DataFrame:
    """Pivot to wide format: `<prefix>_projects`, `_funded` and `_funding` for each programme and for `total`.

    Pre-aggregating to one row per key and project turns four distinct counts into plain counts, which stops
    Spark from expanding every row once per count, and spreads a hot key over its projects. `further` adds
    aggregates to the same pass, each as a (per-project, per-key) pair of expressions. For pre-aggregated input,
    `funded_rows` gives the number of funded participations that each row represents.
    """
    scope_filters = {
        prefix: F.col("programme") == programme
        for programme, prefix in programmes.items()
    }
    scope_filters["total"] = F.lit(True)
    amount = F.col("ec_contribution")
    funded_rows = (
        F.when(amount > 0, 1).otherwise(0) if funded_rows is None else funded_rows
    )
    project_aggs = [project_agg for project_agg, _ in further]
    key_aggs = [key_agg for _, key_agg in further]
    for prefix, in_scope in scope_filters.items():
        projects_col = f"{prefix}_projects"
        funded_col = f"{prefix}_funded"
        funding_col = f"{prefix}_funding"
        project_aggs += [
            F.bool_or(in_scope & F.col("project_id").isNotNull()).alias(projects_col),
            F.sum(F.when(in_scope, funded_rows).otherwise(0)).alias(funded_col),
            F.sum(F.when(in_scope, amount)).alias(funding_col),
        ]
        key_aggs += [
            F.count_if(projects_col).alias(projects_col),
            F.sum(funded_col).alias(funded_col),
            sum_amounts(funding_col).alias(funding_col),
        ]
    return (
        participations.groupBy(*keys, "project_id")
        .agg(*project_aggs)
        .groupBy(*keys)
        .agg(*key_aggs)
    )


def country_totals(participations: DataFrame) -> DataFrame:
    """Return each country's project count, funded row count and funding across all programmes."""
    return programme_pivot(participations, ["country"], programmes={})


def country_project_funding(participations: DataFrame) -> DataFrame:
    """Sum funding by project and country. The rows per project are bounded by the number of countries."""
    return (
        participations.filter(
            F.col("project_id").isNotNull() & F.col("country").isNotNull()
        )
        .groupBy("project_id", "country")
        .agg(
            total_funding().alias("funding"),
            positive_funding().alias("positive_funding"),
        )
    )
