"""Approximate distinct counts and quantiles using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed, join_null_safe
from grantloom.operators.requests import (
    join_request_metrics,
    explode_selection_countries,
    filter_valid_requests,
)
from grantloom.schemas import AMOUNT_TYPE
from grantloom.scratch import materialise

# 2**14 registers: about 16 kB per sketch, with a standard error of 0.8 %.
SKETCH_BITS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

# A double has 15 significant digits of precision, two of which are needed for cents.
_EXACT_AMOUNT_LIMIT = 1e13


def country_sketches(participations: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of project and organisation ids per country and programme."""
    return participations.groupBy("country", "programme").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("project_id", SKETCH_BITS).alias("projects"),
        F.hll_sketch_agg("organisation_id", SKETCH_BITS).alias("organisations"),
    )


def estimate_request_totals(
    resolved_requests: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Compute each valid request's exact row count and approximate distinct counts using only `country_sketches`."""
    requests = filter_valid_requests(resolved_requests)
    metrics = (
        join_skewed(explode_selection_countries(requests), sketches, "country")
        .groupBy("country_codes")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("projects")).alias(
                "project_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("organisations")).alias(
                "organisation_estimate"
            ),
        )
    )
    return join_request_metrics(requests, metrics)


def contribution_quantiles(
    participations: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate grant size quantiles per programme, country and activity type, within a rank error of 1/`accuracy`."""
    amount = F.col("ec_contribution")
    positive_amount = F.when(amount > 0, amount)
    keys = ["programme", "country", "activity_type"]
    summary = materialise(
        participations.groupBy(*keys)
        .agg(
            F.count(positive_amount).alias("amount_count"),
            F.min(positive_amount).alias("min_amount"),
            F.max(positive_amount).alias("max_amount"),
            F.percentile_approx(
                positive_amount.cast("double"), list(QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
        .filter(F.col("amount_count") > 0)
    )
    # The sketch uses doubles. For quantiles too large to retain cent precision, look up the exact amount in the group.
    imprecise = summary.select(*keys, F.explode("quantiles").alias("rounded")).filter(
        F.col("rounded") >= _EXACT_AMOUNT_LIMIT
    )
    exact_amounts = (
        join_null_safe(
            participations.withColumn("rounded", positive_amount.cast("double")),
            imprecise,
            [*keys, "rounded"],
        )
        .groupBy(*keys, "rounded")
        .agg(F.min(amount).alias("exact"))
        .groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rounded", "exact"))).alias(
                "originals"
            )
        )
    )
    quantile_columns = [
        F.coalesce(
            F.try_element_at("originals", rounded), rounded.try_cast(AMOUNT_TYPE)
        ).alias(name)
        for rounded, name in (
            (F.get("quantiles", index), name) for index, name in enumerate(QUANTILES)
        )
    ]
    joined = join_null_safe(summary, exact_amounts, keys, "left")
    return joined.select(
        *keys, "amount_count", "min_amount", "max_amount", *quantile_columns
    )
