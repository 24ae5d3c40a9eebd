"""Funding analytics: trends, rankings and profiles over all participations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.measures import (
    count_distinct_projects,
    funded_count,
    sum_amounts,
    positive_funding,
    total_funding,
)
from grantloom.functions.numbers import safe_ratio
from grantloom.operators.aggregates import country_project_funding
from grantloom.operators.catalogue import project_parents
from grantloom.operators.curation import get_project_coordinators, unique_projects
from grantloom.operators.relational import (
    estimate_num_partitions,
    top_per_key,
    union_all,
    with_position,
)
from grantloom.schemas import PROGRAMMES, TOTAL_TYPE
from grantloom.scratch import materialise

_DIMENSIONS = ("programme", "country", "activity_type")
_NUM_GROUPING_LEVELS = 2 ** len(_DIMENSIONS)


def funding_cube(participations: DataFrame) -> DataFrame:
    """Cube row, project and organisation counts and funding by programme, country and activity type.

    `grouping_level` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). Each measure is pre-aggregated
    at the finest grain, because a single cube with two distinct counts would shuffle every input row up to 24 times.
    """
    measures = {
        "row_count": F.count("*"),
        "funded_count": funded_count(),
        "funding": total_funding(),
    }
    base_cells = participations.groupBy(*_DIMENSIONS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    num_partitions = estimate_num_partitions(
        participations.sparkSession, participations.count() * _NUM_GROUPING_LEVELS
    )
    partial_aggregates = [
        base_cells.cube(*_DIMENSIONS).agg(
            _grouping_level(), *(F.sum(name).alias(name) for name in measures)
        ),
        _count_distinct_per_level(
            participations, "project_id", "project_count", num_partitions
        ),
        _count_distinct_per_level(
            participations, "organisation_id", "organisation_count", num_partitions
        ),
    ]
    count_columns = ("row_count", "project_count", "organisation_count", "funded_count")
    return (
        union_all(partial_aggregates)
        .groupBy("grouping_level", *_DIMENSIONS)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            sum_amounts("funding").alias("funding"),
        )
        .fillna(0)
    )


def _count_distinct_per_level(
    participations: DataFrame, id_column: str, alias: str, num_partitions: int
) -> DataFrame:
    """Return partial counts that sum to the number of distinct ids in each cube cell.

    Ids are packed into 64-bit words, as they are too sparse within a cell for Spark's 4 kB bitmaps.
    Repartitioning by word lets each task roll up its cells locally, so only the counts are shuffled afterwards.
    """
    bitmap = F.bit_or("bits").alias("bits")
    level = F.col("grouping_level")
    masked_dimensions = {
        key: F.when(F.getbit(level, F.lit(bit)) == 0, F.col(key))
        for bit, key in enumerate(reversed(_DIMENSIONS))
    }
    return (
        participations.selectExpr(
            *_DIMENSIONS,
            f"{id_column} >> 6 AS word",
            f"1L << int({id_column} & 63) AS bits",
        )
        .groupBy(*_DIMENSIONS, "word")
        .agg(bitmap)
        .repartition(num_partitions, "word")
        .withColumn(
            "grouping_level", F.explode(F.lit(list(range(_NUM_GROUPING_LEVELS))))
        )
        .withColumns(masked_dimensions)
        .groupBy("word", level, *_DIMENSIONS)
        .agg(F.bit_count(bitmap).alias(alias))
    )


def _grouping_level() -> Column:
    return F.grouping_id().cast("int").alias("grouping_level")


def country_funding_trend(participations: DataFrame, projects: DataFrame) -> DataFrame:
    """Return funding per country and signature year with change, running total and rank, zero-filling gap years."""
    year = F.col("signature_year")
    funding = F.col("funding")
    country_window = Window.partitionBy("country").orderBy(year)
    project_years = unique_projects(projects).select(
        "project_id", F.year("ec_signature_date").alias("signature_year")
    )
    year_range = F.sequence(
        year, F.coalesce(F.lead(year).over(country_window) - 1, year)
    )
    is_gap = F.col("years_on") > 0
    return (
        country_project_funding(participations)
        .join(project_years.filter(year.isNotNull()), "project_id")
        .groupBy("country", year)
        .agg(F.count("*").alias("project_count"), sum_amounts(funding).alias("funding"))
        .withColumn("years", year_range)
        .select(
            "country",
            "project_count",
            funding,
            F.posexplode("years").alias("years_on", "signature_year"),
        )
        .select(
            "country",
            year,
            F.when(is_gap, 0).otherwise(F.col("project_count")).alias("project_count"),
            F.when(is_gap, 0).otherwise(funding).alias("funding"),
        )
        .withColumn(
            "funding_change",
            (funding - F.lag(funding).over(country_window)).cast(TOTAL_TYPE),
        )
        .withColumn(
            "cumulative_funding", F.sum(funding).over(country_window).cast(TOTAL_TYPE)
        )
        .withColumn(
            "year_rank", F.rank().over(Window.partitionBy(year).orderBy(funding.desc()))
        )
    )


def monthly_funding_profile(
    participations: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return active projects and funding per country and month, prorating each grant by day."""
    start = F.col("start_date")
    end = F.col("end_date")
    month = F.col("month_start")
    periods = (
        unique_projects(projects).filter(start <= end).select("project_id", start, end)
    )
    last_month_offset = (
        (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    )
    active_days = (
        F.datediff(F.least(end, F.last_day(month)), F.greatest(start, month)) + 1
    )
    return (
        country_project_funding(participations)
        .join(periods, "project_id")
        .groupBy("country", start, end)
        .agg(F.count("*").alias("projects"), F.sum("positive_funding").alias("funding"))
        .withColumn("per_day", safe_ratio(F.col("funding"), F.datediff(end, start) + 1))
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), last_month_offset)))
        .withColumn("month_start", F.add_months(F.trunc(start, "month"), "months_on"))
        .groupBy("country", month)
        .agg(
            F.sum("projects").alias("active_projects"),
            F.sum(F.col("per_day") * active_days).alias("funding"),
        )
    )


def top_organisations(participations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` organisations by funding per country and programme, with their share of the total."""
    keys = ["country", "programme"]
    valid_participations = _filter_known_country_and_organisation(participations)
    organisations = valid_participations.groupBy(*keys, "organisation_id").agg(
        F.min_by("org_name", "row_id").alias("org_name"),
        count_distinct_projects().alias("project_count"),
        total_funding().alias("funding"),
    )
    return (
        top_per_key(organisations, keys, [F.desc("funding"), "organisation_id"], top_n)
        .join(
            valid_participations.groupBy(*keys).agg(total_funding().alias("total")),
            keys,
        )
        .withColumn("funding_share", safe_ratio(F.col("funding"), F.col("total")))
        .select(
            *keys,
            "place",
            "organisation_id",
            "org_name",
            "project_count",
            "funding",
            "funding_share",
        )
    )


def funding_concentration(participations: DataFrame) -> DataFrame:
    """Compute the median, top-decile share and Gini coefficient of organisation funding per country."""
    received = F.col("received")
    group_size = F.col("organisation_count")
    rank = F.col("position") + 1
    organisation_totals = (
        _filter_known_country_and_organisation(participations)
        .groupBy("country", "organisation_id")
        .agg(positive_funding().alias("received"))
        .filter(received > 0)
    )
    return (
        with_position(organisation_totals, ["country"], [received, "organisation_id"])
        .withColumnRenamed("group_size", "organisation_count")
        .groupBy("country", group_size)
        .agg(
            sum_amounts(received).alias("funding"),
            F.max(F.when(rank == F.ceil(group_size / 2), received)).alias(
                "median_funding"
            ),
            F.sum(F.when(rank > group_size - F.ceil(group_size / 10), received)).alias(
                "top_tenth"
            ),
            F.sum(received * (2 * rank - group_size - 1).cast("decimal(13,0)")).alias(
                "imbalance"
            ),
        )
        .withColumn("top_tenth_share", safe_ratio(F.col("top_tenth"), F.col("funding")))
        .withColumn(
            "gini", safe_ratio(F.col("imbalance"), F.col("funding")) / group_size
        )
        .drop("top_tenth", "imbalance")
    )


def country_collaboration(participations: DataFrame) -> DataFrame:
    """Count shared projects per country pair, with the funding each country receives from them.

    Participations are first aggregated by project and country, so the work per project is bounded by its country
    count rather than its row count. Self-pairs supply each country's project count for the Jaccard `overlap`.
    """
    country_funding = F.col("stakes")
    shared_count = F.col("shared_projects")
    self_pair_count = F.max(
        F.when(F.col("country_a") == F.col("country_b"), shared_count)
    )
    union_count = (
        sum(
            self_pair_count.over(Window.partitionBy(side))
            for side in ("country_a", "country_b")
        )
        - shared_count
    )
    return (
        country_project_funding(participations)
        .groupBy("project_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("country", "positive_funding"))).alias(
                "stakes"
            )
        )
        .select(country_funding, F.posexplode(country_funding).alias("index", "b"))
        .select(
            F.explode(F.slice(country_funding, 1, F.col("index") + 1)).alias("a"), "b"
        )
        .groupBy(
            F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b")
        )
        .agg(
            F.count("*").alias("shared_projects"),
            sum_amounts("a.positive_funding").alias("funding_a"),
            sum_amounts("b.positive_funding").alias("funding_b"),
        )
        .withColumn("overlap", shared_count / union_count)
        .filter(F.col("country_a") != F.col("country_b"))
    )


def country_specialisation(
    participations: DataFrame, projects: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Divide each parent cluster's share of a country's funding by its overall share. Above 1 means specialised."""
    parent_clusters = project_parents(projects, clusters).filter(
        F.col("parent_name").isNotNull()
    )
    cluster_funding = materialise(
        country_project_funding(participations)
        .filter(F.col("positive_funding") > 0)
        .join(parent_clusters, "project_id")
        .groupBy("country", "parent_name")
        .agg(
            F.count("*").alias("project_count"),
            sum_amounts("positive_funding").alias("funding"),
        )
    )
    total = F.sum("funding")
    country_share = safe_ratio(
        F.col("funding"), total.over(Window.partitionBy("country"))
    )
    parent_share = safe_ratio(
        total.over(Window.partitionBy("parent_name")),
        cluster_funding.agg(total).scalar(),
    )
    return cluster_funding.withColumn("country_share", country_share).withColumn(
        "specialisation", F.col("country_share") / parent_share
    )


def consortium_profiles(participations: DataFrame, projects: DataFrame) -> DataFrame:
    """Return consortium size, country count, coordinator and funding rate for every project in either table."""
    has_id = F.col("project_id").isNotNull()
    consortia = (
        participations.filter(has_id)
        .groupBy("project_id")
        .agg(
            F.count_distinct("organisation_id").alias("organisation_count"),
            F.count_distinct("country").alias("country_count"),
            F.count_distinct(
                F.when(F.col("sme") == "true", F.col("organisation_id"))
            ).alias("sme_count"),
            positive_funding().alias("funding"),
            positive_funding("total_cost").alias("cost"),
        )
    )
    coordinators = get_project_coordinators(participations).select(
        "project_id",
        F.col("organisation_id").alias("coordinator_id"),
        F.col("country").alias("coordinator_country"),
    )
    project_row_counts = (
        projects.filter(has_id)
        .groupBy("project_id")
        .agg(F.count("*").alias("project_rows"))
    )
    count_columns = ["project_rows", "organisation_count", "country_count", "sme_count"]
    return (
        consortia.join(coordinators, "project_id", "left")
        .join(project_row_counts, "project_id", "full")
        .fillna(0, [*count_columns, "funding", "cost"])
        .select(
            "project_id",
            *count_columns,
            "coordinator_id",
            "coordinator_country",
            "funding",
            "cost",
        )
        .withColumn("funding_rate", safe_ratio(F.col("funding"), F.col("cost")))
    )


def programme_retention(participations: DataFrame) -> DataFrame:
    """Count active, retained, new, returning and churned organisations per country and programme."""
    organisations = (
        participations.filter(F.col("organisation_id").isNotNull())
        .groupBy("organisation_id")
        .agg(
            F.min_by("country", "row_id").alias("country"),
            *(
                F.bool_or(F.col("programme") == programme).alias(programme)
                for programme in PROGRAMMES
            ),
        )
    )
    retention_counts: list[Column] = []
    in_previous = in_any_earlier = F.lit(False)
    for programme in PROGRAMMES:
        is_active = F.col(programme)
        retention_counts.append(
            F.struct(
                F.lit(programme).alias("programme"),
                F.count_if(is_active).alias("active_count"),
                F.count_if(is_active & in_previous).alias("stayed_count"),
                F.count_if(is_active & ~in_any_earlier).alias("new_count"),
                F.count_if(is_active & in_any_earlier & ~in_previous).alias(
                    "returned_count"
                ),
                F.count_if(~is_active & in_previous).alias("left_count"),
            )
        )
        in_previous = is_active
        in_any_earlier = in_any_earlier | is_active
    return (
        organisations.groupBy("country")
        .agg(F.array(*retention_counts).alias("moves"))
        .select("country", F.inline("moves"))
    )


def scheme_funding(participations: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate projects, participations and funding per programme and funding scheme, using each project's first row.

    Every step before the final aggregation is keyed by project, so tables co-bucketed by project are not shuffled.
    """
    consortia = participations.groupBy("project_id").agg(
        F.count("*").alias("size"), total_funding().alias("funding")
    )
    return (
        unique_projects(projects)
        .join(consortia, "project_id", "left")
        .groupBy("programme", "funding_scheme")
        .agg(
            F.count("*").alias("project_count"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("participation_count"),
            sum_amounts("funding").alias("funding"),
            F.zeroifnull(F.max("funding")).alias("largest_project_funding"),
        )
    )


def _filter_known_country_and_organisation(participations: DataFrame) -> DataFrame:
    return participations.filter(
        F.col("country").isNotNull() & F.col("organisation_id").isNotNull()
    )
