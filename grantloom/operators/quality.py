"""Data quality checks that flag rows which would distort a report and quantify their impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.calls import extract_call_year, cluster_code
from grantloom.functions.dates import extract_deadline_dates, epoch_ms_to_date
from grantloom.functions.measures import sum_amounts, positive_funding
from grantloom.functions.numbers import to_amount
from grantloom.functions.text import true_condition_names
from grantloom.operators import reports
from grantloom.operators.catalogue import filter_pillar, with_cluster
from grantloom.operators.countries import with_selectable_flag
from grantloom.operators.relational import (
    join_skewed,
    empty_table,
    join_null_safe,
    union_all,
)
from grantloom.schemas import COORDINATOR_ROLE, MONEY_COLUMNS, TABLES, TOTAL_TYPE


def flag_participations(
    raw: DataFrame, projects: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return raw participations (amounts still strings) that fail a quality check, with an `issues` array."""
    project_id = F.col("project_id")
    listing_count = F.col("listings")
    parse_failures = [
        F.col(name).isNotNull() & to_amount(F.col(name)).isNull()
        for name in MONEY_COLUMNS
    ]
    df = _with_duplicate_flag(raw, raw.drop("row_id").columns)
    df = with_selectable_flag(
        join_skewed(df, _count_project_listings(projects), "project_id", "left"),
        countries,
    )
    return _filter_rows_with_issues(
        df,
        raw.columns,
        {
            "missing_project_id": project_id.isNull(),
            "unknown_project": project_id.isNotNull() & listing_count.isNull(),
            "repeated_project": listing_count > 1,
            "missing_organisation_id": F.col("organisation_id").isNull(),
            "bad_country": ~F.col("selectable"),
            "bad_amount": F.greatest(*parse_failures),
            "negative_amount": to_amount(F.col("ec_contribution")) < 0,
            "repeated_row": F.col("repeated"),
        },
    )


def flag_projects(projects: DataFrame, participations: DataFrame) -> DataFrame:
    """Return project rows that fail a quality check, with an `issues` array."""
    is_coordinator = F.col("partner_role") == COORDINATOR_ROLE
    coordinator_id = F.when(is_coordinator, F.col("organisation_id"))
    coordinator_stats = participations.groupBy("project_id").agg(
        F.count_if(is_coordinator).alias("coordinator_rows"),
        (F.min(coordinator_id) < F.max(coordinator_id)).alias("has_several"),
    )
    df = join_skewed(
        _with_duplicate_flag(projects, ["project_id"]),
        coordinator_stats,
        "project_id",
        "left",
    )
    has_id = F.col("project_id").isNotNull()
    return _filter_rows_with_issues(
        df,
        projects.columns,
        {
            "missing_id": ~has_id,
            "repeated_id": has_id & F.col("repeated"),
            "missing_date": F.greatest(
                *(
                    F.col(name).isNull()
                    for name in ("ec_signature_date", "start_date", "end_date")
                )
            ),
            "ends_before_start": F.col("end_date") < F.col("start_date"),
            "no_participations": has_id & F.col("coordinator_rows").isNull(),
            "no_coordinator": F.col("coordinator_rows") == 0,
            "several_coordinators": F.col("has_several"),
        },
    )


def flag_topics(topics: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return topic rows in the pillar that violate a catalogue assumption, with an `issues` array."""
    call_id = F.col("call_identifier")
    action_count = F.coalesce(F.array_size("topic_actions"), F.lit(0))
    close_date, _ = extract_deadline_dates(F.col("deadlines_ms"))
    df = _with_duplicate_flag(filter_pillar(topics), ["polled_at", "ccm2_id"])
    df = with_cluster(
        df.withColumn("cluster_code", cluster_code(call_id)), clusters, "cluster_name"
    )
    return _filter_rows_with_issues(
        df,
        topics.columns,
        {
            "missing_id": F.col("ccm2_id").isNull(),
            "repeated_id": F.col("ccm2_id").isNotNull() & F.col("repeated"),
            "one_division": F.get("programme_division", 1)["abbreviation"].isNull(),
            "no_action": action_count == 0,
            "several_actions": action_count > 1,
            "no_deadline": close_date.isNull(),
            "closes_before_opening": close_date
            < epoch_ms_to_date(F.col("planned_opening_ms")),
            "no_year": extract_call_year(call_id).isNull(),
            "unknown_cluster": F.col("cluster_name").isNull(),
        },
    )


def explode_issues(flagged: DataFrame, *columns: str) -> DataFrame:
    """Explode flagged rows to one row per issue, with `row_id`, `issue` and the given columns."""
    return flagged.select("row_id", F.explode("issues").alias("issue"), *columns)


def acronym_collisions(participations: DataFrame) -> DataFrame:
    """Find acronyms shared by multiple projects, and the funding that a report keyed by acronym omits."""
    project_totals = (
        participations.filter(
            F.col("project_acronym").isNotNull() & F.col("project_id").isNotNull()
        )
        .groupBy("project_acronym", "project_id")
        .agg(
            F.min("row_id").alias("row_id"),
            F.collect_set("programme").alias("programmes"),
            positive_funding().alias("funding"),
        )
    )
    is_first_project_row = F.col("index") == 0
    shown_funding = F.min_by("funding", "row_id")
    return (
        project_totals.select(
            "*", F.posexplode("programmes").alias("index", "programme")
        )
        .groupBy("project_acronym")
        .agg(
            F.count_if(is_first_project_row).alias("project_count"),
            F.size(F.collect_set("programme")).cast("bigint").alias("programme_count"),
            F.min_by("project_id", "row_id").alias("shown_project_id"),
            shown_funding.alias("shown_funding"),
            (
                sum_amounts(F.when(is_first_project_row, F.col("funding")))
                - shown_funding
            )
            .cast(TOTAL_TYPE)
            .alias("hidden_funding"),
        )
        .filter(F.col("project_count") > 1)
    )


def funding_reconciliation(
    selected: DataFrame, participations: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return one row with the funding totals of the four reports and the three adjustments that reconcile them.

    Duplicate project rows inflate the participation report. The project report excludes repayments
    and the funding of projects dropped by acronym collisions.
    """
    amount = F.col("ec_contribution")
    empty_countries = empty_table(selected.sparkSession, TABLES["countries"])
    report_amounts = union_all(
        [
            reports.participation_report(selected, projects, empty_countries).select(
                amount.alias("participation_total")
            ),
            reports.organisation_summary(selected, empty_countries).select(
                F.col("total_funding").alias("organisation_total")
            ),
            reports.country_summary(
                selected, empty_countries, acronym_lists=False
            ).select(F.col("total_funding").alias("country_total")),
            reports.project_summary(selected, participations, projects).select(
                F.col("country_ec_contribution").alias("project_total")
            ),
            join_skewed(
                selected, _count_project_listings(projects), "project_id", "left"
            ).select(
                (amount * (F.col("listings") - 1))
                .cast(TOTAL_TYPE)
                .alias("repeated_project_excess"),
                F.least(amount, F.lit(0)).alias("negative_total"),
                F.greatest(amount, F.lit(0)).alias("positive_total"),
            ),
        ]
    )
    is_balanced = F.expr("""
        organisation_total = country_total
        AND organisation_total = participation_total - repeated_project_excess
        AND organisation_total = project_total + acronym_gap + negative_total""")
    return (
        report_amounts.agg(
            *(sum_amounts(name).alias(name) for name in report_amounts.columns)
        )
        .withColumn(
            "acronym_gap",
            (F.col("positive_total") - F.col("project_total")).cast(TOTAL_TYPE),
        )
        .withColumn("balanced", is_balanced)
        .drop("positive_total")
    )


def _filter_rows_with_issues(
    df: DataFrame, columns: list[str], checks: dict[str, Column]
) -> DataFrame:
    return df.filter(F.greatest(*checks.values())).select(
        *columns, true_condition_names(checks).alias("issues")
    )


def _count_project_listings(projects: DataFrame) -> DataFrame:
    return projects.groupBy("project_id").agg(F.count("*").alias("listings"))


def _with_duplicate_flag(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a `repeated` column that is true if an earlier row has the same keys.

    Uses an aggregate and a join, because a window would send all duplicates of a key to a single task.
    """
    key_counts = df.groupBy(*keys).agg(
        F.min("row_id").alias("_first"), F.count("*").alias("_copies")
    )
    return (
        join_null_safe(df, key_counts.filter(F.col("_copies") > 1), keys, "left")
        .withColumn("repeated", F.col("row_id") > F.col("_first"))
        .drop("_first", "_copies")
    )
