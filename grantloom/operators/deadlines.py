"""Deadline analytics: upcoming deadlines, daily open topic counts and overlapping calls.

To avoid range self-joins, open periods are aggregated into daily opening and closing counts. Metrics are
derived from running totals over those days, whose number stays small regardless of the topic count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.functions.dates import to_utc_date
from grantloom.operators.calendars import unique_calls
from grantloom.operators.catalogue import with_cluster
from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise


def upcoming_deadlines(
    catalogue: DataFrame, clusters: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Return first- and second-stage deadlines from the poll date to `horizon_days` later, inclusive."""
    poll_date = to_utc_date(F.col("polled_at"))
    stage_deadlines = F.stack(
        F.lit(2), F.lit(1), "close_date", F.lit(2), "s2_date"
    ).alias("stage", "deadline")
    return (
        with_cluster(catalogue, clusters, "cluster_name")
        .select("*", stage_deadlines)
        .withColumn("days_left", F.datediff("deadline", poll_date))
        .filter(F.col("days_left").between(0, horizon_days))
        .withColumn(
            "already_open", F.coalesce(F.col("open_date") <= poll_date, F.lit(False))
        )
        .select(
            "ccm2_id",
            "stage",
            "deadline",
            "days_left",
            "already_open",
            "status",
            "cluster_name",
            "call_id",
            "topic_id",
            "topic_title",
        )
    )


def open_topics_by_day(catalogue: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count open, opening and closing topics per parent cluster for every day in its date range."""
    day = F.col("day")
    is_event_day = F.col("days_on") == 0
    next_event_day = F.lead(day).over(Window.partitionBy("parent_name").orderBy(day))

    def event_count_or_zero(count_column: str) -> Column:
        return F.when(is_event_day, F.col(count_column)).otherwise(0)

    return (
        _count_daily_events(_get_open_periods(catalogue, clusters))
        .withColumn(
            "quiet_days", F.coalesce(F.datediff(next_event_day, day) - 1, F.lit(0))
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "parent_name",
            F.date_add(day, "days_on").alias("calendar_day"),
            (F.col("opened") - F.col("closed") + event_count_or_zero("closing")).alias(
                "open_count"
            ),
            event_count_or_zero("opening").alias("opening_count"),
            event_count_or_zero("closing").alias("closing_count"),
        )
    )


def overlapping_calls(
    catalogue: DataFrame, clusters: DataFrame, clash_days: int = 7
) -> DataFrame:
    """For each call, count the others in its parent cluster that overlap it, and those closing within `clash_days`."""
    columns = ["call_id", "parent_name", "open_date", "close_date"]
    calls = materialise(
        _get_open_periods(unique_calls(catalogue), clusters).select(*columns).dropna()
    )
    clash_window = (
        Window.partitionBy("parent_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-clash_days, clash_days)
    )
    daily_counts = _count_daily_events(calls)
    counts_at_open = daily_counts.select(
        "parent_name",
        F.col("day").alias("open_date"),
        (F.col("closed") - F.col("closing")).alias("closed_before"),
    )
    counts_at_close = daily_counts.select(
        "parent_name",
        F.col("day").alias("close_date"),
        "opened",
        F.sum("closing").over(clash_window).alias("clashing"),
    )
    joined = join_skewed(
        join_skewed(calls, counts_at_open, ["parent_name", "open_date"]),
        counts_at_close,
        ["parent_name", "close_date"],
    )
    return joined.select(
        *columns,
        (F.col("opened") - F.col("closed_before") - 1).alias("overlap_count"),
        (F.col("clashing") - 1).alias("clash_count"),
    )


def deadline_slippage(catalogues: DataFrame, clusters: DataFrame) -> DataFrame:
    """Summarise deadline changes per parent cluster, comparing each topic's first and last non-null close date."""
    moved_days = F.col("moved_days")
    topics = (
        catalogues.filter(
            F.col("ccm2_id").isNotNull() & F.col("close_date").isNotNull()
        )
        .groupBy("ccm2_id")
        .agg(
            F.max_by("cluster_code", "polled_at").alias("cluster_code"),
            F.datediff(
                F.max_by("close_date", "polled_at"), F.min_by("close_date", "polled_at")
            ).alias("moved_days"),
        )
    )
    return (
        with_cluster(topics, clusters, "parent_name")
        .groupBy("parent_name")
        .agg(
            F.count("*").alias("topic_count"),
            F.count_if(moved_days > 0).alias("postponed_count"),
            F.count_if(moved_days < 0).alias("advanced_count"),
            F.median(F.when(moved_days > 0, moved_days)).alias("median_delay_days"),
        )
    )


def _get_open_periods(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return with_cluster(
        df.filter(F.col("open_date") <= F.col("close_date")), clusters, "parent_name"
    )


def _count_daily_events(periods: DataFrame) -> DataFrame:
    """Count `opening` and `closing` periods per parent cluster and day, with running totals `opened` and `closed`."""
    running_window = Window.partitionBy("parent_name").orderBy("day")
    events = F.stack(
        F.lit(2), "open_date", F.lit(True), "close_date", F.lit(False)
    ).alias("day", "opens")
    return (
        periods.select("parent_name", events)
        .groupBy("parent_name", "day")
        .agg(
            F.count_if("opens").alias("opening"),
            F.count_if(~F.col("opens")).alias("closing"),
        )
        .withColumns(
            {
                "opened": F.sum("opening").over(running_window),
                "closed": F.sum("closing").over(running_window),
            }
        )
    )
