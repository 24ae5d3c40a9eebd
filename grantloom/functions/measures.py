"""Aggregate expressions shared by reports. Sums and counts return 0 instead of null when no rows qualify."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.schemas import TOTAL_TYPE


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly, so that totals do not depend on partitioning."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def total_funding(amount_col: str = "ec_contribution") -> Column:
    """Sum all grants, net of repayments (negative amounts)."""
    return sum_amounts(amount_col)


def positive_funding(amount_col: str = "ec_contribution") -> Column:
    """Sum all grants, excluding repayments."""
    return sum_amounts(F.greatest(F.col(amount_col), F.lit(0)))


def funded_count(amount_col: str = "ec_contribution") -> Column:
    """Count participations (not projects) with a positive amount."""
    return F.count_if(F.col(amount_col) > 0)


def count_distinct_projects() -> Column:
    """Return the exact count of distinct projects."""
    return F.count_distinct("project_id")


def merge_programme_lists(programmes_col: str) -> Column:
    """Merge the group's sorted programme arrays into one deduplicated, sorted, comma-separated string."""
    return F.array_join(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(programmes_col)))), ", "
    )


def collect_ordered_list(value_col: str, order_by: Column | str) -> Column:
    """Collect the group's values, including nulls, into an array sorted by `order_by`. Deduplicate the input first."""
    order_by = F.col(order_by) if isinstance(order_by, str) else order_by
    return F.sort_array(
        F.collect_list(
            F.struct(order_by.alias("order"), F.col(value_col).alias("value"))
        )
    )["value"]
