"""Extract fields from call ids (such as HORIZON-CL5-2023-D2-01) and from a topic's programme divisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cluster_code(call_id: Column) -> Column:
    """Return the prefix before the first hyphen followed by four digits, or the whole id if there is no match."""
    return F.get(F.split(call_id, "-[0-9]{4}", 2), 0)


def extract_call_year(call_id: Column) -> Column:
    """Return the first four consecutive digits anywhere in the id as an integer."""
    return F.regexp_extract(call_id, "[0-9]{4}", 0).try_cast("int")


def extract_dest_code(call_id: Column) -> Column:
    """Return the suffix after the cluster code and year, or an empty string if there is none."""
    return F.substr(call_id, F.length(cluster_code(call_id)) + len("-2023-") + 1)


def select_destination(divisions: Column) -> Column:
    """Return the description of the more specific of the first two divisions.

    A longer abbreviation is more specific. Ties resolve to the second division.
    """
    first = F.get(divisions, 0)
    second = F.get(divisions, 1)
    use_second = F.length(second["abbreviation"]) >= F.length(first["abbreviation"])
    return F.when(use_second, second["description"]).otherwise(first["description"])
