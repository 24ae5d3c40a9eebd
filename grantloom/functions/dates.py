"""Date and timestamp expressions. Dates are computed from the epoch, so they do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MS = 86_400_000
_EXCEL_EPOCH = date(1899, 12, 30)

_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_OFFSET_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
_VERSION_PATTERN = rf"(?U)\A\s*({_ISO_DATE_PATTERN} {_TIME_WITH_OFFSET_PATTERN})\s*\z"
_RSS_DATE_PATTERN = rf"\A[A-Za-z]{{3}}, ([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}})( {_TIME_WITH_OFFSET_PATTERN})\z"


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / _DAY_MS).try_cast("int"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_ms_to_date(F.unix_millis(timestamp))


def extract_deadline_dates(deadlines_ms: Column) -> tuple[Column, Column]:
    """Return the first and second-stage deadline dates by array position, without sorting the array."""
    return epoch_ms_to_date(F.get(deadlines_ms, 0)), epoch_ms_to_date(
        F.get(deadlines_ms, 1)
    )


def interval_length_and_midpoint(
    start_date: Column, end_date: Column
) -> tuple[Column, Column]:
    """Return an interval's length in days and its midpoint, which falls at UTC midnight or noon."""
    midpoint_half_days = F.unix_date(start_date).cast("bigint") + F.unix_date(end_date)
    return F.datediff(end_date, start_date), F.timestamp_micros(
        F.try_multiply(midpoint_half_days, F.lit(_DAY_MS * 500))
    )


def parse_sheet_date(text: Column, is_numeric: Column) -> Column:
    """Parse a spreadsheet cell as an Excel serial date if it is numeric, otherwise as a yyyy-MM-dd string."""
    serial = text.try_cast("double")
    in_range = (serial >= (date.min - _EXCEL_EPOCH).days) & (
        serial < (date.max - _EXCEL_EPOCH).days + 1
    )
    return F.when(
        is_numeric & in_range,
        F.date_add(F.lit(_EXCEL_EPOCH), F.floor(serial).cast("int")),
    ).when(text.rlike(rf"\A(?!0000){_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def rss_date_to_version(text: Column) -> Column:
    """Rewrite "Wed, 14 May 2025 10:00:00 +0200" as the version text "2025-05-14 10:00:00 +0200"."""
    parsed_date = F.try_to_date(
        F.regexp_extract(text, _RSS_DATE_PATTERN, 1), "d MMM yyyy"
    )
    return F.concat(
        parsed_date.cast("string"), F.regexp_extract(text, _RSS_DATE_PATTERN, 2)
    )


def version_to_timestamp(version_text: Column) -> Column:
    """Parse a version string as a timestamp, ignoring surrounding whitespace. Return null if it is malformed."""
    return F.try_to_timestamp(
        F.regexp_extract(version_text, _VERSION_PATTERN, 1),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )


def version_to_date(version_text: Column) -> Column:
    """Return the date of a version string in its own UTC offset, or null if it is malformed."""
    local_date = F.regexp_extract(version_text, _ISO_DATE_PATTERN, 0).try_cast("date")
    return F.when(version_to_timestamp(version_text).isNotNull(), local_date)


def format_date_stamp(date_col: Column) -> Column:
    """Format a date as yyyyMMdd for use in output names."""
    return F.date_format(date_col, "yyyyMMdd")
