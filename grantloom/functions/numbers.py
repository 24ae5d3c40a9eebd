"""Parse numbers from spreadsheet text. Non-numeric text yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantloom.schemas import AMOUNT_TYPE

UNKNOWN_ORGANISATION = -1

_DECIMAL_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
# Validate before casting: Spark's cast accepts non-ASCII digits and hangs on exponents in the millions.
_NUMBER_PATTERN = rf"\A *+[+-]?{_DECIMAL_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
_ZERO_WITH_EXPONENT_PATTERN = rf"\A *+[+-]?(?:{_DECIMAL_PATTERN}[eE]-0*+[0-9]{{5,}}|(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]++) *+\z"


def to_amount(text: Column) -> Column:
    """Parse a euro amount, rounding to cents half away from zero. "1.5E5" and " .75" are valid; "12,50" is not."""
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE)),
        F.when(text.rlike(_ZERO_WITH_EXPONENT_PATTERN), F.lit(0).cast(AMOUNT_TYPE)),
    )


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, including spreadsheet representations such as "12.0" or "1.2E1"."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38,19)"))
    return F.when(text.rlike(r"\A[0-9]++\z"), text.try_cast(data_type)).when(
        number % 1 == 0, number.try_cast(data_type)
    )


def normalise_pic(organisation_id: Column) -> Column:
    """Return the organisation id shown in reports, replacing null with `UNKNOWN_ORGANISATION`."""
    return F.coalesce(organisation_id, F.lit(UNKNOWN_ORGANISATION))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
