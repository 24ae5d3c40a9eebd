"""Text normalisation for matching codes, names and titles."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPERCASE_TABLE = str.maketrans(ascii_lowercase, ascii_uppercase)


def normalise_country_code(code: Column) -> Column:
    """Uppercase a country code. Codes are ASCII, so `translate` is used to avoid loading Unicode case tables."""
    return F.translate(code, ascii_lowercase, ascii_uppercase)


def clean_name(name: Column) -> Column:
    """Lowercase a name and collapse and trim its whitespace, preserving accents and punctuation."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def words(text: Column) -> Column:
    """Tokenize text in any script into an ordered array of lowercase words. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(
            *(F.when(condition, F.lit(name)) for name, condition in conditions.items())
        )
    )
