"""Resolve user-supplied country codes and set names to the country codes used in the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.functions.text import ASCII_UPPERCASE_TABLE, normalise_country_code

# Default country selections for reports.
HOME_COUNTRY = "NZ"
HOME_REGION = (HOME_COUNTRY, "GB", "pacific")

# The exports use UK for the United Kingdom, whereas ISO 3166 uses GB.
_ISO_CODE, _DATA_CODE = "GB", "UK"
ALIASES = {_ISO_CODE: _DATA_CODE}


def get_export_country_codes(countries: DataFrame) -> DataFrame:
    """Return the code that the exports use for each known country."""
    return countries.select(
        _replace_code(F.col("country"), _ISO_CODE, _DATA_CODE).alias("country")
    ).distinct()


def select_countries(
    tokens: Sequence[str],
    country_sets: DataFrame,
    countries: DataFrame,
    aliases: Mapping[str, str] = ALIASES,
) -> list[str]:
    """Expand one run's tokens into a sorted list of codes that can be pushed down into a scan.

    Tokens are interpreted as in `resolve_countries`, but an invalid one raises ValueError.
    """
    tokens = list(tokens) or [HOME_COUNTRY]
    uppercase_by_token = {
        token: token.translate(ASCII_UPPERCASE_TABLE) for token in tokens
    }
    code_by_token = {
        token: aliases.get(code, code) for token, code in uppercase_by_token.items()
    }
    matched_countries = countries.filter(
        F.col("country").isin(*code_by_token.values())
    ).select("country")
    # Safe to collect: at most one row per token and country.
    matches = (
        country_sets.filter(F.col("set_name").isin(tokens))
        .unionByName(matched_countries, allowMissingColumns=True)
        .collect()
    )
    individual_codes = {
        token: code_by_token[token]
        for token in set(tokens) - {row.set_name for row in matches}
    }
    valid_codes = {*aliases.values()} | {
        row.country for row in matches if row.set_name is None
    }
    if invalid_tokens := sorted(
        token for token, code in individual_codes.items() if code not in valid_codes
    ):
        raise ValueError(
            f"Neither a country code nor a country set: {', '.join(map(repr, invalid_tokens))}"
        )
    return sorted(
        {row.country for row in matches if row.set_name is not None}
        | set(individual_codes.values())
    )


def resolve_countries(
    requests: DataFrame,
    countries: DataFrame,
    country_sets: DataFrame,
    aliases: Mapping[str, str] = ALIASES,
) -> DataFrame:
    """Validate and expand the tokens of any number of requests. Duplicate requests produce one row.

    A token is a case-sensitive set name or a case-insensitive country code. `aliases` maps a code to the one that
    the data uses instead, and both are valid. A request without tokens defaults to the home country.
    """
    tokens = F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(
        F.array(F.lit(HOME_COUNTRY))
    )
    set_members = country_sets.groupBy(F.col("set_name").alias("token")).agg(
        F.collect_set("country").alias("members")
    )
    known_codes = countries.select(
        F.col("country").alias("code"), F.lit(True).alias("known")
    )
    valid_code_array = F.when(
        F.col("known") | F.col("code").isin(*aliases.values()), F.array("code")
    )
    return (
        requests.select("*", F.posexplode(tokens).alias("index", "token"))
        .withColumn("code", normalise_country_code(F.col("token")))
        .replace(dict(aliases), subset="code")
        .join(set_members, "token", "left")
        .join(known_codes, "code", "left")
        .withColumn("country", F.explode_outer(F.coalesce("members", valid_code_array)))
        .groupBy(*requests.columns)
        .agg(
            F.array_join(tokens, "_").alias("selection"),
            F.sort_array(F.collect_set("country")).alias("country_codes"),
            F.size(
                F.collect_set(F.when(F.col("country").isNull(), F.col("index")))
            ).alias("invalid_count"),
        )
        .withColumn("valid", F.col("invalid_count") == 0)
    )


def filter_countries(participations: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the rows whose country exactly matches one of `codes`."""
    return participations.filter(F.col("country").isin(list(codes)))


def with_country_name(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `country_name`, which is empty for an unknown or missing code."""
    name_lookup = countries.select(F.col("country").alias("_iso_code"), "country_name")
    iso_code = normalise_country_code(
        _replace_code(F.col("country"), _DATA_CODE, _ISO_CODE)
    )
    return (
        df.join(name_lookup, iso_code == F.col("_iso_code"), "left")
        .drop("_iso_code")
        .fillna({"country_name": ""})
    )


def with_selectable_flag(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add `selectable`: whether any valid selection would include the row's country."""
    known_codes = countries.filter(F.col("country") != _ISO_CODE).select(
        "country", F.lit(True).alias("selectable")
    )
    is_selectable = F.col("selectable").isNotNull() | F.col("country").eqNullSafe(
        _DATA_CODE
    )
    return df.join(known_codes, "country", "left").select(
        *df.columns, is_selectable.alias("selectable")
    )


def _replace_code(code: Column, old: str, new: str) -> Column:
    return F.when(code == old, F.lit(new)).otherwise(code)
