"""ISO 3166-1 country reference data, used as a fallback when no countries table is provided."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Codes that appear in the exports but are not officially assigned by the standard.
_USER_ASSIGNED_CODES = {"XK": "Kosovo"}


def iso_countries(spark: SparkSession) -> DataFrame:
    """Return each two-letter `country` code and its common English `country_name` from the JVM's locale data."""
    locale = spark._jvm.java.util.Locale
    english = locale.ENGLISH
    names_by_code = {
        code: locale("", code).getDisplayCountry(english)
        for code in locale.getISOCountries()
    } | _USER_ASSIGNED_CODES
    country_map = F.str_to_map(
        F.lit("\n".join(f"{code}={name}" for code, name in names_by_code.items())),
        F.lit("\n"),
        F.lit("="),
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(country_map).alias("country", "country_name")
    )
