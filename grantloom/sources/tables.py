"""Reader for the input tables, each stored as a `<name>.parquet` file or folder in a shared data folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantloom.filesystem import HadoopPath
from grantloom.operators.countries import filter_countries, select_countries
from grantloom.operators.curation import parse_amounts
from grantloom.operators.relational import empty_table
from grantloom.schemas import TABLES
from grantloom.sources.iso_countries import iso_countries


@dataclass(frozen=True)
class Tables:
    """Reads the tables of `schemas.TABLES` by name, always with their declared schema.

    A missing `countries` table falls back to ISO 3166-1, and a missing `country_sets` table is treated as empty.
    """

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        if name == "countries" and not self._has(name):
            return iso_countries(self.spark)
        return self.optional(name) if name == "country_sets" else self._read(name)

    def optional(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self._read(name)
            if self._has(name)
            else empty_table(self.spark, TABLES[name])
        )

    def curated(self) -> DataFrame:
        """Return the participations with their amounts parsed."""
        return parse_amounts(self["participations"])

    def country_codes(self, tokens: Sequence[str]) -> list[str]:
        """Resolve the codes and set names in `tokens` to country codes. Raise ValueError for an invalid token."""
        return select_countries(tokens, self["country_sets"], self["countries"])

    def selected(self, tokens: Sequence[str]) -> DataFrame:
        """Return the curated participations for the countries selected by `tokens`."""
        return filter_countries(self.curated(), self.country_codes(tokens))

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        # A literal streaming source path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def _has(self, name: str) -> bool:
        return HadoopPath(self.spark, f"{self.folder}/{name}.parquet").exists()

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
