"""Transform raw export rows into the curated tables that all reports are built on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.numbers import to_amount
from grantloom.operators.relational import first_per_key, union_all
from grantloom.schemas import COORDINATOR_ROLE, MONEY_COLUMNS


def parse_amounts(participations: DataFrame) -> DataFrame:
    """Parse the three money columns from strings into amounts. Unparseable values become null."""
    return participations.withColumns(
        {name: to_amount(F.col(name)) for name in MONEY_COLUMNS}
    )


def tag_programme(df: DataFrame, programme: str) -> DataFrame:
    """Add a `programme` column, since the raw export does not include one."""
    return df.withColumn("programme", F.lit(programme))


def union_programmes(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the programmes' exports, whose schemas may differ, so that earlier exports sort first by `row_id`."""
    return union_all(
        tag_programme(df, programme).withColumn(
            "row_id", F.struct(F.lit(export_index).alias("export"), "row_id")
        )
        for export_index, (programme, df) in enumerate(exports.items())
    )


def unique_projects(projects: DataFrame) -> DataFrame:
    """Keep the first row of each project, so that duplicates cannot fan out a join."""
    return first_per_key(
        projects.filter(F.col("project_id").isNotNull()), ["project_id"]
    )


def get_project_coordinators(participations: DataFrame) -> DataFrame:
    """Return the first coordinator row of each project that has one."""
    is_coordinator = F.col("project_id").isNotNull() & (
        F.col("partner_role") == COORDINATOR_ROLE
    )
    return first_per_key(participations.filter(is_coordinator), ["project_id"])
