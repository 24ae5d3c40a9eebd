"""Maintain the organisation register: one current record per organisation, merged incrementally by programme."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.operators import merges
from grantloom.operators.relational import compute_fingerprints
from grantloom.sinks.folder import OutputFolder
from grantloom.sinks.tables import PartitionedTable


def update_register(participations_df: DataFrame, path: str) -> DataFrame:
    """Merge new or changed programmes from `participations_df` into the register and return it.

    One partial record is stored per organisation and programme. Each export overwrites only its own programme's
    partition, so the merge is idempotent: repeating it or resuming an interrupted run never double-counts a row.
    """
    folder = OutputFolder(participations_df.sparkSession, path)
    stored_fingerprints = folder.note.get("programmes", {})
    input_fingerprints = compute_fingerprints(participations_df, F.col("programme"))
    changed = [
        programme
        for programme in input_fingerprints
        if input_fingerprints[programme] != stored_fingerprints.get(programme)
    ]
    if changed or not folder.tables():
        partials_table = PartitionedTable(
            participations_df.sparkSession, f"{path}/by_programme", "programme"
        )
        partials_table.replace(
            merges.build_register_records(
                participations_df.filter(F.col("programme").isin(changed))
            ),
            changed,
        )
        folder.commit(
            {"register": merges.select_register_values(partials_table.read())},
            note={"programmes": stored_fingerprints | input_fingerprints},
        )
    return folder.read("register")
