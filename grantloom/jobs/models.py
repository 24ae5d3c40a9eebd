"""Publish model results together with an evaluation report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from grantloom.sinks.folder import OutputFolder

logger = logging.getLogger(__name__)


def publish_with_report(
    results_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    """Write the `results` table, write and log the small `report` computed by `evaluate`, and return the results."""
    folder = OutputFolder(results_df.sparkSession, output)
    folder.commit({"results": results_df})
    folder.commit({"report": evaluate(folder.read("results"))})
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Quality of %s: %s",
            output,
            [row.asDict() for row in folder.read("report").collect()],
        )
    return folder.read("results")
