"""Deterministic partitioning for reproducible model training."""

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by `key` so that partitioning and row order depend only on the data.

    Spark generates random numbers per partition, so a fixed seed alone does not reproduce results across clusters.
    """
    num_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
