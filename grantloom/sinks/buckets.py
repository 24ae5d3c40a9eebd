"""Bucketed Parquet: tables are hash-partitioned by one key on write, so that joins on that key need no shuffle.

Spark gets bucketing metadata only from its catalog, so each read or write briefly registers the files as an external
table. Dropping that table leaves the files intact, and no catalog entry has to outlive the session.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from os.path import commonprefix
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantloom.filesystem import HadoopPath

ROWS_PER_BUCKET = 4_000_000


class Buckets(NamedTuple):
    """Bucket spec: `count` buckets hashed by `key`, with each file sorted by the `order` column if it exists."""

    key: str
    count: int
    order: str

    @classmethod
    def suiting(
        cls, df: DataFrame, key: str, sort_column: str, row_weight: int = 1
    ) -> "Buckets | None":
        """Return a bucket spec sized for `df`, or None if a single key would exceed the bucket size limit.

        A bucket is read by a single task, whereas a shuffle join can split a skewed key. Each row counts
        `row_weight` times, to allow for tasks that expand their input.
        """
        total_rows, max_key_rows = (
            df.groupBy(key)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        num_buckets = max(
            ceil(total_rows * row_weight / ROWS_PER_BUCKET),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            cls(key, num_buckets, sort_column)
            if max_key_rows * row_weight <= ROWS_PER_BUCKET
            else None
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write to a new directory. Repartitioning by the bucket key produces one file per bucket and partition."""
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        sorted_writer = (
            writer.sortBy(self.order) if self.order in df.columns else writer
        )
        # The catalog would resolve a relative path against the warehouse directory.
        location = HadoopPath(df.sparkSession, path).absolute()
        with _temporary_table_name(df.sparkSession) as table_name:
            sorted_writer.saveAsTable(
                table_name, "parquet", partitionBy=list(partition_by), path=location
            )

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read `paths` in a single scan. All of them must have been written with this bucket spec."""
        parent_dir = commonprefix(paths).rpartition("/")[0] + "/"
        glob_pattern = (
            parent_dir
            + "{"
            + ",".join(path.removeprefix(parent_dir) for path in paths)
            + "}"
        )
        escaped_location = (
            HadoopPath(spark, glob_pattern)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""
                CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                OPTIONS (ignoreInvalidPartitionPaths true)
                CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{escaped_location}'"""
            )
            return spark.table(table_name).select(*schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.grantloom_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
