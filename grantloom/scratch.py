"""Intermediate tables, written to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from grantloom.filesystem import HadoopPath

_local_scratch_folders: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder until it ends.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if spark_context.applicationId not in _local_scratch_folders:
        temp_dir = _ScratchFolder(spark, Path(tempfile.gettempdir()).resolve().as_uri())
        temp_dir.create()
        temp_dir.remove_on_exit()
        _local_scratch_folders.setdefault(
            spark_context.applicationId, temp_dir.location
        )
    return _local_scratch_folders[spark_context.applicationId]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/grantloom/{prefix}-{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table that is kept until the application exits, and read it back.

    This truncates lineage like a checkpoint. It also gives the planner accurate size statistics, so the
    shrinking state of an iterative algorithm is broadcast as soon as it is small enough, and no earlier.
    """
    folder = _ScratchFolder(rows.sparkSession)
    materialised_df = folder.fill(rows)
    folder.remove_on_exit()
    return materialised_df


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialise`, but delete the table when the block exits, which suits long-running streams."""
    folder = _ScratchFolder(rows.sparkSession)
    try:
        yield folder.fill(rows)
    finally:
        folder.remove()


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path, and delete anything written there when the block exits."""
    folder = _ScratchFolder(spark)
    try:
        yield folder.location
    finally:
        folder.remove()


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm, retaining only the latest version."""

    def __init__(self):
        self._folder = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialise the next version and delete the previous one, which must not be read afterwards."""
        previous_folder, self._folder = self._folder, _ScratchFolder(rows.sparkSession)
        materialised_df = self._folder.fill(rows)
        self._folder.remove_on_exit()
        if previous_folder:
            previous_folder.remove()
        return materialised_df

    def discard(self) -> None:
        """Delete the latest checkpoint. Call this only once nothing depends on it."""
        if self._folder:
            self._folder.remove()


class _ScratchFolder(HadoopPath):
    """A randomly named scratch directory. For safety, this package never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(
            spark,
            (
                f"{parent}/grantloom-{uuid4().hex}"
                if parent
                else new_scratch_path(spark, "scratch")
            ),
        )

    def fill(self, rows: DataFrame) -> DataFrame:
        rows.write.parquet(self.location)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.location)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
