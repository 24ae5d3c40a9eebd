"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.location)


def get_input_file_stats(df: DataFrame) -> tuple[int, int]:
    """Return the count and total size in bytes of a DataFrame's input files, using Spark's cached file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return len(df._jdf.inputFiles()), sum(
        scan.relation().sizeInBytes() for scan in scans
    )


def listed_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of a DataFrame in `input_file_name` format, including empty files."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("path")
