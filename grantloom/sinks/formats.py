"""File readers and writers, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from grantloom.sinks.buckets import Buckets

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if `nullValue`
# is some other string, so it is set to a Unicode noncharacter.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": chr(0xFFFF),
    "mode": "FAILFAST",
}


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    buckets: Buckets | None = None,
) -> None:
    """Write `rows` to a directory that does not exist yet, applying `buckets` if its key column is present.

    For CSV, arrays and structs are serialised as JSON, and a column's "heading" metadata, if set, is its header.
    """
    if buckets and buckets.key in rows.columns:
        return buckets.write(rows, path, partition_by)
    options = {}
    if file_format == "csv":
        serialised_df = rows.withColumns(
            {
                field.name: F.to_json(field.name)
                for field in rows.schema
                if _is_nested(field)
            }
        )
        rows, options = (
            serialised_df.toDF(*_csv_schema(rows.schema).names),
            _CSV_WRITE_OPTIONS,
        )
    rows.write.save(path, file_format, partitionBy=list(partition_by), **options)


def read_files(
    spark: SparkSession,
    paths: list[str],
    file_format: str,
    schema: StructType,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Read files written by `write_files`, given the schema of the original DataFrame."""
    if buckets and buckets.key in schema.names:
        return buckets.read(spark, paths, schema)
    # This option allows a single scan over multiple partitioned directories.
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    if file_format != "csv":
        return reader.load(paths, file_format, schema).select(*schema.names)
    file_schema = _csv_schema(schema)
    df = (
        reader.load(paths, "csv", file_schema, **_CSV_READ_OPTIONS)
        .select(*file_schema.names)
        .toDF(*schema.names)
    )
    nested_fields = filter(_is_nested, schema)
    return df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in nested_fields}
    )


def _csv_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(
                field.metadata.get("heading", field.name),
                StringType() if _is_nested(field) else field.dataType,
            )
            for field in schema
        ]
    )


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)
