"""Tables that support incremental writes (append, upsert, partition overwrite) without a full rewrite."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantloom.filesystem import get_input_file_stats
from grantloom.operators.bloom import BloomFilter
from grantloom.operators.relational import (
    empty_table,
    first_per_key,
    join_null_safe,
    union_all,
)
from grantloom.sinks.folder import MAX_PARTS, OutputFolder

_ROWS_TABLE = "rows"
_MAX_RANGES_PER_LOOKUP = 16
# Spark estimates key columns as a fraction of the compressed file size, but in memory they take several times the
# full file size.
_BROADCAST_UPSERT_BYTES = 2 << 20


class AppendOnlyTable:
    """An append-only sink for streaming micro-batches. Written rows are immutable."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.folder = OutputFolder(spark, path)
        self._schema = schema

    def read(self) -> DataFrame:
        return (
            self.folder.read(_ROWS_TABLE)
            if self.folder.tables()
            else empty_table(self.folder.spark, self._schema)
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch and commit its ID with it, so that a replayed batch adds no duplicates."""
        if self.folder.note.get("batch") != batch_id:
            self.folder.commit(
                {_ROWS_TABLE: df}, keep_parts=None, note={"batch": batch_id}
            )
        if len(self.folder.locations(_ROWS_TABLE)) > MAX_PARTS:
            num_large_parts = self.folder.large_parts(_ROWS_TABLE)
            self.folder.commit(
                {
                    _ROWS_TABLE: self.folder.read(
                        _ROWS_TABLE, slice(num_large_parts, None)
                    )
                },
                keep_parts=num_large_parts,
            )


class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key. The table is empty until its first write.

    An upsert writes only the incoming rows, and reads return the latest row for each key. When there are too many
    parts, the small ones are compacted into one to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str],
        schema: StructType | str,
    ):
        self.folder = OutputFolder(spark, path)
        self._keys = key_columns
        self._schema = schema

    def read(self) -> DataFrame:
        if not self.folder.locations(_ROWS_TABLE):
            return empty_table(self.folder.spark, self._schema)
        return self._newest(self.folder.read_parts(_ROWS_TABLE))

    def upsert(self, df: DataFrame, note: Mapping | None = None) -> None:
        """Insert or replace the rows of `df`, whose keys must be unique. This operation is idempotent."""
        self.folder.commit(
            {_ROWS_TABLE: self._arranged(df)}, keep_parts=None, note=note
        )
        if len(self.folder.locations(_ROWS_TABLE)) > MAX_PARTS:
            num_large_parts = self.folder.large_parts(_ROWS_TABLE)
            compacted_df = self._newest(
                self.folder.read_parts(_ROWS_TABLE)[num_large_parts:]
            )
            self.folder.commit(
                {_ROWS_TABLE: self._arranged(compacted_df)}, keep_parts=num_large_parts
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        base_df, *upserts = parts
        if not upserts:
            return base_df
        changes_df = union_all(
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(upserts)
        )
        keys_df, (_, size_bytes) = changes_df.select(*self._keys), get_input_file_stats(
            changes_df
        )
        changed_keys_df = (
            keys_df if size_bytes <= _BROADCAST_UPSERT_BYTES else keys_df.hint("merge")
        )
        unchanged_df = join_null_safe(base_df, changed_keys_df, self._keys, "left_anti")
        return unchanged_df.unionByName(
            first_per_key(changes_df, self._keys, [F.desc("_part")]).drop("_part")
        )


class LookupTable(KeyedTable):
    """A keyed table optimised for lookups on its first key column, so a small batch avoids a full-history cost.

    Every file is sorted by key. A lookup pushes key range predicates down to the scan, which skips all Parquet
    row groups and pages outside those ranges. Scattered keys allow little data skipping, so a Bloom filter also
    drops non-matching rows during the scan, keeping the shuffle proportional to the batch size.
    """

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose first key column matches a row of `df`, which should be materialised."""
        if not self.folder.locations(_ROWS_TABLE):
            return self.read()
        keys_df = df.select(self._keys[0]).distinct()
        prefilter = _build_key_range_filter(keys_df) & BloomFilter(
            keys_df, keys_df.columns
        ).may_contain(self._keys[0])
        candidates_df = self._newest(
            [part.filter(prefilter) for part in self.folder.read_parts(_ROWS_TABLE)]
        )
        return join_null_safe(candidates_df, keys_df, keys_df.columns, "left_semi")

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._keys)


class PartitionedTable:
    """A table partitioned by one column. Writes overwrite whole partitions and may leave them empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        file_format: str = "parquet",
    ):
        self.folder = OutputFolder(spark, path)
        self._column = partition_column
        self._file_format = file_format

    def partitions(self) -> list[str]:
        """Return the partition values written so far as strings, including those of empty partitions."""
        return sorted(self._owners())

    def replace(self, df: DataFrame, partition_values: Sequence) -> None:
        """Overwrite the given partitions with `df`, and drop parts that no longer own any partition."""
        overwritten = set(map(str, partition_values))
        retained = {
            value: part
            for value, part in self._owners().items()
            if value not in overwritten
        }
        new_indexes = {
            part: index for index, part in enumerate(sorted(set(retained.values())))
        }
        owners = {
            value: new_indexes[part] for value, part in retained.items()
        } | dict.fromkeys(sorted(overwritten), len(new_indexes))
        self.folder.commit(
            {_ROWS_TABLE: df},
            keep_parts=list(new_indexes),
            partition_by=[self._column],
            file_format=self._file_format,
            note={"owners": owners},
        )

    def read(self) -> DataFrame:
        """Read all parts in a single scan, taking each partition only from the part that owns it."""
        subfolders = [
            location.removeprefix(self.folder.path)
            for location in self.folder.locations(_ROWS_TABLE)
        ]
        owners_json = json.dumps(
            {value: subfolders[part] for value, part in self._owners().items()}
        )
        owner_path = F.try_element_at(
            F.from_json(F.lit(owners_json), "map<string,string>"),
            F.col(self._column).cast("string"),
        )
        return self.folder.read(_ROWS_TABLE).filter(
            F.col("_metadata.file_path").contains(owner_path)
        )

    def _owners(self) -> dict[str, int]:
        """Map each partition value to the index of the part that last overwrote it."""
        return self.folder.note.get("owners", {})


def _build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a bounded-size range predicate that matches null and every value in a single-column DataFrame."""
    key = F.col(keys_df.columns[0])
    by_partition = (
        keys_df.filter(key.isNotNull())
        .repartitionByRange(_MAX_RANGES_PER_LOOKUP, key)
        .groupBy(F.spark_partition_id())
    )
    key_ranges = by_partition.agg(F.min(key), F.max(key)).collect()
    return reduce(
        or_,
        (key.between(min_key, max_key) for _, min_key, max_key in key_ranges),
        key.isNull(),
    )
