"""Shuffle keyed numeric data in bundles: Spark rows whose columns are equal-length arrays.

One row per token would take several times the space of the text itself. Instead, as in Spark's ALS implementation,
each task sends a single row to each `shard` of the key space. Keys are 64-bit hashes and are unique per sender, which
limits skew: even the most frequent word adds at most one entry per sender to its shard.

Each array is stored as raw bytes in a field named after its NumPy dtype, so Spark handles it as a single value.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import counts_to_offsets, to_utf8

EXCHANGE_CONF = {
    # Every step materialises its output, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be several megabytes each, so keep read batches small.
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

Bundles = pa.RecordBatch | pa.Table


def make_bundle(**columns: np.ndarray | int) -> pa.Table:
    """Build a single-row table of packed arrays and scalars."""
    return pa.table(
        {
            name: (
                _pack_arrays(value, [len(value)])
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in columns.items()
        }
    )


def flatten_column(bundles: Bundles, name: str) -> np.ndarray:
    """Concatenate the packed arrays of a column into one NumPy array."""
    return _unpack_arrays(bundles[name])[0]


def split_by_shard(
    sender: int, shards: int, key: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Range-partition arrays into one row per non-empty shard. The arrays must be sorted by `key`."""
    shard_ids, counts = np.unique(
        ((key >> 32) + (1 << 31)) * shards >> 32, return_counts=True
    )
    arrays = {
        name: _pack_arrays(values, counts)
        for name, values in {"key": key, **columns}.items()
    }
    return pa.table(
        {"sender": np.full(len(shard_ids), sender), "shard": shard_ids, **arrays}
    )


def map_bundles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Flat-map `func` over `df`, passing each row as a single-row batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(batch.slice(row_index, 1)).to_batches()

    return df.mapInArrow(process_partition, schema)


def route_to_shards(
    df: DataFrame, sender: str, shards: int, *columns: str
) -> DataFrame:
    """Split each row's `key` array and the corresponding integer array `columns` by shard."""

    def split_row(row: pa.RecordBatch) -> pa.Table:
        return split_by_shard(
            row[sender][0].as_py(),
            shards,
            **{name: flatten_column(row, name) for name in ("key", *columns)},
        )

    return map_bundles(
        df.select(sender, "key", *columns), split_row, sharded_schema(*columns)
    )


def sharded_schema(*columns: str) -> str:
    """Return the output schema of `split_by_shard` for the given integer array columns."""
    return f"sender long, shard long, {packed_array_fields('int64', 'key', *columns)}"


def packed_array_fields(dtype: str, *names: str) -> str:
    return ", ".join(f"{name} struct<{dtype}: binary>" for name in names)


def lookup_keys(
    requests: DataFrame, table: DataFrame, num_replicas: int = 1
) -> DataFrame:
    """Look up sharded keys in `table`, returning zeros for missing keys. Sort the result by shard to get key order.

    Each table shard is replicated `num_replicas` times to spread the load when requests far outnumber its keys.
    """
    values = table.drop("shard", "key")
    value_cols = values.columns

    def lookup_shard(shard_requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        requested_keys, counts = _unpack_arrays(shard_requests["key"])
        indices = (
            pc.index_in(requested_keys, pa.array(flatten_column(shard_table, "key")))
            .fill_null(-1)
            .to_numpy()
        )
        results = {
            name: _pack_arrays(
                np.pad(flatten_column(shard_table, name), (0, 1))[indices], counts
            )
            for name in value_cols
        }
        return pa.table(
            {
                "sender": shard_requests["sender"],
                "shard": shard_requests["shard"],
                **results,
            }
        )

    salted_requests = requests.withColumn(
        "copy", F.pmod(F.hash("sender"), F.lit(num_replicas))
    )
    replicated_table = table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
        replicated_table.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        lookup_shard, f"sender long, shard long, {values.schema.toDDL()}"
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices, like `np.unique` with `return_inverse=True`.

    Sorting values is much faster than an argsort, so each hash's index is packed into its low bits before sorting.
    A second sort fixes the few hashes that this leaves out of order.
    """
    hashes = keys.ravel()
    index_mask = (1 << keys.size.bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(keys.size)) & index_mask
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse.reshape(keys.shape)


def totals(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum integer `values` by index into an array of length `size`, using exact integer arithmetic."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _pack_arrays(values: np.ndarray, counts: np.ndarray | list[int]) -> pa.StructArray:
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.StructArray.from_arrays(
        [pa.Array.from_buffers(pa.binary(), len(counts), buffers)], [values.dtype.name]
    )


def _unpack_arrays(
    column: pa.StructArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    (dtype,) = map(np.dtype, column.type.names)
    packed = pc.struct_field(column, 0)
    data, offsets = to_utf8(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return data.view(dtype), np.diff(offsets) // dtype.itemsize
