"""Helpers for running NumPy code on Arrow batches of text in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_column(
    rows: DataFrame, column: str, results: str, func: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Replace `column` with the columns in the DDL schema `results`. `func` must return one array per column."""
    result_schema = StructType.fromDDL(results)
    rows = rows.drop(*(name for name in result_schema.names if name != column))
    column_index = rows.columns.index(column)
    fields = list(to_arrow_schema(result_schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, f"_{column_index}"):
            result = chunk
            for field, values in zip(fields, func(chunk[column_index]), strict=True):
                result = result.append_column(field, pa.array(values, field.type))
            yield result.remove_column(column_index)

    # Use positional column names because `mapInArrow` cannot handle names that contain dots.
    renamed = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    mapped = renamed.mapInArrow(
        map_batches,
        StructType([*renamed.drop(f"_{column_index}").schema, *result_schema]),
    )
    return mapped.toDF(*rows.drop(column).columns, *result_schema.names)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to keep intermediate arrays for a string or list column small."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        for start, end in chunk_by_size(sizes.fill_null(0).to_numpy(), PIECE_BYTES):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive (start, end) ranges whose total size, excluding the last item, is below `limit`."""
    _, starts = np.unique(counts_to_offsets(sizes)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def read_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read `min(length, 8)` bytes at each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, computed over all of its bytes."""
    data, offsets = to_utf8(strings)
    lengths = np.diff(offsets)
    block_counts = lengths // 8 + 1
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = read_uint64(
        data, np.repeat(offsets[:-1], block_counts) + block_offsets, remaining
    )
    prefix_sums = np.cumsum(splitmix64(splitmix64(blocks) + remaining.view(np.uint64)))
    return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty),
        counts_to_offsets(non_empty)[
            counts_to_offsets(word_lists.value_lengths().to_numpy())
        ],
    )
