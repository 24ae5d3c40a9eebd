"""Shingle sets and the global rarest-first shingle ordering used for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import hash_strings, split_batches, splitmix64, split_words

SKETCH_RATE = 128

_CELL_BITS = 22
_SHINGLES_PER_SORT = 4 << 20
_MIN_RECURRENCES = 4
_OVERLAP_PER_HIT = 24


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    # Pad each text with zero hashes so that shingles never cross into the next text.
    word_hashes = np.insert(hash_strings(words), np.repeat(offsets[1:], width), 0)
    shingles = np.zeros(len(word_hashes) - width, np.uint64)
    for shift in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += word_hashes[shift : shift + len(shingles)]
    shingles = splitmix64(shingles).view(np.int64)
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """A global ordering of shingles by frequency level, then by hash.

    Levels are stored in a fixed-size 4 MB table, with many shingles hashing to each cell. The ordering does not
    affect the join result, but a good one keeps common passages out of the index.
    """

    width: int
    percent: int
    levels: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, width: int, percent: int) -> "ShingleOrder":
        """Estimate each cell's frequency level from how often its shingles recur in nearby texts across the corpus."""
        cell_counts = (
            texts.select("text")
            .mapInArrow(
                lambda batches: _count_recurrences(batches, width),
                "cell int, recurrences bigint",
            )
            .groupBy("cell")
            .agg(F.sum("recurrences").alias("recurrences"))
            .filter(F.col("recurrences") >= _MIN_RECURRENCES)
            .toArrow()
        )
        levels = np.zeros(1 << _CELL_BITS, np.uint8)
        recurrences = cell_counts["recurrences"].to_numpy()
        noise_floor = _MIN_RECURRENCES * max(1, recurrences.sum() / len(levels))
        levels[cell_counts["cell"].to_numpy()] = np.log2(1 + recurrences / noise_floor)
        return cls(width, percent, levels)

    def required_hits(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum prefix overlap between a set and any similar set of equal or greater size.

        Prefixes are extended to require multiple hits, which avoids comparing long texts that share a phrase by chance.
        """
        return 1 + size * self.percent // (100 * _OVERLAP_PER_HIT)

    def prefix(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the prefix of a shingle set and the index of its family key within that prefix.

        The family key is the first shingle of the frequency level at which the prefix ends. This skips the rare
        shingles introduced by edits, so most near-duplicates of a text share the same key.
        """
        levels = self.levels[shingles_to_cells(shingles)]
        prefix_length = len(shingles) * (
            100 - self.percent
        ) // 100 + self.required_hits(len(shingles))
        indices = np.argsort(levels, kind="stable")[:prefix_length]
        return shingles[indices], int(
            np.searchsorted(levels[indices], levels[indices[-1]])
        )

    def describe(self, texts: pa.Array) -> list[tuple]:
        """Compute the `SET_SUMMARY_SCHEMA` columns for a batch of texts."""
        return list(zip(*map(self._describe, compute_shingle_sets(texts, self.width))))

    def _describe(self, shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return 0, None, None, None, shingles, shingles
        prefix, family_index = self.prefix(shingles)
        residue = (prefix[family_index] >> 8) % SKETCH_RATE
        sketches = (
            hashes[hashes & (SKETCH_RATE - 1) == residue]
            for hashes in (shingles, prefix)
        )
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            prefix[family_index],
            family_index,
            *sketches,
        )


# `oddities` is the number of shingles rarer than the family key. See `crowds` for how the sketches are used.
SET_SUMMARY_SCHEMA = "size long, set_id binary, family long, oddities int, sketch array<long>, prefix_sketch array<long>"


def _count_recurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    buffer = []

    def flush_buffer() -> None:
        shingles = np.concatenate(buffer)
        buffer.clear()
        shingles.sort()
        np.add.at(
            counts, shingles_to_cells(shingles[1:][shingles[1:] == shingles[:-1]]), 1
        )

    for batch in split_batches(batches, "text"):
        buffer.append(np.concatenate(compute_shingle_sets(batch["text"], width)))
        if sum(map(len, buffer)) >= _SHINGLES_PER_SORT:
            flush_buffer()
    if buffer:
        flush_buffer()
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "recurrences": counts[cells]}
    )


def shingles_to_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _CELL_BITS)) + (1 << (_CELL_BITS - 1))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return values[np.append(True, ~is_duplicate)] if is_duplicate.any() else values
