"""Skew handling for shingles shared by many unrelated texts, such as footers, which produce long posting lists.

Each set samples about one in `SKETCH_RATE` of its shingles, chosen by its family. Counting the samples across the
corpus estimates how many families contain each shingle. The estimates affect the join's cost, never its result.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import concat_ranges, splitmix64
from grantloom.llm.jaccard.shingles import SKETCH_RATE, ShingleOrder, shingles_to_cells

MAX_POSTING_LIST_LENGTH = 1024

# Only the most frequent shingles are collected to the driver. All other posting lists are probed without splitting.
_MAX_COMMON_SHINGLES = 1 << 19


class Crowds(NamedTuple):
    """The sorted `shingles` whose posting lists are too long for one task, and the number of `parts` for each."""

    shingles: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, summaries: DataFrame) -> "Crowds":
        shingles, family_counts = _find_common_shingles(
            summaries, "prefix_sketch", MAX_POSTING_LIST_LENGTH
        )
        return cls(shingles, -(-2 * family_counts // MAX_POSTING_LIST_LENGTH))

    @property
    def tiles(self) -> int:
        return int((self.parts * (self.parts + 1) // 2).sum())

    def cut(
        self, shingles: np.ndarray, families: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each long posting list into one tile per pair of parts, so any two postings pair up in exactly one.

        Returns the source index, list key and side of each output posting. In a tile of two different parts the sides
        are -1 and 1, and only postings on opposite sides should be paired. Everywhere else the side is 0.
        """
        is_hot = np.isin(shingles, self.shingles)
        num_parts = np.ones_like(shingles)
        num_parts[is_hot] = self.parts[np.searchsorted(self.shingles, shingles[is_hot])]
        source_idx = np.repeat(np.arange(len(num_parts)), num_parts)
        other_part = concat_ranges(np.zeros_like(num_parts), num_parts)
        own_part = (splitmix64(families.view(np.uint64)).view(np.int64) % num_parts)[
            source_idx
        ]
        tile_hash = splitmix64(
            (
                np.maximum(own_part, other_part) << 32
                | np.minimum(own_part, other_part)
            ).view(np.uint64)
        ).view(np.int64)
        return (
            source_idx,
            shingles[source_idx] + tile_hash,
            np.sign(own_part - other_part),
        )


def with_common_shingles_last(
    order: ShingleOrder, summaries: DataFrame
) -> ShingleOrder:
    """Return a copy of `order` that sorts shingles common to many families after all others, the most frequent last."""
    shingles, family_counts = _find_common_shingles(
        summaries, "sketch", MAX_POSTING_LIST_LENGTH // 4
    )
    levels = order.levels.copy()
    np.maximum.at(
        levels,
        shingles_to_cells(shingles),
        order.levels.max() + np.log2(family_counts).astype(np.uint8),
    )
    return replace(order, levels=levels)


def _find_common_shingles(
    summaries: DataFrame, sketch_col: str, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    sampled = summaries.select("family", F.explode(sketch_col).alias("shingle"))
    estimates = sampled.groupBy("shingle").agg(
        (SKETCH_RATE * F.count_distinct("family")).alias("families")
    )
    common = (
        estimates.filter(F.col("families") > threshold)
        .orderBy(F.desc("families"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
    )
    return tuple(
        column.to_numpy() for column in common.toArrow().sort_by("shingle").columns
    )
