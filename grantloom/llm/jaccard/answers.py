"""Candidate verification that derives each set's matches from those of its family's leader.

Full intersections are computed only between leaders. Every other set is delta-encoded against its leader as
`missing` and `extra` shingles, and its overlaps are computed by adjusting the leader's overlaps for that delta.

Each family is bucketed into rings by distance from the leader. If the lower bound on overlap proves two rings
similar, or the upper bound proves them dissimilar, their members are not compared, so a group of near-identical
sets takes linear time. The remaining rings are split into blocks, and block pairs are distributed across the
cluster. The output is link counts and a spanning forest; the matching pairs themselves are never emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed
from grantloom.scratch import materialise, staged

_NUM_RINGS = 8
_BLOCK_SETS = 1024
_SHINGLES_PER_BLOCK = 250_000
_COLUMNS_PER_BATCH = 2048
_LINKS_SCHEMA = "set_id binary, linked_id binary, links bigint"


def find_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Find the similar sets within each candidate (`family`, `other`) pair in `pairs`.

    `sets` has the columns `family`, `set_id`, `size`, `copies` and `shingles`, plus the flags `leads` (the set is its
    family's leader) and `related` (the family is paired with another). Each output row connects `set_id` to
    `linked_id`, and adds `links` to the number of documents that `set_id` is similar to.
    """
    leaders = sets.filter("leads").select("family", F.col("shingles").alias("ours"))
    related = leaders.filter("related")
    joined = join_skewed(
        join_skewed(pairs.filter("family != other"), related, "family"),
        related.toDF("other", "theirs"),
        "other",
    )
    cross_family = joined.select(
        "family",
        "other",
        F.size(F.array_intersect("ours", "theirs")).cast("long").alias("overlap"),
        F.concat(
            F.array_except("ours", "theirs"), F.array_except("theirs", "ours")
        ).alias("differing"),
    )
    same_family = leaders.select(
        "family", F.col("family").alias("other"), F.size("ours"), _empty_shingle_array()
    )

    with (
        staged(_diff_against_leaders(sets, leaders)) as members,
        staged(
            cross_family.union(
                same_family.join(pairs, ["family", "other"], "left_semi")
            )
        ) as leader_pairs,
        staged(_compute_ring_bounds(members, percent)) as rings,
    ):
        left_rings = rings.select("family", F.struct("*").alias("a"))
        right_rings = left_rings.toDF("other", "b")
        ring_pairs = join_skewed(
            join_skewed(leader_pairs, left_rings, "family"), right_rings, "other"
        ).filter(
            "family != other OR a.ring < b.ring OR (a.ring = b.ring AND a.sets > 1)"
        )
        scaled_overlap = (100 + percent) * F.col("overlap")
        all_match = scaled_overlap >= F.expr("a.worst + b.worst")
        may_match = scaled_overlap >= F.expr("a.best + b.best")
        guaranteed_links = _link_guaranteed_matches(
            ring_pairs.filter(all_match), members
        )
        return materialise(
            guaranteed_links.union(
                _compare_ring_members(
                    ring_pairs.filter(may_match & ~all_match), rings, members, percent
                )
            )
        )


def _diff_against_leaders(sets: DataFrame, leaders: DataFrame) -> DataFrame:
    columns = ["family", "set_id", "size", "copies"]
    non_leaders = join_skewed(sets.filter("NOT leads"), leaders, "family").select(
        *columns,
        F.array_except("ours", "shingles").alias("missing"),
        F.array_except("shingles", "ours").alias("extra"),
    )
    members = non_leaders.union(
        sets.filter("leads").select(
            *columns, _empty_shingle_array(), _empty_shingle_array()
        )
    )
    return members.withColumn(
        "ring",
        F.least(
            F.ceil(2 * _NUM_RINGS * _distance() / F.col("size")), F.lit(_NUM_RINGS)
        ),
    )


def _compute_ring_bounds(members: DataFrame, percent: int) -> DataFrame:
    """Bound, per ring, a member's contribution to the test (100 + percent) * overlap >= percent * (size_a + size_b)."""
    scaled_size = percent * F.col("size")
    return members.groupBy("family", "ring").agg(
        F.count("*").alias("sets"),
        F.sum("copies").alias("copies"),
        F.min("set_id").alias("first_id"),
        F.max(scaled_size + (100 + percent) * F.size("missing").cast("long")).alias(
            "worst"
        ),
        F.min(scaled_size - (100 + percent) * F.size("extra").cast("long")).alias(
            "best"
        ),
        F.ceil(
            F.greatest(
                F.count("*") / _BLOCK_SETS, F.sum(_distance()) / _SHINGLES_PER_BLOCK
            )
        ).alias("blocks"),
    )


def _link_guaranteed_matches(ring_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the links for ring pairs in which every member of one ring is similar to every member of the other."""
    directed_pairs = ring_pairs.select(
        F.inline(
            F.array_distinct(F.expr("array(struct(a, b), struct(b AS a, a AS b))"))
        )
    )
    match_counts = directed_pairs.groupBy("a.family", "a.ring", "a.first_id").agg(
        F.sum("b.copies").alias("gain"),
        F.expr("bool_or(a.first_id = b.first_id)").alias("includes_itself"),
    )
    link_count = F.col("gain") - F.when(
        F.col("includes_itself"), F.col("copies")
    ).otherwise(0)
    member_links = join_skewed(members, match_counts, ["family", "ring"]).select(
        "set_id", "first_id", link_count
    )
    return member_links.union(
        ring_pairs.select("a.first_id", "b.first_id", F.lit(0))
    ).toDF("set_id", "linked_id", "links")


def _compare_ring_members(
    ring_pairs: DataFrame, rings: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    def explode_block_keys(ring_col: str) -> Column:
        def make_block_key(block_number: Column) -> Column:
            return F.struct(f"{ring_col}.first_id", block_number.alias("number"))

        return F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col(f"{ring_col}.blocks") - 1), make_block_key
            )
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_batches = [
                _compare_blocks(
                    left.values,
                    right.values,
                    leader_diff.values.to_numpy(),
                    is_same_block.as_py(),
                    percent,
                )
                for left, right, leader_diff, is_same_block in zip(*batch.columns)
            ]
            yield from pa.Table.from_batches(link_batches).combine_chunks().to_batches()

    block_number = F.pmod(F.xxhash64("set_id"), "blocks").alias("number")
    blocks = (
        join_skewed(
            members,
            rings.select("family", "ring", "first_id", "blocks"),
            ["family", "ring"],
        )
        .groupBy(F.struct("first_id", block_number))
        .agg(F.collect_list(F.struct("set_id", "size", "copies", "missing", "extra")))
    )
    tiles = ring_pairs.withColumn("left", explode_block_keys("a")).withColumn(
        "right", explode_block_keys("b")
    )
    tiles = tiles.filter("a.first_id != b.first_id OR left <= right").select(
        "left", "right", "differing"
    )
    tiles = join_skewed(
        join_skewed(tiles, blocks.toDF("left", "ours"), "left"),
        blocks.toDF("right", "theirs"),
        "right",
    )
    return tiles.select(
        "ours", "theirs", "differing", F.expr("left = right AS same")
    ).mapInArrow(compare_tiles, _LINKS_SCHEMA)


class _DifferenceMatrix:
    """Sparse matrix of the members' differences from their leader: -1 for a missing shingle and 1 for an extra one."""

    def __init__(self, members: pa.StructArray):
        missing = members.field("missing")
        extra = members.field("extra")
        self.ids = members.field("set_id")
        self.sizes = members.field("size").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.missing = missing.value_lengths().to_numpy()
        counts = np.concatenate([self.missing, extra.value_lengths().to_numpy()])
        self.shingles = np.concatenate(
            [missing.flatten().to_numpy(), extra.flatten().to_numpy()]
        )
        self.rows = np.repeat(np.tile(np.arange(len(members)), 2), counts)
        self.signs = np.repeat(np.repeat([-1, 1], len(members)), counts)

    def corrections(self, leader_diff: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the other leader, minus the overlap between the two leaders."""
        return (
            np.bincount(
                self.rows[np.isin(self.shingles, leader_diff)],
                minlength=len(self.sizes),
            )
            - self.missing
        )

    def columns(self, shingles: np.ndarray) -> np.ndarray:
        """Return the dense submatrix for the given shingles, which must be sorted."""
        col_indices = np.minimum(
            np.searchsorted(shingles, self.shingles), len(shingles) - 1
        )
        is_present = shingles[col_indices] == self.shingles
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[self.rows[is_present], col_indices[is_present]] = self.signs[is_present]
        return matrix


def _compare_blocks(
    left: pa.Array,
    right: pa.Array,
    leader_diff: np.ndarray,
    is_same_block: bool,
    percent: int,
) -> pa.RecordBatch:
    left_diffs = _DifferenceMatrix(left)
    right_diffs = left_diffs if is_same_block else _DifferenceMatrix(right)
    leader_size_sum = sum(
        block.sizes[0] - block.signs[block.rows == 0].sum()
        for block in (left_diffs, right_diffs)
    )
    leader_overlap = (leader_size_sum - len(leader_diff)) // 2
    overlaps = (
        leader_overlap
        + left_diffs.corrections(leader_diff)[:, None]
        + right_diffs.corrections(leader_diff)
    )
    if is_same_block:
        shingles, counts = np.unique(left_diffs.shingles, return_counts=True)
        shared_shingles = shingles[counts > 1]
    else:
        shared_shingles = np.intersect1d(left_diffs.shingles, right_diffs.shingles)
    for start in range(0, len(shared_shingles), _COLUMNS_PER_BATCH):
        chunk = shared_shingles[start : start + _COLUMNS_PER_BATCH]
        overlaps += (left_diffs.columns(chunk) @ right_diffs.columns(chunk).T).astype(
            np.int64
        )

    adjacency = (100 + percent) * overlaps >= percent * (
        left_diffs.sizes[:, None] + right_diffs.sizes
    )
    if is_same_block:
        adjacency = np.triu(adjacency, 1)
    ids = pa.concat_arrays([left_diffs.ids, right_diffs.ids])
    link_counts = np.concatenate(
        [adjacency @ right_diffs.copies, left_diffs.copies @ adjacency]
    )
    return pa.record_batch(
        {
            "set_id": ids,
            "linked_id": ids.take(_find_component_roots(adjacency)),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, of a bipartite adjacency matrix with the first row in their component."""
    row_roots = np.zeros(adjacency.shape[0], int)
    column_roots = np.zeros(adjacency.shape[1], int)
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        root = unvisited_rows.argmax()
        rows = np.array([root])
        while len(rows):
            row_roots[rows], unvisited_rows[rows] = root, False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_columns)
            column_roots[columns], unvisited_columns[columns] = root, False
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & unvisited_rows)
    return np.concatenate([row_roots, column_roots])


def _distance() -> Column:
    return F.size("missing").cast("long") + F.size("extra")


def _empty_shingle_array() -> Column:
    return F.array().cast("array<bigint>")
