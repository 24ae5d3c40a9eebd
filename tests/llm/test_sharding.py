"""Test weighted key distribution and rebalancing in the shard tree, and slot assignment within shards."""

import math
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from grantloom.llm import queries
from grantloom.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.comparing import to_records, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    read_parquet_rows,
    write_documents,
)

NUM_KEYS = 60_000
TREE = ShardTree.even(regions=3, racks=2, shards=2)


def count_shard_moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> list[tuple]:
    grouped = spark.range(NUM_KEYS).groupBy(
        old_tree.shard_of("id").alias("old"), new_tree.shard_of("id").alias("new")
    )
    return rows(grouped.count())


def assert_counts_match_weights(tree: ShardTree, move_counts: list[tuple]) -> None:
    weights = [shard.weight for shard in tree.shards]
    counts = [
        sum(count for _, new, count in move_counts if new == shard_id)
        for shard_id in range(len(weights))
    ]
    assert counts == pytest.approx(
        [NUM_KEYS * weight / sum(weights) for weight in weights], rel=0.06
    )


def test_new_shard_receives_weighted_share_and_no_other_keys_move(spark):
    tree = TREE
    for new_shard in (TREE.shards[0], TREE.shards[0], Shard("overseas", "rack-0", 2.5)):
        expanded_tree = tree.expanded(new_shard)
        move_counts = count_shard_moves(spark, tree, expanded_tree)
        assert all(new in (old, len(tree.shards)) for old, new, _ in move_counts)
        assert_counts_match_weights(expanded_tree, move_counts)
        tree = expanded_tree


def test_shifting_weight_within_rack_moves_keys_only_within_that_rack(spark):
    reweighted_tree = TREE.reweighted({0: 2, 1: 0})
    move_counts = count_shard_moves(spark, TREE, reweighted_tree)
    assert {(old, new) for old, new, _ in move_counts if old != new} == {(1, 0)}
    assert_counts_match_weights(reweighted_tree, move_counts)


def test_increasing_shard_weight_moves_keys_only_into_its_region(spark):
    reweighted_tree = TREE.reweighted({5: 4})
    move_counts = count_shard_moves(spark, TREE, reweighted_tree)
    assert {TREE.shards[new].region for old, new, _ in move_counts if old != new} == {
        TREE.shards[5].region
    }
    assert_counts_match_weights(reweighted_tree, move_counts)


def test_assignments_have_sizes_checksums_and_contiguous_slots(
    spark, supplied_dir, tmp_path
):
    docs = read_parquet_rows(supplied_dir, "documents") + make_edge_case_documents()
    assignments = to_records(
        queries.shard_assignments(spark, write_documents(tmp_path, docs))
    )
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter(rows(assignments, "doc_id", "size", "text_crc32")) == expected
    rows_per_shard = Counter(row["shard"] for row in assignments)
    assert rows(assignments, "shard", "slot") == [
        (shard, slot) for shard in range(40) for slot in range(rows_per_shard[shard])
    ]
    assert {
        row["grown_shard"] for row in assignments if row["grown_shard"] != row["shard"]
    } == {40}


def test_written_shards_contain_all_rows_regardless_of_partitioning(spark, tmp_path):
    docs_df = make_documents_df(
        spark, make_edge_case_documents(), clashing=True
    ).withColumn("shard", F.lit("theirs"))
    write_shards(docs_df, TREE, str(tmp_path / "shards"))
    columns = "doc_id", "text", "shard", "slot", "position"
    written_rows = rows(spark.read.parquet(str(tmp_path / "shards")), *columns)
    assert len(written_rows) == len(
        make_edge_case_documents()
    ) and written_rows == rows(assign_shards(docs_df.repartition(5), TREE), *columns)
    assert assign_shards(docs_df.limit(0), TREE).isEmpty()


def test_shard_tree_rejects_zero_total_weight():
    with pytest.raises(ValueError):
        ShardTree([Shard("a", "b", 0)])


def test_shard_assignment_matches_python_reference(spark):
    tree = TREE.reweighted({0: 3.0, 5: 0.0}).expanded(
        Shard("region-0", "rack-0"), Shard("far", "rack-0", 2.0)
    )
    leaf_weights = {
        (shard.expansion, shard.region, shard.rack, n): shard.weight
        for n, shard in enumerate(tree.shards)
    }

    def compute_rendezvous_score(key: int, node: tuple) -> float:
        # Spark's multi-column hash starts with seed 42 and uses each column's hash as the seed for the next.
        seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        uniform_sample = (
            (xxhash.xxh64_intdigest(repr(node).encode(), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform_sample) / sum(
            weight for leaf, weight in leaf_weights.items() if leaf[: len(node)] == node
        )

    def find_shard(key: int, node: tuple = ()) -> int:
        children = {
            leaf[: len(node) + 1]
            for leaf, weight in leaf_weights.items()
            if weight and leaf[: len(node)] == node
        }
        return (
            node[-1]
            if node in leaf_weights
            else find_shard(
                key,
                min(children, key=lambda child: compute_rendezvous_score(key, child)),
            )
        )

    keys = range(-500, 500)
    assert rows(
        spark.range(keys.start, keys.stop).select("id", tree.shard_of("id"))
    ) == [(n, find_shard(n)) for n in keys]
