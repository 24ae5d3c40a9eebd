"""Assign documents to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential variate from a hash of the key and its name, divided by its
weight, and the smallest is selected (straw buckets in Weil et al., "CRUSH", 2006). A draw depends on nothing
else, so changing weights only moves rows into or out of the subtrees whose weight changed.

With that scheme alone, adding a shard would also move rows to its existing siblings, as their rack gains weight.
To avoid this, each expansion forms its own subtree, and an initial draw selects the expansion (Wang et al.,
"MAPX", 2020). A new shard then receives a share of rows proportional to its weight, and no other rows move.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.text import deterministic_uniform
from grantloom.operators.relational import with_position
from grantloom.scratch import staged


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0


@dataclass(frozen=True)
class ShardTree:
    """Shard topology. A shard's id is its index in `shards`, and a shard with weight 0 receives no rows."""

    shards: Sequence[Shard]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not weights or min(weights) < 0 or max(weights) == 0:
            raise ValueError(
                "Shard weights must not be negative, and at least one must be positive"
            )

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build an equally weighted tree with `regions` regions, `racks` racks per region and `shards` shards per rack."""
        locations = product(range(regions), range(racks), range(shards))
        return cls(
            [Shard(f"region-{region}", f"rack-{rack}") for region, rack, _ in locations]
        )

    def expanded(self, *new_shards: Shard) -> "ShardTree":
        """Return a tree with `new_shards` added to existing or new racks. Rows move only to the new shards."""
        expansion = max(shard.expansion for shard in self.shards) + 1
        return ShardTree(
            [
                *self.shards,
                *(replace(shard, expansion=expansion) for shard in new_shards),
            ]
        )

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a tree with updated weights, given a mapping from shard id to new weight."""
        return ShardTree(
            [
                replace(shard, weight=weights.get(i, shard.weight))
                for i, shard in enumerate(self.shards)
            ]
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard id for `key`. Null keys are hashed like any other value."""
        leaves = {
            (shard.expansion, shard.region, shard.rack, shard_id): shard.weight
            for shard_id, shard in enumerate(self.shards)
            if shard.weight > 0
        }
        parents, selected_index = [()], F.lit(0)
        for depth in range(1, 5):
            weights, children = defaultdict(float), defaultdict(list)
            for path, weight in leaves.items():
                weights[path[:depth]] += weight
            for index, (node, weight) in enumerate(weights.items()):
                children[node[:-1]].append(_child_struct(index, node, weight))
            candidates = F.array(*(F.array(*children[parent]) for parent in parents))[
                selected_index
            ]
            parents, selected_index = list(weights), _select_child(candidates, key)
        return F.lit([leaf[-1] for leaf in parents])[selected_index]


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous zero-based index within the shard, ordered by key hash.

    The shard depends only on the key, so rows with the same key (including null) share a shard; a hash of the full
    row breaks ties. Slot numbering within a shard is distributed across tasks. Existing `shard` and `slot` columns
    are overwritten, all others are preserved, and empty input returns no rows.
    """
    wrapped_df = df.select(
        F.struct("*").alias("row"), tree.shard_of(key).alias("shard")
    )
    sort_keys = [F.xxhash64(F.col("row")[key]), F.xxhash64(F.to_json("row"))]
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("position"))
    )
    with staged(wrapped_df) as staged_df:
        return (
            with_position(staged_df, ["shard"], sort_keys)
            .select(output_row.alias("row"))
            .select("row.*")
        )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Assign shards and slots, then write the rows to a new directory as Parquet partitioned by `shard`."""
    assign_shards(df, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _child_struct(index: int, node: tuple, weight: float) -> Column:
    return F.struct(
        F.lit(index).alias("index"),
        F.lit(repr(node)).alias("name"),
        F.lit(weight).alias("weight"),
    )


def _select_child(children: Column, key: Column | str) -> Column:
    def score_child(child: Column) -> Column:
        score = -F.log(deterministic_uniform(key, child["name"])) / child["weight"]
        return F.struct(score.alias("wait"), child["index"].alias("index"))

    return F.array_min(F.transform(children, score_child))["index"]
