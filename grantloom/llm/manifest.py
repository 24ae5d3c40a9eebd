"""A Merkle tree over a dataset, with a root that commits to every row and an inclusion proof for each row.

Each source has its own tree, and the roots of those trees (subroots) are the leaves of a top-level tree. All
digests are lowercase hexadecimal SHA-256, and a parent is the digest of its concatenated children.

Trees are partitioned into superblocks (subtrees a few levels high), so no task ever holds an entire source. Only
superblock roots are stored. To build proofs, each superblock's nodes are cogrouped with its outer nodes, the
siblings along its path to the root. A single function then rebuilds the inner levels, concatenates the inner and
outer siblings, and recomputes the root. The outer nodes come from the same cogroup one tier up, so no key has more
rows than a superblock.
"""

from dataclasses import dataclass
from functools import cache, partial, reduce
from hashlib import sha256
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.operators.relational import with_position
from grantloom.scratch import materialise, staged

# One element per level from the leaf up, holding the concatenated left and right siblings of the path.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """Each node has up to `fan_out` children. The superblock `height` affects the query plan but not the digests."""

    fan_out: int = 16
    height: int = 2

    @property
    def width(self) -> int:
        """The maximum number of nodes in the bottom level of a superblock."""
        return self.fan_out**self.height


def leaf_digest(*fields: Column) -> Column:
    """Hash a row, encoding each field as "<UTF-8 byte length>:<text>", or as "-" if it is null."""
    texts = (field.cast("string") for field in fields)
    return F.sha2(
        F.concat(
            *(
                F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                for t in texts
            )
        ),
        256,
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its stored proof. This is all a recipient needs to verify a row."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256),
    )


def verify_delivery(
    entries: DataFrame, proofs: DataFrame, root: str | None
) -> DataFrame:
    """Reconcile delivered `entries` against a manifest's stored `proofs`, trusting only its `root`.

    Returns `proven` and `delivered` counts for each distinct `source`, `doc_id` and `leaf`. The status is "intact" if
    they match, "missing" if too few rows were delivered and "surplus" if too many. A modified row therefore appears
    twice: the original as missing and the new version as surplus. Key matching is null-safe, and proofs that do not
    resolve to the root are ignored.

    Inclusion proofs cannot detect a row that was dropped or duplicated along with its proof. To detect that, compare
    `root` with the root of a manifest built from the delivery.
    """
    keys = ["source", "doc_id", "leaf"]
    proven = F.col("proven")
    delivered = F.col("delivered")
    valid_proofs = proofs.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    combined = valid_proofs.select(*keys, F.lit(True).alias("is_proof")).union(
        entries.select(*keys, F.lit(False))
    )
    counts = F.count_if("is_proof").alias("proven"), F.count_if(
        ~F.col("is_proof")
    ).alias("delivered")
    status = (
        F.when(delivered == proven, "intact")
        .when(delivered < proven, "missing")
        .otherwise("surplus")
    )
    return combined.groupBy(*keys).agg(*counts).withColumn("status", status)


class Manifest:
    """A Merkle tree over `entries`, which must have `source`, `doc_id` and `leaf` (digest) columns.

    An optional `claimed` column holds the digest of the row as presented for verification, and defaults to `leaf`.
    Sources are sorted in byte order and their leaves by id, nulls first, with ties broken by digest. Duplicate rows
    each get their own leaf. An empty input has no root and no proofs. Extra columns are ignored.
    """

    def __init__(self, entries: DataFrame, shape: TreeShape = TreeShape()):
        claimed = (
            F.coalesce("claimed", "leaf")
            if "claimed" in entries.columns
            else F.col("leaf")
        )
        leaves = entries.select("source", "doc_id", "leaf", claimed).toDF(
            "tree", "doc_id", "digest", "claimed"
        )
        self._id_type = leaves.schema["doc_id"].dataType
        # Sorting scans its input twice, so stage the leaves to hash the texts only once.
        with staged(leaves) as staged_leaves:
            indexed_leaves = with_position(
                staged_leaves, ["tree"], ["doc_id", "digest", "claimed"]
            )
        # Cast ids to strings, because pandas converts an integer column containing nulls to floats.
        self._sources = _MerkleForest(
            indexed_leaves.withColumn("doc_id", F.col("doc_id").cast("string")), shape
        )
        subroots = self._sources.tops.select(
            F.col("tree").alias("source"), "digest", F.lit("").alias("tree")
        )
        self._crown = _MerkleForest(with_position(subroots, [], ["source"]), shape)

    @property
    def root(self) -> str | None:
        root_row = self._crown.tops.first()
        return root_row.digest if root_row else None

    def subroots(self) -> DataFrame:
        """Return each `source` with its `subroot`. Compare these across manifests to find which sources differ."""
        return self._sources.tops.select("tree", "digest").toDF("source", "subroot")

    def proofs(self) -> DataFrame:
        """Return each entry's `subroot`, `root` and `proof`, and the `folded_root` computed from its claimed digest."""
        root_proof = self._crown.tops.withColumns(
            {"root": F.col("digest"), "proof": F.array().cast(PROOF_SCHEMA)}
        )
        subroot_proofs = self._crown.descend(root_proof, ["root"]).withColumns(
            {
                "tree": F.col("source"),
                "position": F.lit(0).cast("long"),
                "subroot": F.col("digest"),
            }
        )
        return self._sources.descend(subroot_proofs, ["subroot", "root"]).select(
            F.col("tree").alias("source"),
            F.col("doc_id").cast(self._id_type),
            F.col("digest").alias("leaf"),
            *("subroot", "root", "proof", "folded_root"),
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )


class _MerkleForest:
    """One Merkle tree per `tree` value, built from nodes with `digest`, `position` and `group_size` columns."""

    def __init__(self, nodes: DataFrame, shape: TreeShape):
        self._shape, self._tiers = shape, [nodes]
        self.tops = materialise(self._superblock_tops(nodes))
        while not self.tops.where("group_size > 1").isEmpty():
            self._tiers.append(self.tops)
            self.tops = materialise(self._superblock_tops(self.tops))

    def descend(self, outer: DataFrame, inherited_cols: list[str]) -> DataFrame:
        """Propagate the `proof` and `inherited_cols` from the root of each tree down to its leaves."""
        for nodes in reversed(self._tiers):
            outer_proofs = outer.select(
                "tree", F.col("position").alias("superblock"), *inherited_cols, "proof"
            )
            string_fields = ", ".join(
                f"{name} string" for name in [*inherited_cols, "folded_root"]
            )
            outer = (
                nodes.groupBy("tree", self._superblock())
                .cogroup(outer_proofs.groupBy("tree", "superblock"))
                .applyInPandas(
                    partial(_process_superblock, self._shape),
                    f"{nodes.schema.toDDL()}, {string_fields}, proof {PROOF_SCHEMA}",
                )
            )
        return outer

    def _superblock(self) -> Column:
        return F.expr(f"position DIV {self._shape.width}")

    def _superblock_tops(self, nodes: DataFrame) -> DataFrame:
        level = F.col("level")
        fan_out = self._shape.fan_out
        superblocks = nodes.groupBy(
            "tree", "group_size", self._superblock().alias("position")
        ).agg(
            F.sort_array(F.collect_list(F.struct("position", "digest")))[
                "digest"
            ].alias("level")
        )
        starts = F.sequence(F.lit(1), F.size(level), F.lit(fan_out))
        parents = F.transform(
            starts,
            lambda start: F.sha2(F.concat_ws("", F.slice(level, start, fan_out)), 256),
        )
        parent_level_cols = {
            "level": F.when(F.col("group_size") > 1, parents).otherwise(level),
            "group_size": F.expr(f"(group_size - 1) DIV {fan_out} + 1"),
        }
        for _ in range(self._shape.height):
            superblocks = superblocks.withColumns(parent_level_cols)
        return superblocks.select(
            "tree", "position", "group_size", level[0].alias("digest")
        )


def _process_superblock(
    shape: TreeShape, nodes: pd.DataFrame, outer: pd.DataFrame
) -> pd.DataFrame:
    """Build each node's proof from its inner and outer siblings, and recompute the root from its claimed digest."""
    nodes, outer_row = (
        nodes.sort_values("position"),
        outer.drop(columns=["tree", "superblock"]).iloc[0].to_dict(),
    )
    level = nodes["digest"].tolist()
    group_size = nodes["group_size"].iloc[0]
    inner_siblings = []
    while len(inner_siblings) < shape.height and group_size > shape.fan_out ** len(
        inner_siblings
    ):
        groups = list(batched(level, shape.fan_out))
        inner_siblings.append(
            [
                ("".join(group[:i]), "".join(group[i + 1 :]))
                for group in groups
                for i in range(len(group))
            ]
        )
        level = [_digest(*group) for group in groups]
    outer_siblings = [
        (step["before"], step["after"]) for step in outer_row.pop("proof")
    ]
    proofs = [
        [
            *(
                siblings[index // shape.fan_out**depth]
                for depth, siblings in enumerate(inner_siblings)
            ),
            *outer_siblings,
        ]
        for index in range(len(nodes))
    ]
    # Memoize so that paths converging on the same digest reuse the remaining hashes.
    hash_parent = cache(lambda node, step: _digest(step[0], node, step[1]))
    claimed_digests = nodes.get("claimed", nodes["digest"])
    return nodes.assign(
        **outer_row,
        proof=proofs,
        folded_root=list(map(partial(reduce, hash_parent), proofs, claimed_digests)),
    )


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()
