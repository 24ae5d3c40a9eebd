"""Block-partitioned message passing from organisations to their projects and back.

Organisations and projects are each hash-partitioned into blocks with a bounded number of memberships. Two blocks are
connected by links: one from each organisation to all its projects in the other block, and one to each large project
from all its members in the other block. A hub or a large project therefore needs only one link per block. Both sides
index the links identically, once, in their layouts. After that a message is a plain array with one amount per link,
and no id is shuffled again.
"""

from collections.abc import Callable
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.partners import PAIR_LIMIT
from grantloom.operators.relational import empty_table, estimate_num_partitions
from grantloom.scratch import materialise

_LINK_KEYS = ["peer", "giant", "name"]
_MESSAGE_SCHEMA = "block bigint, peer bigint, amounts binary"
# Sentinel peer id for the message that an organisation block sends to itself to carry its scores forward.
_SELF_PEER = -1

# Maps (layout, block state, incoming sum per node) to (next block state, outgoing amount per node).
_UpdateFn = Callable[
    [dict, np.ndarray | None, np.ndarray | None], tuple[np.ndarray | None, np.ndarray]
]


class PartitionedGraph:
    """Block-partitioned organisation-project graph, built from memberships of projects whose `size` is 2 or more."""

    def __init__(self, members: DataFrame):
        num_blocks = F.lit(
            estimate_num_partitions(members.sparkSession, members.count())
        )
        org_id = F.col("organisation_id")
        project_id = F.col("project_id")
        is_large = F.col("size") > PAIR_LIMIT
        org_block = F.pmod(F.xxhash64(org_id), num_blocks)
        project_block = F.pmod(F.xxhash64(project_id), num_blocks)
        link_cols = [
            is_large.alias("giant"),
            F.when(is_large, project_id).otherwise(org_id).alias("name"),
        ]
        org_endpoints = members.groupBy(
            org_block.alias("block"),
            project_block.alias("peer"),
            *link_cols,
            org_id.alias("id"),
        )
        agg_exprs = F.count("*").alias("projects"), F.sum(F.col("size") - 1).alias(
            "weight"
        )
        self._organisations = _build_block_layouts(org_endpoints.agg(*agg_exprs))
        project_endpoints = members.select(
            project_block.alias("block"),
            org_block.alias("peer"),
            *link_cols,
            project_id.alias("id"),
        )
        self._projects = _build_block_layouts(
            project_endpoints.filter("NOT giant").union(
                project_endpoints.filter("giant").distinct()
            )
        )

    def member_count(self) -> int:
        """Return the number of distinct organisations."""
        return self._organisations.agg(F.sum("nodes")).first()[0] or 0

    def first_payments(self, initial_score: float) -> DataFrame:
        """Return the messages that organisations send when they all have `initial_score`."""

        def init_scores(layout: dict, *_) -> tuple[np.ndarray, np.ndarray]:
            return (
                np.full(len(layout["ids"]), initial_score),
                initial_score / layout["weight"],
            )

        return _propagate_messages(
            self._organisations,
            empty_table(self._organisations.sparkSession, _MESSAGE_SCHEMA),
            init_scores,
        )

    def next_payments(
        self, messages: DataFrame, base: float, damping: float
    ) -> DataFrame:
        """Update each score to `base` plus `damping` times its partners' contributions and return the next messages."""

        def update_scores(
            layout: dict, scores: np.ndarray, incoming_sums: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            scores = base + damping * (
                incoming_sums - scores * layout["projects"] / layout["weight"]
            )
            return scores, scores / layout["weight"]

        return _propagate_messages(
            self._organisations,
            _propagate_messages(
                self._projects, messages, lambda _, state, sums: (state, sums)
            ),
            update_scores,
        )

    def scores(self, messages: DataFrame) -> DataFrame:
        """Return each `organisation_id` with the `score` from which `messages` were computed."""

        def decode_scores(layout_table: pa.Table, state_table: pa.Table) -> pa.Table:
            ids = np.load(BytesIO(layout_table["layout"][0].as_py()))["ids"]
            return pa.table(
                {
                    "organisation_id": ids,
                    "score": np.frombuffer(state_table["amounts"][0].as_py()),
                }
            )

        cogrouped = self._organisations.groupBy("block").cogroup(
            messages.filter(F.col("peer") == _SELF_PEER).groupBy("block")
        )
        return cogrouped.applyInArrow(
            decode_scores, "organisation_id bigint, score double"
        )


def _build_block_layouts(endpoints: DataFrame) -> DataFrame:
    """Serialise each block's link (`line`) to `node` mapping, link offsets per peer and node sums of extra columns."""
    sum_columns = endpoints.drop("block", *_LINK_KEYS, "id").columns

    def serialise_layout(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in [*_LINK_KEYS, "id"]])
        link_keys = np.stack(
            [table[name].to_numpy().astype(np.int64) for name in _LINK_KEYS]
        )
        is_link_start = np.append(
            True, (link_keys[:, 1:] != link_keys[:, :-1]).any(axis=0)
        )
        ids, node_index = np.unique(
            table["id"].to_numpy().astype(np.int64), return_inverse=True
        )
        peers, peer_offsets = np.unique(link_keys[0, is_link_start], return_index=True)
        sums = {
            name: np.bincount(node_index, table[name].to_numpy())
            for name in sum_columns
        }
        incidence = {
            "node": node_index.astype(np.int32),
            "line": np.cumsum(is_link_start, dtype=np.int32) - 1,
        }
        np.savez(
            buffer := BytesIO(),
            ids=ids,
            peers=peers,
            starts=peer_offsets,
            **incidence,
            **sums,
        )
        return pa.table(
            {
                "block": table["block"][:1],
                "nodes": [len(ids)],
                "layout": [buffer.getvalue()],
            }
        )

    return materialise(
        endpoints.groupBy("block").applyInArrow(
            serialise_layout, "block bigint, nodes bigint, layout binary"
        )
    )


def _propagate_messages(
    layouts: DataFrame, messages: DataFrame, update_fn: _UpdateFn
) -> DataFrame:
    """Sum each block's messages by node, apply `update_fn`, and send each peer the outgoing amounts summed by link."""

    def process_block(
        key: tuple[pa.Scalar], layout_table: pa.Table, message_table: pa.Table
    ) -> pa.Table:
        block, outbox = key[0].as_py(), []
        inbox = {
            row["peer"]: np.frombuffer(row["amounts"])
            for row in message_table.sort_by("peer").to_pylist()
        }
        state = inbox.pop(_SELF_PEER, None)
        if len(layout_table):
            layout = dict(np.load(BytesIO(layout_table["layout"][0].as_py())))
            node_index = layout["node"]
            link_index = layout["line"]
            incoming_sums = (
                np.bincount(
                    node_index, np.concatenate(list(inbox.values()))[link_index]
                )
                if inbox
                else None
            )
            state, outgoing = update_fn(layout, state, incoming_sums)
            payloads = np.split(
                np.bincount(link_index, outgoing[node_index]), layout["starts"][1:]
            )
            outbox += [
                (peer, block, payload.tobytes())
                for peer, payload in zip(layout["peers"].tolist(), payloads)
            ]
        if state is not None:
            outbox.append((block, _SELF_PEER, state.tobytes()))
        return pa.table(
            [list(column) for column in zip(*outbox)], ["block", "peer", "amounts"]
        )

    return (
        layouts.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(process_block, _MESSAGE_SCHEMA)
    )
