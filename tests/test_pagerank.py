"""Tests for block-partitioned PageRank: score correctness and shuffle volume across iterations."""

import pytest

from grantloom.network.pagerank import organisation_pagerank
from tests import brute_force
from tests.comparing import rows
from tests.plans import get_operator_metrics
from tests.test_network import make_overlapping_memberships


def test_scores_do_not_depend_on_block_size_or_pair_limit(table, monkeypatch):
    monkeypatch.setattr("grantloom.operators.relational.ROWS_PER_TASK", 10)
    monkeypatch.setattr("grantloom.network.pools.PAIR_LIMIT", 10)
    memberships = make_overlapping_memberships()
    graph = brute_force.build_partner_graph(memberships)
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(5):
        base_score = (
            0.15 + 0.85 * sum(scores[node] for node in graph if not graph[node])
        ) / len(graph)
        contribs = {
            node: scores[node] / graph[node].total() for node in graph if graph[node]
        }
        scores = {
            node: base_score
            + 0.85
            * sum(
                contribs[neighbour] * weight
                for neighbour, weight in graph[node].items()
            )
            for node in graph
        }
    result_df = organisation_pagerank(
        table("participations", memberships), iterations=5
    )
    assert dict(rows(result_df, "organisation_id", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_shuffles_fewer_rows_than_memberships_per_iteration(spark, written):
    memberships_df = spark.range(6000).selectExpr(
        "id % 2999 AS organisation_id", "id DIV 3 AS project_id"
    )
    organisation_pagerank(memberships_df, iterations=8)
    assert (
        sum(get_operator_metrics(written, "Exchange", "shuffleRecordsWritten"))
        < 8 * 6000
    )
