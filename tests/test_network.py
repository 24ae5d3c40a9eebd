"""Tests that compare network analyses with brute-force implementations over explicit partner pairs."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from grantloom.network import (
    components,
    core,
    partners,
    recommendations,
    rosters,
    similarity,
)
from grantloom.network.membership import get_memberships_with_size
from grantloom.plans import network as plans
from grantloom.sinks.folder import OutputFolder
from tests import brute_force
from tests.comparing import assert_same, to_records, rows
from tests.plans import max_avg_rows_per_task


def make_overlapping_memberships() -> list[dict]:
    """Build memberships with overlapping large projects, small ones around a hub, a chain, and rows that add no edges."""
    rng = random.Random(3)
    projects = [rng.sample(range(70), size) for size in (66, 30, 25, 12, 12, 9, 8)]
    projects += [[7, *rng.sample(range(100), rng.randint(0, 3))] for _ in range(30)]
    projects += [rng.sample(range(60, 110), rng.randint(2, 5)) for _ in range(45)]
    projects += [[node, node + 1] for node in range(200, 206)]
    pairs = [
        (org_id, project_id)
        for project_id, members in enumerate(projects)
        for org_id in members
    ]
    pairs += [*pairs[:20], (None, 1), (None, 80), (300, None), (301, None), (302, 999)]
    return [
        {"organisation_id": org_id, "project_id": project_id}
        for org_id, project_id in pairs
    ]


@pytest.fixture(scope="session")
def graph(data_dir):
    return brute_force.build_partner_graph(brute_force.load(data_dir, "participations"))


def expected_k_core(graph: dict, min_partners: int) -> list[tuple]:
    core_nodes = set(graph)
    while to_remove := {
        node
        for node in core_nodes
        if len(graph[node].keys() & core_nodes) < min_partners
    }:
        core_nodes -= to_remove
    return [
        (node, len(graph[node].keys() & core_nodes), len(graph[node]))
        for node in sorted(core_nodes)
    ]


def assert_valid_partner_suggestions(suggestions: list[dict], graph: dict) -> None:
    """Assert that each organisation gets five distinct non-partners (or all, if fewer), ranked by descending score."""
    by_org = defaultdict(list)
    for row in sorted(suggestions, key=lambda row: row["place"]):
        by_org[row["organisation_id"]].append(row)
    assert by_org.keys() <= graph.keys()
    for org_id, neighbours in graph.items():
        expected_count = min(5, len(graph) - len(neighbours) - 1)
        suggested_ids, scores = {row["partner_id"] for row in by_org[org_id]}, [
            row["score"] for row in by_org[org_id]
        ]
        assert [row["place"] for row in by_org[org_id]] == list(
            range(1, expected_count + 1)
        )
        assert len(suggested_ids) == expected_count and not suggested_ids & {
            org_id,
            *neighbours,
        }
        assert all(partner_id in graph for partner_id in suggested_ids)
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("pair_limit, page", [(1, rosters.PAGE), (6, 16)])
def test_top_partners_do_not_depend_on_pair_limit(table, monkeypatch, pair_limit, page):
    monkeypatch.setattr(rosters, "PAGE", page)
    memberships = make_overlapping_memberships()
    expected = [
        (org_id, rank, partner_id, neighbours[partner_id], len(neighbours))
        for org_id, neighbours in sorted(
            brute_force.build_partner_graph(memberships).items()
        )
        for rank, partner_id in enumerate(
            sorted(neighbours, key=lambda node: (-neighbours[node], node))[:5], 1
        )
    ]
    partnerships = partners.Partnerships(
        get_memberships_with_size(table("participations", memberships)), pair_limit
    )
    assert rows(partnerships.top_partners()) == expected


def test_large_project_is_not_expanded_into_pairs(spark):
    size, org_id_col = 60_000, F.col("id")
    project_id_col = F.explode(
        F.array(F.lit(-1), F.floor(org_id_col / 2), F.floor(org_id_col / 2) + size)
    ).alias("project_id")
    memberships_df = spark.range(size).select(
        org_id_col.alias("organisation_id"), project_id_col
    )
    top_partners_df = (
        partners.Partnerships(get_memberships_with_size(memberships_df))
        .top_partners(2)
        .filter("organisation_id = 501")
    )
    assert rows(top_partners_df) == [
        (501, 1, 500, 3, size - 1),
        (501, 2, 0, 1, size - 1),
    ]
    assert similarity.similar_organisations(memberships_df).count() == size // 2


def test_task_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr("grantloom.operators.relational.ROWS_PER_TASK", 10_000)
    memberships_df = get_memberships_with_size(
        spark.range(2000).selectExpr(
            "id AS organisation_id", "id DIV 100 AS project_id"
        )
    )
    top_partners_df = partners.Partnerships(memberships_df).top_partners()
    assert Counter(row.partner_count for row in top_partners_df.collect()) == {
        99: 5 * 2000
    }
    assert max_avg_rows_per_task(top_partners_df) <= 10_000


def test_pairs_do_not_depend_on_hub_threshold(table, monkeypatch):
    monkeypatch.setattr("grantloom.network.teams.HUB_PAIRS", 80)
    memberships = make_overlapping_memberships()
    graph = brute_force.build_partner_graph(memberships)
    expected = sorted(
        (org_id, *pair)
        for org_id, neighbours in graph.items()
        for pair in neighbours.items()
    )
    assert (
        rows(
            partners.Partnerships(
                get_memberships_with_size(table("participations", memberships))
            ).pairs
        )
        == expected
    )


def test_k_core_pruning_cascades(table):
    memberships = make_overlapping_memberships()
    result_df = core.collaboration_core(
        table("participations", memberships), min_partners=7, pair_limit=10
    )
    assert rows(result_df) == expected_k_core(
        brute_force.build_partner_graph(memberships), 7
    )


def test_long_chain_is_one_connected_component(table):
    chain = random.Random(1).sample(range(300), 300)
    memberships = [
        {"organisation_id": chain[edge + offset], "project_id": edge}
        for edge in range(299)
        for offset in (0, 1)
    ]
    result_df = components.collaboration_components(
        table("participations", memberships)
    )
    assert rows(result_df) == [(n, 0, 300) for n in range(300)]


def test_suggestions_exclude_existing_partners_from_large_projects(table, monkeypatch):
    monkeypatch.setattr(rosters, "PAGE", 8)
    memberships = [
        row
        for row in make_overlapping_memberships()
        if (row["organisation_id"] or 0) < 70
    ]
    suggestions = to_records(
        recommendations.recommend_partners(
            table("participations", memberships), pair_limit=10
        )
    )
    assert_valid_partner_suggestions(
        suggestions, brute_force.build_partner_graph(memberships)
    )
    assert rows(suggestions) == rows(
        recommendations.recommend_partners(table("participations", memberships))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.2])
def test_finds_similar_organisations_with_only_large_projects(table, threshold):
    rng = random.Random(3)
    portfolios = {
        org_id: set(rng.sample(range(12), rng.randint(3, 6))) for org_id in range(60)
    }
    memberships = [
        {"organisation_id": org_id, "project_id": project}
        for org_id, projects in portfolios.items()
        for project in projects
    ]
    expected = [
        (a, b, len(projects_a & projects_b))
        for a, projects_a in portfolios.items()
        for b, projects_b in portfolios.items()
        if a < b
        and len(projects_a & projects_b) / len(projects_a | projects_b) >= threshold
    ]
    result_df = similarity.similar_organisations(
        table("participations", memberships), threshold, pair_limit=20
    )
    assert (
        rows(result_df, "organisation_a", "organisation_b", "shared_projects")
        == expected
    )


def test_collaboration_components(spark, data_dir, graph):
    expected = [
        (node, members[0], len(members))
        for node, members in sorted(
            brute_force.find_connected_components(graph).items()
        )
    ]
    assert rows(plans.collaboration_components(spark, data_dir)) == expected


def test_collaboration_core(spark, data_dir, graph):
    assert rows(plans.collaboration_core(spark, data_dir)) == expected_k_core(graph, 20)


def test_organisation_pagerank(spark, data_dir, graph):
    scores, weighted_degrees = {node: 1 / len(graph) for node in graph}, {
        node: graph[node].total() for node in graph
    }
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in graph if not graph[node])
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(graph)
            + 0.85
            * sum(
                scores[neighbour] * weight / weighted_degrees[neighbour]
                for neighbour, weight in graph[node].items()
            )
            for node in graph
        }
    expected = [
        {
            "organisation_id": node,
            "partner_count": len(graph[node]),
            "score": scores[node],
        }
        for node in graph
    ]
    assert_same(plans.organisation_pagerank(spark, data_dir), expected)


def test_partner_distance(spark, data_dir, graph):
    participations = brute_force.load(data_dir, "participations")
    sources = sorted(
        {row["organisation_id"] for row in participations if row["country"] == "NZ"}
        - {None}
    )
    nearest = {source: (0, source) for source in sources}
    queue = sources
    for node in queue:
        hops, source = nearest[node]
        for neighbour in graph[node]:
            if neighbour not in nearest:
                nearest[neighbour] = (hops + 1, source)
                queue.append(neighbour)
    assert rows(plans.partner_distance(spark, data_dir)) == [
        (n, *nearest.get(n, (None, None))) for n in sorted(graph)
    ]


def test_approx_partner_reach(spark, data_dir, graph, db):
    project_counts = dict(
        rows(
            db.sql(
                "SELECT organisation_id, count(DISTINCT project_id) FROM participations GROUP BY 1"
            )
        )
    )
    estimates = rows(plans.approx_partner_reach(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (node, project_counts[node]) for node in sorted(graph)
    ]
    for node, _, estimate in estimates:
        within_two_hops = {node, *graph[node]}.union(
            *(graph[neighbour] for neighbour in graph[node])
        )
        assert estimate == pytest.approx(len(within_two_hops), rel=0.15, abs=2)


def test_communities_stay_within_components(spark, data_dir, graph):
    assignments = rows(plans.collaboration_communities(spark, data_dir))
    component_by_node = brute_force.find_connected_components(graph)
    members = defaultdict(list)
    for node, community_id, _ in assignments:
        members[community_id].append(node)
    assert [node for node, _, _ in assignments] == sorted(graph)
    for node, community_id, size in assignments:
        assert (community_id, size) == (
            members[community_id][0],
            len(members[community_id]),
        )
        assert component_by_node[node] is component_by_node[community_id]


def test_community_modularity_exceeds_threshold(spark, supplied_dir):
    graph = brute_force.build_partner_graph(
        brute_force.load(supplied_dir, "participations")
    )
    community_by_node = dict(
        rows(
            plans.collaboration_communities(spark, supplied_dir),
            "organisation_id",
            "community_id",
        )
    )
    volumes, internal_weight = Counter(), 0
    for node, neighbours in graph.items():
        volumes[community_by_node[node]] += neighbours.total()
        internal_weight += sum(
            weight
            for neighbour, weight in neighbours.items()
            if community_by_node[neighbour] == community_by_node[node]
        )
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.35
    )


def test_suggestions_predict_future_partnerships(spark, supplied_dir, tmp_path):
    participations = brute_force.load(supplied_dir, "participations")
    past_graph = brute_force.build_partner_graph(
        [row for row in participations if row["programme"] != "HORIZON"]
    )
    future_graph = brute_force.build_partner_graph(
        [row for row in participations if row["programme"] == "HORIZON"]
    )
    suggestions = to_records(
        plans.recommend_partners(spark, supplied_dir, str(tmp_path))
    )
    assert_valid_partner_suggestions(suggestions, past_graph)
    hit_rate = fmean(
        row["partner_id"] in future_graph.get(row["organisation_id"], ())
        for row in suggestions
    )
    distinct_partner_count = len({row["partner_id"] for row in suggestions})
    assert hit_rate > 0.08 and distinct_partner_count > len(past_graph) / 5
    expected_report = {
        "suggestions": len(suggestions),
        "distinct_partners": distinct_partner_count,
        "hit_share": hit_rate,
    }
    assert_same(OutputFolder(spark, str(tmp_path)).read("report"), [expected_report])
