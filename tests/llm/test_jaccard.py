"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from grantloom.llm import queries
from grantloom.llm.jaccard import answers, crowds, index, join
from grantloom.llm.jaccard.join import drop_near_duplicates, cluster_near_duplicates
from grantloom.llm.jaccard.shingles import ShingleOrder, compute_shingle_sets
from grantloom.llm.sql import load_sql
from tests.comparing import assert_same, rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_random_text,
    words,
)


def shingles(text: str | None, width: int) -> set:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def expected_similarity_classes(
    docs: list[dict], width: int, threshold_pct: int
) -> list[dict]:
    shingle_sets = [shingles(doc["text"], width) for doc in docs]
    components = [{i} for i in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    doc_ids = [doc["doc_id"] for doc in docs]
    component_ids = [
        min({doc_ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
    columns = "doc_id", "n_shingles", "component_id", "n_links"
    return [
        dict(zip(columns, values))
        for values in zip(doc_ids, map(len, shingle_sets), component_ids, link_counts)
    ]


def make_near_duplicates() -> list[dict]:
    """Generate groups ranging from exact duplicates to below-threshold variants, including transitive chains."""
    rng, texts = random.Random(5), []
    for seed, length in enumerate([6, 12, 40, 90, 200]):
        group = [make_random_text(100 + seed, length).split()]
        for i in range(45):
            variant = list(rng.choice(group) if i % 3 == 0 else group[0])
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(variant) + 1)
                inserted = rng.choices(["AND", "and", f"w{i}"], k=rng.randint(0, 2))
                variant[position : position + rng.randint(0, 1)] = inserted
            group.append(variant)
        texts += map(" ".join, group)
    rng.shuffle(texts)
    return [{"doc_id": i, "text": text} for i, text in enumerate(texts)]


@pytest.mark.parametrize("width, percent, block", [(5, 75, 4), (2, 50, 1024)])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, block
):
    monkeypatch.setattr(answers, "_BLOCK_SETS", block)
    pair_at_75_pct = [
        {"doc_id": -1, "text": "a b c d e f g"},
        {"doc_id": -2, "text": "A b c d e f g h"},
    ]
    docs = make_near_duplicates() + make_edge_case_documents() + pair_at_75_pct
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, docs, clashing=True), width, percent
    ).drop("row_key", "class_key")
    assert_same(clusters_df, expected_similarity_classes(docs, width, percent))


def test_supplied_documents_match_sql(spark, supplied_dir):
    db = duckdb.connect()
    db.read_parquet(f"{supplied_dir}/documents.parquet").create_view("documents")
    assert_same(
        queries.near_duplicates(spark, supplied_dir),
        db.sql(load_sql("near_duplicates")),
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [], clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and deduped_df.isEmpty()


def test_shingles_do_not_cross_document_boundaries():
    texts = [doc["text"] for doc in make_edge_case_documents()] + [
        "a b",
        "A\tb ",
        "b a",
        "a b\x00",
        "É",
        "é",
    ]
    actual = [tuple(hashes) for hashes in compute_shingle_sets(pa.array(texts), 5)]
    expected = [shingles(text, 5) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert list(map(actual.index, actual)) == list(map(expected.index, expected))


def test_block_skipping_returns_exactly_the_pairs_passing_length_and_positional_filters():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 40, 400)
    columns = (
        rng.integers(0, 12, 400),
        rng.integers(0, sizes // 4 + 1),
        sizes,
        np.arange(400),
    )
    postings = np.array(
        [(*posting, 0) for posting in zip(*columns)], index.POSTING_DTYPE
    )
    expected = {
        (family_id, other_family_id)
        for token, position, size, family_id in zip(*columns)
        for other_token, other_position, other_size, other_family_id in zip(*columns)
        if token == other_token and other_size <= size
        if 175 * min(size - position, other_size - other_position)
        >= 75 * (size + other_size)
    }
    assert {
        pair
        for a, b in index.probe(postings, 75)
        for pair in zip(a["family"], b["family"])
    } == expected


def test_large_near_duplicate_group_is_clustered_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(answers, "_compare_blocks", None)
    base_text = make_random_text(7, 150)
    num_docs = 4000
    clusters_df = cluster_near_duplicates(
        make_documents_df(
            spark, [{"doc_id": n, "text": f"{base_text} w{n}"} for n in range(num_docs)]
        )
    )
    assert rows(clusters_df.groupBy("component_id", "n_links").count()) == [
        (0, num_docs - 1, num_docs)
    ]


def uniform_shingle_order(
    _texts=None, width: int = 5, threshold_pct: int = 75
) -> ShingleOrder:
    """Return an order with no frequency information, simulating a corpus far too large for the frequency table."""
    return ShingleOrder(width, threshold_pct, np.zeros(1 << 22, np.uint8))


def make_docs_with_shared_footer(num_docs: int) -> list[dict]:
    return [
        {
            "doc_id": 20_000 + n,
            "text": f"{make_random_text(1000 + n, 30)} {make_random_text(0, 30)}",
        }
        for n in range(num_docs)
    ]


def test_shared_footer_missed_by_shingle_order_is_counted_and_excluded_from_prefixes(
    spark,
):
    texts_df = make_documents_df(spark, make_docs_with_shared_footer(3000)).select(
        "doc_id", "text"
    )
    order, _, hot_shingles = join._describe(texts_df, uniform_shingle_order())
    assert (
        not hot_shingles.tiles
        and index.find_candidate_family_pairs(texts_df, order, hot_shingles, 0).count()
        < 300
    )


def test_tiling_bounds_pairs_per_bucket_as_posting_lists_grow():
    def get_max_pairs_per_bucket(num_docs: int) -> int:
        shingle_sets = compute_shingle_sets(
            pa.array([doc["text"] for doc in make_docs_with_shared_footer(num_docs)]), 5
        )
        footer_shingles = np.intersect1d(shingle_sets[0], shingle_sets[1])
        hot_shingles = crowds.Crowds(
            footer_shingles, np.full(len(footer_shingles), num_docs // 50)
        )
        buckets = index.pack_postings(
            shingle_sets,
            uniform_shingle_order(),
            hot_shingles,
            100 * hot_shingles.tiles,
        )["postings"].to_pylist()
        return max(
            sum(
                len(left)
                for left, _ in index.probe(
                    np.frombuffer(bucket, index.POSTING_DTYPE), 75
                )
            )
            for bucket in buckets
        )

    assert get_max_pairs_per_bucket(1000) < 3 * get_max_pairs_per_bucket(250)


def test_tiling_all_frequent_shingles_preserves_links(spark, monkeypatch):
    docs = make_near_duplicates() + make_docs_with_shared_footer(40)
    shingle_sets = compute_shingle_sets(pa.array([doc["text"] for doc in docs]), 5)
    unique_shingles, counts = np.unique(
        np.concatenate(shingle_sets), return_counts=True
    )
    hot_shingles = crowds.Crowds(
        unique_shingles[counts > 3], 1 + counts[counts > 3] % 5
    )
    original_describe = join._describe
    monkeypatch.setattr(
        join,
        "_describe",
        lambda texts_df, _: (
            *original_describe(texts_df, uniform_shingle_order())[:2],
            hot_shingles,
        ),
    )
    assert_same(
        cluster_near_duplicates(make_documents_df(spark, docs)).drop(
            "row_key", "class_key"
        ),
        expected_similarity_classes(docs, 5, 75),
    )
