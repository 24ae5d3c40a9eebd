"""Test pivot-based k-means against a brute-force Python reference implementation."""

import math
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grantloom.llm import queries
from grantloom.llm.clustering import (
    KMeansConfig,
    PivotSearch,
    assign_vectors,
    cluster_vectors,
    pivot_distances,
)
from tests.comparing import rows
from tests.llm.corpus import read_parquet_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def reference_k_means(
    vectors: list[tuple], config: KMeansConfig
) -> tuple[list[list[int]], list[tuple]]:
    quantized = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in vectors
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        (vec_id is None, sha256(f"1:{vec_id}".encode()).hexdigest(), vector)
        for vec_id, vector in quantized
    )
    centroids = [vector for *_, vector in shuffled[: config.clusters]]

    def find_nearest(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(config.rounds):
        clusters = [find_nearest(vector)[0] for _, vector in quantized]
        for cluster_id in set(clusters):
            members = [
                vector
                for (_, vector), cluster in zip(quantized, clusters)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [(vec_id, *find_nearest(vector)) for vec_id, vector in quantized]


def test_clusters_match_reference_on_supplied_embeddings(spark, supplied_dir):
    vectors = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(supplied_dir, "embeddings")
    ]
    centroids, members = reference_k_means(vectors, KMeansConfig())
    inertia = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertia[member[1]], sum(inertia), digests[member[1]])
        for member in members
    ]
    assert rows(
        queries.vector_clusters(spark, supplied_dir).drop("measured")
    ) == sorted(expected)


@pytest.mark.parametrize("pivots, partitions", [(1, 1), (6, 5)])
def test_handles_ties_duplicates_and_invalid_vectors(spark, pivots, partitions):
    rng = random.Random(0)
    config = KMeansConfig(clusters=9, dimensions=2, scale=2, pivots=pivots)
    vectors = [
        (n, [rng.randint(-4, 4) / 4, rng.randint(-4, 4) / 4]) for n in range(100)
    ]
    vectors += (
        [(n, [0.5, -0.5]) for n in range(100, 160)]
        + [(7, [1.0, 1.0])] * 2
        + [(None, [-0.25, 3e7])]
    )
    vectors += list(
        enumerate(
            [
                None,
                [],
                [1.0],
                [1.0, 2.0, 3.0],
                [None, 1.0],
                [math.nan, 0.0],
                [0.0, -math.inf],
            ],
            200,
        )
    )
    name_conflict_df = spark.createDataFrame(vectors, VECTOR_SCHEMA).selectExpr(
        "*", "1 vector", "2 cluster", "3 `a.b`"
    )
    result = cluster_vectors(name_conflict_df.repartition(partitions), config)
    centroids, members = reference_k_means(vectors, config)
    assert sorted(rows(result.members.drop("measured")), key=str) == sorted(
        members, key=str
    )
    sizes = [sum(cluster == n for _, cluster, _ in members) for n in range(9)]
    assert rows(result.centroids, "cluster", "centroid", "size") == list(
        zip(range(9), centroids, sizes)
    )


def test_assigns_new_vectors_to_nearest_fitted_centroid(spark):
    rng = random.Random(1)
    config = KMeansConfig(clusters=5, rounds=1, dimensions=2, scale=1, pivots=3)
    vectors = [
        (n, [float(rng.randint(-6, 6)), float(rng.randint(-6, 6))]) for n in range(200)
    ]
    result = cluster_vectors(spark.createDataFrame(vectors[:60], VECTOR_SCHEMA), config)
    centroids, _ = reference_k_means(vectors[:60], config)
    new_vectors_df = spark.createDataFrame(
        [*vectors, (-1, None), (-2, [math.nan, 0.0])], VECTOR_SCHEMA
    )
    nearest = [
        min(((x - a) ** 2 + (y - b) ** 2, n) for n, (a, b) in enumerate(centroids))
        for _, (x, y) in vectors
    ]
    members_df = assign_vectors(new_vectors_df, result.centroids, config)
    assert rows(members_df, "vec_id", "distance", "cluster") == [
        (n, *best) for n, best in enumerate(nearest)
    ]
    assert assign_vectors(new_vectors_df.limit(0), result.centroids, config).isEmpty()
    with pytest.raises(ValueError, match="numbered from 0"):
        assign_vectors(new_vectors_df, result.centroids.filter("cluster > 0"), config)


def test_pivot_bounds_prune_most_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (50, 16))
    vectors = np.repeat(centroids, 20, axis=0) + rng.integers(-30, 30, (1000, 16))
    pivots = vectors[::125]
    cluster, distance, num_computed = PivotSearch(centroids, pivots).nearest(
        vectors, pivot_distances(vectors, pivots)
    )
    distance_matrix = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == distance_matrix.argmin(axis=1)).all() and (
        distance == distance_matrix.min(axis=1)
    ).all()
    assert num_computed.mean() < 2


def test_handles_few_vectors_out_of_range_values_and_empty_input(spark, tmp_path):
    def run_clustering(*vectors: list[float]) -> list[tuple]:
        columns = {"vec_id": pa.array(range(len(vectors)), pa.int64())}
        table = pa.table(
            columns | {"embedding": pa.array(vectors, pa.list_(pa.float32()))}
        )
        pq.write_table(table, tmp_path / "embeddings.parquet")
        return rows(
            queries.vector_clusters(spark, str(tmp_path)),
            "vec_id",
            "distance",
            "inertia",
        )

    assert run_clustering([0.5] * 64, [1e30] * 64, [-1.0] * 64) == [
        (0, 0, 0),
        (2, 0, 0),
    ]
    assert run_clustering() == []
