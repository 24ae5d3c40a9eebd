"""K-means on integer vectors, with nearest-centroid search pruned by precomputed distances to fixed pivots.

By the triangle inequality, the difference between a vector's and a centroid's distance to any pivot is a lower
bound on their distance (LAESA; Micó, Oncina and Vidal, 1994). The pivot table is written once. Each iteration
scans it, computes distances only to centroids that the bounds cannot prune, and shuffles only per-task partial sums.
All squared distances and sums are exact integers, so the result does not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import map_column
from grantloom.scratch import materialise, staged

# Below this squared length, the squared distance between any two vectors fits a 64-bit integer.
_SQUARED_LENGTH_LIMIT = 2.0**60
# Lower bounds are relaxed by this fraction of the underlying distances, which exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-12
_CANDIDATES_PER_PIVOT = 32
_BOUNDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Vectors have `dimensions` components, each quantised to floor(`scale` * x).

    Centroids are initialised to the vectors with the lowest SHA-256 of "<seed>:<vec_id>". The number of `pivots`
    affects how many distances are computed, but never the result.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    pivots: int = 8
    seed: int = 1


class ClusteringResult(NamedTuple):
    """Per-cluster statistics (`cluster`, `centroid`, `size`, `cluster_inertia`) and assignments (`vec_id`, `cluster`).

    `members` also has the squared `distance` to the centroid and `measured`, the number of centroid distances computed.
    """

    centroids: DataFrame
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame, config: KMeansConfig = KMeansConfig(), column: str = "embedding"
) -> ClusteringResult:
    """Run k-means, updating each centroid to the floored mean of its vectors per iteration, then assign the vectors.

    A vector is dropped if it is null, has the wrong dimension, has a null or non-finite component, or has a norm so
    large (2^30 after scaling) that its distances would overflow. Ties go to the lowest cluster id, and an empty
    cluster keeps its centroid. Duplicate rows each count, and null ids are sampled last as initial centroids.
    Fewer vectors than clusters yield fewer clusters, and empty input yields none. Extra columns are ignored.
    """
    quantised_df = _quantise_vectors(vectors, column, config)
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sample_size = max(config.clusters, config.pivots * _CANDIDATES_PER_PIVOT)
    sampled_rows = (
        quantised_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(sample_size)
        .collect()
    )
    candidates = np.array([row.vector for row in sampled_rows], np.int64).reshape(
        -1, config.dimensions
    )
    centroids = candidates[: config.clusters]
    pivots = _select_pivots(candidates, config.pivots)

    with staged(_add_pivot_distances(quantised_df, pivots)) as pivot_distances_df:
        for _ in range(config.rounds):
            centroids = _update_centroids(
                pivot_distances_df, PivotSearch(centroids, pivots)
            )
        members_df = materialise(
            _assign_to_centroids(pivot_distances_df, PivotSearch(centroids, pivots))
        )

    centroids_df = vectors.sparkSession.createDataFrame(
        enumerate(centroids.tolist()), "cluster int, centroid array<bigint>"
    )
    inertia = F.coalesce(
        F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(0)
    ).alias("cluster_inertia")
    by_cluster = members_df.unionByName(centroids_df, allowMissingColumns=True).groupBy(
        "cluster"
    )
    return ClusteringResult(
        centroids_df.join(
            by_cluster.agg(F.count("distance").alias("size"), inertia), "cluster"
        ),
        members_df,
    )


def assign_vectors(
    vectors: DataFrame,
    centroids: DataFrame,
    config: KMeansConfig = KMeansConfig(),
    column: str = "embedding",
) -> DataFrame:
    """Assign new vectors to fixed centroids fitted with the same config, returning rows in the `members` schema.

    This is one scan without a shuffle. Invalid vectors, ties and duplicate rows are handled as in `cluster_vectors`.
    Raises ValueError if there are no centroids, more than the config allows, or their ids are not consecutive from 0.
    """
    centroid_rows = (
        centroids.orderBy("cluster")
        .select("cluster", "centroid")
        .take(config.clusters + 1)
    )
    if not 0 < len(centroid_rows) <= config.clusters or [
        row.cluster for row in centroid_rows
    ] != list(range(len(centroid_rows))):
        raise ValueError(f"Expected 1 to {config.clusters} centroids, numbered from 0")
    centroid_matrix = np.array(
        [row.centroid for row in centroid_rows], np.int64
    ).reshape(len(centroid_rows), config.dimensions)
    pivots = _select_pivots(centroid_matrix, config.pivots)
    return _assign_to_centroids(
        _add_pivot_distances(_quantise_vectors(vectors, column, config), pivots),
        PivotSearch(centroid_matrix, pivots),
    )


class PivotSearch:
    """Nearest-centroid search for vectors with precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self._to_pivots = pivot_distances(centroids, pivots)

    def nearest(
        self, vectors: np.ndarray, to_pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, its squared distance, and the number of distances computed.

        Centroids are visited in ascending order of lower bound, stopping at the first whose bound exceeds the
        best distance so far. A centroid that could tie is still evaluated.
        """
        lower_bounds = np.zeros((len(vectors), len(self.centroids)))
        for vector_dist, centroid_dist in zip(
            to_pivots.T[:, :, None], self._to_pivots.T
        ):
            np.maximum(
                lower_bounds,
                np.abs(vector_dist - centroid_dist)
                - _ROUNDING_TOLERANCE * (vector_dist + centroid_dist),
                out=lower_bounds,
            )
        cluster, num_evaluated = np.zeros((2, len(vectors)), np.int32)
        best_distance = np.full(len(vectors), np.iinfo(np.int64).max)
        active = np.arange(len(vectors))
        for next_centroid in np.argsort(lower_bounds, axis=1, kind="stable").T:
            active = active[
                lower_bounds[active, next_centroid[active]]
                <= np.sqrt(best_distance[active])
            ]
            if not len(active):
                break
            candidates = next_centroid[active]
            distance = _squared_lengths(vectors[active] - self.centroids[candidates])
            is_better = (distance < best_distance[active]) | (
                (distance == best_distance[active]) & (candidates < cluster[active])
            )
            cluster[active[is_better]], best_distance[active[is_better]] = (
                candidates[is_better],
                distance[is_better],
            )
            num_evaluated[active] += 1
        return cluster, best_distance, num_evaluated

    def scan(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, tuple]]:
        """Yield the ids, vectors and `nearest` result for each chunk of the pivot table."""
        chunk_size = _BOUNDS_PER_BATCH // (len(self.centroids) + 1) + 1
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            vectors = _to_matrix(chunk["vector"])
            yield chunk["vec_id"], vectors, self.nearest(
                vectors, _to_matrix(chunk["to_pivots"])
            )


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    return (
        np.sqrt([_squared_lengths(vectors - pivot) for pivot in pivots])
        .reshape(len(pivots), len(vectors))
        .T
    )


def _quantise_vectors(
    vectors: DataFrame, column: str, config: KMeansConfig
) -> DataFrame:
    scaled = F.transform(
        column, lambda component: component.cast("double") * config.scale
    )
    # The filter also drops null and NaN components: null propagates, and Spark orders NaN above every number.
    squared_length = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = vectors.filter(
        (F.size(column) == config.dimensions) & (squared_length < _SQUARED_LENGTH_LIMIT)
    )
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _select_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, since well-separated pivots give tighter bounds."""
    selected = []
    min_distances = np.full(len(candidates), np.inf)
    while len(selected) < count and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_lengths(candidates - candidates[selected[-1]])
        )
    return candidates[selected]


def _add_pivot_distances(quantised_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.ListArray) -> list[pa.Array]:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(pivots)
        return [
            vectors,
            pa.ListArray.from_arrays(
                offsets, pivot_distances(_to_matrix(vectors), pivots).ravel()
            ),
        ]

    return map_column(
        quantised_df,
        "vector",
        "vector array<bigint>, to_pivots array<double>",
        compute_distances,
    )


def _update_centroids(pivot_distances_df: DataFrame, search: PivotSearch) -> np.ndarray:
    """Return the centroids after one iteration. Only one row per centroid component is collected to the driver."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(search.centroids)
        counts = np.zeros_like(search.centroids)
        for _, vectors, (cluster, *_) in search.scan(batches):
            np.add.at(totals, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(counts))[:, None]
        indices = np.nonzero(counts)
        yield pa.record_batch(
            [*indices, totals[indices], counts[indices]],
            ["cluster", "axis", "total", "count"],
        )

    partial_sums_df = pivot_distances_df.mapInArrow(
        compute_partial_sums, "cluster long, axis long, total long, count long"
    )
    sums_df = partial_sums_df.groupBy("cluster", "axis").agg(
        F.sum(F.col("total").cast("decimal(38,0)")), F.sum("count")
    )
    centroids = search.centroids.copy()
    for cluster, axis, total, count in sums_df.collect():
        centroids[cluster, axis] = int(total) // count
    return centroids


def _assign_to_centroids(
    pivot_distances_df: DataFrame, search: PivotSearch
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, assignments in search.scan(batches):
            yield pa.record_batch(
                [ids, *assignments], ["vec_id", "cluster", "distance", "measured"]
            )

    return pivot_distances_df.mapInArrow(
        assign_partition, "vec_id long, cluster int, distance long, measured int"
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
