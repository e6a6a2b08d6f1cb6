"""Exact k-means over integer vectors, using the Shallot algorithm (Borgelt, 2020) for nearest-centroid search.

Each vector is stored with its nearest and second-nearest centroid, an upper bound on the distance to the nearest, and
a lower bound on the distance to any other. After a centroid update, the bounds are relaxed by the centroid shifts, and
only vectors whose bounds overlap need a new search. The search starts at the closer of the two stored centroids and
visits its neighbours by increasing distance, within a radius that shrinks whenever a closer second-nearest is found.

Bounds are used only for pruning and are rounded conservatively. The remaining candidates are compared by exact squared
distance, so the result is identical to Lloyd's algorithm regardless of partitioning.

Each iteration is a single pass that writes the vectors and their bounds to shared scratch storage. Vectors are never
shuffled: only the partial sums of reassigned vectors are, and the driver holds only the centroids.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_last,
    col,
    concat,
    exists,
    get,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
    stack,
)

from lossbook.llm.corpus import read_corpus
from lossbook.llm.vectors import as_matrix, rebatch, is_finite, quantise
from lossbook.session import ship_library
from lossbook.storage import release_scratch, scratch_path

DIMENSIONS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
# The centroids and their sorted neighbours are broadcast to every task, which takes up to 120 MB at these limits.
MAX_CLUSTERS, MAX_DIMENSIONS = 2048, 4096

# Sized so that a block of vectors stays in the CPU cache during the search.
_BLOCK_ENTRIES = 1 << 16
# Well above the relative rounding error of a square root or a sum.
_BOUND_TOLERANCE = 1e-12
_BOUND_COLUMNS = ("nearest", "second", "upper", "lower")
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


def cluster_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each finite embedding's cluster and squared centroid distance, with the inertia and centroid digest."""
    embeddings = read_corpus(spark, source, "embeddings").filter(is_finite("embedding"))
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    result = cluster_vectors(vectors, DIMENSIONS, CLUSTERS, ROUNDS, SEED)

    inertia = dict(result.assigned.groupBy("cluster").sum("distance").collect())
    csv_rows = [",".join(map(str, centroid)) for centroid in result.centroids.tolist()]
    by_cluster = {
        "cluster_inertia": lit(
            [inertia.get(cluster, 0) for cluster in range(len(csv_rows))]
        ).cast("array<long>"),
        "centroid_sha256": lit(
            [hashlib.sha256(row.encode()).hexdigest() for row in csv_rows]
        ).cast("array<string>"),
    }
    return (
        result.assigned.withColumns(
            {name: get(values, "cluster") for name, values in by_cluster.items()}
        )
        .withColumn("inertia", lit(sum(inertia.values())).cast("long"))
        .select(
            "vec_id",
            "cluster",
            "distance",
            "cluster_inertia",
            "inertia",
            "centroid_sha256",
        )
    )


@dataclass(frozen=True)
class Clustering:
    """A k-means result. `assigned` holds `vec_id`, `cluster` (a row index into `centroids`) and squared `distance`."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame, dimensions: int, n_clusters: int, max_iter: int, seed: int = 0
) -> Clustering:
    """Run k-means on rows with a bigint `vec_id` and an integer array `vector`. Other columns are ignored.

    Centroids are initialised to the vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns every
    vector to its nearest centroid, then updates each centroid to its cluster's mean, rounded down. A final pass
    assigns the vectors to the resulting centroids.

    Ties go to the lowest cluster index, and an empty cluster keeps its centroid. Vectors that are null, contain a null
    or do not have `dimensions` entries are dropped. Duplicate rows are counted separately, and rows with a null id
    are chosen last as initial centroids. The number of clusters is capped at the number of vectors, so empty input
    produces none. An entry large enough to overflow a squared distance raises an error.
    """
    if not (1 <= n_clusters <= MAX_CLUSTERS and 1 <= dimensions <= MAX_DIMENSIONS):
        raise ValueError(
            f"there must be 1 to {MAX_CLUSTERS} clusters and 1 to {MAX_DIMENSIONS} dimensions"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    vectors = vectors.filter((size("vector") == dimensions) & ~exists("vector", isnull))

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        vectors.withColumn("draw", sample_key)
        .orderBy(asc_nulls_last("draw"), "vector")
        .take(n_clusters)
    )
    if not seed_rows:
        return Clustering(
            spark.createDataFrame([], _ASSIGNMENT_SCHEMA),
            np.zeros((0, dimensions), np.int64),
        )
    initial = np.array([row.vector for row in seed_rows], np.int64)
    centroids = Centroids.at(initial, initial)
    totals = np.zeros((len(initial), dimensions + 1), np.int64)

    initial_bounds = dict(zip(_BOUND_COLUMNS, map(lit, (0, 1, math.inf, 0.0))))
    state_df = vectors.withColumns({**initial_bounds, "before": lit(None).cast("int")})
    state_paths = []
    for _ in range(max_iter):
        state_paths.append(_write_assignments(state_df, centroids, last=False))
        state_df = spark.read.schema(state_df.schema).parquet(state_paths[-1])
        release_scratch(spark, *state_paths[-2:-1])
        totals += _compute_cluster_deltas(state_df, totals.shape)
        state_df = state_df.withColumn("before", col("nearest"))
        sums, sizes = totals[:, :-1], totals[:, -1:]
        means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.positions)
        centroids = Centroids.at(means, centroids.positions)
        if not centroids.moved.any():
            break
    assignments = spark.read.schema(_ASSIGNMENT_SCHEMA).parquet(
        _write_assignments(state_df, centroids, last=True)
    )
    release_scratch(spark, *state_paths[-1:])
    return Clustering(assignments, centroids.positions)


def _write_assignments(state_df: DataFrame, centroids: "Centroids", last: bool) -> str:
    """Write the vectors with updated bounds, or only their assignments if `last` is true. Return the output path."""
    spark = state_df.sparkSession
    centroids_bc = spark.sparkContext.broadcast(centroids)
    dimensions = centroids.positions.shape[1]

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _BLOCK_ENTRIES // dimensions):
            vectors = _validate_magnitude(
                as_matrix(block["vector"], dimensions, np.int64)
            )
            bounds = Bounds(*(block[name].to_numpy().copy() for name in _BOUND_COLUMNS))
            bounds.follow(vectors, centroids_bc.value)
            if last:
                columns = {
                    "cluster": bounds.nearest,
                    "distance": centroids_bc.value.distances(vectors, bounds.nearest),
                }
            else:
                columns = {
                    "vector": block["vector"],
                    **vars(bounds),
                    "before": block["before"],
                }
            yield from pa.table({"vec_id": block["vec_id"], **columns}).to_batches()

    path = scratch_path(spark, "clustering")
    state_df.mapInArrow(
        assign_clusters, _ASSIGNMENT_SCHEMA if last else state_df.schema.toNullable()
    ).write.parquet(path)
    centroids_bc.destroy()
    return path


def _compute_cluster_deltas(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return the net change in each cluster's vector sum, with the net change in its size as the last column."""
    entry = col("entry")
    reassigned = state_df.filter(~col("before").eqNullSafe(col("nearest")))
    changes = (
        reassigned.select(
            "before",
            "nearest",
            posexplode(array_append("vector", 1)).alias("place", "entry"),
        )
        .select(
            "place",
            stack(lit(2), "nearest", entry, "before", -entry).alias("cluster", "entry"),
        )
        .dropna()
        .groupBy("cluster", "place")
        .agg(F.sum(entry).alias("change"))
        .toArrow()
    )
    deltas = np.zeros(shape, np.int64)
    deltas[changes["cluster"].to_numpy(), changes["place"].to_numpy()] = changes[
        "change"
    ].to_numpy()
    return deltas


@dataclass(frozen=True)
class Centroids:
    """The centroids of one iteration, with their `neighbours` sorted by increasing distance.

    `moved` is an upper bound on each centroid's shift since the previous iteration. `gaps` holds a lower bound on the
    distance to each neighbour, and each of its rows ends with infinity.
    """

    positions: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, positions: np.ndarray, previous: np.ndarray) -> "Centroids":
        _validate_magnitude(positions)
        gaps = _distance_lower_bound(
            np.array([_squared_norms(positions - position) for position in positions])
        )
        np.fill_diagonal(gaps, np.inf)
        neighbours = np.argsort(gaps, axis=1).astype(np.int32)
        return cls(
            positions,
            _distance_upper_bound(_squared_norms(positions - previous)),
            neighbours,
            np.sort(gaps, axis=1),
        )

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each vector to the centroid given for it in `clusters`."""
        return _squared_norms(vectors - self.positions[clusters])

    def search(
        self,
        vectors: np.ndarray,
        nearest: np.ndarray,
        second: np.ndarray,
        nearest_dist: np.ndarray,
    ) -> tuple:
        """Find each vector's two nearest centroids and their squared distances, given two distinct initial guesses."""
        best = nearest.copy()
        best_dist = nearest_dist.copy()
        second_best = second.copy()
        second_dist = np.full(len(vectors), np.iinfo(np.int64).max)

        def update_two_nearest(rows: np.ndarray, candidates: np.ndarray) -> None:
            dist = self.distances(vectors[rows], candidates)
            is_best = (dist < best_dist[rows]) | (
                (dist == best_dist[rows]) & (candidates < best[rows])
            )
            farther = np.where(is_best, best[rows], candidates)
            farther_dist = np.maximum(best_dist[rows], dist)
            best[rows[is_best]], best_dist[rows[is_best]] = (
                candidates[is_best],
                dist[is_best],
            )
            is_second = farther_dist < second_dist[rows]
            second_best[rows[is_second]], second_dist[rows[is_second]] = (
                farther[is_second],
                farther_dist[is_second],
            )

        rows = np.arange(len(vectors))
        update_two_nearest(rows, second)
        centre = best.copy()
        visited = second_best.copy()
        centre_bound = _distance_upper_bound(best_dist)
        for rank in range(len(self.positions) - 1):
            # Prune centroids beyond this radius from the centre: they are farther from the vector than the second best.
            rows = rows[
                self.gaps[centre[rows], rank]
                <= centre_bound[rows] + _distance_upper_bound(second_dist[rows])
            ]
            if not len(rows):
                break
            candidates = self.neighbours[centre[rows], rank]
            is_new = candidates != visited[rows]
            update_two_nearest(rows[is_new], candidates[is_new])
        return best, second_best, best_dist, second_dist


@dataclass
class Bounds:
    """Per-vector distance bounds: `upper` for the `nearest` centroid, and `lower` for `second` and all others."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    def follow(self, vectors: np.ndarray, centroids: Centroids) -> None:
        """Update the bounds and cluster assignments in place after a centroid update."""
        if len(centroids.positions) == 1:
            return
        most_moved, second_most_moved = np.argsort(-centroids.moved)[:2]
        max_other_shift = centroids.moved[
            np.where(self.nearest == most_moved, second_most_moved, most_moved)
        ]
        self.upper = (self.upper + centroids.moved[self.nearest]) * (
            1 + _BOUND_TOLERANCE
        )
        self.lower = np.maximum(self.lower - max_other_shift, 0) * (
            1 - _BOUND_TOLERANCE
        )
        # A vector also keeps its assignment if it is within half the distance from its centroid to the closest other.
        prune_threshold = np.maximum(self.lower, centroids.gaps[self.nearest, 0] / 2)

        rows = np.flatnonzero(self.upper >= prune_threshold)
        nearest_dist = centroids.distances(vectors[rows], self.nearest[rows])
        self.upper[rows] = _distance_upper_bound(nearest_dist)
        needs_search = self.upper[rows] >= prune_threshold[rows]
        rows = rows[needs_search]
        nearest_dist = nearest_dist[needs_search]
        result = centroids.search(
            vectors[rows], self.nearest[rows], self.second[rows], nearest_dist
        )
        self.nearest[rows], self.second[rows] = result[:2]
        self.upper[rows], self.lower[rows] = _distance_upper_bound(
            result[2]
        ), _distance_lower_bound(result[3])


def _validate_magnitude(vectors: np.ndarray) -> np.ndarray:
    limit = math.isqrt(2**60 // vectors.shape[1])
    if vectors.min() < -limit or vectors.max() > limit:
        raise ValueError(
            f"entries must lie within ±{limit}, so that squared distances fit 64 bits"
        )
    return vectors


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def _distance_upper_bound(squared_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances) * (1 + _BOUND_TOLERANCE)


def _distance_lower_bound(squared_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_distances) * (1 - _BOUND_TOLERANCE)
