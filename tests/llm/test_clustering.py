"""Test Shallot k-means against an integer implementation of Lloyd's algorithm. The vectors are synthetic."""

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lossbook.llm.clustering import (
    Bounds,
    Centroids,
    cluster_embeddings,
    cluster_vectors,
)
from tests.llm.corpora import with_clashing_columns


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans(
    rows: list[tuple], clusters: int, rounds: int, seed: int
) -> tuple[list[tuple], list[list[int]]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    vectors = np.array([vector for _, vector in rows])
    centroids = np.array(
        [vector for _, vector in sorted(rows, key=sampling_key)[:clusters]]
    )
    for _ in range(rounds):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // np.sum(
                nearest == cluster
            )
    distances = squared_distances(vectors, centroids)
    assignments = zip(
        (vec_id for vec_id, _ in rows),
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).tolist(),
    )
    return sorted(assignments, key=str), centroids.tolist()


def table(spark, rows: list[tuple], num_partitions: int = 3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, num_partitions),
        "vec_id long, vector array<long>",
    )


def initial_bounds(count: int) -> Bounds:
    return Bounds(
        np.zeros(count, np.int32),
        np.ones(count, np.int32),
        np.full(count, np.inf),
        np.zeros(count),
    )


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 3), st.integers(1, 9))
def test_bounds_stay_valid_after_centroid_updates_including_ties(
    data, dimensions, clusters
):
    elements = st.integers(-4, 4)
    vectors = data.draw(arrays(np.int64, (30, dimensions), elements=elements))
    positions = data.draw(arrays(np.int64, (clusters, dimensions), elements=elements))
    bounds = initial_bounds(len(vectors))
    for _ in range(4):
        new_positions = positions + data.draw(
            arrays(np.int64, positions.shape, elements=st.integers(-1, 1))
        )
        bounds.follow(vectors, Centroids.at(new_positions, positions))
        positions = new_positions
        distances = np.sort(np.sqrt(squared_distances(vectors, new_positions)), axis=1)
        assert (
            bounds.nearest.tolist()
            == squared_distances(vectors, new_positions).argmin(axis=1).tolist()
        )
        assert (bounds.upper >= distances[:, 0]).all() and (
            bounds.lower[:, None] <= distances[:, 1:]
        ).all()


def test_search_finds_second_nearest_centroid_from_any_initial_guess():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 99, (500, 3))
    positions = rng.integers(-99, 99, (60, 3))
    centroids = Centroids.at(positions, positions)
    guess = rng.integers(0, 59, 500)
    _, second_nearest, *distances = centroids.search(
        vectors, guess, guess + 1, centroids.distances(vectors, guess)
    )
    assert np.array_equal(
        np.column_stack(distances),
        np.sort(squared_distances(vectors, positions), axis=1)[:, :2],
    )
    assert np.array_equal(centroids.distances(vectors, second_nearest), distances[1])


def test_well_separated_clusters_need_few_distance_computations(monkeypatch):
    rng = np.random.default_rng(1)
    positions = rng.integers(-1000, 1000, (50, 8))
    vectors = np.repeat(positions, 40, axis=0) + rng.integers(-60, 60, (2000, 8))
    bounds = initial_bounds(len(vectors))
    bounds.follow(vectors, Centroids.at(positions, positions))

    batch_sizes = []
    original_distances = Centroids.distances
    monkeypatch.setattr(
        Centroids,
        "distances",
        lambda *args: batch_sizes.append(len(args[1])) or original_distances(*args),
    )
    new_positions = positions + rng.integers(-250, 250, positions.shape)
    bounds.follow(vectors, Centroids.at(new_positions, positions))
    assert np.array_equal(
        bounds.nearest, squared_distances(vectors, new_positions).argmin(axis=1)
    )
    assert 0 < sum(batch_sizes) < 0.05 * len(vectors) * len(positions)


@pytest.mark.parametrize(
    "clusters, rounds, partitions",
    [(7, 4, 1), (7, 4, 9), (1, 2, 2), (3, 0, 2), (400, 30, 3)],
)
def test_clustering_matches_lloyd_on_edge_case_rows(
    spark, clusters, rounds, partitions
):
    rng = np.random.default_rng(2)
    valid_rows = [
        (i, vector) for i, vector in enumerate(rng.integers(-5, 5, (200, 3)).tolist())
    ]
    valid_rows += (
        [(1000 + i, [1, -1, 1]) for i in range(100)]
        + valid_rows[:5]
        + [(None, [9, 9, 9]), (3, [0, 0, 7])]
    )
    invalid_rows = [(500, None), (501, [1, None, 2]), (502, []), (503, [1, 2, 3, 4])]
    df = with_clashing_columns(
        table(spark, valid_rows + invalid_rows, partitions),
        "nearest",
        "draw",
        "cluster",
        "before",
    )
    result = cluster_vectors(df, 3, clusters, rounds, seed=5)
    assignments, centroids = reference_kmeans(valid_rows, clusters, rounds, seed=5)
    assert result.centroids.tolist() == centroids
    assert sorted(map(tuple, result.assigned.collect()), key=str) == assignments


def test_rejects_values_that_could_overflow(spark):
    with pytest.raises(ValueError, match="fit 64 bits"):
        cluster_vectors(table(spark, [(1, [2**40, 0])]), 2, 2, 1)


def test_job_matches_lloyd_on_sample_data(spark, data_root):
    input_rows = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in input_rows
    ]
    assignments, centroids = reference_kmeans(rows, 40, 5, seed=2)
    inertia = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(40)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    result_df = cluster_embeddings(spark, str(data_root / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = [
        (*row, inertia[row[1]], sum(inertia), digests[row[1]]) for row in assignments
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize("sound", [0, 1])
def test_job_drops_invalid_embeddings(spark, tmp_path, sound):
    suffixes = [
        [math.nan],
        [math.inf],
        [-math.inf],
        [None],
        [],
        [0.0, 0.0],
        *[[-0.001]] * sound,
    ]
    rows = [(vec_id, [0.5] * 63 + suffix) for vec_id, suffix in enumerate(suffixes)] + [
        (9, None)
    ]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    digest = hashlib.sha256(b"128," * 63 + b"-1").hexdigest()
    assert (
        list(map(tuple, cluster_embeddings(spark, str(tmp_path)).collect()))
        == [(6, 0, 0, 0, 0, digest)] * sound
    )
