import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from propensity.errors import InvalidInputError
from propensity.llm import jobs, jobs_sql
from propensity.llm.centroid_bounds import centroid_shift_bounds
from propensity.llm.clustering import KMeansConfig, cluster_embeddings
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table

SCHEMA = "vec_id long, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], config: KMeansConfig
) -> tuple[list[tuple], np.ndarray]:
    """Run brute-force k-means using Python's arbitrary-precision integers."""
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
    ]
    rows.sort(
        key=lambda row: (row[0] is None, sha256(f"{config.seed}:{row[0]}"), row[1])
    )
    vectors = np.array([vector for _, vector in rows], object)
    centroids = vectors[: config.n_clusters].copy()
    for iteration in range(config.n_rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < config.n_rounds else ():
            members = vectors[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    ids = [vec_id for vec_id, _ in rows]
    return list(zip(ids, nearest.tolist(), distances.min(axis=1))), centroids


@pytest.mark.parametrize("n_dimensions", [1, 2, 3, 16])
def test_shift_bounds_hold_for_points_within_cluster_radius(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    bounds_and_shifts = []
    for std in (0.3, 1, 3, 30) * 10:
        old = rng.normal(0, std, (8, n_dimensions))
        new = old + rng.normal(size=old.shape) * (rng.random((8, 1)) < 0.9)
        radii = rng.exponential(size=8) * (rng.random(8) < 0.9)
        bounds = centroid_shift_bounds(old, new, radii)
        directions = rng.normal(size=(400, n_dimensions))
        offsets = directions / np.linalg.norm(directions, axis=1)[:, None]
        offsets[::2] *= rng.random((200, 1))
        for cluster, points in enumerate(old[:, None] + radii[:, None, None] * offsets):
            before, after = (
                np.linalg.norm(points[:, None] - c, axis=2) for c in (old, new)
            )
            assert ((before - after).max(axis=0) <= bounds[cluster]).all()
        shifts = np.linalg.norm(new - old, axis=1)
        assert (bounds <= 1.00001 * shifts).all()
        bounds_and_shifts.append((bounds.mean(), shifts.mean()))
    assert np.divide(*np.sum(bounds_and_shifts, axis=0)) < 0.6


def test_bounds_prune_most_scans_without_changing_assignments(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(0, 6, (12, 4))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 4)
    )
    rows = list(enumerate(points.tolist() + [[1.0, 2.0, 3.0, 4.0]] * 750))
    config = KMeansConfig(n_clusters=12, n_rounds=6, n_dimensions=4, scale=8)
    result = cluster_embeddings(table(spark, rows, SCHEMA), config)
    members, centroids = reference_kmeans(rows, config)
    assert_same_rows(result.members, members)
    assert [
        row.centroid for row in sorted(result.clusters.collect())
    ] == centroids.tolist()
    assert result.n_scanned[0] == len(rows) > 3 * result.n_scanned[-1]


def test_handles_invalid_vectors_ties_and_large_values(spark):
    grid = [[x / 2, y / 2] for x in range(-3, 4) for y in range(-3, 4)]
    outliers = [[5e8 + step / 2, -5e8] for step in range(4)]
    valid = [
        *enumerate(grid + outliers),
        (3, grid[3]),
        (4, [9.0, 9.0]),
        (None, [-0.0, -1e-30]),
    ]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0],
        [0, -math.inf],
        [1e300, 0],
    ]
    rows = valid + [(100 + i, vector) for i, vector in enumerate(invalid)]
    config = KMeansConfig(n_clusters=20, n_rounds=2, n_dimensions=2, scale=2)
    result = cluster_embeddings(table(spark, rows, SCHEMA), config)
    assert_same_rows(result.members, reference_kmeans(valid, config)[0])


@pytest.mark.parametrize("n_rounds", [0, 3])
def test_extreme_outliers_are_clustered_with_exact_distances(spark, n_rounds):
    rng = np.random.default_rng(n_rounds)
    extreme_values = [3e5, -1e7, 2.0**47, -(2.0**53), 1e17, 1e30, -3.4e38]
    outliers = [[value, step / 64] for value in extreme_values for step in (-1, 0, 2)]
    rows = list(
        enumerate(rng.normal(size=(40, 2)).tolist() + outliers + [[1e30 + 2e14, 0.0]])
    )
    config = KMeansConfig(n_clusters=12, n_rounds=n_rounds, n_dimensions=2)
    result = cluster_embeddings(table(spark, rows, SCHEMA), config)
    members, centroids = reference_kmeans(rows, config)

    def long_or_none(value: int) -> int | None:
        return value if value < 2**63 else None

    assert result.centroids == centroids.tolist()
    expected = [
        (vec_id, cluster, long_or_none(distance))
        for vec_id, cluster, distance in members
    ]
    assert sorted(map(tuple, result.members.collect())) == sorted(expected)
    inertias = [
        long_or_none(sum(row[2] for row in members if row[1] == i)) for i in range(12)
    ]
    assert [row.inertia for row in sorted(result.clusters.collect())] == inertias


def test_job_handles_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_clusters(spark, str(tmp_path)).collect() == []


def test_small_input_gives_fewer_clusters_and_duplicate_centroids_leave_one_empty(
    spark,
):
    config = KMeansConfig(n_rounds=1, n_dimensions=1)
    duplicate_result = cluster_embeddings(
        table(spark, [(1, [0.5]), (2, [0.5])], SCHEMA), config
    )
    assert_same_rows(duplicate_result.clusters, [(0, [32], 2, 0), (1, [32], 0, 0)])
    empty_result = cluster_embeddings(table(spark, [], SCHEMA), config)
    assert empty_result.members.collect() == empty_result.clusters.collect() == []
    with pytest.raises(InvalidInputError):
        KMeansConfig(n_clusters=0)


def test_job_assignments_match_reference_and_sql(spark, data_dir):
    data = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    members, centroids = reference_kmeans(
        list(zip(data["vec_id"], data["embedding"])), KMeansConfig()
    )
    inertias = [
        sum(row[2] for row in members if row[1] == cluster) for cluster in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    result = jobs.embedding_clusters(spark, data_dir)
    assert_same_rows(result, expected)
    assert_matches_sql(result, data_dir, jobs_sql.EMBEDDING_CLUSTERS)
