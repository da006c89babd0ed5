"""K-means clustering of embeddings, using integer arithmetic for exactly reproducible results.

Vectors are never shuffled. Each iteration writes them to storage with their cluster and distance
bound, and collects only per-cluster aggregates. Losing an executor requires recomputing only part
of one iteration.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    forall,
    greatest,
    lit,
    log2,
    posexplode,
    sha2,
    transform,
    try_sum,
    when,
)

from propensity.errors import InvalidInputError
from propensity.llm.centroid_bounds import ASSIGNMENT_SCHEMA, Assignment, integers
from propensity.sources.small_tables import create_small_table
from propensity.sources.storage import scratch_folder, stored

_CLUSTER_SCHEMA = "cluster int, centroid array<double>, n_vectors long, inertia long"

# Well above the float32 range. Sums of squares of much larger values overflow a double.
_INFINITY_THRESHOLD = 1e100
# Components below this are summed as longs, which is safe for clusters of 500 billion vectors.
_LARGE_COMPONENT_THRESHOLD = 1 << 24
_SIGNIFICAND_BITS = 53


@dataclass(frozen=True)
class KMeansConfig:
    """K-means parameters. Each component x is quantised to the integer ``floor(scale * x)``."""

    n_clusters: int = 16
    n_rounds: int = 3
    n_dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.n_dimensions, self.scale) < 1 or self.n_rounds < 0:
            raise InvalidInputError(f"The settings have to be positive: {self}.")


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`cluster_embeddings`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters``
    has each ``cluster``'s ``centroid``, ``n_vectors`` and ``inertia`` (sum of squared distances).
    A distance or inertia that overflows a long is null. ``centroids`` lists the components as
    integers, which stay exact beyond double precision. ``n_scanned`` is the number of vectors in
    each assignment step that were not pruned by the bounds and needed a full centroid scan.
    """

    members: DataFrame
    clusters: DataFrame
    centroids: list[list[int]]
    n_scanned: list[int]


def cluster_embeddings(
    embeddings: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Run Lloyd's k-means on ``vec_id`` and ``embedding``, followed by a final assignment step.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order. Each vector is assigned to its nearest centroid, with ties broken by the lowest index.
    Each centroid is then updated to its cluster's mean, rounded down; empty clusters keep theirs.

    An embedding is dropped if it is null, has the wrong length, or has a null or non-finite
    component; magnitudes of 1e100 or more count as infinite. Other outliers are handled exactly.
    Rows are not deduplicated; rows with equal ids are ordered by vector, and null ids sort last.
    Other columns are ignored. Too few vectors yield fewer clusters, and empty input yields none.
    """
    spark = embeddings.sparkSession
    vectors = _quantise_embeddings(embeddings, config)
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    seeds = vectors.orderBy(sample_key.asc_nulls_last(), "vector").take(
        config.n_clusters
    )
    output_cols = ["vec_id", "cluster", "distance"]
    if not seeds:
        empty_members = create_small_table(spark, [], ASSIGNMENT_SCHEMA).select(
            *output_cols
        )
        return ClusteringResult(
            empty_members, create_small_table(spark, [], _CLUSTER_SCHEMA), [], []
        )

    step = Assignment(
        integers(np.array([seed.vector for seed in seeds])), np.zeros(len(seeds))
    )
    assignments = vectors.withColumns({"cluster": lit(0), "lower": lit(0.0)})
    n_scanned = []
    with ExitStack() as cleanup_stack:
        for _ in range(config.n_rounds):
            # Delete the previous iteration's files as soon as this iteration's are written.
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    scratch_folder(spark, "clustering")
                )
                assignments = stored(
                    assignments.mapInArrow(step.apply, ASSIGNMENT_SCHEMA), folder
                )
            cluster_stats = _collect_cluster_stats(
                assignments, *_centroid_update_aggregates(config.n_dimensions)
            )
            n_scanned.append(sum(stats.n_scanned for stats in cluster_stats))
            step = _moved(step.centroids, assignments, cluster_stats)
        members = stored(
            assignments.mapInArrow(step.apply, ASSIGNMENT_SCHEMA).select(
                *output_cols, "scanned"
            )
        )

    cluster_stats = _collect_cluster_stats(members)
    totals = {
        stats.cluster: (stats.n_vectors, stats.inertia) for stats in cluster_stats
    }
    float_centroids = step.centroids.astype(float)
    cluster_rows = [
        (i, centroid, *totals.get(i, (0, 0)))
        for i, centroid in enumerate(float_centroids)
    ]
    clusters = create_small_table(spark, cluster_rows, _CLUSTER_SCHEMA)
    n_scanned.append(sum(stats.n_scanned for stats in cluster_stats))
    return ClusteringResult(
        members.select(*output_cols), clusters, step.centroids.tolist(), n_scanned
    )


def sum_or_null_on_overflow(col_name: str) -> Column:
    """Sum a long column, returning null if the sum overflows or any value is null (overflowed)."""
    return when(count(col_name) == count("*"), try_sum(col_name))


def _quantise_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    def safe_floor(x: Column) -> Column:
        is_large_integer = F.abs(x) >= 2.0**_SIGNIFICAND_BITS
        return when(is_large_integer, x).otherwise(floor(x).cast("double"))

    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < _INFINITY_THRESHOLD)
    valid_embeddings = embeddings.where(
        (array_size(embedding) == config.n_dimensions) & is_finite
    )
    vector = transform(embedding, lambda x: safe_floor(config.scale * x))
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def _collect_cluster_stats(assignments: DataFrame, *extra_aggs: Column) -> list[Row]:
    """Collect one row of statistics per non-empty cluster."""
    counts = count("*").alias("n_vectors"), count_if("scanned").alias("n_scanned")
    inertia = sum_or_null_on_overflow("distance").alias("inertia")
    return assignments.groupBy("cluster").agg(*counts, inertia, *extra_aggs).collect()


def _centroid_update_aggregates(n_dimensions: int) -> list[Column]:
    """Return aggregates for a cluster's ``radius``, small-component ``sums`` and ``has_large``."""
    sums = (
        expr(
            f"sum(bigint(if(abs(vector[{dim}]) < {_LARGE_COMPONENT_THRESHOLD}, vector[{dim}], 0)))"
        )
        for dim in range(n_dimensions)
    )
    return [
        F.max("upper").alias("radius"),
        array(*sums).alias("sums"),
        bool_or(_has_large_component()).alias("has_large"),
    ]


def _has_large_component() -> Column:
    return (
        greatest(array_max("vector"), -array_min("vector"))
        >= _LARGE_COMPONENT_THRESHOLD
    )


def _sum_large_components(assignments: DataFrame) -> list[Row]:
    """Sum large components, split as ``significand * 2 ** shift``, by cluster, dimension and shift."""
    components = assignments.where(_has_large_component()).select(
        "cluster", posexplode("vector").alias("at", "x")
    )
    large_components = components.where(F.abs("x") >= _LARGE_COMPONENT_THRESHOLD)
    shift = greatest(floor(log2(F.abs("x"))) - _SIGNIFICAND_BITS, lit(0))
    significand = (col("x") / F.pow(2.0, "shift")).cast("long").cast("decimal(38)")
    groups = large_components.withColumn("shift", shift).groupBy(
        "cluster", "at", "shift"
    )
    return groups.agg(F.sum(significand)).collect()


def _moved(
    centroids: np.ndarray, assignments: DataFrame, cluster_stats: list[Row]
) -> Assignment:
    sums = {stats.cluster: np.array(stats.sums, object) for stats in cluster_stats}
    if any(stats.has_large for stats in cluster_stats):
        for cluster, dim, shift, significand_sum in _sum_large_components(assignments):
            sums[cluster][dim] += int(significand_sum) << shift
    new_centroids = centroids.copy()
    radii = np.zeros(len(centroids))
    for stats in cluster_stats:
        new_centroids[stats.cluster] = sums[stats.cluster] // stats.n_vectors
        radii[stats.cluster] = stats.radius
    return Assignment.after_move(centroids, new_centroids, radii)
