"""Design matrices cached on the executors, and Spark jobs that evaluate the objective on them."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from propensity.concurrency import call_concurrently, parallelism
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.literals import array_literal
from propensity.models import descent, objective, term_sums
from propensity.models.objective import (
    ObjectiveResult,
    ObjectiveRequest,
    WeightLayout,
    Sums,
    pack,
    read_blocks,
    sum_blocks,
    unpack,
)
from propensity.models.preparation import Preparation
from propensity.models.term_sums import (
    TERM_SUMS_SCHEMA,
    Batches,
    add_by_term,
    embedded_sums_batch,
    measure_rows,
)

# Pickle the numeric modules by value, so executors do not need this package installed.
for _module in (objective, descent, term_sums):
    cloudpickle.register_pickle_by_value(_module)

# The cost of the dense Hessian is quadratic in the number of levels it covers.
MAX_DENSE_LEVELS = 120
# Partial sums above this total size are tree-aggregated, _FAN_IN at a time, before collection.
_MAX_COLLECTED_BYTES = 8 * 2**20
_FAN_IN = 64
# Maximum number of tasks per input partition when repartitioning to use idle cores.
_MAX_SPREAD = 8

TaskSum = Callable[[Batches], np.ndarray]


def encode(
    table: DataFrame, preparation: Preparation, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode rows as a label, scaled numeric features and one term index per categorical feature.

    The indices cover embedded terms only, and 0 means no term. Each wide (high-cardinality) feature
    also gets a join key: its rare level's term number, or else a negative salt to avoid join skew.
    """
    columns = [preparation.scaled(name) for name in preparation.scales]
    term_offset = len(columns)
    for name, vocabulary in preparation.vocabularies.items():
        first_term = term_offset + 1
        term_offset = term_offset + len(vocabulary.levels)
        term_numbers = array_literal([0, *range(first_term, term_offset + 1)], "int")
        columns.append(get(term_numbers, preparation.position(name)))
    columns += map(preparation.rare_term_no, preparation.wide)
    feature_cols = encoded_names(preparation)
    rare_cols = rare_column_names(preparation)
    encoded = preparation.locate(table).select(
        *keep,
        without_whole_stage_codegen(col("label").cast("int")).alias("label"),
        *(expr.alias(name) for expr, name in zip(columns, feature_cols + rare_cols)),
    )
    salt = -1 - pmod(xxhash64(spark_partition_id(), *feature_cols), 2**40)
    return encoded.withColumns({name: coalesce(name, salt) for name in rare_cols})


def encoded_names(preparation: Preparation) -> list[str]:
    """Return the feature column names produced by :func:`encode`, numeric then categorical."""
    return [f"x{i}" for i in range(len(preparation.spans))]


def rare_column_names(preparation: Preparation) -> list[str]:
    """Return the names of the trailing join key columns of :func:`encode`, one per wide feature."""
    return [f"rare{i}" for i in range(len(preparation.wide))]


def assign_slots(encoded: DataFrame, preparation: Preparation) -> WeightLayout:
    """Assign each term a slot in the weight vector.

    Terms keep their order unless there are more than ``MAX_DENSE_LEVELS`` levels, in which case
    only the most frequent levels go in the dense block.
    """
    n_numeric = len(preparation.scales)
    n_terms = len(preparation.terms)
    if n_terms - n_numeric <= MAX_DENSE_LEVELS:
        return WeightLayout(np.arange(n_terms + 1), n_numeric, n_terms + 1)
    term_col = explode(array(*encoded_names(preparation)[n_numeric:])).alias("term")
    counts = encoded.select(term_col).where(col("term") > 0).groupBy("term").count()
    top_terms = counts.orderBy(desc("count"), "term").limit(MAX_DENSE_LEVELS).collect()
    dense_terms = [*range(n_numeric + 1), *sorted(row.term for row in top_terms)]
    terms_by_slot = np.concatenate(
        [dense_terms, np.setdiff1d(np.arange(n_terms + 1), dense_terms)]
    )
    return WeightLayout(np.argsort(terms_by_slot), n_numeric, len(dense_terms))


@dataclass(frozen=True)
class DesignMatrix:
    """Serialised blocks of encoded training rows, with their preprocessing and weight layout."""

    blocks: DataFrame
    n_partitions: int
    preparation: Preparation
    slots: WeightLayout
    read_rows: Callable[[Batches], Batches] = unpack

    def measure(self, requests: Sequence[ObjectiveRequest]) -> list[ObjectiveResult]:
        """Evaluate all requests in one pass. Each task streams its rows into fixed-size sums."""
        slots = self.slots
        read_rows = self.read_rows
        total = Sums(requests, self.slots)

        def sum_partition(batches: Batches) -> np.ndarray:
            return sum_blocks(
                read_blocks(read_rows(batches), slots), requests, slots
            ).flat

        if any(request.pairs for request in requests):
            total.flat += _sparse_sum_over_tasks(
                self.blocks, sum_partition, len(total.flat)
            )
        else:
            total.flat += sum_over_tasks(
                self.blocks, self.n_partitions, sum_partition, len(total.flat)
            )
        return total.measurements()


@dataclass(frozen=True)
class WideDesignMatrix:
    """Encoded training rows with wide (high-cardinality) features.

    ``rows`` holds the rows with a rare level, partitioned for joins to a weights table. The
    remaining rows need no join and are stored as serialised ``blocks``.
    """

    rows: DataFrame
    blocks: DataFrame
    n_rows: int
    preparation: Preparation
    slots: WeightLayout

    def common_rows(self) -> DataFrame:
        """Return the label and feature columns of the rows without a rare level."""
        return self.blocks.mapInArrow(
            unpack, self.rows.drop(*rare_column_names(self.preparation)).schema
        )

    def with_points(self, points: DataFrame) -> DataFrame:
        """Left join the weights in ``points`` on rare ``term_no``, one column per wide feature."""
        joined = self.rows
        output_cols = {
            name: f"{name}_points" for name in rare_column_names(self.preparation)
        }
        for join_key, output_col in output_cols.items():
            # Use a sort-merge join: Spark cannot estimate task output size and might broadcast it.
            joined = joined.join(
                points.toDF(join_key, output_col).hint("merge"), join_key, "left"
            )
        return joined.select(*self.rows.columns, *output_cols.values())

    def sum_by_term(
        self, requests: Sequence[ObjectiveRequest], points: DataFrame
    ) -> DataFrame:
        """Evaluate all requests in one pass and return per-term sums with ``TERM_SUMS_SCHEMA``.

        ``points`` holds the requests' rare-level weights. Each batch is pre-aggregated to one row
        per term it contains, and only those rows are shuffled.
        """
        slots = self.slots
        n_wide = len(self.preparation.wide)

        def evaluate_blocks(batches: Batches) -> Batches:
            yield embedded_sums_batch(
                sum_blocks(read_blocks(unpack(batches), slots), requests, slots)
            )

        return (
            self.with_points(points)
            .mapInArrow(
                lambda batches: measure_rows(batches, requests, slots, n_wide),
                TERM_SUMS_SCHEMA,
            )
            .union(self.blocks.mapInArrow(evaluate_blocks, TERM_SUMS_SCHEMA))
            .repartition(parallelism(self.rows.sparkSession), "term_no")
            .sortWithinPartitions("term_no")
            .mapInArrow(add_by_term, TERM_SUMS_SCHEMA)
        )


AnyDesignMatrix = DesignMatrix | WideDesignMatrix


def cached_design(
    train: DataFrame, preparation: Preparation
) -> AbstractContextManager[AnyDesignMatrix]:
    """Encode and cache raw training rows for reuse by all fits inside the ``with`` block."""
    return cache_encoded(encode(train, preparation), preparation)


def cache_encoded(
    encoded: DataFrame, preparation: Preparation, slots: WeightLayout | None = None
) -> AbstractContextManager[AnyDesignMatrix]:
    """Cache encoded rows on the executors for the duration of the ``with`` block.

    The cache spills to disk and keeps its lineage, so partitions on a lost executor are recomputed.
    """
    cache_fn = _cache_by_term if preparation.wide else cache_blocks
    return cache_fn(encoded, preparation, slots or assign_slots(encoded, preparation))


@contextmanager
def cache_blocks(
    encoded: DataFrame, preparation: Preparation, slots: WeightLayout
) -> Iterator[DesignMatrix]:
    """Cache serialised blocks, so each pass copies bytes instead of converting every row again.

    Each partition is first sorted to group rows with the same label and levels, since they share
    computation.
    """
    n_partitions = encoded.rdd.getNumPartitions()
    target_partitions = min(
        encoded.sparkSession.sparkContext.defaultParallelism, _MAX_SPREAD * n_partitions
    )
    sort_key = xxhash64("label", *encoded.columns[1 + slots.n_numeric :])
    blocks = encoded.sortWithinPartitions(sort_key).mapInArrow(pack, "block binary")
    if n_partitions < target_partitions:
        blocks = blocks.repartition(target_partitions)
        n_partitions = target_partitions
    blocks.persist()
    try:
        yield DesignMatrix(blocks, n_partitions, preparation, slots)
    finally:
        blocks.unpersist()


@contextmanager
def _cache_by_term(
    encoded: DataFrame, preparation: Preparation, slots: WeightLayout
) -> Iterator[WideDesignMatrix]:
    """Cache rows with a rare level separately from the rest, which need no join.

    They are partitioned by the first wide feature's term, so that join shuffles only the weights.
    """
    spark = encoded.sparkSession
    rare_cols = rare_column_names(preparation)
    has_rare = greatest(lit(0), *rare_cols) > 0
    join_key = rare_cols[0]
    rows = (
        encoded.where(has_rare)
        .repartition(parallelism(spark), join_key)
        .sortWithinPartitions(join_key)
    )

    def count_partition(batches: Batches) -> np.ndarray:
        return np.array([sum(map(len, unpack(batches)))], float)

    rows.persist()
    try:
        with cache_blocks(
            encoded.where(~has_rare).drop(*rare_cols), preparation, slots
        ) as common:
            count_common = partial(
                sum_over_tasks, common.blocks, common.n_partitions, count_partition
            )
            n_rare, (n_common,) = call_concurrently(
                spark, rows.count, lambda: count_common(1)
            )
            yield WideDesignMatrix(
                rows, common.blocks, n_rare + int(n_common), preparation, slots
            )
    finally:
        rows.unpersist()


def sum_over_tasks(
    rows: DataFrame, n_tasks: int, sum_task: TaskSum, size: int
) -> np.ndarray:
    """Reduce each partition to an array of length ``size`` and return the element-wise sum."""

    def reduce_partitions(table: DataFrame, reduce_fn: TaskSum) -> DataFrame:
        return table.mapInArrow(
            lambda batches: [pa.record_batch({"sums": [reduce_fn(batches).tobytes()]})],
            "sums binary",
        )

    def merge_sums(batches: Batches) -> np.ndarray:
        buffers = (value.as_buffer() for batch in batches for value in batch["sums"])
        return sum(map(np.frombuffer, buffers), np.zeros(size))

    partial_sums = reduce_partitions(rows, sum_task)
    while n_tasks > 1 and 8 * size * n_tasks > _MAX_COLLECTED_BYTES:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        by_task = partial_sums.withColumn("task", spark_partition_id())
        partial_sums = reduce_partitions(
            by_task.repartition(n_tasks, "task"), merge_sums
        )
    return sum(
        (np.frombuffer(row.sums) for row in partial_sums.collect()), np.zeros(size)
    )


def _sparse_sum_over_tasks(rows: DataFrame, sum_task: TaskSum, size: int) -> np.ndarray:
    """Sparse version of :func:`sum_over_tasks` for level pairs, most of which never co-occur."""

    def emit_nonzero_sums(batches: Batches) -> Batches:
        sums = sum_task(batches)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    totals = (
        rows.mapInArrow(emit_nonzero_sums, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return np.bincount(
        *(values.to_numpy() for values in totals.toArrow()), minlength=size
    )
