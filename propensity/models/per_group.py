"""One logistic model per group of rows, such as a branch, with shared preprocessing.

Group sizes are heavily skewed. The many small groups are fitted in parallel, each within one task.
A group too large for one task is distributed across the cluster and fitted as a separate dataset.
"""

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from propensity.concurrency import parallelism, map_concurrently
from propensity.functions.codegen import without_whole_stage_codegen
from propensity.functions.decisions import sigmoid
from propensity.functions.literals import array_literal
from propensity.models.descent import run_gradient_descent_in_memory
from propensity.models.design import (
    assign_slots,
    cache_encoded,
    encode,
    encoded_names,
    rare_column_names,
)
from propensity.models.logistic import (
    LogisticModel,
    Schedule,
    fit_schedules,
    trainable_mask,
)
from propensity.models.objective import WeightLayout
from propensity.models.preparation import Preparation
from propensity.models.term_sums import reindex_rare_terms
from propensity.sources.small_tables import collect_small, create_small_table
from propensity.sources.storage import scratch_folder

# Groups below the lower bound are never worth distributing; those above the upper always are.
_FEW_ROWS, _MANY_ROWS = 20_000, 1_000_000
_RESULT_COLUMNS = "n_train bigint, final_loss double, weights array<double>"
_RARE_COLUMNS = "term_no bigint, weight double"


def max_rows_per_task(spark: SparkSession, n_train: int) -> int:
    """Return the largest group size that one task can fit without becoming a straggler."""
    return min(max(n_train // (4 * parallelism(spark)), _FEW_ROWS), _MANY_ROWS)


def fit_per_group(
    train_df: DataFrame,
    preparation: Preparation,
    key: str,
    schedule: Schedule,
    max_task_rows: int,
) -> DataFrame:
    """Fit a model per non-null ``key`` and return its ``n_train``, ``final_loss`` and ``weights``.

    ``weights`` holds the bias, then the embedded terms' weights. Each rare level present in a group
    adds a row with only the key, ``term_no`` and ``weight``; any other level has weight 0.
    """
    encoded_df = encode(train_df.where(col(key).isNotNull()), preparation, keep=[key])
    slots = assign_slots(encoded_df, preparation)
    schema = f"{key} {dict(encoded_df.dtypes)[key]}, {_RESULT_COLUMNS}, {_RARE_COLUMNS}"
    sizes_df = encoded_df.groupBy(key).agg(count("*").alias("n_train"))
    large_groups = _find_large_groups(sizes_df, key, max_task_rows)
    if not large_groups:
        return _fit_small_groups(encoded_df, preparation, slots, schedule, schema)

    salted_df = _salt_large_groups(encoded_df, large_groups, key, max_task_rows)
    is_large = col("group_no").isNotNull()
    small_groups_df = salted_df.where(~is_large).select(*encoded_df.columns)
    small_models_df = _fit_small_groups(
        small_groups_df, preparation, slots, schedule, schema
    )
    large_models = _fit_large_groups(
        salted_df.where(is_large), large_groups, preparation, slots, schedule
    )
    rows = [
        (
            group,
            large_groups[group],
            model.losses[-1],
            [model.bias, *model.weights.values()],
            None,
            None,
        )
        for group, model in large_models.items()
    ]
    model_dfs = [
        small_models_df,
        create_small_table(train_df.sparkSession, rows, schema),
    ]
    for group, model in large_models.items() if preparation.wide else ():
        nonzero_weights_df = model.rare_weights.where(col("weight") != 0)
        model_dfs.append(
            nonzero_weights_df.select(lit(group).alias(key), "term_no", "weight")
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), model_dfs
    )


def score_per_group(
    df: DataFrame,
    models_df: DataFrame,
    preparation: Preparation,
    key: str,
    max_task_rows: int,
) -> DataFrame:
    """Return ``key``, ``label`` and predicted ``probability`` for rows whose group has a model.

    The join is salted to avoid skew: a large group's model is replicated once per salt value.
    """
    encoded_df = encode(df, preparation, keep=[key])
    rare_cols = rare_column_names(preparation)
    for name in rare_cols:
        rare_weights_df = models_df.select(key, "term_no", "weight").toDF(
            key, name, f"{name}_weight"
        )
        encoded_df = encoded_df.join(rare_weights_df, [key, name], "left")
    salted_df = _salt_large_groups(
        encoded_df,
        _find_large_groups(models_df, key, max_task_rows),
        key,
        max_task_rows,
    )
    max_salt = ceil(col("n_train") / max_task_rows) - 1
    salt = explode(sequence(lit(0), max_salt)).alias("slice")
    replicated_models_df = models_df.where(isnull("term_no")).select(
        key, "weights", salt
    )

    weights = col("weights")
    feature_cols = encoded_names(preparation)
    n_numeric = len(preparation.scales)
    numeric_scores = [
        col(name) * weights[i]
        for i, name in enumerate(feature_cols[:n_numeric], start=1)
    ]
    terms = map(col, feature_cols[n_numeric:])
    level_scores = [when(term > 0, weights[term]).otherwise(0.0) for term in terms]
    level_scores += [zeroifnull(f"{name}_weight") for name in rare_cols]
    log_odds = without_whole_stage_codegen(
        sum([*numeric_scores, *level_scores], weights[0])
    )
    probability = sigmoid(log_odds).alias("probability")
    return salted_df.join(replicated_models_df, [key, "slice"]).select(
        key, "label", probability
    )


def group_parameters(
    models_df: DataFrame, preparation: Preparation, key: str
) -> DataFrame:
    """Return one row per group and parameter, omitting absent rare levels. Term 0 is the bias."""
    features, levels = zip((None, None), *preparation.terms)
    position = col("place")
    embedded_df = models_df.select(
        key, posexplode("weights").alias("place", "weight")
    ).select(
        key,
        array_literal([0, *preparation.term_numbers.values()], "int")[position].alias(
            "term_no"
        ),
        array_literal(features, "string")[position].alias("feature"),
        array_literal(levels, "string")[position].alias("level_name"),
        "weight",
    )
    if not preparation.wide:
        return embedded_df
    rare_df = models_df.join(preparation.rare_terms(), "term_no")
    return embedded_df.union(rare_df.select(*embedded_df.columns))


def _find_large_groups(sizes_df: DataFrame, key: str, max_task_rows: int) -> dict:
    """Return the training row count of each group that is too large for one task."""
    large_groups_df = sizes_df.where(col("n_train") > max_task_rows).select(
        key, "n_train"
    )
    return dict(
        collect_small(
            large_groups_df, "groups too large for a task; raise max_task_rows"
        )
    )


def _salt_large_groups(
    encoded_df: DataFrame, large_groups: Mapping, key: str, max_task_rows: int
) -> DataFrame:
    """Add each large group's ``group_no`` and a ``slice`` salt to split its rows across tasks."""
    groups_df = create_small_table(
        encoded_df.sparkSession,
        [
            (group, i, math.ceil(n / max_task_rows))
            for i, (group, n) in enumerate(large_groups.items())
        ],
        f"{key} {encoded_df.schema[key].dataType.simpleString()}, group_no int, n_slices bigint",
    )
    # Include the source partition ID in the hash to spread rows even when many are duplicates.
    row_hash = xxhash64(spark_partition_id(), *encoded_df.columns)
    return (
        encoded_df.join(broadcast(groups_df), key, "left")
        .withColumn("slice", pmod(row_hash, coalesce("n_slices", lit(1))))
        .drop("n_slices")
    )


def _fit_small_groups(
    encoded_df: DataFrame,
    preparation: Preparation,
    slots: WeightLayout,
    schedule: Schedule,
    schema: str,
) -> DataFrame:
    key = encoded_df.columns[0]
    learning_rate = schedule.learning_rate
    n_steps = schedule.n_steps
    trainable = trainable_mask(preparation, slots, schedule.without)
    rare_cols = rare_column_names(preparation)
    frozen_terms = preparation.spans.get(schedule.without, range(0))

    def fit_group(group: pa.Table) -> pa.Table:
        rare_term_nos = np.array(
            [group[name].to_numpy() for name in rare_cols], np.int64
        )
        terms, local_term_nos, group_slots = reindex_rare_terms(rare_term_nos, slots)
        group_trainable = np.append(
            trainable, (terms < frozen_terms.start) | (terms >= frozen_terms.stop)
        )
        rows = pa.table(
            [*group.drop_columns([key, *rare_cols]), *local_term_nos],
            group.column_names[1:],
        )
        weights, loss = run_gradient_descent_in_memory(
            rows, group_slots, learning_rate, n_steps, group_trainable
        )
        nulls = [None] * len(terms)
        return pa.table(
            {
                key: pa.repeat(group[key][0], 1 + len(terms)),
                "n_train": [len(group), *nulls],
                "final_loss": [loss, *nulls],
                "weights": [weights[slots.of_term], *nulls],
                "term_no": pa.array([None, *terms], pa.int64()),
                "weight": pa.array([None, *weights[slots.width :]], pa.float64()),
            }
        )

    # Fitting costs far more than the data size suggests, so Spark must not coalesce the partitions.
    n_partitions = 2 * parallelism(encoded_df.sparkSession)
    return (
        encoded_df.repartition(n_partitions, key)
        .groupBy(key)
        .applyInArrow(fit_group, schema)
    )


def _fit_large_groups(
    salted_df: DataFrame,
    large_groups: Mapping,
    preparation: Preparation,
    slots: WeightLayout,
    schedule: Schedule,
) -> dict[object, LogisticModel]:
    """Fit the large groups, staging the rows partitioned by group so each fit reads only its own."""
    spark = salted_df.sparkSession
    repartitioned_df = salted_df.repartition("group_no", "slice")
    with scratch_folder(spark, "large-groups") as folder:
        feature_cols = [*encoded_names(preparation), *rare_column_names(preparation)]
        repartitioned_df.select("group_no", "label", *feature_cols).write.partitionBy(
            "group_no"
        ).parquet(folder)

        def fit_group(group_no: int) -> LogisticModel:
            group_df = spark.read.parquet(f"{folder}/group_no={group_no}")
            with cache_encoded(group_df, preparation, slots) as design:
                return fit_schedules(design, [schedule])[schedule]

        return dict(
            zip(
                large_groups,
                map_concurrently(spark, fit_group, range(len(large_groups))),
            )
        )
