"""Incremental model training on a stream of labelled calls, without rereading old files.

Both jobs persist per-class statistics with every micro-batch. Preprocessing is refitted from them
each time, so new categorical levels are picked up and imputation values reflect all rows seen so
far. The jobs return the current model parameters, which are empty until there is enough data to
fit the preprocessing.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, isnotnull, lit

from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME
from propensity.models import bayes_terms
from propensity.models.bayes import BAYES_PARAMETER_SCHEMA
from propensity.models.design import cached_design
from propensity.models.logistic import (
    LEARNING_RATE,
    LOGISTIC_PARAMETER_SCHEMA,
    N_STEPS,
    LogisticModel,
    Schedule,
    continue_fit,
)
from propensity.models.preparation import Preparation, find_empty_numeric_features
from propensity.models.store import load_logistic, logistic_tables
from propensity.models.summary import (
    CLASS_STATISTICS_SCHEMA,
    Summary,
    merge_summaries,
    merge_statistics,
    summary_from_statistics,
)
from propensity.operators.evaluation import log_loss
from propensity.operators.features import Features, select_features
from propensity.operators.ranking import rank_within
from propensity.operators.statistics import feature_statistics
from propensity.sources.small_tables import create_small_table
from propensity.sources.storage import scratch_folder, stored
from propensity.sources.tables import CONTACT_KEYS, read_table
from propensity.sources.versions import OutputFolder
from propensity.streaming.runner import Pace, read_stream, run_stream

ROWS_PER_MINI_BATCH = 1_000_000

_MINI_BATCH_COLUMN = "lesson_no"
# Smaller mini-batch partitions do not justify the overhead of a separate task.
_MIN_ROWS_PER_PARTITION = 20_000


def stream_bayes_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update a saved naive Bayes model to match a fit on all labelled calls so far."""
    calls_df, features = _read_labelled_call_stream(spark, data_dir, pace)
    output = OutputFolder.at(spark, output_dir, "stream-bayes")

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        previous_stats_df = output.current(
            "statistics", CLASS_STATISTICS_SCHEMA, before=batch_id
        )
        with scratch_folder(spark, "counts") as staging_dir, output.new_version(
            batch_id
        ) as version:
            stats_df = version.write(
                "statistics", _added(previous_stats_df, batch_df, features, staging_dir)
            )
            class_summaries = bayes_terms.class_moments(stats_df, features)
            if _can_fit_preparation(
                merge_summaries(class_summaries.values()), features
            ):
                version.write(
                    "bayes_terms",
                    bayes_terms.fit_terms_from_statistics(stats_df, features),
                )

    run_stream(calls_df, update_model, output, pace)
    if not output.holds("bayes_terms"):
        return create_small_table(spark, [], BAYES_PARAMETER_SCHEMA)
    return bayes_terms.parameters(read_table(spark, output.path, "bayes_terms"))


def stream_logistic_update(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    rows_per_lesson: int = ROWS_PER_MINI_BATCH,
    memory_rows: int | None = None,
    model_name: str = "online",
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally train a saved logistic model on incoming labelled calls.

    Calls are processed in mini-batches of ``rows_per_lesson`` rows, oldest first. Each mini-batch
    runs the training schedule from the current weights, and the result is blended into the model,
    weighted by the mini-batch's fraction of all rows seen. Remaining calls are buffered in the
    ``pending`` table, and each micro-batch publishes a model provisionally trained on them too. The
    weights are therefore independent of file boundaries and, if calls arrive in event-time order,
    of micro-batch boundaries. A mini-batch with too little data to fit the preprocessing is merged
    into the next one.

    ``memory_rows`` caps the number of rows counted as seen, so the model can adapt to drift. Each
    version also includes ``batch_loss``: the model's loss on the micro-batch before training on it.
    """
    if rows_per_lesson < 1:
        raise InvalidInputError("A lesson needs at least one row.")
    calls_df, features = _read_labelled_call_stream(spark, data_dir, pace)
    schedule = Schedule(learning_rate, n_steps)
    output = OutputFolder.at(spark, output_dir, "stream-logistic")

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        previous_version = output.latest(before=batch_id)
        tables = {}
        state = _Learned(
            output.current("statistics", CLASS_STATISTICS_SCHEMA, batch_id), None
        )
        if previous_version and previous_version.has("finished/saved_models"):
            committed_model = load_logistic(
                spark, f"{previous_version.folder}/finished", model_name
            )
            state = state._replace(model=committed_model)
        if previous_version and previous_version.has("saved_models"):
            current_model = load_logistic(spark, previous_version.folder, model_name)
            tables["batch_loss"] = log_loss(current_model.score(batch_df))

        with scratch_folder(spark, "lessons") as staging_dir:
            trainer = _Learner(features, schedule, memory_rows, staging_dir)
            buffered_df = stored(
                output.current("pending", calls_df.schema, batch_id).union(batch_df),
                staging_dir,
            )
            state, pending_df = trainer.take_lessons(
                state, buffered_df, rows_per_lesson
            )
            tables |= {"statistics": state.statistics, "pending": pending_df}
            if state.model:
                model_tables = logistic_tables(spark, state.model, model_name)
                tables |= {f"finished/{name}": df for name, df in model_tables.items()}
            if provisional_model := trainer.learn(state, pending_df).model:
                tables |= logistic_tables(spark, provisional_model, model_name)
            output.publish(tables, batch_id)

    run_stream(calls_df, update_model, output, pace)
    if not output.holds("saved_models"):
        return create_small_table(spark, [], LOGISTIC_PARAMETER_SCHEMA)
    return load_logistic(spark, output.path, model_name).parameters(spark)


class _Learned(NamedTuple):
    """Accumulated class statistics and the fitted model, if there is enough data for one."""

    statistics: DataFrame
    model: LogisticModel | None


@dataclass(frozen=True)
class _Learner:
    """Mini-batch trainer for the online model. Intermediate tables are written to ``folder``."""

    features: Features
    schedule: Schedule
    memory_rows: int | None
    folder: str

    def take_lessons(
        self, state: _Learned, rows: DataFrame, size: int
    ) -> tuple[_Learned, DataFrame]:
        """Train on every full mini-batch and return the updated state and the remaining rows."""
        if not (n_mini_batches := rows.count() // size):
            return state, rows
        mini_batches_df = _write_mini_batches(rows, size, f"{self.folder}/lessons")
        mini_batch_id = col(_MINI_BATCH_COLUMN)
        n_trained = 0
        for end_id in range(n_mini_batches):
            state = self.learn(
                state, mini_batches_df.where(mini_batch_id.between(n_trained, end_id))
            )
            n_trained = end_id + 1 if state.model else 0
        return state, mini_batches_df.where(mini_batch_id >= n_trained).drop(
            _MINI_BATCH_COLUMN
        )

    def learn(self, before: _Learned, rows: DataFrame) -> _Learned:
        """Return the state after one mini-batch, unchanged if preprocessing cannot be fitted."""
        if not (n_rows := rows.count()):
            return before
        features, schedule = self.features, self.schedule
        stats_df = stored(
            _added(before.statistics, rows, features, self.folder), self.folder
        )
        summary = summary_from_statistics(stats_df, features)
        if not _can_fit_preparation(summary, features):
            return before
        preparation = Preparation.for_logistic(summary, features)
        blend_weight = min(
            1.0, n_rows / min(summary.n_rows, self.memory_rows or summary.n_rows)
        )
        model = (before.model or LogisticModel.untrained(preparation)).moved_to(
            preparation
        )
        with cached_design(rows, preparation) as design:
            fitted_model = continue_fit(
                design, model, schedule.learning_rate, schedule.n_steps
            )
        return _Learned(stats_df, model.blended_with(fitted_model, blend_weight))


def _write_mini_batches(rows: DataFrame, size: int, path: str) -> DataFrame:
    """Write the rows in order, partitioned by mini-batch, with about one file per core in each.

    Mini-batches run sequentially, so each must use the whole cluster and scan only its own rows.
    """
    spark = rows.sparkSession
    mini_batch_id = call_function("div", col("rank") - 1, lit(size))
    batched_df = rank_within(rows, [], rows.columns).select(
        *rows.columns, mini_batch_id.alias(_MINI_BATCH_COLUMN)
    )
    rows_per_file = max(
        _MIN_ROWS_PER_PARTITION, math.ceil(size / spark.sparkContext.defaultParallelism)
    )
    batched_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        _MINI_BATCH_COLUMN
    ).parquet(path)
    return spark.read.schema(batched_df.schema).parquet(path)


def _read_labelled_call_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> tuple[DataFrame, Features]:
    """Stream the timestamp, features and label of each call that has a valid label."""
    calls_df = read_stream(spark, data_dir, "campaign_contacts", pace)
    features = select_features(calls_df, exclude=[*CONTACT_KEYS, OUTCOME.name])
    labelled_df = calls_df.select(
        "contacted_at", *features.names, OUTCOME.label().alias("label")
    )
    return labelled_df.where(isnotnull("label")), features


def _added(
    previous_stats_df: DataFrame, rows: DataFrame, features: Features, staging_dir: str
) -> DataFrame:
    """Compute class statistics for the new rows and merge them with the previous statistics."""
    new_stats_df = stored(feature_statistics(rows, features, ["label"]), staging_dir)
    return merge_statistics(new_stats_df.unionByName(previous_stats_df), features)


def _can_fit_preparation(summary: Summary, features: Features) -> bool:
    """Check that there are rows and every numeric feature has a value, as early batches may not."""
    return summary.n_rows > 0 and not find_empty_numeric_features(summary, features)
