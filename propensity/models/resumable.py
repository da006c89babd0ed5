"""Gradient descent with checkpointing, so an interrupted run resumes from its last checkpoint."""

from dataclasses import replace

from pyspark.sql import DataFrame

from propensity.errors import InvalidInputError
from propensity.models.design import cached_design
from propensity.models.logistic import (
    LogisticModel,
    Schedule,
    continue_fit,
    fit_preprocessor,
)
from propensity.models.store import load_logistic, logistic_tables
from propensity.operators.features import Features
from propensity.sources.small_tables import create_small_table
from propensity.sources.versions import OutputFolder, Version

CHECKPOINT_INTERVAL = 1000

_CHECKPOINT_MODEL_NAME = "in_progress"
_PROGRESS_SCHEMA = "learning_rate double, losses array<double>"


def train_with_checkpoints(
    train_df: DataFrame,
    features: Features,
    schedule: Schedule,
    checkpoints: OutputFolder,
    until: int | None = None,
    save_every: int = CHECKPOINT_INTERVAL,
) -> LogisticModel:
    """Train up to step ``until`` (default: the last), resuming from the latest checkpoint if any.

    The preprocessor, weights and losses are published together, so no step is repeated or skipped.
    ``train_df`` must contain the same rows on every run.
    """
    last_step = schedule.n_steps if until is None else min(until, schedule.n_steps)
    if checkpoint := checkpoints.latest():
        model = _load_checkpoint(checkpoint, schedule)
    else:
        model = LogisticModel.untrained(
            fit_preprocessor(train_df, features.without(schedule.without))
        )
    with cached_design(train_df, model.preparation) as design:
        while (remaining_steps := last_step - len(model.losses)) > 0:
            model = continue_fit(
                design, model, schedule.learning_rate, min(remaining_steps, save_every)
            )
            progress_df = create_small_table(
                checkpoints.spark,
                [(schedule.learning_rate, model.losses)],
                _PROGRESS_SCHEMA,
            )
            checkpoints.publish(
                {
                    "progress": progress_df,
                    **logistic_tables(checkpoints.spark, model, _CHECKPOINT_MODEL_NAME),
                }
            )
    return model


def _load_checkpoint(checkpoint: Version, schedule: Schedule) -> LogisticModel:
    learning_rate, losses = checkpoint.read("progress", _PROGRESS_SCHEMA).first()
    if learning_rate != schedule.learning_rate or len(losses) > schedule.n_steps:
        raise InvalidInputError(
            f"{checkpoint.folder} holds {len(losses)} steps at rate {learning_rate}, "
            f"which is not the beginning of {schedule}."
        )
    return replace(
        load_logistic(checkpoint.spark, checkpoint.folder, _CHECKPOINT_MODEL_NAME),
        losses=tuple(losses),
    )
