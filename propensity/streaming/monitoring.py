"""Streaming model evaluation against incoming labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, make_dt_interval, when

from propensity.functions.cells import OUTCOME, week_start
from propensity.functions.decisions import DEFAULT_THRESHOLD, classify
from propensity.models.store import CURRENT_MODEL
from propensity.operators.evaluation import classification_metrics, filter_valid_scores
from propensity.operators.keyed_table import KeyedTable
from propensity.operators.outcomes import join_requests
from propensity.sources.storage import scratch_folder, stored
from propensity.sources.versions import OutputFolder, get_append_name
from propensity.streaming.runner import (
    Pace,
    read_stream,
    aggregate_key_state,
    run_stream,
)
from propensity.streaming.scoring import read_scored_request_stream

_PENDING_OUTCOMES_SCHEMA = "request_id bigint, outcome_id bigint, recorded_at timestamp_ntz, label int, is_known boolean"
_MATCHES_SCHEMA = "outcome_id bigint, request_id bigint, probability double, y string, correct boolean"


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each model's weekly confusion counts and metrics as labelled scores arrive."""
    scores_df = filter_valid_scores(read_stream(spark, data_dir, "logged_scores", pace))
    weekly_df = scores_df.withColumn("week_start", week_start("scored_at"))
    metrics_df = classification_metrics(
        weekly_df, ["model_name", "week_start"], threshold
    )
    metrics_df = metrics_df.drop("n_skipped")
    output = OutputFolder.at(spark, output_dir, "stream-model-metrics")

    def replace_metrics(snapshot_df: DataFrame, batch_id: int) -> None:
        output.publish({"weekly_metrics": snapshot_df}, batch_id)

    run_stream(metrics_df, replace_metrics, output, pace, mode="complete")
    return output.current("weekly_metrics", metrics_df.schema)


def stream_outcome_match(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = 30,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Check the prediction against each outcome recorded within ``within_days`` of its request.

    Either stream may lag the other by any amount. A stream-stream join would put all of a request's
    outcomes on one hot state key, so the state holds only scores and outcome ids, and each
    micro-batch is matched with a salted join. Outcomes whose request has not arrived are buffered
    in :func:`get_pending_outcome_table`, to which a micro-batch writes only inserts and deletes.
    """
    requests_df = read_scored_request_stream(
        spark, data_dir, model_name, model_dir, pace
    )
    outcomes_df = read_stream(spark, data_dir, "request_outcomes", pace)
    output = OutputFolder.at(spark, output_dir, "stream-outcome-match")

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch: it is read several times but must update streaming state only once.
        with scratch_folder(spark, "arrivals") as staging_dir:
            pending_table = get_pending_outcome_table(spark, output.path)
            pending_df = pending_table.read(_PENDING_OUTCOMES_SCHEMA, before=batch_id)
            updates_df = stored(
                _resolve_outcomes(stored(batch_df, staging_dir), pending_df),
                staging_dir,
            )
            pending_changes_df = updates_df.where(
                col("is_known") == col("has_waited")
            ).select(*pending_df.columns)
            pending_table.merge(
                pending_changes_df,
                batch_id,
                **{
                    get_append_name("matches"): _match_within_window(
                        updates_df, within_days
                    )
                },
            )

    run_stream(_build_event_stream(requests_df, outcomes_df), match_batch, output, pace)
    return output.appended("matches", _MATCHES_SCHEMA)


def get_pending_outcome_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of outcomes that :func:`stream_outcome_match` has no request for yet."""
    output = OutputFolder(spark, output_dir)
    return KeyedTable(output, "outcome_id", ["is_known"], removed="is_known")


def _build_event_stream(requests_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Emit each micro-batch's new outcomes and the known requests it contains or references.

    A request is the state entry with a null ``outcome_id``. Every outcome also adds a placeholder
    row to that entry, so the aggregation re-emits the request regardless of when it arrived.
    """
    valid_df = outcomes_df.withColumn("label", OUTCOME.label()).where(
        col("label").isNotNull()
    )
    with_placeholders_df = valid_df.withColumn(
        "outcome_id", explode(array("outcome_id", lit(None)))
    )
    events_df = requests_df.select(
        "request_id", "requested_at", "probability"
    ).unionByName(with_placeholders_df.drop(OUTCOME.name), allowMissingColumns=True)
    state_df = aggregate_key_state(events_df, ["request_id", "outcome_id"])
    is_new_outcome = col("outcome_id").isNotNull() & col("is_new")
    return state_df.where(is_new_outcome | col("probability").isNotNull()).drop(
        "is_new"
    )


def _resolve_outcomes(events_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Return new outcomes and newly matched pending outcomes, joined to their request if known."""
    is_outcome = col("outcome_id").isNotNull()
    pending_df = pending_df.drop("is_known")
    requests_df = events_df.where(~is_outcome).select(
        "request_id", "requested_at", "probability"
    )
    new_outcomes_df = events_df.where(is_outcome).select(
        *pending_df.columns, lit(False).alias("has_waited")
    )
    outcomes_df = new_outcomes_df.unionByName(
        pending_df.withColumn("has_waited", lit(True))
    )
    return join_requests(outcomes_df, requests_df).where(
        col("is_known") | ~col("has_waited")
    )


def _match_within_window(outcomes_df: DataFrame, within_days: int) -> DataFrame:
    requested_at = col("requested_at")
    window_end = requested_at + make_dt_interval(lit(within_days))
    return outcomes_df.where(
        col("recorded_at").between(requested_at, window_end)
    ).select(
        "outcome_id",
        "request_id",
        "probability",
        when(col("label") == 1, OUTCOME.positive)
        .otherwise(OUTCOME.negative)
        .alias("y"),
        (classify() == col("label")).alias("correct"),
    )
