"""Streaming jobs that score incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from propensity.analysis.targeting import DISPLAY_DECIMALS
from propensity.functions.decisions import classify, tier
from propensity.models.store import CURRENT_MODEL, load_logistic
from propensity.operators.keyed_table import KeyedTable
from propensity.sources.tables import REQUEST_ORDER
from propensity.sources.versions import OutputFolder, get_append_name
from propensity.streaming.runner import (
    Pace,
    deduplicate_stream,
    read_stream,
    run_stream,
)

# A request that takes longer than this to arrive counts as late.
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_TIER_COUNTS_SCHEMA = "request_date date, tier string, n_requests bigint, n_late bigint, expected_yes double"


def read_scored_request_stream(
    spark: SparkSession,
    data_dir: str,
    model_name: str,
    model_dir: str | None,
    pace: Pace,
) -> DataFrame:
    """Read the request stream and score it with a saved model, without deduplicating."""
    model = load_logistic(spark, model_dir or data_dir, model_name)
    return model.score(read_stream(spark, data_dir, "score_requests", pace))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each request's score to ``scores`` exactly once, despite repeated or late redelivery."""
    scored_requests_df = read_scored_request_stream(
        spark, data_dir, model_name, model_dir, pace
    )
    scores_df = deduplicate_stream(
        scored_requests_df.select("request_id", "probability"), "request_id"
    ).select(
        "request_id",
        F.round("probability", DISPLAY_DECIMALS).alias("probability"),
        classify().alias("predicted"),
        tier().alias("tier"),
    )
    output = OutputFolder.at(spark, output_dir, "stream-scores")

    def append_scores(batch_df: DataFrame, batch_id: int) -> None:
        output.publish({get_append_name("scores"): batch_df}, batch_id)

    run_stream(scores_df, append_scores, output, pace)
    return output.appended("scores", scores_df.schema)


def stream_tier_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily counts of requests, late arrivals and expected conversions per tier."""
    requested_at = col("requested_at")
    received_at = col("received_at")
    requests_df = read_scored_request_stream(
        spark, data_dir, model_name, model_dir, pace
    ).select(
        "request_id",
        coalesce(requested_at, received_at).cast("date").alias("request_date"),
        when(received_at > requested_at + expr(LATENESS_THRESHOLD), 1)
        .otherwise(0)
        .alias("n_late"),
        "probability",
    )
    increments_df = deduplicate_stream(requests_df, "request_id").select(
        "request_date",
        tier().alias("tier"),
        lit(1).alias("n_requests"),
        "n_late",
        col("probability").alias("expected_yes"),
    )
    output = OutputFolder.at(spark, output_dir, "stream-tier-counts")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        previous_counts_df = output.current(
            "tier_counts", _TIER_COUNTS_SCHEMA, before=batch_id
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in ("n_requests", "n_late", "expected_yes")
        ]
        counts_df = (
            previous_counts_df.unionByName(batch_df)
            .groupBy("request_date", "tier")
            .agg(*agg_exprs)
        )
        output.publish({"tier_counts": counts_df}, batch_id)

    run_stream(increments_df, update_counts, output, pace)
    return output.current("tier_counts", _TIER_COUNTS_SCHEMA)


def stream_client_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert each client's latest score. A late-arriving request never overwrites a newer one."""
    scores_df = (
        read_scored_request_stream(spark, data_dir, model_name, model_dir, pace)
        .where(col("client_id").isNotNull())
        .select(
            "client_id",
            *REQUEST_ORDER,
            "branch_id",
            "probability",
            tier().alias("tier"),
        )
    )
    output = OutputFolder.at(spark, output_dir, "stream-client-scores")
    client_table = get_client_score_table(spark, output.path)
    run_stream(scores_df, client_table.merge, output, pace)
    return client_table.read(scores_df.schema).drop("requested_at")


def get_client_score_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`stream_client_scores`, for downstream jobs to read."""
    return KeyedTable(OutputFolder(spark, output_dir), "client_id", REQUEST_ORDER)
