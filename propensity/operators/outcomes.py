"""Labelling of scored requests from late-arriving, duplicate or corrected outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME
from propensity.operators.copies import deduplicate_by_key, latest_per_key

# Later outcomes supersede earlier ones; timestamp ties are broken by the higher id.
REPORT_ORDER = ("recorded_at", "outcome_id")

_SALT_BUCKETS = 4096


def latest_labels(outcomes_df: DataFrame) -> DataFrame:
    """Return the latest outcome for each request, ignoring outcomes with an invalid label."""
    return latest_per_key(
        outcomes_df.where(OUTCOME.label().isNotNull()), "request_id", REPORT_ORDER
    )


def requests_with_outcomes(requests_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have at least one outcome."""
    request_ids_df = outcomes_df.select("request_id").distinct()
    return deduplicate_by_key(requests_df, "request_id").join(
        request_ids_df, "request_id"
    )


def join_requests(outcomes_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Left-join outcomes to their requests and flag matches in ``is_known``.

    A single request may account for a large share of the outcomes, so the join key is salted to
    avoid skew. Each request is looked up once per salt value instead of once per outcome.
    """
    salted_df = outcomes_df.withColumn(
        "salt", pmod(xxhash64("outcome_id"), lit(_SALT_BUCKETS))
    )
    join_keys = ["request_id", "salt"]
    matched_df = salted_df.select(*join_keys).distinct().join(requests_df, "request_id")
    joined_df = salted_df.join(
        matched_df.withColumn("is_known", lit(True)), join_keys, "left"
    )
    return joined_df.drop("salt").fillna({"is_known": False})


def validate_outcomes(requests_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Deduplicate outcomes and add a rejection ``reason``, which is null for valid outcomes.

    ``requests_df`` must already be deduplicated.
    """
    reason = when(OUTCOME.label().isNull(), "invalid label")
    reason = reason.when(~col("is_known"), "unknown request")
    joined_df = join_requests(outcomes_df.distinct(), requests_df.select("request_id"))
    return joined_df.select(*outcomes_df.columns, reason.alias("reason"))


def split_by_time(outcomes_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog of outcomes into consecutive time intervals of equal length."""
    if n_batches < 1:
        raise InvalidInputError(f"At least one batch is needed, not {n_batches}.")
    recorded_at = col("recorded_at")
    min_time, max_time = outcomes_df.agg(F.min(recorded_at), F.max(recorded_at)).first()
    if min_time is None:
        return [outcomes_df]
    dtype = outcomes_df.schema["recorded_at"].dataType
    batches, remaining_df = [], outcomes_df
    for i in range(1, n_batches):
        batch_end = lit(
            (min_time + (max_time - min_time) * i / n_batches).isoformat()
        ).cast(dtype)
        batches.append(remaining_df.where(recorded_at < batch_end))
        remaining_df = outcomes_df.where(recorded_at >= batch_end)
    return [*batches, remaining_df]
