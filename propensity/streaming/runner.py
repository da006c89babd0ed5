"""Helpers for reading a table as a stream and processing each micro-batch exactly once.

Spark replays an interrupted micro-batch with the same batch id. Every job uses that id as the
version number of its output, and publishing a version is idempotent.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from propensity.concurrency import parallelism
from propensity.sources.tables import STREAM_SCHEMAS, resolve_table_path
from propensity.sources.versions import OutputFolder

# Approximate input size per parallel task in each micro-batch when processing a backlog.
_BATCH_BYTES_PER_TASK = 256 * 2**20
# State is retained for every id ever seen, so store it on executor disks rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger options for a stream.

    ``files_per_batch`` overrides the default batch size limit. If ``poll_seconds`` is set, the job
    keeps running and polls for new files at that interval instead of stopping once caught up.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, options: Pace
) -> DataFrame:
    """Read a table's files as a stream, using its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table_name])
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", parallelism(spark) * _BATCH_BYTES_PER_TASK
        )
    # Using a glob lets the path refer to either a single file or a directory.
    return reader.parquet(
        f"{resolve_table_path(spark, data_dir, table_name)}/{{{table_name}.parquet}}"
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    options: Pace,
    mode: str = "update",
) -> None:
    """Call ``process_batch`` with each micro-batch and its id, checkpointing to the output folder."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{output.path}/_checkpoint")
    if options.poll_seconds:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _use_rocksdb_state_store(output.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def aggregate_key_state(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in each micro-batch, with its aggregated values and an ``is_new`` flag.

    Requires update mode. Unlike a streaming ``dropDuplicates``, this partially aggregates rows in
    each task before the shuffle, so a heavily redelivered key does not overload a single executor.
    """
    # In a streaming query, current_timestamp() is the batch timestamp and is stable across replays.
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    agg_exprs = [
        F.max(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    return timestamped_df.groupBy(*keys).agg(is_new.alias("is_new"), *agg_exprs)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, only in the first micro-batch that contains that key."""
    return (
        aggregate_key_state(stream_df, [key]).where("is_new").select(*stream_df.columns)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings the user has not set. A query copies them at startup."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
