"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from propensity.errors import InvalidInputError, NotFoundError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern has any matches. Access errors are propagated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, such as a vocabulary, into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise NotFoundError(f"There is no file {path}.")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session without separate executors may leave it unset. That session is given a
    temporary folder, which is removed when the application exits.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
        raise InvalidInputError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="propensity-")
    _create_temp_dir(spark, temp_dir)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_session_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    session_dir = make_unique_path(spark, purpose)
    _create_temp_dir(spark, session_dir)
    return session_dir


def _create_temp_dir(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique temporary path under the shared directory and delete it on context exit."""
    temp_dir = make_unique_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the data survives executor loss.

    Unlike :func:`stored`, this preserves partitioning and row order. The checkpoint is deleted
    when the application exits.
    """
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    _create_temp_dir(rows.sparkSession, checkpoint_path)
    return checkpointed_df


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as a Parquet table so the data survives executor loss.

    The table is written to a unique path under ``folder``. If ``folder`` is omitted, the table is
    deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{folder or create_session_dir(spark, 'table')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
