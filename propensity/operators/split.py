"""Reproducible train/test splits of an exact size, without a global sort.

Rows are ordered by a seeded hash of their id, and the lowest hashes form the training set. The
assignment is therefore independent of row order and partitioning, and stable across task retries.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    row_number,
    substring,
    when,
)

from propensity.errors import InvalidInputError
from propensity.functions.cells import OUTCOME, Target, text
from propensity.operators.features import Features
from propensity.sources.storage import scratch_folder

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SHARE = 0.2
SEED = 42

_ADDED_COLUMNS = ("label", "split_key", "split_name")
_KEY_DIGITS = 32
_PREFIX_DIGITS_PER_PASS = 3
_MAX_SORTED_KEYS = 250_000
# Maps distance from the expected boundary (in buckets, out of 4,096) to first-pass prefix length.
_PREFIX_REFINEMENTS = {16: 5, 1: 6}


def split_key(id_column: str = "row_id", seed: int = SEED) -> Column:
    """Return a row's pseudorandom sort key: the hexadecimal MD5 of ``<seed>:<id>``."""
    return md5(concat(lit(f"{seed}:"), text(id_column)))


def fold(n_folds: int, id_column: str = "row_id", seed: int = SEED) -> Column:
    """Return a row's 0-based cross-validation fold."""
    prefix = substring(split_key(id_column, seed), 1, 8)
    return (conv(prefix, 16, 10).cast("long") % n_folds).cast("int")


def assign_splits(
    table: DataFrame,
    id_column: str = "row_id",
    target: Target = OUTCOME,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``label``, ``split_key`` and ``split_name`` to a table with a unique id.

    Of the n rows with a valid label, exactly ``int(n * (1 - test_share))`` are ``train`` and the
    rest ``test``; rows without one are ``unlabelled``. Finding the boundary reads only the id and
    label columns. The result is then a plain projection of the table.
    """
    if not 0 < test_share < 1:
        raise InvalidInputError(
            f"The test share must lie between 0 and 1, not {test_share}."
        )
    keyed = table.withColumns(
        {"label": target.label(), "split_key": split_key(id_column, seed)}
    )
    is_labelled = col("label").isNotNull()
    boundary = _find_split_boundary(
        keyed.where(is_labelled).select("split_key"), 1 - test_share
    )
    split_name = when(~is_labelled, UNLABELLED).when(
        col("split_key") <= boundary, TRAIN
    )
    return keyed.withColumn("split_name", split_name.otherwise(TEST))


def take_split_sample(split_df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows of one split by ``split_key``, with a 1-based ``sample_no``.

    Do not drop ``sample_no``. Without it, Spark may push later projections below the limit and
    sort the whole split instead of taking the top rows of each partition.
    """
    sample_no = row_number().over(Window.partitionBy("split_name").orderBy("split_key"))
    return split_df.orderBy("split_key").limit(size).withColumn("sample_no", sample_no)


@dataclass(frozen=True)
class Holdout:
    """The result of :func:`assign_splits`, together with the features to train on."""

    rows: DataFrame
    features: Features

    def __post_init__(self) -> None:
        conflicts = [
            name for name in self.features.names if name.lower() in _ADDED_COLUMNS
        ]
        if conflicts:
            raise InvalidInputError(
                f"Rename these features, as the split uses the names: {conflicts}."
            )

    @property
    def train(self) -> DataFrame:
        return self.rows.where(col("split_name") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(col("split_name") == TEST)

    @property
    def labelled(self) -> DataFrame:
        return self.rows.where(col("label").isNotNull())

    @property
    def unlabelled(self) -> DataFrame:
        """The rows without a valid label, with only their input columns."""
        return self.rows.where(col("label").isNull()).drop(*_ADDED_COLUMNS)

    def without(self, *feature_names: str) -> "Holdout":
        """Return the same split with the given features excluded."""
        return replace(self, features=self.features.without(*feature_names))

    @contextmanager
    def stored(self) -> Iterator["Holdout"]:
        """Materialize the split in the shared folder for repeated reads within a ``with`` block.

        Keys are hashed only once, and partition pruning skips the files of the other splits.
        """
        spark = self.rows.sparkSession
        with scratch_folder(spark, "split") as folder:
            self.rows.write.partitionBy("split_name").parquet(folder)
            yield replace(
                self, rows=spark.read.schema(self.rows.schema).parquet(folder)
            )


def _find_split_boundary(keys: DataFrame, train_share: float) -> str:
    """Return a boundary string such that training keys <= boundary < test keys.

    Keys are counted by prefix to find the bucket containing the boundary. That bucket is refined
    with longer prefixes until it is small enough to sort. Hashes are uniformly distributed, so the
    buckets are narrowest near the expected boundary. One counting pass then suffices for up to
    four trillion rows, and below a million rows there is usually nothing left to sort.
    """
    prefix_counts = _count_by_prefix(keys, _initial_prefix_length(train_share))
    rank = int(sum(n_keys for _, n_keys in prefix_counts) * train_share)
    if rank == 0:
        return ""
    while True:
        for prefix, n_keys in prefix_counts:
            if rank <= n_keys:
                break
            rank -= n_keys
        if rank == n_keys:
            return prefix.ljust(_KEY_DIGITS, "f")
        bucket_keys = keys.where(col("split_key").startswith(prefix))
        if n_keys <= _MAX_SORTED_KEYS:
            return bucket_keys.orderBy("split_key").offset(rank - 1).first().split_key
        if len(prefix) == _KEY_DIGITS:
            raise InvalidInputError("The id column of a split must be unique.")
        prefix_counts = _count_by_prefix(
            bucket_keys, len(prefix) + _PREFIX_DIGITS_PER_PASS
        )


def _initial_prefix_length(train_share: float) -> Column:
    """Return each key's first-pass prefix length, which is longer near the expected boundary."""
    n_buckets = 16**_PREFIX_DIGITS_PER_PASS
    prefix_length = lit(_PREFIX_DIGITS_PER_PASS)
    expected_bucket = int(train_share * n_buckets)
    prefix = substring("split_key", 1, _PREFIX_DIGITS_PER_PASS)
    for radius, refined_length in _PREFIX_REFINEMENTS.items():
        bounds = max(expected_bucket - radius, 0), min(
            expected_bucket + radius, n_buckets - 1
        )
        is_near_boundary = prefix.between(
            *(f"{bound:0{_PREFIX_DIGITS_PER_PASS}x}" for bound in bounds)
        )
        prefix_length = when(is_near_boundary, refined_length).otherwise(prefix_length)
    return prefix_length


def _count_by_prefix(
    keys: DataFrame, prefix_length: Column | int
) -> list[tuple[str, int]]:
    """Return the number of keys per prefix, sorted by prefix."""
    prefix = substring("split_key", 1, prefix_length)
    counts = dict(keys.groupBy(prefix).count().collect())
    if None in counts:
        raise InvalidInputError("The id column of a split must not hold nulls.")
    return sorted(counts.items())
