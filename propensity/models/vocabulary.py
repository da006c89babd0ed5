"""Vocabularies of any cardinality: common levels embedded in the query, rare levels in a table.

When the total number of levels is small, all are embedded and applying a model is a projection.
Otherwise, a feature that exceeds its share of the level budget is *wide* (high-cardinality). Only
its mode and frequent levels are collected to the driver. The remaining levels stay distributed and
are joined. Because the frequent levels are handled separately, that join has no hot key.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from propensity.functions import cells
from propensity.functions.literals import position_in

# Maximum number of levels a model may embed. The setting affects query plans, never results.
EMBEDDED_LEVELS_SETTING = "spark.propensity.embeddedLevels"
EMBEDDED_LEVELS = 2_000


class Vocabulary(NamedTuple):
    """A categorical feature's embedded levels in encoding order, and its imputation ``mode``."""

    levels: tuple[str, ...]
    mode: str | None

    @classmethod
    def of(cls, counts: Counter) -> "Vocabulary":
        levels = tuple(sorted(counts))
        return cls(levels, min(levels, key=lambda level: (-counts[level], level)))


class RareLevels(NamedTuple):
    """The levels of a wide feature that are not embedded in its :class:`Vocabulary`.

    Each of the feature's ``size`` levels has a 1-based index in encoding order. ``table`` holds
    the ``level_name`` and index (``place``) of the rare levels.
    """

    table: DataFrame
    size: int
    embedded_places: tuple[int, ...]


def max_embedded_levels(spark: SparkSession) -> int:
    """Return the session's limit on embedded levels per model, excluding one mode per feature."""
    return int(spark.conf.get(EMBEDDED_LEVELS_SETTING, str(EMBEDDED_LEVELS)))


def cardinality_threshold(spark: SparkSession, cardinalities: Mapping[str, int]) -> int:
    """Return the cardinality above which a feature is treated as wide."""
    budget = max_embedded_levels(spark)
    return (
        budget
        if sum(cardinalities.values()) <= budget
        else budget // len(cardinalities)
    )


def join_levels(
    df: DataFrame,
    feature: str,
    levels_df: DataFrame,
    embedded_levels: Collection[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join ``levels_df`` by matching each record's feature value to ``level_name``.

    Records with a missing value or an embedded level need no match, so their join key is salted
    with a hash of ``salt_columns`` to avoid skew.
    """
    level = cells.text(feature)
    join_key = "_level_key"
    salt = xxhash64(*map(cells.column, salt_columns)).cast("string")
    rare_key = when(
        position_in(level, sorted(embedded_levels)) == 0, concat(lit("="), level)
    )
    lookup_df = levels_df.withColumn(join_key, concat(lit("="), "level_name")).drop(
        "level_name"
    )
    return df.join(lookup_df, rare_key.otherwise(salt) == col(join_key), "left").drop(
        join_key
    )
