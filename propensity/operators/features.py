"""Feature column selection, type classification and per-feature transformations."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, isnan, lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from propensity.errors import InvalidInputError
from propensity.functions import cells

# Placeholder used when there are no features, so that an empty result still has a schema.
_PLACEHOLDER_FEATURE = "_no_feature"


@dataclass(frozen=True)
class Features:
    """Feature names in column order, and the sentinel string for missing categorical values."""

    names: tuple[str, ...]
    numeric: tuple[str, ...]
    sentinel: str = cells.UNKNOWN

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.numeric)

    def without(self, *excluded: str) -> "Features":
        return replace(
            self,
            names=tuple(name for name in self.names if name not in excluded),
            numeric=tuple(name for name in self.numeric if name not in excluded),
        )

    def value(self, name: str) -> Column:
        """Return a feature as a double or string column, with null for missing values."""
        return (
            cells.number(name)
            if name in self.numeric
            else cells.level(name, self.sentinel)
        )


def select_features(
    table: DataFrame, exclude: Iterable[str] = (), sentinel: str = cells.UNKNOWN
) -> Features:
    """Select all columns as features except those in ``exclude``, which need not exist.

    Feature types come from the schema, never the values: numbers are numeric, strings and booleans
    are categorical, and any other type must be excluded or cast by the caller.
    """
    excluded = set(exclude)
    dtypes = {f.name: f.dataType for f in table.schema.fields if f.name not in excluded}
    unsupported = [
        f"{name} ({dtype.simpleString()})"
        for name, dtype in dtypes.items()
        if not isinstance(dtype, (NumericType, StringType, BooleanType))
    ]
    if unsupported:
        raise InvalidInputError(
            f"Exclude or convert these columns: {', '.join(unsupported)}."
        )
    if not dtypes:
        raise InvalidInputError("The table has no feature columns.")
    numeric = tuple(
        name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
    )
    return Features(tuple(dtypes), numeric, sentinel)


def nullify_sentinels(table: DataFrame, features: Features) -> DataFrame:
    """Replace NaN and sentinel values in feature columns with null, preserving column types."""
    cleaned_columns = {}
    for name in features.names:
        dtype = table.schema[name].dataType
        value = cells.column(name)
        if isinstance(dtype, StringType):
            cleaned_columns[name] = cells.level(name, features.sentinel)
        elif isinstance(dtype, (DoubleType, FloatType)):
            cleaned_columns[name] = when(~isnan(value), value)
    return table.withColumns(cleaned_columns)


def aggregate_per_feature(
    table: DataFrame,
    names: Sequence[str],
    agg_fn: Callable[[str], Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``feature``, with the aggregates given by ``agg_fn(name)``.

    All features are computed in a single aggregation and then exploded into rows.
    """
    if not names:
        padded_df = table.withColumn(_PLACEHOLDER_FEATURE, lit(None))
        return aggregate_per_feature(
            padded_df, [_PLACEHOLDER_FEATURE], agg_fn, by
        ).limit(0)
    agg_structs = [struct(lit(name).alias("feature"), *agg_fn(name)) for name in names]
    aggregated_df = table.groupBy(*by).agg(array(*agg_structs).alias("measured"))
    return aggregated_df.select(*by, inline("measured"))


def unpivot_features(
    table: DataFrame,
    names: Sequence[str],
    value_fn: Callable[[str], Column],
    value_name: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with values given by ``value_fn(name)``."""
    if not names:
        padded_df = table.withColumn(_PLACEHOLDER_FEATURE, lit(None))
        return unpivot_features(
            padded_df, [_PLACEHOLDER_FEATURE], value_fn, value_name, keep
        ).limit(0)
    values = [value_fn(name).alias(name) for name in names]
    return table.unpivot(list(keep), values, "feature", value_name)
