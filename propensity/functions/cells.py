"""Column expressions for reading features and labels, normalising missing values to null."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, trunc, when

# Sentinel that agents enter for a missing string value. Only exact matches count.
UNKNOWN = "unknown"


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name."""
    return expr(quote_identifier(name))


def number(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(f"nanvl(double({quote_identifier(name)}), NULL)")


def text(name: str) -> Column:
    """Cast a categorical column to string. Booleans become ``false`` and ``true``."""
    return expr(f"string({quote_identifier(name)})")


def level(name: str, sentinel: str = UNKNOWN) -> Column:
    """Cast a categorical column to string, replacing the sentinel with null."""
    return nullif(text(name), lit(sentinel))


def standardise_column(
    name: str, center: Column | float, scale: Column | float
) -> Column:
    """Return ``(value - center) / scale``. Missing values are imputed with ``center``, giving exactly 0."""
    return coalesce((number(name) - center) / scale, lit(0.0))


def week_start(name: str) -> Column:
    """Return the Monday on or before a timestamp's date."""
    return trunc(column(name).cast("date"), "week")


@dataclass(frozen=True)
class Target:
    """The target column's name and its positive and negative class values."""

    name: str = "y"
    positive: str = "yes"
    negative: str = "no"

    def label(self) -> Column:
        """Encode the positive class as 1, the negative class as 0 and any other value as null."""
        outcome = text(self.name)
        return when(outcome == self.positive, 1).when(outcome == self.negative, 0)

    def spelling(self, label: int) -> str:
        """Return the original class value for a 0/1 label."""
        return self.positive if label else self.negative


OUTCOME = Target()
