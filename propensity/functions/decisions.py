"""Column expressions that convert log odds to probabilities, predictions and propensity tiers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, exp, greatest, least, lit, when

DEFAULT_THRESHOLD = 0.5
# Threshold for campaigns where a false negative costs more than a false positive.
OUTREACH_THRESHOLD = 0.3
# Initial threshold for the dashboard.
DASHBOARD_THRESHOLD = 0.15
# Log odds are clipped to this magnitude before exponentiation.
MAX_LOG_ODDS = 500.0


@dataclass(frozen=True)
class Tier:
    """A probability band with inclusive lower bound ``floor`` and a recommended action."""

    floor: float
    name: str
    colour: str
    advice: str


# Default propensity tiers: minimum probability, name, display colour and recommended action.
TIERS = (
    Tier(0.5, "High", "green", "Call first: more likely to accept than not."),
    Tier(0.3, "Medium", "orange", "Call once the top tier is done."),
    Tier(0.15, "Low-Medium", "orange", "Call only if there is spare capacity."),
    Tier(0.0, "Low", "red", "Leave out of this campaign."),
)


def clip(value: Column, bound: float) -> Column:
    """Clip a non-null value to the range ``[-bound, bound]``."""
    return least(greatest(value, lit(-bound)), lit(bound))


def sigmoid(log_odds: Column) -> Column:
    """Convert non-null log odds to a probability."""
    return 1.0 / (1.0 + exp(-clip(log_odds, MAX_LOG_ODDS)))


def classify(
    threshold: float = DEFAULT_THRESHOLD, probability: str = "probability"
) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (col(probability) >= threshold).cast("int")


def tier(
    field: str = "name", probability: str = "probability", tiers: Sequence[Tier] = TIERS
) -> Column:
    """Return ``field`` from the highest tier whose floor is at or below the probability."""
    score = col(probability)
    sorted_tiers = sorted(tiers, key=lambda band: band.floor, reverse=True)
    return coalesce(
        *(when(score >= band.floor, getattr(band, field)) for band in sorted_tiers)
    )


def format_percent(probability: str = "probability") -> Column:
    """Format a probability as a percentage, such as ``7.50%``."""
    return concat(
        (col(probability) * 100).cast("decimal(5,2)").cast("string"), lit("%")
    )


def effect_direction(col_name: str) -> Column:
    """Label a weight or contribution as positive or negative. Zero counts as negative."""
    return when(col(col_name) > 0, "positive").otherwise("negative")
