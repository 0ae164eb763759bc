"""Convert predicted amounts to event probabilities. Inputs must be in physical units, not z-scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.numeric import clamp, to_indicator, sigmoid

METHODS = ("threshold", "sigmoid")


def _is_sigmoid(method: str) -> bool:
    if method not in METHODS:
        raise ValueError(
            f"Unknown conversion method {method!r}; choose one of {METHODS}"
        )
    return method == "sigmoid"


def amount_probability(
    amount: Column, method: str = "threshold", threshold: float = 0.1, scale: float = 10
) -> Column:
    """Return the probability of rain or snow.

    With the threshold method, it reaches 0.5 at ``threshold``, the smallest measurable amount.
    """
    if _is_sigmoid(method):
        return sigmoid(amount / scale)
    trace_probability = 0.5 / threshold * clamp(amount, low=0)
    return F.when(amount < threshold, trace_probability).otherwise(
        0.5 + 0.5 * clamp(amount / scale, 0, 1)
    )


def windy_probability(
    wind: Column, method: str = "threshold", threshold: float = 5, scale: float = 15
) -> Column:
    """Return the probability of a windy hour.

    With the threshold method, it is 0.3 at ``threshold`` and 1 at ``threshold + scale``.
    """
    scaled_excess = (wind - threshold) / scale
    if _is_sigmoid(method):
        return sigmoid(scaled_excess)
    low_wind_probability = 0.3 * clamp(wind, low=0) / threshold
    return F.when(wind < threshold, low_wind_probability).otherwise(
        0.3 + 0.7 * clamp(scaled_excess, 0, 1)
    )


def freezing_probability(temperature: Column, scale: float = 5) -> Column:
    """Return the probability of frost: 0.5 at 0 °C, increasing as the temperature drops."""
    return sigmoid(-temperature / scale)


def severe_probability(
    temperature_range: Column, wind: Column, precipitation: Column
) -> Column:
    """Return the probability of a severe day as a weighted sum of three hazard scores, each clamped to [0, 1]."""
    return (
        0.3 * clamp(temperature_range / 30, 0, 1)
        + 0.4 * clamp(wind / 20, 0, 1)
        + 0.3 * clamp(precipitation / 10, 0, 1)
    )


def predict_event(probability: Column) -> Column:
    """Return 1 if the event probability is at least 0.5, otherwise 0."""
    return to_indicator(probability >= 0.5)
