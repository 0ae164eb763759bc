"""Physical quantities derived from readings in °C, km/h, mm, percent and degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.numeric import clamp, to_indicator

WINDY_KMH = 20
OVERCAST_PERCENT = 90
CALM_KMH = 0.1

# The Rothfusz heat index regression in °C: (coefficient, temperature exponent, humidity exponent).
HEAT_INDEX_TERMS = (
    (-8.784695, 0, 0),
    (1.61139411, 1, 0),
    (2.338549, 0, 1),
    (-0.14611605, 1, 1),
    (-0.01230809, 2, 0),
    (-0.01642483, 0, 2),
    (0.00221173, 2, 1),
    (0.00072546, 1, 2),
    (-0.00000358, 2, 2),
)


def wind_chill(temperature: Column, wind: Column) -> Column:
    """Return the wind chill index at or below 10 °C, otherwise the unchanged temperature."""
    wind_factor = F.pow(clamp(wind, low=CALM_KMH), 0.16)
    chill_index = (
        13.12
        + 0.6215 * temperature
        - 11.37 * wind_factor
        + 0.3965 * temperature * wind_factor
    )
    return F.when(temperature <= 10, chill_index).otherwise(temperature)


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Return the heat index above 27 °C, otherwise the unchanged temperature."""
    clamped_humidity = clamp(humidity, 0, 100)
    index = sum(
        math.prod(
            [temperature] * temperature_exponent
            + [clamped_humidity] * humidity_exponent,
            start=coefficient,
        )
        for coefficient, temperature_exponent, humidity_exponent in HEAT_INDEX_TERMS
    )
    return F.when(temperature > 27, index).otherwise(temperature)


def feels_like(mean_temperature: Column, peak_wind: Column) -> Column:
    """Return the daily mean temperature adjusted downward for peak wind speed."""
    return mean_temperature - 0.5 * F.sqrt(peak_wind)


def solid_precipitation(precipitation: Column, rain: Column) -> Column:
    """Return the amount of precipitation that did not fall as rain."""
    return clamp(precipitation - rain, low=0)


def is_snowy(precipitation: Column, rain: Column) -> Column:
    return to_indicator(precipitation > rain)


def gust_factor(gusts: Column, wind: Column) -> Column:
    """Return the ratio of gust speed to sustained wind speed, capped at 10."""
    return clamp(gusts / clamp(wind, low=CALM_KMH), high=10)


def eastward_wind(wind: Column, direction: Column) -> Column:
    """Return the u component of a wind blowing from ``direction``."""
    return -wind * F.sin(F.radians(direction))


def northward_wind(wind: Column, direction: Column) -> Column:
    """Return the v component of a wind blowing from ``direction``."""
    return -wind * F.cos(F.radians(direction))


def kmh_to_mps(kmh: Column) -> Column:
    return kmh / 3.6


def is_severe_day(
    precipitation: Column, peak_wind: Column, minimum_temperature: Column
) -> Column:
    """Return 1 if a day has precipitation along with high wind or frost, otherwise 0."""
    hazard_count = to_indicator(peak_wind > WINDY_KMH) + to_indicator(
        minimum_temperature < 0
    )
    return to_indicator(precipitation > 0) * to_indicator(hazard_count > 0)


def severity_index(
    precipitation: Column,
    rain: Column,
    wind: Column,
    temperature: Column,
    cloud_cover: Column,
) -> Column:
    """Count the adverse conditions in an hour: precipitation, snow, high wind, frost and overcast sky."""
    return (
        to_indicator(precipitation > 0)
        + is_snowy(precipitation, rain)
        + to_indicator(wind > WINDY_KMH)
        + to_indicator(temperature < 0)
        + to_indicator(cloud_cover > OVERCAST_PERCENT)
    )


def is_severe_hour(*readings: Column) -> Column:
    """Return 1 if :func:`severity_index` is at least 3 for the same arguments, otherwise 0."""
    return to_indicator(severity_index(*readings) >= 3)


def is_high_latitude(latitude: Column) -> Column:
    return to_indicator(F.abs(latitude) > 55)


def is_mediterranean(latitude: Column, longitude: Column) -> Column:
    return to_indicator(latitude.between(35, 45) & longitude.between(-10, 35))
