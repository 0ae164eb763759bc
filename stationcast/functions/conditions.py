"""The words and alert levels with which a forecast is published."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The conditions that each alert level stands for.
ALERT_LEVELS = {
    "success": ("Sunny", "Clear"),
    "neutral": ("Partly Cloudy", "Cloudy", "Overcast"),
    "warning": ("Drizzle", "Light Rain", "Rain", "Moderate Rain", "Mist", "Fog"),
    "danger": (
        "Heavy Rain",
        "Thunderstorm",
        "Snow",
        "Heavy Snow",
        "Sleet",
        "Freezing",
        "Scorching",
    ),
}


def _winter_condition(
    temperature: Column, precipitation: Column, snow_chance: Column
) -> Column:
    likely = (snow_chance > 0.5) & (temperature < 0.5)
    possible = (snow_chance > 0.3) & (temperature < 1.5) & (precipitation > 0.2)
    return (
        F.when(likely & (precipitation > 0.3), "Heavy Snow")
        .when(likely | possible, "Snow")
        .when(
            (snow_chance > 0.2) & temperature.between(-1, 3) & (precipitation > 0.5),
            "Sleet",
        )
    )


def _rain_condition(
    temperature: Column, precipitation: Column, cloudiness: Column
) -> Column:
    return (
        F.when(
            precipitation >= 7.6,
            F.when(temperature > 15, "Thunderstorm").otherwise("Heavy Rain"),
        )
        .when(precipitation >= 4, "Moderate Rain")
        .when(precipitation >= 2.5, "Rain")
        .when(precipitation >= 0.5, "Light Rain")
        .when((precipitation >= 0.1) & (cloudiness > 0.5), "Drizzle")
    )


def _fog_condition(humidity: Column, wind: Column, cloudiness: Column) -> Column:
    def damp_and_still(
        least_humidity: float, most_wind: float, most_cloud: float
    ) -> Column:
        return (
            (humidity > least_humidity) & (wind < most_wind) & (cloudiness < most_cloud)
        )

    fog = damp_and_still(92, 3, 0.3) | damp_and_still(88, 5, 0.4)
    return F.when(fog, "Fog").when(damp_and_still(80, 3, 0.5), "Mist")


def _sky_condition(temperature: Column, cloudiness: Column, hour: Column) -> Column:
    return (
        F.when((cloudiness > 0.8) & ~hour.between(6, 19), "Overcast")
        .when(cloudiness > 0.5, "Cloudy")
        .when(cloudiness > 0.2, "Partly Cloudy")
        .when(temperature >= 35, "Scorching")
        .when(temperature < -10, "Freezing")
        .when(hour.between(6, 20), "Sunny")
        .otherwise("Clear")
    )


def condition(
    temperature: Column,
    precipitation: Column,
    rain_probability: Column,
    snow_probability: Column | float = 0,
    humidity: Column | float = 60,
    wind: Column | float = 10,
    hour: Column | int = 12,
) -> Column:
    """One of 18 labels. Snow outranks rain, rain outranks fog, and fog outranks the sky.

    ``wind`` is in m/s, and the chance of rain stands in for cloud cover. The label is null if
    temperature, precipitation or that chance is unknown.
    """
    label = F.coalesce(
        _winter_condition(temperature, precipitation, F.lit(snow_probability)),
        _rain_condition(temperature, precipitation, rain_probability),
        _fog_condition(F.lit(humidity), F.lit(wind), rain_probability),
        _sky_condition(temperature, rain_probability, F.lit(hour)),
    )
    return F.when((temperature + precipitation + rain_probability).isNotNull(), label)


def alert_level(label: Column) -> Column:
    """The level of a condition, or 'info' for an unknown one."""
    levels = (
        F.when(label.isin(*labels), name) for name, labels in ALERT_LEVELS.items()
    )
    return F.coalesce(*levels, F.lit("info"))


def rain_risk(probability: Column) -> Column:
    return (
        F.when(probability > 0.6, "high")
        .when(probability > 0.3, "medium")
        .when(probability <= 0.3, "low")
    )


def is_severe_alert(severe_probability: Column) -> Column:
    return severe_probability > 0.1
