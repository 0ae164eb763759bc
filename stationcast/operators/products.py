"""What users see of a forecast: published fields, conditions, alerts, and one document per request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stationcast.functions import conditions
from stationcast.functions.calendar import is_on_the_hour, season
from stationcast.functions.numeric import clamp
from stationcast.functions.physics import kmh_to_mps
from stationcast.grains import KEY_COLUMNS, STATION_COLUMNS
from stationcast.operators.lookup import Lookup, join_large
from stationcast.operators.requests import FORECAST_DAYS, first_day
from stationcast.runtime.scratch import materialize

# The hour whose sky stands for a whole day.
REPRESENTATIVE_HOUR = 14

# The relative humidity that a day's condition assumes if no hour of it has a forecast.
DEFAULT_HUMIDITY = 60

# How many of the linear models' inputs a document names.
TOP_FEATURE_COUNT = 10

# The daily tasks that the published fields are made from.
DAILY_TASKS = ("temp_max", "temp_min", "temp_mean", "precipitation", "wind")

# Amounts and probabilities are published with two decimals, everything else with one.
_TWO_DECIMAL_PATTERNS = ("precipitation", "_amount", "_probability")


def _format_outlook(
    rows: DataFrame,
    fields: Mapping[str, Column],
    condition: Column,
    keep: Sequence[str],
) -> DataFrame:
    rounded = (
        F.round(value, 2 if name.endswith(_TWO_DECIMAL_PATTERNS) else 1).alias(name)
        for name, value in fields.items()
    )
    return rows.select(*KEY_COLUMNS, *keep, *rounded, condition.alias("condition"))


def daily_humidity(hours: DataFrame, by: Sequence[str] = ("city",)) -> DataFrame:
    """Each day's mean forecast ``humidity``. Only full hours count, so that a burst of readings does not tilt it."""
    full = hours.filter(is_on_the_hour(F.col("time")))
    days = full.groupBy(*by, F.col("time").cast("date").alias("time"))
    return days.agg(F.round(F.avg("pred_relative_humidity_2m"), 9).alias("humidity"))


def daily_outlook(forecast: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published fields and condition from ``DAILY_TASKS`` columns, ``humidity`` and the station's ``latitude``.

    Wind is published in m/s. The condition is judged before rounding, by the day's maximum.
    """
    warmest = F.col("temp_max")
    mean = F.col("temp_mean")
    amount = clamp(F.col("precipitation"), low=0)
    wind = kmh_to_mps(clamp(F.col("wind"), low=0))
    can_snow = (
        (season(F.col("time")) == "winter") & (F.col("latitude") > 48) & (warmest < 3)
    )
    rain_chance = clamp(amount / 6, high=0.95)
    snow_chance = clamp(amount / 3, high=0.7) * can_snow.cast("int")
    fields = {
        "temperature_max": warmest,
        "temperature_min": F.col("temp_min"),
        "temperature_mean": mean,
        "apparent_temperature": mean - 0.15 * wind,
        "humidity": F.col("humidity"),
        "precipitation": amount,
        "rain_amount": amount * (1 - snow_chance / 2),
        "snow_amount": amount * snow_chance,
        "wind_speed": wind,
        "rain_probability": rain_chance,
        "snow_probability": snow_chance,
        "severe_probability": clamp(amount / 15, high=0.15),
    }
    humidity = F.coalesce("humidity", F.lit(DEFAULT_HUMIDITY))
    condition = conditions.condition(
        warmest, amount, rain_chance, snow_chance, humidity, wind, REPRESENTATIVE_HOUR
    )
    return _format_outlook(forecast, fields, condition, keep)


def hourly_outlook(forecast: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Published fields and condition from post-processed ``pred_`` columns. Wind is in m/s."""
    temperature = F.col("pred_temperature_2m")
    humidity = F.col("pred_relative_humidity_2m")
    amount = F.col("pred_precipitation")
    wind = kmh_to_mps(F.col("pred_wind_speed_10m"))
    rain_chance = clamp(amount / 1.5, high=0.95)
    fields = {
        "temperature": temperature,
        "apparent_temperature": temperature - 0.12 * wind,
        "humidity": humidity,
        "precipitation": amount,
        "wind_speed": wind,
        "rain_probability": rain_chance,
    }
    condition = conditions.condition(
        temperature, amount, rain_chance, 0, humidity, wind, F.hour("time")
    )
    return _format_outlook(forecast, fields, condition, keep)


def with_alerts(outlook: DataFrame) -> DataFrame:
    """Add ``alert_level``, ``rain_risk`` and, where there is a severe probability, ``severe_alert``."""
    alerts = {
        "alert_level": conditions.alert_level(F.col("condition")),
        "rain_risk": conditions.rain_risk(F.col("rain_probability")),
    }
    if "severe_probability" in outlook.columns:
        alerts["severe_alert"] = conditions.is_severe_alert(F.col("severe_probability"))
    return outlook.withColumns(alerts)


def _collect_outlook(outlook: DataFrame, ask: Sequence[str], name: str) -> DataFrame:
    """Per ask, its rows of an outlook, at most a week's days or a day's hours, as a list in time order."""
    fields = [
        "time",
        *(column for column in outlook.columns if column not in (*ask, "time")),
    ]
    return outlook.groupBy(*ask).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
    )


def get_top_features(importance: DataFrame) -> list[Row]:
    """The inputs with the greatest mean ``importance`` in the linear models of the published tasks."""
    own = importance.filter(F.col("task").isin(*DAILY_TASKS))
    shares = own.groupBy("feature").agg(
        F.round(F.avg("importance"), 6).alias("importance")
    )
    return shares.orderBy(F.desc("importance"), "feature").take(TOP_FEATURE_COUNT)


def _to_array_literal(rows: Sequence[Row]) -> Column:
    return F.array(
        *(
            F.struct(
                *(F.lit(value).alias(name) for name, value in row.asDict().items())
            )
            for row in rows
        )
    )


def forecast_documents(
    resolved: DataFrame,
    daily: DataFrame,
    hourly: DataFrame,
    weights: Sequence[Row],
    importance: Sequence[Row],
) -> DataFrame:
    """The :func:`documents` of resolved requests, from outlooks that have one row per station and time."""
    ask = ["city", "first_day"]
    requests = resolved.withColumn("first_day", first_day())
    asked = materialize(requests.select(*ask).dropna().distinct(), "asked")
    days = asked.withColumn(
        "time",
        F.explode(F.sequence("first_day", F.date_add("first_day", FORECAST_DAYS - 1))),
    )
    full_hours = hourly.filter(is_on_the_hour(F.col("time"))).withColumn(
        "first_day", F.col("time").cast("date")
    )
    hours = join_large(full_hours, asked, ask, "left_semi")
    return documents(requests, join_large(days, daily), hours, ask, weights, importance)


def documents(
    requests: DataFrame,
    days: DataFrame,
    hours: DataFrame,
    ask: Sequence[str],
    weights: Sequence[Row],
    importance: Sequence[Row],
) -> DataFrame:
    """One nested record per request: its week of days, its first day's hours, and a status.

    Requests that agree in the columns ``ask`` get the same answer, so the lists are built once per ask and then
    handed to all who made it. They hold the steps that have a forecast; ``current`` is the earliest such hour.
    ``model_weights`` lists those of the (task, model, weight) rows that shaped the days, and
    ``feature_importance`` the given :func:`leading_features`.
    """
    answers = join_large(
        _collect_outlook(days, ask, "daily"),
        _collect_outlook(hours, ask, "hourly"),
        ask,
        "full",
    )
    answered = Lookup.computed(answers).join(requests, ask, spread_by=["request_id"])
    status = (
        F.when(F.col("city").isNull(), "no_station")
        .when(F.col("first_day").isNull(), "bad_date")
        .when(F.col("daily").isNull() & F.col("hourly").isNull(), "no_forecast")
        .otherwise("ok")
    )
    used = sorted(row for row in weights if row.task in DAILY_TASKS)
    return answered.select(
        "request_id",
        status.alias("status"),
        "match_kind",
        *STATION_COLUMNS,
        "first_day",
        F.get("hourly", 0).alias("current"),
        F.coalesce("daily", F.array()).alias("daily"),
        F.coalesce("hourly", F.array()).alias("hourly"),
        _to_array_literal(used)
        .cast("array<struct<task: string, model: string, weight: double>>")
        .alias("model_weights"),
        _to_array_literal(importance)
        .cast("array<struct<feature: string, importance: double>>")
        .alias("feature_importance"),
    )
