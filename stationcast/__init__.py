"""Data cleaning, feature engineering, forecasting and evaluation for weather stations on Apache Spark."""

from stationcast.grains import DAILY, HOURLY, Grain

__all__ = ["DAILY", "HOURLY", "Grain"]
__version__ = "0.1.0"
