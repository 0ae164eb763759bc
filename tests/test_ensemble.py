import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from stationcast.grains import DAILY
from stationcast.operators import reshape
from stationcast.plans.ensemble import (
    blend_daily_forecasts,
    blend_with_custom_member,
    ensemble_weights,
)
from tests.builders import day, reading, table, write_observations, write_table
from tests.support import assert_same_rows, column, records


def test_blends_forecasts_with_saved_weights(spark, small_dir, data_dir, tmp_path):
    weights_df = ensemble_weights(spark, data_dir, tmp_path).filter(
        "method = 'mae' AND task = 'wind'"
    )
    deep_weight, linear_weight = column(weights_df, "weight", order="model")
    blended_df = blend_daily_forecasts(
        spark, small_dir, value_method="mae", weights_dir=str(tmp_path)
    )
    row = blended_df.filter("task = 'wind' AND linear_value <> deep_value").first()
    assert row.blended == pytest.approx(
        linear_weight * row.linear_value + deep_weight * row.deep_value, abs=1e-9
    )


def test_accepts_any_transformer_as_ensemble_member(spark, small_dir):
    zero_wind_model = SQLTransformer(
        statement="SELECT city, time, 'wind' AS task, 0 AS value FROM __THIS__"
    )
    rows = records(blend_with_custom_member(spark, small_dir, zero_wind_model))
    assert {
        (row["task"], row["custom_value"]) for row in rows if row["members"] == 3
    } == {("wind", 0)}
    with pytest.raises(ValueError, match="task is absent"):
        blend_with_custom_member(spark, small_dir, lambda cleaned_df: cleaned_df)


def test_blend_partition_count_scales_with_forecast_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reshape, "TASK_ROWS", 60)
    observations = [
        reading(DAILY, "A", day(n), wind_speed_10m_max=float(n % 50))
        for n in range(-30, 299)
    ]
    forecasts = [
        ("A", day(n), model, "wind", 3.0)
        for n in range(400)
        for model in ("linear", "deep", "deep")
    ]
    schema = "city string, time date, model string, task string, value double"
    write_table(tmp_path, "daily_forecasts", forecasts, schema)
    blended_df = blend_with_custom_member(
        spark, write_observations(tmp_path, DAILY, observations)
    )

    def build_expected_row(n):
        values = [3.0, 3.0, float((n - 1) % 50)] if n < 300 else [3.0, 3.0]
        member_fields = {
            "custom_value": values[2] if n < 300 else None,
            "members": len(values),
        }
        return {
            "city": "A",
            "time": day(n),
            "task": "wind",
            **member_fields,
            "blended": sum(values) / len(values),
        }

    assert_same_rows(blended_df, list(map(build_expected_row, range(400))))
    assert (
        max(
            row["count"]
            for row in blended_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 60
    )
