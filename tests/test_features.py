import pytest

from stationcast.grains import DAILY, HOURLY, SEVERE_FLAG
from stationcast.models.features import FeatureModel, FeatureSet, FeatureSettings
from stationcast.operators.encoding import CategoryEncoder
from stationcast.operators.features import with_derived
from stationcast.operators.scaling import Scaler
from stationcast.plans.samples import hourly_window_samples
from tests.builders import day, observation_schema, reading, table
from tests.support import assert_same_rows, column


def make_cleaned_daily_df(spark, rows):
    return table(spark, rows, observation_schema(DAILY)).select(*DAILY.cleaned_columns)


def test_derived_daily_features_match_known_values(spark):
    measures = [
        (10, -2, 4, 0, 0, 10, 8),
        (25, 18, 21.5, 5, 5, 25, 18),
        (35, 28, 31.5, 15, 12, 15, 20),
        (-5, -10, -7.5, 2, 0, 30, 3),
        (15, 10, 12.5, 0, 0, 8, 12),
    ]
    rows = [
        reading(DAILY, "A", day(n), **dict(zip(DAILY.measures, values)))
        for n, values in enumerate(measures)
    ]
    features = with_derived(make_cleaned_daily_df(spark, rows), DAILY).toArrow()
    expected = {
        "temperature_range": [12, 7, 7, 5, 5],
        "precipitation_level": [0, 2, 3, 1, 0],
        "snow_sum": [0, 0, 3, 2, 0],
        "wind_level": [1, 3, 2, 3, 1],
        "radiation_level": [1, 2, 2, 0, 1],
        SEVERE_FLAG: [0, 1, 0, 1, 0],
        "feels_like_temperature": [2.4189, 19, 29.5635, -10.2386, 11.0858],
    }
    for name, values in expected.items():
        assert column(features, name) == pytest.approx(values, abs=1e-4), name


def test_derives_feature_only_when_input_columns_exist(spark):
    df = table(spark, [(21.0,)], "wind_speed_10m double")
    assert with_derived(df, HOURLY).columns == [
        "wind_speed_10m",
        "wind_level",
        "is_windy",
        "is_strong_wind",
    ]


@pytest.mark.parametrize(
    ("method", "scaled"), [("standard", [-1, 1, 5]), ("minmax", [0, 1, 3])]
)
def test_scaler_fits_on_training_rows_and_is_invertible(spark, method, scaled):
    df = table(
        spark,
        [(0, 2, 0.1), (1, 4, 0.1), (2, 8, 2.1)],
        "time int, x double, stuck double",
    )
    scaler = Scaler.fit(df.filter("time < 2"), ["x", "stuck"], method)
    assert Scaler.from_table(scaler.to_table(spark), ["x", "stuck"], method) == scaler
    assert column(scaler.transform(df), "x") == scaled
    assert column(scaler.transform(df), "stuck") == [0, 0, 2]
    assert_same_rows(scaler.inverse_transform(scaler.transform(df)), df)


@pytest.mark.parametrize("is_huge", [False, True])
def test_saved_encoder_preserves_category_order_and_type(
    spark, tmp_path, request, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    values = [("a", 10), ("Z", 2), ("😀", 2), ("ｚ", 61), ("a", 10), ("new", 95)]
    df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(values)],
        "time int, city string, code int",
    )
    CategoryEncoder.fit(df.filter("time < 5"), ["city", "code"]).save(str(tmp_path))
    encoder = CategoryEncoder.load(spark, str(tmp_path), ["city", "code"])
    result = encoder.decode(encoder.transform(df)).toArrow()
    assert encoder.classes == {"city": 4, "code": 3}
    assert column(result, "city_id") == [1, 0, 3, 2, 1, -1]
    assert column(result, "code_id") == [1, 0, 0, 2, 1, -1]
    assert column(result, "code_decoded") == [10, 2, 2, 61, 10, None]


def test_test_split_does_not_leak_into_fitted_model(spark):
    train_rows = [reading(DAILY, "A", day(-n), rain_sum=n) for n in range(1, 4)]
    train_only, with_test = (
        FeatureModel.fit(make_cleaned_daily_df(spark, rows).coalesce(1), DAILY)
        for rows in (
            train_rows,
            [*train_rows, reading(DAILY, "B", day(0), rain_sum=400)],
        )
    )
    assert (train_only.scaler, train_only.encoder.classes) == (
        with_test.scaler,
        with_test.encoder.classes,
    )


def test_empty_training_split_yields_null_values_and_unseen_category_ids(spark):
    row = (
        FeatureSet.fit(
            make_cleaned_daily_df(spark, [reading(DAILY, "A", day(0))]), DAILY
        )
        .rows()
        .first()
    )
    assert (row.rain_sum, row.city_id, row.is_rainy) == (None, -1, 1)


def test_saved_feature_model_preserves_settings(spark, awkward_dir, tmp_path):
    settings = FeatureSettings(
        test_start=day(30), cyclical=False, derived=False, scaling="minmax"
    )
    fitted = FeatureSet.from_observations(spark, awkward_dir, DAILY, settings)
    fitted.model.save(spark, str(tmp_path))
    loaded_model = FeatureModel.load(spark, str(tmp_path), DAILY)
    reloaded = FeatureSet.from_observations(
        spark, awkward_dir, DAILY, model=loaded_model
    )
    assert not {"month_sin", "is_rainy"} & set(reloaded.rows().columns)
    assert_same_rows(reloaded.rows(), fitted.rows(), tolerance=0)
    with pytest.raises(FileNotFoundError):
        FeatureModel.load(spark, str(tmp_path), HOURLY)


def test_hourly_samples_with_full_inputs_include_all_feature_groups(spark, awkward_dir):
    sample = hourly_window_samples(
        spark, awkward_dir, length=6, horizon=2, full_inputs=True
    ).first()
    for name, width in {
        "categorical": 3,
        "numerical": 35,
        "cyclical": 8,
        "flags": 15,
    }.items():
        assert list(map(len, sample[name])) == [width] * 6
    assert [step[2] for step in sample.numerical] == [
        step[0] for step in sample.history
    ]
