from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stationcast import cli
from stationcast.grains import HOURLY
from stationcast.models.features import FeatureSettings
from stationcast.runtime import scratch
from stationcast.runtime.local import run_concurrently
from tests.support import Expected, assert_same_rows


def get_input_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_use_checkpoint_dir_and_scope_removes_only_its_own(spark):
    outer_dir = get_input_folder(scratch.materialize(spark.range(3), "earlier"))
    with scratch.temporary_tables(spark):
        (inner_dir,) = run_concurrently(
            spark,
            lambda: get_input_folder(scratch.materialize(spark.range(3), "inner")),
        )
    assert (
        outer_dir.parent
        == inner_dir.parent
        == Path(spark.conf.get("spark.checkpoint.dir"))
    )
    assert outer_dir.exists() and not inner_dir.exists()


def test_scope_removes_its_checkpoints_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    with scratch.temporary_tables(spark):
        checkpointed_df = scratch.checkpoint(spark.range(3))
        (new_checkpoint,) = set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        assert checkpointed_df.count() == 3
    assert not new_checkpoint.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_job_argument_types_are_inferred_from_defaults():
    jobs = cli.discover_jobs()
    args = ["tasks=rain,wind", "skip_events=true", "sample_fraction=0.5"]
    assert cli.parse_job_arguments(jobs["train_daily_linear_tasks"], args) == {
        "tasks": ("rain", "wind"),
        "skip_events": True,
        "sample_fraction": 0.5,
    }
    args = ["settings.test_start=2023-07-01", "settings.scaling=minmax"]
    settings = FeatureSettings(test_start=date(2023, 7, 1), scaling="minmax")
    assert cli.parse_job_arguments(jobs["build_daily_features"], args) == {
        "settings": settings
    }
    assert cli.parse_job_arguments(jobs["load_csv_folder"], ["grain=hourly"]) == {
        "grain": HOURLY
    }
    with pytest.raises(ValueError, match="no parameter colour"):
        cli.parse_job_arguments(jobs["top_extreme_days"], ["colour=red"])


def test_cli_writes_and_shows_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "minmax_scale_daily",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--show",
            "2",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "results" / "minmax_scale_daily"))
    assert_same_rows(result_df, Expected(small_dir).table("minmax_scale_daily"))
    assert (tmp_path / "scaler_statistics.parquet").exists()
    assert "only showing top 2 rows" in capsys.readouterr().out
