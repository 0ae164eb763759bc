"""Read and write directories of Parquet tables. Inputs and outputs share a layout, so jobs can be chained."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions.numeric import quoted
from stationcast.grains import DAILY, HOURLY, SPLITS, STATION_COLUMNS, Grain
from stationcast.operators.lookup import Lookup
from stationcast.operators.reshape import require_columns
from stationcast.operators.series import top_n_per_group
from stationcast.runtime import files, scratch
from stationcast.runtime.local import run_concurrently

# Required columns for each input table. Extra columns are allowed.
INPUT_COLUMNS = {
    "stations": ("ordinal", *STATION_COLUMNS),
    "hourly_observations": (*HOURLY.reading_types, "fetched_at"),
    "daily_observations": (*DAILY.reading_types, "fetched_at"),
    "cleaned_hourly": HOURLY.cleaned_columns,
    "cleaned_daily": DAILY.cleaned_columns,
    "archive_payloads": ("payload_id", "city", "fetched_at", "http_status", "body"),
    "station_csv_files": ("file_name", "grain", "content"),
    "daily_forecasts": ("city", "time", "model", "task", "value"),
    "hourly_forecasts": ("city", "time", *(f"z_{name}" for name in HOURLY.targets)),
    "forecast_requests": ("request_id", "received_at", "city", "target_time"),
    "training_history": ("run", "epoch", "train_loss", "val_loss"),
    "target_scalers": ("measure", "mean", "std"),
    "linear_coefficients": ("task", "feature", "coefficient"),
    "network_weights": (
        "network",
        "layer",
        "unit",
        "weights",
        "bias",
        "norm_mean",
        "norm_var",
        "norm_gain",
        "norm_shift",
    ),
}


def to_schema_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in types.items())


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return files.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, raising a descriptive error if the table or a required column is missing."""
    path = table_path(folder, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Table {name} is not at {path}")
    df = spark.read.parquet(path)
    require_columns(df, dict.fromkeys(INPUT_COLUMNS.get(name, ())), f"table {name}")
    return df


def read_observations(spark: SparkSession, folder: str, grain: Grain) -> DataFrame:
    return read_table(spark, folder, f"{grain.name}_observations")


def read_catalog(spark: SparkSession, folder: str) -> Lookup:
    """Read the stations as a lookup keyed by exact city name, keeping the lowest ordinal among duplicates."""
    stations_df = read_table(spark, folder, "stations")
    deduplicated_df = top_n_per_group(stations_df, ["city"], ["ordinal"], 1).select(
        *STATION_COLUMNS
    )
    return Lookup(deduplicated_df, Lookup.stored(stations_df).is_small)


class Output:
    """A job's output directory. Defaults to a new directory under the shared scratch directory.

    A job writes only its own named entries and never overwrites the directory itself.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder) if folder else scratch.new_scratch_path(spark, "output")
        )

    def path(self, *names: str) -> str:
        return posixpath.join(self.folder, *names)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write table ``name``, overwriting any previous run's output, and read it back."""
        path = table_path(self.folder, name)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        if partition_by and not files.list_names(self.spark, path):
            # An empty partitioned write produces no data files, so add an empty one to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        return (
            stored_df.selectExpr(*map(quoted, df.columns))
            if partition_by
            else stored_df
        )

    def replace_parts(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df``, which must be small enough for a single task."""
        writer = (
            df.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_by).parquet(table_path(self.folder, name))

    def write_splits(
        self, name: str, build_split: Callable[[str], DataFrame]
    ) -> DataFrame:
        """:meth:`write` a table partitioned by ``split``. Building each split separately avoids sorting wide rows."""
        path = table_path(self.folder, name)
        split_dfs = {split: build_split(split) for split in SPLITS}

        def write_split(split: str) -> None:
            split_dfs[split].drop("split").write.mode("overwrite").parquet(
                posixpath.join(path, f"split={split}")
            )

        run_concurrently(self.spark, *(partial(write_split, split) for split in SPLITS))
        schema = split_dfs["train"].schema
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .selectExpr(*map(quoted, schema.names))
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """:meth:`write` a small table (one row per task, column or parameter) as a single file."""
        return self.write(name, df.coalesce(1))
