"""Helpers for comparing results regardless of row order and computing expected results with DuckDB."""

import math
from collections.abc import Sequence

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.plans import sql
from stationcast.sources.tables import INPUT_COLUMNS, table_path


class Expected:
    """Expected results, computed by running the library's SQL statements in DuckDB over the tables in a folder."""

    def __init__(self, folder, **filters: str):
        """Register the input tables as views. ``filters`` maps table names to SQL predicates."""
        self.connection = duckdb.connect()
        for name in INPUT_COLUMNS:
            path = table_path(str(folder), name)
            if self.connection.sql(f"FROM glob('{path}')").fetchall():
                self.connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path}' WHERE {filters.get(name, 'true')}"
                )

    def table(self, name: str) -> pa.Table:
        return self.connection.sql(sql.build_statement(name)).to_arrow_table()

    def frame(self, name: str, order: Sequence[str] = ("city", "time")) -> pd.DataFrame:
        return self.table(name).to_pandas().sort_values(list(order), ignore_index=True)


def frame(df: DataFrame, order: Sequence[str] = ("city", "time")) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def records(table) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def column(df: DataFrame, name: str, order: str = "time") -> list:
    return [row[name] for row in sorted(records(df), key=lambda row: row[order])]


def _is_close(left, right, tolerance: float) -> bool:
    if left == right:
        return True
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, int | float) and isinstance(right, int | float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-12, abs_tol=tolerance
        )
    return False


def _order(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        str(value)
        for value in values
        if value is not None and not isinstance(value, float | list | dict)
    ]
    return exact_values, [
        f"{value + 0.0:.5f}" if isinstance(value, float) else "" for value in values
    ]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert the same rows, duplicates included, in any order. For a DataFrame and an Arrow table, also compare schemas."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        assert _schema_signature(actual.schema) == _schema_signature(
            expected.schema
        ), f"{actual.schema}\n!=\n{expected.schema}"
    actual_rows, expected_rows = (
        sorted(records(table), key=_order) for table in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row.keys() == expected_row.keys(), f"{list(row)} != {list(expected_row)}"
        mismatches = {
            name: (row[name], expected_row[name])
            for name in expected_row
            if not _is_close(row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(found, expected) differ in {mismatches} of row {row}"


def _schema_signature(schema: pa.Schema) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"array<{format_type(data_type.value_type)}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in schema]


def assert_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    """Assert that ``estimate`` is one of ``values`` and its relative rank is within 0.001 of ``quantile``."""
    assert np.abs(values - estimate).min() <= 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def pairwise_auc(actual, probability) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    actual = np.asarray(actual)
    probability = np.asarray(probability)
    score_diffs = probability[actual == 1, None] - probability[actual == 0]
    return (
        float(((score_diffs > 0) + (score_diffs == 0) / 2).mean())
        if score_diffs.size
        else None
    )


def regression_metrics(actual, predicted) -> dict[str, float]:
    errors = np.asarray(actual) - np.asarray(predicted)
    mse = (errors**2).mean()
    return {
        "mae": np.abs(errors).mean(),
        "rmse": math.sqrt(mse),
        "r2": 1 - mse / np.var(actual),
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
