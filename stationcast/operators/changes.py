"""Change detection and upserts between two versions of a table keyed by city and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.grains import KEY_COLUMNS
from stationcast.operators.lookup import join_large
from stationcast.operators.reshape import floating_columns


def _join_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join both versions on the key, with each row as an ``old`` or ``new`` struct (null if absent)."""
    row_struct = F.struct(*old_df.columns)
    return join_large(
        old_df.select(*KEY_COLUMNS, row_struct.alias("old")),
        new_df.select(*KEY_COLUMNS, row_struct.alias("new")),
        how="full",
    )


def upsert_downloads(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming rows and add an ``action`` column. Only a strictly later ``fetched_at`` replaces a row, in full."""
    action_expr = """
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new.fetched_at > old.fetched_at THEN 'replaced'
             ELSE 'kept' END
    """
    classified_df = _join_versions(existing_df, incoming_df).withColumn(
        "action", F.expr(action_expr)
    )
    return classified_df.selectExpr(
        "IF(action = 'kept', old, new) AS winner", "action"
    ).select("winner.*", "action")


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return changed rows with a ``change`` of 'inserted', 'updated' or 'deleted'. Deleted rows keep their old values."""
    float_cols = floating_columns(old_df)
    unchanged_expr = " AND ".join(
        (
            f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= {tolerance})"
            if name in float_cols
            else f"old.{name} <=> new.{name}"
        )
        for name in old_df.columns
    )
    change_expr = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN {unchanged_expr} THEN NULL
             ELSE 'updated' END
    """
    classified_df = _join_versions(old_df, new_df).selectExpr(
        "coalesce(new, old) AS shown", f"{change_expr} AS change"
    )
    return classified_df.filter("change IS NOT NULL").select("shown.*", "change")


def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from :func:`compute_changes` to ``existing_df``."""
    unchanged_df = join_large(
        existing_df, changes_df.select(*KEY_COLUMNS), how="left_anti"
    )
    return (
        changes_df.filter("change <> 'deleted'")
        .drop("change")
        .unionByName(unchanged_df)
    )
