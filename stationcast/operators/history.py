"""Compute the running best loss and early stopping epochs from training logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.numeric import finite
from stationcast.operators.lookup import Lookup
from stationcast.operators.series import POSITION, Series
from stationcast.runtime.scratch import materialize

BLOCK_EPOCHS = 10_000


def with_running_best(history: DataFrame) -> DataFrame:
    """Return the running ``best_loss``, ``best_epoch`` and ``stale_epochs`` for each run and epoch.

    ``stale_epochs`` counts epochs since the last improvement. Only a finite ``val_loss`` strictly below
    all earlier ones is an improvement, so the running best is the minimum (loss, position) pair.
    """
    series = Series(("run",), "epoch", BLOCK_EPOCHS)
    losses = history.groupBy("run", "epoch").agg(
        F.min(finite(F.col("val_loss"))).alias("loss")
    )
    numbered_df = series.numbered_in_blocks(losses)

    def build_candidate_sql(loss: str, position: str, epoch: str) -> str:
        return f"IF({loss} IS NULL, NULL, named_struct('loss', {loss}, 'position', {position}, 'epoch', {epoch}))"

    row_candidate = build_candidate_sql("loss", f"{POSITION} + _offset", "epoch")
    block_candidate = build_candidate_sql(
        "best.loss", "best.position + _offset", "best.epoch"
    )
    blocks_df = series.block_summaries(
        numbered_df,
        F.expr(f"min({build_candidate_sql('loss', POSITION, 'epoch')}) AS best"),
    ).selectExpr(
        *series.block_keys,
        "_offset",
        f"min({block_candidate}) {series.over_earlier_blocks()} AS best_earlier",
    )
    return (
        numbered_df.join(blocks_df.hint("merge"), series.block_keys)
        .selectExpr(
            "*",
            f"least(best_earlier, min({row_candidate}) {series.over('ROWS UNBOUNDED PRECEDING')}) AS best",
        )
        .selectExpr(
            "run",
            "epoch",
            "best.loss AS best_loss",
            "best.epoch AS best_epoch",
            f"int({POSITION} + _offset - coalesce(best.position, 0)) AS stale_epochs",
        )
    )


def with_early_stopping(history: DataFrame, patience: Column) -> DataFrame:
    """Extend :func:`with_running_best` with each run's ``stop_epoch`` (null if it never stops) and ``kept_epoch``."""
    progress_df = materialize(with_running_best(history), "progress")
    first_stop = F.min(
        F.when(F.col("stale_epochs") >= patience, F.struct("epoch", "best_epoch"))
    )
    kept_epoch = F.when(first_stop.isNull(), F.max("best_epoch")).otherwise(
        first_stop["best_epoch"]
    )
    stops_df = progress_df.groupBy("run").agg(
        first_stop["epoch"].alias("stop_epoch"), kept_epoch.alias("kept_epoch")
    )
    return Lookup.computed(stops_df).join(progress_df, ["run"], spread_by=["epoch"])
