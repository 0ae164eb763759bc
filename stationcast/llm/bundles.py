"""Shuffling runs in bundles: Spark then moves a few long rows instead of one per run.

A batch that wrote a bundle for every bucket would, in a large corpus, put single runs in them. So a batch
writes to a bounded number of places. Where there are more buckets, runs travel in several legs, each of which
settles some more digits of their bucket, and a task in between regroups about one bucket's worth.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stationcast.llm.arrays import to_list_array, lengths_to_offsets, runs
from stationcast.llm.window_runs import Runs, stable_argsort


def unbundle_runs(bundles: pa.Table) -> Runs:
    return {
        name: bundles[name].combine_chunks().flatten().to_numpy()
        for name in bundles.column_names
        if name != "bucket"
    }


@dataclass(frozen=True)
class Leg:
    """One shuffle stage for runs with the schema ``fields``. Routes each run to within ``stride`` buckets of its target."""

    fields: pa.Schema
    fan_out: int
    stride: int

    @classmethod
    def first(cls, fields: pa.Schema, buckets: int, max_fan_out: int) -> "Leg":
        """Return the first stage of the shortest shuffle that reaches all buckets.

        The fan-out is balanced across stages to keep bundles large.
        """
        num_stages = next(n for n in count(1) if max_fan_out**n >= buckets)
        stage_fan_out = math.ceil(buckets ** (1 / num_stages))
        return cls(fields, stage_fan_out, stage_fan_out ** (num_stages - 1))

    @property
    def schema(self) -> StructType:
        fields = (
            self.fields.append(pa.field("target", pa.int32()))
            if self.stride > 1
            else self.fields
        )
        list_types = {field.name: pa.list_(field.type) for field in fields}
        return from_arrow_schema(pa.schema(list_types | {"bucket": pa.int32()}))

    def bundle(
        self, run_columns: Runs, target_bucket: np.ndarray, sender: int
    ) -> pa.RecordBatch:
        """Pack runs into one row of arrays per next-hop ``bucket`` on the route to each run's ``target_bucket``.

        ``sender`` supplies the low-order digits of the bucket id that this stage leaves unresolved.
        """
        bucket = target_bucket - target_bucket % self.stride + sender % self.stride
        payload = (
            run_columns | {"target": target_bucket.astype(np.int32)}
            if self.stride > 1
            else run_columns
        )
        order = stable_argsort(bucket)
        starts, lengths = runs(bucket[order])
        list_columns = {
            name: to_list_array(values[order], lengths_to_offsets(lengths))
            for name, values in payload.items()
        }
        return pa.record_batch(
            list_columns | {"bucket": bucket[order[starts]].astype(np.int32)}
        )

    def forward(self, bundles_df: DataFrame) -> DataFrame:
        """Route this stage's bundles through any remaining stages, after which ``bucket`` is each run's target."""
        if self.stride == 1:
            return bundles_df
        next_stage = Leg(self.fields, self.fan_out, self.stride // self.fan_out)

        def rebundle(bundles: pa.Table) -> pa.Table:
            run_columns = unbundle_runs(bundles)
            target_bucket = run_columns.pop("target")
            return pa.table(
                next_stage.bundle(
                    run_columns, target_bucket, bundles["bucket"][0].as_py()
                )
            )

        return next_stage.forward(
            bundles_df.groupBy("bucket").applyInArrow(rebundle, next_stage.schema)
        )
