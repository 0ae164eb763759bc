"""Single-pass scoring of linear models that may have been trained with different encodings and scaling.

Scaling is affine, so coefficients can be converted exactly to differently scaled inputs. Category IDs cannot
be converted, so each additional feature model adds its own suffixed ID columns alongside the shared ones.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from stationcast.grains import KEY_COLUMNS
from stationcast.models import linear
from stationcast.models.features import FeatureModel, FeatureSet
from stationcast.models.linear import LinearModel, LinearModels, ModelKey
from stationcast.models.matrices import lists_to_matrix
from stationcast.models.regression import design_array_sql
from stationcast.runtime.shipping import ship_package


def _remap_to_shared_features(
    model: LinearModel, source: FeatureModel, shared: FeatureModel, suffix: str
) -> LinearModel:
    """Convert ``model`` from ``source`` to ``shared`` features, preserving predictions. ID columns get ``suffix``."""
    intercept, coefficients = model.intercept, {}
    for name, coefficient in model.coefficients.items():
        if name in source.scaler.statistics and name in shared.scaler.statistics:
            (source_offset, source_divisor), (offset, divisor) = (
                m.scaler.offset_and_divisor(name) for m in (source, shared)
            )
            intercept += coefficient * (offset - source_offset) / source_divisor
            coefficient *= divisor / source_divisor
        coefficients[name + suffix if name in source.encoder.id_columns else name] = (
            coefficient
        )
    return LinearModel(intercept, coefficients)


@dataclass(frozen=True)
class Lineup:
    """Linear ``models`` that share one ``features`` set. Apply :meth:`with_ids` to the rows before scoring.

    Attributes:
        trained_on: The feature model each model was trained with, which defines the scale of its predictions.
        suffixes: The ID column suffix for each feature model other than the shared one.
    """

    features: FeatureSet
    models: LinearModels
    trained_on: Mapping[ModelKey, FeatureModel]
    suffixes: Mapping[FeatureModel, str]

    @classmethod
    def of(
        cls,
        features: FeatureSet,
        models: LinearModels,
        trained_on: Mapping[ModelKey, FeatureModel],
    ) -> "Lineup":
        """Remap ``models`` to the shared ``features``. Raises ValueError listing any missing input columns."""
        linear.require_input_columns(features.rows(), models.values())
        other_sources = [
            source
            for source in dict.fromkeys(trained_on.values())
            if source is not features.model
        ]
        suffixes = {
            source: f"_{index}" for index, source in enumerate(other_sources, start=1)
        }
        remapped_models = {
            key: (
                _remap_to_shared_features(
                    models[key], source, features.model, suffixes[source]
                )
                if source in suffixes
                else models[key]
            )
            for key, source in trained_on.items()
        }
        return cls(features, remapped_models, trained_on, suffixes)

    def with_ids(self, df: DataFrame) -> DataFrame:
        for feature_model, suffix in self.suffixes.items():
            df = feature_model.encoder.transform(df, suffix=suffix)
        return df

    def physical(self, key: ModelKey, score: Column) -> Column:
        """Convert a value model's scaled score back to the target's physical units."""
        return self.trained_on[key].scaler.unscale(score, key.column)

    def by_horizon(
        self, stored_df: DataFrame, tasks: Sequence[str], max_horizon: int
    ) -> DataFrame:
        """Predict horizons 1 to ``max_horizon`` in physical units, returning city, time and one array per value task.

        Horizons without a model are null. Even hundreds of models need only one matrix multiplication per batch.
        """
        input_cols = linear.input_names(self.models.values())
        grain = self.features.grain
        weights = np.full((len(tasks), len(input_cols) + 1, max_horizon), np.nan)
        for task_idx, horizon_idx in np.ndindex(len(tasks), max_horizon):
            if model := self.models.get(
                key := ModelKey(grain.name, tasks[task_idx], horizon_idx + 1)
            ):
                offset, divisor = self.trained_on[key].scaler.offset_and_divisor(
                    key.column
                )
                weights[task_idx, :, horizon_idx] = divisor * model.as_vector(
                    input_cols
                )
                weights[task_idx, -1, horizon_idx] += offset

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * max_horizon
                predictions = (
                    pa.array(matrix.ravel(), from_pandas=True)
                    for matrix in lists_to_matrix(batch["inputs"]) @ weights
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, values) for values in predictions
                ]
                yield pa.record_batch(
                    [*batch.select(KEY_COLUMNS).columns, *list_arrays],
                    [*KEY_COLUMNS, *tasks],
                )

        ship_package(stored_df.sparkSession)
        features_df = self.with_ids(self.features.derive(stored_df))
        inputs_df = features_df.selectExpr(
            *KEY_COLUMNS, f"{design_array_sql(input_cols, ['1'], 'double')} AS inputs"
        )
        fields = [
            *inputs_df.select(*KEY_COLUMNS).schema,
            *(StructField(task, ArrayType(DoubleType())) for task in tasks),
        ]
        return inputs_df.mapInArrow(predict, StructType(fields))
