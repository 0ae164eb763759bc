"""Wide-and-deep networks (Cheng et al., 2016): architectures, weight serialisation, and batch scoring."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stationcast.grains import DAILY, HOURLY, Grain
from stationcast.models.matrices import matrix_to_lists, lists_to_matrix
from stationcast.operators.lookup import Lookup
from stationcast.runtime.local import broadcast_bounded, check_model_size
from stationcast.runtime.shipping import ship_package

INPUT_COLUMNS = ("ids", "deep", "wide")
NORM_EPSILON = 1e-5

# Per-unit scalar fields. The defaults are identity values, which leave the unit's output unchanged.
UNIT_FIELD_DEFAULTS = {
    "bias": 0.0,
    "norm_mean": 0.0,
    "norm_var": 1.0,
    "norm_gain": 1.0,
    "norm_shift": 0.0,
}
WEIGHTS_SCHEMA = (
    "network string, layer string, unit int, weights array<double>, "
    + ", ".join(f"{field} double" for field in UNIT_FIELD_DEFAULTS)
)

# The city embedding is every network's first embedding and the only layer that grows with the data. Up to
# MAX_IN_MEMORY_CITIES vectors are broadcast with the other weights; the overflow stays in a table joined to samples.
CITY_EMBEDDING = "embed_city"
MAX_IN_MEMORY_CITIES = 1_000_000

# Rows per scoring batch, sized so that the widest layer's activations fit in the CPU cache.
_SCORING_BATCH_SIZE = 512

# Parameter arrays keyed by (layer name, field name).
Parameters = dict[tuple[str, str], np.ndarray]


@dataclass(frozen=True)
class Layer:
    """A dense layer, optionally followed by batch normalisation and by a ReLU."""

    name: str
    inputs: int
    units: int
    is_normalised: bool = False
    is_rectified: bool = False


@dataclass(frozen=True)
class Architecture:
    """The layer configuration of a wide-and-deep network.

    Attributes:
        embeddings: Embedding dimension by layer name, in the same order as ``ids``.
        embeddings_first: Whether the embeddings precede or follow the ``deep`` values.
        fusion: Optional layer that combines the deep and wide outputs and feeds ``output``. Without it,
            ``output`` takes only the deep branch and the wide output is added to the result.
    """

    grain: Grain
    embeddings: Mapping[str, int]
    embeddings_first: bool
    deep: tuple[Layer, ...]
    wide: Layer
    output: Layer
    fusion: Layer | None = None

    @property
    def layers(self) -> tuple[Layer, ...]:
        return (
            *self.deep,
            self.wide,
            *([self.fusion] if self.fusion else []),
            self.output,
        )

    @property
    def value_columns(self) -> slice:
        """The slice of the first deep layer's input that holds the ``deep`` values."""
        embedding_dim = sum(self.embeddings.values())
        return (
            slice(embedding_dim, None)
            if self.embeddings_first
            else slice(0, self.deep[0].inputs - embedding_dim)
        )

    def deep_input(
        self, values: np.ndarray, vectors: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.hstack(
            [*vectors, values] if self.embeddings_first else [values, *vectors]
        )


def _build_hidden_layers(*widths: int) -> tuple[Layer, ...]:
    return tuple(
        Layer(f"deep{i}", widths[i - 1], widths[i], True, True)
        for i in range(1, len(widths))
    )


DAILY_NETWORK = Architecture(
    DAILY,
    {CITY_EMBEDDING: 6, "embed_country": 6, "embed_season": 3},
    embeddings_first=True,
    deep=_build_hidden_layers(118, 64, 32),
    wide=Layer("wide", 22, 9),
    output=Layer("output", 32, 9),
)

HOURLY_NETWORK = Architecture(
    HOURLY,
    {
        CITY_EMBEDDING: 8,
        "embed_country": 6,
        "embed_code": 4,
        "embed_month": 4,
        "embed_hour": 6,
        "embed_season": 2,
        "embed_period": 3,
    },
    embeddings_first=False,
    deep=_build_hidden_layers(91, 512, 256, 128),
    wide=Layer("wide", 21, 64, is_normalised=True, is_rectified=True),
    fusion=Layer("fusion", 192, 64, is_rectified=True),
    output=Layer("output", 64, 5),
)

# Hourly inputs with the daily architecture: a linear branch plus a small deep branch, at 1/20 of the compute cost.
COMPACT_HOURLY_NETWORK = Architecture(
    HOURLY,
    HOURLY_NETWORK.embeddings,
    embeddings_first=False,
    deep=_build_hidden_layers(91, 64, 32),
    wide=Layer("wide", 21, 5),
    output=Layer("output", 32, 5),
)

# Architectures keyed by the name that is persisted with their weights.
ARCHITECTURES = {
    "daily": DAILY_NETWORK,
    "hourly": HOURLY_NETWORK,
    "compact_hourly": COMPACT_HOURLY_NETWORK,
}


def _read_layer(
    table: pa.Table, name: str, width: int, num_units: int | None
) -> Parameters:
    """Validate a layer's rows and stack them into arrays. ``num_units`` is None for embeddings, which may skip ids."""
    units = table.filter(pc.field("layer") == name).sort_by("unit")
    if not len(units):
        raise ValueError(f"Layer {name} is absent")
    if num_units is not None and units["unit"].to_pylist() != list(range(num_units)):
        raise ValueError(
            f"Layer {name} has {len(units)} units; expected {num_units}, numbered from 0"
        )
    widths = pc.unique(pc.list_value_length(units["weights"])).to_pylist()
    if widths != [width]:
        raise ValueError(
            f"Layer {name} has units of width {sorted(widths)}; expected {width}"
        )
    fields = {
        field: units[field].to_numpy() for field in ("unit", *UNIT_FIELD_DEFAULTS)
    }
    fields["weights"] = lists_to_matrix(units["weights"].combine_chunks())
    return {
        (name, field): values.astype(np.float64) for field, values in fields.items()
    }


@dataclass(frozen=True)
class Network:
    """An architecture and its weights. ``further_cities`` holds (unit, weights) for cities over the in-memory limit."""

    architecture: Architecture
    parameters: Parameters
    further_cities: Lookup | None = None

    @classmethod
    def from_table(cls, weights_df: DataFrame, architecture: Architecture) -> "Network":
        """Load the network for the architecture's grain. Raise ValueError on a missing, malformed or oversized layer."""
        network_df = weights_df.filter(F.col("network") == architecture.grain.name)
        is_overflow = (F.col("layer") == CITY_EMBEDDING) & (
            F.col("unit") >= MAX_IN_MEMORY_CITIES
        )
        unit_bytes = F.when(
            ~is_overflow, 8 * (F.size("weights") + 1 + len(UNIT_FIELD_DEFAULTS))
        )
        size_bytes, n_overflow = network_df.agg(
            F.coalesce(F.sum(unit_bytes), F.lit(0)), F.count_if(is_overflow)
        ).first()
        check_model_size(size_bytes, f"the {architecture.grain.name} network")
        local_table = (
            network_df.filter(~is_overflow)
            .select("layer", "unit", "weights", *UNIT_FIELD_DEFAULTS)
            .toArrow()
        )
        overflow = (
            Lookup.computed(
                network_df.filter(is_overflow).select("unit", "weights").distinct()
            )
            if n_overflow
            else None
        )
        parameters: Parameters = {}
        for layer in architecture.layers:
            parameters |= _read_layer(
                local_table, layer.name, layer.inputs, layer.units
            )
        for name, width in architecture.embeddings.items():
            parameters |= _read_layer(local_table, name, width, None)
        return cls(architecture, parameters, overflow)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights with one row per unit, in the format that :meth:`from_table` reads."""
        layer_tables = []
        for name in (
            *self.architecture.embeddings,
            *(layer.name for layer in self.architecture.layers),
        ):
            weights = self.parameters[name, "weights"]
            count = len(weights)
            unit_columns = {
                "network": pa.repeat(self.architecture.grain.name, count),
                "layer": pa.repeat(name, count),
                "unit": self.parameters.get((name, "unit"), np.arange(count)).astype(
                    np.int32
                ),
                "weights": matrix_to_lists(weights),
            }
            scalars = {
                f: self.parameters.get((name, f), np.full(count, value))
                for f, value in UNIT_FIELD_DEFAULTS.items()
            }
            layer_tables.append(pa.table(unit_columns | scalars))
        in_memory_df = spark.createDataFrame(
            pa.concat_tables(layer_tables), WEIGHTS_SCHEMA
        ).coalesce(1)
        if not self.further_cities:
            return in_memory_df
        literals = {
            "network": self.architecture.grain.name,
            "layer": CITY_EMBEDDING,
        } | UNIT_FIELD_DEFAULTS
        return in_memory_df.unionByName(
            self.further_cities.table.withColumns(
                {f: F.lit(literals[f]) for f in literals}
            )
        )

    @cached_property
    def _broadcasts(self) -> dict[str, Broadcast]:
        return {}

    def on_workers(self, spark: SparkSession) -> Broadcast:
        """Return a broadcast of the in-memory weights, created once per Spark application and then reused."""
        ship_package(spark)
        if (app_id := spark.sparkContext.applicationId) not in self._broadcasts:
            size_bytes = sum(values.nbytes for values in self.parameters.values())
            in_memory_network = replace(self, further_cities=None)
            self._broadcasts[app_id] = broadcast_bounded(
                spark, in_memory_network, size_bytes, "weights"
            )
        return self._broadcasts[app_id]

    def score(self, samples_df: DataFrame) -> DataFrame:
        """Replace the ``INPUT_COLUMNS`` arrays with ``outputs``, one value per target. Other columns are preserved."""
        network_bc, input_cols = self.on_workers(samples_df.sparkSession), INPUT_COLUMNS
        if self.further_cities:
            samples_df, input_cols = self._with_city_vectors(samples_df), (
                *INPUT_COLUMNS,
                "city_vector",
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                outputs = network_bc.value.predict(
                    *(lists_to_matrix(batch.column(name)) for name in input_cols)
                )
                yield batch.append_column(
                    "outputs", matrix_to_lists(outputs)
                ).drop_columns(input_cols)

        schema = samples_df.drop(*input_cols).schema.add(
            "outputs", ArrayType(DoubleType())
        )
        return samples_df.mapInArrow(score_batches, schema)

    def _with_city_vectors(self, samples_df: DataFrame) -> DataFrame:
        """Add a ``city_vector`` column with the embedding for overflow cities and zeros for all others."""
        joined_df = self.further_cities.join(
            samples_df.withColumn("unit", F.expr("int(ids[0])")), ["unit"], ["deep"]
        )
        zeros = F.array_repeat(F.lit(0.0), self.architecture.embeddings[CITY_EMBEDDING])
        return joined_df.select(
            *samples_df.columns, F.coalesce("weights", zeros).alias("city_vector")
        )

    def predict(self, *inputs: np.ndarray) -> np.ndarray:
        """Predict in batches from the ``INPUT_COLUMNS`` matrices and optional city vectors, with one row per sample."""
        batches = (
            slice(start, start + _SCORING_BATCH_SIZE)
            for start in range(0, len(inputs[0]), _SCORING_BATCH_SIZE)
        )
        return np.vstack(
            [self._predict(*(matrix[batch] for matrix in inputs)) for batch in batches]
        )

    def embedding_rows(
        self, name: str, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's row index in the embedding, and a column mask that is False for unknown ids."""
        known_ids = self.parameters[name, "unit"]
        row_indices = known_ids[:-1].searchsorted(ids)
        return row_indices, (known_ids[row_indices] == ids)[:, None]

    def embed(self, ids: np.ndarray) -> list[np.ndarray]:
        """Look up the embedding vectors for each column of ``ids``. Unknown ids map to zero vectors."""
        vectors = []
        for name, column in zip(self.architecture.embeddings, ids.T, strict=True):
            row_indices, is_known = self.embedding_rows(name, column)
            vectors.append(self.parameters[name, "weights"][row_indices] * is_known)
        return vectors

    def _predict(
        self,
        ids: np.ndarray,
        deep: np.ndarray,
        wide: np.ndarray,
        city_vectors: np.ndarray | int = 0,
    ) -> np.ndarray:
        arch, (city_embedding, *other_embeddings) = self.architecture, self.embed(ids)
        hidden = arch.deep_input(
            deep, [city_embedding + city_vectors, *other_embeddings]
        )
        for layer in arch.deep:
            hidden = self._apply(layer, hidden)
        wide_output = self._apply(arch.wide, wide)
        if arch.fusion:
            return self._apply(
                arch.output, self._apply(arch.fusion, np.hstack([hidden, wide_output]))
            )
        return self._apply(arch.output, hidden) + wide_output

    def _apply(self, layer: Layer, inputs: np.ndarray) -> np.ndarray:
        def get_param(field: str) -> np.ndarray:
            return self.parameters[layer.name, field]

        values = inputs @ get_param("weights").T
        values += get_param("bias")
        if layer.is_normalised:
            values -= get_param("norm_mean")
            values *= get_param("norm_gain") / np.sqrt(
                get_param("norm_var") + NORM_EPSILON
            )
            values += get_param("norm_shift")
        return np.maximum(values, 0, out=values) if layer.is_rectified else values
