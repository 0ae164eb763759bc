"""Distributed training of a wide-and-deep network using local SGD with model averaging.

Samples are hash-partitioned into shards by key. Each epoch is one Spark job: every shard starts
from the broadcast weights and runs AdamW over its own mini-batches, and the results are averaged
(Zinkevich et al., 2010). Tasks are independent and seed their RNG from the seed, epoch and shard,
so a failed task can be retried safely. Only weights are transferred, and each epoch is checkpointed.
Embedding updates are sparse: a shard updates and returns only the vectors that its samples use.

The broadcast state is bounded: it holds embeddings for at most ``MAX_IN_MEMORY_CITIES`` cities, and its size is
checked before allocation. It is trained on all samples, and embeddings for any remaining cities are folded in afterwards.
"""

import io
import logging
import math
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.calendar import DAY_PERIODS, SEASONS
from stationcast.grains import WEATHER_CODE, DAILY, KEY_COLUMNS
from stationcast.models import network as networks
from stationcast.models.features import FeatureSet
from stationcast.models.fold_in import fit_city_vectors
from stationcast.models.gradients import Backpropagation
from stationcast.models.matrices import Matrices, Moments
from stationcast.models.network import (
    CITY_EMBEDDING,
    INPUT_COLUMNS,
    UNIT_FIELD_DEFAULTS,
    Architecture,
    Network,
    Parameters,
)
from stationcast.operators import samples
from stationcast.runtime import files
from stationcast.runtime.local import (
    broadcast_bounded,
    check_model_size,
    run_concurrently,
    create_small_df,
)

_log = logging.getLogger(__name__)

# Weight of each daily target in the squared-error loss. All hourly targets have weight 1.
LOSS_WEIGHTS = dict.fromkeys(DAILY.targets, 1) | {
    "precipitation_sum": 3,
    "rain_sum": 3,
    "snow_sum": 3,
    "wind_speed_10m_max": 2,
}

_STATE_GROUPS = ("parameters", "velocity", "energy")
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8

# Number of weights updated per chunk, sized to fit in the CPU cache along with their gradients and Adam moments.
_UPDATE_CHUNK_SIZE = 32_768


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The learning rate uses cosine decay; ``patience`` defaults to the grain's value.

    Samples are split into ``shards`` partitions, or more if each would exceed ``shard_rows``. The shard count
    does not depend on the cluster, so the same data and settings produce the same weights on any cluster.
    """

    epochs: int = 20
    patience: int | None = None
    validation_share: float = 0.1
    batch_size: int = 256
    learning_rate: float = 0.004
    weight_decay: float = 0.01
    dropout: float = 0.1
    max_gradient_norm: float = 5.0
    seed: int = 42
    shards: int = 8
    shard_rows: int = 250_000

    def __post_init__(self) -> None:
        counts = (self.epochs, self.batch_size - 1, self.shards, self.shard_rows)
        if (
            min(counts) < 1
            or not 0 < self.validation_share < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(f"Unusable training settings: {self}")


@dataclass(frozen=True)
class TrainedNetwork:
    """The best epoch's network, the (epoch, train_loss, val_loss) history, and the number of training samples."""

    network: Network
    history: list[tuple[int, float, float]]
    examples: int

    def history_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.network.architecture.grain.name, *epoch) for epoch in self.history
        ]
        return create_small_df(
            spark, rows, "run string, epoch int, train_loss double, val_loss double"
        )


@dataclass
class _Progress:
    """Checkpoint state needed to resume training. The latest epoch has no validation loss yet.

    ``state`` holds the model 'parameters' and Adam's first ('velocity') and second ('energy') moment estimates.
    """

    state: dict[str, Parameters]
    best: Parameters
    steps: int = 0
    train_losses: list[float] = field(default_factory=list)
    val_losses: list[float] = field(default_factory=list)

    @property
    def stale_epochs(self) -> int:
        """Number of epochs since the validation loss last improved. A diverged epoch is never an improvement."""
        losses = np.nan_to_num([np.inf, *self.val_losses], nan=np.inf, posinf=np.inf)
        return len(self.val_losses) - int(losses.argmin())

    def save(self, spark: SparkSession, folder: str) -> None:
        groups = self.state | {"best": self.best}
        arrays = {
            "/".join((group, *key)): value
            for group, values in groups.items()
            for key, value in values.items()
        }
        buffer = io.BytesIO()
        np.savez(
            buffer,
            steps=self.steps,
            train_losses=self.train_losses,
            val_losses=self.val_losses,
            **arrays,
        )
        files.write_bytes_atomic(
            spark,
            posixpath.join(folder, f"epoch-{len(self.val_losses):05}.npz"),
            buffer.getvalue(),
        )

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "_Progress | None":
        filenames = files.list_names(spark, folder)
        if not filenames:
            return None
        checkpoint = np.load(
            io.BytesIO(files.read_bytes(spark, posixpath.join(folder, filenames[-1])))
        )
        groups: dict[str, Parameters] = {}
        for group, *key in (
            name.split("/") for name in checkpoint.files if "/" in name
        ):
            groups.setdefault(group, {})[tuple(key)] = checkpoint[
                "/".join((group, *key))
            ]
        best = groups.pop("best")
        return cls(
            groups,
            best,
            int(checkpoint["steps"]),
            checkpoint["train_losses"].tolist(),
            checkpoint["val_losses"].tolist(),
        )


@dataclass(frozen=True)
class _Problem:
    """Configuration and statistics fixed for a training run. Sample rows are laid out as day, ids, deep, wide, targets.

    Attributes:
        validation_day: Samples on or after this day are held out for validation.
        moments: Moments of the deep features, wide features and targets, excluding validation samples.
    """

    shape: Architecture
    settings: TrainingSettings
    validation_day: float
    moments: Moments

    @classmethod
    def measure(
        cls, matrices: Matrices, architecture: Architecture, settings: TrainingSettings
    ) -> "_Problem":
        counts_by_day = matrices.sum(
            lambda matrix: dict(
                zip(*map(np.ndarray.tolist, np.unique_counts(matrix[:, 0])))
            )
        )
        if not counts_by_day:
            raise ValueError(f"There are no {architecture.grain.name} training samples")
        days = sorted(counts_by_day)
        cum_counts = np.cumsum([counts_by_day[day] for day in days])
        split_index = max(
            int(
                np.searchsorted(
                    cum_counts,
                    (1 - settings.validation_share) * cum_counts[-1],
                    side="right",
                )
            ),
            1,
        )
        validation_day = [*days, math.inf][split_index]
        feature_offset = 1 + len(architecture.embeddings)
        moments = matrices.sum(
            lambda matrix: Moments.of(
                matrix[matrix[:, 0] < validation_day, feature_offset:]
            )
        )
        return cls(architecture, settings, validation_day, moments)

    @property
    def columns(self) -> tuple[slice, slice, slice]:
        """Column slices of the deep features, wide features and targets in ``moments``."""
        target_start = len(self.moments.mean) - self.shape.output.units
        wide_start = target_start - self.shape.wide.inputs
        return (
            slice(0, wide_start),
            slice(wide_start, target_start),
            slice(target_start, None),
        )

    @property
    def gain(self) -> np.ndarray:
        """Inverse standard deviation of each input, or 0 if it is constant (e.g. the year, given one year of data)."""
        std = self.moments.std
        return np.divide(1, std, out=np.zeros_like(std), where=std > 1e-6)

    @cached_property
    def _row_scales(self) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and scale factors that standardise a sample row, leaving its day, ids and targets unchanged."""
        input_cols = slice(self.columns[1].stop)
        pad_width = (1 + len(self.shape.embeddings), self.shape.output.units)
        offsets = np.pad(self.moments.mean[input_cols], pad_width)
        scales = np.pad(self.gain[input_cols], pad_width, constant_values=1)
        return offsets.astype(np.float32), scales.astype(np.float32)

    def parts(
        self, matrix: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the selected rows into ids, standardised deep and wide features, and targets, copying them only once."""
        offsets, scales = self._row_scales
        standardised = matrix.take(row_indices, axis=0)
        standardised -= offsets
        standardised *= scales
        ids, values = np.hsplit(standardised[:, 1:], [len(self.shape.embeddings)])
        return ids.astype(np.int64), *(values[:, cols] for cols in self.columns)

    def start(self, vocab_sizes: Mapping[str, int]) -> _Progress:
        """Initialise the training state with random hidden layers.

        Without a fusion layer, the wide component starts from a ridge regression fit and the deep output from zero.
        """
        rng, parameters = np.random.default_rng(self.settings.seed), {}
        for name, dim in self.shape.embeddings.items():
            parameters[name, "weights"] = np.zeros((max(vocab_sizes[name], 1), dim))
        for layer in self.shape.layers:
            parameters[layer.name, "weights"] = rng.normal(
                0, layer.inputs**-0.5, (layer.units, layer.inputs)
            )
            fields = UNIT_FIELD_DEFAULTS if layer.is_normalised else ["bias"]
            parameters |= {
                (layer.name, name): np.full(layer.units, UNIT_FIELD_DEFAULTS[name])
                for name in fields
            }
        if not self.shape.fusion:
            _, wide_cols, target_cols = self.columns
            scale = self.gain[wide_cols, None]
            scatter = self.moments.scatter
            ridge_matrix = scale * scatter[wide_cols, wide_cols] * scale.T + np.eye(
                len(scale)
            )
            parameters["wide", "weights"] = np.linalg.solve(
                ridge_matrix, scale * scatter[wide_cols, target_cols]
            ).T
            parameters["wide", "bias"] = self.moments.mean[target_cols]
            parameters["output", "weights"] *= 0
        parameters = {
            key: np.ascontiguousarray(value, np.float32)
            for key, value in parameters.items()
        }
        zeros = {key: np.zeros_like(value) for key, value in parameters.items()}
        return _Progress(
            {"parameters": parameters, "velocity": zeros, "energy": zeros},
            best=parameters,
        )

    def network(self, parameters: Parameters) -> Network:
        """Build a network for standardised inputs that shares its arrays with ``parameters``."""
        ids = {
            (name, "unit"): np.arange(len(parameters[name, "weights"]))
            for name in self.shape.embeddings
        }
        return Network(self.shape, parameters | ids)

    def finish(self, parameters: Parameters) -> Network:
        """Fold the standardisation into the input layers so that the network accepts raw inputs."""
        folded_params = {
            key: value.astype(np.float64) for key, value in parameters.items()
        }
        deep_cols, wide_cols, _ = self.columns
        input_layers = (
            (self.shape.deep[0], self.shape.value_columns, deep_cols),
            (self.shape.wide, slice(None), wide_cols),
        )
        for layer, weight_cols, feature_cols in input_layers:
            weights = folded_params[layer.name, "weights"]
            weights[:, weight_cols] *= self.gain[feature_cols]
            folded_params[layer.name, "bias"] -= (
                weights[:, weight_cols] @ self.moments.mean[feature_cols]
            )
        return self.network(folded_params)


@dataclass(frozen=True)
class _RowSums:
    """Sparse weighted sums of an array's rows. Addition merges two instances over the union of their row indices."""

    rows: np.ndarray
    weights: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "_RowSums":
        row_indices = np.flatnonzero(weights)
        return cls(
            row_indices,
            weights[row_indices],
            values[row_indices] * weights[row_indices, None],
        )

    def __add__(self, other: "_RowSums") -> "_RowSums":
        row_indices = np.union1d(self.rows, other.rows)
        weights = np.zeros(len(row_indices), np.float32)
        sums = np.zeros((len(row_indices), self.sums.shape[1]), np.float32)
        for operand in self, other:
            positions = np.searchsorted(row_indices, operand.rows)
            weights[positions] += operand.weights
            sums[positions] += operand.sums
        return _RowSums(row_indices, weights, sums)

    def averaged_into(self, values: np.ndarray) -> np.ndarray:
        result = values.copy()
        result[self.rows] = self.sums / self.weights[:, None]
        return result


class _AdamW:
    """AdamW optimiser that operates on its own copy of the training state.

    The arrays are small, so NumPy call overhead outweighs the arithmetic in each step. Each state group is
    therefore stored as views of one flat vector, so all layers are updated together, as are all used embedding rows.
    """

    def __init__(
        self,
        state: Mapping[str, Parameters],
        architecture: Architecture,
        settings: TrainingSettings,
    ) -> None:
        self.settings = settings
        parameters = state["parameters"]
        self._embedded = [(name, "weights") for name in architecture.embeddings]
        decay_keys = [(layer.name, "weights") for layer in architecture.layers]
        self._dense = [
            *decay_keys,
            *(
                key
                for key in parameters
                if key[1] in ("bias", "norm_gain", "norm_shift")
            ),
        ]
        keys = list(dict.fromkeys([*self._dense, *parameters]))
        end_offsets = dict(
            zip(keys, accumulate(parameters[key].size for key in keys), strict=True)
        )
        self._decaying = end_offsets[decay_keys[-1]]

        def unflatten(vector: np.ndarray) -> Parameters:
            return {
                key: vector[end_offsets[key] - param.size : end_offsets[key]].reshape(
                    param.shape
                )
                for key, param in parameters.items()
            }

        self._vectors = [
            np.concatenate([state[group][key] for key in keys], axis=None)
            for group in _STATE_GROUPS
        ]
        self._cells = unflatten(np.arange(end_offsets[keys[-1]], dtype=np.int32))
        self.state = dict(
            zip(_STATE_GROUPS, map(unflatten, self._vectors), strict=True)
        )

    def step(self, backprop: Backpropagation, step: int, learning_rate: float) -> None:
        """Clip the gradients by global norm and apply one update in place."""
        settings = self.settings
        gradients = backprop.gradients
        grad_norm = math.sqrt(
            sum(float(np.vdot(gradient, gradient)) for gradient in gradients.values())
        )
        clip_factor = settings.max_gradient_norm / max(
            grad_norm, settings.max_gradient_norm
        )
        beta1, beta2 = _ADAM_BETAS
        step_size = learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)

        def apply_update(
            gradient: np.ndarray, num_decayed: int, buffers: list[np.ndarray]
        ) -> None:
            param, first_moment, second_moment = buffers
            delta = (1 - beta1) * clip_factor * gradient
            first_moment *= beta1
            first_moment += delta
            gradient *= gradient
            gradient *= (1 - beta2) * clip_factor**2
            second_moment *= beta2
            second_moment += gradient
            param[:num_decayed] *= 1 - learning_rate * settings.weight_decay
            denominator = np.sqrt(second_moment, out=gradient)
            denominator += _ADAM_EPSILON
            np.multiply(first_moment, step_size, out=delta)
            delta /= denominator
            param -= delta

        dense_grads = np.concatenate([gradients[key] for key in self._dense], axis=None)
        for start in range(0, len(dense_grads), _UPDATE_CHUNK_SIZE):
            chunk = slice(start, min(start + _UPDATE_CHUNK_SIZE, len(dense_grads)))
            apply_update(
                dense_grads[chunk],
                max(self._decaying - start, 0),
                [vector[chunk] for vector in self._vectors],
            )
        embedding_indices = [
            self._cells[key].take(backprop.touched[key], axis=0)
            for key in self._embedded
        ]
        flat_indices = np.concatenate(embedding_indices, axis=None, dtype=np.intp)
        buffers = [vector.take(flat_indices) for vector in self._vectors]
        apply_update(
            np.concatenate([gradients[key] for key in self._embedded], axis=None),
            len(flat_indices),
            buffers,
        )
        for vector, updated in zip(self._vectors, buffers, strict=True):
            vector[flat_indices] = updated


def _loss_weights(architecture: Architecture) -> np.ndarray:
    return np.array(
        [LOSS_WEIGHTS.get(name, 1) for name in architecture.grain.targets], np.float32
    )


def _run_shard(
    problem: _Problem,
    shared: Broadcast,
    epoch: int,
    steps: int,
    matrices: Iterator[np.ndarray],
) -> dict:
    """Validate the broadcast weights and train the next epoch from them in a single pass over the shard.

    Results are weighted by row count so that they can be summed across shards and then averaged. Each embedding
    vector is weighted by the number of batches containing its id, so shards that never saw the id do not dilute it.
    """
    settings = problem.settings
    rng = np.random.default_rng([settings.seed, epoch, TaskContext.get().partitionId()])
    optimiser = _AdamW(shared.value, problem.shape, settings)
    state = optimiser.state
    loss_weights = _loss_weights(problem.shape)
    frozen_network = problem.network(shared.value["parameters"])
    backprop = Backpropagation(
        problem.network(state["parameters"]), loss_weights, settings.dropout, rng
    )
    learning_rate = (
        settings.learning_rate * (1 + math.cos(math.pi * epoch / settings.epochs)) / 2
    )
    totals = dict.fromkeys(("train_rows", "train_loss", "val_rows", "val_loss"), 0)
    embedding_keys = [(name, "weights") for name in problem.shape.embeddings]
    batch_counts = {
        key: np.zeros(len(state["parameters"][key]), np.float32)
        for key in embedding_keys
    }
    for matrix in matrices:
        is_held_out = matrix[:, 0] >= problem.validation_day
        if epoch and is_held_out.any():
            *inputs, targets = problem.parts(matrix, np.flatnonzero(is_held_out))
            totals["val_loss"] += float(
                (loss_weights * (frozen_network.predict(*inputs) - targets) ** 2).mean()
            ) * len(targets)
            totals["val_rows"] += len(targets)
        train_indices = rng.permutation(np.flatnonzero(~is_held_out))
        if epoch < settings.epochs and len(train_indices):
            num_batches = math.ceil(len(train_indices) / settings.batch_size)
            for batch in zip(
                *(
                    np.array_split(part, num_batches)
                    for part in problem.parts(matrix, train_indices)
                ),
                strict=True,
            ):
                steps += 1
                totals["train_loss"] += backprop.run(*batch) * len(batch[0])
                optimiser.step(backprop, steps, learning_rate)
                for key, used_ids in backprop.touched.items():
                    batch_counts[key][used_ids] += 1
            totals["train_rows"] += len(train_indices)
    num_rows = totals["train_rows"]
    weighted_state = {
        (group, key): (
            _RowSums.of(value, batch_counts[key])
            if key in batch_counts
            else value * num_rows
        )
        for group, values in state.items()
        for key, value in values.items()
    }
    return totals | {
        "steps": steps * num_rows,
        "state": weighted_state if num_rows else None,
    }


def _run_epoch(matrices: Matrices, problem: _Problem, progress: _Progress) -> None:
    epoch = len(progress.train_losses)
    state_bytes = sum(
        values.nbytes for group in progress.state.values() for values in group.values()
    )
    broadcast_state = broadcast_bounded(
        matrices.table.sparkSession, progress.state, state_bytes, "training state"
    )
    try:
        totals = matrices.sum_partitions(
            partial(_run_shard, problem, broadcast_state, epoch, progress.steps),
            state_bytes,
        )
    finally:
        broadcast_state.destroy()
    if epoch:
        # A single-day training period has no validation rows, so fall back to the training loss.
        val_loss = (
            totals["val_loss"] / totals["val_rows"]
            if totals["val_rows"]
            else progress.train_losses[-1]
        )
        progress.val_losses.append(val_loss)
        _log.info(
            "Epoch %d: training loss %.5f, validation loss %.5f",
            epoch,
            progress.train_losses[-1],
            val_loss,
        )
        if not progress.stale_epochs:
            progress.best = progress.state["parameters"]
    if num_rows := totals["train_rows"]:
        previous_state, progress.state = progress.state, {
            group: {} for group in _STATE_GROUPS
        }
        for (group, key), total in totals["state"].items():
            is_sparse = isinstance(total, _RowSums)
            progress.state[group][key] = (
                total.averaged_into(previous_state[group][key])
                if is_sparse
                else total / num_rows
            )
        progress.steps = round(totals["steps"] / num_rows)
        progress.train_losses.append(totals["train_loss"] / num_rows)


def _training_samples(features: FeatureSet) -> DataFrame:
    windows = features.windows("train")
    grain = features.grain
    return samples.network_inputs(windows, grain, samples.targets(windows, grain))


def _build_shards(features: FeatureSet, settings: TrainingSettings) -> Matrices:
    """Partition and sort the training samples deterministically, based only on their keys and the settings."""
    train_df = _training_samples(features)
    num_shards = max(
        settings.shards,
        math.ceil(features.model.scaler.training_rows / settings.shard_rows),
    )
    array_exprs = (
        f"CAST({sql} AS array<float>)"
        for sql in ("array(unix_date(date(time)))", *INPUT_COLUMNS, "targets")
    )
    shuffle_key = F.xxhash64(F.lit(settings.seed), *KEY_COLUMNS).alias("draw")
    packed_df = train_df.select(
        shuffle_key, F.expr(f"concat({', '.join(array_exprs)}) AS sample")
    )
    return Matrices.of(
        packed_df.repartition(num_shards, "draw").sortWithinPartitions("draw"),
        "sample",
        num_shards,
    )


def train_network(
    features: FeatureSet,
    architecture: Architecture,
    checkpoint_dir: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainedNetwork:
    """Train on the training split, holding out its last days for early stopping. Test rows are never read.

    Training resumes from the latest checkpoint written for the same data and settings.
    """
    spark = features.stored.sparkSession
    cardinalities = features.model.encoder.classes
    vocab_sizes = {
        CITY_EMBEDDING: min(cardinalities["city"], networks.MAX_IN_MEMORY_CITIES),
        "embed_country": cardinalities["country"],
        "embed_code": cardinalities.get(WEATHER_CODE, 0),
        "embed_month": 13,
        "embed_hour": 24,
        "embed_season": len(SEASONS),
        "embed_period": len(DAY_PERIODS),
    }
    num_embedding_params = sum(
        vocab_sizes[name] * dim for name, dim in architecture.embeddings.items()
    )
    check_model_size(4 * len(_STATE_GROUPS) * num_embedding_params, "training state")
    patience = settings.patience or architecture.grain.patience
    shards, fingerprint = run_concurrently(
        spark, partial(_build_shards, features, settings), features.training_fingerprint
    )
    run_dir = posixpath.join(
        checkpoint_dir,
        files.digest(architecture, asdict(settings), fingerprint, vocab_sizes),
    )
    with shards.cached(block_rows=8 * settings.batch_size) as matrices:
        problem = _Problem.measure(matrices, architecture, settings)
        progress = _Progress.latest(spark, run_dir) or problem.start(vocab_sizes)
        while (
            len(progress.val_losses) < settings.epochs
            and progress.stale_epochs < patience
        ):
            _run_epoch(matrices, problem, progress)
            progress.save(spark, run_dir)
    network = problem.finish(progress.best)
    if cardinalities["city"] > vocab_sizes[CITY_EMBEDDING]:
        overflow_df = _training_samples(features).filter(
            F.col("ids")[0] >= vocab_sizes[CITY_EMBEDDING]
        )
        network = replace(
            network,
            further_cities=fit_city_vectors(
                network, overflow_df, _loss_weights(architecture)
            ),
        )
    losses = zip(progress.train_losses, progress.val_losses, strict=False)
    return TrainedNetwork(
        network,
        [(i, *pair) for i, pair in enumerate(losses, start=1)],
        problem.moments.count,
    )
