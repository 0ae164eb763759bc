"""Detect and collapse periodic runs of words, which are typical of degenerate model output and spam.

In a run of period q, each word equals the word q positions later, over a span long enough that a grid with a
step proportional to q must hit it. The grids for all periods total about n log n points (a harmonic sum).
Where the word at a grid point recurs q positions later, two longest common extension (LCE) queries on the text's
grammar give the exact run boundaries. Words are compared by bytes, never by hash, and no suffix array is built.

Rows are processed independently, so there is no shuffle. Each task handles about 1 MB of text at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    lengths_to_offsets,
    runs,
    spread,
)
from stationcast.llm.corpus import map_text_batches, unique_column_name
from stationcast.llm.grammar import BACKWARD, FORWARD, Grammar
from stationcast.llm.words import Words

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

_BATCH_BYTES = 2**20
_GRID_POINTS = 2**19


@dataclass(frozen=True)
class PeriodicitySettings:
    """A run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run needs at least two repeats")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def _iter_candidate_grid(
    text_starts: np.ndarray, word_counts: np.ndarray, settings: PeriodicitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate positions and periods for texts with the given starts and word counts."""
    n_periods = word_counts // settings.min_repeats
    periods = spread(np.ones_like(word_counts), n_periods)
    origins = np.repeat(text_starts - 1, n_periods)
    steps = settings.shortest(periods) - periods
    n_points = (np.repeat(word_counts, n_periods) - periods) // steps
    for start, length in zip(
        *runs(lengths_to_offsets(n_points)[:-1] // _GRID_POINTS), strict=True
    ):
        counts = n_points[start : start + length]
        grid_indices = np.repeat(np.arange(start, start + length), counts)
        yield origins[grid_indices] + steps[grid_indices] * spread(
            np.ones_like(counts), counts
        ), periods[grid_indices]


def _find_runs(
    words: Words, settings: PeriodicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start, length and period of every run, sorted by text index, start and period."""
    # Separate the texts with unique sentinels so that no extension crosses a text boundary.
    sentinel_indices = np.arange(len(words.offsets))
    sequence = np.insert(
        words.codes, words.offsets, len(words.distinct) + sentinel_indices
    )
    text_starts = (words.offsets + sentinel_indices + 1)[:-1]
    grammar = Grammar(sequence)
    run_batches = [np.zeros((3, 0), np.int64)]
    for points, periods in _iter_candidate_grid(
        text_starts, np.diff(words.offsets), settings
    ):
        is_match = sequence[points] == sequence[points + periods]
        points = points[is_match]
        periods = periods[is_match]
        backward_lce = grammar.extension(points, points + periods, BACKWARD)
        is_first_point = backward_lce < settings.shortest(periods) - periods
        points = points[is_first_point]
        periods = periods[is_first_point]
        backward_lce = backward_lce[is_first_point]
        lengths = (
            backward_lce
            + periods
            + grammar.extension(points, points + periods, FORWARD)
        )
        run_batches.append(
            np.stack([points - backward_lce, lengths, periods])[
                :, lengths >= settings.shortest(periods)
            ]
        )

    # Multiples of a run's period yield the same span (Fine and Wilf's theorem), so keep only the smallest period.
    candidate_runs = np.hstack(run_batches)
    candidate_runs = candidate_runs[:, np.lexsort(candidate_runs[::-1])]
    unique_runs = candidate_runs[:, runs(*candidate_runs[:2])[0]]
    starts, lengths, periods = unique_runs[:, np.lexsort(unique_runs[[2, 0]])]
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    return text_indices, starts - text_starts[text_indices], lengths, periods


def _remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. Ranges may overlap."""
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        keep_mask[start:end] = False
    lengths = [
        np.count_nonzero(text_mask) for text_mask in np.split(keep_mask, offsets[1:-1])
    ]
    return to_binary_array(data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )


def _analyse_batch(texts: pa.Array, settings: PeriodicitySettings) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    words = Words.of(data, offsets)
    text_indices, starts, lengths, periods = _find_runs(words, settings)
    run_structs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    prev_word_indices = words.offsets[text_indices] + starts - 1
    collapsed = _remove_byte_ranges(
        data,
        offsets,
        words.ends[prev_word_indices + periods],
        words.ends[prev_word_indices + lengths],
    )
    runs_per_text = to_list_array(
        run_structs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def find_runs(
    docs: DataFrame, settings: PeriodicitySettings = PeriodicitySettings()
) -> DataFrame:
    """Add each text's ``runs``, and a ``collapsed`` text in which each run is reduced to its first period.

    A run is a maximal periodic span of words that satisfies ``settings`` with its smallest period. Runs are
    ``(start, length, period)`` structs measured in words, zero-indexed and sorted by start and then period;
    they may overlap and nest. A word is removed, along with its preceding whitespace, if it falls after the first
    period of any run. Everything else is preserved, so a text without runs is unchanged.

    Null and empty texts have no runs, null stays null, and empty input gives empty output. Texts of any length
    are searched in full, and duplicate rows get identical results. Only ``text`` is read. Input columns are
    preserved, except that existing ``runs`` or ``collapsed`` columns are overwritten.
    """
    analysis_col = unique_column_name(docs, "analysis")
    analysed = docs.withColumn(
        analysis_col,
        map_text_batches(
            docs,
            lambda texts: _analyse_batch(texts, settings),
            _RESULT_SCHEMA,
            _BATCH_BYTES,
        ),
    )
    collapsed = F.when(F.col("text").isNotNull(), F.col(analysis_col).collapsed)
    return analysed.withColumns(
        {"runs": F.col(analysis_col).runs, "collapsed": collapsed}
    ).drop(analysis_col)
