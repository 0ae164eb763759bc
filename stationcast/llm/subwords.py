"""A fastText-style classifier: a softmax over the mean of a text's feature embeddings (Joulin et al., 2017).

A text's features are its words, its word bigrams, and the character n-grams of each space-padded word
(Bojanowski et al., 2017). An empty word marks the end of every text. Features are hashed into a fixed
number of buckets, each with one embedding, so no vocabulary is needed and the model size is constant.

A word identical to the previous one contributes only its bigram, and all such bigrams share a bucket.
Repetition is therefore learned as a single feature and does not bias the embedding of the repeated word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationcast.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    hash_ranges,
    lengths_to_offsets,
    mix64,
)
from stationcast.llm.words import Words

_SPACE = 0x20

# Chunk size for feature hashing and embedding lookups, regardless of text or word length.
_SLICE = 2**16


@dataclass(frozen=True)
class HashingSettings:
    """Feature hashing settings: the number of buckets and the n-gram lengths in code points (each at least 2)."""

    buckets: int = 2**18
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((mix64(hashes) >> 32) * np.uint64(self.buckets) >> 32).astype(np.int32)

    def ngram_buckets(self, letters: np.ndarray) -> np.ndarray:
        """Return the bucket of each character n-gram, ordered by start position.

        ``letters`` holds code points, with a space before every word.
        """
        max_length = max(self.ngram_lengths)
        chunks = [np.zeros(0, np.int32)]
        padded = np.append(letters, np.full(max_length, _SPACE, letters.dtype))
        for start in range(0, len(letters), _SLICE):
            hashes = letters[start : start + _SLICE].astype(np.uint64)
            is_in_word = np.ones(len(hashes), bool)
            columns = []
            for length in range(2, max_length + 1):
                last_chars = padded[start + length - 1 :][: len(hashes)]
                hashes = (hashes + 1) * GOLDEN_GAMMA + last_chars
                if length in self.ngram_lengths:
                    columns.append(np.where(is_in_word, self.bucket_of(hashes), -1))
                is_in_word &= last_chars != _SPACE
            buckets = np.column_stack(columns)
            chunks.append(buckets[buckets >= 0])
        return np.concatenate(chunks)


@dataclass(frozen=True)
class _RaggedIndex:
    """Variable-length lists of row indices, stored as a flat array with offsets."""

    rows: np.ndarray
    offsets: np.ndarray

    def gather(self, table: np.ndarray) -> np.ndarray:
        """Sum the rows of ``table`` referenced by each list."""
        sums = np.zeros((len(self.offsets) - 1, table.shape[1]))
        for start in range(0, len(self.rows), _SLICE):
            chunk = table.take(self.rows[start : start + _SLICE], axis=0).astype(
                np.float64
            )
            first, last = (
                np.searchsorted(self.offsets, [start, start + len(chunk) - 1], "right")
                - 1
            )
            bounds = (self.offsets[first : last + 2] - start).clip(0, len(chunk))
            non_empty = np.flatnonzero(np.diff(bounds))
            sums[first + non_empty] += np.add.reduceat(chunk, bounds[non_empty])
        return sums

    def scatter(self, values: np.ndarray, n_rows: int) -> np.ndarray:
        """Add each list's value to the rows it references, once per reference. The transpose of :meth:`gather`."""
        return np.bincount(self.rows, np.repeat(values, np.diff(self.offsets)), n_rows)


@dataclass(frozen=True)
class Bags:
    """Bags of features for a batch of texts. Within-word features are stored once per distinct word.

    Attributes:
        subwords: For each distinct word, its own bucket and the buckets of its n-grams.
        words: For each text, its words as indices into the distinct words.
        pairs: For each text, the buckets of its word bigrams.
    """

    subwords: _RaggedIndex
    words: _RaggedIndex
    pairs: _RaggedIndex
    n_features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, hashing: HashingSettings) -> "Bags":
        tokens = Words.of(*to_byte_buffer(texts))
        data, offsets = to_byte_buffer(tokens.distinct)
        hashes = np.append(
            hash_ranges(data, offsets[:-1], np.diff(offsets)), GOLDEN_GAMMA
        )
        code_points = np.frombuffer(
            np.insert(data, offsets[:-1], _SPACE)
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        padded_lengths = (
            np.diff(np.flatnonzero(code_points == _SPACE), append=len(code_points)) + 1
        )
        ngram_offsets = lengths_to_offsets(
            sum(
                (padded_lengths - length + 1).clip(0)
                for length in hashing.ngram_lengths
            )
        )
        buckets = np.insert(
            hashing.ngram_buckets(code_points), ngram_offsets, hashing.bucket_of(hashes)
        )
        subwords = _RaggedIndex(
            buckets, np.append(ngram_offsets + np.arange(len(hashes)), len(buckets))
        )

        word_ids = np.insert(tokens.codes, tokens.offsets[1:], len(tokens.distinct))
        bigram_hashes = np.diff(hashes[word_ids], prepend=GOLDEN_GAMMA)
        bigrams = _RaggedIndex(
            hashing.bucket_of(bigram_hashes),
            tokens.offsets + np.arange(len(tokens.offsets)),
        )
        non_repeated = np.flatnonzero(bigram_hashes)
        words = _RaggedIndex(
            word_ids[non_repeated], np.searchsorted(non_repeated, bigrams.offsets)
        )
        n_features = (
            words.gather(np.diff(subwords.offsets)[:, None])
            + np.diff(bigrams.offsets)[:, None]
        )
        return cls(subwords, words, bigrams, n_features)

    def mean(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean feature embedding of each text."""
        return (
            self.words.gather(self.subwords.gather(vectors))
            + self.pairs.gather(vectors)
        ) / self.n_features

    def share_out(self, values: np.ndarray, buckets: int) -> np.ndarray:
        """Sum the texts' values per bucket, weighted by its frequency in each text. The transpose of :meth:`mean`."""
        normalized = values / self.n_features[:, 0]
        word_totals = self.words.scatter(normalized, len(self.subwords.offsets) - 1)
        return self.subwords.scatter(word_totals, buckets) + self.pairs.scatter(
            normalized, buckets
        )


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per bucket, plus the per-class ``weights`` and ``bias`` of the softmax layer."""

    hashing: HashingSettings
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hashing: HashingSettings, n_dimensions: int, n_classes: int, seed: int
    ) -> "SubwordModel":
        """Initialize a model with zero embeddings, so features unseen in training carry no signal."""
        weights = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_dimensions, n_classes))
        ).Q.T
        return cls(
            hashing,
            np.zeros((hashing.buckets, n_dimensions), np.float32),
            weights,
            np.zeros(n_classes),
        )

    @property
    def parameters(self) -> dict[str, np.ndarray]:
        return {"vectors": self.vectors, "weights": self.weights, "bias": self.bias}

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per class."""
        return self._softmax(Bags.of(texts, self.hashing).mean(self.vectors))

    def descend(
        self, bags: Bags, labels: np.ndarray, embedding_lr: float, output_lr: float
    ) -> None:
        """Apply one in-place gradient descent step on the mean cross-entropy loss of a batch."""
        embeddings = bags.mean(self.vectors)
        logit_grads = (
            self._softmax(embeddings) - np.eye(len(self.bias))[labels]
        ) / len(labels)
        bucket_grads = np.stack(
            [
                bags.share_out(class_grad, len(self.vectors))
                for class_grad in logit_grads.T
            ]
        )
        active_buckets = np.flatnonzero(bucket_grads.any(axis=0))
        self.vectors[active_buckets] -= (
            embedding_lr * bucket_grads[:, active_buckets].T @ self.weights
        )
        self.weights[:] -= output_lr * logit_grads.T @ embeddings
        self.bias[:] -= output_lr * logit_grads.sum(axis=0)

    def _softmax(self, embeddings: np.ndarray) -> np.ndarray:
        logits = embeddings @ self.weights.T + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
