"""A generative label model for noisy, correlated voters (labelling functions) on documents of unknown class.

Given the class, each vote may depend on one other vote. The dependencies form the tree that maximises
conditional mutual information (Chow and Liu, 1968), so a voter that duplicates another adds no evidence.
The model is fitted by expectation-maximisation on vote pattern counts, which are a small sufficient
statistic for the corpus.
"""

from dataclasses import dataclass

import numpy as np

from stationcast.llm.voters import CLEAN, TOXIC

_NUM_VOTE_VALUES = 3
_NUM_ITERATIONS = 100

# Total weight of the labelled documents as a multiple of the total weight of the unlabelled ones.
_LABEL_WEIGHT = 10

# Pseudo-count that keeps probabilities above 0 and shrinks rare vote pairs towards independence.
_PRIOR_DOCUMENTS = 1.0


@dataclass(frozen=True)
class LabelModel:
    """``pairs[c, i, a, j, b]`` is the probability that voters i and j vote a and b given class c; class 1 is toxic."""

    balance: np.ndarray
    singles: np.ndarray
    pairs: np.ndarray
    dependencies: tuple[tuple[int, int], ...]

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to each vote pattern's unlabelled count and its labelled count per class.

        Labels are optional. Even a few are upweighted to dominate the unlabelled data (Nigam et al., 2000), which
        keeps the latent class from drifting to some other feature that the voters share.
        """
        labelled_weights = labelled_counts * max(
            _LABEL_WEIGHT * unlabelled_counts.sum() / max(labelled_counts.sum(), 1), 1
        )
        p_toxic = _initial_posteriors(
            patterns, unlabelled_counts + labelled_counts.sum(axis=1)
        )
        for _ in range(_NUM_ITERATIONS):
            model = cls._maximise(
                patterns,
                labelled_weights
                + unlabelled_counts[:, None] * np.column_stack([1 - p_toxic, p_toxic]),
            )
            p_toxic = model.posterior(patterns)
        return model

    @classmethod
    def _maximise(cls, patterns: np.ndarray, weights: np.ndarray) -> "LabelModel":
        n_voters = patterns.shape[1]
        class_totals = weights.sum(axis=0) + _PRIOR_DOCUMENTS
        one_hot = np.eye(_NUM_VOTE_VALUES)[patterns].reshape(
            len(patterns), n_voters * _NUM_VOTE_VALUES
        )
        pooled_probs = (
            weights.sum(axis=1) @ one_hot + _PRIOR_DOCUMENTS / _NUM_VOTE_VALUES
        ) / (weights.sum() + _PRIOR_DOCUMENTS)
        marginal_probs = (
            weights.T @ one_hot + _PRIOR_DOCUMENTS * pooled_probs
        ) / class_totals[:, None]
        independent_probs = marginal_probs[:, :, None] * marginal_probs[:, None, :]
        pair_counts = np.stack([one_hot.T * weight @ one_hot for weight in weights.T])
        pair_probs = (
            pair_counts + _PRIOR_DOCUMENTS * independent_probs
        ) / class_totals[:, None, None]
        shape = (2, n_voters, _NUM_VOTE_VALUES, n_voters, _NUM_VOTE_VALUES)
        class_priors = class_totals / class_totals.sum()
        mutual_information = np.einsum(
            "c,ciajb->ij",
            class_priors,
            (pair_probs * np.log(pair_probs / independent_probs)).reshape(shape),
        )
        return cls(
            class_priors,
            marginal_probs.reshape(shape[:3]),
            pair_probs.reshape(shape),
            _maximum_spanning_tree(mutual_information),
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote pattern."""
        log_marginals = np.log(self.singles[:, np.arange(patterns.shape[1]), patterns])
        log_joint = np.log(self.balance)[:, None] + log_marginals.sum(axis=2)
        for parent, child in self.dependencies:
            log_pairwise = np.log(
                self.pairs[:, parent, patterns[:, parent], child, patterns[:, child]]
            )
            log_joint += (
                log_pairwise - log_marginals[..., parent] - log_marginals[..., child]
            )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's probability of being correct when it does not abstain."""
        joint_probs = self.balance[:, None, None] * self.singles
        return (joint_probs[0, :, CLEAN] + joint_probs[1, :, TOXIC]) / joint_probs[
            :, :, [CLEAN, TOXIC]
        ].sum(axis=(0, 2))

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters after controlling for the class."""
        centred = (
            np.arange(_NUM_VOTE_VALUES)
            - (self.singles @ np.arange(_NUM_VOTE_VALUES))[..., None]
        )
        covariances = np.einsum(
            "c,ciajb,cia,cjb->ij", self.balance, self.pairs, centred, centred
        )
        std_devs = np.sqrt(
            np.einsum("c,cia,cia->i", self.balance, self.singles, centred**2)
        )
        return covariances / np.outer(std_devs, std_devs)


def _initial_posteriors(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return 1 for patterns with more toxic votes than average and 0 otherwise, downweighting correlated voters."""
    is_toxic_vote = patterns == TOXIC
    centred = is_toxic_vote - counts @ is_toxic_vote / max(counts.sum(), 1)
    covariances = centred.T * counts @ centred + _PRIOR_DOCUMENTS * np.eye(
        patterns.shape[1]
    )
    redundancy = (
        covariances**2 / np.outer(np.diag(covariances), np.diag(covariances))
    ).sum(axis=1)
    return (centred @ (1 / redundancy) > 0).astype(float)


def _maximum_spanning_tree(weights: np.ndarray) -> tuple[tuple[int, int], ...]:
    visited, edges = [0], []
    while unvisited := [node for node in range(len(weights)) if node not in visited]:
        edges.append(
            max(
                ((parent, child) for parent in visited for child in unvisited),
                key=weights.__getitem__,
            )
        )
        visited.append(edges[-1][1])
    return tuple(edges)
