"""A generative label model for weak supervision (based on Ratner et al., 2016).

Given the latent label, each labeling function (LF) depends on at most one other, so correlated
votes are not double-counted. The dependency structure is a forest of the strongest correlations
conditional on the label. The structure and probabilities are fitted by expectation maximisation on
vote pattern counts.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05
_ITERATIONS = 200

# Weaker dependencies are pruned because they would act as a proxy for the latent label.
_MIN_CORRELATION = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Pairwise joint probabilities and dependency structure of the labeling functions.

    ``joint[y, a, b, i, j]`` is the probability that the label is y, LF i votes a and LF j votes b.
    ``parents`` holds the index of each LF's parent; a root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        label_probs: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to a pattern-by-LF vote matrix and each pattern's count and label.

        Most labels are unknown (NaN). ``label_probs`` supplies their initial estimates, which
        determines which class is 1.
        """
        for _ in range(_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), label_probs, labels)
            indicators = (1.0 - votes, 1.0 * votes)
            joint = _PSEUDO_COUNT + np.array(
                [
                    [
                        [
                            (left.T * counts * class_probs) @ right
                            for right in indicators
                        ]
                        for left in indicators
                    ]
                    for class_probs in (1 - soft_labels, soft_labels)
                ]
            )
            joint /= joint.sum(axis=(0, 1, 2))
            model = cls(joint, _maximum_spanning_forest(_correlations(joint)))
            label_probs = model.posterior(votes)
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability that the label is 1 given a positive vote."""
        positive_probs = np.diagonal(self.joint[:, 1, 1], axis1=1, axis2=2)
        return positive_probs[1] / positive_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The LF-by-LF matrix of vote correlations, conditional on the label."""
        return _correlations(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        lf_indices = np.arange(len(self.parents))
        votes = votes.astype(np.int64)
        parent_joint = self.joint[..., lf_indices, self.parents]
        marginals = parent_joint.sum(axis=2, keepdims=True)
        conditionals = np.where(self.parents == lf_indices, marginals, parent_joint)
        conditionals /= conditionals.sum(axis=1, keepdims=True)
        log_likelihoods = np.log(
            conditionals[:, votes, votes[:, self.parents], lf_indices]
        ).sum(axis=2)
        log_prob_clean, log_prob_toxic = log_likelihoods + np.log(
            marginals[..., 0].sum(axis=1)
        )
        return logistic(log_prob_toxic - log_prob_clean)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _correlations(joint: np.ndarray) -> np.ndarray:
    determinants = joint[:, 0, 0] * joint[:, 1, 1] - joint[:, 0, 1] * joint[:, 1, 0]
    covariance = (determinants / joint.sum(axis=(1, 2))).sum(axis=0)
    abstain_probs, positive_probs = np.diagonal(
        joint.sum(axis=2), axis1=2, axis2=3
    ).swapaxes(0, 1)
    std = np.sqrt(
        (abstain_probs * positive_probs / (abstain_probs + positive_probs)).sum(axis=0)
    )
    return covariance / std / std[:, None]


def _maximum_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each LF's parent in a maximum spanning tree with weak edges pruned."""
    parents = np.arange(len(correlations))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, correlations, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = (
            parent if cut_weights[parent, child] > _MIN_CORRELATION else child
        )
        visited[child] = True
    return parents
