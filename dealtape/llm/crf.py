"""A binary linear-chain conditional random field (CRF), trained on partially labelled sequences."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNKNOWN_LABEL = -1

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    The score of a label sequence is the sum of `features @ weights` at each position labelled 1
    and `transitions[from, to]` for each pair of adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[bool]:
        """Decode the highest-scoring labels, given one feature row per position. Ties favour 1."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in emissions:
            scores_0 = (best_0 + trans_00, best_1 + trans_10)
            scores_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append(
                (scores_0[1] >= scores_0[0], scores_1[1] >= scores_1[0])
            )
            best_0 = max(scores_0)
            best_1 = max(scores_1) + emission
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def _expected_counts(
    model: LinearChainCRF, features: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return expected feature sums and transition counts, conditioned on the known `labels`.

    Runs the forward-backward algorithm on all sequences as one batch. The first axis is the
    position in the sequence, and `mask` is false for padding.
    """
    emissions = np.stack([np.zeros(mask.shape), features @ model.weights], axis=-1)
    emissions += _FORBIDDEN_SCORE * np.stack([labels == 1, labels == 0], axis=-1)
    edge_scores = (model.transitions + emissions[1:, :, None, :]) * mask[
        1:, :, None, None
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for t, edge_score in enumerate(edge_scores):
        forward[t + 1] = np.logaddexp.reduce(
            forward[t][:, :, None] + edge_score, axis=1
        )
    for t in reversed(range(len(edge_scores))):
        backward[t] = np.logaddexp.reduce(
            edge_scores[t] + backward[t + 1][:, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward[-1], axis=1)
    positive_marginals = np.exp(forward[..., 1] + backward[..., 1] - log_z) * mask
    edge_log_probs = (
        forward[:-1, :, :, None]
        + edge_scores
        + backward[1:, :, None, :]
        - log_z[:, None, None]
    )
    transition_counts = np.exp(edge_log_probs[mask[1:]]).sum(axis=0)
    return np.concatenate(
        [np.tensordot(positive_marginals, features, 2), transition_counts.ravel()]
    )


def fit_crf(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: LinearChainCRF,
    num_iterations: int = 60,
) -> LinearChainCRF:
    """Fit a CRF to short (features, labels) sequences, where a label is 0, 1 or UNKNOWN_LABEL.

    AdaGrad maximises the likelihood of the known labels, marginalising over the unknown ones,
    under a unit-variance Gaussian prior centred on `prior`. Parameters for which the data provides
    no evidence keep their prior values.
    """
    if not sequences:
        return prior
    shape = (max(len(labels) for _, labels in sequences), len(sequences))
    features = np.zeros((*shape, len(prior.weights)))
    labels = np.full(shape, UNKNOWN_LABEL)
    mask = np.zeros(shape, bool)
    unlabelled = labels.copy()
    for seq_index, (seq_features, seq_labels) in enumerate(sequences):
        positions = slice(len(seq_labels)), seq_index
        features[positions], labels[positions], mask[positions] = (
            seq_features,
            seq_labels,
            True,
        )

    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])
    model = prior
    params = prior_mean
    sum_squared_gradients = 1e-8
    for _ in range(num_iterations):
        gradient = prior_mean - params + _expected_counts(model, features, mask, labels)
        gradient -= _expected_counts(model, features, mask, unlabelled)
        sum_squared_gradients = sum_squared_gradients + gradient**2
        params = params + 0.5 * gradient / np.sqrt(sum_squared_gradients)
        model = LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))
    return model
