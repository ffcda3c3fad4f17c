"""A character-level CNN in pure NumPy that classifies candidates as secrets or false positives.

Each example has three segments: left context, candidate and right context. Characters are embedded and convolved,
and the activations are max- and mean-pooled per segment, so candidates can have any length.
A hidden layer maps the pooled features to a score, which Platt scaling calibrates into a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lapledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    batch_slices,
    run_offsets,
)

Example = tuple[str, str, str]
Weights = dict[str, np.ndarray]

_NUM_SEGMENTS = 3
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
# Non-ASCII characters share one out-of-vocabulary code. A marker starts each segment and pads between examples.
_FOREIGN, _MARK = 128, "\0"
_PADDING = _MARK * (_WIDTH // 2)

_BATCH_EXAMPLES = 64
_BATCH_CHARACTERS = 1 << 15
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class SecretClassifier:
    """A trained network with its calibration parameters and decision threshold."""

    weights: Weights
    slope: float
    intercept: float
    threshold: float

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        labels: np.ndarray,
        min_recall: float,
        steps: int = 400,
        seed: int = 0,
    ) -> "SecretClassifier":
        """Train on a stratified 75% split and calibrate on the rest. ``labels`` is true for secrets.

        The threshold is 0.5, lowered as needed to reach ``min_recall`` on the held-out set.
        """
        rng = np.random.default_rng(seed)
        class_indices = [
            rng.permutation(np.flatnonzero(labels == label)) for label in (False, True)
        ]
        if min(map(len, class_indices)) < 4:
            raise ValueError(
                "training needs at least four secrets and four harmless candidates"
            )
        holdout_indices = np.concatenate(
            [indices[: len(indices) // 4] for indices in class_indices]
        )
        train_indices = np.setdiff1d(np.arange(len(labels)), holdout_indices)
        weights = _train(
            [examples[i] for i in train_indices], labels[train_indices], steps, rng
        )

        scores = _predict_scores(weights, [examples[i] for i in holdout_indices])
        slope, intercept = _platt_scaling(scores, labels[holdout_indices])
        pos_probs = _sigmoid(slope * scores[labels[holdout_indices]] + intercept)
        return cls(
            weights,
            slope,
            intercept,
            min(0.5, float(np.quantile(pos_probs, 1 - min_recall, method="lower"))),
        )

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return _sigmoid(
            self.slope * _predict_scores(self.weights, examples) + self.intercept
        )


class ForwardPass:
    """Compute the ``scores`` of a batch and cache the intermediate values needed for backpropagation."""

    def __init__(self, weights: Weights, examples: Sequence[Example]):
        self._weights = weights
        self._windows, self._lengths = _character_windows(examples)
        self._embedded, self._responses = _convolve(weights, self._windows)
        starts = lengths_to_offsets(self._lengths)[:-1]
        self._peaks = np.maximum.reduceat(self._responses, starts, axis=1)
        sums = np.add.reduceat(self._responses, starts, axis=1)
        self._pooled, self._hidden, self.scores = _dense_layers(
            weights, self._peaks, sums, self._lengths
        )

    def gradients(self, d_scores: np.ndarray) -> Weights:
        """Return the loss gradients with respect to the weights, given those with respect to the scores."""
        weights = self._weights
        d_hidden = np.outer(d_scores, weights["output"]) * (self._hidden > 0)
        d_pooled = (d_hidden @ weights["hidden"].T).reshape(len(self._lengths), -1).T

        def unpool(per_segment: np.ndarray) -> np.ndarray:
            return np.repeat(
                per_segment.astype(self._responses.dtype), self._lengths, axis=1
            )

        is_max = self._responses == unpool(self._peaks)
        ties = np.add.reduceat(
            is_max, lengths_to_offsets(self._lengths)[:-1], axis=1, dtype=np.int32
        )
        d_activations = is_max * unpool(d_pooled[:_FILTERS] / ties) + unpool(
            d_pooled[_FILTERS:-1] / self._lengths
        )
        d_activations *= self._responses > 0
        d_embedded = (d_activations.T @ weights["filters"]).reshape(-1, _EMBEDDING)
        codes = self._windows.ravel().astype(np.intp)
        return {
            "embedding": np.column_stack(
                [np.bincount(codes, column, _FOREIGN + 1) for column in d_embedded.T]
            ),
            "filters": d_activations @ self._embedded,
            "filter_bias": d_activations.sum(axis=1),
            "hidden": self._pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": self._hidden.T @ d_scores,
            "output_bias": d_scores.sum(keepdims=True),
        }


def initial_weights(rng: np.random.Generator) -> Weights:
    """Return random initial weights, with embeddings biased to distinguish digits, lowercase and uppercase."""
    pooled_dim = _NUM_SEGMENTS * (2 * _FILTERS + 1)
    embedding = rng.normal(0, 0.3, (_FOREIGN + 1, _EMBEDDING))
    embedding[:_FOREIGN, :3] += [
        [char.isdigit(), char.islower(), char.isupper()]
        for char in map(chr, range(_FOREIGN))
    ]
    weights = {
        "embedding": embedding,
        "filters": rng.normal(
            0, (2 / (_WIDTH * _EMBEDDING)) ** 0.5, (_FILTERS, _WIDTH * _EMBEDDING)
        ),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": rng.normal(0, (2 / pooled_dim) ** 0.5, (pooled_dim, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": rng.normal(0, _HIDDEN**-0.5, _HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _character_windows(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding window of codes around each character, and the length of each segment."""
    padded = (
        (_PADDING + before, _MARK + text, _MARK + after + _PADDING)
        for before, text, after in examples
    )
    segments = [segment for example in padded for segment in example]
    code_points = np.frombuffer(
        "".join([_PADDING, *segments, _PADDING]).encode("utf-32-le"), "<u4"
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.minimum(code_points, _FOREIGN), _WIDTH
    )
    return windows, np.fromiter(map(len, segments), np.int64)


def _convolve(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded windows and each filter's ReLU activations."""
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    return embedded, np.maximum(
        weights["filters"] @ embedded.T + weights["filter_bias"][:, None], 0
    )


def _dense_layers(
    weights: Weights, maxes: np.ndarray, sums: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each example's pooled features, hidden activations and score from its per-segment aggregates."""
    pooled = np.vstack([maxes, sums / lengths, np.log(lengths) - 3]).T.reshape(
        len(lengths) // _NUM_SEGMENTS, -1
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return pooled, hidden, hidden @ weights["output"] + weights["output_bias"]


def _train(
    examples: Sequence[Example],
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
    weights = initial_weights(rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(examples), size=_BATCH_EXAMPLES)
        forward = ForwardPass(weights, [examples[i] for i in batch])
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in forward.gradients(
            (_sigmoid(forward.scores) - labels[batch]) / len(batch)
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return weights


def _predict_scores(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    offsets = lengths_to_offsets(
        np.array([sum(map(len, example)) for example in examples], np.int64)
    )
    scores = [
        _predict_batch_scores(weights, examples[batch])
        for batch in batch_slices(offsets, _BATCH_CHARACTERS)
    ]
    return np.concatenate([np.zeros(0), *scores])


def _predict_batch_scores(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Compute the same scores as ``ForwardPass``, pooling in chunks because a candidate may be megabytes of base64."""
    windows, lengths = _character_windows(examples)
    segment_ids = offsets_to_parent_indices(lengths_to_offsets(lengths))
    maxes, sums = np.zeros((2, _FILTERS, len(lengths)))
    for chunk_start in range(0, len(windows), _BATCH_CHARACTERS):
        chunk = slice(chunk_start, chunk_start + _BATCH_CHARACTERS)
        _, activations = _convolve(weights, windows[chunk])
        starts = run_offsets(segment_ids[chunk])[:-1]
        segments = segment_ids[chunk][starts]
        maxes[:, segments] = np.maximum(
            maxes[:, segments], np.maximum.reduceat(activations, starts, axis=1)
        )
        sums[:, segments] += np.add.reduceat(activations, starts, axis=1)
    return _dense_layers(weights, maxes, sums, lengths)[-1]


def _platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on scores. Label smoothing keeps the fit finite on separable classes."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 0.01 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
