"""A log-bilinear language model, trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are linearly projected to a predicted vector, whose inner product with a symbol's output
embedding is added to that symbol's log unigram probability. Symbols are binned into classes by frequency, and
P(symbol) = P(class) P(symbol | class), so exact normalisation needs only two small matrix products.
"""

import math
from itertools import pairwise

import numpy as np

from roadtally.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
    run_offsets,
)

_NOISE_SAMPLES = 5
_GROUP_TOKENS = 16
_LEARNING_RATE = 0.15
_SCORING_BATCH_SIZE = 1024


class LogBilinear:
    """A language model over symbols 0 to `len(unigram) - 1` with a context window of `order` symbols.

    All parameters are stored in the flat array `weights`, so replicas trained on different data can be averaged.
    """

    def __init__(
        self,
        unigram: np.ndarray,
        order: int = 3,
        width: int = 16,
        classes: int = 48,
        seed: int = 0,
    ):
        self.order = order
        self.width = width
        self.size = len(unigram)
        sqrt_probs = np.sqrt(unigram)
        self._class_offsets = run_offsets(
            ((np.cumsum(sqrt_probs) - sqrt_probs) / sqrt_probs.sum() * classes).astype(
                int
            )
        )
        self._class_of = offsets_to_row_indices(self._class_offsets).astype(np.uint16)
        self._cumulative = np.append(0, np.cumsum(unigram))
        class_mass = np.add.reduceat(unigram, self._class_offsets[:-1])
        self._log_prior = np.log(
            np.append(unigram / class_mass[self._class_of], class_mass)
        ).astype(np.float32)

        # Context embeddings (plus start-of-text padding); projection matrices; output embeddings (symbols, classes).
        self._shapes = [
            (self.size + 1, width),
            (order * width, width),
            (len(self._log_prior), width + 1),
        ]
        self.weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        self._squared_gradients = np.ones_like(self.weights)
        _, projection, output = self._tables(self.weights)
        projection[:] = np.tile(np.eye(width), (order, 1))
        output[self.size :, :width] = np.random.default_rng(seed).normal(
            0, 0.1, (len(class_mass), width)
        )

    def train(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        step_tokens: int,
        rng: np.random.Generator,
    ) -> None:
        """Run one AdaGrad epoch over the tokens in random order.

        Tokens are processed in small single-class groups, and the tokens in a group share their noise samples.
        """
        symbols = symbols.astype(np.min_scalar_type(self.size))
        histories = self._histories(symbols, offsets)
        shuffled = rng.permutation(len(symbols))
        by_class = shuffled[
            np.argsort(self._class_of[symbols[shuffled]], kind="stable")
        ]
        class_sizes = np.bincount(self._class_of[symbols])
        group_offsets = sizes_to_offsets(-(-class_sizes // _GROUP_TOKENS))
        class_offsets = sizes_to_offsets(class_sizes)
        groups = np.full((group_offsets[-1], _GROUP_TOKENS), -1)
        groups.flat[
            group_offsets[offsets_to_row_indices(class_offsets)] * _GROUP_TOKENS
            + offsets_to_positions(class_offsets)
        ] = by_class
        scratch = np.empty_like(self.weights)
        for indices in np.array_split(
            rng.permutation(groups), max(1, groups.size // step_tokens)
        ):
            noise = self.draw_noise(symbols[indices[:, 0]], rng)
            gradient = self.contrast_gradient(
                histories.take(indices, axis=0), symbols[indices], noise, indices >= 0
            )
            self._squared_gradients += np.square(gradient, out=scratch)
            gradient /= np.sqrt(self._squared_gradients, out=scratch)
            self.weights += np.multiply(gradient, _LEARNING_RATE, out=scratch)

    def draw_noise(self, targets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample noise classes and same-class symbols per target by unigram probability, as output row indices."""
        draws = rng.random((2, len(targets), _NOISE_SAMPLES))
        class_cdf = self._cumulative[self._class_offsets]
        low = class_cdf[self._class_of[targets], None]
        mass = np.diff(class_cdf)[self._class_of[targets], None]
        global_noise, in_class_noise = np.searchsorted(
            self._cumulative[1:-1], [draws[0], low + draws[1] * mass], side="right"
        )
        return np.hstack([self._class_row(global_noise), in_class_noise])

    def contrast_gradient(
        self,
        histories: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient for the targets selected by `mask` and their classes."""
        context, projection, output = self._tables(self.weights)
        inputs = context.take(histories, axis=0).reshape(targets.size, -1)
        predictions = self._predictions(inputs, projection).reshape(*targets.shape, -1)
        shared_rows = np.hstack([self._class_row(targets[:, :1]), noise])
        shared_vectors = output.take(shared_rows, axis=0)
        target_vectors = output.take(targets, axis=0)

        shared_errors = -_nce_data_probability(
            predictions @ shared_vectors.swapaxes(1, 2)
        )
        shared_errors[:, :, 0] += 1
        shared_errors *= mask[:, :, None]
        target_errors = (
            1
            - _nce_data_probability(
                np.einsum("gtd,gtd->gt", predictions, target_vectors)
            )
        ) * mask
        prediction_grad = (
            shared_errors @ shared_vectors + target_errors[:, :, None] * target_vectors
        )
        prediction_grad = prediction_grad.reshape(targets.size, -1)[:, :-1].copy()

        # Use a fresh dtype: that of the weights may have been unpickled, which makes `add.at` ten times slower.
        gradient = np.zeros(len(self.weights), np.float32)
        context_grad, projection_grad, output_grad = self._tables(gradient)
        _scatter_add_rows(
            output_grad, shared_rows, shared_errors.swapaxes(1, 2) @ predictions
        )
        _scatter_add_rows(output_grad, targets, target_errors[:, :, None] * predictions)
        _scatter_add_rows(context_grad, histories, prediction_grad @ projection.T)
        projection_grad[:] = inputs.T @ prediction_grad
        return gradient

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of each symbol's normalised probability given the preceding symbols in its text."""
        context, projection, output = self._tables(self.weights)
        output = np.column_stack([output[:, :-1], output[:, -1] + self._log_prior])
        symbols = symbols.astype(np.min_scalar_type(self.size))
        histories = self._histories(symbols, offsets)
        classes = self._class_of[symbols]
        by_class = np.argsort(classes, kind="stable")
        log_probs = np.empty(len(symbols))
        for class_id, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(classes)))
        ):
            low, high = self._class_offsets[class_id : class_id + 2]
            for batch_start in range(start, end, _SCORING_BATCH_SIZE):
                indices = by_class[
                    batch_start : min(end, batch_start + _SCORING_BATCH_SIZE)
                ]
                inputs = context.take(histories.take(indices, axis=0), axis=0).reshape(
                    len(indices), -1
                )
                predictions = self._predictions(inputs, projection).T
                class_logp = _log_softmax(output[self.size :] @ predictions, class_id)
                log_probs[indices] = class_logp + _log_softmax(
                    output[low:high] @ predictions, symbols[indices] - low
                )
        return log_probs

    def _tables(self, flat: np.ndarray) -> list[np.ndarray]:
        bounds = pairwise(
            sizes_to_offsets([math.prod(shape) for shape in self._shapes])
        )
        return [
            flat[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, self._shapes)
        ]

    def _class_row(self, symbols: np.ndarray) -> np.ndarray:
        return self.size + self._class_of[symbols].astype(np.int64)

    def _histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        positions = offsets_to_positions(offsets)
        lagged = [
            np.where(positions >= lag, np.roll(symbols, lag), self.size)
            for lag in range(1, self.order + 1)
        ]
        return np.stack(lagged, axis=1)

    def _predictions(self, inputs: np.ndarray, projection: np.ndarray) -> np.ndarray:
        """Return the predicted vectors, each with a trailing 1 for the output bias term."""
        predictions = np.ones((len(inputs), self.width + 1), np.float32)
        np.matmul(inputs, projection, out=predictions[:, :-1])
        return predictions


def _nce_data_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a symbol is data rather than noise. The unigram term cancels out."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - math.log(_NOISE_SAMPLES)))


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _log_softmax(logits: np.ndarray, rows: int | np.ndarray) -> np.ndarray:
    """Return each column's log-softmax at the given row. Overwrites `logits` in place."""
    logits -= logits.max(axis=0)
    target_logits = logits[rows, np.arange(logits.shape[1])]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
