"""A character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016), in NumPy.

The network is small and uses piecewise linear activations, so it is cheap enough to run over an entire corpus.
Arrays have shape (time, feature, window), so each time step is a few vectorised operations on a batch of windows.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from roadtally.llm.arrays import (
    to_utf8_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
    run_offsets,
)
from roadtally.llm.spans import Span

WINDOW_CHARS = 384
MARGIN_CHARS = 24

_OUTSIDE_TAG = 0
_SPACE, _BEYOND_ASCII = 32, 128
_WINDOWS_PER_BATCH = 768
_GATE_SLOPE = 0.25
_ADAM_DECAYS = 0.9, 0.99


class SpanTagger:
    """Character-level BIO tagger: outside (0), or beginning (2k + 1) or inside (2k + 2) of a span of kind k."""

    def __init__(
        self, kinds: Sequence[str], hidden: int = 8, embedding: int = 7, seed: int = 0
    ):
        self.kinds = list(kinds)
        self.hidden = hidden
        self.seed = seed
        rng = np.random.default_rng(seed)
        num_tags = 1 + 2 * len(self.kinds)
        char_embeddings = rng.normal(0, 1, (embedding, _BEYOND_ASCII + 1))
        # Characters in the same class share an initial embedding, so training generalises across the class.
        for char_class in (
            string.ascii_lowercase + chr(_BEYOND_ASCII),
            string.ascii_uppercase,
            string.digits,
            " \t\r\n",
        ):
            char_embeddings[:, list(map(ord, char_class))] = char_embeddings[
                :, [ord(char_class[0])]
            ]
        lstm_weights = rng.normal(0, 0.3, (2, 4 * hidden, embedding + hidden + 1))
        lstm_weights[:, hidden : 2 * hidden, -1] = 1
        weights = {
            "characters": char_embeddings,
            "cells": lstm_weights,
            "output": rng.normal(0, 0.01, (num_tags, 2 * hidden)),
            "bias": np.eye(num_tags, 1),
            "transitions": np.zeros((num_tags, num_tags)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def fit(
        self,
        texts: pa.Array,
        spans: Sequence[Sequence[Span]],
        steps: int,
        batch_size: int = 48,
    ) -> None:
        """Minimise the CRF loss on short labelled texts, using Adam with linear learning rate decay."""
        flat_char_ids, offsets = _encode_characters(texts)
        char_ids = np.full(
            (np.diff(offsets).max(initial=1), len(texts)), _SPACE, np.uint8
        )
        char_ids[offsets_to_positions(offsets), offsets_to_row_indices(offsets)] = (
            flat_char_ids
        )
        tags = np.zeros(char_ids.shape, np.intp)
        for text_idx, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                tags[max(start, 0) : end, text_idx] = 2 * self.kinds.index(kind) + 2
                tags[max(start, 0), text_idx] -= start >= 0

        rng = np.random.default_rng(self.seed)
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(texts), size=batch_size)
            gradients = self.loss_and_gradients(
                char_ids[:, batch_indices], tags[:, batch_indices]
            )[1]
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            for name, (first_moment, second_moment) in moments.items():
                gradient = gradients[name] / max(grad_norm, batch_size)
                first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_DECAYS[1]) * (
                    np.square(gradient) - second_moment
                )
                rms = np.sqrt(second_moment / (1 - _ADAM_DECAYS[1] ** step)) + 1e-4
                self.weights[name] -= (
                    0.06 * (1 - step / (steps + 1)) * first_moment / rms
                )

    def tag(
        self, texts: pa.Array, window: int = WINDOW_CHARS, margin: int = MARGIN_CHARS
    ) -> list[list[Span]]:
        """Predict the spans in each full text.

        Texts are decoded in sliding windows that overlap by twice the margin. Each character is tagged by the window
        in which it has the most context. Spans are extracted from the concatenated tags, so they may cross windows.
        """
        flat_char_ids, offsets = _encode_characters(texts)
        stride = window - 2 * margin
        lengths = np.diff(offsets)
        window_offsets = sizes_to_offsets(
            np.where(lengths, (lengths + margin) // stride + 1, 0)
        )
        padded = np.full(window_offsets[-1] * stride + window, _SPACE, np.uint8)
        for dest, start, length in zip(
            (window_offsets * stride + margin).tolist(),
            offsets.tolist(),
            lengths.tolist(),
        ):
            padded[dest : dest + length] = flat_char_ids[start : start + length]
        windows = sliding_window_view(padded, window)[::stride][: window_offsets[-1]]

        tags = np.zeros((len(windows), stride), np.uint8)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            char_ids = np.ascontiguousarray(
                windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T
            )
            best_paths = viterbi(
                self._emissions(self._states(char_ids)), self.weights["transitions"]
            )
            tags[batch_start : batch_start + _WINDOWS_PER_BATCH] = best_paths[
                margin : window - margin
            ].T
        spans = [[] for _ in lengths]
        for row in np.unique(offsets_to_row_indices(window_offsets)[tags.any(axis=1)]):
            spans[row] = self._spans(
                tags[window_offsets[row] : window_offsets[row + 1]].ravel()[
                    : lengths[row]
                ]
            )
        return spans

    def loss_and_gradients(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the negative log-likelihood of the tags and its gradients by backpropagation through time."""
        cache, hidden = [], self.hidden
        states = self._states(char_ids, cache)
        loss, d_emissions, d_transitions = crf_loss(
            self._emissions(states), self.weights["transitions"], tags
        )
        d_states = self.weights["output"].T @ d_emissions
        d_outputs = np.stack([d_states[:, :hidden], d_states[::-1, hidden:]], axis=1)

        inputs, gates, candidates, prev_cells, activated_cells = map(
            np.stack, zip(*cache)
        )
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
        gate_derivs = (
            ((gates > 0) & (gates < 1))
            * np.concatenate([candidates, prev_cells, activated_cells], axis=2)
            * _GATE_SLOPE
        )
        d_preactivations = np.concatenate(
            [gate_derivs, input_gate * (np.abs(candidates) < 1)], axis=2
        )
        output_cell_derivs = output_gate * (np.abs(activated_cells) < 1)
        recurrent_weights = self.weights["cells"][:, :, -hidden - 1 : -1].swapaxes(1, 2)
        d_output = d_cell = 0
        for step in reversed(range(len(char_ids))):
            d_output = d_output + d_outputs[step]
            d_cell = d_cell + d_output * output_cell_derivs[step]
            d_preactivations[step] *= np.concatenate(
                [d_cell, d_cell, d_output, d_cell], axis=1
            )
            d_output = recurrent_weights @ d_preactivations[step]
            d_cell = d_cell * forget_gate[step]

        d_inputs = (
            self.weights["cells"][:, :, : -hidden - 1].swapaxes(1, 2) @ d_preactivations
        )
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
        d_char_embeddings = [
            np.bincount(char_ids.ravel(), row.ravel(), _BEYOND_ASCII + 1)
            for row in d_embedded
        ]
        return loss, {
            "characters": np.stack(d_char_embeddings),
            "cells": (d_preactivations @ inputs.swapaxes(2, 3)).sum(axis=0),
            "output": (d_emissions @ states.swapaxes(1, 2)).sum(axis=0),
            "bias": d_emissions.sum(axis=(0, 2))[:, None],
            "transitions": d_transitions,
        }

    def _states(self, char_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the BiLSTM hidden states at each character. Both directions run in one loop, the second reversed."""
        (seq_len, batch_size), hidden = char_ids.shape, self.hidden
        weights = self.weights["cells"].copy()
        weights[:, : 3 * hidden] *= _GATE_SLOPE
        weights[:, : 3 * hidden, -1] += 0.5
        embedded = self.weights["characters"].take(char_ids, axis=1)
        inputs = np.zeros((2, weights.shape[2], batch_size), weights.dtype)
        cell = np.zeros((2, hidden, batch_size), weights.dtype)
        inputs[:, -1] = 1
        output = inputs[:, -hidden - 1 : -1]
        states = np.empty((seq_len, 2 * hidden, batch_size), weights.dtype)
        for step in range(seq_len):
            inputs[0, : len(embedded)], inputs[1, : len(embedded)] = (
                embedded[:, step],
                embedded[:, -1 - step],
            )
            preactivations = weights @ inputs
            gates = preactivations[:, : 3 * hidden].clip(0, 1)
            candidate = preactivations[:, 3 * hidden :].clip(-1, 1)
            prev_cell = cell
            cell = gates[:, :hidden] * candidate + gates[:, hidden : 2 * hidden] * cell
            activated_cell = cell.clip(-1, 1)
            if cache is not None:
                cache.append(
                    (inputs.copy(), gates, candidate, prev_cell, activated_cell)
                )
            np.multiply(gates[:, 2 * hidden :], activated_cell, out=output)
            states[step, :hidden], states[-1 - step, hidden:] = output
        return states

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        emissions = self.weights["output"] @ states
        emissions += self.weights["bias"]
        return emissions

    def _spans(self, tags: np.ndarray) -> list[Span]:
        kind_ids = (tags.astype(np.int64) - 1) // 2
        offsets = run_offsets(
            kind_ids + (len(self.kinds) + 1) * np.cumsum(tags % 2, dtype=np.int64)
        ).tolist()
        return [
            Span(self.kinds[kind_ids[start]], start, end)
            for start, end in zip(offsets, offsets[1:])
            if tags[start]
        ]


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window.

    Scores are relative to the all-outside path, so only windows with a better path need backtracking.
    """
    scores = emissions - emissions[:, :1]
    rel_transitions = transitions - transitions[_OUTSIDE_TAG, _OUTSIDE_TAG]
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + rel_transitions[:, :, None]).max(
            axis=0
        )
    tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
    span_windows = np.flatnonzero(scores[-1].max(axis=0) > 0)
    if len(span_windows):
        scores = scores[:, :, span_windows]
        next_transitions = 0
        for step in reversed(range(len(scores))):
            tags[step, span_windows] = best_tags = (
                scores[step] + next_transitions
            ).argmax(axis=0)
            next_transitions = rel_transitions[:, best_tags]
    return tags


def crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the tags' negative log-likelihood and its gradients with the scaled forward-backward algorithm."""
    shifted = emissions - emissions.max(axis=1, keepdims=True)
    likelihoods = np.exp(shifted)
    exp_transitions = np.exp(transitions)
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    scales = np.empty_like(likelihoods[:, :1])
    for step in range(len(tags)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    likelihoods /= scales
    for step in reversed(range(1, len(tags))):
        backward[step - 1] = exp_transitions @ (likelihoods[step] * backward[step])

    gold = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    gold_transitions = (gold[:-1] @ gold[1:].swapaxes(1, 2)).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (likelihoods * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (gold * shifted).sum()
        - (gold_transitions * transitions).sum()
    )
    return loss, forward * backward - gold, expected_transitions - gold_transitions


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of one id per code point, and per-text offsets. Non-ASCII characters share one id."""
    data, offsets = to_utf8_buffer(texts)
    is_lead_byte = (data & 0xC0) != 0x80
    return np.minimum(data[is_lead_byte], _BEYOND_ASCII), offsets - np.searchsorted(
        np.flatnonzero(~is_lead_byte), offsets
    )
