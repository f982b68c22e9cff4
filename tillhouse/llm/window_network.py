"""A small network that predicts a token from its left and right context, trained with Adagrad in NumPy.

The context embeddings are concatenated and passed through one tanh layer. The softmax is factored into
a class and a token within the class (Goodman, "Classes for fast maximum entropy training", 2001), which is exactly
normalised and costs about the square root of the vocabulary size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

# Adagrad's initial sum of squared gradients, which keeps the first updates for a rare token small.
_INITIAL_ACCUMULATOR = 1.0
# Logits up to this magnitude can be exponentiated and summed in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 60
# Number of parameters updated at a time, sized to fit in the CPU cache.
_UPDATE_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class NetworkShape:
    """The number of context tokens on each side (``reach``) and the layer sizes."""

    reach: int = 3
    embedding: int = 12
    hidden: int = 24
    classes: int = 48

    def contexts(self, tokens: Ragged, pad_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sequences, each padded with ``pad_id``, and the positions of the original tokens."""
        starts = self.reach + lengths_to_offsets(tokens.lengths + self.reach)
        positions = concat_ranges(starts[:-1], tokens.lengths)
        padded = np.full(starts[-1], pad_id, np.int32)
        padded[positions] = tokens.values
        return padded, positions


class _RaggedSoftmax:
    """Softmax over concatenated variable-length rows, each with a target index. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, offsets: np.ndarray, targets: np.ndarray):
        starts = offsets[:-1]
        self._widths = offsets[1:] - starts
        self._right = starts + targets
        if max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT:
            logits -= np.maximum.reduceat(logits, starts).repeat(self._widths)
        self._chosen = logits.take(self._right)
        self._powers = np.exp(logits, out=logits)
        self._sums = np.add.reduceat(self._powers, starts)

    def log_probabilities(self) -> np.ndarray:
        return self._chosen - np.log(self._sums)

    def turn_into_errors(self) -> np.ndarray:
        """Overwrite the logits buffer with the cross-entropy gradient: probabilities minus one-hot targets."""
        self._powers *= (1 / self._sums).repeat(self._widths)
        self._powers[self._right] -= 1
        return self._powers


class WindowNetwork:
    """A context-window network for a vocabulary with the given corpus ``counts``, in descending order.

    All layers are views of the flat ``parameters`` vector. If none is given, the network starts as the unigram model.
    """

    def __init__(
        self,
        counts: np.ndarray,
        shape: NetworkShape,
        parameters: np.ndarray | None = None,
    ):
        self._shape, self._edge = shape, len(counts)
        self._sides = np.delete(np.arange(-shape.reach, shape.reach + 1), shape.reach)
        # Balancing classes by the sum of square-root counts minimises the expected cost.
        sqrt_counts = np.sqrt(counts + 1.0)
        self._class_offsets = run_offsets(
            (np.cumsum(sqrt_counts) - sqrt_counts) * shape.classes // sqrt_counts.sum()
        )
        self._class_of = offsets_to_parent_indices(self._class_offsets).astype(
            np.min_scalar_type(shape.classes)
        )
        self._class_sizes = np.diff(self._class_offsets)

        # The last column of an output layer is its bias.
        layer_shapes = [
            (len(counts) + 1, shape.embedding),
            (shape.hidden, 2 * shape.reach * shape.embedding),
            (len(self._class_offsets) - 1, shape.hidden + 1),
            (len(counts), shape.hidden + 1),
        ]
        layer_offsets = lengths_to_offsets(
            [rows * columns for rows, columns in layer_shapes]
        )
        self.parameters = (
            np.zeros(layer_offsets[-1], np.float32)
            if parameters is None
            else parameters.copy()
        )
        self._gradient = np.empty_like(self.parameters)
        self._squares = np.full_like(self.parameters, _INITIAL_ACCUMULATOR)
        self._layers, self._layer_gradients = (
            [
                layer.reshape(dims)
                for layer, dims in zip(
                    np.split(vector, layer_offsets[1:-1]), layer_shapes
                )
            ]
            for vector in (self.parameters, self._gradient)
        )
        self._members = np.split(self._layers[3], self._class_offsets[1:-1])
        self._member_gradients = np.split(
            self._layer_gradients[3], self._class_offsets[1:-1]
        )
        if parameters is None:
            self._initialise(counts + 1.0)

    def log_probabilities(self, tokens: Ragged, batch_size: int = 1 << 14) -> Ragged:
        """Return the natural log-probability of each token given its context."""
        padded, positions = self._shape.contexts(tokens, self._edge)
        log_probs = np.zeros(len(padded))
        for start in range(0, len(positions), batch_size):
            batch_positions, _, _, hidden = self._forward(
                padded, positions[start : start + batch_size]
            )
            class_softmax, token_softmax, _ = self._softmaxes(
                hidden, padded.take(batch_positions)
            )
            log_probs[batch_positions] = (
                class_softmax.log_probabilities() + token_softmax.log_probabilities()
            )
        return Ragged(log_probs[positions], tokens.offsets)

    def train(
        self,
        tokens: Ragged,
        masked_idx: np.ndarray,
        learning_rate: float,
        batch_size: int = 1 << 11,
    ) -> None:
        """Train with mini-batch Adagrad to predict the tokens at ``masked_idx``, in that order."""
        padded, positions = self._shape.contexts(tokens, self._edge)
        splits = range(_UPDATE_CHUNK_SIZE, len(self.parameters), _UPDATE_CHUNK_SIZE)
        chunks = list(
            zip(
                *[
                    np.split(vector, splits)
                    for vector in (self.parameters, self._squares, self._gradient)
                ]
            )
        )
        for start in range(0, len(masked_idx), batch_size):
            self._gradients(
                padded, positions.take(masked_idx[start : start + batch_size])
            )
            for parameters, accumulator, gradient in chunks:
                step = np.square(gradient)
                accumulator += step
                np.divide(gradient, np.sqrt(accumulator, out=step), out=step)
                step *= learning_rate
                parameters -= step

    def _initialise(self, counts: np.ndarray) -> None:
        embeddings, hidden_weights, class_weights, token_weights = self._layers
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        class_weights[:, -1] = np.log(
            Ragged(counts, self._class_offsets).sums() / counts.sum()
        )
        token_weights[:, -1] = (
            np.log(counts / counts.sum()) - class_weights[self._class_of, -1]
        )

    def _forward(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions sorted by class, with the context ids, inputs and hidden activations for each."""
        positions = positions.take(
            self._class_of.take(padded.take(positions)).argsort(kind="stable")
        )
        context_ids = padded.take((self._sides[:, None] + positions).T).astype(np.intp)
        inputs = self._layers[0].take(context_ids, axis=0).reshape(len(positions), -1)
        hidden = np.zeros((len(positions), self._shape.hidden + 1), inputs.dtype)
        np.matmul(inputs, self._layers[1].T, out=hidden[:, :-1])
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return positions, context_ids, inputs, hidden

    def _softmaxes(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[_RaggedSoftmax, _RaggedSoftmax, list[tuple]]:
        """Return the class softmax, the within-class token softmax, and each class's id, examples and logit block.

        The blocks are views of the token softmax's buffer, so only the matrix products are computed per class.
        """
        classes = self._class_of.take(targets)
        offsets = lengths_to_offsets(self._class_sizes.take(classes))
        logits = np.empty(offsets[-1], hidden.dtype)
        blocks = []
        runs = run_offsets(classes)
        row_ranges = pairwise(runs.tolist())
        logit_ranges = pairwise(offsets[runs].tolist())
        for class_id, (start, stop), (lo, hi) in zip(
            classes[runs[:-1]].tolist(), row_ranges, logit_ranges
        ):
            examples = slice(start, stop)
            block = logits[lo:hi].reshape(stop - start, -1)
            hidden[examples].dot(self._members[class_id].T, block)
            blocks.append((class_id, examples, block))
        token_softmax = _RaggedSoftmax(
            logits, offsets, targets - self._class_offsets.take(classes)
        )
        logits = hidden @ self._layers[2].T
        return (
            _RaggedSoftmax(
                logits.ravel(), np.arange(0, logits.size + 1, logits.shape[1]), classes
            ),
            token_softmax,
            blocks,
        )

    def _gradients(self, padded: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        """Compute per-layer gradients of the summed negative log-likelihood. The next call overwrites them."""
        positions, context_ids, inputs, hidden = self._forward(padded, positions)
        class_softmax, token_softmax, blocks = self._softmaxes(
            hidden, padded.take(positions)
        )
        grad_embeddings, grad_hidden_weights, grad_class_weights, grad_token_weights = (
            self._layer_gradients
        )

        if len(blocks) < len(self._members):
            grad_token_weights.fill(0)
        grad_hidden = np.empty_like(hidden)
        token_softmax.turn_into_errors()
        for class_id, examples, grad_logits in blocks:
            grad_logits.T.dot(hidden[examples], self._member_gradients[class_id])
            grad_logits.dot(self._members[class_id], grad_hidden[examples])
        grad_logits = class_softmax.turn_into_errors().reshape(len(positions), -1)
        np.matmul(grad_logits.T, hidden, out=grad_class_weights)
        grad_hidden += grad_logits @ self._layers[2]

        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        np.matmul(grad_hidden[:, :-1].T, inputs, out=grad_hidden_weights)
        grad_inputs = np.matmul(grad_hidden[:, :-1], self._layers[1], out=inputs)
        _sum_rows_by_group(
            grad_inputs.reshape(context_ids.size, -1),
            context_ids.ravel(),
            grad_embeddings,
        )
        return self._layer_gradients


def _sum_rows_by_group(rows: np.ndarray, groups: np.ndarray, sums: np.ndarray) -> None:
    """Set ``sums[i]`` to the sum of the rows of group ``i``."""
    sums.fill(0)
    if rows.shape[1] % 2 == 0:
        # View column pairs as complex numbers to add two columns per call.
        complex_dtype = np.result_type(rows, np.complex64)
        rows = rows.view(complex_dtype)
        sums = sums.view(complex_dtype)
    for column, total in zip(rows.T, sums.T):
        np.add.at(total, groups, column)
