"""A NumPy GRU language model (Cho et al., 2014) over integer symbol ids.

The output layer is a class-factored softmax (Goodman, 2001): one softmax predicts the class, and
another the symbol within that class. Symbol 0 marks the end of a document and, as an input, resets
the hidden state for the next one.

Sequences are processed in batches, one window at a time. A window has shape (steps, batch size).
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np

from shelfcast.llm.batches import sizes_to_offsets, find_run_starts

END = 0

_SYMBOLS_PER_WINDOW = 8192
_SOFTMAX_ROWS = 1024
_MIN_UPDATES = 24
# For |x| up to this limit, 2**x and large sums of such terms stay within float32 range.
_SAFE_EXPONENT = 100
_INITIAL_SCALE = 0.1
# Bias the update gates towards retaining the state, so long-range dependencies can be learned.
_INITIAL_GATE_BIAS = 1.5


class Gru:
    """GRU language model with class offsets ``class_starts`` and a flat ``weights`` vector."""

    def __init__(self, class_starts: np.ndarray, embedding_size: int, hidden_size: int):
        self.class_starts = class_starts
        self.hidden_size = hidden_size
        num_classes = len(class_starts) - 1
        vocab_size = class_starts[-1]
        self.class_of = np.repeat(
            np.arange(num_classes, dtype=np.uint16), np.diff(class_starts)
        )
        # The last column of the input, class and symbol weights holds the bias.
        self.shapes = {
            "embedding": (vocab_size, embedding_size),
            "input": (3 * hidden_size, embedding_size + 1),
            "recurrent": (3 * hidden_size, hidden_size),
            "class": (num_classes, hidden_size + 1),
            "symbol": (vocab_size, hidden_size + 1),
        }
        self.weights = np.zeros(sum(map(np.prod, self.shapes.values())), np.float32)

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector with the same layout as ``weights`` into named matrix views."""
        bounds = pairwise(
            sizes_to_offsets([rows * columns for rows, columns in self.shapes.values()])
        )
        return {
            name: vector[start:stop].reshape(shape)
            for (name, shape), (start, stop) in zip(self.shapes.items(), bounds)
        }

    def start_from(self, frequencies: np.ndarray, seed: int) -> None:
        """Initialize random weights, with output biases that predict exactly ``frequencies``."""
        rng = np.random.default_rng(seed)
        weights = self.parts(self.weights)
        for name in ("embedding", "input", "recurrent"):
            weights[name][:] = rng.normal(0, _INITIAL_SCALE, self.shapes[name])
        weights["input"][:, -1] = np.repeat(
            [0, _INITIAL_GATE_BIAS, 0], self.hidden_size
        )
        class_totals = np.add.reduceat(frequencies, self.class_starts[:-1])
        weights["class"][:, -1] = np.log(class_totals / class_totals.sum())
        weights["symbol"][:, -1] = np.log(frequencies / class_totals[self.class_of])

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each document in ``symbols``, split at ``offsets``.

        Each document is one sequence in the batch, and its hidden state carries across windows.
        Documents are sorted longest first, so the batch shrinks from the end as they finish.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        state = np.zeros((self.hidden_size, len(order)), self.weights.dtype)
        totals, step = np.zeros(len(order)), 0
        while batch_size := int(np.count_nonzero(lengths > step)):
            stop = min(
                step + max(1, _SYMBOLS_PER_WINDOW // batch_size),
                lengths[batch_size // 2],
            )
            steps = np.arange(step, stop)[:, None]
            positions = starts[:batch_size] + np.minimum(
                steps, lengths[:batch_size] - 1
            )
            log_probs, state = self.window(
                symbols[positions - 1], symbols[positions], state[:, :batch_size]
            )
            totals[order[:batch_size]] += log_probs.sum(
                0, np.float64, where=steps < lengths[:batch_size]
            )
            step = stop
        return totals

    def gradients(self, symbols: np.ndarray, window_steps: int) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's mean loss for one pass over concatenated documents.

        Uses truncated backpropagation through time: the hidden state carries across windows, but
        gradients do not.
        """
        batch_size = len(symbols) // (window_steps * _MIN_UPDATES)
        batch_size = max(1, min(batch_size, _SYMBOLS_PER_WINDOW // window_steps))
        # Pad the last sequence by wrapping around to the start, so no symbols are dropped.
        targets = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size)))
        inputs = np.resize(np.roll(symbols, 1), targets.shape)
        state = np.zeros((self.hidden_size, batch_size), self.weights.dtype)
        for step in range(0, targets.shape[1], window_steps):
            gradient = np.zeros_like(self.weights)
            steps = slice(step, step + window_steps)
            log_probs, state = self.window(
                inputs.T[steps], targets.T[steps], state, gradient
            )
            gradient *= 1 / log_probs.size
            yield gradient

    def window(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one window and return each target's log probability and the final hidden state.

        If ``gradient`` is given, the gradient of the summed loss is accumulated into it.
        """
        weights = self.parts(self.weights)
        size = self.hidden_size
        embedded = _append_bias_column(weights["embedding"]).take(inputs, axis=0)
        # Gates use sigmoid(x) = (1 + tanh(x / 2)) / 2, with the x / 2 folded into the weights.
        scales = np.repeat(np.array([0.5, 0.5, 1], state.dtype), size)[:, None]
        w_input = scales * weights["input"]
        w_recurrent = scales * weights["recurrent"]
        state_mask = (inputs != END).astype(state.dtype)
        outputs = np.ones((*inputs.shape, size + 1), state.dtype)
        cache = []
        for step, all_continue in enumerate(state_mask.all(axis=1).tolist()):
            prev_state = state if all_continue else state * state_mask[step]
            hidden_proj = w_recurrent @ prev_state
            input_proj = w_input @ embedded[step].T
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            gated_hidden = hidden_proj[2 * size :]
            gates += hidden_proj[: 2 * size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            gated_hidden *= gates[:size]
            candidate += gated_hidden
            np.tanh(candidate, out=candidate)
            gated_delta = np.subtract(prev_state, candidate, out=hidden_proj[:size])
            gated_delta *= gates[size:]
            state = np.add(candidate, gated_delta, out=hidden_proj[size : 2 * size])
            outputs[step, :, :size] = state.T
            if gradient is not None:
                cache.append(
                    (
                        prev_state,
                        gates[:size],
                        gates[size:],
                        gated_hidden,
                        candidate,
                        gated_delta,
                    )
                )

        grads = None if gradient is None else self.parts(gradient)
        log_probs, d_states = self._predict(
            outputs.reshape(-1, size + 1), targets.ravel(), grads
        )
        if grads:
            self._backpropagate(
                inputs, embedded, cache, d_states.reshape(outputs.shape), grads
            )
        return log_probs.reshape(inputs.shape), state

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grads: dict | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Apply both softmax layers, returning target log probabilities and state gradients."""
        weights = self.parts(self.weights)
        classes = self.class_of[targets]
        blocks = [
            (n, n + _SOFTMAX_ROWS, 0, None)
            for n in range(0, len(targets), _SOFTMAX_ROWS)
        ]
        log_probs, d_states = _softmax(
            weights["class"], grads and grads["class"], states, classes, blocks
        )

        rows = np.flatnonzero(np.diff(self.class_starts)[classes] > 1)
        rows = rows[classes[rows].argsort(kind="stable")]
        starts = find_run_starts(classes := classes[rows])
        unit_bounds = (
            self.class_starts[classes[starts]],
            self.class_starts[classes[starts] + 1],
        )
        blocks = zip(
            starts.tolist(),
            [*starts[1:].tolist(), None],
            *(u.tolist() for u in unit_bounds),
        )
        symbol_log_probs, symbol_d_states = _softmax(
            weights["symbol"],
            grads and grads["symbol"],
            states.take(rows, axis=0),
            targets[rows] - self.class_starts[classes],
            blocks,
        )
        log_probs[rows] += symbol_log_probs
        if grads:
            d_states[rows] = d_states.take(rows, axis=0) + symbol_d_states
        return log_probs, d_states

    def _backpropagate(
        self,
        inputs: np.ndarray,
        embedded: np.ndarray,
        cache: list,
        d_states: np.ndarray,
        grads: dict,
    ) -> None:
        """Backpropagate ``d_states`` through a window into ``grads``, overwriting ``cache``."""
        weights = self.parts(self.weights)
        size = self.hidden_size
        d_gates = np.empty((3 * size, inputs.shape[1]), d_states.dtype)
        d_reset, d_update, d_candidate = d_gates.reshape(3, size, -1)
        d_embedded = np.empty((embedded.shape[2] - 1, *inputs.shape), d_states.dtype)
        w_input_t = weights["input"].T[:-1].copy()
        w_recurrent_t = weights["recurrent"].T.copy()
        state_mask = (inputs != END).astype(d_states.dtype)
        d_hidden = np.zeros_like(d_reset)
        for step in reversed(range(len(inputs))):
            prev_state, reset, update, gated_hidden, candidate, gated_delta = cache[
                step
            ]
            d_hidden += d_states[step, :, :size].T.copy()
            d_carry = np.multiply(d_hidden, update, out=update)
            d_hidden -= d_carry
            np.multiply(d_hidden, gated_delta, out=d_update)
            np.multiply(
                d_hidden, 1 - np.square(candidate, out=candidate), out=d_candidate
            )
            gated_hidden *= d_candidate
            np.multiply(gated_hidden, np.subtract(1, reset, out=reset), out=d_reset)
            grads["input"] += d_gates @ embedded[step]
            np.matmul(w_input_t, d_gates, out=d_embedded[:, step])
            d_candidate -= np.multiply(d_candidate, reset, out=reset)
            grads["recurrent"] += d_gates @ prev_state.T
            d_hidden = w_recurrent_t @ d_gates
            d_hidden += d_carry
            d_hidden *= state_mask[step]
        symbols = inputs.ravel().astype(np.intp)
        embedding_grad = grads["embedding"]
        for column, values in enumerate(d_embedded):
            embedding_grad[:, column] += np.bincount(
                symbols, values.ravel(), len(embedding_grad)
            )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates the weights in place."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step, overwriting ``gradient``."""
        self.steps += 1
        self.mean *= 0.9
        self.mean += gradient
        self.square *= 0.99
        self.square += np.square(gradient, out=gradient)
        # Moments are stored as decayed sums, so bias correction divides by the summed decay factors.
        mean_correction = 10 * (1 - 0.9**self.steps)
        square_correction = 100 * (1 - 0.99**self.steps)
        denominator = np.sqrt(self.square, out=gradient)
        denominator += 1e-4 * square_correction**0.5
        update = np.divide(self.mean, denominator, out=gradient)
        update *= self.rate * square_correction**0.5 / mean_correction
        self.weights -= update


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.hstack([matrix, np.ones((len(matrix), 1), matrix.dtype)])


def _softmax(
    layer: np.ndarray,
    layer_grad: np.ndarray | None,
    states: np.ndarray,
    targets: np.ndarray,
    blocks: Iterable[tuple],
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and the loss gradient with respect to its state.

    Each block is a range of states and the range of output units to normalize over. If
    ``layer_grad`` is given, the weight gradient is accumulated into it. Otherwise no gradients are
    computed.
    """
    # Use base-2 logits because exp2 is cheaper. States lie in [-1, 1], which bounds the logits.
    layer_base2 = layer * (1 / math.log(2))
    needs_shift = (
        np.abs(layer_base2) @ np.ones(layer.shape[1], layer.dtype)
    ).max() > _SAFE_EXPONENT
    target_logits, exp_sums = np.empty((2, len(states)), states.dtype)
    d_states = np.empty_like(states)
    ones = np.ones(len(layer), layer.dtype)
    columns = np.arange(len(states))
    for start, stop, unit_start, unit_stop in blocks:
        rows = states[start:stop]
        units = layer[unit_start:unit_stop]
        scores = layer_base2[unit_start:unit_stop] @ rows.T
        if needs_shift:
            scores -= scores.max(axis=0)
        flat_scores = scores.ravel()
        target_indices = columns[: len(rows)] + np.intp(len(rows)) * targets[start:stop]
        target_logits[start:stop] = flat_scores[target_indices]
        exp_sum = np.matmul(
            ones[: len(units)], np.exp2(scores, out=scores), out=exp_sums[start:stop]
        )
        if layer_grad is not None:
            scores *= 1 / exp_sum
            flat_scores[target_indices] -= 1
            layer_grad[unit_start:unit_stop] += scores @ rows
            np.matmul(scores.T, units, out=d_states[start:stop])
    return target_logits * math.log(2) - np.log(exp_sums), (
        None if layer_grad is None else d_states
    )
