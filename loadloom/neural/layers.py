"""Forward and backward pass over one batch of sequences.

Convolution and batch normalisation (Ioffe and Szegedy 2015) use the (channel, step, sample) layout.
The recurrent layers use (step, channel, sample).
"""

from __future__ import annotations

import numpy as np

from loadloom.neural.cells import Gru, Lstm
from loadloom.neural.weights import HIDDEN_UNITS, Weights

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
SCORING_BATCH = 64


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which takes a third of the time of ``sum``."""
    return values @ np.ones(values.shape[1], values.dtype)


def _conv1d(kernel: np.ndarray, x_flat: np.ndarray, batch_size: int) -> np.ndarray:
    """Apply a width-3 kernel to the previous, current and next steps, which are ``batch_size`` columns apart."""
    # Splitting each kernel tap in half keeps the products small enough that BLAS does not copy the operands.
    split_kernel = np.ascontiguousarray(kernel).reshape(
        2 * len(kernel), -1, len(x_flat)
    )
    prev_term, output, next_term = (split_kernel @ x_flat).reshape(
        *kernel.shape[:2], -1
    )
    prev_term[:, -batch_size:] = next_term[:, :batch_size] = 0
    output.ravel()[batch_size:] += prev_term.ravel()[:-batch_size]
    output.ravel()[:-batch_size] += next_term.ravel()[batch_size:]
    return output


class Network:
    """Runs a network on batches. Pass ``gradient`` to train with dropout, batch statistics and ``backward``."""

    def __init__(
        self,
        weights: Weights,
        gradient: Weights | None = None,
        dropout: float = 0.0,
        rng=None,
    ):
        self.weights = weights
        self.gradient = gradient
        self.dropout = dropout
        self.rng = rng
        self._undo, self._layers = [], {}

    def forward(self, sequences: np.ndarray) -> np.ndarray:
        """Return one output for each (step, feature) matrix in the batch."""
        return self.head(
            self._newest_state(
                self._drop(self._both_directions(self.channels(sequences)))
            )
        )

    def channels(self, sequences: np.ndarray) -> np.ndarray:
        """Return the input to the recurrent layers, with shape (channel, step, sample)."""
        x = np.ascontiguousarray(sequences.transpose(2, 1, 0), self.weights.flat.dtype)
        if self.weights.architecture == "cnn_lstm":
            for block in (1, 2):
                x = self._normalise(
                    f"norm{block}", self._relu(self._convolve(f"conv{block}", x))
                )
            x = self._drop(x)
        return x

    def head(self, x: np.ndarray) -> np.ndarray:
        """Apply the dense layers to the final recurrent layer's last-step states, giving one output per column."""
        return self._affine(
            "dense2", self._drop(self._relu(self._affine("dense1", x)))
        )[0]

    def backward(self, d_output: np.ndarray) -> None:
        """Backpropagate the derivative of the loss with respect to each output, filling ``gradient``."""
        grad = d_output[None].astype(self.weights.flat.dtype)
        while self._undo:
            grad = self._undo.pop()(grad)

    def _record(self, output, backward):
        if self.gradient is not None:
            self._undo.append(backward)
        return output

    def _affine(self, name, x):
        matrix = self.weights[f"{name}.w"]

        def backward(grad):
            self.gradient[f"{name}.w"], self.gradient[f"{name}.b"] = (
                grad @ x.T,
                _row_sums(grad),
            )
            return matrix.T @ grad

        return self._record(matrix @ x + self.weights[f"{name}.b"][:, None], backward)

    def _convolve(self, name, x):
        x_flat = x.reshape(len(x), -1)
        batch_size = x.shape[2]
        needs_input_grad = bool(self._undo)
        kernel = self.weights[f"{name}.w"].transpose(2, 0, 1)

        def backward(grad):
            grad = grad.reshape(len(grad), -1)
            d_kernel = (
                grad[:, batch_size:] @ x_flat[:, :-batch_size].T,
                grad @ x_flat.T,
                grad[:, :-batch_size] @ x_flat[:, batch_size:].T,
            )
            self.gradient[f"{name}.w"], self.gradient[f"{name}.b"] = np.stack(
                d_kernel, 2
            ), _row_sums(grad)
            return (
                _conv1d(kernel[::-1].mT, grad, batch_size).reshape(x.shape)
                if needs_input_grad
                else None
            )

        output = _conv1d(kernel, x_flat, batch_size)
        output += self.weights[f"{name}.b"][:, None]
        return self._record(output.reshape(-1, *x.shape[1:]), backward)

    def _relu(self, x):
        return self._record(
            np.maximum(x, 0, out=x), lambda grad: np.multiply(grad, x > 0, grad)
        )

    def _drop(self, x):
        if not self.dropout:
            return x
        draws = (
            self.rng.bit_generator.random_raw(x.size // 4 + 1)
            .view(np.uint16)[: x.size]
            .reshape(x.shape)
        )
        mask = (draws >= int(self.dropout * 2**16)) * x.dtype.type(
            1 / (1 - self.dropout)
        )
        return self._record(
            np.multiply(x, mask, x), lambda grad: np.multiply(grad, mask, mask)
        )

    def _normalise(self, name, x):
        x_flat = x.reshape(len(x), -1)
        count = x_flat.shape[1]
        running_mean, running_var, gain = (
            self.weights[f"{name}.{suffix}"] for suffix in ("mean", "var", "gain")
        )
        mean = running_mean if self.gradient is None else _row_sums(x_flat) / count
        x_hat = x_flat - mean[:, None]
        variance = (
            running_var if self.gradient is None else np.vecdot(x_hat, x_hat) / count
        )
        if self.gradient is not None:
            running_mean += NORM_MOMENTUM * (mean - running_mean)
            running_var += NORM_MOMENTUM * (
                variance * count / max(count - 1, 1) - running_var
            )
        inv_std = (variance + NORM_EPSILON) ** -0.5
        x_hat *= inv_std[:, None]

        def backward(grad):
            grad = grad.reshape(x_flat.shape)
            d_gain = np.vecdot(grad, x_hat)
            d_shift = _row_sums(grad)
            self.gradient[f"{name}.gain"], self.gradient[f"{name}.shift"] = (
                d_gain,
                d_shift,
            )
            grad -= np.multiply(x_hat, (d_gain / count)[:, None], x_hat)
            grad -= (d_shift / count)[:, None]
            return (grad * (gain * inv_std)[:, None]).reshape(x.shape)

        output = x_hat * gain[:, None]
        output += self.weights[f"{name}.shift"][:, None]
        return self._record(output.reshape(x.shape), backward)

    def _recur(self, shape, *names):
        if (names, shape) not in self._layers:
            cell_cls = Gru if self.weights.architecture == "bigru" else Lstm
            self._layers[names, shape] = cell_cls(
                names, shape, self.weights, self.gradient
            )
        return self._layers[names, shape]

    def _both_directions(self, x):
        x = x.swapaxes(0, 1)
        needs_input_grad = bool(self._undo)
        layer = self._recur(x.shape, "rnn1f", "rnn1b")
        fwd_states, bwd_states = layer.forward([x, x[::-1]])

        def backward(grad):
            d_fwd, d_bwd = layer.backward(
                [grad[:, :HIDDEN_UNITS], grad[::-1, HIDDEN_UNITS:]], needs_input_grad
            )
            return (d_fwd + d_bwd[::-1]).swapaxes(0, 1) if needs_input_grad else None

        (output,) = self._recur((len(x), 2 * HIDDEN_UNITS, x.shape[2]), "rnn2f").inputs
        return self._record(
            np.concatenate([fwd_states, bwd_states[::-1]], axis=1, out=output), backward
        )

    def _newest_state(self, x):
        """Return the hidden state at the last time step, for which the backward direction needs only one step."""
        fwd_layer = self._recur(x.shape, "rnn2f")
        bwd_layer = self._recur(x[-1:].shape, "rnn2b")

        def backward(grad):
            (d_inputs,) = fwd_layer.backward([grad[None, :HIDDEN_UNITS]])
            d_inputs[-1:] += bwd_layer.backward([grad[None, HIDDEN_UNITS:]])[0]
            return d_inputs

        return self._record(
            np.concatenate(
                [fwd_layer.forward([x])[0, -1], bwd_layer.forward([x[-1:]])[0, 0]]
            ),
            backward,
        )

    def predict(self, sequences: np.ndarray) -> np.ndarray:
        """Run ``forward`` in batches. Later calls pick up weight updates and reuse the buffers."""
        outputs = np.empty(len(sequences))
        for start in range(0, len(sequences), SCORING_BATCH):
            batch = slice(start, start + SCORING_BATCH)
            outputs[batch] = self.forward(sequences[batch])
        return outputs


def predict(weights: Weights, sequences: np.ndarray) -> np.ndarray:
    """Run inference on any number of sequences, without dropout and using the stored batch norm statistics."""
    return Network(weights).predict(sequences)
