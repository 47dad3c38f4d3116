"""LSTM (Hochreiter and Schmidhuber 1997) and GRU (Cho et al. 2014) layers.

Each time step multiplies the weights by [hidden state, input, 1, 1], then applies element-wise operations to four gate
slots. With arrays this small, call overhead and cache misses dominate. Directions are therefore concatenated into one
batch, all buffers and views are preallocated, and weight and input gradients are computed for several steps per matmul.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from numpy import add, copyto, matmul, multiply, subtract, tanh

from loadloom.neural.weights import HIDDEN_UNITS as UNITS
from loadloom.neural.weights import Weights

CACHE_LINE_BYTES = 64

# Time steps whose gate gradients are batched into one matmul. More would evict them from the cache.
STEPS_PER_PRODUCT = 4

# Gate rows per tile of that matmul, small enough that BLAS does not copy the operands.
STRIP_GATES = 24

# The columns of the fused weight matrix that each parameter tensor occupies.
_WEIGHT_COLUMNS = {"wh": slice(UNITS), "wx": slice(UNITS, -2), "bx": -2, "bh": -1}


def _aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    raw = np.zeros(math.prod(shape) + CACHE_LINE_BYTES, dtype)
    return raw[-raw.ctypes.data % CACHE_LINE_BYTES // raw.itemsize :][
        : math.prod(shape)
    ].reshape(shape)


def _as_row_view(values: np.ndarray) -> np.ndarray:
    """View the last axis as a single element, which NumPy copies much faster between memory layouts."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")[..., 0]


class RecurrentLayer:
    """Runs the directions in ``names`` over fixed-shape (step, channel, sample) inputs. Subclasses define the cell."""

    # Each gate slot's parameter block, the sigmoid slots, and the slots that read the hidden state (h) and input (x).
    blocks: tuple[int, ...]
    logistic: slice
    reading: dict[str, range]

    def __init__(
        self,
        names: Sequence[str],
        shape: tuple[int, int, int],
        weights: Weights,
        gradient: Weights | None,
    ):
        (steps, channels, self.batch), dtype = shape, weights.flat.dtype
        self.names, fused_dim, fused_batch = (
            names,
            UNITS + channels + 2,
            len(names) * self.batch,
        )
        self.half = np.array(0.5, dtype)
        self.joined = _aligned_zeros(dtype, steps + 1, fused_dim, fused_batch)
        self.joined[:, -2:] = 1
        self.inputs = self._apart(self.joined[:-1, UNITS:-2]).swapaxes(0, 1)
        self.fused, self.halved = _aligned_zeros(
            dtype, 2, len(names), 4 * UNITS, fused_dim
        )
        self.work = _aligned_zeros(dtype, 11, UNITS, fused_batch)
        self._parts = {
            key: self.fused[:, self._rows(key[1]), columns]
            for key, columns in _WEIGHT_COLUMNS.items()
        }
        self._loaded = self._places(self._parts, weights)
        # Training stores every step's activations. Inference alternates two buffers after one for the zero state.
        cells = _aligned_zeros(
            dtype, steps + 1 if gradient else 3, 6, UNITS, fused_batch
        )
        cells = (
            cells if gradient else [cells[t and 1 + t % 2] for t in range(steps + 1)]
        )
        states = self.joined[:, :UNITS]
        self._views = [
            self._step_views(cells[t], cells[t + 1], states[t], states[t + 1])
            for t in range(steps)
        ]
        self._products = [
            self._product(self._apart(self.joined[t]), cells[t]) for t in range(steps)
        ]
        if gradient:
            self._prepare_backward(steps, gradient)

    def _prepare_backward(self, steps: int, gradient: Weights) -> None:
        dtype = gradient.flat.dtype
        directions = len(self.names)
        channels = max(self.inputs.shape[2], UNITS)
        self.d_inputs, self._d_bias = _aligned_zeros(
            dtype, *self.inputs.shape
        ), _aligned_zeros(dtype, directions, 4 * UNITS)
        self._sums = {
            f"w{source}": _aligned_zeros(dtype, *self._parts[f"w{source}"].shape)
            for source in self.reading
        }
        self._sums |= {
            f"b{source}": self._d_bias[:, self._rows(source)] for source in self.reading
        }
        self._learned = self._places(self._sums, gradient)
        # Pad by one step to avoid a power-of-two row stride, which would cause cache set conflicts.
        self._gathered = _aligned_zeros(
            dtype, directions, 4 * UNITS, min(steps, STEPS_PER_PRODUCT + 1), self.batch
        )
        self._scratch = [
            _aligned_zeros(dtype, rows * channels)
            for rows in (STEPS_PER_PRODUCT * self.batch, 4 * UNITS)
        ]
        chunks = (
            range(steps)[start : start + STEPS_PER_PRODUCT]
            for start in range(0, steps, STEPS_PER_PRODUCT)
        )
        self._stretches = [
            (chunk, self._learner(slice(chunk.start, chunk.stop), chunk.stop == steps))
            for chunk in chunks
        ]

    def _rows(self, source: str) -> slice:
        return slice(
            self.reading[source].start * UNITS, self.reading[source].stop * UNITS
        )

    def _places(
        self, parts: dict[str, np.ndarray], params: Weights
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pair each direction's gate slots in ``parts`` with the corresponding tensor blocks in ``params``."""
        return [
            (rows, params[f"{name}.{key}"][self.blocks[slot] * UNITS :][:UNITS])
            for key, directions in parts.items()
            for name, part in zip(self.names, directions)
            for slot, rows in zip(
                self.reading[key[1]], np.split(part, len(part) // UNITS)
            )
        ]

    def _apart(self, values: np.ndarray) -> np.ndarray:
        """Return a view that splits the concatenated batch into one matrix per direction."""
        return values.reshape(*values.shape[:-1], -1, self.batch).swapaxes(-2, -3)

    def _gates(self, cell: np.ndarray) -> np.ndarray:
        return self._apart(cell[:4].reshape(4 * UNITS, -1))

    def _product(
        self, step_inputs: np.ndarray, cell: np.ndarray
    ) -> Callable[[], object]:
        """Return a function that writes one step's gate pre-activations into ``cell``."""
        return partial(matmul, self.halved, step_inputs, self._gates(cell))

    def forward(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """Return each direction's hidden state after every step. ``inputs`` may alias ``self.inputs``."""
        for part, param in self._loaded:
            part[...] = param
        # Use sigmoid(2x) = (1 + tanh x) / 2, which cannot overflow.
        copyto(self.halved, self.fused)
        self.halved.reshape(len(self.names), 4, -1)[:, self.logistic] *= self.half
        for buffer, x in zip(self.inputs, inputs):
            copyto(buffer, x)
        forward_step = self._stepper()
        for compute_gates, views in zip(self._products, self._views):
            compute_gates()
            forward_step(*views)
        return self._apart(self.joined[1:, :UNITS]).swapaxes(0, 1)

    def backward(
        self, d_last_states: Sequence[np.ndarray], needs_input_grad: bool = True
    ) -> np.ndarray:
        """Backpropagate from each direction's last states. Write the weight gradients and return the input gradients."""
        backward_step = self._back_stepper()
        d_gates = self._gates(self.work)
        d_outputs = list(np.concatenate(d_last_states, 2))
        d_rows = _as_row_view(d_gates)
        chunk_buffer = _as_row_view(self._gathered).transpose(2, 0, 1)
        self.work[:-1], self.work[-1], d_h = 0, d_outputs.pop(), self.work[-1]
        hidden_grad_args = (
            self._parts["wh"].mT,
            d_gates[:, self._rows("h")],
            self._apart(d_h),
        )
        for chunk, accumulate_grads in reversed(self._stretches):
            for t in reversed(chunk):
                backward_step(d_h, *self._views[t])
                chunk_buffer[t - chunk.start] = d_rows
                matmul(*hidden_grad_args)
                if d_outputs:
                    add(d_h, d_outputs.pop(), d_h)
            accumulate_grads(needs_input_grad)
        for part, param_grad in self._learned:
            param_grad[...] = part
        return self.d_inputs

    def _learner(self, steps: slice, is_last_chunk: bool) -> Callable[[bool], None]:
        """Return a function that computes weight and input gradients from the buffered gate gradients of ``steps``."""
        step_inputs = self._apart(self.joined[steps]).transpose(1, 0, 3, 2)
        d_chunk = self._gathered[:, :, : step_inputs.shape[1]]
        d_gates = d_chunk.reshape(*d_chunk.shape[:2], -1)
        ones = np.ones(d_chunk[0, 0].size, d_chunk.dtype)
        input_grad_args = (
            self._parts["wx"].mT[:, None],
            d_chunk[:, self._rows("x")].swapaxes(1, 2),
            self.d_inputs[:, steps],
        )
        products = []
        for key in ("wh", "wx"):
            for x, d, acc in zip(
                step_inputs[..., _WEIGHT_COLUMNS[key]],
                d_gates[:, self._rows(key[1])],
                self._sums[key],
            ):
                tiles, acc = (
                    matrix.reshape(-1, STRIP_GATES, matrix.shape[1])
                    for matrix in (d, acc)
                )
                x_copy, term = (
                    buffer[: like.size].reshape(like.shape)
                    for buffer, like in zip(self._scratch, (x, acc))
                )
                products.append(
                    (x, x_copy, (tiles, x_copy.reshape(len(ones), -1)), term, acc)
                )

        def accumulate_grads(needs_input_grad: bool) -> None:
            if needs_input_grad:
                matmul(*input_grad_args)
            add(d_gates @ ones, 0 if is_last_chunk else self._d_bias, self._d_bias)
            for x, x_copy, operands, term, acc in products:
                x_copy[...] = x
                if is_last_chunk:
                    matmul(*operands, acc)
                else:
                    add(acc, matmul(*operands, term), acc)

        return accumulate_grads


class Lstm(RecurrentLayer):
    """LSTM layer. Each cell holds the input, forget and output gates, then their operands: candidate, c_prev, tanh(c)."""

    blocks, logistic, reading = (0, 1, 3, 2), slice(3), {"h": range(4), "x": range(4)}

    @staticmethod
    def _step_views(cell, next_cell, _, h):
        return (
            cell[:4],
            cell[:3],
            cell[:2],
            cell[3:5],
            *cell[:4],
            cell[5],
            next_cell[4],
            h,
        )

    def _stepper(self):
        half, terms, (input_term, forget_term) = self.half, self.work[:2], self.work[:2]

        def forward_step(
            gates,
            sigmoids,
            c_gates,
            c_inputs,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            tanh_c,
            c,
            h,
        ):
            tanh(gates, gates)
            add(multiply(sigmoids, half, sigmoids), half, sigmoids)
            multiply(c_gates, c_inputs, terms)
            multiply(o_gate, tanh(add(input_term, forget_term, c), tanh_c), h)

        return forward_step

    def _back_stepper(self):
        d_sigmoids = self.work[:3]
        d_c_inputs = self.work[4:6]
        terms = self.work[7:10]
        c_terms = self.work[7:9]
        d_candidate, d_candidate_act, d_c, d_tanh_c, input_term, _, output_term = (
            self.work[3:10]
        )

        def backward_step(
            d_h,
            gates,
            sigmoids,
            c_gates,
            c_inputs,
            i_gate,
            f_gate,
            o_gate,
            candidate,
            tanh_c,
            *_,
        ):
            # Each term is d_gate * gate; multiplying it by (1 - gate) gives the pre-activation gradient.
            multiply(multiply(d_h, o_gate, d_tanh_c), tanh_c, output_term)
            subtract(
                add(d_c, d_tanh_c, d_c), multiply(output_term, tanh_c, d_tanh_c), d_c
            )
            multiply(d_c, i_gate, d_candidate_act)
            multiply(d_c, f_gate, d_c)
            multiply(d_c_inputs, c_inputs, c_terms)
            subtract(
                d_candidate_act,
                multiply(input_term, candidate, d_candidate),
                d_candidate,
            )
            subtract(terms, multiply(terms, sigmoids, d_sigmoids), d_sigmoids)

        return backward_step


class Gru(RecurrentLayer):
    """GRU layer. The candidate uses two slots because the reset gate applies only to its hidden-state projection."""

    blocks, logistic, reading = (
        (2, 0, 1, 2),
        slice(1, 3),
        {"h": range(3), "x": range(1, 4)},
    )

    def _product(self, step_inputs, cell):
        """Return a blockwise matmul that skips the zero quarter of the matrix (each candidate slot reads only h or x)."""
        # With a batch size of 1, the extra calls would cost more than multiplying the zero blocks.
        if self.batch == 1:
            return super()._product(step_inputs, cell)
        gates = self._gates(cell)
        h_proj = cell[0]
        bias = self.work[0]
        slots = slice(UNITS), slice(UNITS, -UNITS), slice(-UNITS, None)
        sources = slice(UNITS), slice(None), slice(UNITS, None)
        blocks = [
            (self.halved[:, rows, cols], step_inputs[:, cols], gates[:, rows])
            for rows, cols in zip(slots, sources)
        ]

        def compute_gates():
            for block in blocks:
                matmul(*block)
            add(h_proj, bias, h_proj)

        return compute_gates

    @staticmethod
    def _step_views(cell, _, h_prev, h):
        return cell[1:3], *cell[:5], h_prev, h

    def _stepper(self):
        half = self.half
        # Broadcast the bias that _product adds to the hidden-state projection across the batch.
        copyto(self._apart(self.work[0]), self._parts["bh"][:, :UNITS, None])

        def forward_step(
            sigmoids, h_proj, reset, update, candidate, update_term, h_prev, h
        ):
            add(multiply(tanh(sigmoids, sigmoids), half, sigmoids), half, sigmoids)
            tanh(add(candidate, multiply(h_proj, reset, h_proj), candidate), candidate)
            add(
                candidate,
                multiply(update, subtract(h_prev, candidate, update_term), update_term),
                h,
            )

        return forward_step

    def _back_stepper(self):
        d_h_proj, d_reset, d_update, d_candidate, d_h_prev = self.work[:5]

        def backward_step(
            d_h, sigmoids, h_proj, reset, update, candidate, update_term, *_
        ):
            add(d_h, d_h_prev, d_h)
            d_candidate_act = subtract(d_h, multiply(d_h, update, d_h_prev), d_h)
            multiply(d_candidate_act, update_term, d_update)
            multiply(
                multiply(d_candidate_act, candidate, d_candidate),
                candidate,
                d_candidate,
            )
            multiply(
                subtract(d_candidate_act, d_candidate, d_candidate), reset, d_h_proj
            )
            multiply(subtract(d_candidate, d_h_proj, d_reset), h_proj, d_reset)

        return backward_step
