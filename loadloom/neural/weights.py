"""Tensor names, shapes and initial values for each architecture."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np

ARCHITECTURES = ("bilstm", "bigru", "cnn_lstm")
HIDDEN_UNITS = 48
DENSE_UNITS = 32
CONV_CHANNELS = 32
CONV_WIDTH = 3


def trainable_shapes(architecture: str, n_features: int) -> dict[str, tuple[int, ...]]:
    """Return the shape of each trainable tensor, keyed by name."""
    if architecture not in ARCHITECTURES:
        raise ValueError(
            f"unknown architecture {architecture!r}; choose from {ARCHITECTURES}"
        )
    shapes, input_size = {}, n_features
    if architecture == "cnn_lstm":
        for block in (1, 2):
            shapes[f"conv{block}.w"] = (CONV_CHANNELS, input_size, CONV_WIDTH)
            for name in (f"conv{block}.b", f"norm{block}.gain", f"norm{block}.shift"):
                shapes[name] = (CONV_CHANNELS,)
            input_size = CONV_CHANNELS
    gate_units = (3 if architecture == "bigru" else 4) * HIDDEN_UNITS
    for layer in (1, 2):
        for name in (f"rnn{layer}f", f"rnn{layer}b"):
            shapes |= {
                f"{name}.wx": (gate_units, input_size),
                f"{name}.wh": (gate_units, HIDDEN_UNITS),
            }
            shapes |= {f"{name}.bx": (gate_units,), f"{name}.bh": (gate_units,)}
        input_size = 2 * HIDDEN_UNITS
    shapes |= {"dense1.w": (DENSE_UNITS, input_size), "dense1.b": (DENSE_UNITS,)}
    return shapes | {"dense2.w": (1, DENSE_UNITS), "dense2.b": (1,)}


class Weights:
    """A network's tensors as named views of one flat vector, with trainable tensors first."""

    def __init__(self, architecture: str, n_features: int, dtype: type = np.float32):
        self.architecture = architecture
        self.n_features = n_features
        shapes = trainable_shapes(architecture, n_features)
        self.n_trainable = sum(map(math.prod, shapes.values()))
        if architecture == "cnn_lstm":
            shapes |= dict.fromkeys(
                ("norm1.mean", "norm1.var", "norm2.mean", "norm2.var"), (CONV_CHANNELS,)
            )
        self.shapes, self._spans, offset = shapes, {}, 0
        for name, shape in shapes.items():
            self._spans[name] = slice(offset, offset + math.prod(shape))
            offset = self._spans[name].stop
        self.flat = np.zeros(offset, dtype)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.flat[self._spans[name]].reshape(self.shapes[name])

    def __setitem__(self, name: str, values: np.ndarray) -> None:
        self.flat[self._spans[name]].reshape(np.shape(values))[...] = values

    @classmethod
    def initial(
        cls, architecture: str, n_features: int, rng: np.random.Generator
    ) -> Weights:
        """Initialise weights uniformly within +/- 1/sqrt(fan_in), and batch normalisation to the identity."""
        weights = cls(architecture, n_features)
        for name, shape in weights.shapes.items():
            layer, suffix = name.split(".")
            if layer.startswith("norm"):
                weights[name] = np.full(shape, suffix in ("gain", "var"))
            else:
                fan_in = (
                    HIDDEN_UNITS
                    if layer.startswith("rnn")
                    else math.prod(weights.shapes[f"{layer}.w"][1:])
                )
                weights[name] = rng.uniform(-1, 1, shape) / math.sqrt(fan_in)
        return weights

    @classmethod
    def from_flat(cls, architecture: str, n_features: int, flat: np.ndarray) -> Weights:
        """Create weights by copying the given ``flat`` vector."""
        weights = cls(architecture, n_features, flat.dtype)
        weights.flat[:] = flat
        return weights

    @classmethod
    def from_tensors(
        cls, architecture: str, n_features: int, tensors: Iterable[Mapping]
    ) -> Weights:
        """Load ``tensor, dims, weights`` records, raising ValueError if they do not match the architecture."""
        weights = cls(architecture, n_features, np.float64)
        remaining_shapes = dict(weights.shapes)
        for record in tensors:
            name = record["tensor"]
            dims = tuple(record["dims"])
            if name not in remaining_shapes:
                raise ValueError(
                    f"{architecture}: unexpected or repeated tensor {name}"
                )
            if dims != remaining_shapes.pop(name) or len(
                record["weights"]
            ) != math.prod(dims):
                raise ValueError(
                    f"{architecture}: tensor {name} must have shape {weights.shapes[name]}"
                )
            weights[name] = record["weights"]
        if remaining_shapes:
            raise ValueError(
                f"{architecture}: missing tensors {sorted(remaining_shapes)}"
            )
        return weights

    def to_tensors(self) -> list[dict]:
        """Serialise the tensors as row-major records, the storage format for all networks."""
        return [
            {"tensor": name, "dims": list(shape), "weights": self[name].ravel()}
            for name, shape in self.shapes.items()
        ]
