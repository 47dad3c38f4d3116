"""Tests for the neural network computations and training logic, without Spark."""

import numpy as np
import pytest

from loadloom.neural import cells
from loadloom.neural.layers import Network, predict
from loadloom.neural.weights import ARCHITECTURES, Weights, trainable_shapes
from tests.brute_force import tensors_by_name, network_output


def random_network(architecture: str, n_features: int) -> Weights:
    rng = np.random.default_rng(0)
    flat = Weights.initial(architecture, n_features, rng).flat
    return Weights.from_flat(
        architecture, n_features, flat + rng.normal(0, 0.05, len(flat))
    )


@pytest.mark.parametrize(
    ("architecture", "count"),
    [("bilstm", 96065), ("bigru", 72833), ("cnn_lstm", 98369)],
)
def test_parameter_counts(architecture, count):
    assert Weights(architecture, 46).n_trainable == count


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_batched_outputs_match_reference_implementation(architecture):
    weights = random_network(architecture, 7)
    sequences = np.random.default_rng(1).normal(size=(70, 9, 7))
    expected = [
        network_output(tensors_by_name(weights.to_tensors()), sequence)
        for sequence in sequences
    ]
    np.testing.assert_allclose(predict(weights, sequences), expected, atol=1e-12)


@pytest.mark.parametrize("architecture", ARCHITECTURES)
def test_nan_input_propagates_only_to_its_own_sample(architecture):
    sequences = np.ones((4, 28, 3))
    sequences[1, 0, 0] = sequences[3, -1, 2] = np.nan
    assert np.isnan(predict(random_network(architecture, 3), sequences)).tolist() == [
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("architecture", ARCHITECTURES)
@pytest.mark.parametrize(
    ("batch", "steps"), [(3, 1), (2, 4), (1, 6), (3, 6), (2, 17), (2, 28)]
)
def test_gradients_match_finite_differences(architecture, batch, steps):
    rng = np.random.default_rng(2)
    weights = random_network(architecture, 5)
    sequences = rng.normal(size=(batch, steps, 5))
    targets = rng.normal(size=batch)

    def loss_and_gradient(flat):
        gradient = Weights(architecture, 5, np.float64)
        network = Network(
            Weights.from_flat(architecture, 5, flat),
            gradient,
            0.25,
            np.random.default_rng(3),
        )
        error = network.forward(sequences) - targets
        network.backward(2 * error)
        return error @ error, gradient.flat

    gradient = loss_and_gradient(weights.flat)[1]
    for name, shape in trainable_shapes(architecture, 5).items():
        delta = Weights(architecture, 5, np.float64)
        delta[name] = 1e-7 * rng.normal(size=shape)
        loss_diff = (
            loss_and_gradient(weights.flat + delta.flat)[0]
            - loss_and_gradient(weights.flat - delta.flat)[0]
        )
        assert loss_diff / 2 == pytest.approx(
            gradient @ delta.flat, rel=1e-4, abs=1e-14
        ), name


def test_gru_does_not_multiply_zero_blocks(monkeypatch):
    multiply_counts = []

    def matmul_spy(left, right, out):
        multiply_counts.append(left.size * right.shape[-1])
        return np.matmul(left, right, out)

    monkeypatch.setattr(cells, "matmul", matmul_spy)
    weights = random_network("bigru", 46)
    sequences = np.random.default_rng(1).normal(size=(32, 28, 46))
    expected = [
        network_output(tensors_by_name(weights.to_tensors()), sequence)
        for sequence in sequences
    ]
    np.testing.assert_allclose(predict(weights, sequences), expected, atol=1e-12)
    steps = {"rnn1f": 28, "rnn1b": 28, "rnn2f": 28, "rnn2b": 1}
    multiplies_per_sample = sum(
        steps.get(name.split(".")[0], 0) * weights[name].size for name in weights.shapes
    )
    assert sum(multiply_counts) == len(sequences) * multiplies_per_sample


def test_tensors_round_trip_in_any_order():
    weights = random_network("cnn_lstm", 4)
    assert np.array_equal(
        Weights.from_tensors("cnn_lstm", 4, weights.to_tensors()[::-1]).flat,
        weights.flat,
    )


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda tensors: tensors[1:], "missing"),
        (lambda tensors: tensors + tensors[:1], "repeated"),
        (
            lambda tensors: [
                tensors[0] | {"dims": tensors[0]["dims"][::-1]},
                *tensors[1:],
            ],
            "shape",
        ),
        (lambda tensors: [tensors[0] | {"weights": [0.0]}, *tensors[1:]], "shape"),
    ],
)
def test_invalid_tensors_are_rejected(damage, message):
    with pytest.raises(ValueError, match=message):
        Weights.from_tensors(
            "bilstm", 4, damage(random_network("bilstm", 4).to_tensors())
        )
