"""Tests for tree reduction of vectors. Pooled training emits one row per task."""

import numpy as np
import pytest
from loadloom.operators.reduction import sum_partitions, tree_reduce_partials, tree_sum


@pytest.fixture
def powers(spark):
    def sum_powers(batches):
        return sum(
            (np.vander(batch["id"].to_numpy(), 3).sum(0) for batch in batches),
            np.zeros(3),
        )

    return lambda n_rows, n_partitions: sum_partitions(
        spark.range(n_rows, numPartitions=n_partitions), sum_powers
    )


@pytest.mark.parametrize(
    ("fan_in", "levels", "roots"), [(2, 3, 2), (4, 1, 3), (64, 0, 11)]
)
def test_tree_sum_matches_numpy_at_any_depth(powers, capsys, fan_in, levels, roots):
    assert (
        tree_sum(powers(1000, 11), 3, fan_in).tolist()
        == np.vander(np.arange(1000), 3).sum(0).tolist()
    )
    reduced_df = tree_reduce_partials(powers(1000, 11), 3, fan_in)
    reduced_df.explain()
    assert (capsys.readouterr().out.count("Exchange"), reduced_df.count()) == (
        levels,
        roots,
    )


def test_tree_sum_returns_zeros_for_empty_input(powers):
    assert tree_sum(powers(0, 5), 3, fan_in=2).tolist() == [0, 0, 0]
