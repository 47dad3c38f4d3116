"""Tests that sketches stay within their error bounds and that skew handling does not change results."""

import re

import numpy as np
import pandas as pd
import pytest
from loadloom.operators.skew import exact_median, join_group_stats
from loadloom.plans import readings
from tests.compare import assert_same_rows


def assert_quantiles(row, values, probabilities: dict[str, float]) -> None:
    for column, probability in probabilities.items():
        assert (values < row[column]).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row[column]).sum() >= (probability - 0.001) * len(values) - 1


def assert_density(curve: pd.DataFrame, values: np.ndarray) -> None:
    curve = curve.sort_values("point")
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * bandwidth, values.max() + 2 * bandwidth, 100)
    exact_kde = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
    np.testing.assert_allclose(
        curve.density, exact_kde, rtol=0, atol=0.005 * exact_kde.max()
    )


def test_median_is_exact_with_low_sketch_accuracy(spark):
    rng = np.random.default_rng(2)
    groups = [rng.normal(size=size) for size in (1, 2, 3, 50, 51, 52, 999, 20_000)]
    groups += [
        np.repeat([1.0, 9.0], 3000),
        np.r_[np.full(5000, 4.0), rng.normal(4, 1, 10_000)],
    ]
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": values}) for key, values in enumerate(groups)
    )
    medians_df = exact_median(
        spark.createDataFrame(pdf).repartition(7), "value", ["key"], accuracy=50
    )
    assert_same_rows(
        medians_df,
        pdf.groupby("key").value.median().rename("median").reset_index(),
        rel=1e-15,
    )


@pytest.mark.parametrize("broadcast_groups", [2, 100])
def test_join_group_stats_matches_plain_join_with_or_without_full_broadcast(
    spark, broadcast_groups
):
    df = spark.range(900).selectExpr("id", "if(id < 300, 0, id % 20) AS key")
    stats_df = df.groupBy("key").count()
    assert_same_rows(
        join_group_stats(df, stats_df, ["key"], "count", broadcast_groups),
        df.join(stats_df, "key"),
    )
