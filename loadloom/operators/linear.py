"""Linear regression of load on same-day scaled features, plus baseline forecasts.

The features are collinear (for example, the season indicators sum to one), so every fit uses the
minimum-norm solution. MLlib's solvers do not return that solution and fit only one model at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from loadloom.columns import (
    TARGET_DIFF_COL,
    DATE_COL,
    FEATURES,
    SERIES_KEYS,
    WEEK,
    ColumnNames,
)
from loadloom.functions.labels import label_at_index
from loadloom.functions.sql_text import lag_sql, quoted
from loadloom.operators.arrays import (
    list_column_to_matrix,
    pack_columns,
    build_output_schema,
)
from loadloom.operators.reduction import sum_partitions, tree_sum
from loadloom.operators.scaling import MIN_SCALE
from loadloom.operators.splits import drop_warm_up_rows
from loadloom.session import checkpoint_dataframe

SINGULAR_VALUE_CUTOFF = 1e-5


def _solve_least_squares(
    train: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return column means, scales and standardised coefficients. Columns after ``n_features`` are targets."""
    means = np.where(np.ptp(train, axis=0) > 0, train.mean(0), train[0])
    centred = train - means
    scales = centred.std(0)
    scales[scales < MIN_SCALE] = 1
    inputs, targets = np.hsplit(centred / scales, [n_features])
    coefficients = np.linalg.lstsq(inputs, targets, rcond=SINGULAR_VALUE_CUTOFF)[0]
    return means, scales, np.where(inputs.any(0)[:, None], coefficients, 0)


def fit_linear(
    labelled_df: DataFrame,
    features: ColumnNames = FEATURES,
    target: str = TARGET_DIFF_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Fit one model per series on its training rows. The target is the last entry in ``means`` and ``scales``."""

    def fit_series(train: pa.Table) -> pa.Table:
        means, scales, coefficients = _solve_least_squares(
            list_column_to_matrix(train["_values"], len(features) + 1), len(features)
        )
        model = {
            "n_train": [len(train)],
            "means": [means],
            "scales": [scales],
            "coefficients": [coefficients[:, 0]],
        }
        return pa.table({key: train[key][:1] for key in keys} | model)

    model_fields = "n_train BIGINT, means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, coefficients ARRAY<DOUBLE>"
    train_df = labelled_df.filter("split = 'train'").select(
        *keys, pack_columns([*features, target]).alias("_values")
    )
    return train_df.groupBy(*keys).applyInArrow(
        fit_series, build_output_schema(labelled_df, keys, model_fields)
    )


def list_coefficients(
    models_df: DataFrame,
    features: ColumnNames = FEATURES,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Explode the coefficients into one row per model and feature."""
    exploded_df = models_df.select(
        *keys, "n_train", posexplode("coefficients").alias("_index", "coefficient")
    )
    return exploded_df.select(
        *keys,
        label_at_index("_index", features).alias("feature"),
        "n_train",
        "coefficient",
    )


def predict_linear(
    df: DataFrame,
    models_df: DataFrame,
    features: ColumnNames = FEATURES,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``fitted``, the prediction of each series' stored model in the target's original units."""
    terms_sql = f"transform(array({quoted(*features)}), (x, i) -> (x - means[i]) / scales[i] * coefficients[i])"
    output_sql = f"aggregate({terms_sql}, 0D, (total, term) -> total + term)"
    fitted_sql = (
        f"{output_sql} * element_at(scales, -1) + element_at(means, -1) AS fitted"
    )
    return df.join(models_df, list(keys)).selectExpr(
        *map(quoted, df.columns), fitted_sql
    )


def fit_and_predict(
    labelled_df: DataFrame,
    targets: ColumnNames = (TARGET_DIFF_COL,),
    features: ColumnNames = FEATURES,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return the held-out rows, replacing the features with ``fitted_TARGET`` for each target and ``n_train``.

    Equivalent to ``fit_linear`` followed by ``predict_linear``, but computes the features only once.
    """
    passthrough_cols = [name for name in labelled_df.columns if name not in features]
    n = len(features)

    def forecast_series(table: pa.Table) -> pa.Table:
        values = list_column_to_matrix(table["_values"], n + len(targets))
        is_train = pc.equal(table["split"], "train").to_numpy()
        held_out = table.select(passthrough_cols).slice(0, 0)
        fitted = np.empty((0, len(targets)))
        if is_train.any():
            means, scales, coefficients = _solve_least_squares(values[is_train], n)
            fitted = (values[~is_train, :n] - means[:n]) / scales[
                :n
            ] @ coefficients * scales[n:] + means[n:]
            held_out = table.select(passthrough_cols).filter(~is_train)
        for target, column in zip(targets, fitted.T):
            held_out = held_out.append_column(f"fitted_{target}", pa.array(column))
        return held_out.append_column(
            "n_train", pa.array(np.full(len(held_out), is_train.sum()))
        )

    prediction_fields = ", ".join(
        [
            *(f"{quoted(f'fitted_{target}')} DOUBLE" for target in targets),
            "n_train BIGINT",
        ]
    )
    packed_df = labelled_df.select(
        *passthrough_cols, pack_columns([*features, *targets]).alias("_values")
    )
    return packed_df.groupBy(*keys).applyInArrow(
        forecast_series,
        build_output_schema(labelled_df, passthrough_cols, prediction_fields),
    )


def seasonal_naive(
    df: DataFrame, period: int = WEEK, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Add ``seasonal_naive_pred``, which is ``truth`` lagged by ``period`` rows."""
    return df.selectExpr(
        "*", f"{lag_sql('truth', period, keys)} AS seasonal_naive_pred"
    )


def persistence(df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Add ``persistence_pred``, which is ``truth`` lagged by one row."""
    return df.selectExpr("*", f"{lag_sql('truth', 1, keys)} AS persistence_pred")


def forecast_baselines(
    labelled_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return persistence, weekly naive and linear forecasts for the test days used to evaluate the networks."""
    test_df = fit_and_predict(labelled_df.filter("split <> 'val'"), keys=keys)
    return drop_warm_up_rows(
        seasonal_naive(persistence(test_df, keys), keys=keys)
    ).selectExpr(
        *map(quoted, keys),
        DATE_COL,
        "truth",
        "persistence_pred",
        "seasonal_naive_pred",
        f"prev + fitted_{TARGET_DIFF_COL} AS linear_pred",
    )


def forecast_both_targets(
    labelled_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return validation and test forecasts per ``strategy``: diff fits the differenced load, level the load itself."""
    fitted_df = drop_warm_up_rows(
        fit_and_predict(labelled_df, (TARGET_DIFF_COL, "truth"), keys=keys)
    )
    unpivot_sql = f"stack(2, 'diff', prev + fitted_{TARGET_DIFF_COL}, 'level', fitted_truth) AS (strategy, pred)"
    return fitted_df.selectExpr(
        *map(quoted, keys), DATE_COL, "split", "truth", unpivot_sql
    )


def fit_pooled_linear(
    prepared_df: DataFrame, features: ColumnNames = FEATURES
) -> dict[str, float]:
    """Fit a single set of coefficients on the scaled training rows of all series.

    Each task reduces its rows to a Gram matrix, so only small matrices are collected to the driver.
    """
    columns = [*features, "target"]

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(columns), len(columns)))
        for batch in batches:
            values = list_column_to_matrix(batch["_values"], len(columns))
            total += values.T @ values
        return total

    train_df = prepared_df.filter("split = 'train'").select(
        pack_columns(columns).alias("_values")
    )
    gram_matrix = tree_sum(
        checkpoint_dataframe(sum_partitions(train_df, compute_gram_matrix)),
        len(columns) ** 2,
    ).reshape(len(columns), -1)
    coefficients = np.linalg.lstsq(
        gram_matrix[:-1, :-1], gram_matrix[:-1, -1], rcond=SINGULAR_VALUE_CUTOFF**2
    )[0]
    return dict(zip(features, coefficients.tolist()))


def predict_pooled_linear(
    prepared_df: DataFrame, coefficients: dict[str, float]
) -> DataFrame:
    """Add ``output``, the pooled model's scaled prediction."""
    terms = (
        f"{quoted(feature)} * double('{value!r}')"
        for feature, value in coefficients.items()
    )
    return prepared_df.selectExpr("*", f"{' + '.join(terms)} AS output")
