"""Forecast errors, accuracy metrics and other statistics. Undefined results are null, never NaN or an exception."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loadloom.functions.sql_text import quoted


def forecast_errors(truth: str = "truth", pred: str = "pred") -> dict[str, Column]:
    """Return the residual (positive when the forecast is too low) and the absolute percentage error."""
    residual = f"({quoted(truth)} - {quoted(pred)})"
    return {
        "residual": expr(residual),
        "abs_pct_error": expr(f"abs(try_divide({residual}, {quoted(truth)})) * 100"),
    }


def accuracy_metrics(truth: str = "truth", pred: str = "pred") -> list[Column]:
    """Return aggregate expressions for n_days, rmse, mae, mape and r2 over rows where both values are non-null.

    mape is null if any actual value is 0, and r2 is null if the actual values are constant.
    """
    error = f"({quoted(truth)} - {quoted(pred)})"
    truth = f"if({quoted(pred)} IS NULL, NULL, {quoted(truth)})"
    mse = f"avg({error} * {error})"
    return [
        expr(f"count{error} AS n_days"),
        expr(f"sqrt({mse}) AS rmse"),
        expr(f"avg(abs{error}) AS mae"),
        expr(
            f"if(bool_or({truth} = 0), NULL, 100 * avg(abs(try_divide({error}, {truth})))) AS mape"
        ),
        expr(
            f"if(min({truth}) < max({truth}), 1 - try_divide({mse}, var_pop({truth})), NULL) AS r2"
        ),
    ]


def pearson_correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant across them."""
    x = f"if({quoted(y_col)} IS NULL, NULL, {quoted(x_col)})"
    y = f"if({quoted(x_col)} IS NULL, NULL, {quoted(y_col)})"
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(f"if(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL)")


def percent_below(value_col: str, baseline_col: str) -> Column:
    """Return the percentage decrease from ``baseline_col`` to ``value_col``."""
    return expr(
        f"try_divide(100 * ({quoted(baseline_col)} - {quoted(value_col)}), {quoted(baseline_col)})"
    )
