"""Accuracy metrics that can be updated incrementally without rescanning earlier forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadloom.columns import DATE_COL, ColumnNames
from loadloom.functions.sql_text import over_partition, quoted

# Two SQL expressions per statistic: the first aggregates raw forecasts, the second merges partial aggregates.
_AGGREGATE_EXPRS = {
    "last_date": (f"max({DATE_COL})", "max(last_date)"),
    "n_days": ("count(1)", "sum(n_days)"),
    "squared": ("sum((truth - pred) * (truth - pred))", "sum(squared)"),
    "absolute": ("sum(abs(truth - pred))", "sum(absolute)"),
    "relative": ("sum(abs(try_divide(truth - pred, truth)))", "sum(relative)"),
    "has_zero": ("bool_or(truth = 0)", "bool_or(has_zero)"),
    "lowest": ("min(truth)", "min(lowest)"),
    "highest": ("max(truth)", "max(highest)"),
    "mean": ("avg(truth)", "first(joint_mean)"),
    "spread": (
        "count(1) * var_pop(truth)",
        "sum(spread + n_days * (mean - joint_mean) * (mean - joint_mean))",
    ),
}


def _aggregate_scores(df: DataFrame, group_keys: ColumnNames, step: int) -> DataFrame:
    sums_df = df.groupBy(*group_keys).agg(
        *(expr(exprs[step]).alias(name) for name, exprs in _AGGREGATE_EXPRS.items())
    )
    return sums_df.selectExpr(
        *map(quoted, group_keys),
        "last_date",
        "n_days",
        "sqrt(squared / n_days) AS rmse",
        "absolute / n_days AS mae",
        "if(has_zero, NULL, 100 * relative / n_days) AS mape",
        "if(lowest < highest, 1 - try_divide(squared, spread), NULL) AS r2",
        f"struct({quoted(*_AGGREGATE_EXPRS)}) AS sums",
    )


def start(forecasts_df: DataFrame, group_keys: ColumnNames) -> DataFrame:
    """Compute RMSE, MAE, MAPE and R2, with mergeable state in ``sums``. ``truth`` and ``pred`` must be non-null."""
    return _aggregate_scores(forecasts_df, group_keys, step=0)


def merge_scores(scores_df: DataFrame, group_keys: ColumnNames) -> DataFrame:
    """Merge the scores of disjoint sets of forecasts into overall scores per group."""
    joint_mean_sql = f"sum(n_days * mean) {over_partition(group_keys)} / sum(n_days) {over_partition(group_keys)} AS joint_mean"
    return _aggregate_scores(
        scores_df.select(*group_keys, "sums.*").selectExpr("*", joint_mean_sql),
        group_keys,
        step=1,
    )
