"""Lag and rolling features per series. Offsets count rows, not days, and always exclude the current row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_add, date_sub, expr

from loadloom.columns import (
    TARGET_DIFF_COL,
    DATE_COL,
    DIFF_LAGS,
    HISTORY_FEATURES,
    LAGS,
    ROLLING_WINDOW_SIZES,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    ColumnNames,
)
from loadloom.functions.sql_text import lag_sql, quoted
from loadloom.operators.ranking import get_head_or_tail
from loadloom.operators.rolling import with_rolling_stats

MAX_LOOKBACK = max(*LAGS, *ROLLING_WINDOW_SIZES)


def with_target_diff(
    daily_df: DataFrame,
    value_col: str = TOTAL_LOAD_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``target_diff``, the difference from the previous row."""
    return daily_df.selectExpr(
        "*", f"{quoted(value_col)} - {lag_sql(value_col, 1, keys)} AS {TARGET_DIFF_COL}"
    )


def with_lags(
    daily_df: DataFrame,
    offsets: Sequence[int] = LAGS,
    value_col: str = TOTAL_LOAD_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``lag_k``, the value k rows earlier."""
    return daily_df.selectExpr(
        "*", *(f"{lag_sql(value_col, k, keys)} AS lag_{k}" for k in offsets)
    )


def with_diff_lags(
    daily_df: DataFrame,
    offsets: Sequence[int] = DIFF_LAGS,
    value_col: str = TOTAL_LOAD_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``diff_lag_k``, the first difference k rows earlier."""
    diff_exprs = (
        f"{lag_sql(value_col, k, keys)} - {lag_sql(value_col, k + 1, keys)} AS diff_lag_{k}"
        for k in offsets
    )
    return daily_df.selectExpr("*", *diff_exprs)


def with_history_features(
    daily_df: DataFrame,
    value_col: str = TOTAL_LOAD_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``target_diff`` and all 16 history features, with one shuffle and one sort."""
    lagged_df = with_diff_lags(
        with_lags(with_target_diff(daily_df, value_col, keys), LAGS, value_col, keys),
        DIFF_LAGS,
        value_col,
        keys,
    )
    return with_rolling_stats(lagged_df, value=value_col, keys=keys).selectExpr(
        *map(quoted, daily_df.columns), TARGET_DIFF_COL, *HISTORY_FEATURES
    )


def extend_tail_with_future_days(
    daily_df: DataFrame,
    lookback: int,
    horizon: int,
    measures: ColumnNames,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return each series' last ``lookback`` rows (``lead_step`` 0) and next ``horizon`` days with null ``measures``."""
    steps_df = get_head_or_tail(daily_df, lookback, keys=keys).selectExpr(
        "* EXCEPT (edge_rank)",
        f"explode(sequence(0, if(edge_rank = 1, {horizon}, 0))) AS lead_step",
    )
    measure_exprs = {
        name: expr(f"if(lead_step = 0, {quoted(name)}, NULL)") for name in measures
    }
    return steps_df.withColumns(
        measure_exprs | {DATE_COL: date_add(DATE_COL, "lead_step")}
    )


def build_next_day_history_features(
    daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return one row per series with its ``last_date`` and the history features for the following day."""
    extended_df = with_history_features(
        extend_tail_with_future_days(daily_df, MAX_LOOKBACK, 1, [TOTAL_LOAD_COL], keys),
        keys=keys,
    )
    next_day_df = extended_df.filter("lead_step = 1").withColumn(
        "last_date", date_sub(DATE_COL, 1)
    )
    return next_day_df.drop("lead_step", DATE_COL, TOTAL_LOAD_COL, TARGET_DIFF_COL)
