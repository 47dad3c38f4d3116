"""Rolling statistics over trailing windows that exclude the current row.

Spark recomputes a sliding window aggregate for every row. This module aggregates the trailing week once and
builds longer windows by merging lagged weekly statistics with the remaining rows, which halves the runtime.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loadloom.columns import (
    ROLLING_WINDOW_SIZES,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    WEEK,
    ColumnNames,
)
from loadloom.functions.sql_text import lag_sql, quoted


class _WindowStats(NamedTuple):
    """SQL expressions for the mean, sum of squared deviations, maximum and minimum of ``size`` consecutive rows."""

    size: int
    mean: str
    squares: str
    high: str
    low: str


def _row_stats(offset: int) -> _WindowStats:
    return _WindowStats(1, f"_row{offset}", "0", f"_row{offset}", f"_row{offset}")


def _week_stats(back: int) -> _WindowStats:
    return _WindowStats(
        WEEK,
        f"_week{back}.mean",
        f"_week{back}.squares",
        f"_week{back}.high",
        f"_week{back}.low",
    )


def _remainder_offsets(size: int) -> range:
    """Return the lag offsets in a window that are not covered by full weeks."""
    return range(size - size % WEEK + 1, size + 1)


def _with_merged_stats(
    df: DataFrame, output_col: str, partials: Sequence[_WindowStats]
) -> DataFrame:
    """Merge partial statistics into a struct column (Chan, Golub and LeVeque 1979); null if any value is missing."""
    total_sql = " + ".join(f"{stats.size} * {stats.mean}" for stats in partials)
    squares_sql = " + ".join(
        f"{stats.squares} + {stats.size} * ({stats.mean} - _mean) * ({stats.mean} - _mean)"
        for stats in partials
    )
    max_sql = f"greatest(NULL, {', '.join(stats.high for stats in partials)})"
    min_sql = f"least(NULL, {', '.join(stats.low for stats in partials)})"
    struct_sql = f"struct(_mean AS mean, {squares_sql} AS squares, {max_sql} AS high, {min_sql} AS low)"
    with_mean_df = df.selectExpr(
        "*", f"({total_sql}) / {sum(stats.size for stats in partials)} AS _mean"
    )
    return with_mean_df.selectExpr(
        "* EXCEPT (_mean)", f"if(_mean IS NULL, NULL, {struct_sql}) AS {output_col}"
    )


def with_rolling_stats(
    daily_df: DataFrame,
    window_sizes: Sequence[int] = ROLLING_WINDOW_SIZES,
    value: str = TOTAL_LOAD_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add the mean, sample standard deviation, max and min of each trailing window; null if any value is missing."""
    week_offsets = range(1, WEEK + 1)
    offsets = sorted(set(week_offsets).union(*map(_remainder_offsets, window_sizes)))
    df = daily_df.selectExpr(
        "*", *(f"{lag_sql(value, offset, keys)} AS _row{offset}" for offset in offsets)
    )
    df = _with_merged_stats(
        df, "_week0", [_row_stats(offset) for offset in week_offsets]
    )
    week_lags = range(1, max(window_sizes) // WEEK)
    df = df.selectExpr(
        "*",
        *(f"{lag_sql('_week0', lag * WEEK, keys)} AS _week{lag}" for lag in week_lags),
    )

    feature_exprs = []
    for size in window_sizes:
        stats_col = "_week0"
        if size != WEEK:
            stats_col = f"_last{size}"
            df = _with_merged_stats(
                df,
                stats_col,
                [
                    *map(_week_stats, range(size // WEEK)),
                    *map(_row_stats, _remainder_offsets(size)),
                ],
            )
        feature_exprs += [
            f"{stats_col}.mean AS rolling_mean_{size}",
            f"sqrt(try_divide({stats_col}.squares, {size - 1})) AS rolling_std_{size}",
            f"{stats_col}.high AS rolling_max_{size}",
            f"{stats_col}.low AS rolling_min_{size}",
        ]
    return df.selectExpr(*map(quoted, daily_df.columns), *feature_exprs)
