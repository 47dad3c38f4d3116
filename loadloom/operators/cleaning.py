"""Enrich daily load with weather and calendar data, and handle missing values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loadloom.columns import (
    DATE_COL,
    FILLED_WEATHER_COLUMNS,
    MEASURES,
    SERIES_KEYS,
    WEATHER_COLUMNS,
    ColumnNames,
)
from loadloom.functions.sql_text import UNBOUNDED_FRAME, over_date_order, quoted

MIN_NON_NULL_RATIO = 0.5


def clip_dates(daily_df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to dates from ``start`` to ``end``, inclusive."""
    return daily_df.filter(col(DATE_COL).between(start, end))


def clip_to_span_of(daily_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter to the date range of ``reference_df``. Runs one job to collect the bounds for predicate pushdown."""
    return clip_dates(
        daily_df, *reference_df.agg(F.min(DATE_COL), F.max(DATE_COL)).first()
    )


def drop_incomplete(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all)."""
    return df.dropna(subset=list(columns or df.columns))


def select_non_null_values(
    df: DataFrame, column: str, passthrough_cols: ColumnNames
) -> DataFrame:
    """Select ``passthrough_cols`` and ``column`` aliased as ``_value``, dropping rows where it is null."""
    return df.selectExpr(
        *map(quoted, passthrough_cols), f"{quoted(column)} AS _value"
    ).filter("_value IS NOT NULL")


def enrich_daily_load(
    daily_load_df: DataFrame,
    registry_df: DataFrame,
    weather_df: DataFrame,
    calendar_df: DataFrame,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Left join daily load to each series' station weather and to the calendar, preserving all load rows.

    The weather join key includes the date, which limits skew when one station serves many series. Spark
    broadcasts a side only if its measured size allows it.
    """
    return (
        daily_load_df.join(registry_df.select(*keys, "station_id"), list(keys), "left")
        .join(
            weather_df.select("station_id", DATE_COL, *WEATHER_COLUMNS),
            ["station_id", DATE_COL],
            "left",
        )
        .join(calendar_df, DATE_COL, "left")
        .selectExpr(
            *map(
                quoted,
                (
                    *daily_load_df.columns,
                    *WEATHER_COLUMNS,
                    *calendar_df.drop(DATE_COL).columns,
                ),
            )
        )
    )


def fill_gaps(
    daily_df: DataFrame,
    columns: ColumnNames = FILLED_WEATHER_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Forward-fill nulls within each series, and backfill leading nulls with its first non-null value."""
    running_window = over_date_order(keys, "ROWS UNBOUNDED PRECEDING")
    series_window = over_date_order(keys, UNBOUNDED_FRAME)
    return daily_df.withColumns(
        {
            name: expr(
                f"coalesce(last({quoted(name)}, true) {running_window}, first({quoted(name)}, true) {series_window})"
            )
            for name in columns
        }
    )


def _meets_non_null_threshold(
    non_null_count_sql: str, row_count_sql: str, share: float
) -> str:
    return f"{non_null_count_sql} >= floor({row_count_sql} * double({share!r}))"


def blank_sparse_columns(
    daily_df: DataFrame,
    columns: ColumnNames = MEASURES,
    share: float = MIN_NON_NULL_RATIO,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Null out a column for each series where its non-null count is below ``share`` of the rows, rounded down."""
    series_window = over_date_order(keys, UNBOUNDED_FRAME)
    column_exprs = {}
    for name in columns:
        keep_condition = _meets_non_null_threshold(
            f"count({quoted(name)}) {series_window}", f"count(1) {series_window}", share
        )
        column_exprs[name] = expr(f"if({keep_condition}, {quoted(name)}, NULL)")
    return daily_df.withColumns(column_exprs)


def drop_sparse_columns(df: DataFrame, share: float = MIN_NON_NULL_RATIO) -> DataFrame:
    """Drop columns below the non-null threshold over the whole table. Runs one job to compute the counts."""
    sparse_columns_df = null_profile(df, df.columns, keys=(), share=share).filter(
        "is_kept = 0"
    )
    return df.drop(
        *(row.column_name for row in sparse_columns_df.take(len(df.columns)))
    )


def zero_fill_all_null_columns(
    daily_df: DataFrame,
    columns: ColumnNames = WEATHER_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Fill a column with 0 in series where it is entirely null, so that it does not make their rows incomplete."""
    series_window = over_date_order(keys, UNBOUNDED_FRAME)
    return daily_df.withColumns(
        {
            name: expr(
                f"if(count({quoted(name)}) {series_window} = 0, 0D, {quoted(name)})"
            )
            for name in columns
        }
    )


def null_profile(
    df: DataFrame,
    columns: ColumnNames = MEASURES,
    keys: ColumnNames = SERIES_KEYS,
    only_missing: bool = False,
    share: float = MIN_NON_NULL_RATIO,
) -> DataFrame:
    """Return the row count, null count and whether the non-null threshold is met, per series and column."""
    counts_df = df.groupBy(*keys).agg(
        expr("count(1) AS _rows"),
        *(expr(f"count({quoted(name)}) AS {quoted(name)}") for name in columns),
    )
    profile_df = counts_df.unpivot(
        [*keys, "_rows"], None, "column_name", "_values"
    ).selectExpr(
        *map(quoted, keys),
        "column_name",
        "_rows AS n_rows",
        "_rows - _values AS n_missing",
        f"int({_meets_non_null_threshold('_values', '_rows', share)}) AS is_kept",
    )
    return profile_df.filter("n_missing > 0") if only_missing else profile_df
