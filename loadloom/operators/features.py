"""Feature engineering: weather, calendar, load history, derived temperature and season features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, collect_set, concat, count, expr, lit

from loadloom.columns import (
    TARGET_DIFF_COL,
    DATE_COL,
    FEATURES,
    LOAD_COLUMNS,
    MEASURES,
    SEASONS,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    ColumnNames,
)
from loadloom.functions.calendar import calendar_columns, resolve_holiday_flag, season
from loadloom.functions.sql_text import quoted, format_string_literals
from loadloom.functions.weather import degree_days, derive_temperature_features
from loadloom.operators.cleaning import drop_incomplete
from loadloom.operators.history import MAX_LOOKBACK, with_history_features

NON_FEATURE_COLUMNS = (
    DATE_COL,
    *LOAD_COLUMNS,
    TARGET_DIFF_COL,
    "split",
    "split_row",
    "fold",
    "row_no",
    "target",
    "prev",
    "truth",
)
MAX_ONE_HOT_LEVELS = 1000


def select_features(
    df: DataFrame,
    exclude: ColumnNames = NON_FEATURE_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Select the feature columns in their existing order. Excluded columns that do not exist are ignored."""
    return df.drop(*keys, *exclude)


def one_hot_encode(
    df: DataFrame, column: str, levels: ColumnNames | None = None
) -> DataFrame:
    """Replace a string column with one 0/1 column per level, alphabetically. Levels default to its distinct values."""
    if levels is None:
        levels = [
            row[0]
            for row in df.select(column)
            .dropna()
            .distinct()
            .take(MAX_ONE_HOT_LEVELS + 1)
        ]
        if len(levels) > MAX_ONE_HOT_LEVELS:
            raise ValueError(
                f"{column} has more than {MAX_ONE_HOT_LEVELS} levels; name the ones to encode"
            )
    indicators = {
        f"{column}_{level}": expr(
            f"int({quoted(column)} <=> {format_string_literals(level)})"
        )
        for level in sorted(levels)
    }
    return df.withColumns(indicators).drop(column)


def with_day_features(daily_df: DataFrame) -> DataFrame:
    """Add features derived only from each row's date and weather. An existing ``is_holiday`` is preserved."""
    calendar_exprs = calendar_columns(holiday=resolve_holiday_flag(daily_df.columns))
    return one_hot_encode(
        daily_df.withColumns(
            calendar_exprs | degree_days() | derive_temperature_features()
        ),
        "season",
        SEASONS,
    )


def with_features(daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Add all features and ``target_diff`` to every row, leaving nulls where an input is missing."""
    return with_day_features(with_history_features(daily_df, keys=keys))


def filter_complete_days(
    daily_df: DataFrame,
    keys: ColumnNames = SERIES_KEYS,
    measures: ColumnNames = MEASURES,
) -> DataFrame:
    """Keep rows with every measure and a full lookback window. History features are computed before filtering."""
    return drop_incomplete(
        with_history_features(daily_df, keys=keys),
        [*measures, f"rolling_mean_{MAX_LOOKBACK}"],
    )


def build_feature_frame(
    daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return the total load, ``target_diff`` and the 46 features for every complete day."""
    return with_day_features(filter_complete_days(daily_df, keys)).selectExpr(
        *map(quoted, keys), DATE_COL, TOTAL_LOAD_COL, TARGET_DIFF_COL, *FEATURES
    )


def list_basic_features(
    daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return ``n_days`` and the ``features`` list per series, excluding lagged differences and unobserved seasons."""
    common_features = [
        name for name in FEATURES if not name.startswith(("diff_lag_", "season_"))
    ]
    season_features = array_sort(collect_set(concat(lit("season_"), season())))
    return daily_df.groupBy(*keys).agg(
        count("*").alias("n_days"),
        concat(
            expr(f"array({format_string_literals(*common_features)})"), season_features
        ).alias("features"),
    )
