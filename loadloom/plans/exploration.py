"""Exploratory analysis of the daily series. Each job returns the data for one chart or finding."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import weekday

from loadloom.columns import (
    CALENDAR_YEARS,
    DATE_COL,
    HORIZON,
    MEASURES,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    WEATHER_COLUMNS,
)
from loadloom.functions.calendar import (
    DAY_NAMES,
    DAY_TYPES,
    calendar_columns,
    resolve_holiday_flag,
    is_weekend,
    season,
)
from loadloom.functions.labels import map_codes_to_labels
from loadloom.operators import (
    calendar,
    cleaning,
    density,
    distributions,
    profiles,
    ranking,
    trends,
)
from loadloom.session import run_concurrently
from loadloom.sources.holidays import read_pinned_history, read_history
from loadloom.sources.tables import read_input
from loadloom.sources.workspace import Workspace

CORRELATED_COLUMNS = (
    TOTAL_LOAD_COL,
    *WEATHER_COLUMNS,
    "is_weekend",
    "is_holiday",
    "month",
    "dayofweek",
)
PREVIEW_ROWS = 5


def _read_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "daily_history")


def _box_stats_by_season(days: DataFrame) -> DataFrame:
    return distributions.box_stats(
        days.withColumn("season", season()), TOTAL_LOAD_COL, [*SERIES_KEYS, "season"]
    )


def _box_stats_by_weekday(days: DataFrame) -> DataFrame:
    stats = distributions.box_stats(
        days.withColumn("dayofweek", weekday(DATE_COL)),
        TOTAL_LOAD_COL,
        [*SERIES_KEYS, "dayofweek"],
    )
    day_name = map_codes_to_labels("dayofweek", dict(enumerate(DAY_NAMES))).alias(
        "day_name"
    )
    return stats.select(
        *SERIES_KEYS, "dayofweek", day_name, *stats.columns[len(SERIES_KEYS) + 1 :]
    )


def _day_type_density(days: DataFrame) -> DataFrame:
    densities = density.density_profile(
        days.withColumn("day_type", is_weekend()),
        TOTAL_LOAD_COL,
        [*SERIES_KEYS, "day_type"],
    )
    return densities.withColumn("day_type", map_codes_to_labels("day_type", DAY_TYPES))


def _total_histogram(days: DataFrame) -> DataFrame:
    return distributions.histogram(days, TOTAL_LOAD_COL).drop("mean_value", "std_value")


def _correlations(days: DataFrame) -> DataFrame:
    days_with_calendar = days.withColumns(
        calendar_columns(holiday=resolve_holiday_flag(days.columns))
    )
    return profiles.correlation_matrix(days_with_calendar, CORRELATED_COLUMNS)


def _trend_line(days: DataFrame) -> DataFrame:
    return trends.moving_average(days.select(*SERIES_KEYS, DATE_COL, TOTAL_LOAD_COL))


def store_exploration(
    workspace: Workspace, days: DataFrame, years: range | None = CALENDAR_YEARS
) -> DataFrame:
    """Write the table for every exploratory chart of ``days``, and return the key findings."""
    table_builders = {
        "findings": profiles.key_findings,
        "trend_line": _trend_line,
        "monthly_profile": profiles.monthly_profile,
        "month_year_pivot": partial(profiles.month_year_pivot, years=years),
        "season_boxes": _box_stats_by_season,
        "weekday_boxes": _box_stats_by_weekday,
        "day_type_density": _day_type_density,
        "day_type_effects": profiles.day_type_effects,
        "temperature_bins": distributions.binned_mean,
        "correlations": _correlations,
        "decomposition": trends.decompose,
        "load_histogram": _total_histogram,
        "peak_valley_profile": profiles.peak_valley_profile,
    }
    write_actions = (
        partial(workspace.write, name, partial(build, days))
        for name, build in table_builders.items()
    )
    run_concurrently(workspace.spark, *write_actions)
    return workspace.read("findings")


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each series' key findings: date range, extreme days, and day-type, temperature and season effects."""
    workspace = Workspace(spark, output_dir)
    return workspace.store(
        "findings", profiles.key_findings(read_pinned_history(workspace, data_dir))
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first and last date, day count, and mean and median load."""
    return profiles.series_summary(_read_daily_history(spark, data_dir))


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with the highest and lowest load in each series."""
    return profiles.extreme_days(_read_daily_history(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per series and measure, and flag measures that are too sparse to keep."""
    return cleaning.null_profile(_read_daily_history(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every load and weather measure per series, with exact quartiles."""
    return distributions.describe(_read_daily_history(spark, data_dir), MEASURES).drop(
        "n_missing"
    )


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holidays, weekend days, workdays and missing days in each series' date range."""
    days = _read_daily_history(spark, data_dir)
    return calendar.count_span_days(days, calendar.build_covering_calendar(days))


def series_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first five days as a preview, and its last 30 as the forecast horizon."""
    days = _read_daily_history(spark, data_dir)
    head, tail = (
        ranking.get_head_or_tail(days, n_rows, edge).selectExpr(
            *SERIES_KEYS,
            f"'{edge}' AS edge",
            "edge_rank",
            DATE_COL,
            TOTAL_LOAD_COL,
            "tavg",
        )
        for edge, n_rows in (("head", PREVIEW_ROWS), ("tail", HORIZON))
    )
    return head.union(tail)


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily load per series, year and month."""
    return profiles.monthly_profile(_read_daily_history(spark, data_dir))


def season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily load per series and season."""
    return profiles.season_profile(_read_daily_history(spark, data_dir))


def month_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily load for a heat map, with months as rows and study years as columns."""
    return profiles.month_year_pivot(
        _read_daily_history(spark, data_dir), CALENDAR_YEARS
    )


def day_type_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much weekends and holidays lower each series' load."""
    return profiles.day_type_effects(read_history(spark, data_dir))


def peak_valley_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily peak-to-valley difference per series and month of the year."""
    return profiles.peak_valley_profile(_read_daily_history(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day moving average of each series."""
    return _trend_line(_read_daily_history(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series of at least two years into trend, yearly seasonal and residual components."""
    return trends.decompose(_read_daily_history(spark, data_dir))


def season_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily load per series and season."""
    return _box_stats_by_season(_read_daily_history(spark, data_dir))


def weekday_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of daily load per series and day of the week."""
    return _box_stats_by_weekday(_read_daily_history(spark, data_dir))


def weekend_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each series' daily load on weekdays and on weekends."""
    return _day_type_density(_read_daily_history(spark, data_dir))


def load_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each series' daily load with 40 equal-width bins."""
    return _total_histogram(_read_daily_history(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the load, weather and calendar columns per series."""
    return _correlations(read_history(spark, data_dir))


def temperature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean load in ten equal-width temperature bins, showing the U-shaped relationship."""
    return distributions.binned_mean(_read_daily_history(spark, data_dir))
