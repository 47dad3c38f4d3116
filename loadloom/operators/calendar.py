"""Calendar dimension tables and holiday flags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, isnotnull, isnull, lit, when

from loadloom.columns import (
    CALENDAR_YEARS,
    DATE_COL,
    DAY_FLAGS,
    SERIES_KEYS,
    ColumnNames,
)
from loadloom.functions.calendar import calendar_columns, day_flags, is_holiday
from loadloom.functions.sql_text import over_date_order, quoted


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start), col("id").cast("int")).alias(DATE_COL)
    )


def build_calendar(spark: SparkSession, years: range = CALENDAR_YEARS) -> DataFrame:
    """Build a table of every date in ``years`` with its calendar attributes."""
    return date_spine(spark, date(years[0], 1, 1), date(years[-1], 12, 31)).withColumns(
        calendar_columns()
    )


def build_covering_calendar(
    daily_df: DataFrame,
    years: range | None = CALENDAR_YEARS,
    group_cols: ColumnNames = (),
) -> DataFrame:
    """Build a calendar of whole years per group, covering its dates in ``daily_df`` and ``years``, if given."""
    first_year, last_year = (years[0], years[-1]) if years else ("NULL", "NULL")
    years_df = daily_df.groupBy(*group_cols).agg(
        expr(
            f"sequence(least(year(min({DATE_COL})), {first_year}), greatest(year(max({DATE_COL})), {last_year})) AS _years"
        )
    )
    days_of_year_sql = "sequence(unix_date(make_date(_year, 1, 1)), unix_date(make_date(_year, 12, 31)))"
    return (
        years_df.selectExpr("*", "explode(_years) AS _year")
        .selectExpr("*", f"explode({days_of_year_sql}) AS _day")
        .selectExpr(
            *map(quoted, group_cols), f"date_from_unix_date(_day) AS {DATE_COL}"
        )
        .withColumns(calendar_columns())
    )


def us_federal_holidays(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return the observed US federal holidays from ``start`` to ``end``."""
    return date_spine(spark, start, end).filter(is_holiday())


def flag_holidays(
    daily_df: DataFrame, holidays_df: DataFrame, join_keys: ColumnNames = ()
) -> DataFrame:
    """Set the three day flags by joining a holiday table on the date and any additional ``join_keys``.

    Holiday dates are deduplicated. A weekend holiday is flagged as both holiday and weekend; a workday is neither.
    """
    lookup_df = holidays_df.select(
        *join_keys, DATE_COL, lit(True).alias("_listed")
    ).distinct()
    flagged_df = daily_df.join(lookup_df, [*join_keys, DATE_COL], "left").withColumns(
        day_flags(holiday=isnotnull("_listed"))
    )
    return flagged_df.selectExpr(
        *map(quoted, dict.fromkeys([*daily_df.columns, *DAY_FLAGS]))
    )


class Holidays:
    """Holiday rules for each series. The base class applies US federal holidays to all series."""

    def mark(self, daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
        """Add any holiday columns that features and profiles need. This is a no-op for the federal rule."""
        return daily_df

    def describe(self) -> dict:
        """Return a fingerprint that identifies this holiday configuration."""
        return {"rule": "federal"}


FEDERAL_HOLIDAYS = Holidays()


class RegionalHolidays(Holidays):
    """Regional holiday rules: ``regions`` maps series to a ``region``, and ``dates`` lists each region's holidays.

    A series with no region falls back to federal holidays. A series with several uses the first alphabetically.
    """

    def __init__(self, regions: DataFrame, dates: DataFrame):
        self.regions = regions
        self.dates = dates.select("region", DATE_COL)

    def with_region(self, df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
        """Add each row's ``region``."""
        return df.join(
            self.regions.groupBy(*keys).agg(F.min("region").alias("region")),
            list(keys),
            "left",
        )

    def mark(self, daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
        """Set the three day flags. The join key includes the date, which limits skew from large regions."""
        flagged_df = flag_holidays(
            self.with_region(daily_df, keys), self.dates, ["region"]
        )
        holiday_flag = when(isnull("region"), is_holiday()).otherwise(
            col("is_holiday") == 1
        )
        columns = dict.fromkeys([*daily_df.columns, *DAY_FLAGS])
        return flagged_df.withColumns(day_flags(holiday=holiday_flag)).selectExpr(
            *map(quoted, columns)
        )

    def calendars(
        self, daily_df: DataFrame, keys: ColumnNames = SERIES_KEYS
    ) -> DataFrame:
        """Build a calendar per region, covering the whole years that its series span in ``daily_df``."""
        regional_df = self.with_region(daily_df, keys).filter("region IS NOT NULL")
        return flag_holidays(
            build_covering_calendar(regional_df, None, ["region"]),
            self.dates,
            ["region"],
        )

    def describe(self) -> dict:
        def checksum(df: DataFrame) -> int | None:
            return df.distinct().selectExpr("bit_xor(xxhash64(*))").first()[0]

        return {
            "rule": "regional",
            "regions": checksum(self.regions),
            "dates": checksum(self.dates),
        }


def count_day_types(calendar_df: DataFrame) -> DataFrame:
    """Return a single row with the counts of days, holidays and weekend days."""
    return calendar_df.selectExpr(
        "count(1) AS n_days",
        "sum(is_holiday) AS n_holidays",
        "sum(is_weekend) AS n_weekend_days",
    )


def count_span_days(
    daily_df: DataFrame, calendar_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Count the days of each type, and the missing days, between each series' first and last dates.

    Each date range is split by year, and each segment's count is the difference of two calendar running totals.
    """
    date_ranges_df = daily_df.groupBy(*keys).agg(
        expr(f"min({DATE_COL}) AS first_date"),
        expr(f"max({DATE_COL}) AS last_date"),
        expr("count(1) AS n_rows"),
    )
    segments_df = date_ranges_df.selectExpr(
        "*", "explode(sequence(year(first_date), year(last_date))) AS _year"
    ).selectExpr(
        "*",
        "greatest(first_date, make_date(_year, 1, 1)) AS _start",
        "least(last_date, make_date(_year, 12, 31)) AS _end",
    )
    ytd_window = over_date_order(["year"], "ROWS UNBOUNDED PRECEDING")
    running_totals_df = calendar_df.selectExpr(
        "*",
        f"sum(is_holiday) {ytd_window} AS _holidays",
        f"sum(is_weekend) {ytd_window} AS _weekend",
    )
    prior_totals_df = running_totals_df.selectExpr(
        f"{DATE_COL} AS _start",
        "_holidays - is_holiday AS _holidays_before",
        "_weekend - is_weekend AS _weekend_before",
    )
    return (
        segments_df.join(prior_totals_df, "_start")
        .join(
            running_totals_df.selectExpr(
                f"{DATE_COL} AS _end", "_holidays", "_weekend"
            ),
            "_end",
        )
        .groupBy(*date_ranges_df.columns)
        .agg(
            expr("sum(datediff(_end, _start) + 1) AS n_days"),
            expr("sum(_holidays - _holidays_before) AS n_holidays"),
            expr("sum(_weekend - _weekend_before) AS n_weekend_days"),
        )
        .selectExpr(
            "* EXCEPT (n_rows)",
            "n_days - n_holidays - n_weekend_days AS n_workdays",
            "n_days - n_rows AS n_absent",
        )
    )
