"""Date parts, seasons, day types and US federal holidays."""

from __future__ import annotations

from collections import defaultdict
from datetime import date as Date
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, expr, pi, sin, when

from loadloom.columns import DATE_COL, ColumnNames
from loadloom.functions.sql_text import quoted

MONDAY, THURSDAY, FRIDAY, SATURDAY = 0, 3, 4, 5
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_TYPES = {False: "weekday", True: "weekend"}

# US federal holidays on a fixed date: month, day, first year.
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, 1),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, 1),
    "Veterans Day": (11, 11, 1),
    "Christmas Day": (12, 25, 1),
}
# US federal holidays on a fixed weekday: month, weekday, earliest day of the month, first year.
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, MONDAY, 15, 1986),
    "Washington's Birthday": (2, MONDAY, 15, 1),
    "Memorial Day": (5, MONDAY, 25, 1),
    "Labor Day": (9, MONDAY, 1, 1),
    "Columbus Day": (10, MONDAY, 8, 1),
    "Thanksgiving Day": (11, THURSDAY, 22, 1),
}

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_date(column: str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(
        col(column).rlike(rf"\A{_DATE_PATTERN}\z"), col(column).try_cast("date")
    )


def parse_timestamp(column: str) -> Column:
    """Parse a timezone-naive timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if it is invalid."""
    return when(
        col(column).rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        col(column).try_cast("timestamp_ntz"),
    )


def calendar_parts(date_col: str = DATE_COL) -> dict[str, Column]:
    """Extract date parts. ``weekofyear`` is the ISO week, and ``dayofweek`` starts at 0 for Monday."""
    sql_functions = {
        "year": "year",
        "month": "month",
        "day": "dayofmonth",
        "dayofweek": "weekday",
        "dayofyear": "dayofyear",
        "quarter": "quarter",
        "weekofyear": "weekofyear",
    }
    return {
        name: expr(f"{function}({quoted(date_col)})")
        for name, function in sql_functions.items()
    }


def season(date_col: str = DATE_COL) -> Column:
    """Return the meteorological season: spring is March to May, and so on."""
    return expr(
        f"elt(int(month({quoted(date_col)}) % 12 DIV 3) + 1, 'winter', 'spring', 'summer', 'autumn')"
    )


def is_weekend(date_col: str = DATE_COL) -> Column:
    """Return true for Saturdays and Sundays."""
    return expr(f"weekday({quoted(date_col)}) >= {SATURDAY}")


def _get_observed_holidays() -> dict[int, list[tuple[int, int, int]]]:
    """Return every (month, day, weekday) on which a holiday is observed, grouped by the holiday's first year."""
    observed = defaultdict(list)
    for month, day, first_year in FIXED_HOLIDAYS.values():
        prev_day, next_day = (
            Date(2001, month, day) + timedelta(offset) for offset in (-1, 1)
        )
        observed[first_year] += [(month, day, weekday) for weekday in range(SATURDAY)]
        observed[first_year] += [
            (prev_day.month, prev_day.day, FRIDAY),
            (next_day.month, next_day.day, MONDAY),
        ]
    for month, weekday, earliest_day, first_year in FLOATING_HOLIDAYS.values():
        observed[first_year] += [
            (month, day, weekday) for day in range(earliest_day, earliest_day + 7)
        ]
    return observed


def is_holiday(date_col: str = DATE_COL) -> Column:
    """Return true for observed US federal holidays. Saturday holidays move to Friday, and Sunday holidays to Monday."""
    date_col = quoted(date_col)
    code_sql = f"month({date_col}) * 1000 + day({date_col}) * 10 + weekday({date_col})"
    predicates = []
    for first_year, days in _get_observed_holidays().items():
        codes = ", ".join(
            str(month * 1000 + day * 10 + weekday) for month, day, weekday in days
        )
        predicates.append(
            f"({code_sql} IN ({codes}) AND year({date_col}) >= {first_year})"
        )
    return expr(" OR ".join(predicates))


def resolve_holiday_flag(columns: ColumnNames, date_col: str = DATE_COL) -> Column:
    """Use the ``is_holiday`` column if present, otherwise fall back to the US federal holiday calendar."""
    return col("is_holiday") == 1 if "is_holiday" in columns else is_holiday(date_col)


def day_flags(
    date_col: str = DATE_COL, holiday: Column | None = None
) -> dict[str, Column]:
    """Return 0/1 flags for weekend, ``holiday`` (US federal by default) and workday (neither of the two)."""
    weekend = is_weekend(date_col)
    holiday = is_holiday(date_col) if holiday is None else holiday
    flags = {
        "is_weekend": weekend,
        "is_holiday": holiday,
        "is_workday": ~(weekend | holiday),
    }
    return {name: flag.cast("int") for name, flag in flags.items()}


def cyclic_encode(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine, so that December is adjacent to January, for example."""
    angle = 2 * pi() * value / period
    return {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}


def calendar_columns(
    date_col: str = DATE_COL, holiday: Column | None = None
) -> dict[str, Column]:
    """Return all 15 calendar attributes. With federal holidays, they depend only on the date and need no join."""
    parts = calendar_parts(date_col)
    return {
        **parts,
        "season": season(date_col),
        **day_flags(date_col, holiday),
        **cyclic_encode("month", parts["month"], 12),
        **cyclic_encode("dayofweek", parts["dayofweek"], 7),
    }
