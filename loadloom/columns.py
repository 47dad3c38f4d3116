"""Column names and study constants shared by all operators."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

ColumnNames = Sequence[str]

SERIES_KEYS = ("series_id",)
DATE_COL = "cal_date"
TOTAL_LOAD_COL = "electricity_total"
TARGET_DIFF_COL = "target_diff"
MODEL_COL = "model_name"


class Period(NamedTuple):
    """An inclusive date range from ``start`` to ``end``. None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @property
    def years(self) -> range | None:
        """The calendar years the period spans, or None if either side is unbounded."""
        return (
            range(self.start.year, self.end.year + 1)
            if self.start and self.end
            else None
        )


# The metered period excluding incomplete boundary days, and the minimum year range of the calendar.
STUDY_PERIOD = Period(date(2004, 10, 2), date(2018, 8, 2))
CALENDAR_YEARS = range(2004, 2019)

WEEK = 7
SEQUENCE_LENGTH = 28
HORIZON = 30
LAGS = (1, 2, 3, 7, 14, 30)
ROLLING_WINDOW_SIZES = (7, 30)
DIFF_LAGS = (1, 7)
SEASONS = ("spring", "summer", "autumn", "winter")
BASELINES = ("persistence", "seasonal_naive", "linear")

LOAD_COLUMNS = (
    TOTAL_LOAD_COL,
    "electricity_mean",
    "electricity_max",
    "electricity_min",
)
WEATHER_COLUMNS = ("tavg", "tmax", "tmin", "prcp", "wspd", "pres", "rhum", "tsun")
FILLED_WEATHER_COLUMNS = ("tavg", "tmax", "tmin", "prcp", "wspd", "pres")
MEASURES = LOAD_COLUMNS + WEATHER_COLUMNS

DATE_PARTS = ("year", "month", "day", "dayofweek", "dayofyear", "quarter", "weekofyear")
DAY_FLAGS = ("is_weekend", "is_holiday", "is_workday")
CYCLIC_FEATURES = ("month_sin", "month_cos", "dayofweek_sin", "dayofweek_cos")

HISTORY_FEATURES = (
    *(f"lag_{lag}" for lag in LAGS),
    *(
        f"rolling_{statistic}_{size}"
        for size in ROLLING_WINDOW_SIZES
        for statistic in ("mean", "std", "max", "min")
    ),
    *(f"diff_lag_{lag}" for lag in DIFF_LAGS),
)
TEMPERATURE_FEATURES = ("cdd", "hdd", "tavg_sq", "temp_range")
SEASON_FEATURES = tuple(f"season_{season}" for season in sorted(SEASONS))

# The 46 model input features. Saved models depend on this order.
FEATURES = (
    *WEATHER_COLUMNS,
    *DATE_PARTS,
    *DAY_FLAGS,
    *CYCLIC_FEATURES,
    *HISTORY_FEATURES,
    *TEMPERATURE_FEATURES,
    *SEASON_FEATURES,
)
