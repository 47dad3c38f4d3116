"""Temperature features for modelling heating and cooling demand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loadloom.functions.sql_text import quoted

BASE_TEMPERATURE = 18.0


def degree_days(
    temperature_col: str = "tavg", base: float | str = BASE_TEMPERATURE
) -> dict[str, Column]:
    """Compute cooling and heating degree days relative to ``base``, a number or column name. Nulls propagate."""
    temperature = quoted(temperature_col)
    base = quoted(base) if isinstance(base, str) else f"double({base!r})"
    return {
        "cdd": expr(f"if({temperature} <= {base}, 0D, {temperature} - {base})"),
        "hdd": expr(f"if({temperature} >= {base}, 0D, {base} - {temperature})"),
    }


def derive_temperature_features(
    mean_col: str = "tavg", max_col: str = "tmax", min_col: str = "tmin"
) -> dict[str, Column]:
    """Compute the squared mean temperature and the daily temperature range."""
    return {
        "tavg_sq": expr(f"{quoted(mean_col)} * {quoted(mean_col)}"),
        "temp_range": expr(f"{quoted(max_col)} - {quoted(min_col)}"),
    }
