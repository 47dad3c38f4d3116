"""Display labels and categories for codes and names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, map_from_arrays, try_element_at, when

from loadloom.columns import (
    CYCLIC_FEATURES,
    DATE_PARTS,
    DAY_FLAGS,
    TEMPERATURE_FEATURES,
    WEATHER_COLUMNS,
    ColumnNames,
)
from loadloom.functions.sql_text import quoted, format_string_literals


def map_codes_to_labels(code_col: str, labels: Mapping) -> Column:
    """Map each code to its label, returning null for unmapped codes."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), col(code_col)
    )


def label_at_index(index_col: str, labels: ColumnNames) -> Column:
    """Look up a label by its 0-based index."""
    return expr(f"array({format_string_literals(*labels)})[{quoted(index_col)}]")


def label_position(label_col: str, labels: ColumnNames) -> Column:
    """Return the 1-based position of a label in ``labels``, or null if it is not listed."""
    return expr(
        f"nullif(int(array_position(array({format_string_literals(*labels)}), {quoted(label_col)})), 0)"
    )


def feature_category(feature_col: str = "feature") -> Column:
    """Map a feature name to its category."""
    name = col(feature_col)
    return (
        when(name.rlike("^(lag|rolling|diff_lag)_"), "history")
        .when(name.isin(*WEATHER_COLUMNS, *TEMPERATURE_FEATURES), "weather")
        .when(name.isin(*DAY_FLAGS), "day_type")
        .when(name.startswith("season_"), "season")
        .when(name.isin("year", "day"), "time_id")
        .when(name.isin(*DATE_PARTS, *CYCLIC_FEATURES), "cyclic")
        .otherwise("other")
    )
