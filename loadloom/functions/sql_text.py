"""Spark SQL fragment builders. Wide projections use SQL strings to make one JVM call per column, not per operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode

from loadloom.columns import DATE_COL, ColumnNames

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(*names: str) -> str:
    """Format column names as a comma-separated list of backtick-quoted identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def format_string_literals(*values: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def over_date_order(keys: ColumnNames, frame: str = "") -> str:
    """Build a per-series OVER clause ordered by date. Expressions using the same window share one shuffle and sort."""
    return f"OVER (PARTITION BY {quoted(*keys)} ORDER BY {DATE_COL} {frame})"


def over_partition(keys: ColumnNames) -> str:
    """Build an unordered OVER clause partitioned by ``keys``."""
    return f"OVER (PARTITION BY {quoted(*keys)})"


def lag_sql(column: str, offset: int, keys: ColumnNames) -> str:
    """Build a SQL expression that lags a column by ``offset`` rows within each series."""
    return f"lag({quoted(column)}, {offset}) {over_date_order(keys)}"


def prevent_inlining(expr: Column) -> Column:
    """Stop Spark from inlining an expensive expression into downstream filters and re-evaluating it per reference."""
    return explode(array(expr))
