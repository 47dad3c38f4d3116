"""Readers for the optional input tables that assign regional holidays to series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.calendar import FEDERAL_HOLIDAYS, Holidays, RegionalHolidays
from loadloom.sources.folders import Folder
from loadloom.sources.tables import validate_inputs, input_path, read_input
from loadloom.sources.workspace import Workspace

HOLIDAY_TABLES = ("series_regions", "region_holidays")


def read_holidays(spark: SparkSession, data_dir: str) -> Holidays:
    """Read ``series_regions`` and ``region_holidays``, falling back to federal holidays if neither table exists."""
    if not any(
        Folder(spark, input_path(data_dir, name)).exists() for name in HOLIDAY_TABLES
    ):
        return FEDERAL_HOLIDAYS
    validate_inputs(spark, data_dir, *HOLIDAY_TABLES)
    return RegionalHolidays(
        *(read_input(spark, data_dir, name) for name in HOLIDAY_TABLES)
    )


def read_pinned_holidays(workspace: Workspace, data_dir: str) -> Holidays:
    """Like ``read_holidays``, but raise if the holidays differ from those used to build the workspace's stages."""
    holidays = read_holidays(workspace.spark, data_dir)
    workspace.pin("holidays", holidays.describe())
    return holidays


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``daily_history`` from ``data_dir`` and flag its holidays."""
    return read_holidays(spark, data_dir).mark(
        read_input(spark, data_dir, "daily_history")
    )


def read_pinned_history(workspace: Workspace, data_dir: str) -> DataFrame:
    """Like ``read_history``, but pin the inputs in the workspace, for jobs that persist stages."""
    workspace.pin("days", {"source": "daily history"})
    return read_pinned_holidays(workspace, data_dir).mark(
        workspace.input(data_dir, "daily_history")
    )
