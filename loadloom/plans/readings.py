"""Data quality checks, repairs and summaries of raw hourly readings, where a series can be arbitrarily large."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import CALENDAR_YEARS, SERIES_KEYS, STUDY_PERIOD, Period
from loadloom.functions.calendar import DAY_TYPES, is_weekend
from loadloom.functions.labels import map_codes_to_labels
from loadloom.operators import density, distributions, repair, rollup
from loadloom.session import run_concurrently
from loadloom.sources.tables import read_input
from loadloom.sources.workspace import Workspace

STUDY_YEARS = Period(date(CALENDAR_YEARS[0], 1, 1), date(CALENDAR_YEARS[-1], 12, 31))


def incomplete_days(
    spark: SparkSession, data_dir: str, period: Period = STUDY_YEARS
) -> DataFrame:
    """List the meter days whose totals are unreliable because of missing, duplicate or null hourly readings."""
    return rollup.find_incomplete_days(
        rollup.dated_readings(read_input(spark, data_dir, "hourly_load"), *period)
    )


def meter_reading_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Deduplicate and gap-fill raw readings into one hourly series per meter, so that daily totals are reliable.

    An hour with multiple readings takes the mean of the latest-arriving distinct loads. An hour without a load is
    forward-filled from the last measurement, ``age_hours`` earlier. Writes the repaired readings with the columns of
    ``hourly_load``, their daily rollup, a per-meter report, and the invalid and superseded rows with their reasons.
    """
    workspace = Workspace(spark, output_dir)
    workspace.pin_period(period)
    checked_df = repair.validate_readings(
        workspace.input(data_dir, "hourly_load"), period
    )
    valid_df = checked_df.filter("reason IS NULL")
    meter_hours = workspace.store(
        "measured_hours", repair.aggregate_meter_hours(valid_df)
    )
    conflicts = workspace.store(
        "contested_readings",
        lambda: repair.find_conflicting_readings(valid_df, meter_hours),
    )
    repaired_df = workspace.store(
        "repaired_readings",
        repair.fill_missing_hours(
            repair.resolve_hourly_conflicts(meter_hours, conflicts)
        ),
    )
    rejected_df = (
        checked_df.union(conflicts).filter("reason IS NOT NULL").drop("hour_no")
    )
    run_concurrently(
        spark,
        lambda: workspace.write("readings_set_aside", rejected_df),
        lambda: workspace.write(
            "repair_report", repair.summarise_repairs(repaired_df), "csv"
        ),
        lambda: workspace.write(
            "repaired_daily_load",
            rollup.daily_rollup(rollup.dated_readings(repaired_df, *period)),
        ),
    )
    return repaired_df.selectExpr(
        *rollup.METER, "ts AS hour_start", "load_mw", "age_hours"
    )


def system_daily_load(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Sum all meters into one system load curve, and return its daily energy, coincident peak and valley."""
    return rollup.system_load(
        rollup.dated_readings(read_input(spark, data_dir, "hourly_load"), *period)
    )


def approx_reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each series' raw hourly load, with approximate quartiles."""
    readings = read_input(spark, data_dir, "hourly_load")
    return distributions.describe(readings, ["load_mw"], exact=False).drop(
        "column_name"
    )


def approx_reading_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density of each series' hourly load on weekdays and on weekends."""
    readings = read_input(spark, data_dir, "hourly_load").filter("ts IS NOT NULL")
    readings_with_day_type = readings.withColumn("day_type", is_weekend("ts"))
    densities = density.approx_density_profile(
        readings_with_day_type, "load_mw", [*SERIES_KEYS, "day_type"]
    )
    return densities.withColumn("day_type", map_codes_to_labels("day_type", DAY_TYPES))
