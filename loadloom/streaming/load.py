"""Streaming aggregations of hourly load readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.columns import DATE_COL, SERIES_KEYS, STUDY_PERIOD, TOTAL_LOAD_COL, Period
from loadloom.functions.weather import degree_days
from loadloom.operators import rollup
from loadloom.operators.cleaning import clip_to_span_of
from loadloom.plans.ingest import stored_weather
from loadloom.session import reused
from loadloom.sources.schemas import DAILY_LOAD_SCHEMA, build_columns_ddl
from loadloom.sources.tables import stream_input
from loadloom.sources.versioned import UpsertTable
from loadloom.sources.weather_json import STATION_DAY
from loadloom.sources.workspace import Workspace
from loadloom.streaming.batches import TriggerConfig, run_stream


def _read_readings_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig, period: Period
) -> DataFrame:
    readings_df = stream_input(spark, data_dir, "hourly_load", pace.files_per_batch)
    return rollup.dated_readings(readings_df, *period).select(
        *SERIES_KEYS, DATE_COL, "load_mw"
    )


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Update each series' daily load from a stream of readings, including arbitrarily late data.

    Each micro-batch is aggregated and merged into the affected daily rows, so the stream itself is stateless.
    """
    workspace = Workspace(spark, output_dir)
    schema = f"{DAILY_LOAD_SCHEMA}, n_readings BIGINT, n_values BIGINT"
    workspace.pin_period(period)
    table = UpsertTable(
        workspace, "current_daily_load", schema, [*SERIES_KEYS, DATE_COL]
    )

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return rollup.combine_rollups(existing_df.unionByName(updates_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(rollup.daily_rollup(batch_df), merge_updates, batch_id)

    return run_stream(
        _read_readings_stream(spark, data_dir, pace, period), table, write_batch, pace
    ).drop("n_values")


def _sum_by_station(days: DataFrame, *shared: str) -> DataFrame:
    return days.groupBy(*STATION_DAY, *shared).agg(
        *(F.sum(name).alias(name) for name in ("n_readings", TOTAL_LOAD_COL))
    )


def stream_station_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Aggregate streaming readings into daily load per weather station, enriched with temperature and degree days.

    Each micro-batch is pre-aggregated per series before the metadata join, so a large series cannot skew the join.
    """
    workspace = Workspace(spark, output_dir)
    temperature_cols = ("tavg", "hdd", "cdd")
    workspace.pin_period(period)
    schema = f"station_id BIGINT, {DATE_COL} DATE, n_readings BIGINT, {build_columns_ddl('DOUBLE', [TOTAL_LOAD_COL, *temperature_cols])}"
    table = UpsertTable(workspace, "current_station_load", schema, STATION_DAY)
    series_metadata_df = workspace.input(data_dir, "load_series").filter(
        "station_id IS NOT NULL"
    )
    weather_df = (
        stored_weather(workspace, data_dir)
        .withColumns(degree_days())
        .select(*STATION_DAY, *temperature_cols)
    )

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _sum_by_station(existing_df.unionByName(updates_df), *temperature_cols)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(rollup.daily_rollup(batch_df)) as series_daily_df:
            station_daily_df = _sum_by_station(
                series_daily_df.join(series_metadata_df, list(SERIES_KEYS))
            )
            updates_df = station_daily_df.join(
                clip_to_span_of(weather_df, series_daily_df), list(STATION_DAY), "left"
            )
            table.merge(updates_df, merge_updates, batch_id)

    return run_stream(
        _read_readings_stream(spark, data_dir, pace, period), table, write_batch, pace
    )
