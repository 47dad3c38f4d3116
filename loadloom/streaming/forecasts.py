"""Streaming jobs that incrementally update features, forecasts and forecast scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.columns import (
    DATE_COL,
    HISTORY_FEATURES,
    MODEL_COL,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    WEATHER_COLUMNS,
)
from loadloom.operators import horizon, running_scores
from loadloom.operators.evaluation import filter_scorable_forecasts
from loadloom.operators.history import MAX_LOOKBACK, build_next_day_history_features
from loadloom.plans.scoring import stored_lstm
from loadloom.session import reused
from loadloom.sources.holidays import read_holidays
from loadloom.sources.schemas import build_columns_ddl
from loadloom.sources.tables import read_input, stream_input
from loadloom.sources.versioned import AppendTable, UpsertTable, months_of
from loadloom.sources.workspace import Workspace
from loadloom.streaming.batches import TriggerConfig, run_stream
from loadloom.streaming.recent_days import track_recent_days


def stream_history_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each series' next-day lag and rolling features from a stream of daily records."""
    workspace = Workspace(spark, output_dir)
    schema = f"series_id BIGINT, last_date DATE, n_days BIGINT, {build_columns_ddl('DOUBLE', HISTORY_FEATURES)}"
    table = UpsertTable(workspace, "next_day_features", schema, SERIES_KEYS)
    recent_days_df = track_recent_days(
        stream_input(spark, data_dir, "daily_history", pace.files_per_batch),
        MAX_LOOKBACK,
        [TOTAL_LOAD_COL],
    )
    return run_stream(
        recent_days_df,
        table,
        lambda batch_df, batch_id: table.write(
            build_next_day_history_features(batch_df), batch_id
        ),
        pace,
    )


def stream_next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert a day-ahead forecast from the stored LSTM whenever a series receives daily records.

    Scalers are loaded from ``output_dir``; the first run fits them on the available history.
    """
    workspace = Workspace(spark, output_dir)
    schema = f"series_id BIGINT, {DATE_COL} DATE, prev DOUBLE, pred DOUBLE"
    table = UpsertTable(workspace, "next_day_forecasts", schema, SERIES_KEYS)
    holidays = read_holidays(spark, data_dir)
    forecaster = stored_lstm(
        workspace, data_dir, holidays.mark(read_input(spark, data_dir, "daily_history"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            horizon.forecast_ahead(batch_df, forecaster, horizon=1, holidays=holidays),
            batch_id,
        )

    history_df = stream_input(spark, data_dir, "daily_history", pace.files_per_batch)
    return run_stream(
        track_recent_days(
            history_df, forecaster.reach, [TOTAL_LOAD_COL, *WEATHER_COLUMNS]
        ),
        table,
        write_batch,
        pace,
    )


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the scores per series, model and stage as forecasts are logged, ignoring duplicates.

    Each micro-batch is anti-joined with the stored forecasts for the same months, and new rows are added to running sums.
    """
    workspace = Workspace(spark, output_dir)
    group_cols = [*SERIES_KEYS, MODEL_COL, "stage"]
    forecasts_df = filter_scorable_forecasts(
        stream_input(spark, data_dir, "forecast_log", pace.files_per_batch)
    ).drop("fold")
    processed_table = AppendTable(
        workspace,
        "counted_forecasts",
        forecasts_df.schema.toNullable().toDDL(),
        dated_by=DATE_COL,
    )
    scores_table = UpsertTable(
        workspace,
        "current_scores",
        running_scores.start(forecasts_df, group_cols).schema.toNullable().toDDL(),
        group_cols,
    )

    def merge_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return running_scores.merge_scores(
            existing_df.unionByName(updates_df), group_cols
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df.distinct()) as deduplicated_df:
            processed_table.write(
                deduplicated_df.join(
                    processed_table.read(months_of(deduplicated_df)),
                    [*group_cols, DATE_COL],
                    "left_anti",
                ),
                batch_id,
            )
        scores_table.merge(
            running_scores.start(processed_table.batch(batch_id), group_cols),
            merge_updates,
            batch_id,
        )

    return run_stream(forecasts_df, scores_table, write_batch, pace).drop("sums")
