"""Streaming ingestion of load files and weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.ranking import get_latest_records
from loadloom.session import reused
from loadloom.sources import load_csv, weather_json
from loadloom.sources.schemas import INPUT_SCHEMAS, STATION_WEATHER_SCHEMA
from loadloom.sources.tables import stream_input
from loadloom.sources.versioned import AppendTable, UpsertTable
from loadloom.sources.workspace import Workspace
from loadloom.streaming.batches import TriggerConfig, run_stream


def stream_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest load CSV files exactly once as they arrive, and return the ledger of per-file results."""
    workspace = Workspace(spark, output_dir)
    readings_table = AppendTable(
        workspace, "streamed_readings", load_csv.READING_SCHEMA, dated_by="ts"
    )
    rejects_table = AppendTable(workspace, "streamed_rejects", load_csv.REJECT_SCHEMA)
    ledger_table = AppendTable(workspace, "file_ledger", load_csv.LEDGER_SCHEMA)

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        with reused(load_csv.parse_lines(files_df.drop("received_at"))) as lines_df:
            readings_table.write(load_csv.filter_valid_readings(lines_df), batch_id)
            rejects_table.write(load_csv.rejects(lines_df), batch_id)
            ledger_table.write(load_csv.build_file_ledger(lines_df), batch_id)

    return run_stream(
        stream_input(spark, data_dir, "load_files", pace.files_per_batch),
        ledger_table,
        write_batch,
        pace,
    )


def _merge_latest_weather(stored: DataFrame, offered: DataFrame) -> DataFrame:
    return get_latest_records(
        stored.unionByName(offered),
        weather_json.STATION_DAY,
        ["fetched_at", "response_id"],
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert daily weather from a stream of responses. A late-arriving older response never overwrites newer data."""
    workspace = Workspace(spark, output_dir)
    schema = f"{STATION_WEATHER_SCHEMA}, response_id BIGINT, fetched_at TIMESTAMP_NTZ"
    weather_table = UpsertTable(
        workspace, "current_weather", schema, weather_json.STATION_DAY
    )
    rejects_table = AppendTable(
        workspace,
        "streamed_unusable_responses",
        f"{INPUT_SCHEMAS['weather_responses']}, fault STRING",
    )

    def write_batch(responses_df: DataFrame, batch_id: int) -> None:
        with reused(weather_json.decode_responses(responses_df)) as decoded_df:
            rejects_table.write(weather_json.unusable_responses(decoded_df), batch_id)
            weather_table.merge(
                weather_json.daily_weather(decoded_df), _merge_latest_weather, batch_id
            )

    return run_stream(
        stream_input(spark, data_dir, "weather_responses", pace.files_per_batch),
        weather_table,
        write_batch,
        pace,
    )
