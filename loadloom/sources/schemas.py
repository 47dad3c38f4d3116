"""Explicit schemas for the input tables and the stage tables derived from them. Schema inference is never used."""

from loadloom.columns import (
    CYCLIC_FEATURES,
    DATE_PARTS,
    DAY_FLAGS,
    LOAD_COLUMNS,
    WEATHER_COLUMNS,
    ColumnNames,
)


def build_columns_ddl(data_type: str, names: ColumnNames) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


LOAD_SCHEMA = build_columns_ddl("DOUBLE", LOAD_COLUMNS)
WEATHER_SCHEMA = build_columns_ddl("DOUBLE", WEATHER_COLUMNS)
TENSORS_TYPE = "ARRAY<STRUCT<tensor: STRING, dims: ARRAY<INT>, weights: ARRAY<DOUBLE>>>"

INPUT_SCHEMAS = {
    "load_series": "series_id BIGINT, series_name STRING, station_id BIGINT",
    "hourly_load": "series_id BIGINT, meter_id BIGINT, ts TIMESTAMP_NTZ, load_mw DOUBLE, received_at TIMESTAMP_NTZ",
    "load_files": "file_id BIGINT, series_id BIGINT, meter_id BIGINT, received_at TIMESTAMP_NTZ, csv_text STRING",
    "weather_responses": (
        "response_id BIGINT, station_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"
    ),
    "daily_history": f"series_id BIGINT, cal_date DATE, {LOAD_SCHEMA}, {WEATHER_SCHEMA}",
    "weather_outlook": f"series_id BIGINT, cal_date DATE, issued_at TIMESTAMP_NTZ, {WEATHER_SCHEMA}",
    "forecast_log": (
        "series_id BIGINT, model_name STRING, stage STRING, fold INT, cal_date DATE, truth DOUBLE, pred DOUBLE"
    ),
    "training_runs": (
        "run_id BIGINT, series_id BIGINT, model_name STRING, finished_at TIMESTAMP_NTZ, "
        "training_time DOUBLE, params BIGINT"
    ),
    "saved_networks": f"model_name STRING, tensors {TENSORS_TYPE}",
    "series_regions": "series_id BIGINT, region STRING",
    "region_holidays": "region STRING, cal_date DATE",
}

DAILY_LOAD_SCHEMA = f"series_id BIGINT, cal_date DATE, {LOAD_SCHEMA}"
STATION_WEATHER_SCHEMA = f"station_id BIGINT, cal_date DATE, {WEATHER_SCHEMA}"
CALENDAR_SCHEMA = (
    f"cal_date DATE, {build_columns_ddl('INT', DATE_PARTS)}, season STRING, {build_columns_ddl('INT', DAY_FLAGS)}, "
    f"{build_columns_ddl('DOUBLE', CYCLIC_FEATURES)}"
)
