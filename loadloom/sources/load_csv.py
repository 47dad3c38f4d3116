"""Parse CSV exports of hourly load into typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    replace,
    size,
    split,
    substring_index,
    when,
)

from loadloom.functions.calendar import parse_timestamp
from loadloom.functions.sql_text import prevent_inlining

# The export format: header, numeric values and null markers.
HEADER_PATTERN = r"\A\x{FEFF}? *Datetime *,[^,\n]*_MW *(\r?\n|\z)"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
NULL_MARKERS = ("", "NA", "NaN")

LINE_SCHEMA = ("ts TIMESTAMP_NTZ", "load_mw DOUBLE")
READING_SCHEMA = (
    f"file_id BIGINT, series_id BIGINT, meter_id BIGINT, {', '.join(LINE_SCHEMA)}"
)
REJECT_SCHEMA = "file_id BIGINT, series_id BIGINT, meter_id BIGINT, line_no INT, line STRING, fault STRING"
LEDGER_SCHEMA = (
    "file_id BIGINT, series_id BIGINT, is_accepted INT, n_valid BIGINT, n_missing BIGINT, n_rejected BIGINT, "
    "first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ"
)

_NULL_IF_INVALID_EXPRS = (
    "if(fault IS NULL, ts, NULL) AS ts",
    "if(fault IS NULL, load_mw, NULL) AS load_mw",
)


def get_file_rejection_reason(text: Column) -> Column:
    """Return a file's rejection reason, or null if accepted. ``text`` must include at least the whole first line."""
    return when(text == "", "empty_file").when(
        ~text.rlike(HEADER_PATTERN), "bad_header"
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data ``line`` into ``ts`` and ``load_mw``, or set ``fault`` to its rejection reason."""
    parsed_load = when(
        col("_value").rlike(NUMBER_PATTERN), col("_value").try_cast("double")
    )
    parsed_df = (
        lines_df.withColumn("_fields", prevent_inlining(split("line", ",")))
        .selectExpr("*", "trim(_fields[0]) AS _time", "trim(get(_fields, 1)) AS _value")
        .withColumn("ts", prevent_inlining(parse_timestamp("_time")))
        .withColumn("load_mw", prevent_inlining(parsed_load))
    )
    rejection_reason = (
        when(size("_fields") != len(LINE_SCHEMA), "wrong_field_count")
        .when(isnull("ts"), "bad_time")
        .when(isnull("load_mw") & ~col("_value").isin(*NULL_MARKERS), "bad_number")
    )
    return parsed_df.withColumn("fault", rejection_reason).selectExpr(
        *lines_df.columns, *_NULL_IF_INVALID_EXPRS, "fault"
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``line_no`` with typed ``ts`` and ``load_mw``, or a ``fault`` and raw text.

    Line 1 carries the file-level status. It is always present, and is the only row for a file with an invalid header.
    """
    text = coalesce("csv_text", lit(""))
    all_lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    lines_to_parse = when(isnull("_file_fault"), all_lines).otherwise(
        array(substring_index(text, "\n", 1))
    )
    lines_df = files_df.withColumn("_file_fault", get_file_rejection_reason(text))
    lines_df = lines_df.select(
        "*", posexplode(lines_to_parse).alias("_index", "line")
    ).filter("_index = 0 OR trim(line) <> ''")
    return (
        validate_lines(lines_df)
        .withColumn("fault", expr("if(_index = 0, _file_fault, fault)"))
        .selectExpr(
            *(name for name in files_df.columns if name != "csv_text"),
            "_index + 1 AS line_no",
            *_NULL_IF_INVALID_EXPRS,
            "if(fault IS NULL, NULL, line) AS line",
            "fault",
        )
    )


def filter_valid_readings(lines_df: DataFrame) -> DataFrame:
    """Return the readings from all valid lines, including duplicates. A null marker yields a null load."""
    return lines_df.filter("line_no > 1 AND fault IS NULL").drop(
        "path", "line_no", "line", "fault"
    )


def rejects(lines_df: DataFrame) -> DataFrame:
    """Return rejected files (``line_no`` 1) and lines, each with its rejection reason."""
    return lines_df.filter("fault IS NOT NULL").drop("ts", "load_mw")


def build_file_ledger(lines_df: DataFrame) -> DataFrame:
    """Summarise each file: acceptance status, line counts and the time range of its readings."""
    return lines_df.groupBy("file_id", "series_id").agg(
        expr("int(bool_or(line_no = 1 AND fault IS NULL)) AS is_accepted"),
        expr("count(ts) AS n_valid"),
        expr("count(ts) - count(load_mw) AS n_missing"),
        expr("count_if(line_no > 1 AND fault IS NOT NULL) AS n_rejected"),
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
    )
