"""Deduplicate and forward-fill raw readings into one continuous hourly series per meter.

Readings are aggregated to one row per meter and hour before any sort, so the date range bounds the rows per meter.
This prevents skew from high-volume meters or repeatedly resent hours. Partitions are sized by row count, so task
memory does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from loadloom.columns import STUDY_PERIOD, ColumnNames, Period
from loadloom.functions.sql_text import quoted
from loadloom.operators.rollup import HOURS_PER_DAY, METER, place_in_period
from loadloom.operators.skew import (
    NARROW_ROWS_PER_TASK,
    estimate_partition_count,
    join_group_stats,
    aggregate_skewed_keys,
    repartition_by_keys,
)


def validate_readings(
    readings_df: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Add ``hour_no`` (wall-clock hours since 1970) and a rejection ``reason``, which is null for valid readings."""
    period_status = place_in_period(period)
    reason = when(period_status == "no_time", period_status).when(
        period_status != "kept", "outside_period"
    )
    hour_no = expr(f"bigint(unix_date(date(ts))) * {HOURS_PER_DAY} + hour(ts)")
    return readings_df.withColumns(
        {"hour_no": hour_no, "reason": reason.when(isnull("load_mw"), "no_load")}
    )


def aggregate_meter_hours(valid_df: DataFrame, keys: ColumnNames = METER) -> DataFrame:
    """Return ``n_rows``, the latest ``received_at`` and ``load_mw`` per meter and hour.

    ``load_mw`` is null if the readings differ in load or arrival time.
    """
    no_conflict_sql = (
        "min(load_mw) = max(load_mw) AND min(received_at) = max(received_at)"
    )
    agg_exprs = (
        expr("count(1) AS n_rows"),
        expr("max(received_at) AS received_at"),
        expr(f"if({no_conflict_sql}, min(load_mw), NULL) AS load_mw"),
    )
    return aggregate_skewed_keys(
        valid_df, keys, lambda df: df.groupBy(*keys, "hour_no").agg(*agg_exprs)
    )


def find_conflicting_readings(
    valid_df: DataFrame, hourly_df: DataFrame, keys: ColumnNames = METER
) -> DataFrame:
    """Return the readings for the few unresolved hours. ``reason`` flags those superseded by a later arrival."""
    unresolved_df = (
        hourly_df.filter("load_mw IS NULL")
        .drop("load_mw")
        .withColumnRenamed("received_at", "_latest")
    )
    conflicts_df = join_group_stats(
        valid_df, unresolved_df, [*keys, "hour_no"], "n_rows"
    )
    return conflicts_df.withColumn(
        "reason", expr("if(received_at < _latest, 'superseded', NULL)")
    ).select(valid_df.columns)


def resolve_hourly_conflicts(
    hourly_df: DataFrame, conflicts_df: DataFrame, keys: ColumnNames = METER
) -> DataFrame:
    """Return one load per meter and hour, resolving conflicts by averaging the distinct loads that arrived last."""
    group_keys = [*keys, "hour_no", "received_at"]
    resolved_df = (
        conflicts_df.filter("reason IS NULL")
        .groupBy(*group_keys)
        .agg(expr("avg(DISTINCT load_mw) AS load_mw"))
    )
    return (
        hourly_df.filter("load_mw IS NOT NULL")
        .select(*group_keys, "load_mw")
        .union(resolved_df)
    )


def fill_missing_hours(resolved_df: DataFrame, keys: ColumnNames = METER) -> DataFrame:
    """Forward-fill gaps between each meter's first and last hour. ``age_hours`` is the age of the reading used."""
    next_hour_sql = (
        f"lead(hour_no) OVER (PARTITION BY {quoted(*keys)} ORDER BY hour_no)"
    )
    resolved_df = repartition_by_keys(
        resolved_df, keys, estimate_partition_count(resolved_df, NARROW_ROWS_PER_TASK)
    )
    gaps_df = resolved_df.selectExpr(
        "*", f"coalesce({next_hour_sql} - hour_no - 1, 0) AS _gap"
    )
    return gaps_df.selectExpr(
        "*", "explode(sequence(0L, _gap)) AS age_hours"
    ).selectExpr(
        *map(quoted, keys),
        "timestampadd(HOUR, hour_no + age_hours, TIMESTAMP_NTZ '1970-01-01') AS ts",
        "load_mw",
        "received_at",
        "age_hours",
    )


def summarise_repairs(repaired_df: DataFrame, keys: ColumnNames = METER) -> DataFrame:
    """Return each meter's time range, counts of measured and filled hours, and longest gap in hours."""
    return repaired_df.groupBy(*keys).agg(
        expr("min(ts) AS first_hour"),
        expr("max(ts) AS last_hour"),
        expr("count_if(age_hours = 0) AS n_measured"),
        expr("count_if(age_hours > 0) AS n_filled"),
        expr("max(age_hours) AS longest_gap"),
    )
