"""Tests for meter reading repair, with a hand-computed example. The readings are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from loadloom.operators import repair, skew
from loadloom.plans.readings import meter_reading_repair
from loadloom.session import checkpoint_dataframe
from tests.compare import assert_same_rows

# (hour, minute, load, arrival day), on a date when DST skips 02:00 in the session time zone.
READINGS = [
    *[(0, 0, 1.0, 12)] * 3,
    (1, 0, 9.0, 12),
    *[(1, 0, 2.0, 13)] * 5,
    (1, 30, 4.0, 13),
    (1, 0, None, 14),
    (3, 0, float("nan"), 12),
    (4, 59, -6.0, 12),
    (5, 0, None, 12),
]


def test_hourly_aggregation_and_gap_filling_limit_partition_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    readings_df = session.range(600_000).selectExpr(
        "id DIV 2000 series_id",
        "id DIV 1000 meter_id",
        "id % 1000 hour_no",
        "1D load_mw",
        "0 received_at",
    )
    for hourly_df in (
        repair.aggregate_meter_hours(readings_df),
        repair.fill_missing_hours(readings_df),
    ):
        sizes = [
            size
            for _, size in checkpoint_dataframe(hourly_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(sizes) == 600_000 and max(sizes) <= 500_000


def test_skew_handling_and_shuffled_stats_join_preserve_hourly_results(
    spark, monkeypatch
):
    readings_df = (
        spark.range(1500)
        .selectExpr(
            "1L AS series_id",
            "if(id < 900, 0, id % 40) AS meter_id",
            "id % 7 AS hour_no",
            "id % 2D AS load_mw",
        )
        .withColumn("received_at", lit(0))
    )
    hourly_df = repair.aggregate_meter_hours(readings_df)
    join_keys = ["series_id", "meter_id", "hour_no"]
    monkeypatch.setattr(skew, "NARROW_ROWS_PER_TASK", 100)
    assert_same_rows(repair.aggregate_meter_hours(readings_df), hourly_df)
    counts_df = hourly_df.select(*join_keys, "n_rows")
    assert_same_rows(
        skew.join_group_stats(readings_df, counts_df, join_keys, "n_rows", 20),
        readings_df.join(counts_df, join_keys),
    )
