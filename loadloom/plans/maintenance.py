"""Incremental updates of stored readings and daily load. Each run reads only new files and the affected months."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from loadloom.columns import (
    DATE_COL,
    LOAD_COLUMNS,
    SERIES_KEYS,
    STUDY_PERIOD,
    ColumnNames,
    Period,
)
from loadloom.operators import rollup
from loadloom.operators.ranking import get_latest_records
from loadloom.operators.skew import join_group_stats
from loadloom.session import run_concurrently
from loadloom.sources import load_csv
from loadloom.sources.arrivals import FILES_PER_DELIVERY, FileArrivalTracker
from loadloom.sources.schemas import DAILY_LOAD_SCHEMA, INPUT_SCHEMAS
from loadloom.sources.unused import GRACE_PERIOD, find_unused
from loadloom.sources.versioned import AppendTable, UpsertTable, months_of
from loadloom.sources.workspace import Workspace

INITIAL_LOAD_CUTOFF = datetime(2018, 7, 15)

SERIES_DAY_KEYS = [*SERIES_KEYS, DATE_COL]
METER_HOUR_KEYS = [*rollup.METER, "ts"]


def _get_delivery_number(version: int) -> int:
    """Map a table version to its delivery. The first delivery produces two batches: the initial load and its changes."""
    return max(version - 1, 0)


def get_daily_load_table(workspace: Workspace) -> UpsertTable:
    """Return the table maintained by ``daily_load_refresh``. ``n_later`` counts readings that missed the initial load."""
    schema = f"{DAILY_LOAD_SCHEMA}, n_readings BIGINT, n_values BIGINT, n_later BIGINT"
    return UpsertTable(workspace, "refreshed_daily_load", schema, SERIES_DAY_KEYS)


def daily_load_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = INITIAL_LOAD_CUTOFF,
    period: Period = STUDY_PERIOD,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Run the initial load of the daily table, then upsert only the days affected by late-arriving readings.

    ``change_type`` records how readings received at or after ``first_load_before`` changed each day. Rerun the job
    as files arrive: each is applied exactly once, regardless of the arrival timestamps in its rows. A backlog is
    processed in deliveries (batches of files), each committed separately.
    """
    workspace = Workspace(spark, output_dir)
    workspace.pin_period(period)
    workspace.pin("first_load", {"before": str(first_load_before)})
    table = get_daily_load_table(workspace)
    tracker = FileArrivalTracker(
        workspace,
        "refreshed_files",
        data_dir,
        "hourly_load",
        most_files=files_per_delivery,
    )
    is_late = expr(f"received_at >= TIMESTAMP_NTZ '{first_load_before}'")

    def merge_rollups(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return rollup.combine_rollups(
            existing_df.unionByName(updates_df), expr("sum(n_later) AS n_later")
        )

    while delivery := tracker.delivery(
        _get_delivery_number(version := table.next_version)
    ):
        readings = rollup.dated_readings(delivery["hourly_load"], *period)
        if _get_delivery_number(version) == 0:
            readings = readings.filter(is_late if version else ~is_late)
        table.merge(
            rollup.daily_rollup(readings, count_if(is_late).alias("n_later")),
            merge_rollups,
            version,
        )
    change_type_expr = "CASE n_later WHEN n_readings THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END"
    return table.read().selectExpr(
        *SERIES_DAY_KEYS,
        *LOAD_COLUMNS,
        "n_readings",
        f"{change_type_expr} AS change_type",
    )


class CorrectedLoad:
    """Maintains the raw readings, the active corrections, and the daily load table derived from both.

    Raw readings are append-only. A correction overrides the readings for its meter and hour, regardless of when
    they arrive. Each merge step is one idempotent batch and the daily table is written last, so an interrupted
    merge is completed by the next one.
    """

    def __init__(self, workspace: Workspace, period: Period = STUDY_PERIOD):
        workspace.pin_period(period)
        self.workspace, self.period = workspace, period
        reading_schema = f"{INPUT_SCHEMAS['hourly_load']}, file_id BIGINT"
        self.metered = AppendTable(
            workspace, "metered_readings", reading_schema, dated_by="ts"
        )
        self.corrections = UpsertTable(
            workspace, "corrections", reading_schema, METER_HOUR_KEYS, dated_by="ts"
        )
        self.rejects = AppendTable(
            workspace, "correction_rejects", load_csv.REJECT_SCHEMA
        )
        self.merged_files = AppendTable(
            workspace, "merged_files", load_csv.LEDGER_SCHEMA
        )
        self.days = UpsertTable(
            workspace,
            "corrected_daily_load",
            f"{DAILY_LOAD_SCHEMA}, n_corrected BIGINT",
            SERIES_DAY_KEYS,
        )

    def readings(self, months: set[int] | None = None) -> DataFrame:
        """Return corrected readings, optionally limited to ``months``. Duplicates are collapsed and counted in ``n_copies``."""
        raw_readings, corrections = (
            table.read(months).groupBy(*table.columns).agg(count("*").alias("n_copies"))
            for table in (self.metered, self.corrections)
        )
        return corrections.unionByName(
            raw_readings.join(corrections, METER_HOUR_KEYS, "left_anti")
        )

    def merge(
        self, data_dir: str, files_per_delivery: int = FILES_PER_DELIVERY
    ) -> None:
        """Merge new ``hourly_load`` and ``load_files`` files, using the latest export for each meter and hour."""
        tables = "hourly_load", "load_files"
        tracker = FileArrivalTracker(
            self.workspace,
            "corrected_files",
            data_dir,
            *tables,
            most_files=files_per_delivery,
        )
        while delivery := tracker.delivery(
            _get_delivery_number(version := self.days.next_version)
        ):
            readings = delivery["hourly_load"].selectExpr(
                "*", "bigint(NULL) AS file_id"
            )
            if version == 0:
                self._start_from(readings)
            else:
                self._apply(
                    readings if _get_delivery_number(version) else readings.limit(0),
                    delivery["load_files"],
                    version,
                )

    def _dated(self, readings: DataFrame) -> DataFrame:
        return rollup.dated_readings(readings, *self.period)

    @staticmethod
    def _roll_up(
        dated_readings: DataFrame, keys: ColumnNames = SERIES_KEYS
    ) -> DataFrame:
        return rollup.daily_rollup(
            dated_readings, expr("count(file_id) AS n_corrected"), keys=keys
        )

    @staticmethod
    def _latest(corrections: DataFrame) -> DataFrame:
        return get_latest_records(
            corrections, METER_HOUR_KEYS, ["received_at", "file_id"], keep_ties=True
        )

    def _start_from(self, readings: DataFrame) -> None:
        self.metered.write(readings, 0)
        self.days.write(self._roll_up(self._dated(readings)), 0)

    def _apply(self, readings: DataFrame, files: DataFrame, version: int) -> None:
        new_files = files.join(self.merged_files.read(), "file_id", "left_anti")
        parsed_lines = self.workspace.store(
            f"correction_lines/batch-{version:08d}",
            lambda: load_csv.parse_lines(new_files),
        )
        new_corrections = load_csv.filter_valid_readings(parsed_lines).filter(
            "load_mw IS NOT NULL"
        )

        def merge_corrections(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return self._latest(existing_df.unionByName(updates_df))

        run_concurrently(
            self.workspace.spark,
            lambda: self.metered.write(readings, version),
            lambda: self.corrections.merge(
                self._latest(new_corrections), merge_corrections, version
            ),
            lambda: self.rejects.write(load_csv.rejects(parsed_lines), version),
            lambda: self.merged_files.write(
                load_csv.build_file_ledger(parsed_lines), version
            ),
        )
        affected_days = (
            self._dated(readings.unionByName(new_corrections))
            .select(*SERIES_DAY_KEYS)
            .distinct()
        )
        self.days.write(self._roll_up_again(affected_days), version)

    def _roll_up_again(self, affected_days: DataFrame) -> DataFrame:
        """Recompute the affected days, filtering and aggregating raw readings per meter hour before joining corrections."""
        months = months_of(affected_days)
        raw_readings, corrections = (
            self._dated(table.read(months))
            for table in (self.metered, self.corrections)
        )
        group_sizes = (
            raw_readings.groupBy(*SERIES_DAY_KEYS)
            .count()
            .join(affected_days, SERIES_DAY_KEYS, "left_semi")
        )
        raw_hourly = self._roll_up(
            join_group_stats(raw_readings, group_sizes, SERIES_DAY_KEYS, "count"),
            METER_HOUR_KEYS,
        )
        corrected_hourly = self._roll_up(corrections, METER_HOUR_KEYS).join(
            affected_days, SERIES_DAY_KEYS, "left_semi"
        )
        merged_hourly = raw_hourly.join(
            corrected_hourly, METER_HOUR_KEYS, "left_anti"
        ).unionByName(corrected_hourly)
        return rollup.combine_rollups(
            merged_hourly, expr("sum(n_corrected) AS n_corrected")
        )


def load_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Merge corrected CSV exports into the stored readings, and recompute the rollup for the affected days only.

    Rerun the job as readings or exports arrive. Corrections also override readings that arrive later.
    """
    corrected_load = CorrectedLoad(Workspace(spark, output_dir), period)
    corrected_load.merge(data_dir, files_per_delivery)
    return corrected_load.days.read()


def unused_storage_report(
    spark: SparkSession, data_dir: str, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """List abandoned write attempts and superseded month partitions in an output directory, with their size in bytes.

    Here ``data_dir`` is that output directory, or a parent of several. Only paths unused for the ``grace`` period
    are listed, to protect running jobs. Nothing is deleted.
    """
    return find_unused(spark, data_dir, grace)
