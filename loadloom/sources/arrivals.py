"""Tracking of processed files for incremental ingestion of input tables."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadloom.session import checkpoint_dataframe
from loadloom.sources.schemas import INPUT_SCHEMAS
from loadloom.sources.tables import input_path, list_files, nan_to_null
from loadloom.sources.versioned import AppendTable
from loadloom.sources.workspace import Workspace

FILES_PER_DELIVERY = 10_000

_SCHEMA = "input STRING, path STRING, length BIGINT, modified_ms BIGINT"


class FileArrivalTracker:
    """Assigns each file of the given input tables to exactly one numbered delivery (a batch of files).

    A delivery is logged before any of its rows are processed, so an interrupted job gets the same one on restart.
    New data is detected from file metadata only, never from row timestamps or order. A delivery contains at most
    ``most_files`` files, which limits both the paths collected to the driver and the work lost to an interruption.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        data_dir: str,
        *tables: str,
        most_files: int = FILES_PER_DELIVERY,
    ):
        if most_files < 1:
            raise ValueError("a delivery must be allowed at least one file")
        self.spark = workspace.spark
        self.most_files = most_files
        self.folders = {table: input_path(data_dir, table) for table in tables}
        self.log = AppendTable(workspace, name, _SCHEMA)
        self._waiting: DataFrame | None = None
        self._dealt_up_to = ""

    def _new_files(self) -> DataFrame:
        listings = (
            list_files(self.spark, path).withColumn("input", lit(table))
            for table, path in self.folders.items()
        )
        current_files = checkpoint_dataframe(
            reduce(DataFrame.union, listings).hint("rebalance")
        )
        if not self.log.holds(0):
            return current_files
        logged_files = self.log.read()
        if changed_file := logged_files.join(
            current_files, logged_files.columns, "left_anti"
        ).first():
            raise ValueError(
                f"{changed_file.path} was changed or removed after it was applied; use a new folder"
            )
        return checkpoint_dataframe(
            current_files.join(logged_files, logged_files.columns, "left_anti")
        )

    def _record_new_files(self, delivery_number: int) -> None:
        """Log the next delivery. Input directories are listed once, and that backlog is consumed in path order."""
        if self._waiting is None:
            self._waiting = self._new_files()
        files = (
            self._waiting.filter(col("path") > self._dealt_up_to)
            .orderBy("path")
            .limit(self.most_files)
        )
        (last_path,) = files.agg(F.max("path")).first()
        if last_path or not delivery_number:
            self.log.write(files, delivery_number)
            self._dealt_up_to = last_path or ""

    def delivery(self, delivery_number: int) -> dict[str, DataFrame] | None:
        """Return a DataFrame per table for a logged delivery or the next one, or None once no files are pending."""
        if not self.log.holds(delivery_number):
            self._record_new_files(delivery_number)
        if not self.log.holds(delivery_number):
            return None
        return {
            table: self._read(table, self.log.batch(delivery_number))
            for table in self.folders
        }

    def _read(self, table: str, files: DataFrame) -> DataFrame:
        paths = files.filter(col("input") == table).select("path").collect()
        escaped_paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for (path,) in paths]
        return nan_to_null(
            self.spark.read.load(escaped_paths, "parquet", INPUT_SCHEMAS[table])
        )
