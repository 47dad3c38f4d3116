"""A job's output directory: named stages that are written once and persist across restarts."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.columns import ColumnNames, Period
from loadloom.functions.sql_text import quoted
from loadloom.session import get_checkpoint_dir
from loadloom.sources.buckets import BucketSpec
from loadloom.sources.folders import Folder
from loadloom.sources.tables import (
    fingerprint_files,
    input_path,
    read_input,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)

DataFrameSource = DataFrame | Callable[[], DataFrame]

COMMIT_MARKER = "_finished.json"
RETIRED_MARKER = "_retired.json"
ATTEMPT_PATTERN = "attempt-[0-9a-f]{8}"


class Workspace:
    """Stages stored under ``root``, which defaults to a new directory in the session's checkpoint directory.

    A stage is written to ``NAME/attempt-ID`` and is committed only once ``NAME/_finished.json`` records that
    attempt and its schema. As a result, an interrupted job never exposes partial output, a restart
    skips committed stages, and no data is renamed or deleted, which suits object stores.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, root or f"{get_checkpoint_dir(spark)}/loadloom-{uuid.uuid4().hex}"
        )
        self._reusable = bool(root)
        self._writing: dict[str, threading.Lock] = {}

    def has(self, name: str) -> bool:
        """Return whether the stage is committed."""
        return self.folder.exists(f"{name}/{COMMIT_MARKER}")

    def receipt(self, name: str) -> dict:
        """Return a stage's commit metadata.

        It contains ``format``, ``schema``, ``note`` and either ``path`` or, for a stage from ``gather``, ``folders``.
        """
        if not self.has(name):
            raise FileNotFoundError(
                f"stage {name} is not finished in {self.folder.path}"
            )
        metadata = self.folder.read_record(f"{name}/{COMMIT_MARKER}")
        return metadata | (
            {"path": f"{self.folder.path}/{name}/{metadata['attempt']}"}
            if "attempt" in metadata
            else {}
        )

    def write(
        self,
        name: str,
        df: DataFrameSource,
        file_format: str = "parquet",
        partition_by: ColumnNames = (),
        note: dict | None = None,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write a stage unless it is already committed. If ``df`` is a callable, it is called only when needed."""
        with self._writing.setdefault(name, threading.Lock()):
            if self.has(name):
                return
            df = df if isinstance(df, DataFrame) else df()
            attempt = f"attempt-{uuid.uuid4().hex[:8]}"
            path = f"{self.folder.path}/{name}/{attempt}"
            metadata = {
                "attempt": attempt,
                "format": file_format,
                "schema": df.schema.jsonValue(),
                "note": note,
            }
            if buckets:
                buckets.write(df, path, partition_by)
                metadata |= {
                    "format": "parquet",
                    "buckets": buckets,
                    "partition_by": partition_by,
                }
            else:
                write_table(df, path, file_format, partition_by)
            self.folder.write_record(f"{name}/{COMMIT_MARKER}", metadata)
            log.info("wrote %s", path)

    def gather(self, name: str, folders: ColumnNames, schema: StructType) -> None:
        """Commit a stage that references Parquet ``folders`` of other committed stages, without copying data."""
        metadata = {
            "folders": folders,
            "format": "parquet",
            "schema": schema.jsonValue(),
            "note": None,
        }
        self.folder.write_record(f"{name}/{COMMIT_MARKER}", metadata)

    def retire(self, name: str) -> None:
        """Mark the stages under ``name`` as no longer needed by any job, so that they are reported as unused."""
        if not self.folder.exists(marker_path := f"{name}/{RETIRED_MARKER}"):
            self.folder.write_record(marker_path, {})

    def read_folders(self, folders: ColumnNames, schema: StructType) -> DataFrame:
        """Read the given Parquet directories, relative to the workspace root."""
        return read_table(
            self.spark, [f"{self.folder.path}/{folder}" for folder in folders], schema
        )

    def read(self, name: str, schema_ddl: str | None = None) -> DataFrame:
        """Read a committed stage using ``schema_ddl`` if given, or else the schema it was written with."""
        metadata = self.receipt(name)
        schema = (
            StructType.fromDDL(schema_ddl)
            if schema_ddl
            else StructType.fromJson(metadata["schema"])
        )
        if "folders" in metadata:
            df = self.read_folders(metadata["folders"], schema)
        elif "buckets" in metadata:
            df = BucketSpec(*metadata["buckets"]).read(
                self.spark, metadata["path"], schema, metadata["partition_by"]
            )
        else:
            df = read_table(self.spark, metadata["path"], schema, metadata["format"])
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def store(
        self,
        name: str,
        df: DataFrameSource,
        file_format: str = "parquet",
        **write_options,
    ) -> DataFrame:
        """Write a stage and read it back, which truncates its lineage. ``write_options`` are passed to ``write``."""
        self.write(name, df, file_format, **write_options)
        return self.read(name)

    def pin(self, name: str, value: dict) -> None:
        """Record an input or setting that the stages depend on, and raise if it differs from the recorded value."""
        if not self._reusable:
            return
        record_path = f"_made_from/{name}.json"
        with self._writing.setdefault(record_path, threading.Lock()):
            if not self.folder.exists(record_path):
                self.folder.write_record(record_path, value)
            elif (pinned := self.folder.read_record(record_path)) != value:
                changes = [
                    f"{key} was {old}"
                    for key, old in pinned.items()
                    if value.get(key) != old
                ]
                raise ValueError(
                    f"{name} has changed ({'; '.join(changes)}); use a new folder, not {self.folder.path}"
                )

    def pin_period(self, period: Period) -> None:
        """Pin the date range that the stages are filtered to, and raise if it has changed."""
        self.pin(
            "period",
            {name: str(day or "open") for name, day in period._asdict().items()},
        )

    def pin_files(self, name: str, path: str) -> None:
        """Pin an input's file fingerprint, and raise if any file has changed since earlier runs in this workspace."""
        if self._reusable:
            self.pin(name, fingerprint_files(self.spark, path))

    def input(self, data_dir: str, name: str) -> DataFrame:
        """Pin an input table and read it."""
        self.pin_files(name, input_path(data_dir, name))
        return read_input(self.spark, data_dir, name)
