"""Find data that will no longer be read, based on the commit markers in output directories."""

from __future__ import annotations

import json
import re
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.session import checkpoint_dataframe
from loadloom.sources.folders import Folder
from loadloom.sources.workspace import ATTEMPT_PATTERN, COMMIT_MARKER, RETIRED_MARKER

GRACE_PERIOD = timedelta(days=7)

# Limits on concurrent directory listings, and on the rows buffered before checkpointing to shared storage.
MAX_CONCURRENT_LISTINGS = 16
PAGE_ROWS = 50_000

# Captures the table, stage kind and version from the stage path of a versioned table.
_VERSIONED_STAGE_PATTERN = r"^(.*)/(batch|snapshot)-([0-9]+)$"

# Subdirectories that identify a streaming checkpoint, which Spark manages itself.
_STREAM_CHECKPOINT_DIRS = {"offsets", "commits"}

_INVENTORY_SCHEMA = "stage STRING, folder STRING, n_files BIGINT, n_bytes BIGINT, modified_ms BIGINT, note STRING"


def _measure_folder_usage(root: Folder, folder: str) -> list[dict]:
    """Return a directory's usage row, or no rows if files disappear mid-scan because a job is still writing there."""
    try:
        return [
            {"folder": folder, "modified_ms": root.last_change(folder)}
            | root.usage(folder)
        ]
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return []


def _scan_folder(root: Folder, stage: str) -> tuple[list[dict], list[str]]:
    """Return the inventory rows for one directory, and its subdirectories that may contain stages."""
    entries = list(root.entries(stage))
    if any(entry.name == RETIRED_MARKER for entry in entries):
        return [
            row | {"stage": stage} for row in _measure_folder_usage(root, stage)
        ], []
    dir_names, rows, subdirs, committed_attempt = (
        [entry.name for entry in entries if entry.is_folder],
        [],
        [],
        None,
    )
    if _STREAM_CHECKPOINT_DIRS <= set(dir_names):
        return [], []
    # Check for the commit marker after listing, so that an attempt committed in between is treated as committed.
    if root.exists(marker_path := f"{stage}/{COMMIT_MARKER}"):
        metadata, (marker_entry,) = root.read_record(marker_path), root.entries(
            marker_path
        )
        committed_attempt = metadata.get("attempt")
        rows.append(
            {
                "modified_ms": marker_entry.modified_ms,
                "note": json.dumps(metadata["note"]),
            }
        )
    for name in dir_names:
        folder = f"{stage}/{name}"
        if not re.fullmatch(ATTEMPT_PATTERN, name):
            subdirs.append(folder)
        elif name != committed_attempt:
            rows += _measure_folder_usage(root, folder)
        elif re.match(_VERSIONED_STAGE_PATTERN, stage):
            month_dirs = (
                f"{folder}/{entry.name}"
                for entry in root.entries(folder)
                if entry.is_folder
            )
            rows += (
                {"folder": month_dir} | root.usage(month_dir)
                for month_dir in month_dirs
            )
    return [row | {"stage": stage} for row in rows], subdirs


def _walk(root: Folder) -> Iterator[dict]:
    pending_dirs = [""]
    with ThreadPoolExecutor(MAX_CONCURRENT_LISTINGS) as pool:
        while dirs_to_scan := [
            pending_dirs.pop() for _ in pending_dirs[: 4 * MAX_CONCURRENT_LISTINGS]
        ]:
            for rows, subdirs in pool.map(partial(_scan_folder, root), dirs_to_scan):
                pending_dirs += subdirs
                yield from rows


def build_inventory(spark: SparkSession, root: Folder) -> DataFrame:
    """List each commit marker, unreferenced attempt, retired directory and month partition of a versioned stage.

    Commit marker rows have a null ``folder``. Spark's own listing would hide commit markers and partially written
    files. Sizes are fetched per directory, so the inventory scales with the number of commits, not the data volume.
    """
    rows = _walk(root)
    schema = to_arrow_schema(StructType.fromDDL(_INVENTORY_SCHEMA))
    page_dfs = []
    while (page := list(islice(rows, PAGE_ROWS))) or not page_dfs:
        page_dfs.append(
            checkpoint_dataframe(
                spark.createDataFrame(pa.Table.from_pylist(page, schema))
            )
        )
    table, kind, version = (
        regexp_extract("stage", _VERSIONED_STAGE_PATTERN, group) for group in (1, 2, 3)
    )
    stage_columns = {
        "table": when(kind == "", col("stage")).otherwise(table),
        "kind": kind,
    }
    return reduce(DataFrame.union, page_dfs).withColumns(
        stage_columns | {"version": version.try_cast("long")}
    )


def _find_superseded_months(months_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Return month partitions superseded by their table's latest snapshot. The latest batch is retained for replay."""
    snapshot_filter = "FILTER (WHERE kind = 'snapshot')"
    latest_df = commits_df.groupBy("table").agg(
        expr(f"max(struct(version, modified_ms, note)) {snapshot_filter} AS snapshot"),
        expr("max(version) FILTER (WHERE kind = 'batch') AS last_batch"),
    )
    parts_expr = "flatten(map_values(from_json(snapshot.note, 'kept MAP<STRING, ARRAY<ARRAY<STRING>>>').kept))"
    referenced_df = latest_df.selectExpr("table", f"explode({parts_expr}) AS part")
    referenced_df = referenced_df.selectExpr(
        "table || '/' || substring_index(part[0], '/', -3) AS folder"
    )
    versions_df = latest_df.selectExpr(
        "table", "last_batch", "snapshot.version AS folded", "snapshot.modified_ms"
    )
    candidates_df = months_df.drop("modified_ms").join(versions_df, "table")
    candidates_df = candidates_df.where(
        "if(kind = 'batch', version <= folded AND version < last_batch, version < folded)"
    )
    return candidates_df.join(referenced_df, "folder", "left_anti").withColumn(
        "reason", expr("'superseded_' || kind")
    )


def find_unused(
    spark: SparkSession, path: str, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Find directories unused for ``grace_period`` under ``path``, an output directory or a parent of several.

    Returns ``table_name``, ``path``, ``reason``, ``n_files``, ``n_bytes`` and ``unused_since``. The reasons are:

    - ``replaced_attempt``: the stage's commit marker references another attempt.
    - ``unfinished_attempt``: the stage has no commit marker, and the attempt has had no writes for ``grace_period``.
    - ``retired_stage``: the job copied or superseded the result and called ``Workspace.retire``.
    - ``superseded_batch`` and ``superseded_snapshot``: a later snapshot contains the rows for that month.

    Safe to run alongside other jobs, as long as none reads or writes one table for longer than ``grace_period``.
    Nothing is modified or deleted.
    """
    root = Folder(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"{root.path} does not exist")
    past_grace_period = col("modified_ms") <= int(
        1000 * (time.time() - grace_period.total_seconds())
    )
    inventory_df = build_inventory(spark, root)
    commits_df = inventory_df.where("folder IS NULL")
    folders_df = inventory_df.where("folder IS NOT NULL")

    committed_stages_df = commits_df.selectExpr("stage", "'replaced_attempt' AS reason")
    attempts_df = (
        folders_df.where(past_grace_period)
        .join(committed_stages_df, "stage", "left")
        .fillna({"reason": "unfinished_attempt"})
    )
    attempts_df = attempts_df.withColumn(
        "reason", expr("if(folder = stage, 'retired_stage', reason)")
    )
    unused_df = attempts_df.unionByName(
        _find_superseded_months(
            folders_df.where("modified_ms IS NULL"), commits_df.where(past_grace_period)
        ),
        True,
    )
    return unused_df.select(
        expr("substr(table, 2) AS table_name"),
        concat(lit(root.path), "folder").alias("path"),
        "reason",
        "n_files",
        "n_bytes",
        timestamp_millis("modified_ms").alias("unused_since"),
    )
