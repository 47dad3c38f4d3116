"""Parallel reader for a directory of hourly CSV exports of any size.

Each task reads file splits and validates lines independently, so it cannot know a line's number or whether the
file's header is valid. Both are derived from a summary of each split: its line count, first line and last line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    regexp_extract,
    regexp_replace,
    when,
)

from loadloom.operators import skew
from loadloom.session import checkpoint_dataframe, reused
from loadloom.sources.load_csv import get_file_rejection_reason, validate_lines

# Captures the series, meter and file IDs from an export's path.
PATH_PATTERN = r"/(-?[0-9]+)[_/](-?[0-9]+)[_/](-?[0-9]+)\.csv\z"
ID_COLUMNS = ("series_id", "meter_id", "file_id")

_SPLIT_KEYS = ("task", "split")


def _normalise_path(column: str) -> Column:
    return regexp_replace(column, r"\A(\w+):///", "$1:/").alias("path")


def _with_path_ids(df: DataFrame) -> DataFrame:
    groups = enumerate(ID_COLUMNS, 1)
    return df.withColumns(
        {
            name: regexp_extract("path", PATH_PATTERN, n).try_cast("long")
            for n, name in groups
        }
    )


def _scan_lines(raw_df: DataFrame) -> DataFrame:
    """Validate each line, assuming a valid header and a trailing newline. ``position`` increases within a split."""
    lines_df = raw_df.filter(col("_metadata.file_path").rlike(PATH_PATTERN)).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "spark_partition_id() AS task",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS position",
        r"endswith(value, '\r') AS has_return",
        r"if(endswith(value, '\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value) AS line",
    )
    return validate_lines(lines_df)


def _summarise_splits(lines_df: DataFrame) -> DataFrame:
    """Compute each split's line number offset (``shift``), ``file_fault`` and any truncated last line (``cut_off``)."""
    raw_line_expr = r"struct(position, if(has_return, line || '\r', line) AS text)"
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        expr("first(struct(path, file_bytes, split_start)) AS of"),
        expr("count(1) AS n_lines"),
        expr("sum(octet_length(line) + int(has_return) + 1) AS n_bytes"),
        expr(f"min({raw_line_expr}) AS head"),
        expr(f"max({raw_line_expr}) AS tail"),
    )
    # Spark strips the 3-byte byte-order mark, and the last line may lack a newline. Detect both from the file size.
    summary_df = splits_df.select("*", _normalise_path("of.path")).selectExpr(
        "*",
        "sum(n_lines) OVER (PARTITION BY path ORDER BY of.split_start) AS last_no",
        "sum(n_lines) OVER (PARTITION BY path) AS file_lines",
        "of.file_bytes - sum(n_bytes) OVER (PARTITION BY path) AS unseen",
    )
    summary_df = _with_path_ids(summary_df).selectExpr(
        "*",
        "last_no = file_lines AND unseen IN (-1, 2) AS ends_open",
        r"if(last_no = n_lines, if(unseen > 0, '\uFEFF', '') || head.text, NULL) AS header",
    )
    header_error = get_file_rejection_reason(
        expr(r"header || if(ends_open AND file_lines = 1, '', '\n')")
    )
    has_missing_id = expr(" OR ".join(f"{name} IS NULL" for name in ID_COLUMNS))
    return summary_df.withColumn(
        "fault", when(has_missing_id, "bad_path").otherwise(header_error)
    ).selectExpr(
        *_SPLIT_KEYS,
        "path",
        *ID_COLUMNS,
        "n_lines",
        "header",
        "last_no - tail.position AS shift",
        "max(fault) OVER (PARTITION BY path) AS file_fault",
        r"if(ends_open AND endswith(tail.text, '\r'), tail, NULL) AS cut_off",
    )


class CsvFolder:
    """The files under a directory, validated like ``load_csv.parse_lines``. Create one with ``open_folder``.

    A file whose path lacks the three IDs is rejected without being read. One with only a byte-order mark is
    treated as empty.
    """

    def __init__(self, raw_df: DataFrame, lines_df: DataFrame):
        self._found, self._scanned = raw_df, lines_df
        self.splits = checkpoint_dataframe(_summarise_splits(lines_df))

    def readings(self) -> DataFrame:
        """Return the readings from all valid lines.

        Lines are anti-joined only against splits with errors. If those are few, they are broadcast to avoid a shuffle.
        """
        bad_splits_df = self.splits.filter(
            "file_fault IS NOT NULL OR cut_off IS NOT NULL"
        ).selectExpr(
            "task AS its_task",
            "split AS its_split",
            "if(file_fault IS NULL, cut_off.position, NULL) AS just",
        )
        bad_splits_df = (
            broadcast(bad_splits_df)
            if bad_splits_df.count() <= skew.BROADCAST_GROUPS
            else bad_splits_df
        )
        join_condition = expr(
            "task = its_task AND split = its_split AND (just IS NULL OR position = just)"
        )
        valid_df = self._scanned.filter("fault IS NULL").join(
            bad_splits_df, join_condition, "left_anti"
        )
        return _with_path_ids(valid_df).select(*ID_COLUMNS, "ts", "load_mw")

    def lines(self) -> DataFrame:
        """Return the same rows as ``parse_lines`` on whole files, plus ``path``. Lines are numbered after filtering."""
        accepted_df = self.splits.filter("file_fault IS NULL")
        offsets_df = accepted_df.selectExpr(
            *_SPLIT_KEYS, "n_lines", "shift", "cut_off.position AS cut_off"
        )
        lines_df = skew.join_group_stats(
            self._scanned, offsets_df, _SPLIT_KEYS, "n_lines", skew.BROADCAST_GROUPS
        )
        lines_df = lines_df.filter(
            "position + shift > 1 AND NOT position <=> cut_off AND trim(line) <> ''"
        ).select(
            _normalise_path("path"),
            expr("position + shift AS line_no"),
            "ts",
            "load_mw",
            "line",
            "fault",
        )
        headers_df = self.splits.filter("header IS NOT NULL")
        headers_df = headers_df.selectExpr(
            "path", "1L AS line_no", "header AS line", "file_fault AS fault"
        )
        truncated_df = accepted_df.filter("cut_off IS NOT NULL")
        truncated_df = validate_lines(
            truncated_df.selectExpr(
                "path", "cut_off.position + shift AS line_no", "cut_off.text AS line"
            )
        )
        for extra_df in (headers_df, truncated_df, self._without_lines()):
            lines_df = lines_df.unionByName(extra_df, allowMissingColumns=True)
        return _with_path_ids(lines_df).selectExpr(
            "path",
            *ID_COLUMNS,
            "line_no",
            "ts",
            "load_mw",
            "if(fault IS NULL, NULL, line) AS line",
            "fault",
        )

    def _without_lines(self) -> DataFrame:
        """Return a rejection row for each empty or skipped file.

        Spark lists these files but produces no rows for them. The file list stays in the JVM.
        """
        spark = self._found.sparkSession
        java_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._found._jdf.inputFiles()
        )
        java_dataset = spark._jsparkSession.createDataset(
            java_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        unmatched_df = (
            DataFrame(java_dataset.toDF(), spark)
            .select(_normalise_path("value"))
            .join(self.splits, "path", "left_anti")
        )
        rejection_reason = when(
            col("path").rlike(PATH_PATTERN), "empty_file"
        ).otherwise("bad_path")
        return unmatched_df.selectExpr(
            "path", "1L AS line_no", "'' AS line"
        ).withColumn("fault", rejection_reason)


@contextmanager
def open_folder(spark: SparkSession, folder: str) -> Iterator[CsvFolder]:
    """Read and parse all files once for reuse in the block. A lost partition is recomputed from the same splits."""
    raw_df = spark.read.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    with reused(_scan_lines(raw_df)) as lines_df:
        yield CsvFolder(raw_df, lines_df)
