"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from loadloom.llm.rows import (
    document_key,
    join_groups,
    filter_by_decisions,
    text_or_empty,
)
from loadloom.llm.tables import new_scratch_path, materialize_with_row_ids, materialize
from loadloom.session import default_settings, task_count
from loadloom.sources.buckets import BucketSpec
from loadloom.sources.workspace import Workspace

ROWS_PER_BUCKET = 5_000_000
RUNS_PER_MERGE = 4

# Lets Spark reuse the sort order of a single-file bucket instead of sorting it again.
SORTED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """An index of each seen text's SHA-256 ``digest``, its retained ``keep_id`` and the ``batch_no`` that added it.

    Stored at ``path`` as runs of Parquet files, one sorted file per bucket, so joins neither shuffle nor sort the index.
    Each batch appends a run, and runs with the same batch count are compacted four at a time to limit their number.
    The number of ``buckets`` is fixed when the index is created, and by default is derived from ``expected_rows``.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        buckets: int | None = None,
        expected_rows: int = 0,
    ):
        self.workspace = Workspace(spark, path or new_scratch_path(spark, "digests"))
        folder = self.workspace.folder
        default_buckets = max(
            task_count(spark), math.ceil(expected_rows / ROWS_PER_BUCKET)
        )
        if not folder.exists(_LAYOUT_FILE):
            folder.write_record(_LAYOUT_FILE, {"buckets": buckets or default_buckets})
        self.layout = BucketSpec(
            ["digest"], folder.read_record(_LAYOUT_FILE)["buckets"]
        )
        if buckets not in (None, self.layout.count):
            raise ValueError(
                f"{folder.path} has {self.layout.count} buckets, not {buckets}"
            )

    @staticmethod
    def _stage(batches: range) -> str:
        return f"runs/{batches.start:08d}/until-{batches.stop:08d}"

    def _live_runs(self) -> list[range]:
        """Return the longest committed runs that together cover every batch exactly once."""
        runs, start = [], 0
        while True:
            names = reversed(self.workspace.folder.children(f"runs/{start:08d}"))
            candidates = (
                range(start, int(name.removeprefix("until-"))) for name in names
            )
            if not (
                run := next(
                    (run for run in candidates if self.workspace.has(self._stage(run))),
                    None,
                )
            ):
                return runs
            runs, start = [*runs, run], run.stop

    def runs(self, batches: list[range] | None = None) -> list[DataFrame]:
        """Read the runs for the given ranges of ``batches``, or all live runs by default."""
        return [
            self.workspace.read(self._stage(run))
            for run in batches or self._live_runs()
        ]

    def unseen(self, df: DataFrame) -> DataFrame:
        """Sort-merge anti-join ``df`` against each run in turn. The input is shuffled and sorted only once."""
        df = df.repartition(self.layout.count, "digest")
        return reduce(
            lambda acc, run: acc.join(run.hint("merge"), "digest", "left_anti"),
            self.runs(),
            df,
        )

    def add(self, entries: DataFrame, batch_name: str) -> int:
        """Append the digests not yet indexed, each with its largest ``keep_id``, and return the batch number.

        Adding an already committed ``batch_name`` is a no-op. An interrupted batch leaves the index unchanged.
        """
        folder = self.workspace.folder
        attempts_dir = f"_batches/{hashlib.sha256(batch_name.encode()).hexdigest()}"
        for batch_no in (
            int(name) for name in folder.children(attempts_dir) if name.isdigit()
        ):
            stage = self._stage(range(batch_no, batch_no + 1))
            if self.workspace.has(stage) and self.workspace.receipt(stage)["note"] == {
                "batch": batch_name
            }:
                return batch_no
        batch_no = sum(map(len, self._live_runs()))
        if not folder.exists(f"{attempts_dir}/{batch_no}"):
            folder.write_record(f"{attempts_dir}/{batch_no}", batch_name)
        new_entries = self.unseen(
            entries.groupBy("digest").agg(
                F.max("keep_id").cast("long").alias("keep_id")
            )
        )
        self._write(
            range(batch_no, batch_no + 1),
            new_entries.withColumn("batch_no", lit(batch_no)),
            {"batch": batch_name},
        )
        self._merge(batch_no + 1)
        return batch_no

    def _write(
        self, batches: range, df: DataFrame, metadata: dict | None = None
    ) -> None:
        with default_settings(self.workspace.spark, SORTED_SCAN_CONF):
            self.workspace.write(
                self._stage(batches), df, note=metadata, buckets=self.layout
            )

    def _merge(self, num_batches: int) -> None:
        run_size = 1
        while num_batches % (run_size * RUNS_PER_MERGE) == 0:
            run_size *= RUNS_PER_MERGE
        if run_size > 1:
            merged = reduce(
                DataFrame.union,
                self.runs(
                    [
                        run
                        for run in self._live_runs()
                        if run.start >= num_batches - run_size
                    ]
                ),
            )
            # Spark would skip a plain repartition of already bucketed rows and write one file per run.
            bucket = pmod(F.hash("digest"), lit(self.layout.count))
            self._write(
                range(num_batches - run_size, num_batches),
                merged.repartitionById(self.layout.count, bucket),
            )


def _flag_duplicates(
    docs: DataFrame,
    index: DigestIndex | None,
    delivery: str | None,
    batches: int,
    trace: bool,
) -> DataFrame:
    """Index ``docs`` and flag the rows to keep. ``trace`` adds a full index scan to get the ``keep_id`` of known texts."""
    digests = materialize_with_row_ids(
        docs.select(
            "doc_id", document_key(), unhex(sha2(text_or_empty(), 256)).alias("digest")
        )
    )
    checksum_expr = F.sum(xxhash64("doc_id", "digest").cast("decimal(38)"))
    row_count, min_id, max_id, checksum = digests.agg(
        count("*"), F.min("doc_id"), F.max("doc_id"), checksum_expr
    ).first()
    index, upper_bound = (
        index or DigestIndex(docs.sparkSession, expected_rows=row_count),
        max_id or 0,
    )

    # Process the highest ids first, so the index retains the largest doc_id for each text.
    lower_bounds = (
        upper_bound - (upper_bound - (min_id or 0)) * part // batches
        for part in range(1, batches)
    )
    part_index = sum(
        (
            coalesce(col("doc_id") < bound, lit(True)).cast("int")
            for bound in lower_bounds
        ),
        lit(0),
    )
    batch_numbers = [
        index.add(
            digests.filter(part_index == part).withColumnRenamed("doc_id", "keep_id"),
            f"{delivery or (row_count, str(checksum))}, part {part + 1} of {batches}",
        )
        for part in range(batches)
    ]

    entries = reduce(
        DataFrame.union,
        index.runs(
            None
            if trace
            else [range(batch_no, batch_no + 1) for batch_no in batch_numbers]
        ),
    )
    groups = digests.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.max(struct("doc_id", "serial")).alias("largest"),
    )
    return join_groups(
        digests,
        materialize(groups.join(entries.hint("merge"), "digest", "left")),
        ["digest"],
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (
            expr("serial = largest.serial")
            & coalesce("batch_no", lit(-1)).isin(batch_numbers)
        ).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def find_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    delivery: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Add a delivery of ``docs`` (``doc_id``, ``text``) to ``index`` (a new one by default) and flag the rows to keep.

    Among identical new texts, the largest ``doc_id`` is kept. Texts from earlier deliveries are dropped, even with the
    same id. Replaying a whole delivery is idempotent, even after a partial failure. It is identified by the ``delivery``
    name or, if unnamed, by its content. It is committed in ``batches`` id ranges, which does not affect the result.

    Returns, per input row, ``doc_id``, ``keep_id``, ``group_size`` (rows in this delivery with that text), ``kept``,
    ``text_sha256`` and ``row_key``. Null text is treated as empty, and texts are hashed in full regardless of length.
    Null ids sort first. Only one copy of a duplicate row is kept. Empty input gives an empty result.
    Other columns are ignored, regardless of their names.
    """
    return _flag_duplicates(docs, index, delivery, batches, trace=True)


def drop_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    delivery: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Each batch reads the index once."""
    return filter_by_decisions(
        docs, _flag_duplicates(docs, index, delivery, batches, trace=False)
    )
