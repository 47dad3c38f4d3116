"""Persistent inverted indexes that are updated incrementally with each delivery of documents.

Shards are independent, so new documents only append shards and existing data is never rewritten. Corpus statistics are
aggregated at query time, so results match those of a single index built over all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from loadloom.llm.decontamination import PositionalIndex
from loadloom.llm.lexical_search import Bm25, LexicalIndex
from loadloom.llm.postings import SHARD_BYTES
from loadloom.sources.workspace import Workspace


class _IndexStore:
    """Stores the posting lists for one ``kind`` of index at ``path``. Supports a single writer and concurrent readers."""

    kind: type[LexicalIndex | PositionalIndex]

    def __init__(self, spark: SparkSession, path: str):
        self.workspace = Workspace(spark, path)
        self.workspace.pin("index", {"kind": self.kind.__name__})

    def _receipts(self) -> dict[str, dict]:
        stages = (f"lists/{child}" for child in self.workspace.folder.children("lists"))
        return {
            stage: self.workspace.receipt(stage)
            for stage in stages
            if self.workspace.has(stage)
        }

    def deliveries(self) -> list[str]:
        """Return the names of the committed deliveries, oldest first."""
        return [commit["note"]["name"] for commit in self._receipts().values()]

    def add(self, name: str, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        """Index ``docs`` (``doc_id``, ``text``), which may be empty, using the index type's ``build`` method.

        Adding an already committed ``name`` is a no-op, and an interrupted delivery leaves the index unchanged.
        A document added again under another delivery name is indexed as a separate document.
        """
        history = [commit["note"] for commit in self._receipts().values()]
        if any(metadata["name"] == name for metadata in history):
            return
        first_shard = history[-1]["next_shard"] if history else 0
        postings = self.kind.build(docs, shard_bytes=shard_bytes).lists.withColumn(
            "shard", col("shard") + first_shard
        )
        (next_shard,) = postings.agg(F.max("shard") + 1).first()
        self.workspace.write(
            f"lists/{len(history):08d}",
            postings,
            note={"name": name, "next_shard": next_shard or first_shard},
        )

    def _lists(self, commits: dict[str, dict]) -> DataFrame:
        if not commits:
            return self.kind.build(
                self.workspace.spark.createDataFrame([], "doc_id BIGINT, text STRING")
            ).lists
        schema = StructType.fromJson(next(iter(commits.values()))["schema"])
        return self.workspace.read_folders(
            [f"{stage}/{commit['attempt']}" for stage, commit in commits.items()],
            schema,
        )


class PositionalIndexStore(_IndexStore):
    """A persistent ``PositionalIndex`` for checking new benchmarks without rescanning the corpus text."""

    kind = PositionalIndex

    def index(self, *deliveries: str) -> PositionalIndex:
        """Load the index for the named ``deliveries``, or all by default. Files of other deliveries are not opened."""
        if unknown := set(deliveries) - set(self.deliveries()):
            raise ValueError(
                f"{self.workspace.folder.path} has no deliveries {sorted(unknown)}"
            )
        commits = self._receipts()
        if deliveries:
            commits = {
                stage: commit
                for stage, commit in commits.items()
                if commit["note"]["name"] in deliveries
            }
        return PositionalIndex(self._lists(commits))


class LexicalIndexStore(_IndexStore):
    """A persistent ``LexicalIndex``.

    A delivery changes every term's weight, and a stale score bound for a term pair would prune relevant documents. Pair
    posting lists are therefore tied to one corpus version and ``bm25`` configuration. Other searches run without them.
    """

    kind = LexicalIndex

    def __init__(self, spark: SparkSession, path: str, bm25: Bm25 = Bm25()):
        super().__init__(spark, path)
        self.bm25 = bm25

    def _pair_stage(self, num_deliveries: int) -> str:
        return f"pairs/after-{num_deliveries:08d}/k1-{self.bm25.k1_tenths}-b-{self.bm25.b_percent}"

    def add(self, name: str, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        """Index a delivery idempotently and invalidate stale pair posting lists."""
        super().add(name, docs, shard_bytes)
        current_stage = self._pair_stage(len(self._receipts()))
        for version in self.workspace.folder.children("pairs"):
            if not current_stage.startswith(f"pairs/{version}/"):
                self.workspace.retire(f"pairs/{version}")

    def store_pairs(self, query_log: DataFrame) -> None:
        """Precompute pair posting lists for ``query_log`` (``item_id``, ``text``), unless this corpus version has any."""
        commits = self._receipts()
        index = LexicalIndex(self._lists(commits), bm25=self.bm25)
        self.workspace.write(
            self._pair_stage(len(commits)), lambda: index.add_pairs(query_log).pairs
        )

    def index(self) -> LexicalIndex:
        """Load the index for all committed deliveries, including their pair posting lists if stored."""
        commits = self._receipts()
        stage = self._pair_stage(len(commits))
        pairs = self.workspace.read(stage) if self.workspace.has(stage) else None
        return LexicalIndex(self._lists(commits), pairs, self.bm25)
