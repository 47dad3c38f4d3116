"""Document-partitioned inverted indexes: each corpus shard has its own posting list for every term it contains.

A shard is a bounded batch of documents, indexed by the task that reads them. Building an index therefore needs no
shuffle, and posting lists do not grow with the corpus, even for frequent terms. A search sends a block of queries
to all shards and shuffles only the posting lists for that block's terms.

A term is a sequence of ASCII digits, ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from loadloom.llm.batches import (
    ROW_OVERHEAD_BYTES,
    arrow_schema,
    sizes_to_offsets,
    pack,
    find_run_offsets,
    split_words,
    iter_text_blocks,
    unpack,
)
from loadloom.llm.rows import text_or_empty
from loadloom.llm.tables import materialize
from loadloom.operators.arrays import group_sorted_batches

SHARD_BYTES = 16 << 20
SHARDS_PER_TASK = 32

# Flush a shard at this many documents, so that document numbers fit in 16 bits even if the last block overshoots.
_MAX_DOCS_PER_SHARD = 1 << 15
_BLOCK_BYTES = 1 << 20

# Shard IDs reserved per input partition. A prime, so modulo partitioning spreads shards evenly for any task count.
_SHARDS_PER_PARTITION = 1_000_003

# Byte translation table that lowercases ASCII letters and maps term delimiters to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize ``texts`` and return a flat array of terms with the index of each term's source text."""
    values, offsets = unpack(texts, np.uint8)
    normalized = np.frombuffer(
        values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
    )
    return split_words(pack(normalized, offsets).view(pa.string()))


def delta_encode(values: np.ndarray, offsets: np.ndarray, dtype) -> pa.BinaryArray:
    """Delta-encode ascending, non-empty lists of values so that they compress much better."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas.astype(dtype), offsets)


class Occurrences(NamedTuple):
    """A shard's sorted ``positions`` per term, their offsets (``bounds``), and each position's document (``owners``)."""

    positions: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for block in iter_text_blocks(batches, min(shard_bytes, _BLOCK_BYTES)):
        buffer.append(block)
        if (
            sum(batch.nbytes for batch in buffer) >= shard_bytes
            or sum(map(len, buffer)) >= _MAX_DOCS_PER_SHARD
        ):
            shard, buffer = pa.concat_batches(buffer), []
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def build_inverted_index(
    docs: DataFrame,
    encode: Callable[[Occurrences], dict[str, pa.Array]],
    schema_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Materialize one row per ``shard`` and ``term`` of ``docs``, with the ``schema_ddl`` columns from ``encode``.

    The empty term marks a metadata row with the shard's ``doc_ids`` and their ``lengths`` in terms. A single task
    writes all rows of a shard, so they stay consistent even if that task is retried on different documents.
    """
    schema_ddl = f"shard BIGINT, term STRING, {schema_ddl}, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
    schema = arrow_schema(schema_ddl)

    def build_batch(shard_id: int, columns: dict) -> pa.RecordBatch:
        n_rows = len(columns["term"])
        null_columns = {field.name: pa.nulls(n_rows, field.type) for field in schema}
        return pa.record_batch(
            null_columns | columns | {"shard": np.full(n_rows, shard_id)}, schema
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() * _SHARDS_PER_PARTITION
        for shard_id, shard_docs in enumerate(
            _iter_shards(batches, shard_bytes), first_shard_id
        ):
            terms, doc_indices = split_terms(shard_docs["text"])
            lengths = np.bincount(doc_indices, minlength=len(shard_docs))
            yield build_batch(
                shard_id,
                {
                    "term": [""],
                    "doc_ids": [shard_docs["doc_id"].to_pylist()],
                    "lengths": [lengths],
                },
            )
            sort_keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.arange(
                len(terms)
            )
            sort_keys.sort()
            offsets = find_run_offsets(sort_keys >> 32)
            posting_columns = encode(
                Occurrences(sort_keys & 0xFFFFFFFF, offsets, doc_indices)
            )
            yield build_batch(
                shard_id,
                {"term": terms.dictionary.take(sort_keys[offsets[:-1]] >> 32)}
                | posting_columns,
            )

    return materialize(
        docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        ).mapInArrow(index_partition, schema_ddl)
    )


class QueryBlock(NamedTuple):
    """A batch of tokenized queries. ``terms`` holds indices into ``vocabulary``, and ``bounds`` the query offsets."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    @property
    def id_type(self) -> str:
        return from_arrow_type(self.item_ids.type).simpleString()


def iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[QueryBlock]:
    """Yield the distinct ``items`` (``item_id``, ``text``) in one or more blocks, streaming them to the driver.

    A block holds at most ``block_bytes`` of text, or one oversized item. This limits what a search sends to each task.
    """

    def build_block(rows: list[Row]) -> QueryBlock:
        terms, query_indices = split_terms(
            pa.array([row.text for row in rows], pa.string())
        )
        used_indices, term_ids = np.unique(
            terms.indices.to_numpy(), return_inverse=True
        )
        item_ids = pa.array(
            [row.item_id for row in rows],
            to_arrow_type(items.schema["item_id"].dataType),
        )
        return QueryBlock(
            item_ids,
            terms.dictionary.take(used_indices),
            term_ids,
            sizes_to_offsets(np.bincount(query_indices, minlength=len(item_ids))),
        )

    buffer, buffer_bytes = [], 0
    for row in (
        items.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .toLocalIterator()
    ):
        row_bytes = len(row.text.encode()) + ROW_OVERHEAD_BYTES
        if buffer and buffer_bytes + row_bytes > block_bytes:
            yield build_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(row)
        buffer_bytes += row_bytes
    yield build_block(buffer)


class Shard:
    """A search task's view of one shard: its document metadata and the posting lists for a query block's terms."""

    def __init__(self, shard_id: int, rows: pa.Table):
        self.number, self.rows = shard_id, rows
        self.lists, metadata = (
            rows.filter(compare(rows["term_no"], 0))
            for compare in (pc.greater_equal, pc.less)
        )
        self.doc_ids = metadata["doc_ids"][0].values
        self.lengths = metadata["lengths"][0].values.to_numpy()

    def postings(self, dtype, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``delta_encode`` output into flat postings and per-term offsets. Missing terms get empty ranges."""
        deltas, offsets = unpack(self.lists["postings"], dtype)
        prefix_sums = sizes_to_offsets(deltas)
        sizes = np.zeros(n_terms, np.int64)
        sizes[self.lists["term_no"].to_numpy()] = np.diff(offsets)
        return prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        ), sizes_to_offsets(sizes)


class ShardedIndex:
    """A wrapper for the output of ``build_inverted_index``. ``lists`` can be saved and reloaded in a later job."""

    def __init__(self, posting_lists: DataFrame):
        self.lists = posting_lists
        self.spark = posting_lists.sparkSession

    def documents(self) -> DataFrame:
        """Return the ``shard``, shard-local ``doc_no``, ``doc_id`` and ``length`` in terms of every indexed row."""
        exploded = self.lists.where("term = ''").selectExpr(
            "shard", "posexplode(arrays_zip(doc_ids, lengths))"
        )
        return exploded.selectExpr(
            "shard", "pos AS doc_no", "col.doc_ids AS doc_id", "col.lengths AS length"
        )

    @cached_property
    def totals(self) -> Row:
        """Counts of ``shards``, documents with at least one term (``docs``), and term occurrences (``terms``)."""
        agg_exprs = (
            "count_if(doc_no = 0) AS shards",
            "count_if(length > 0) AS docs",
            "coalesce(sum(length), 0) AS terms",
        )
        return self.documents().selectExpr(*agg_exprs).first()

    def lists_for(self, block: QueryBlock) -> DataFrame:
        """Return the posting lists for a block's terms by ``term_no``, plus each shard's metadata row as term -1."""
        terms = pa.concat_arrays([pa.array([""]), block.vocabulary])
        term_lookup = self.spark.createDataFrame(
            pa.table({"term": terms, "term_no": np.arange(-1, len(terms) - 1)})
        )
        return self.lists.join(broadcast(term_lookup), "term").drop("term")

    @property
    def tasks(self) -> int:
        """The task count needed to use all cores while limiting each task to roughly ``SHARDS_PER_TASK`` shards."""
        n_cores = self.spark.sparkContext.defaultParallelism
        n_shards = self.totals.shards
        return max(min(n_cores, n_shards), math.ceil(n_shards / SHARDS_PER_TASK), 1)

    def map_shards(
        self,
        df: DataFrame,
        search: Callable[[Iterator[Shard]], Iterator[pa.RecordBatch]],
        schema_ddl: str,
    ) -> DataFrame:
        """Repartition ``df`` by shard and call ``search`` with an iterator over each partition's shards."""

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return search(
                Shard(shard_id, pa.Table.from_batches(shard_batches))
                for shard_id, shard_batches in group_sorted_batches(batches, "shard")
            )

        partitioned = df.repartitionById(
            n_tasks := self.tasks, (col("shard") % n_tasks).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", "term_no").mapInArrow(
            search_partition, schema_ddl
        )
