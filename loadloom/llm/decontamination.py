"""Detect benchmark contamination in training text using a positional inverted index.

The index stores the positions of every word in the corpus, so it is built once and reused for any later benchmark. For
each window of a test item, the candidate starts in a shard are the positions of its rarest word minus that word's offset
in the window. The candidates are then intersected with the posting lists of the other words, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from loadloom.llm.batches import (
    arrow_schema,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from loadloom.llm.postings import (
    SHARD_BYTES,
    Occurrences,
    QueryBlock,
    Shard,
    ShardedIndex,
    build_inverted_index,
    delta_encode,
    iter_query_blocks,
)
from loadloom.llm.rows import filter_by_decisions
from loadloom.llm.tables import materialize

DEFAULT_WINDOW_SIZE = 10
ITEM_BLOCK_BYTES = 2 << 20

# Candidate start positions a task processes per chunk. A single window can have as many as its shard has words.
STARTS_AT_ONCE = 1 << 20

_POSITION_BITS = 32


def _encode_positional_postings(occurrences: Occurrences) -> dict[str, pa.Array]:
    return {
        "postings": delta_encode(occurrences.positions, occurrences.bounds, np.uint32)
    }


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping spans into (starts, ends). Adjacent spans stay separate, as they may be in different documents."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    return np.stack([starts[is_boundary[:-1]], max_ends[is_boundary[1:]]])


class _PositionalPostings:
    """The posting lists of one shard, stored in a single sorted array for vectorized lookups."""

    def __init__(self, shard: Shard, n_terms: int):
        self.positions, self.bounds = shard.postings(np.uint32, n_terms)
        self.doc_bounds = sizes_to_offsets(shard.lengths)
        self._keys = np.append(
            offsets_to_parent_indices(self.bounds) << _POSITION_BITS | self.positions,
            np.iinfo(np.int64).max,
        )

    def distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to its term's next occurrence: 0 if there, very large if there is none."""
        search_keys = terms.astype(np.int64) << _POSITION_BITS | positions
        return self._keys[self._keys.searchsorted(search_keys)] - search_keys

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_bounds.searchsorted(positions, "right") - 1


class _QueryWindows:
    """The distinct sliding windows of each item in a block. Short windows are padded with their last term."""

    def __init__(self, block: QueryBlock, width: int, slop: int):
        self.item_ids = block.item_ids
        self.n_terms = len(block.vocabulary)
        self.slop = slop
        sizes = np.diff(block.bounds)
        counts = np.maximum(sizes - width + 1, sizes > 0)
        items = np.repeat(np.arange(len(sizes)), counts)
        lengths = np.minimum(sizes, width)[items]
        positions = concat_ranges(block.bounds[:-1], counts)[:, None] + np.minimum(
            np.arange(width), lengths[:, None] - 1
        )
        rows = np.unique(
            np.column_stack([items, lengths, block.terms[positions]]).astype(np.int32),
            axis=0,
        )
        self.items = rows[:, 0]
        self.lengths = rows[:, 1]
        self.terms = rows[:, 2:]

    def _intersect(
        self, postings: _PositionalPostings, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and starts for which every term occurs at its offset, or at most ``slop`` words later."""
        sizes = np.diff(postings.bounds)
        order = np.argsort(sizes[self.terms[windows]], axis=1, kind="stable")
        terms = np.take_along_axis(self.terms[windows], order, axis=1).T
        offsets = np.minimum(order, self.lengths[windows, None] - 1).T

        rows = np.repeat(np.arange(len(windows)), sizes[terms[0]])
        max_starts = (
            postings.positions[
                concat_ranges(postings.bounds[terms[0]], sizes[terms[0]])
            ]
            - offsets[0, rows]
        )
        rows = np.repeat(rows, self.slop + 1)
        starts = (max_starts[:, None] - np.arange(self.slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for term, offset in zip(terms[1:], offsets[1:]):
            within_slop = (
                postings.distance(term[rows], starts + offset[rows]) <= self.slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        return windows[rows], starts

    def _spans(self, postings: _PositionalPostings, windows: np.ndarray) -> np.ndarray:
        """Return merged match spans, with the item index and exact-match flag packed above each endpoint's position bits."""
        windows, starts = self._intersect(postings, windows)
        ends, lengths = starts + 1, self.lengths[windows]
        for offset in range(1, self.terms.shape[1]):
            skipped = np.minimum(
                postings.distance(self.terms[windows, offset], ends), self.slop + 1
            )
            ends += (skipped + 1) * (offset < lengths)
        extra_words = ends - starts - lengths
        is_match = (extra_words <= self.slop) & (
            postings.distance(self.terms[windows, 0], starts) == 0
        )
        is_match &= postings.document_at(starts) == postings.document_at(ends - 1)
        labels = (
            2 * self.items[windows].astype(np.int64) + (extra_words == 0)
        ) << _POSITION_BITS
        return _merge_spans((labels | starts)[is_match], (labels | ends)[is_match])

    def matches(self, shard: Shard) -> list:
        """Return the matches in a shard as a list of columns."""
        postings = _PositionalPostings(shard, self.n_terms)
        min_term_freq = np.diff(postings.bounds)[self.terms].min(axis=1)
        candidates = np.flatnonzero(min_term_freq)
        chunk_offsets = find_run_offsets(
            sizes_to_offsets(min_term_freq[candidates] * (self.slop + 1))[:-1]
            // STARTS_AT_ONCE
        )
        chunks = [
            self._spans(postings, candidates[start:end])
            for start, end in pairwise(chunk_offsets)
        ]
        labels, spans = np.divmod(
            _merge_spans(*np.hstack([np.empty((2, 0), np.int64), *chunks])),
            1 << _POSITION_BITS,
        )
        (items, is_exact), docs = np.divmod(labels[0], 2), postings.document_at(
            spans[0]
        )
        id_columns = (
            np.full(len(docs), shard.number),
            docs,
            shard.doc_ids.take(docs),
            self.item_ids.take(items),
        )
        return [*id_columns, *(spans - postings.doc_bounds[docs]), is_exact > 0]


class PositionalIndex(ShardedIndex):
    """A sharded inverted index of word positions, counted across all documents in a shard."""

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> PositionalIndex:
        """Index every word in the full text of ``docs`` (``doc_id``, ``text``). Other columns are ignored.

        Every row is a document, including duplicates and rows with a null id. A null or empty text has no words.
        """
        return cls(
            build_inverted_index(
                docs, _encode_positional_postings, "postings BINARY", shard_bytes
            )
        )

    def find(
        self,
        items: DataFrame,
        window: int = DEFAULT_WINDOW_SIZE,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find spans matching ``window`` consecutive words of ``items`` (``item_id``, ``text``), or all of a shorter item.

        A phrase match contains exactly these words. A proximity match contains them in order, with a total of 1 to ``slop``
        other words in between. Overlapping matches of the same item and type are merged. Returns the document (``shard``,
        ``doc_no``, ``doc_id``), ``item_id``, the word offsets ``start`` (zero-based) and ``end`` (exclusive), and ``is_exact``.

        Matches never cross document boundaries. An item without words matches nothing, duplicate items count once, and
        a null id is treated like any other id. Empty input gives an empty result. Other columns are ignored.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be at least 1, and slop at least 0")
        return reduce(
            DataFrame.union,
            [
                self._find(block, window, slop)
                for block in iter_query_blocks(items, block_bytes)
            ],
        )

    def _find(self, block: QueryBlock, window: int, slop: int) -> DataFrame:
        id_columns = f"shard BIGINT, doc_no INT, doc_id BIGINT, item_id {block.id_type}"
        schema_ddl = f"{id_columns}, start BIGINT, end BIGINT, is_exact BOOLEAN"
        windows = _QueryWindows(block, window, slop)
        schema = arrow_schema(schema_ddl)

        def search_shards(shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch(windows.matches(shard), schema) for shard in shards)

        return materialize(
            self.map_shards(self.lists_for(block), search_shards, schema_ddl)
        )

    def summarise(self, matches: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (words in a phrase match), ``items`` and ``near_items`` per indexed row.

        ``items`` lists the items with a phrase match, and ``near_items`` those with only a proximity match. Both are
        sorted arrays of distinct strings, in which a null id becomes the empty string.
        """

        def build_item_ids_expr(condition: str) -> str:
            return f"sort_array(collect_set(coalesce(string(item_id), '')) FILTER (WHERE {condition}))"

        doc_matches = matches.groupBy("shard", "doc_no").agg(
            expr(
                "sort_array(collect_set(struct(start, end)) FILTER (WHERE is_exact)) AS spans"
            ),
            expr(f"{build_item_ids_expr('is_exact')} AS items"),
            expr(f"{build_item_ids_expr('NOT is_exact')} AS near_items"),
        )
        covered_words_expr = """aggregate(spans, struct(0L AS reach, 0L AS words), (before, span) -> struct(
            greatest(before.reach, span.end) AS reach,
            before.words + greatest(span.end - greatest(span.start, before.reach), 0) AS words)).words"""
        return (
            self.documents()
            .join(doc_matches, ["shard", "doc_no"], "left")
            .selectExpr(
                "doc_id",
                "length AS n_words",
                f"coalesce({covered_words_expr}, 0) AS n_hit",
                "coalesce(items, array()) AS items",
                "coalesce(array_except(near_items, items), array()) AS near_items",
            )
        )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = DEFAULT_WINDOW_SIZE, slop: int = 0
) -> DataFrame:
    """Return the ``docs`` that match none of ``items``, with all columns. Rows that share an id are dropped together."""
    matches = PositionalIndex.build(docs).find(items, window, slop)
    join_key = struct(col("doc_id").cast("long").alias("id"))
    return filter_by_decisions(
        docs,
        matches.select(join_key.alias("row_key"), lit(False).alias("kept")),
        join_key,
    )
