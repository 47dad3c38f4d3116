"""BM25 ranked search (Robertson and Zaragoza 2009), using integer scores for reproducibility across platforms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    row_number,
    spark_partition_id,
)

from loadloom.llm.batches import sizes_to_offsets, pack, unpack
from loadloom.llm.max_score import (
    ImpactPostings,
    PairPostings,
    Query,
    find_top_k_documents,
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
from loadloom.llm.tables import materialize

QUERY_BLOCK_BYTES = 512 << 10

# Maximum fan-in: the number of tasks whose top-k results for a query are merged in one step.
MERGED_TASKS = 1024

_PAIRS_SCHEMA = (
    "shard BIGINT, common STRING, rare STRING, shared_docs BINARY, joint_peak BIGINT"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation k1 in tenths and length normalisation b in percent. Scores are scaled by 1e9."""

    k1_tenths: int = 12
    b_percent: int = 25

    @staticmethod
    def weight(df: int, n_docs: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def dampers(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return k1 times each document's length norm, scaled by 1000. Uses Python integers to avoid overflow."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * n_docs) // max(n_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def saturation(tf: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + length_norms)


def _encode_document_postings(occurrences: Occurrences) -> dict[str, pa.Array]:
    docs = occurrences.owners[occurrences.positions]
    is_posting_start = np.ones(len(docs) + 1, bool)
    is_posting_start[1:-1] = docs[1:] != docs[:-1]
    is_posting_start[occurrences.bounds] = True
    posting_starts = np.flatnonzero(is_posting_start)
    offsets = posting_starts.searchsorted(occurrences.bounds)
    return {
        "df": pa.array(np.diff(offsets), pa.int32()),
        "postings": delta_encode(docs[posting_starts[:-1]], offsets, np.uint16),
        "frequencies": pack(np.diff(posting_starts).astype(np.uint32), offsets),
    }


class _WeightedQueryBlock:
    """A block of queries with the corpus statistics that a task needs to score them."""

    def __init__(
        self,
        block: QueryBlock,
        doc_freqs: dict[int, int],
        n_docs: int,
        n_terms: int,
        bm25: Bm25,
    ):
        self.item_ids = block.item_ids
        self.vocabulary = block.vocabulary
        self.n_docs = n_docs
        self.n_terms = n_terms
        self.bm25 = bm25
        sort_keys = [
            (-doc_freqs.get(term, 0), text)
            for term, text in enumerate(block.vocabulary.to_pylist())
        ]
        self.weights = np.array(
            [bm25.weight(-neg_doc_freq, n_docs) for neg_doc_freq, _ in sort_keys],
            np.int64,
        )
        self.queries = []
        for start, end in pairwise(block.bounds):
            term_counts = dict(
                zip(
                    *(
                        values.tolist()
                        for values in np.unique(
                            block.terms[start:end], return_counts=True
                        )
                    )
                )
            )
            terms = sorted(
                term_counts.keys() & doc_freqs.keys(), key=sort_keys.__getitem__
            )
            self.queries.append(Query(terms, [term_counts[term] for term in terms]))
        self.pairs = sorted(
            {pair for query in self.queries for pair in pairwise(query.terms)}
        )

    def spelled(self, pairs: list[tuple[int, int]]) -> dict[str, pa.Array]:
        common_terms, rare_terms = np.array(pairs, np.int64).reshape(-1, 2).T
        return {
            "common": self.vocabulary.take(common_terms),
            "rare": self.vocabulary.take(rare_terms),
        }

    def impact_lists(self, shard: Shard) -> ImpactPostings:
        docs, offsets = shard.postings(np.uint16, len(self.weights))
        tf = unpack(shard.lists["frequencies"], np.uint32)[0].astype(np.int64)
        saturation = self.bm25.saturation(
            tf, self.bm25.dampers(shard.lengths, self.n_docs, self.n_terms)[docs]
        )
        return ImpactPostings(
            len(shard.lengths),
            docs,
            np.repeat(self.weights, np.diff(offsets)) * saturation,
            offsets,
        )

    def intersect_pairs(self, shards: Iterator[Shard]) -> Iterator[pa.RecordBatch]:
        """Emit a row for each pair whose terms both occur in a shard, even if their intersection is empty."""
        for shard in shards:
            postings = self.impact_lists(shard)
            if pairs := [
                pair
                for pair in self.pairs
                if postings.peaks[pair[0]] and postings.peaks[pair[1]]
            ]:
                docs, max_impacts = zip(*(postings.intersect(*pair) for pair in pairs))
                shared_docs = pack(
                    np.concatenate(docs).astype(np.uint16),
                    sizes_to_offsets(list(map(len, docs))),
                )
                pair_columns = {
                    "shared_docs": shared_docs,
                    "joint_peak": pa.array(max_impacts, pa.int64()),
                }
                yield pa.record_batch(
                    {"shard": np.full(len(pairs), shard.number)}
                    | self.spelled(pairs)
                    | pair_columns
                )

    def _pair_lists(self, shard: Shard) -> dict[tuple[int, int], PairPostings]:
        rows = shard.rows.filter(pc.is_valid(shard.rows["pair_no"]))
        docs, offsets = unpack(rows["shared_docs"], np.uint16)
        entries = zip(
            rows["pair_no"].to_pylist(),
            pairwise(offsets.tolist()),
            rows["joint_peak"].to_pylist(),
        )
        return {
            self.pairs[pair_no]: PairPostings(docs[start:end], max_impact)
            for pair_no, (start, end), max_impact in entries
        }

    def rank(self, shards: Iterator[Shard], k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` across a task's shards. The current k-th score is the next shard's threshold."""
        # Each column is (negated score, id is null, id), so an ascending sort puts the best hit first.
        top_hits = [np.empty((3, 0), np.int64)] * len(self.queries)
        for shard in shards:
            postings = self.impact_lists(shard)
            postings.pairs = self._pair_lists(shard)
            ids = np.stack(
                [
                    shard.doc_ids.is_null().to_numpy(False),
                    shard.doc_ids.fill_null(0).to_numpy(),
                ]
            )
            for query_no, (query, hits) in enumerate(zip(self.queries, top_hits)):
                docs, scores = find_top_k_documents(
                    query, postings, k, -int(hits[0, -1]) if hits.shape[1] == k else 1
                )
                if len(docs):
                    merged = np.hstack([hits, np.vstack([-scores, ids[:, docs]])])
                    top_hits[query_no] = merged[:, np.lexsort(merged[::-1])[:k]]
        if top_hits:
            neg_scores, is_null, ids = np.hstack(top_hits)
            query_nos = np.repeat(
                np.arange(len(top_hits)), [hits.shape[1] for hits in top_hits]
            )
            columns = [
                query_nos,
                self.item_ids.take(query_nos),
                pa.array(ids, mask=is_null > 0),
                -neg_scores,
            ]
            yield pa.record_batch(columns, ["query_no", "item_id", "doc_id", "score"])


def _select_top_k(hits: DataFrame, k: int, *keys: str) -> DataFrame:
    window = Window.partitionBy("query_no", *keys).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


class LexicalIndex(ShardedIndex):
    """A sharded inverted index of term postings with frequencies (``lists``) and optional pair postings (``pairs``).

    Pair postings only tighten score bounds, so results are the same with all, some or none of them. Their maximum
    impacts are valid only for these ``lists`` and ``bm25`` parameters, so save and load all three together.
    """

    def __init__(
        self, postings: DataFrame, pairs: DataFrame | None = None, bm25: Bm25 = Bm25()
    ):
        super().__init__(postings)
        self.pairs = (
            self.spark.createDataFrame([], _PAIRS_SCHEMA).limit(0)
            if pairs is None
            else pairs
        )
        self.bm25 = bm25

    @classmethod
    def build(
        cls, docs: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
    ) -> LexicalIndex:
        """Index every term in the full text of ``docs`` (``doc_id``, ``text``). Other columns are ignored.

        Each row is a separate document, including duplicates and rows with a null id. Null or empty texts have no
        terms and are excluded from the corpus statistics.
        """
        return cls(
            build_inverted_index(
                docs,
                _encode_document_postings,
                "df INT, postings BINARY, frequencies BINARY",
                shard_bytes,
            ),
            bm25=bm25,
        )

    def _weigh(self, block: QueryBlock) -> _WeightedQueryBlock:
        doc_freqs = (
            self.lists_for(block)
            .filter("term_no >= 0")
            .groupBy("term_no")
            .sum("df")
            .collect()
        )
        return _WeightedQueryBlock(
            block, dict(doc_freqs), self.totals.docs, self.totals.terms, self.bm25
        )

    def add_pairs(
        self, query_log: DataFrame, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> LexicalIndex:
        """Precompute the intersection and maximum joint impact of logged query terms adjacent by document frequency."""
        for block in iter_query_blocks(query_log, block_bytes):
            pairs = self.map_shards(
                self.lists_for(block), self._weigh(block).intersect_pairs, _PAIRS_SCHEMA
            )
            self.pairs = self.pairs.unionByName(materialize(pairs))
        return self

    def search(
        self, queries: DataFrame, k: int = 20, block_bytes: int = QUERY_BLOCK_BYTES
    ) -> DataFrame:
        """Find the exact top ``k`` documents with a positive score for each of ``queries`` (``item_id``, ``text``).

        Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending id, nulls last.
        Terms are weighted by their frequency in the query. Queries with no terms and empty inputs return no rows.
        Queries are deduplicated, but different texts with the same id, including null, are searched separately.
        Other columns are ignored.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        return reduce(
            DataFrame.union,
            [
                self._search(block, k)
                for block in iter_query_blocks(queries, block_bytes)
            ],
        )

    def _search(self, block: QueryBlock, k: int) -> DataFrame:
        weighted_block = self._weigh(block)
        query_pairs = pa.table(
            weighted_block.spelled(weighted_block.pairs)
            | {"pair_no": np.arange(len(weighted_block.pairs))}
        )
        pairs = self.pairs.join(
            broadcast(self.spark.createDataFrame(query_pairs)), ["common", "rare"]
        )
        rows = (
            self.lists_for(block)
            .drop("df")
            .unionByName(pairs.drop("common", "rare"), allowMissingColumns=True)
        )

        schema = (
            f"query_no BIGINT, item_id {block.id_type}, doc_id BIGINT, score BIGINT"
        )
        n_tasks = self.tasks
        hits = self.map_shards(
            rows, partial(weighted_block.rank, k=k), schema
        ).withColumn("task", spark_partition_id())
        while n_tasks > MERGED_TASKS:
            n_tasks = math.ceil(n_tasks / MERGED_TASKS)
            hits = _select_top_k(
                hits.withColumn("task", col("task") % n_tasks), k, "task"
            )
        return materialize(
            _select_top_k(hits, k).select("item_id", "rank", "doc_id", "score")
        )
