"""Top-k search matches brute-force BM25 scoring. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from loadloom.llm import lexical_search, queries
from loadloom.llm.batches import sizes_to_offsets
from loadloom.llm.lexical_search import Bm25, LexicalIndex
from loadloom.llm.max_score import (
    ImpactPostings,
    Query,
    find_top_k_documents,
    compute_prefix_upper_bounds,
)
from loadloom.llm.result_sql import RANKED_DOCUMENTS_SQL
from tests.compare import collect_sorted
from tests.llm.corpus import (
    ITEM_SCHEMA,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    tokenize_terms,
)

DOCS = [
    *edge_case_documents(),
    *((number, generate_text(number, 5 + number % 90), "a") for number in range(300)),
    *((1000 - number, generate_text(7, 12).upper(), "b") for number in range(30)),
    (None, generate_text(7, 12).upper(), "b"),
    (2000, "CAFÉ_Café[x]`y`@z 42", "c"),
]
QUERIES = [
    *((number, generate_text(number, 25)) for number in range(0, 60, 7)),
    *[(100, generate_text(7, 12).upper() * 2)] * 2,
    (100, "ba ba ba de"),
    (None, "café 漢字 42 unheard"),
    (101, None),
    (102, " ?! "),
    (103, "x" * 20_000),
]


def brute_force_bm25(docs, items, k, k1=12, b=25):
    term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text, _ in docs
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, tfs in term_counts for term in tfs)
    total_terms = sum(tfs.total() for _, tfs in term_counts)
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_counts) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id, text in set(items):
        hits = []
        for doc_id, tfs in term_counts:
            length_norm = 100 - b + b * tfs.total() * len(term_counts) // total_terms
            matched_terms = [term for term in tokenize_terms(text) if term in tfs]
            score = sum(
                idf[term] * (10**9 * tfs[term] // (1000 * tfs[term] + k1 * length_norm))
                for term in matched_terms
            )
            hits += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        yield from (
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(sorted(hits)[:k], 1)
        )


@pytest.fixture(scope="module")
def index(spark):
    return LexicalIndex.build(table(spark, DOCS), shard_bytes=2000).add_pairs(
        table(spark, QUERIES[3:], ITEM_SCHEMA)
    )


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_sharded_search_matches_brute_force(spark, index, k):
    assert index.totals.shards > 30
    assert collect_sorted(
        index.search(table(spark, QUERIES, ITEM_SCHEMA), k)
    ) == sort_rows(brute_force_bm25(DOCS, QUERIES, k))


def test_search_matches_brute_force_with_small_blocks_multilevel_merge_and_no_pairs(
    spark, index, monkeypatch
):
    monkeypatch.setattr(lexical_search, "MERGED_TASKS", 2)
    index_without_pairs = LexicalIndex(
        index.lists, bm25=Bm25(k1_tenths=9, b_percent=75)
    )
    result_df = index_without_pairs.search(
        table(spark, QUERIES, ITEM_SCHEMA), 5, block_bytes=2500
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force_bm25(DOCS, QUERIES, 5, k1=9, b=75)
    )


def test_pair_postings_contain_documents_with_both_terms(spark):
    docs = [
        (1, "a b", ""),
        (2, "a a a c", ""),
        (3, "b a b", ""),
        (4, "a", ""),
        (5, "d", ""),
    ]
    index = LexicalIndex.build(table(spark, docs, partitions=1)).add_pairs(
        table(spark, [(1, "c a b")], ITEM_SCHEMA)
    )
    pairs = {(row.common, row.rare): row for row in index.pairs.collect()}
    assert {
        pair: np.frombuffer(row.shared_docs, np.uint16).tolist()
        for pair, row in pairs.items()
    } == {
        ("a", "b"): [0, 2],
        ("b", "c"): [],
    }
    assert (
        pairs["a", "b"].joint_peak == next(brute_force_bm25(docs, [(1, "a b")], 1))[3]
    )
    assert pairs["b", "c"].joint_peak == 0


def test_pair_upper_bounds_are_valid_and_reduce_scanned_postings():
    np_rng = np.random.default_rng(0)
    py_rng = random.Random(0)
    postings_scanned = Counter()
    has_term = np_rng.random((40, 2000)) < 0.9 * np.arange(1, 41)[:, None] ** -1.5
    impacts = (
        has_term * np_rng.integers(1, 100, has_term.shape) * np.arange(5, 45)[:, None]
    )

    class CountingPostings(ImpactPostings):
        def walk(self, term):
            postings_scanned[bool(self.pairs)] += has_term[term].sum()
            return super().walk(term)

    args = (
        2000,
        np.nonzero(has_term)[1],
        impacts[has_term],
        sizes_to_offsets(has_term.sum(1)),
    )
    base_postings = ImpactPostings(*args)
    without_pairs = CountingPostings(*args)
    with_pairs = CountingPostings(*args)
    for _ in range(300):
        terms = sorted(py_rng.sample(range(40), py_rng.randint(2, 12)))
        query = Query(terms, py_rng.choices([1, 1, 1, 2, 5], k=len(terms)))
        with_pairs.pairs = {
            pair: base_postings.intersect(*pair) for pair in pairwise(terms)
        }
        prefix_scores = np.cumsum(
            impacts[terms] * np.array(query.repeats)[:, None], axis=0
        )
        tight_bounds, loose_bounds = (
            np.array(compute_prefix_upper_bounds(query, postings)[0][1:])
            for postings in (with_pairs, without_pairs)
        )
        assert (prefix_scores.max(1) <= tight_bounds).all() and (
            tight_bounds <= loose_bounds
        ).all()
        min_score = py_rng.choice([1, int(np.sort(prefix_scores[-1])[-5])])
        for postings in (without_pairs, with_pairs):
            docs, scores = find_top_k_documents(query, postings, 5, min_score)
            assert scores.tolist() == prefix_scores[-1, docs].tolist()
            assert set(
                np.flatnonzero(prefix_scores[-1] >= np.sort(prefix_scores[-1])[-5])
            ) <= set(docs)
    assert postings_scanned[True] < 0.95 * postings_scanned[False]


@pytest.mark.parametrize(
    ("docs", "items"), [([], QUERIES[:2]), (DOCS[:3], QUERIES[:2]), (DOCS[-5:], [])]
)
def test_search_without_matches_returns_empty_result(spark, docs, items):
    items = table(spark, items, ITEM_SCHEMA)
    result_df = LexicalIndex.build(table(spark, docs)).add_pairs(items).search(items)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.isEmpty()


def test_shard_document_count_does_not_overflow_posting_ids(spark):
    docs_df = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "if(id = 69999, 'a b', 'a') AS text"
    )
    items_df = table(spark, [("last", "b")], "item_id STRING, text STRING")
    assert collect_sorted(
        LexicalIndex.build(docs_df).search(items_df), "item_id", "doc_id"
    ) == [("last", 69_999)]
