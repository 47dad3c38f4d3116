"""Compare incrementally built, persisted indexes with a full scan of all batches. All texts are synthetic."""

from datetime import timedelta

import pytest

from loadloom.llm.index_store import LexicalIndexStore, PositionalIndexStore
from loadloom.llm.lexical_search import Bm25
from loadloom.sources.unused import find_unused
from tests.compare import collect_sorted
from tests.failures import stopped_at
from tests.llm import test_decontamination as leaked
from tests.llm.corpus import ITEM_SCHEMA, sort_rows, table
from tests.llm.test_lexical_search import DOCS, QUERIES, brute_force_bm25


def test_search_uses_statistics_from_all_batches_and_ignores_stale_pairs(
    spark, tmp_path
):
    store = LexicalIndexStore(spark, str(tmp_path))
    queries_df = table(spark, QUERIES, ITEM_SCHEMA)
    store.add("first", table(spark, DOCS[:150]), shard_bytes=20_000)
    store.store_pairs(queries_df)
    assert not store.index().pairs.isEmpty()
    assert (
        LexicalIndexStore(spark, str(tmp_path), Bm25(b_percent=75))
        .index()
        .pairs.isEmpty()
    )

    store.add("second", table(spark, DOCS[150:]), shard_bytes=20_000)
    assert store.index().pairs.isEmpty()
    store.store_pairs(queries_df)
    store.add("first", table(spark, DOCS[:150]))
    index = LexicalIndexStore(spark, str(tmp_path)).index()
    assert not index.pairs.isEmpty()
    assert collect_sorted(index.search(queries_df)) == sort_rows(
        brute_force_bm25(DOCS, QUERIES, 20)
    )
    unused_df = find_unused(spark, str(tmp_path), timedelta(0))
    assert collect_sorted(unused_df, "table_name", "reason") == [
        ("pairs/after-00000001", "retired_stage")
    ]


def test_interrupted_empty_and_replayed_batches_are_indexed_exactly_once(
    spark, tmp_path
):
    def assert_matches_full_scan(index, docs):
        expected = (
            (doc_id, *match)
            for doc_id, text, _ in docs
            for match in leaked.find_all_matches(text, leaked.TEST_ITEMS, 10, 1)
        )
        matches_df = index.find(table(spark, leaked.TEST_ITEMS, ITEM_SCHEMA), slop=1)
        assert collect_sorted(matches_df.drop("shard", "doc_no")) == sort_rows(expected)

    store = PositionalIndexStore(spark, str(tmp_path))
    early_docs = leaked.DOCS[:16]
    late_docs = leaked.DOCS[16:]
    assert_matches_full_scan(store.index(), [])
    store.add("early", table(spark, early_docs))
    store.add("nothing", table(spark, []))
    with stopped_at("lists/00000002"):
        store.add("late", table(spark, late_docs))
    assert store.deliveries() == ["early", "nothing"]
    for _ in range(2):
        store.add("late", table(spark, late_docs))
    assert_matches_full_scan(store.index(), leaked.DOCS)
    assert_matches_full_scan(store.index("late"), late_docs)


def test_rejects_unknown_batch_and_mismatched_index_type(spark, tmp_path):
    with pytest.raises(ValueError, match="no deliveries"):
        PositionalIndexStore(spark, str(tmp_path)).index("absent")
    with pytest.raises(ValueError, match="kind was PositionalIndex"):
        LexicalIndexStore(spark, str(tmp_path))
