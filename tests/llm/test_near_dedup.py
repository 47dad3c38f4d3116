import math
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from loadloom.llm import near_dedup, queries, shingles
from loadloom.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from loadloom.llm.shingles import build_shingle_vectors
from loadloom.llm.weighted_minhash import WeightedSet, sample, weighted_jaccard
from tests.compare import collect_sorted
from tests.llm.corpus import (
    find_connected_components,
    replace_random_words,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
)


def compute_tfidf_weights(texts) -> list[dict]:
    shingle_counts = []
    for text in texts:
        words = (text or "").lower().encode().split()
        shingle_counts.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
    doc_freqs = Counter(shingle for tfs in shingle_counts for shingle in tfs)
    idf = {
        shingle: 2 - math.log(count) / math.log(len(shingle_counts))
        for shingle, count in doc_freqs.items()
    }
    return [
        {shingle: (1 + math.log(tf)) * idf[shingle] for shingle, tf in tfs.items()}
        for tfs in shingle_counts
    ]


def brute_force_clusters(ids, texts) -> list[tuple]:
    vectors = compute_tfidf_weights(texts)
    totals = [sum(vector.values()) for vector in vectors]
    edges = []
    for a, b in combinations(range(len(vectors)), 2):
        intersection = sum(
            min(vectors[a][shingle], vectors[b][shingle])
            for shingle in vectors[a].keys() & vectors[b].keys()
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            edges.append((a, b))
    labels = find_connected_components(len(vectors), edges)
    clusters = [
        [doc_id for doc_id, other_label in zip(ids, labels) if other_label == label]
        for label in labels
    ]
    return sort_rows(
        (key, min(set(cluster) - {None}, default=None), len(cluster))
        for key, cluster in zip(ids, clusters)
    )


def make_near_duplicate_documents() -> list[tuple]:
    """Build many variants on both sides of the threshold, a chain of small edits, and texts that share a passage."""
    base = generate_text(1, 300)
    passage = generate_text(2, 150)
    chain = [generate_text(3, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed=500 + step))
    texts = [
        *[base] * 20,
        base.upper(),
        *(replace_random_words(base, 1 + seed % 12, seed) for seed in range(70)),
        *chain,
    ]
    texts += [
        f"{passage} {generate_text(100 + extra, 2 * extra)}" for extra in range(1, 25)
    ]
    texts += [
        "two words",
        "Two\twords",
        "two words more",
        "again " * 500,
        "again " * 480,
        generate_text(905, 60_000)[50:],
    ]
    return [
        *((key, text, "a") for key, text in enumerate(texts[::-1])),
        *edge_case_documents(),
    ]


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = np.arange(400, dtype=np.uint32)
    weights = rng.uniform(0.2, 9, 400).astype(np.float32)
    left = WeightedSet(elements[:300], weights[:300], weights[:300].sum())
    for start, factor in ((0, 1), (0, 0.5), (30, 1), (100, 3)):
        scaled = factor * weights[start : start + 300]
        right = WeightedSet(elements[start : start + 300], scaled, scaled.sum())
        collision_rate = np.mean(
            sample(*left[:2], 4000, seed=1) == sample(*right[:2], 4000, seed=1)
        )
        assert collision_rate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


@pytest.fixture
def with_relays(monkeypatch):
    """Force the relayed shingle aggregation path used for corpora with many shards."""
    monkeypatch.setattr(shingles, "_SHARD_BYTES", 16 << 10)
    monkeypatch.setattr(shingles, "_DIRECT_SHARDS", 0)


@pytest.fixture(params=["direct", "relayed"])
def either_way(request):
    if request.param == "relayed":
        request.getfixturevalue("with_relays")


def test_shingle_weights_use_global_document_frequencies(spark, either_way):
    texts = [text for _, text, _ in make_near_duplicate_documents()]
    actual = build_shingle_vectors(
        table(spark, [(key, text, "a") for key, text in enumerate(texts)]), 5
    ).collect()
    vectors = compute_tfidf_weights(texts)
    doc_freqs = Counter(shingle for vector in vectors for shingle in vector)
    assert len(actual) == len(texts)
    for row in actual:
        vector = vectors[row.row_key.id]
        shared_weights = sorted(
            weight for shingle, weight in vector.items() if doc_freqs[shingle] > 1
        )
        np.testing.assert_allclose(
            np.sort(np.frombuffer(row.weights, np.float32)), shared_weights, rtol=1e-6
        )
        assert row.total == pytest.approx(sum(vector.values()))


def test_hot_shingle_is_preaggregated_to_one_count_per_relay(
    spark, with_relays, monkeypatch
):
    captured_reports = []
    original_ask_shards = shingles._ask_shards
    monkeypatch.setattr(shingles, "task_count", lambda spark: 4)
    monkeypatch.setattr(
        shingles,
        "_ask_shards",
        lambda reports, layout: captured_reports.append(reports)
        or original_ask_shards(reports, layout),
    )
    docs_df = spark.range(12, numPartitions=12).selectExpr(
        "id AS doc_id", "'the same five words again' AS text"
    )
    assert collect_sorted(
        build_shingle_vectors(docs_df, 5), "row_key.id", "shared", "total"
    ) == [(key, 1, 1) for key in range(12)]
    counts = np.frombuffer(
        b"".join(
            row.df for row in captured_reports[0].where("roster IS NULL").collect()
        ),
        np.float32,
    )
    assert len(counts) == 2 and counts.sum() == 12


def test_clusters_match_brute_force_with_small_tiles(spark, without_broadcasts):
    rows = make_near_duplicate_documents()
    actual = find_near_duplicates(
        table(spark, rows), NearDedupConfig(tile_rows=16, split_rows=4)
    ).collect()
    expected = brute_force_clusters([row[0] for row in rows], [row[1] for row in rows])
    assert (
        sort_rows(row[:3] for row in actual) == expected
        and 30 < max(size for *_, size in expected) < 85
    )
    representatives = [row for row in actual if row.kept]
    assert sum(row.class_size for row in representatives) == len(rows) and all(
        row.doc_id == row.class_id for row in representatives
    )


def make_templated_pages(count: int, suffix_length_fn) -> list[str]:
    """Build pages from one template plus a unique suffix, each followed by a near-duplicate without its last word."""
    pages = (
        f"{generate_text(1, 200)} {generate_text(10 + page, suffix_length_fn(page))}"
        for page in range(count // 2)
    )
    return [text for page in pages for text in (page, page.rsplit(maxsplit=1)[0])]


def test_templated_pages_around_threshold_match_brute_force(spark):
    texts = make_templated_pages(300, lambda page: 9 + page % 25)
    result_df = find_near_duplicates(
        table(spark, [(key, text, "a") for key, text in enumerate(texts)])
    )
    expected = brute_force_clusters(range(len(texts)), texts)
    assert collect_sorted(result_df, "doc_id", "class_id", "class_size") == expected
    assert (
        min(size for *_, size in expected) == 2
        and max(size for *_, size in expected) > 50
    )


@pytest.mark.parametrize("own_words", [18, 30])
def test_templated_pages_pair_only_with_their_near_duplicates(
    spark, monkeypatch, own_words
):
    captured_tiles = []
    original_deal_tiles = near_dedup.deal_tiles
    monkeypatch.setattr(
        near_dedup,
        "deal_tiles",
        lambda *args: captured_tiles.append(original_deal_tiles(*args))
        or captured_tiles[-1],
    )
    texts = make_templated_pages(2000, lambda page: own_words)
    result_df = find_near_duplicates(
        table(spark, [(key, text, "a") for key, text in enumerate(texts)])
    )
    assert collect_sorted(result_df, "doc_id", "class_id") == [
        (key, key - key % 2) for key in range(2000)
    ]
    assert captured_tiles[-1].count() < 3 * 2000


def test_only_entries_that_could_match_outside_leader_component_are_rechecked(spark):
    def make_bucket(leader: int, *entries: tuple) -> list[tuple]:
        return [
            (-leader, leader, *entry) for entry in ((leader, leader, 1.0), *entries)
        ]

    resolved = make_bucket(10, (11, 10, 0.9))
    well_separated = make_bucket(20, (21, 20, 0.9), (22, 22, 0.6), (23, 22, 0.5))
    borderline = make_bucket(
        30, (31, 30, 0.91), (32, 30, 0.9), (33, 33, 0.7), (34, 33, 0.6)
    )
    schema = (
        "bucket BIGINT, leader BIGINT, node BIGINT, component BIGINT, similarity DOUBLE"
    )
    unresolved_df = near_dedup._find_unresolved_entries(
        table(spark, resolved + well_separated + borderline, schema), threshold=0.8
    )
    assert collect_sorted(unresolved_df, "node", "is_probe") == [
        (22, False),
        (23, False),
        (32, True),
        (33, False),
        (34, False),
    ]


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    docs_pdf = pd.read_parquet(data_root / "sf0.001/documents.parquet")
    result_df = queries.near_copies(spark, str(data_root / "sf0.001"))
    assert collect_sorted(
        result_df, "doc_id", "class_id", "class_size"
    ) == brute_force_clusters(docs_pdf.doc_id, docs_pdf.text)


def test_single_row_is_preserved(spark):
    docs_df = table(spark, [(1, "alone", None)])
    assert drop_near_duplicates(docs_df).collect() == docs_df.collect()
