"""Compare positional index results with a brute-force scan. All documents and test items are synthetic."""

import random

import pytest

from loadloom.llm import decontamination, queries
from loadloom.llm.decontamination import PositionalIndex, drop_contaminated
from tests.compare import collect_sorted
from tests.llm.corpus import (
    ITEM_SCHEMA,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    tokenize_terms,
)

PASSAGE = tokenize_terms(generate_text(500, 30))
TEST_ITEMS = [
    *[(10, " ".join(PASSAGE))] * 2,
    (9, " ".join(PASSAGE[15:] + ["and", "more"])),
    (None, "Short Item"),
    (11, generate_text(905, 60_000)[-300:]),
    (12, "la " * 14),
    (13, None),
    (14, "..."),
]
DOCS = [
    *edge_case_documents(),
    (1, f"{generate_text(1, 20)} {', '.join(PASSAGE)}! {generate_text(2, 20)}", "a"),
    (2, " ".join(PASSAGE[:9]), "a"),
    (3, " ".join(PASSAGE[9:18]), "a"),
    (4, " ".join(PASSAGE[:6] + ["two", "others"] + PASSAGE[6:12]), "a"),
    *[(5, "a SHORT-item, short item", "b")] * 2,
    (None, "la " * 500, "b"),
    *((100 + seed, generate_text(seed, 60), "c") for seed in range(40)),
]


def find_item_matches(doc_terms, item_terms, width, slop):
    """Return the merged ``[start, end, is_exact]`` match spans of one item in one document."""
    ngrams = {
        tuple(item_terms[offset : offset + width])
        for offset in range(max(len(item_terms) - width, 0) + 1)
    } - {()}
    spans = set()
    for start, first_term in enumerate(doc_terms):
        for ngram in (ngram for ngram in ngrams if ngram[0] == first_term):
            remaining_terms = enumerate(
                doc_terms[start : start + len(ngram) + slop], start + 1
            )
            ends = [
                next(
                    (end for end, term in remaining_terms if term == target_term), None
                )
                for target_term in ngram
            ]
            if ends[-1]:
                spans.add((ends[-1] - start == len(ngram), start, ends[-1]))
    merged = []
    for is_exact, start, end in sorted(spans):
        if merged and merged[-1][2] == is_exact and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, is_exact])
    return merged


def find_all_matches(text, items, width, slop):
    doc_terms = tokenize_terms(text)
    return [
        (item_id, *span)
        for item_id, item_text in set(items)
        for span in find_item_matches(doc_terms, tokenize_terms(item_text), width, slop)
    ]


def assert_matches_brute_force(spark, docs, items, width, slop, **options):
    index = PositionalIndex.build(table(spark, docs), shard_bytes=3000)
    matches_df = index.find(table(spark, items, ITEM_SCHEMA), width, slop, **options)
    expected = [
        (doc_id, text, find_all_matches(text, items, width, slop))
        for doc_id, text, _ in docs
    ]
    assert collect_sorted(matches_df.drop("shard", "doc_no")) == sort_rows(
        (doc_id, *match) for doc_id, _, matches in expected for match in matches
    )

    expected_summary = []
    for doc_id, text, matches in expected:
        item_ids = [
            {
                "" if match[0] is None else str(match[0])
                for match in matches
                if match[3] == is_exact
            }
            for is_exact in (True, False)
        ]
        matched_positions = {
            position
            for _, start, end, is_exact in matches
            if is_exact
            for position in range(start, end)
        }
        expected_summary.append(
            (
                doc_id,
                len(tokenize_terms(text)),
                len(matched_positions),
                sorted(item_ids[0]),
                sorted(item_ids[1] - item_ids[0]),
            )
        )
    assert collect_sorted(index.summarise(matches_df)) == sort_rows(expected_summary)
    return {row[0]: row[2:] for row in expected_summary}


def test_exact_and_proximity_matches_do_not_cross_document_boundaries(spark):
    summary_by_doc = assert_matches_brute_force(spark, DOCS, TEST_ITEMS, 10, 2)
    assert [summary_by_doc[doc_id] for doc_id in (1, 2, 3, 4, 5)] == [
        (30, ["10", "9"], []),
        (0, [], []),
        (0, [], []),
        (0, [], ["10"]),
        (4, [""], []),
    ]
    assert summary_by_doc[None][0] == 500 and summary_by_doc[-6][1] == ["11"]


@pytest.mark.parametrize(("width", "slop"), [(1, 0), (4, 0), (5, 3)])
def test_small_vocabulary_matches_brute_force_across_blocks_and_batches(
    spark, monkeypatch, width, slop
):
    monkeypatch.setattr(decontamination, "STARTS_AT_ONCE", 300)
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("aaabbc", k=rng.randint(0, max_words)))
        for max_words in [40] * 60 + [8] * 12
    ]
    docs = [(doc_id, text, "") for doc_id, text in enumerate(texts[:60])]
    items = list(enumerate(texts[60:]))
    assert_matches_brute_force(spark, docs, items, width, slop, block_bytes=1000)


@pytest.mark.parametrize(
    ("docs", "items"), [([], TEST_ITEMS), (DOCS[:3], TEST_ITEMS), (DOCS[-5:], [])]
)
def test_handles_empty_tables_and_texts(spark, docs, items):
    assert_matches_brute_force(spark, docs, items, 10, 1)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = table(spark, DOCS)
    clean_df = drop_contaminated(docs_df, table(spark, TEST_ITEMS, ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted(clean_df, "doc_id", "text", "source") == sort_rows(
        row for row in DOCS if row[0] not in (1, 5, -6, None)
    )
