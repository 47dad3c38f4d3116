"""Compare leak reports and redacted texts with a brute-force scan. All documents and test items are synthetic."""

import random
import re

import pytest

from loadloom.llm import leaks
from loadloom.llm.decontamination import PositionalIndex
from loadloom.llm.leaks import redact_contaminated_passages, summarize_item_leaks
from tests.compare import collect_sorted
from tests.llm.corpus import ITEM_SCHEMA, sort_rows, table
from tests.llm.test_decontamination import DOCS, TEST_ITEMS, find_all_matches


def remove_leaks_brute_force(text, items, width, slop):
    words = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
    merged_spans = []
    for start, end in sorted(
        match[1:3] for match in find_all_matches(text, items, width, slop)
    ):
        if merged_spans and start < merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    for start, end in reversed(merged_spans):
        text = f"{text[: words[start].start()]}[removed]{text[words[end - 1].end() :]}"
    return text


def assert_removal_matches_brute_force(spark, docs, items, width, slop):
    docs_df = table(spark, docs)
    redacted_df = redact_contaminated_passages(
        docs_df, table(spark, items, ITEM_SCHEMA), width, slop
    )
    extra_values = ("extra",) * (len(docs_df.columns) - 3)
    expected = sort_rows(
        (
            doc_id,
            remove_leaks_brute_force(text, items, width, slop),
            source,
            *extra_values,
        )
        for doc_id, text, source in docs
    )
    assert (
        redacted_df.columns == docs_df.columns
        and sort_rows(redacted_df.collect()) == expected
    )
    return [row[1] for row in expected]


def test_redacts_only_contaminated_passages(spark):
    texts = assert_removal_matches_brute_force(
        spark,
        [*DOCS, (5, "é😀 short item 漢", "b"), (5, "clean", "b")],
        TEST_ITEMS,
        10,
        2,
    )
    assert {
        "a [removed], [removed]",
        "é😀 [removed] 漢",
        "clean",
        "[removed] ",
        "",
        None,
    } <= set(texts)
    assert not any(find_all_matches(text, TEST_ITEMS, 10, 0) for text in texts)


def test_redaction_handles_overlapping_matches_and_many_duplicate_rows(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(leaks, "COPIES_PER_GROUP", 7)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("aaabbc", k=rng.randint(3, max_words)))
        for max_words in [40] * 60 + [9] * 6
    ]
    docs = [(doc_id, text, "") for doc_id, text in enumerate(texts[:60])] + [
        (99, f"x {texts[60]} y", "")
    ] * 50
    assert_removal_matches_brute_force(spark, docs, list(enumerate(texts[60:])), 4, 1)


@pytest.mark.parametrize(("docs", "items"), [([], TEST_ITEMS), (DOCS[:5], [])])
def test_redaction_is_noop_for_empty_tables(spark, docs, items):
    assert_removal_matches_brute_force(spark, docs, items, 10, 0)


@pytest.mark.parametrize(
    ("docs", "items"), [(DOCS, TEST_ITEMS), ([], TEST_ITEMS), (DOCS[:5], [])]
)
def test_reports_every_item_with_its_matching_documents(spark, docs, items):
    doc_matches = [
        (doc_id, find_all_matches(text, items, 10, 2)) for doc_id, text, _ in docs
    ]
    expected = []
    for item_id in dict(items):
        matching_docs = [
            (-max(lengths), doc_id is None, doc_id)
            for doc_id, matches in doc_matches
            if (
                lengths := [
                    (end - start) * is_exact
                    for matched_item_id, start, end, is_exact in matches
                    if matched_item_id == item_id
                ]
            )
        ]
        exact_match_docs = [doc for doc in matching_docs if doc[0]]
        neg_max_length, _, example_doc_id = min(
            exact_match_docs, default=(0, True, None)
        )
        expected.append(
            (
                item_id,
                len(exact_match_docs),
                len(matching_docs) - len(exact_match_docs),
                -neg_max_length,
                example_doc_id,
            )
        )
    items = table(spark, items, ITEM_SCHEMA)
    assert collect_sorted(
        summarize_item_leaks(
            items, PositionalIndex.build(table(spark, docs)).find(items, slop=2)
        )
    ) == sort_rows(expected)
