"""Report benchmark leakage and redact contaminated passages using positional index matches."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from loadloom.llm.decontamination import DEFAULT_WINDOW_SIZE, PositionalIndex
from loadloom.llm.rows import broadcast_if_small, temp_column_name
from loadloom.llm.tables import materialize

# Must match the tokenization that the index uses for word positions.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Duplicate rows share the same spans. Salt the join into groups of about this many rows to avoid skew.
COPIES_PER_GROUP = 1_000


def summarize_item_leaks(items: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate ``matches`` from ``PositionalIndex.find`` into leakage statistics per benchmark ``item_id``.

    ``n_docs`` counts indexed rows with a phrase match, including duplicates, and ``n_near_docs`` counts rows with only
    a proximity match. ``longest_phrase`` is measured in words, and ``example_doc_id`` is the smallest id with a match
    of that length. Unmatched items, including those with no words, get zeros and a null example. Items with the same
    id, including null, are grouped together. Empty ``items`` returns no rows. Other columns are ignored.
    """
    item_key = struct("item_id").alias("item")
    doc_stats = matches.groupBy(item_key, "shard", "doc_no", "doc_id").agg(
        expr("max(end - start) FILTER (WHERE is_exact) AS words")
    )
    item_stats = doc_stats.groupBy("item").agg(
        count("words").alias("n_docs"),
        count_if(isnull("words")).alias("n_near_docs"),
        F.max("words").alias("longest_phrase"),
        expr(
            "min_by(doc_id, struct(-words, isnull(doc_id), doc_id)) FILTER (WHERE words > 0) AS example_doc_id"
        ),
    )
    report = items.select(item_key).distinct().join(item_stats, "item", "left")
    return report.fillna(0, ["n_docs", "n_near_docs", "longest_phrase"]).selectExpr(
        "item.item_id", "* EXCEPT (item)"
    )


def _replace_spans(text: str, spans: Iterable[dict], replacement: str) -> str:
    """Replace each run of overlapping word ``spans`` with ``replacement``. Spans must be sorted by start."""
    words = enumerate(_WORD_PATTERN.finditer(text))
    segments = []
    last_span_end = 0
    char_offset = 0
    for span in spans:
        if span["end"] <= last_span_end:
            continue
        for word_idx, word in words:
            if word_idx == span["start"]:
                segments.append(text[char_offset : word.start()])
            if word_idx == span["end"] - 1:
                last_span_end = span["end"]
                char_offset = word.end()
                break
    return replacement.join([*segments, text[char_offset:]])


def redact_contaminated_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    slop: int = 0,
    replacement: str = "[removed]",
) -> DataFrame:
    """Return all ``docs`` (``doc_id``, ``text``), substituting ``replacement`` for passages that match ``items``.

    This preserves the rest of a long document that quotes a test item. Matches come from ``PositionalIndex.find``.
    Overlapping matches are merged into one passage, from the start of its first word to the end of its last. If
    ``replacement`` contains no words, the surrounding words become adjacent and may form a new match.

    All other text, including null and empty values, and all other columns, regardless of name, are unchanged.
    Duplicate rows are preserved, and rows that share an id are each redacted based on their own text. Unmatched
    documents are not shuffled as long as few documents match. Empty input returns no rows.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    salt_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    matches = PositionalIndex.build(
        keyed_docs.select(col(key_col).alias("doc_id"), "text")
    ).find(items, window, slop)
    match_counts = matches.groupBy(
        "doc_id", "item_id", "start", "end", "is_exact"
    ).count()
    doc_spans = materialize(
        match_counts.groupBy(col("doc_id").alias(key_col)).agg(
            sort_array(collect_set(struct("start", "end"))).alias(spans_col),
            ceil(F.max("count") / COPIES_PER_GROUP).alias(salt_col),
        )
    )

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _replace_spans(text.as_py(), spans.as_py(), replacement)
                for text, spans in zip(texts, span_lists)
            ),
            pa.string(),
        )

    matched_keys = broadcast_if_small(
        doc_spans.select(key_col, salt_col), doc_spans.count()
    )
    salted_docs = keyed_docs.join(matched_keys, key_col).withColumn(
        salt_col, pmod(xxhash64(monotonically_increasing_id()), salt_col)
    )
    salted_spans = doc_spans.withColumn(
        salt_col, explode(sequence(lit(0), col(salt_col) - 1))
    )
    # Materialize before the join because a retried task could assign different salts.
    redacted_docs = (
        materialize(salted_docs)
        .join(salted_spans, [key_col, salt_col])
        .withColumn("text", redact("text", spans_col))
    )
    return (
        keyed_docs.join(matched_keys, key_col, "left_anti")
        .unionByName(redacted_docs.drop(salt_col, spans_col))
        .drop(key_col)
    )
