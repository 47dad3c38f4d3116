"""Count tokens without materializing token IDs, tokenizing each distinct pre-token in the corpus only once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, lit, log2, octet_length

from loadloom.llm.batches import (
    BLOCK_BYTES,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_text_blocks,
)
from loadloom.llm.rows import text_or_empty
from loadloom.llm.tables import materialize_with_row_ids, materialize
from loadloom.llm.tokenizer import BroadcastTokenizer

_BLOCK_BYTES = 2 * BLOCK_BYTES


def _count_pre_token_pieces(
    texts: DataFrame, tokenizer: BroadcastTokenizer
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens, codes, _ = tokenizer.get().pre_tokens(block["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens,
                    "occurrences": np.bincount(codes, minlength=len(pre_tokens)),
                }
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces", pa.array(tokenizer.get().count(batch["pre_token"]))
            )

    block_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token STRING, occurrences BIGINT"
    )
    corpus_counts = block_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return materialize(
        corpus_counts.mapInArrow(
            count_pieces, "pre_token STRING, occurrences BIGINT, pieces BIGINT"
        )
    )


def _split_by_frequency(
    vocabulary: DataFrame, budget_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries with the most occurrences per byte that together fit in ``budget_bytes``, and the rest."""
    entry_bytes = octet_length("pre_token") + 12
    frequency_bin = floor(8 * log2(col("occurrences") / entry_bytes))
    # Safe to collect: log-scaling 64-bit counts yields fewer than a thousand bins.
    for bin_id, bin_bytes in sorted(
        vocabulary.groupBy(frequency_bin).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    ):
        budget_bytes -= bin_bytes
        if budget_bytes < 0:
            return vocabulary.filter(frequency_bin > bin_id), vocabulary.filter(
                frequency_bin <= bin_id
            )
    return vocabulary, vocabulary.filter(lit(False))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = 10 << 20
) -> DataFrame:
    """Count the tokens in each document's full ``text``, using the ``tokenizers`` file at ``tokenizer_path``.

    Tokens are counted per distinct pre-token, joined to each document's pre-token frequencies, and summed. The
    most frequent pre-tokens, up to ``broadcast_bytes`` in size, are broadcast for a map-side join. Only the rare
    ones are shuffled, so the join has no hot keys. The counts do not depend on this split.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row. Null and empty texts count as 0.
    Duplicate rows and rows with null IDs are counted separately. Empty input produces empty output.
    Other columns are ignored, regardless of their names.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    frequent, rare = _split_by_frequency(
        _count_pre_token_pieces(texts, tokenizer), broadcast_bytes
    )
    frequent = spark.sparkContext.broadcast(
        frequent.select("pre_token", "pieces").toArrow().combine_chunks()
    )

    def sum_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            pre_tokens, codes, offsets = tokenizer.get().pre_tokens(block["text"])
            pairs, frequency = np.unique(
                offsets_to_parent_indices(offsets) << 32 | codes, return_counts=True
            )
            doc_indices = pairs >> 32
            pair_codes = pairs & 0xFFFFFFFF
            lookup_indices = pc.index_in(pre_tokens, frequent.value["pre_token"])
            piece_counts = (
                frequent.value["pieces"]
                .take(lookup_indices)
                .fill_null(-1)
                .to_numpy()[pair_codes]
            )
            is_rare = piece_counts < 0
            rare_entries = pa.StructArray.from_arrays(
                [pre_tokens.take(pair_codes[is_rare]), frequency[is_rare]],
                ["pre_token", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                    "counted": np.bincount(
                        doc_indices, frequency * np.maximum(piece_counts, 0), len(block)
                    ).astype(np.int64),
                    "rest": pa.ListArray.from_arrays(
                        sizes_to_offsets(
                            np.bincount(doc_indices[is_rare], minlength=len(block))
                        ),
                        rare_entries,
                    ),
                }
            )

    schema = "doc_id BIGINT, n_bytes BIGINT, counted BIGINT, rest ARRAY<STRUCT<pre_token: STRING, frequency: BIGINT>>"
    partial_counts = materialize_with_row_ids(texts.mapInArrow(sum_frequent, schema))
    joined = partial_counts.select("serial", inline("rest")).join(rare, "pre_token")
    rare_counts = joined.groupBy("serial").agg(
        F.sum(col("frequency") * col("pieces")).alias("remaining")
    )
    return partial_counts.join(rare_counts, "serial", "left").selectExpr(
        "doc_id", "n_bytes", "counted + coalesce(remaining, 0) AS n_tokens"
    )
