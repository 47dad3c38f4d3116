"""Pack documents into training sequences by concatenating their token ids and splitting at a fixed length."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    substr,
    when,
)

from loadloom.llm.batches import pack, iter_text_blocks
from loadloom.llm.rows import join_groups, text_or_empty
from loadloom.llm.tables import materialize
from loadloom.llm.tokenizer import BroadcastTokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")


def _tokenize(docs: DataFrame, tokenizer: BroadcastTokenizer, eos_id: int) -> DataFrame:
    """Return each document's token ids and token offset in its partition, materialized to keep the order stable."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_offset = 0
        for block in iter_text_blocks(batches):
            token_ids, offsets = tokenizer.get().encode(block["text"])
            token_ids = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE, copy=False), offsets[1:], eos_id
            )
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "part": np.full(len(block), TaskContext.get().partitionId()),
                    "earlier": block_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pack(token_ids, offsets),
                }
            )
            block_offset += len(token_ids)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return materialize(
        texts.mapInArrow(
            encode,
            "doc_id BIGINT, part BIGINT, earlier BIGINT, doc_tokens BIGINT, ids BINARY",
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``), each followed by ``eos_id``, into sequences of ``length`` tokens.

    The first pass tokenizes. A prefix sum over the partition totals then gives each document's global token offset,
    and the second pass splits documents at sequence boundaries. Only the last sequence can be short.

    Returns one row per document segment with ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32 values).
    A null or empty text produces only ``eos_id``, and a long text spans multiple sequences. Documents are packed in
    input order, including duplicate rows and rows with null ids. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one id")
    tokenized_docs = _tokenize(
        docs, BroadcastTokenizer(docs.sparkSession, tokenizer_path), eos_id
    )
    partition_totals = tokenized_docs.groupBy("part").agg(
        count("*").alias("group_size"), F.sum("doc_tokens").alias("total")
    )
    partition_offsets = partition_totals.withColumn(
        "part_start", F.sum("total").over(Window.orderBy("part")) - col("total")
    )

    docs_with_offsets = join_groups(
        tokenized_docs, partition_offsets, ["part"]
    ).withColumn("first", col("part_start") + col("earlier"))
    sequence_ids = expr(
        f"sequence(first DIV {length}, (first + doc_tokens - 1) DIV {length})"
    )
    global_start = greatest("first", col("sequence_id") * length)
    segment_length = (
        least(col("first") + col("doc_tokens"), (col("sequence_id") + 1) * length)
        - global_start
    )
    start_in_doc = global_start - col("first")
    return docs_with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start_in_doc.alias("start"),
        segment_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (global_start % length).alias("offset"),
        substr(
            "ids",
            start_in_doc * TOKEN_ID_DTYPE.itemsize + 1,
            segment_length * TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``pack_documents`` segments into ``sequence_id``, ``ids``, ``n_tokens`` and ``boundaries``.

    A short sequence is padded to ``length`` with ``pad_id``, unless its token count is a power of two. ``boundaries``
    lists each segment's ``offset``, ``length``, ``doc_id`` and ``start``, for attention masks and position ids.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    ordered_ids = sort_array(collect_list(F.struct("offset", "ids")))["ids"]
    sequences = segments.groupBy("sequence_id").agg(
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(F.struct("offset", "length", "doc_id", "start"))).alias(
            "boundaries"
        ),
    )
    padded_ids = rpad(
        "ids", length * TOKEN_ID_DTYPE.itemsize, lit(struct.pack("<I", pad_id))
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )
