"""TF-IDF weights of word shingles, using corpus-wide document frequencies and without shuffling any text.

A corpus has about as many shingles as words, so many shingles are packed into each shuffled row (a message):

1. Each block of documents pre-aggregates its shingle counts and hash-partitions the distinct shingles into shards.
   However common a shingle is, its shard receives at most one posting for it per block.
2. Each shard sums the counts and returns document frequencies only for shingles that occur in multiple documents.
3. Each block builds vectors from the responses. A shingle with no response cannot match any other document, so
   only the total weight of those shingles is kept.

The numbers of blocks and shards both grow with the corpus. Once a message would hold only a few shingles, an
intermediate aggregation stage of relays is added. A relay merges messages from many blocks and forwards each shingle
once, limiting fan-in and fan-out to about the square root of the number of blocks or shards. The vectors are the same
with or without relays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length

from loadloom.llm.batches import (
    arrow_schema,
    offsets_to_parent_indices,
    pack,
    find_run_offsets,
    split_words,
    iter_text_blocks,
    unpack,
)
from loadloom.llm.rows import document_key, text_or_empty
from loadloom.llm.weighted_minhash import hash_uint64
from loadloom.session import task_count

# Target shard size, in bytes of input text.
_SHARD_BYTES = 4 << 20

# Up to this many shards, each block-to-shard message holds dozens of shingles, so relays are not needed.
_DIRECT_SHARDS = 16_384

# A posting records that the document at index ``slot`` of a block contains a shingle ``tf`` times, and that ``df``
# documents contain it. A 48-bit hash is enough to distinguish shingles within a shard or a block.
_POSTING_DTYPES = {
    "low": np.uint32,
    "high": np.uint16,
    "slot": np.uint16,
    "tf": np.uint32,
    "df": np.float32,
}

# In relayed postings, the slot also includes the source block ID.
_RELAY_POSTING_DTYPES = _POSTING_DTYPES | {
    "slot": np.dtype([("block", np.int64), ("slot", np.uint16)])
}

_ROW_KEY_SCHEMA = "STRUCT<id: BIGINT, content: BIGINT>"
_MESSAGE_SCHEMA = (
    f"shard INT, block BIGINT, {', '.join(f'{name} BINARY' for name in _POSTING_DTYPES)}, "
    f"roster ARRAY<STRUCT<row_key: {_ROW_KEY_SCHEMA}, mass: DOUBLE>>"
)
VECTORS_SCHEMA = (
    f"row_key {_ROW_KEY_SCHEMA}, elements BINARY, weights BINARY, shared DOUBLE, total DOUBLE, mean_idf DOUBLE, "
    "prefix ARRAY<BIGINT>, short_prefix BIGINT"
)

Postings = dict[str, np.ndarray]


def term_weight(tf: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency, which keeps a heavily repeated phrase from dominating a text."""
    return 1 + np.log(tf, dtype=np.float64)


def inverse_document_frequency(df, n_docs: int):
    """Return an IDF that decreases with log df, from 2 (shingle in one document) to 1 (shingle in all documents).

    Without the floor of 1, the text shared by a large duplicate cluster would have almost no weight, and small edits
    would split the cluster.
    """
    return 2 - np.log(df, dtype=np.float64) / math.log(max(n_docs, 2))


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each shingle of ``size`` lowercased words. A shorter text is one shingle."""
    words, text_indices = split_words(texts)
    lowercase_words = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercase_words), np.uint64, len(lowercase_words)
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padding = np.maximum(size - word_counts, 0)
    padded_hashes = np.insert(
        word_hashes[words.indices.to_numpy()],
        np.repeat(np.cumsum(word_counts), padding),
        0,
    )
    text_indices = np.repeat(np.arange(len(texts)), word_counts + padding)

    n_windows = len(padded_hashes) - size + 1
    factors = hash_uint64(np.arange(size, dtype=np.uint64)) | 1
    window_hashes = sum(
        padded_hashes[offset : offset + n_windows] * factor
        for offset, factor in enumerate(factors)
    )
    within_text = text_indices[:n_windows] == text_indices[size - 1 :]
    return (
        hash_uint64(window_hashes[within_text]),
        text_indices[:n_windows][within_text],
    )


def _select_postings(postings: Postings, indices: np.ndarray) -> Postings:
    return {name: values[indices] for name, values in postings.items()}


def _get_shingle_hashes(postings: Postings) -> np.ndarray:
    return postings["high"].astype(np.uint64) << 32 | postings["low"]


def _sum_document_frequencies(postings: Postings) -> np.ndarray:
    """Sum ``df`` by shingle and return the matching sum for each posting."""
    _, shingle_indices = np.unique(_get_shingle_hashes(postings), return_inverse=True)
    return np.bincount(shingle_indices, postings["df"]).astype(np.float32)[
        shingle_indices
    ]


def _pack_messages(
    schema: pa.Schema, shard, block, postings: Postings, offsets, doc_metadata=None
) -> pa.RecordBatch:
    packed = [pack(postings[name], offsets) for name in _POSTING_DTYPES]
    doc_metadata = (
        pa.nulls(len(shard), schema.field("roster").type)
        if doc_metadata is None
        else doc_metadata
    )
    return pa.record_batch(
        [
            pa.array(shard, pa.int32()),
            pa.array(block, pa.int64()),
            *packed,
            doc_metadata,
        ],
        schema=schema,
    )


def _unpack_postings(
    messages: pa.Table, layout: dict = _POSTING_DTYPES
) -> tuple[Postings, np.ndarray]:
    """Return the flattened postings and the per-message offsets into them."""
    columns = {name: unpack(messages[name], dtype) for name, dtype in layout.items()}
    return {name: values for name, (values, _) in columns.items()}, columns["low"][1]


def _emit_block_counts(
    docs: pa.RecordBatch, block_id: int, size: int, n_shards: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Step 1: send the first posting of each shingle to its shard, with the block-level document frequency.

    The remaining postings (with a ``df`` of 0) and the document metadata (``roster``) go in a pass-through message
    that is routed back to this block.
    """
    hashes, slot = _hash_shingles(docs["text"], size)
    unique_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs, tf = np.unique(shingle_indices << 16 | slot, return_counts=True)
    hashes = unique_hashes[pairs >> 16]
    slot = pairs & 0xFFFF
    run_offsets = find_run_offsets(pairs >> 16)
    df = np.zeros(len(pairs))
    df[run_offsets[:-1]] = np.diff(run_offsets)
    columns = {"low": hashes, "high": hashes >> 32, "slot": slot, "tf": tf, "df": df}
    postings = {
        name: columns[name].astype(dtype) for name, dtype in _POSTING_DTYPES.items()
    }

    shard = (hash_uint64(unique_hashes) % n_shards).astype(np.int64)
    # Sorting by slot within each shard makes every column except the hashes highly compressible.
    order = np.argsort(shard << 16 | slot[run_offsets[:-1]])
    offsets = find_run_offsets(shard[order])
    target_shards = shard[order[offsets[:-1]]]
    yield _pack_messages(
        schema,
        target_shards,
        np.full(len(target_shards), block_id),
        _select_postings(postings, run_offsets[order]),
        offsets,
    )

    tf_weight_sums = np.bincount(slot, term_weight(tf), len(docs))
    doc_metadata = pa.StructArray.from_arrays(
        [docs["row_key"], tf_weight_sums], ["row_key", "mass"]
    )
    doc_metadata = pa.ListArray.from_arrays([0, len(docs)], doc_metadata)
    remaining = np.flatnonzero(df == 0)
    passthrough_shard = int(hash_uint64(np.array([block_id], np.uint64))[0] % n_shards)
    yield _pack_messages(
        schema,
        [passthrough_shard],
        [block_id],
        _select_postings(postings, remaining),
        [0, len(remaining)],
        doc_metadata,
    )


def _aggregate_shard_counts(messages: pa.Table, layout: dict) -> pa.Table:
    """Step 2: sum document frequencies and keep shared shingles. Pass-through messages are forwarded unchanged."""
    reports = messages.filter(messages["roster"].is_null())
    postings, offsets = _unpack_postings(reports, layout)
    postings["df"] = _sum_document_frequencies(postings)
    shared_indices = np.flatnonzero(postings["df"] > 1)
    message_indices = offsets_to_parent_indices(offsets)[shared_indices]
    offsets = find_run_offsets(message_indices)
    shard, block = (
        reports[name].to_numpy()[message_indices[offsets[:-1]]]
        for name in ("shard", "block")
    )
    responses = _pack_messages(
        messages.schema,
        shard,
        block,
        _select_postings(postings, shared_indices),
        offsets,
    )
    return pa.concat_tables(
        [pa.table(responses), messages.filter(messages["roster"].is_valid())]
    )


def _group_by_address(
    addresses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct addresses, the sort indices that group them, and the group offsets in sorted order."""
    order = np.argsort(addresses, kind="stable")
    offsets = find_run_offsets(addresses[order])
    return addresses[order[offsets[:-1]]], order, offsets


def _relay_to_shards(messages: pa.Table, width: int) -> pa.Table:
    """Merge block counts and send them to the relay's ``width`` shards, in the same way as step 1.

    The relay's own pass-through message has an empty ``roster``.
    """
    relay_id = messages["relay"][0].as_py()
    messages = messages.drop_columns("relay")
    # Sort so that a retried task picks the same first posting for each shingle.
    reports = messages.filter(messages["roster"].is_null()).sort_by("block")
    postings, offsets = _unpack_postings(reports)
    slot = np.empty(offsets[-1], _RELAY_POSTING_DTYPES["slot"])
    slot["block"], slot["slot"] = (
        reports["block"].to_numpy()[offsets_to_parent_indices(offsets)],
        postings["slot"],
    )
    unique_hashes, first_indices, shingle_indices = np.unique(
        _get_shingle_hashes(postings), return_index=True, return_inverse=True
    )
    df = np.zeros_like(postings["df"])
    df[first_indices] = np.bincount(shingle_indices, postings["df"])
    postings |= {"slot": slot, "df": df}

    shard, order, offsets = _group_by_address(
        relay_id
        - relay_id % width
        + (hash_uint64(unique_hashes) % width).astype(np.int64)
    )
    forwarded = _pack_messages(
        messages.schema,
        shard,
        np.full(len(shard), relay_id),
        _select_postings(postings, first_indices[order]),
        offsets,
    )
    remaining = np.flatnonzero(df == 0)
    empty_metadata = pa.array([[]], messages["roster"].type)
    passthrough = _pack_messages(
        messages.schema,
        [relay_id],
        [relay_id],
        _select_postings(postings, remaining),
        [0, len(remaining)],
        empty_metadata,
    )
    return pa.concat_tables(
        [
            pa.table(forwarded),
            pa.table(passthrough),
            messages.filter(messages["roster"].is_valid()),
        ]
    )


def _relay_to_blocks(messages: pa.Table) -> pa.Table:
    """Send document frequencies from a relay back to its blocks, in the same format as shard responses."""
    is_block_passthrough = (
        pc.list_value_length(messages["roster"]).fill_null(0).to_numpy() > 0
    )
    postings, _ = _unpack_postings(
        messages.filter(~is_block_passthrough), _RELAY_POSTING_DTYPES
    )
    block, order, offsets = _group_by_address(postings["slot"]["block"])
    postings |= {
        "slot": postings["slot"]["slot"],
        "df": _sum_document_frequencies(postings),
    }
    responses = _pack_messages(
        messages.schema,
        np.zeros_like(block),
        block,
        _select_postings(postings, order),
        offsets,
    )
    return pa.concat_tables(
        [pa.table(responses), messages.filter(is_block_passthrough)]
    )


def _ask_shards(reports: DataFrame, layout: dict = _POSTING_DTYPES) -> DataFrame:
    by_shard = reports.repartitionById(
        task_count(reports.sparkSession), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        lambda messages: _aggregate_shard_counts(messages, layout), _MESSAGE_SCHEMA
    )


def _aggregate_via_relays(reports: DataFrame, width: int) -> DataFrame:
    """Like ``_ask_shards``, but expand each target shard in ``reports`` into ``width`` relays and ``width`` shards."""
    n_tasks = task_count(reports.sparkSession)
    routed = reports.withColumn(
        "relay", expr(f"int(shard * {width} + pmod(xxhash64(block), {width}))")
    )
    by_relay = routed.repartitionById(n_tasks, "relay").groupBy("relay")
    responses = _ask_shards(
        by_relay.applyInArrow(
            lambda messages: _relay_to_shards(messages, width), _MESSAGE_SCHEMA
        ),
        _RELAY_POSTING_DTYPES,
    )
    return (
        responses.repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(_relay_to_blocks, _MESSAGE_SCHEMA)
    )


def _compute_prefixes(
    postings: Postings,
    df: np.ndarray,
    weights: np.ndarray,
    total: np.ndarray,
    similarity: float,
) -> dict:
    """Select each text's rarest shared shingles for prefix filtering.

    The prefix contains the rarest shingle that the text has in common with any similar text, so their whole overlap
    sorts at or after that shingle. For ``similarity`` s, the overlap weighs at least s times either text's total, and
    2s / (1 + s) times the smaller total, which bounds that text's short prefix (Xiao et al. 2008).
    """
    order = np.lexsort((_get_shingle_hashes(postings), df, postings["slot"]))
    slot = postings["slot"][order]
    weights = weights[order]
    suffix_weights = (
        np.cumsum(np.bincount(slot, weights))[slot] - np.cumsum(weights) + weights
    )
    in_prefix, in_short_prefix = (
        suffix_weights >= ratio * total[slot]
        for ratio in (similarity, 2 * similarity / (1 + similarity))
    )
    offsets = slot[in_prefix].searchsorted(np.arange(len(total) + 1))
    prefix = pa.ListArray.from_arrays(
        offsets, _get_shingle_hashes(postings)[order[in_prefix]].view(np.int64)
    )
    return {
        "prefix": prefix,
        "short_prefix": np.bincount(slot[in_short_prefix], minlength=len(total)),
    }


def _weigh(messages: pa.Table, n_docs: int, similarity: float) -> pa.RecordBatch:
    """Step 3: build the TF-IDF vectors for one block of documents."""
    doc_metadata = messages["roster"].drop_null().combine_chunks().flatten()
    postings, _ = _unpack_postings(messages)
    slot = postings["slot"].astype(np.int64)
    tf_weights = term_weight(postings["tf"])
    df = _sum_document_frequencies(postings)
    tf_idf = tf_weights * inverse_document_frequency(df, n_docs)
    # Documents are only compared pairwise, so a 32-bit hash is enough to distinguish their shingles.
    keys, key_indices = np.unique(slot << 32 | postings["low"], return_inverse=True)
    weights = np.bincount(key_indices, tf_idf).astype(np.float32)
    offsets = np.searchsorted(keys >> 32, np.arange(len(doc_metadata) + 1))
    tf_weight_sums = doc_metadata.field("mass").to_numpy()
    shared = np.bincount(keys >> 32, weights, len(doc_metadata)).astype(np.float64)
    total = shared + np.round(
        tf_weight_sums - np.bincount(slot, tf_weights, len(doc_metadata)), 6
    ) * inverse_document_frequency(1, n_docs)
    return pa.record_batch(
        {
            "row_key": doc_metadata.field("row_key"),
            "elements": pack(keys.astype(np.uint32), offsets),
            "weights": pack(weights, offsets),
            "shared": shared,
            "total": total,
            "mean_idf": total / tf_weight_sums,
            **_compute_prefixes(postings, df, tf_idf, total, similarity),
        }
    )


def build_shingle_vectors(
    docs: DataFrame,
    size: int,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    columns: str = VECTORS_SCHEMA,
    similarity: float = 0.8,
) -> DataFrame:
    """Return one ``VECTORS_SCHEMA`` row per row of ``docs``, using shingles of ``size`` words.

    ``elements`` (sorted 32-bit hashes) and ``weights`` (32-bit floats) list the shingles that also occur in other rows.
    ``shared`` is their combined weight and ``total`` is the weight of all shingles. Two texts that meet the
    ``similarity`` threshold have a common hash in ``prefix``, and for one of them it is within the first
    ``short_prefix`` entries. ``postprocess`` optionally converts each block of vectors to the ``columns`` schema
    inside the same UDF, which avoids a second Python worker per task.
    """
    texts = docs.select(
        document_key().cast(_ROW_KEY_SCHEMA).alias("row_key"),
        text_or_empty().alias("text"),
    )
    n_docs, n_bytes = texts.agg(count("*"), F.sum(octet_length("text") + 1)).first()
    n_tasks = task_count(docs.sparkSession)
    n_shards = n_tasks * math.ceil((n_bytes or 1) / _SHARD_BYTES / n_tasks)
    use_relays = n_shards > _DIRECT_SHARDS
    width = math.ceil(math.sqrt(n_shards)) if use_relays else n_shards
    schema = arrow_schema(_MESSAGE_SCHEMA)

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_text_blocks(batches)):
            yield from _emit_block_counts(
                block,
                TaskContext.get().partitionId() << 32 | block_index,
                size,
                width,
                schema,
            )

    def build_block_vectors(messages: pa.Table) -> pa.Table:
        vectors = _weigh(messages, n_docs, similarity)
        return pa.table(postprocess(vectors) if postprocess else vectors)

    # Sort so that a retried task builds the same blocks and its messages stay consistent with those already read.
    reports = texts.sortWithinPartitions("row_key").mapInArrow(
        emit_counts, _MESSAGE_SCHEMA
    )
    responses = (
        _aggregate_via_relays(reports, width) if use_relays else _ask_shards(reports)
    )
    return (
        responses.repartition(n_tasks, "block")
        .groupBy("block")
        .applyInArrow(build_block_vectors, columns)
    )
