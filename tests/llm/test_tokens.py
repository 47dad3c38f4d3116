"""Sequence packing and token counts match the tokenizers library's output on full texts."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loadloom.llm import queries
from loadloom.llm.packing import assemble_sequences, pack_documents
from loadloom.llm.token_counts import count_tokens
from loadloom.llm.tokenizer import (
    BroadcastTokenizer,
    WordTokenizer,
    resolve_tokenizer_path,
)
from tests.compare import collect_sorted
from tests.llm.corpus import edge_case_documents, sort_rows, table

VOCABULARIES = (queries.PACKING_VOCABULARY, queries.COUNTING_VOCABULARY)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random strings from characters and tokens that pre-tokenizers treat specially."""
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0 　.,!?'<|aZ7éßΣİ́;漢😀\U00011f04\U00016d43"
    ]
    fragments += [
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


ROWS = [
    *edge_case_documents(),
    *((key, text, "a") for key, text in enumerate(generate_fuzz_texts(200))),
]


def reference_token_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_word_encoding_and_pre_token_counts_match_reference_tokenizer(
    name, monkeypatch
):
    monkeypatch.setattr("loadloom.llm.tokenizer._CACHE_BYTES", 30_000)
    texts = generate_fuzz_texts(6000)
    tokenizer = WordTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    expected = reference_token_ids(name, texts)
    for start in range(0, len(texts), 500):
        batch = pa.array(texts).slice(start, 500)
        ids, offsets = tokenizer.encode(batch)
        assert [
            segment.tolist() for segment in np.split(ids, offsets[1:-1])
        ] == expected[start : start + 500]
        unique_pre_tokens, codes, offsets = tokenizer.pre_tokens(batch)
        counts = [
            segment.sum()
            for segment in np.split(
                tokenizer.count(unique_pre_tokens)[codes], offsets[1:-1]
            )
        ]
        assert counts == list(map(len, expected[start : start + 500]))


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_VOCABULARY)).read_text(
            encoding="utf-8"
        )
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="neighbouring words"):
        BroadcastTokenizer(spark, str(tmp_path / "other.json"))


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10 << 20])
def test_token_counts_are_independent_of_broadcast_size(spark, broadcast_bytes):
    name = queries.COUNTING_VOCABULARY
    counts = map(len, reference_token_ids(name, [text for _, text, _ in ROWS]))
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text, _), count in zip(ROWS, counts)
    ]
    assert collect_sorted(
        count_tokens(table(spark, ROWS), resolve_tokenizer_path(name), broadcast_bytes)
    ) == sort_rows(expected)


def test_packed_sequences_contain_every_token_once_in_order(spark, without_broadcasts):
    name = queries.PACKING_VOCABULARY
    pieces_df = pack_documents(
        table(spark, ROWS), resolve_tokenizer_path(name), length=100
    )
    sequences = (
        assemble_sequences(pieces_df, length=100, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    tokenized_docs = [
        [*ids, 1] for ids in reference_token_ids(name, [text for _, text, _ in ROWS])
    ]
    token_stream = [token for ids in tokenized_docs for token in ids]

    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == token_stream + [9] * (-len(token_stream) % 100)
    doc_offsets = np.cumsum([0, *map(len, tokenized_docs)])
    boundaries = [
        (100 * row.sequence_id + piece.offset, piece)
        for row in sequences
        for piece in row.boundaries
    ]
    assert [
        (offset, piece.doc_id) for offset, piece in boundaries if piece.start == 0
    ] == [(start, doc_id) for start, (doc_id, *_) in zip(doc_offsets, ROWS)]
    assert np.diff(
        [*(offset for offset, _ in boundaries), len(token_stream)]
    ).tolist() == [piece.length for _, piece in boundaries]


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack_documents(
        table(spark, [(1, None, "a")] * 4),
        resolve_tokenizer_path(queries.PACKING_VOCABULARY),
    )
    assert np.frombuffer(assemble_sequences(pieces_df).first().ids, "<u4").tolist() == [
        1,
        1,
        1,
        1,
    ]


def test_jobs_match_reference_tokenizer_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    packing_ids, counting_ids = (
        dict(zip(docs_pdf.doc_id, reference_token_ids(name, docs_pdf.text)))
        for name in VOCABULARIES
    )
    assert collect_sorted(
        queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
    ) == sort_rows(
        (doc_id, len(ids), len(ids) > 1024) for doc_id, ids in counting_ids.items()
    )
    tokens_per_doc, total_tokens = Counter(), 0
    for piece in (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids = np.array([*packing_ids[piece.doc_id], 1], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert (piece.sequence_id, piece.offset) == divmod(
            total_tokens, 2048
        ) and piece.offset + piece.length <= 2048
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
        total_tokens += piece.length
    assert tokens_per_doc == {
        doc_id: len(ids) + 1 for doc_id, ids in packing_ids.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]])
def test_handles_empty_input_and_empty_text(spark, rows):
    docs_df = table(spark, rows)
    assert collect_sorted(
        count_tokens(docs_df, resolve_tokenizer_path(queries.COUNTING_VOCABULARY))
    ) == [(1, 0, 0)] * len(rows)
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    )
    assert pieces_df.count() == assemble_sequences(pieces_df).count() == len(rows)
