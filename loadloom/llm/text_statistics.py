"""Document-level text statistics that need no word list, so they work for any space-delimited language."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.batches import (
    offsets_to_parent_indices,
    split_words,
    iter_text_blocks,
    unpack,
)

# Each byte belongs to the first class that matches it.
_BYTE_CLASSES = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digit": rb"[0-9]",
    "line_break": rb"\n",
    "blank": rb"\s",
    "stop": rb"[.,;:]",
    "exclamation": rb"[!?]",
    "quote": rb"""["'()-]""",
    "symbol": rb"[!-~]",
    "non_ascii": rb"[\x80-\xff]",
    "control": rb".",
}
_BYTE_TO_CLASS = np.array(
    [
        [
            bool(re.match(pattern, bytes([byte]))) for pattern in _BYTE_CLASSES.values()
        ].index(True)
        for byte in range(256)
    ],
    np.uint8,
)

STATISTICS = (
    "bytes",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words",
    "bytes_per_word",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_pair_share",
    "top_pair_share",
    "words_per_line",
    "repeated_line_share",
    "top_line_share",
    "closed_line_share",
)


def _repetition_ratios(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that repeat an earlier one and the top item's relative frequency."""
    keys, counts = np.unique(
        text_indices << 48 | codes & (1 << 48) - 1, return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> 48, counts)
    total = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return np.bincount(keys >> 48, counts - 1, n_texts) / total, max_counts / total


def _block_statistics(texts: pa.Array) -> np.ndarray:
    n_texts = len(texts)

    def mean_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / np.maximum(
            np.bincount(text_indices, minlength=n_texts), 1
        )

    data, offsets = unpack(texts, np.uint8)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES)
    class_counts = np.bincount(
        offsets_to_parent_indices(offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=n_texts * n_classes,
    )

    words, text_indices = split_words(texts)
    codes = words.indices.to_numpy().astype(np.int64)
    word_lengths = pc.binary_length(words.dictionary).to_numpy()[codes]
    n_words = np.bincount(text_indices, minlength=n_texts)
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    first = codes[bigram_starts]
    second = codes[bigram_starts + 1]

    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonempty)
    line_text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_nonempty]
    line_data, line_offsets = unpack(lines, np.uint8)

    return np.column_stack(
        (
            sizes,
            class_counts.reshape(n_texts, n_classes) / np.maximum(sizes, 1)[:, None],
            n_words,
            mean_per_text(text_indices, word_lengths),
            mean_per_text(text_indices, word_lengths <= 3),
            *_repetition_ratios(text_indices, codes, n_texts),
            mean_per_text(text_indices[bigram_starts], first == second),
            *_repetition_ratios(
                text_indices[bigram_starts],
                first * len(words.dictionary) + second,
                n_texts,
            ),
            n_words / np.maximum(np.bincount(line_text_indices, minlength=n_texts), 1),
            *_repetition_ratios(
                line_text_indices,
                lines.dictionary_encode().indices.to_numpy().astype(np.int64),
                n_texts,
            ),
            mean_per_text(
                line_text_indices,
                np.isin(line_data[line_offsets[1:] - 1], list(b'.!?"')),
            ),
        )
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. Texts must not be null. An empty text yields all zeros."""
    blocks = iter_text_blocks([pa.record_batch({"text": texts})], 1 << 20)
    return np.vstack(
        [
            np.empty((0, len(STATISTICS))),
            *(_block_statistics(block["text"]) for block in blocks),
        ]
    )
