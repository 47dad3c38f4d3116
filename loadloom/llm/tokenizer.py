"""Tokenize batches of texts with ``tokenizers``, encoding each distinct word instead of every occurrence."""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadloom.llm.batches import sizes_to_offsets, pack, find_run_offsets, unpack

# Size limits, in bytes of words, for a worker's token ID cache and for a single call to ``tokenizers``.
_CACHE_BYTES = 8 << 20
_BYTES_PER_CALL = 4 << 10

_PROBE_TEXT = (
    "It's 12,5  o'clock.\n\nNÉE  \tNaïve, e ́x... (ok)!\n  ΟΔΟΣ 漢字  end?'s \n"
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(tokenizer_dir, name))


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


_LETTER = _build_byte_mask(rb"[A-Za-z]")
_VISIBLE = _build_byte_mask(rb"[!-~]")
_LEADS_LETTER = _build_byte_mask(rb"[\xc3-\xdf]")
_BLANK = _build_byte_mask(rb"[ \n]")
_STOP = _build_byte_mask(rb"[.,;:!?]")


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words at boundaries that no token spans. Return the flattened words and per-text offsets.

    Splits occur before a space or newline that follows a visible character, and between an ASCII letter and sentence
    punctuation. No bytes are dropped, so each word keeps its leading whitespace.
    """
    data, text_offsets = unpack(texts, np.uint8)
    candidates = np.flatnonzero((_BLANK | _STOP)[data[2:]]) + 2
    previous = data[candidates - 1]
    can_split = np.where(
        _BLANK[data[candidates]],
        _VISIBLE[previous] | _LEADS_LETTER[data[candidates - 2]],
        _LETTER[previous],
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[can_split]] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pack(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _expand_codes(
    lookup: pa.ListArray, codes: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each code with its list in ``lookup``. Return the flattened values and the adjusted ``offsets``."""
    expanded = lookup.take(codes)
    return expanded.values.to_numpy(), expanded.offsets.to_numpy()[offsets].astype(
        np.int64
    )


class WordTokenizer:
    """Produces exactly the same IDs as ``tokenizers``, without added special tokens, truncation or padding.

    A special token's string in the input is encoded as that token, matching the library's default.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.specials = sorted(
            (
                token.content
                for token in self.library.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(self.specials))) or '(?!)'})"
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encodings(self, words: pa.Array):
        """Yield encodings in small batches, because an ``Encoding`` uses far more memory than its IDs."""
        batch_offsets = find_run_offsets(
            np.cumsum(pc.binary_length(words).to_numpy()) // _BYTES_PER_CALL
        )
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            strings = words[start:end].to_numpy(zero_copy_only=False).tolist()
            yield self.library.encode_batch_fast(strings, add_special_tokens=False)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each word."""
        return np.fromiter(
            map(len, chain.from_iterable(self._encodings(words))), np.int64, len(words)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Only words missing from the cache are tokenized."""
        words, offsets = pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        cache_to_code = (
            pc.index_in(self._known_words, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_indices = np.full(len(dict_encoded.dictionary), -1)
        lookup_indices[cache_to_code[cache_to_code >= 0]] = np.flatnonzero(
            cache_to_code >= 0
        )
        cache_misses = np.flatnonzero(lookup_indices < 0)
        lookup_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        new_ids = [
            pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            for encodings in self._encodings(dict_encoded.dictionary.take(cache_misses))
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids]).take(lookup_indices)
        self._remember(dict_encoded.dictionary, ids, older=cache_to_code < 0)
        return _expand_codes(ids, dict_encoded.indices, offsets)

    def _remember(self, words: pa.Array, ids: pa.ListArray, older: np.ndarray) -> None:
        """Cache ``words`` ahead of the entries selected by ``older``, so the least recently used are evicted first."""
        words = pa.concat_arrays([words, self._known_words.filter(older)])
        ids = pa.concat_arrays([ids, self._known_ids.filter(older)])
        n_retained = np.searchsorted(
            np.cumsum(pc.binary_length(words).to_numpy()), _CACHE_BYTES
        )
        self._known_words, self._known_ids = words[:n_retained], ids[:n_retained]

    def _split(self, word: str) -> list[str]:
        pre_tokens = []
        for index, segment in enumerate(self._special.split(word)):
            if index % 2:
                pre_tokens.append(segment)
            elif segment:
                spans = self.library.pre_tokenizer.pre_tokenize_str(segment)
                pre_tokens += [segment[start:end] for _, (start, end) in spans]
        return pre_tokens

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, their dictionary codes in text order, and per-text offsets into the codes.

        A tokenizer with a normalizer only pre-tokenizes after normalization, so in that case whole words are
        returned instead.
        """
        words, offsets = pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        if self.library.normalizer is not None or self.library.pre_tokenizer is None:
            return dict_encoded.dictionary, dict_encoded.indices.to_numpy(), offsets
        # Fast path: most words are just letters after an optional space, which is already a single pre-token.
        is_simple = pc.match_substring_regex(
            dict_encoded.dictionary, r"^ ?\pL+$"
        ).to_numpy(zero_copy_only=False)
        word_splits = pa.array(
            map(self._split, dict_encoded.dictionary.filter(~is_simple).to_pylist()),
            pa.list_(pa.string()),
        )
        pre_tokens = pa.concat_arrays(
            [dict_encoded.dictionary.filter(is_simple), word_splits.values]
        ).dictionary_encode()
        sizes = np.concatenate(
            (np.ones(is_simple.sum(), np.int64), word_splits.value_lengths().to_numpy())
        )
        lookup = pa.ListArray.from_arrays(sizes_to_offsets(sizes), pre_tokens.indices)
        lookup_indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return pre_tokens.dictionary, *_expand_codes(
            lookup.take(lookup_indices), dict_encoded.indices, offsets
        )


class BroadcastTokenizer:
    """Reads a tokenizer file on the driver and broadcasts it to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = WordTokenizer(definition)
        probe_text = _PROBE_TEXT.join(["", *tokenizer.specials, ""])
        if (
            tokenizer.encode(pa.array([probe_text]))[0].tolist()
            != tokenizer.library.encode(probe_text, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the tokens of {path} depend on neighbouring words, which is not supported"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> WordTokenizer:
        """Return this worker's tokenizer. It is stored in the broadcast value so later tasks reuse its word cache."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            # Disable tokenizer parallelism because Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state["tokenizer"] = WordTokenizer(worker_state["definition"])
        return worker_state["tokenizer"]
