"""Batch text tokenization that encodes each distinct word only once."""

import os
import re
from array import array
from functools import cached_property
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.batches import (
    build_binary_column,
    slice_by_size,
    flatten_binary_column,
    sizes_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

_MAX_TOKENIZER_BYTES = 64 * 1024 * 1024
_WORD_CACHE_SIZE = 500_000
_BYTES_PER_LOOKUP = 3 * 1024 * 1024
_BYTES_PER_STEP = 256 * 1024
_WORDS_PER_STRING = 48
_STRINGS_PER_CALL = 128
_PUNCTUATION = ",.!?:;"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_IS_SPACE = np.isin(np.arange(256), list(b" \n"))
# Possible second-to-last bytes in the UTF-8 encoding of non-ASCII whitespace.
_MAY_BE_UNICODE_SPACE = np.isin(np.arange(256), list(b"\x80\x81\x9a\xa0\xc2"))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, defaulting to the one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if file.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE token never spans a word and the whitespace or punctuation after it. Texts are
    split at those boundaries and only the distinct words are tokenized, which is several times
    faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cuts_words(self) -> bool:
        return _can_encode_words_independently(self._tokenizer)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        sizes = np.fromiter(map(len, tokens), np.int64)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        sizes = pc.binary_length(texts).to_numpy()
        encoded = [
            self._encode(texts[chunk])
            for chunk in slice_by_size(sizes, _BYTES_PER_LOOKUP)
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        return ids, sizes_to_offsets(counts)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_column(texts, np.uint8)
        split_points = (
            _find_split_points(data, text_offsets)
            if self._cuts_words
            else np.unique(text_offsets)
        )

        # Cached words come first so that their dictionary indices stay stable.
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, build_binary_column(data, split_points)]
        ).dictionary_encode()
        pa.default_memory_pool().release_unused()
        word_ids = pa.concat_arrays(
            [self._ids, self._tokenize(words.dictionary[num_cached:])]
        )
        self._words, self._ids = (
            words.dictionary[:_WORD_CACHE_SIZE],
            word_ids[:_WORD_CACHE_SIZE],
        )
        ids, word_offsets = flatten_binary_column(
            word_ids.take(words.indices[num_cached:]), TOKEN_TYPE
        )
        return ids, np.diff(word_offsets[np.searchsorted(split_points, text_offsets)])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return token ids per word. Adjacent words that cannot merge are encoded as one string."""
        if not self._cuts_words:
            return build_binary_column(*self._call_tokenizer(words))
        data, word_offsets = flatten_binary_column(words, np.uint8)
        is_split_point = ~np.isin(word_offsets, _find_word_ends(data))
        is_split_point[::_WORDS_PER_STRING] = True
        ids, _ = self._call_tokenizer(
            build_binary_column(data, word_offsets[is_split_point])
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            raise ValueError("the vocabulary does not cover all bytes")
        return build_binary_column(ids, np.searchsorted(token_offsets, word_offsets))

    def _call_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = array("I"), []
        for batch in batched(texts.cast(pa.string()).to_pylist(), _STRINGS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                counts.append(len(encoding))
        return np.array(ids, TOKEN_TYPE), sizes_to_offsets(counts)


def _can_encode_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_token_spans_boundary = any(
        token.lstrip or token.rstrip or re.search(rf"[\s{_PUNCTUATION}]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not added_token_spans_boundary
    )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text starts and word ends, scanning in chunks to limit memory use."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[text_offsets] = True
    for start in range(0, len(data), _BYTES_PER_STEP):
        is_split_point[
            start + _find_word_ends(data[start : start + _BYTES_PER_STEP + 2])
        ] = True
    return np.flatnonzero(is_split_point)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return the offsets of unambiguous word ends.

    A word ends at a space or line feed that definitely follows non-whitespace, or at punctuation
    that follows a letter.
    """
    offsets = np.flatnonzero(data[2:] <= ord(max(_PUNCTUATION))) + 2
    current = data[offsets]
    previous = data[offsets - 1]
    may_follow_space = (previous <= ord(" ")) | (
        (previous > 127) & _MAY_BE_UNICODE_SPACE[data[offsets - 2]]
    )
    return offsets[
        _IS_SPACE[current] & ~may_follow_space
        | _IS_PUNCTUATION[current] & _IS_LETTER[previous]
    ]
