"""Vectorized splitting of text batches into words on ASCII separators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from shelfcast.llm.batches import (
    build_binary_column,
    flatten_binary_column,
    sizes_to_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def text_or_empty(column: str) -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_into_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and each text's offset into it."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data, offsets = flatten_binary_column(texts, np.uint8)
    normalized = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    parts = pc.ascii_split_whitespace(
        build_binary_column(normalized, offsets).view(pa.string())
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        sizes_to_offsets(is_word)[parts.offsets.to_numpy()],
    )
