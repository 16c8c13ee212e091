"""Small synthetic test corpora and pure-Python reference implementations of shared logic."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import DEFAULT_TOKENIZER
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "two WORDS",
    "?!",
    "İstanbul ÉTÉ été \u212a no\xa0break\u2003wide\x85next \x1c\x00 \U0001f4e6 box",
    "  padded   on both sides \n\n",
    "echo " * 40,
    "x" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """node bucket count row row_key order place cell blob spans path rules
    verdict start segment term digest vector part payload component fingerprint""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words, vocabulary=300):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, records):
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and conflicting extra columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", list(records)).repartition(3)
    )


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(tokenizer_file(name)))


def token_ids(text, name=DEFAULT_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def read_table_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def fetch_sql_rows(data_dir, query, *tables):
    connection = duckdb.connect()
    for table in tables:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.execute(query).fetchall()
