"""Pure-Python reference implementation of export parsing and validation."""

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime

import pyarrow.parquet as pq

from shelfcast.schema import (
    COUNT_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
)

_NULL_MARKERS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)


def clean_text(text):
    stripped = text and text.strip(_WHITE_SPACE)
    return None if stripped == "nan" else stripped


def parse_number(text):
    if re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def parse_date(text):
    match = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", text or "", re.ASCII
    )
    if not match:
        return None
    month, day, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute).date()
    except ValueError:
        return None


@dataclass
class Export:
    file_id: int
    headers: list
    names: list
    records: list

    @property
    def lines(self):
        return [
            record
            | {name: clean_text(record.get(name)) for name in TEXT_COLUMNS}
            | {name: parse_number(record.get(name)) for name in NUMERIC_COLUMNS}
            | {"order_date": parse_date(record.get("order_date_dateorders"))}
            for record in self.records
        ]

    @property
    def ruling(self):
        if missing := [name for name in REQUIRED_COLUMNS if name not in self.names]:
            return "missing_columns", ",".join(missing), None
        if duplicates := [name for name in self.names if self.names.count(name) > 1]:
            return "colliding_columns", min(duplicates), None
        for name in COUNT_COLUMNS:
            if negative_count := sum((line[name] or 0) < 0 for line in self.lines):
                return "negative_values", name, negative_count
        return "accepted", None, None

    @property
    def loaded(self):
        return self.lines if self.ruling[0] == "accepted" else []


def read_exports(data_dir):
    exports = []
    for file_row in pq.read_table(f"{data_dir}/extract_files.parquet").to_pylist():
        buffer = io.StringIO(file_row["content"].decode("latin-1"), newline="")
        headers, *data_rows = [row for row in csv.reader(buffer) if row] or [[]]
        names = [
            "_".join(re.findall("[a-z0-9]+", header.lower())) for header in headers
        ]
        records = []
        for row in data_rows:
            padded = [None if field in _NULL_MARKERS else field for field in row] + [
                None
            ] * len(names)
            values = {name: padded[names.index(name)] for name in names}
            records.append({**values, "file_id": file_row["file_id"]})
        exports.append(Export(file_row["file_id"], headers, names, records))
    return exports
