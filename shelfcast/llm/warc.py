"""Read and write WARC 1.1 web archives on the executors.

Each record is a separate gzip member, so files are standard ``.warc.gz`` and any record can be
fetched by offset. Each file has a *sorted run*: the index entries for its captures, ordered by URL
key and time. ``capture_index`` merges the runs.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    sha2,
    translate,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.batches import (
    TEXT_BATCH_BYTES,
    Batches,
    limit_arrow_batch_size,
    rebatch_by_size,
    estimate_num_partitions,
)
from shelfcast.llm.capture_index import capture_order, url_key
from shelfcast.llm.words import text_or_empty
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.files import qualify_path, join_path, make_folder
from shelfcast.sources.scratch import stage

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1024**3

_RECORDS_PER_FILE = 100_000
_READ_BYTES_PER_TASK = 16 * 1024 * 1024
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4
_URL_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = """url_key string, captured_at string, page_id long, url string, record_type string,
    payload_digest string, file string, offset long, length long"""
_RECORD_SCHEMA = """page_id long, url string, captured_at string, record_type string,
    refers_to long, payload_bytes long, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to a new crawl under ``output_dir`` and return its sorted runs.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id is written as a response and the others as revisits
    that refer to it. Pages without a timestamp in ``time_column`` default to the time of the call.

    Null HTML and URLs are treated as empty, and null ids sort last. Every row gets a record; rows
    tied for a payload's lowest id are all responses. Empty input writes no archive files.

    A file is visible only once a committed run references it, so orphaned files from failed tasks
    are never read.
    """
    spark = pages.sparkSession
    captures = (
        limit_arrow_batch_size(pages)
        .select(
            col(id_column).cast("long").alias("page_id"),
            text_or_empty(url_column).alias("url"),
            _format_capture_time(time_column).alias("captured_at"),
            coalesce(html_column, lit("")).cast("binary").alias("payload"),
        )
        .withColumns(
            {"url_key": url_key("url"), "payload_digest": sha2("payload", 256)}
        )
    )
    original_expr = "min_by(struct(page_id, url, captured_at), struct(isnull(page_id), page_id, url))"
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(expr(original_expr).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    captures = join_lookup(
        captures, stage(originals, "originals"), ["payload_digest"], "left"
    )

    crawl_dir = qualify_path(spark, join_path(output_dir, f"crawl-{uuid.uuid4().hex}"))
    make_folder(spark, crawl_dir)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    write_fn = partial(
        _write_files, crawl=crawl_dir, file_bytes=file_bytes, layout=arrow_schema
    )
    captures.mapInArrow(write_fn, _ENTRY_SCHEMA).write.parquet(
        join_path(crawl_dir, "runs")
    )
    return spark.read.schema(_ENTRY_SCHEMA).parquet(join_path(crawl_dir, "runs"))


def read_records(entries: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Fetch the records referenced by index entries, reading each file in offset order.

    These columns are parsed from the record: ``page_id``, ``url``, ``captured_at``,
    ``record_type``, ``refers_to``, the size and digest of the full payload and, for responses,
    ``payload``. They are followed by ``extra_columns``, passed through from ``entries``. The read
    fails if a payload does not match its digest.
    """
    locations = entries.select("file", "offset", "length", *extra_columns)
    schema = StructType(
        [*StructType.fromDDL(_RECORD_SCHEMA), *entries.select(*extra_columns).schema]
    )
    total_bytes = locations.agg(coalesce(F.sum("length"), lit(0))).first()[0]
    offset_bucket = expr(f"offset DIV {_READ_BYTES_PER_TASK // 16}")
    locations = locations.repartition(
        estimate_num_partitions(locations, total_bytes, _READ_BYTES_PER_TASK),
        "file",
        offset_bucket,
    )
    read_fn = partial(_read_batches, layout=to_arrow_schema(schema))
    return locations.sortWithinPartitions("file", "offset").mapInArrow(read_fn, schema)


def _format_capture_time(time_column: str | None) -> Column:
    """Format the capture time as a WARC date: ISO 8601 in UTC, which sorts lexicographically."""
    now = lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    if time_column is None:
        return now
    epoch_seconds = unix_seconds(col(time_column).cast("timestamp"))
    utc_time = expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_seconds * expr(
        "INTERVAL 1 SECOND"
    )
    return coalesce(concat(translate(utc_time.cast("string"), " ", "T"), lit("Z")), now)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_files(
    batches: Batches, crawl: str, file_bytes: int, layout: pa.Schema
) -> Batches:
    captures = (
        row
        for batch in rebatch_by_size(batches, "payload")
        for row in batch.to_pylist()
    )
    for first_capture in captures:
        file_uri = f"{crawl}/{uuid.uuid4().hex}.warc.gz"
        entries = []
        file_system, path = _resolve_uri(file_uri)
        with file_system.open_output_stream(
            path, None, buffer_size=TEXT_BATCH_BYTES
        ) as stream:
            offset = stream.write(
                _build_warcinfo_record(file_uri, first_capture["captured_at"])
            )
            for capture in chain([first_capture], captures):
                record_type, member = _build_capture_record(capture)
                stream.write(member)
                location = {"file": file_uri, "offset": offset, "length": len(member)}
                entries.append(
                    {**capture, **location, "record_type": record_type, "payload": None}
                )
                offset += len(member)
                if offset >= file_bytes or len(entries) == _RECORDS_PER_FILE:
                    break
        yield pa.RecordBatch.from_pylist(sorted(entries, key=capture_order), layout)


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _build_warcinfo_record(file_uri: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_uri),
        "WARC-Date": date,
        "WARC-Filename": file_uri.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: shelfcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_capture_record(capture: dict) -> tuple[str, bytes]:
    """Return a capture's record type and its record serialized as a gzip member."""
    get_capture_key = itemgetter("page_id", "url", "captured_at")
    payload = capture["payload"]
    digest = capture["payload_digest"]
    original = capture["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(*get_capture_key(capture), digest),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": quote(capture["url"], _URL_SAFE_CHARACTERS),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None or original["page_id"] == capture["page_id"]:
        return "response", _build_gzip_member(headers, http_header + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*get_capture_key(original), digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARACTERS),
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return "revisit", _build_gzip_member(headers, http_header)


def _read_batches(batches: Batches, layout: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for location, record in _fetch_records(
        row for batch in batches for row in batch.to_pylist()
    ):
        buffer.append(location | _parse_record(record))
        buffered_bytes += len(record)
        if buffered_bytes >= TEXT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, layout)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, layout)


def _fetch_records(locations: Iterator[dict]) -> Iterator[tuple[dict, bytes]]:
    for file_uri, file_locations in groupby(locations, itemgetter("file")):
        file_system, path = _resolve_uri(file_uri)
        with file_system.open_input_file(path) as stream:
            for location in file_locations:
                member = stream.read_at(location["length"], location["offset"])
                yield location, zlib.decompress(member, _GZIP_WBITS)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers and body, skipping the start line."""
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    headers, body = _split_message(record)
    http_headers, payload = _split_message(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(f"WARC-{name}") for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "captured_at": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
