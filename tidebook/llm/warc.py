"""Read web archives (WARC, ISO 28500) into a table of captures."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.logic import null_as_false
from tidebook.llm.batches import SLICE_BYTES
from tidebook.llm.expressions import let

MAX_HELD_BYTES = 128 * 2**20
HADOOP_PATH = re.compile(r"([^:/]+):(//[^/]*)?(.*)", re.DOTALL)
BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,10})[ \t]*\r\n", re.IGNORECASE
)

# Captures the scheme, host and port, path and query; excludes credentials and the fragment.
URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
# A percent-encoded letter, digit, "-", ".", "_" or "~", which is equivalent to the literal character.
UNRESERVED_ESCAPE = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
# Query parameters that identify the traffic source rather than the requested resource.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def read_records(
    spark: SparkSession, path: str, max_in_memory_bytes: int = MAX_HELD_BYTES
) -> DataFrame:
    """Read each raw `record` and its `file` from the plain or gzipped archives under `path`. Empty files yield no rows.

    Spark loads files of up to `max_in_memory_bytes` into memory. Larger files, of any size, are streamed by the task
    one record at a time, so they must be on a filesystem Arrow can open: a shared disk, HDFS, S3, GCS or Azure. Both
    modes produce the same records.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = F.col("length") <= max_in_memory_bytes
    small = files.filter(is_small).select("path", "content")
    large = files.filter(~is_small).select("path")
    return small.unionByName(large, allowMissingColumns=True).mapInArrow(
        _split_files, "file string, record binary"
    )


def split_records(archive: bytes | pa.NativeFile) -> Iterator[bytes]:
    """Yield an archive's records, skipping lines between them. On corrupt gzip data, yield an empty record and stop."""
    stream = io.BufferedReader(
        io.BytesIO(archive) if isinstance(archive, bytes) else archive, SLICE_BYTES
    )
    if stream.peek().startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while first_line := stream.readline():
            if first_line.startswith(b"WARC/"):
                lines = [first_line]
                while lines[-1].strip():
                    lines.append(stream.readline())
                header = b"".join(lines)
                length_match = CONTENT_LENGTH.search(header)
                yield header + stream.read(int(length_match[1]) if length_match else 0)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each raw `record` into one capture row.

    The columns are `record_id`, `warc_type`, `url`, `captured_at`, `payload_digest`, the HTTP `status`, its `headers`
    as a list of lower-cased `name` and `value`, the raw `payload`, and `is_complete`. Fields missing from a null, empty
    or malformed record are null. A record is incomplete if it is shorter than declared or marked as truncated.
    """
    record = F.col("record")
    fields = F.col("fields")
    block = F.col("block")
    content_length = get_header(fields, "content-length").try_cast("int")
    is_complete = (F.length(block) == content_length) & get_header(
        fields, "warc-truncated"
    ).isNull()
    warc_struct = F.struct(
        get_header(fields, "warc-record-id").alias("record_id"),
        F.lower(get_header(fields, "warc-type")).alias("warc_type"),
        F.btrim(get_header(fields, "warc-target-uri"), F.lit("<>")).alias("url"),
        get_header(fields, "warc-date").try_cast("timestamp").alias("captured_at"),
        get_header(fields, "warc-payload-digest").alias("payload_digest"),
        null_as_false(is_complete).alias("is_complete"),
        block,
    )
    # The generator blocks predicate pushdown, which would re-parse the record for every column a filter references.
    warc_df = (
        records.select(record.cast("binary"))
        .withColumn(
            "fields",
            F.when(
                F.startswith(record, F.lit(b"WARC/")), _fields(_header_block(record))
            ),
        )
        .withColumn("block", _body(record, content_length))
        .select(F.inline(F.array(warc_struct)))
    )
    status_line = F.make_valid_utf8(
        F.substring(block, 1, len("HTTP/1.1 200")).cast("string")
    )
    is_http = F.startswith(block, F.lit(b"HTTP/"))
    http_columns = {
        "status": F.regexp_extract(status_line, r"^HTTP/\S+ ([0-9]{3})", 1).try_cast(
            "int"
        ),
        "headers": F.when(is_http, _fields(_header_block(block))),
        "payload": F.when(is_http, _body(block, F.length(block))).otherwise(block),
    }
    return warc_df.withColumns(http_columns).drop("block")


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching the lower-case `name`, or null if there is none."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL so that URLs for the same resource compare equal.

    Lower-cases the scheme and host; removes credentials, a default port, the fragment and tracking parameters; replaces
    an empty path with `/`; and sorts the remaining parameters. Percent-encoding and dot segments are normalized as in
    RFC 3986. Values that are not absolute URLs are only trimmed, and blank values become null.
    """
    url = F.trim(url)
    scheme, host, path, query = (
        F.regexp_extract(url, URL_PARTS, group) for group in range(1, 5)
    )
    path = let(let(path, _normalize_percent_encoding), _remove_dot_segments)
    query = let(query, _normalize_percent_encoding)
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    parameters = F.filter(
        F.split(query, "&"), lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETER)
    )
    query_string = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    normalized_url = F.concat(
        origin, F.lit("/"), F.substr(path, F.lit(2)), query_string
    )
    return F.when(scheme != "", normalized_url).when(url != "", url)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize(chunk: Column) -> Column:
        escape = F.left(chunk, F.lit(3))
        decoded = F.when(chunk.rlike(UNRESERVED_ESCAPE), F.url_decode(escape))
        normalized = decoded.when(
            chunk.rlike("^%[0-9A-Fa-f]{2}"), F.upper(escape)
        ).otherwise(escape)
        return F.concat(normalized, F.substr(chunk, F.lit(4)))

    return F.when(
        text.contains("%"),
        F.array_join(F.transform(F.split(text, "(?=%)"), normalize), ""),
    ).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), resolve_segment)
    ).otherwise(path)


def _header_block(message: Column) -> Column:
    """Return everything before the first blank line. The cast leaves the bytes unchanged, so offsets remain valid."""
    return F.substring_index(message.cast("string"), BLANK_LINE, 1)


def _body(message: Column, length: Column) -> Column:
    return F.substring(
        message, F.octet_length(_header_block(message)) + len(BLANK_LINE) + 1, length
    )


def _fields(header: Column) -> Column:
    unfolded = F.regexp_replace(F.make_valid_utf8(header), r"\r\n[ \t]+", " ")
    lines = F.filter(
        F.split(unfolded, "\r\n"), lambda line, index: (index > 0) & line.contains(":")
    )
    return F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r\n")).alias(
                "value"
            ),
        ),
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for records in _batch_records(
                _read_file_records(path.as_py(), content.as_buffer())
            ):
                yield pa.record_batch(
                    {
                        "file": pa.repeat(path, len(records)),
                        "record": pa.array(records, pa.binary()),
                    }
                )


def _read_file_records(path: str, content: pa.Buffer | None) -> Iterator[bytes]:
    with _open(path) if content is None else pa.BufferReader(content) as archive:
        yield from split_records(archive)


def _open(path: str) -> pa.NativeFile:
    """Open a Hadoop path with Arrow. Hadoop paths are not percent-encoded and use the `s3a` scheme for S3."""
    scheme, authority, raw_path = HADOOP_PATH.fullmatch(path).groups("//")
    fs, file_path = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}{quote(raw_path)}"
    )
    return fs.open_input_file(file_path)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
