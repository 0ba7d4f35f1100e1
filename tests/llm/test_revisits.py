"""Tests for reading WARC files and resolving revisit records. All records, including corrupt ones, are synthetic."""

import gzip
import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, collect_by_key, rows
from tests.llm.corpora import MANY_PARTITIONS
from tidebook.llm.revisits import resolve_revisits
from tidebook.llm.warc import canonical_url, parse_records, read_records, split_records


def record(
    record_id,
    warc_type,
    offset_seconds,
    url="http://a.example/",
    headers=('ETag: "1"',),
    body=b"",
    status=None,
    fields=(),
):
    status = status or (304 if warc_type == "revisit" else 200)
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    timestamp = (
        (at("2025-01-01") + timedelta(seconds=offset_seconds))
        .isoformat()
        .replace("+00:00", "Z")
    )
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {timestamp}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def make_captures_df(spark, records):
    raw_df = spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))
    parsed_df = parse_records(
        raw_df.withColumns({"fields": F.lit(1), "block": F.lit(1)})
    )
    return parsed_df.withColumns(
        {"outcome": F.lit(1), "original_key": F.lit(1), "canonical_url": F.lit(1)}
    )


def test_archives_round_trip(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
    records = [
        record(
            "a",
            "response",
            1,
            "<http://é.example/>",
            ["X-Long: one", "\ttwo", "x-long:é: 3"],
            body,
        ),
        record("b", "revisit", 2),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(rec + b"\r\n\r\n" for rec in records)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(rec + b"\r\n\r\n") for rec in records)
    )
    records_df = read_records(spark, str(tmp_path))
    assert rows(records_df, "record") == sorted([(rec,) for rec in records] * 2)
    first = parse_records(records_df).filter("record_id = 'a'").first()
    assert (first.url, first.status, first.payload, first.is_complete) == (
        "http://é.example/",
        200,
        body,
        True,
    )
    assert [tuple(field) for field in first.headers] == [
        ("x-long", "one two"),
        ("x-long", "é: 3"),
    ]


@pytest.mark.parametrize("max_held_bytes", [1000, 2**30])
def test_reads_same_records_regardless_of_binary_file_size_limit(
    spark, spark_settings, tmp_path, max_held_bytes
):
    spark_settings({"spark.sql.sources.binaryFile.maxLength": str(max_held_bytes)})
    rng = random.Random(1)
    records = [
        record(f"r{n}", "response", n, body=rng.randbytes(n * 997) + b"\r\r\n\r" * n)
        for n in range(40)
    ]
    records.append(
        record(
            "an archive in an archive",
            "response",
            40,
            body=b"\r\n\r\n".join(records[:3]),
        )
    )
    gzip_members = [gzip.compress(rec + b"\r\n\r\n") for rec in records]
    # The truncated file is synthetic test data.
    files = {
        "no last line end, 100%é.warc": (b"\r\n\r\n".join(records), records),
        "members.warc.gz": (b"".join(gzip_members), records),
        "cut.warc.gz": (b"".join(gzip_members[:21])[:-500], [*records[:20], b""]),
        "empty.warc": (b"", []),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_records(spark, str(tmp_path), max_held_bytes).selectExpr(
        "substring_index(file, '/', -1)", "record"
    )
    assert rows(records_df) == sorted(
        (name, rec) for name, (_, expected) in files.items() for rec in expected
    )


def test_split_records_reads_archive_lazily():
    response = record("a", "response", 1, body=b"again and again")
    archive = pa.BufferReader(gzip.compress(response + b"\r\n\r\n") * 100_000)
    records = split_records(archive)
    assert [next(records), next(records)] == [response, response]
    assert archive.tell() < archive.size() / 4


def test_question_mark_in_query_parameter_keeps_urls_distinct(spark):
    records = [
        record("asked", "response", 1, "http://a.example/?q=why?", body=b"answer"),
        record("other", "response", 2, "http://a.example/?q=why", body=b"another page"),
        record("again", "revisit", 3, "http://a.example/?q=why?"),
    ]
    assert rows(
        resolve_revisits(make_captures_df(spark, records)),
        "original_record_id",
        "payload",
    ) == [("asked", b"answer")]


def test_truncated_gzip_yields_empty_record_after_valid_records():
    valid_record = record("a", "revisit", 1)
    assert list(
        split_records(gzip.compress(valid_record) + gzip.compress(valid_record)[:30])
    ) == [valid_record, b""]


def test_canonicalizes_urls(spark):
    expected = {
        " HTTP://jo:pw@A.Example:80#top": "http://a.example/",
        "https://a.example:443/Path/?b=2&utm_source=x&a=1&": "https://a.example/Path/?a=1&b=2",
        "https://a.example:80?utm_medium=x": "https://a.example:80/",
        "http://a.example/%7Ea/%c3%a9%2f%zz%?q=%41%3d": "http://a.example/~a/%C3%A9%2F%zz%?q=A%3D",
        "http://a.example/d/../c/./.e//f/%2E%2E": "http://a.example/c/.e//",
        "http://a.example/../..": "http://a.example/",
        "dns:a.example": "dns:a.example",
        " ": None,
    }
    urls_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("url"))
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_validators_determine_revisit_outcome(spark):
    last_modified = "Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"
    digest_prefix = "WARC-Payload-Digest: "
    cases = [
        (['ETag: "1"'], ['etag: "1"'], [], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], [], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], [], "validator_mismatch"),
        (
            ['ETag: "1"', last_modified],
            ['ETag: "2"', last_modified],
            [],
            "validator_mismatch",
        ),
        (['ETag: "1"', last_modified], [last_modified], [], "resolved"),
        (
            [last_modified],
            [last_modified.replace("2025", "2024")],
            [],
            "validator_mismatch",
        ),
        (['ETag: "1"'], [last_modified], [], "unverified"),
        ([], [], [f"{digest_prefix}sha1:AAA"], "resolved"),
        ([], [], [f"{digest_prefix}sha256:BBB"], "unverified"),
        (
            ['ETag: "1"'],
            ['ETag: "1"'],
            [f"{digest_prefix}sha1:BBB"],
            "validator_mismatch",
        ),
    ]
    records = []
    for n, (original_headers, revisit_headers, fields, _) in enumerate(cases):
        records.append(
            record(
                "stored",
                "response",
                1,
                f"http://a.example/{n}",
                original_headers,
                fields=[f"{digest_prefix}sha1:AAA"],
            )
        )
        records.append(
            record(
                n, "revisit", 2, f"http://a.example/{n}", revisit_headers, fields=fields
            )
        )
    actual = collect_by_key(
        resolve_revisits(make_captures_df(spark, records)),
        "record_id",
        "outcome",
        "payload",
    )
    assert actual == {
        str(n): (case[-1], b"" if case[-1] == "resolved" else None)
        for n, case in enumerate(cases)
    }


def test_resolves_only_to_complete_responses_and_merges_only_allowed_headers(spark):
    body = b"x" * 3_000_000
    original_headers = [
        'ETag: "1"',
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "Expires: soon",
    ]
    revisit_headers = [
        'ETag: "1"',
        "Content-Type: text/plain",
        "Content-Length: 0",
        "Set-Cookie: c",
        "VARY: c",
    ]
    records = [
        *[record("full", "response", 1, headers=original_headers, body=body)] * 2,
        record("error", "response", 2, status=500),
        record("truncated", "response", 3, fields=["WARC-Truncated: length"]),
        record("cut", "response", 4, body=b"cut short")[:-3],
        record("request", "request", 5),
        *[
            record(
                "again",
                "response",
                6,
                "HTTP://A.example:80#x",
                revisit_headers,
                status=304,
            )
        ]
        * 2,
        record("no url", "revisit", 7, ""),
        record("no time", "revisit", 8).replace(b"2025-", b"year "),
        *(
            None,
            b"",
            b"\xff\xfe not a record",
            b"WARC/1.1\r\nContent-Length: -5\r\n\r\n",
        ),
    ]
    actual = (
        resolve_revisits(make_captures_df(spark, records))
        .orderBy("record_id")
        .collect()
    )
    assert [
        (row.record_id, row.outcome, row.original_record_id, row.payload == body)
        for row in actual
    ] == [
        *[("again", "resolved", "full", True)] * 2,
        ("no time", "no_original", None, False),
        ("no url", "no_original", None, False),
    ]
    expected_headers = [
        ("content-type", "text/html"),
        ("expires", "soon"),
        ("etag", '"1"'),
        ("vary", "c"),
    ]
    assert [tuple(field) for field in actual[0].headers] == expected_headers


@pytest.mark.parametrize("period_seconds", [7, 3600])
def test_revisit_resolves_to_latest_prior_response(
    spark, spark_settings, period_seconds
):
    spark_settings(MANY_PARTITIONS)
    rng = random.Random(0)
    events = [
        (rng.randrange(200), f"r{n:03}", rng.choice("aaabc"), rng.random() < 0.15)
        for n in range(500)
    ]
    records = [
        record(
            record_id,
            "response" if is_response else "revisit",
            offset_seconds,
            f"http://{host}.example/",
            body=record_id.encode(),
        )
        for offset_seconds, record_id, host, is_response in events
    ]
    expected = {}
    for offset_seconds, record_id, host, is_response in events:
        prior_responses = [
            event
            for event in events
            if event[0] < offset_seconds and event[2:] == (host, True)
        ]
        if not is_response:
            expected[record_id] = (
                (max(prior_responses)[1], max(prior_responses)[1].encode())
                if prior_responses
                else (None, None)
            )
    resolved_df = resolve_revisits(
        make_captures_df(spark, records), period_seconds=period_seconds
    )
    assert (
        collect_by_key(resolved_df, "record_id", "original_record_id", "payload")
        == expected
    )


def test_handles_empty_input(spark):
    assert resolve_revisits(make_captures_df(spark, [])).count() == 0
