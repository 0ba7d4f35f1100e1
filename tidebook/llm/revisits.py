"""Resolve a web archive's "not modified" captures to the content of their original responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.warc import canonical_url, get_header
from tidebook.operators.joins import lookup
from tidebook.operators.rows import get_first_per_key
from tidebook.sources.scratch import materialize, releasing_shuffles

# Headers that a 304 response may update (RFC 9110, section 15.4.5). Headers describing the stored payload are kept.
UPDATED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
PERIOD_SECONDS = 3600

IS_REVISIT = "warc_type = 'revisit' OR warc_type = 'response' AND status = 304"
IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND is_complete"


def resolve_revisits(
    captures: DataFrame,
    updated_headers: Sequence[str] = UPDATED_HEADERS,
    period_seconds: int = PERIOD_SECONDS,
) -> DataFrame:
    """Return one row per revisit record or 304 response in `captures`, which has the `parse_records` output schema.

    A revisit's original is the latest complete 200 response with the same canonical URL and a strictly earlier
    timestamp, with ties broken by the greatest record id. There is no fallback to older responses. The `outcome` is

    - `resolved` if the validators match: the row then has the original's `payload`, and its `headers` merged with the
      `updated_headers` that the revisit sent;
    - `validator_mismatch` if they differ, and `unverified` if the two captures have no validator in common;
    - `no_original` if no original exists, or the revisit has no URL or timestamp.

    The other columns are `record_id`, `url`, `canonical_url`, `captured_at`, `original_record_id` and
    `original_captured_at`. Duplicate revisits are preserved, and duplicate responses are deduplicated. Payloads are
    never truncated. Other input columns are ignored, and empty input produces empty output.
    """
    with releasing_shuffles(captures.sparkSession):
        index = materialize(_build_capture_index(captures))
        revisits = index.filter("is_revisit").withColumn(
            "moment", F.struct("url_hash", "captured_at")
        )
        linked = lookup(
            revisits, _find_originals_as_of(index, period_seconds), "moment"
        )
        responses = index.filter("NOT is_revisit").groupBy(
            F.col("capture_key").alias("original_key")
        )
        originals = responses.agg(
            F.max(
                F.struct("record_id", "captured_at", "payload_digest", "headers")
            ).alias("original"),
            F.count("*").alias("copies"),
        )
        validated = lookup(linked, originals, "original_key").withColumn(
            "outcome", _validation_outcome()
        )
        is_resolved = F.col("outcome") == "resolved"
        revisit_metadata = materialize(
            validated.select(
                "record_id",
                "url",
                "canonical_url",
                "captured_at",
                "outcome",
                F.col("original.record_id").alias("original_record_id"),
                F.col("original.captured_at").alias("original_captured_at"),
                F.when(is_resolved, _merge_headers(updated_headers)).alias("headers"),
                F.when(is_resolved, F.col("original_key")).alias("original_key"),
                (is_resolved & (F.col("copies") > 1)).alias("has_copies"),
            )
        )
    return _join_payloads(revisit_metadata, captures).drop("original_key", "has_copies")


def _capture_key() -> Column:
    """Build a hash key that is equal for duplicate rows but differs for distinct captures that share a record id."""
    parts = ("record_id", F.unix_micros("captured_at"), F.xxhash64("payload"), "url")
    return F.unhex(F.md5(F.concat_ws(" ", *parts)))


def _build_capture_index(captures: DataFrame) -> DataFrame:
    """Select the metadata of revisits and full responses, excluding their payloads."""
    return (
        captures.filter(f"({IS_REVISIT}) OR ({IS_FULL_RESPONSE})")
        .select(
            "record_id",
            "url",
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            "payload_digest",
            "headers",
            F.expr(IS_REVISIT).alias("is_revisit"),
            F.when(F.expr(IS_FULL_RESPONSE), _capture_key()).alias("capture_key"),
        )
        .withColumn("url_hash", F.unhex(F.md5("canonical_url")))
    )


def _find_originals_as_of(index: DataFrame, period_seconds: int) -> DataFrame:
    """Find the `original_key` for each revisit `moment` (a URL and timestamp pair) with an as-of join.

    A window partitioned only by URL would put a heavily crawled URL in one task. To avoid this skew, captures are first
    aggregated to one row per URL and timestamp, the window is also partitioned by period, and only each period's last
    response is forward-filled into later periods.
    """
    response = F.when(
        ~F.col("is_revisit"), F.struct("captured_at", "record_id", "capture_key")
    )
    url_timestamps = (
        index.dropna(subset=["url_hash", "captured_at"])
        .groupBy("url_hash", "captured_at")
        .agg(
            F.max(response)["capture_key"].alias("response"),
            F.bool_or("is_revisit").alias("is_revisited"),
        )
        .withColumn("period", F.floor(F.unix_seconds("captured_at") / period_seconds))
    )

    def get_previous_response(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last("response", ignorenulls=True).over(window)

    forward_filled = (
        url_timestamps.groupBy("url_hash", "period")
        .agg(
            F.expr(
                "max_by(response, captured_at) FILTER (WHERE response IS NOT NULL) AS response"
            )
        )
        .select(
            "url_hash",
            "period",
            get_previous_response("period", "url_hash").alias("carried"),
        )
    )
    return (
        url_timestamps.withColumn(
            "nearby", get_previous_response("captured_at", "url_hash", "period")
        )
        .filter("is_revisited")
        .join(forward_filled, ["url_hash", "period"])
        .selectExpr(
            "struct(url_hash, captured_at) AS moment",
            "coalesce(nearby, carried) AS original_key",
        )
    )


def _validation_outcome() -> Column:
    """Validate a revisit by ETag if both captures have one, else by Last-Modified. Comparable digests must also match.

    A weak ETag in the revisit matches a weak or strong stored ETag; a strong one must match exactly (RFC 9111, 4.3.4).
    """
    revisit = F.col("headers")
    stored = F.col("original.headers")
    etag = get_header(revisit, "etag")
    stored_etag = get_header(stored, "etag")
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    headers_match = F.coalesce(
        etags_match,
        get_header(revisit, "last-modified") == get_header(stored, "last-modified"),
    )
    digest = F.lower("payload_digest")
    stored_digest = F.lower("original.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    all_match = F.least(headers_match, F.when(same_algorithm, digest == stored_digest))
    return (
        F.when(F.col("original").isNull(), "no_original")
        .when(all_match, "resolved")
        .when(~all_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _merge_headers(updated_headers: Sequence[str]) -> Column:
    names = [name.lower() for name in updated_headers]
    updates = F.filter(
        F.coalesce("headers", F.array()), lambda field: field["name"].isin(names)
    )
    stored = F.coalesce("original.headers", F.array())
    return F.concat(
        F.filter(
            stored, lambda field: ~F.array_contains(updates["name"], field["name"])
        ),
        updates,
    )


def _join_payloads(revisits: DataFrame, captures: DataFrame) -> DataFrame:
    """Join the original payloads to the revisits.

    Payloads are shuffled once, in a join that can split a hot key. Only duplicated originals are shuffled again.
    """
    payloads = captures.filter(IS_FULL_RESPONSE).select(
        _capture_key().alias("original_key"), "payload"
    )
    without_dups = revisits.filter("NOT has_copies")
    with_dups = revisits.filter("has_copies")
    duplicate_payloads = lookup(
        with_dups.select("original_key").distinct(), payloads, "original_key", "inner"
    )
    deduplicated = get_first_per_key(
        duplicate_payloads, ["original_key"], [F.length("payload")]
    )
    return lookup(without_dups, payloads, "original_key").unionByName(
        lookup(with_dups, deduplicated, "original_key")
    )
