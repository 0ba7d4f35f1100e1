"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass over a text finds the anchors (at-signs, digits, URL schemes and keywords) of all PII types.
Parsers run only around those anchors to find span boundaries and validate the match. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import make_text_udf
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.pii_parsers import PII_TYPES, PiiType

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """The type and location of a PII match. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """Scans text for the given PII types using an Aho-Corasick automaton built from their anchors."""

    def __init__(self, pii_types: Sequence[PiiType] = PII_TYPES):
        self.kinds = pii_types
        self.anchors = ahocorasick.Automaton()
        for anchor in {anchor for pii_type in pii_types for anchor in pii_type.anchors}:
            type_ids = [
                type_id
                for type_id, pii_type in enumerate(pii_types)
                if anchor in pii_type.anchors
            ]
            self.anchors.add_word(anchor, (len(anchor), type_ids))
        self.anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the valid spans, ordered by PII type and then by start offset.

        Within a type, candidates are matched left to right and never overlap. A candidate that fails validation is
        dropped, and no part of it is rescanned. Spans of different types may overlap.
        """
        matches, min_starts = [], [0] * len(self.kinds)
        # Lowercasing the bytes affects only A to Z, which preserves character offsets.
        for last, (length, type_ids) in self.anchors.iter(
            text.encode().lower().decode()
        ):
            start = last + 1 - length
            for type_id in type_ids:
                min_start = min_starts[type_id]
                if start >= min_start and (
                    candidate := self.kinds[type_id].parse(
                        text, start, last + 1, min_start
                    )
                ):
                    min_starts[type_id] = candidate.end
                    if candidate.is_valid:
                        matches.append((type_id, candidate.start, candidate.end))
        return [
            Span(self.kinds[type_id].name, start, end)
            for type_id, start, end in sorted(matches)
        ]

    def mask(self, text: str) -> str:
        """Replace each span with `[KIND]`. Overlapping spans merge and take the type of the earliest, then longest."""
        parts, offset = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span.start, -span.end)
        ):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])


def find_pii(docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES) -> DataFrame:
    """Return `doc_id` and `spans` (see `PiiScanner.spans`) for each row. Null and empty texts have no spans."""
    scanner = PiiScanner(pii_types)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.spans, texts.to_pylist()), SPANS_ARROW_TYPE)

    spans_udf = make_text_udf(docs.sparkSession, scan_batch, SPANS_SCHEMA)
    return select_id_and_text(docs).select(
        "doc_id", spans_udf(_valid_utf8_text()).alias("spans")
    )


def mask_pii(docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES) -> DataFrame:
    """Mask PII in the `text` column, preserving nulls."""
    scanner = PiiScanner(pii_types)

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scanner.mask, texts.to_pylist()), pa.string())

    mask_udf = make_text_udf(docs.sparkSession, mask_batch, "string")
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), mask_udf(_valid_utf8_text()))
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))
