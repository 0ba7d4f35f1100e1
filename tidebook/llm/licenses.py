"""Detect license texts and notices in documents using patience alignment against templates."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import strings_to_buffers, lengths_to_offsets, make_text_udf
from tidebook.llm.documents import select_id_and_text
from tidebook.llm.license_templates import FAMILIES, LICENSE_TEMPLATES, LicenseTemplate
from tidebook.llm.patience import Pair, align
from tidebook.llm.tokens import lookup_indices, split_words

MIN_COVERAGE = 0.8
# Templates with fewer words than this must match exactly, since any word can distinguish one license from another.
SHORT_TEMPLATE_WORDS = 12
# Maximum ratio of match length to template length. Leaves room for names and added clauses.
MAX_SPAN_RATIO = 1.5
# Templates with more words than this are aligned with a stride of one eighth of their length, not at every offset.
LONG_TEMPLATE_WORDS = 256
MAX_TEMPLATE_CHARACTERS = 20_000_000

# Stop words, which are too common to help locate candidate matches. All other template words count as keywords.
COMMON_WORDS = "a an and any are as at be by for from in is it not of on or that the this to was with you".split()

MATCHES_SCHEMA = (
    "array<struct<license string, family string, coverage double, start int, end int>>"
)
MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": "string",
            "family": "string",
            "coverage": "double",
            "start": "int32",
            "end": "int32",
        },
    )
)


class _EncodedTemplate(NamedTuple):
    """A template encoded as word ids, with its keywords (`telling`) and a limit on missing words (`may_lack`)."""

    template: LicenseTemplate
    words: list[int]
    telling: np.ndarray
    may_lack: int


class _Match(NamedTuple):
    """A match from word index `first` to `last`. Its score, `merit`, is matched minus missing and inserted words."""

    merit: int
    first: int
    last: int
    coverage: float
    template: LicenseTemplate


class LicenseScanner:
    """Scans batches of texts against pre-encoded license templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates are broadcast, and may hold {MAX_TEMPLATE_CHARACTERS} characters at most"
            )
        tokens = split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        encoded = _normalize_words(tokens.values).dictionary_encode()
        self.vocabulary = encoded.dictionary
        stop_word_ids = lookup_indices(self.vocabulary, pa.array(COMMON_WORDS))
        self.is_telling = np.append(
            ~np.isin(np.arange(len(self.vocabulary)), stop_word_ids), False
        )
        self.wordings = []
        for template, words in zip(
            templates,
            np.split(encoded.indices.to_numpy(), tokens.bounds[1:]),
            strict=False,
        ):
            min_matched = (
                len(words)
                if len(words) < SHORT_TEMPLATE_WORDS
                else math.ceil(min_coverage * len(words))
            )
            if min_matched:
                keywords = words[self.is_telling[words]]
                self.wordings.append(
                    _EncodedTemplate(
                        template, words.tolist(), keywords, len(words) - min_matched
                    )
                )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches in each text, ordered by position."""
        tokens = split_words(texts)
        words = lookup_indices(self.vocabulary, _normalize_words(tokens.values))
        keyword_positions = np.flatnonzero(self.is_telling[words])
        row_indices = np.searchsorted(tokens.bounds, keyword_positions, "right") - 1
        keywords = words[keyword_positions]
        matches_by_row: dict[int, list[_Match]] = {}
        is_absent = np.bincount(keywords, minlength=len(self.vocabulary)) == 0
        for candidate in (
            encoded
            for encoded in self.wordings
            if is_absent[encoded.telling].sum() <= encoded.may_lack
        ):
            counts = np.bincount(
                row_indices[np.isin(keywords, candidate.telling)], minlength=len(texts)
            )
            for row in np.flatnonzero(
                counts >= len(candidate.telling) - candidate.may_lack
            ):
                for match in _find_matches(
                    words[tokens.bounds[row] : tokens.bounds[row + 1]], candidate
                ):
                    matches_by_row.setdefault(row, []).append(match)

        data, offsets = strings_to_buffers(texts)
        token_ends = tokens.starts + pc.binary_length(tokens.values).to_numpy()
        results = [[] for _ in range(len(texts))]
        for row, matches in matches_by_row.items():
            byte_to_char_offset = lengths_to_offsets(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            for _, first, last, coverage, template in _select_non_overlapping_matches(
                matches
            ):
                byte_span = np.array(
                    [
                        tokens.starts[tokens.bounds[row] + first],
                        token_ends[tokens.bounds[row] + last],
                    ]
                )
                start, end = byte_to_char_offset[byte_span - offsets[row]]
                results[row].append(
                    (template.license, template.family, coverage, start, end)
                )
        return pa.array(results, MATCHES_ARROW_TYPE)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id`, its governing `license` with `family` and `coverage`, and all its `matches`.

    A match must cover at least `min_coverage` of a template's words in order; `start` and `end` are code point offsets.
    A license name on its own must match word for word, since one extra word can identify a different license.

    Among overlapping matches the highest-scoring one is kept, with ties broken by position, then by identifier. The
    governing license is the first match in the most restrictive family found. "All rights reserved" governs only if
    nothing else matches, because it can also precede a license grant. Texts with no match, including null and empty
    ones, get a null license and coverage 0. No shuffle is required.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, LicenseScanner(templates, min_coverage).scan, MATCHES_SCHEMA
    )
    scanned_df = select_id_and_text(docs).select(
        "doc_id", scan_udf(F.make_valid_utf8("text")).alias("matches")
    )
    precedence = F.lit([family for family in FAMILIES if family != "proprietary"])
    ranked_matches = F.transform(
        "matches",
        lambda match: F.struct(
            F.array_position(precedence, match.family),
            -match.start,
            match.alias("match"),
        ),
    )
    return scanned_df.withColumn(
        "governing", F.array_max(ranked_matches)["match"]
    ).selectExpr(
        "doc_id",
        "governing.license",
        "governing.family",
        "coalesce(governing.coverage, 0D) AS coverage",
        "matches",
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(words), "licenc", "licens")


def _find_matches(words: np.ndarray, candidate: _EncodedTemplate) -> Iterator[_Match]:
    """Yield matches by aligning the template with each text window that contains enough of its words.

    Aligning one window at a time keeps the template's words unique even if the text repeats the license.
    """
    n_words = len(candidate.words)
    window_size = (
        n_words if n_words < SHORT_TEMPLATE_WORDS else int(n_words * MAX_SPAN_RATIO)
    )
    stride = n_words // 8 if n_words > LONG_TEMPLATE_WORDS else 1
    starts = np.flatnonzero(np.isin(words, candidate.words[: candidate.may_lack + 1]))
    keyword_positions = np.flatnonzero(np.isin(words, candidate.telling))
    hit_counts = np.searchsorted(
        keyword_positions, starts + window_size
    ) - np.searchsorted(keyword_positions, starts)
    template_counts = Counter(candidate.words)
    next_start = 0
    for start in starts[
        hit_counts >= len(candidate.telling) - candidate.may_lack
    ].tolist():
        if start < next_start:
            continue
        window = words[start : start + window_size].tolist()
        next_start = start + stride
        if (template_counts - Counter(window)).total() > candidate.may_lack:
            continue
        pairs = _tighten_alignment_start(align(window, candidate.words), window)
        n_missing = n_words - len(pairs)
        if n_missing <= candidate.may_lack:
            first = start + pairs[0][0]
            last = start + pairs[-1][0]
            n_inserted = last + 1 - first - len(pairs)
            yield _Match(
                len(pairs) - n_missing - n_inserted,
                first,
                last,
                len(pairs) / n_words,
                candidate.template,
            )
            if not n_missing and not n_inserted:
                next_start = last + 1


def _tighten_alignment_start(pairs: list[Pair], words: Sequence[int]) -> list[Pair]:
    """Move leading pairs that matched unrelated words before the license next to the rest of the alignment."""
    for i in reversed(range(min(len(pairs) - 1, SHORT_TEMPLATE_WORDS))):
        if words[adjacent_idx := pairs[i + 1][0] - 1] == words[pairs[i][0]]:
            pairs[i] = (adjacent_idx, pairs[i][1])
    return pairs


def _select_non_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    is_covered = np.zeros(max(match.last for match in matches) + 1, bool)
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.merit, match.first, match.template.license)
    ):
        if not is_covered[match.first : match.last + 1].any():
            is_covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
