"""Vectorized tokenization of a slice of texts, without creating a Python object per token."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.batches import strings_to_buffers, buffers_to_strings

WHITESPACE = b" \t\n\x0b\x0c\r"
GAP, LETTER, SYMBOL, WIDE_SYMBOL = range(4)

# Maps UTF-8 lead byte to character length in bytes, for the ranges treated as symbols rather than letters:
# U+0080 to U+00BF, U+2000 to U+2FFF, and the supplementary planes that include emoji.
WIDE_SYMBOL_LENGTHS = {0xC2: 2, 0xE2: 3, 0xF0: 4}


def _classify_byte(byte: int) -> int:
    if byte in WHITESPACE:
        return GAP
    if byte in WIDE_SYMBOL_LENGTHS:
        return WIDE_SYMBOL
    return LETTER if byte > 0x7F or chr(byte).isalnum() else SYMBOL


BYTE_KINDS = bytes(map(_classify_byte, range(256)))
GAP_OR_LETTER = bytes(min(kind, LETTER) for kind in BYTE_KINDS)


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text `n` are `values[bounds[n]:bounds[n + 1]]`."""

    values: pa.Array
    bounds: np.ndarray
    # Byte offset of each token in the concatenated texts.
    starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Split texts into tokens on ASCII whitespace."""
    data, offsets = strings_to_buffers(texts)
    return _tokenize_byte_runs(data, offsets, classify_bytes(data, GAP_OR_LETTER))


def split_words(texts: pa.Array, keep_symbols: bool = False) -> Tokens:
    """Split texts into alphanumeric tokens, also emitting runs of punctuation and symbols if `keep_symbols` is set."""
    data, offsets = strings_to_buffers(texts)
    kinds = classify_bytes(data, BYTE_KINDS)
    multibyte_starts = np.flatnonzero(kinds == WIDE_SYMBOL)
    for lead_byte, length in WIDE_SYMBOL_LENGTHS.items():
        kinds[
            multibyte_starts[data[multibyte_starts] == lead_byte, None]
            + np.arange(length)
        ] = SYMBOL
    return _tokenize_byte_runs(
        data, offsets, kinds if keep_symbols else kinds == LETTER
    )


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def lookup_indices(vocabulary: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each value's index in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def _tokenize_byte_runs(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray
) -> Tokens:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = kinds[boundaries[:-1]] != GAP
    starts = boundaries[:-1][is_token]
    return Tokens(
        buffers_to_strings(data, boundaries).take(np.flatnonzero(is_token)),
        np.searchsorted(starts, offsets),
        starts,
    )
