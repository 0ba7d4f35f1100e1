"""Lossless byte encoding for word sequences, used to compress text sent over the network.

Every code ends in a terminator byte that never occurs inside a word, so a packed string can be split into words without
decoding, and two words are equal if and only if their codes are. Frequent words take one to three bytes (a dense code,
Brisaboa et al., 2007). Out-of-vocabulary words are stored as literals terminated by a space.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidebook.llm.batches import (
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
)
from tidebook.llm.tokens import WHITESPACE, classify_bytes

# Whitespace, and the bytes that UTF-8 never uses.
TERMINATORS = WHITESPACE + bytes([0xC0, 0xC1, *range(0xF5, 0x100)])
IS_TERMINATOR = bytes(byte in TERMINATORS for byte in range(256))
CODE_TERMINATORS = np.frombuffer(TERMINATORS.replace(b" ", b""), np.uint8)
CODE_DIGITS = np.array(
    [byte for byte in range(256) if byte not in TERMINATORS], np.uint8
)
MAX_CODED_WORDS = len(CODE_TERMINATORS) * len(CODE_DIGITS) ** 2


class WordCodebook(NamedTuple):
    """A vocabulary of words and their short codes."""

    words: pa.Array
    codes: pa.Array

    @classmethod
    def of(cls, words: pa.Array) -> WordCodebook:
        """Build a codebook from at most `MAX_CODED_WORDS` words, assigning the shortest codes to the earliest ones."""
        prefix, terminator_index = np.divmod(
            np.arange(len(words)), len(CODE_TERMINATORS)
        )
        high, low = np.divmod(prefix, len(CODE_DIGITS))
        digits = np.stack(
            [CODE_DIGITS[high], CODE_DIGITS[low], CODE_TERMINATORS[terminator_index]],
            axis=1,
        )
        byte_mask = np.stack([high > 0, prefix > 0, np.ones(len(words), bool)], axis=1)
        return cls(
            words,
            buffers_to_strings(
                digits[byte_mask],
                lengths_to_offsets(byte_mask.sum(axis=1)),
                pa.binary(),
            ),
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word, falling back to a space-terminated literal if it is not in the codebook."""
        literals = pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
        return pc.coalesce(self.codes.take(pc.index_in(words, self.words)), literals)


def pack(codes: pa.Array, word_counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive `codes` into binary strings with the given `word_counts`."""
    data, offsets = strings_to_buffers(codes)
    return buffers_to_strings(
        data, offsets[lengths_to_offsets(word_counts)], pa.binary()
    )


def unpack(packed: pa.Array) -> pa.Array:
    """Split packed strings into a flat array of codes."""
    data, _ = strings_to_buffers(packed)
    end_offsets = np.flatnonzero(classify_bytes(data, IS_TERMINATOR).view(bool)) + 1
    return buffers_to_strings(data, np.concatenate([[0], end_offsets]), pa.binary())
