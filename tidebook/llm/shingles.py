"""Hash the shingles (overlapping word n-grams) of a text."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

HASH_SEED = 42


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each space-joined shingle of `shingle_words` consecutive words, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    yields a single shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
