"""SimHash fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, width: int) -> int:
    """64 bits, as a signed integer: a bit is 1 if set in over half of the shingles' hashes.

    Shingles are ``width`` words of the text with A-Z in lower case, repeats
    included; a shorter text is one shingle, and one without words has 0.
    """
    words = (text or "").encode().lower().split()  # on bytes, these treat ASCII letters and white space only
    if not words:
        return 0
    width = min(width, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:min(start + SHINGLES_AT_ONCE, total) + width - 1]
        hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*(part[i:] for i in range(width)))], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, width: int) -> Column:
    """The fingerprint as a column; texts go to Python in Arrow batches."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
    return of(text)
