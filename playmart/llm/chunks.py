"""Fingerprints of documents from content-defined chunks.

A text is cut where a rolling hash of its last bytes meets a condition, so an
insertion or removal moves only the cuts near it and the other chunks stay
the same. The fingerprint is the set of chunk digests with their lengths; how
many bytes two sets share tells how much of one text the other holds.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST, NORMAL, MOST = 16, 40, 255  # bytes of a chunk; its length takes one byte of the fingerprint
#: Bits of the hash that must be zero at a cut: more before the normal length
#: is reached than after it, which keeps lengths near the normal one.
BITS_BEFORE, BITS_AFTER = 7, 4
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: each step doubles the hash and adds the
    byte's number. In 32 bits it depends on the last 32 bytes, so it is put
    together from runs of 1, 2, 4, 8 and 16 bytes, all positions at once."""
    hashes = _GEAR[data]
    for run in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[run:] += hashes[:-run] << np.uint32(run)
        hashes = longer
    return hashes


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    if not data:
        return []
    hashes = gear_hashes(np.frombuffer(data, np.uint8))
    size = len(data)
    before, after = (
        [*(np.flatnonzero(hashes < 1 << (32 - bits)) + 1).tolist(), size] for bits in (BITS_BEFORE, BITS_AFTER)
    )
    ends, start = [], 0
    while size - start > LEAST:
        end = before[bisect_left(before, start + LEAST)]
        if end >= start + NORMAL < size:
            end = after[bisect_left(after, start + NORMAL)]
        start = min(end, start + MOST)
        ends.append(start)
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str | None) -> str:
    """The chunks of ``text`` as base64 of sorted 64-bit numbers: 56 bits of a
    chunk's digest, then its length in bytes. Repeated chunks count once."""
    data = (text or "").encode()
    hashed = xxhash.xxh3_64_intdigest
    start, numbers = 0, set()
    for end in chunk_ends(data):
        numbers.add(hashed(data[start:end]) & ~0xFF | end - start)
        start = end
    return base64.b64encode(np.sort(np.fromiter(numbers, "<u8", len(numbers))).tobytes()).decode()


def containment(inner: str, outer: str) -> float:
    """The share of the bytes of ``inner``'s chunks that ``outer`` holds too.
    An empty text lies only in another empty one."""
    if inner == outer:
        return 1.0
    one, other = (np.frombuffer(base64.b64decode(x), "<u8") for x in (inner, outer))
    total = int((one & np.uint64(0xFF)).sum())
    common = np.intersect1d(one, other, assume_unique=True)
    return int((common & np.uint64(0xFF)).sum()) / total if total else 0.0


def chunk_fingerprint(text: Column) -> Column:
    """The fingerprint of each text. Equal texts have equal ones; NULL counts
    as an empty text, whose fingerprint is empty. About a third of the text's size."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    return fingerprints(F.coalesce(text.cast("string"), F.lit("")))


def contained_share(inner: Column, outer: Column) -> Column:
    """How much of one fingerprint's text another's holds, from 0 to 1. A NULL
    fingerprint counts as that of an empty text."""

    @F.pandas_udf("double")
    def shares(inner: pd.Series, outer: pd.Series) -> pd.Series:
        return pd.Series([containment(a, b) for a, b in zip(inner, outer)], dtype="float64")

    return shares(F.coalesce(inner, F.lit("")), F.coalesce(outer, F.lit("")))
