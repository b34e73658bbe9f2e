"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and from every ``window``
consecutive hashes the smallest is kept, the rightmost of equal ones.  Any
passage of at least ``gram + window - 1`` characters that two texts share
therefore leaves a common hash in both, and the kept positions tell where.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 16


def gram_hashes(letters: np.ndarray, gram: int) -> np.ndarray:
    """Polynomial hashes (modulo 2**64, then mixed to 32 bits) of all runs of ``gram`` code points.

    Hashes of 1, 2, 4... code points are built from each other, and those that
    add up to ``gram`` are joined.
    """
    part, size, whole, done = (letters.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE), 1, None, 0
    while True:
        power = np.uint64(pow(BASE, size, 1 << 64))
        if gram & size:
            if whole is None:
                whole = part
            else:
                following = part[done:]
                whole = whole[:len(following)] * power + following
            done += size
        if done == gram:
            break
        part = part[:-size] * power + part[size:]
        size *= 2
    whole = whole ^ (whole >> np.uint64(29))
    return (whole * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest value of every window, rightmost of equal ones, each place once."""
    best = np.arange(len(values), dtype=np.int64)
    if len(values) > 1:
        window, size = min(window, len(values)), 1
        while size < window:
            step = min(size, window - size)
            first, second = best[:-step], best[step:]
            best = np.where(values[second] <= values[first], second, first)
            size += step
    return best[np.concatenate([[True], best[1:] != best[:-1]])] if len(best) else best


def winnow(text: str | None, gram: int = 16, window: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (as signed 32-bit numbers) of ``text`` and their positions.

    A text shorter than ``gram`` is hashed whole; an empty or null one has no
    hashes.  Texts of any length are read in blocks.
    """
    letters = np.frombuffer((text or "").encode("utf-32-le"), "<u4")
    if not len(letters):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    gram = min(gram, len(letters))
    hashes, places = [], []
    for start in range(0, max(1, len(letters) - gram - window + 2), BLOCK):
        values = gram_hashes(letters[start:start + BLOCK + gram + window - 2], gram)
        kept = window_minima(values, window)
        if places and len(kept) and kept[0] + start == places[-1][-1]:
            kept = kept[1:]
        hashes.append(values[kept])
        places.append(kept + start)
        if not len(kept):
            places.pop(), hashes.pop()
    return np.concatenate(hashes).view(np.int32), np.concatenate(places).astype(np.int32)


def fingerprint(text: Column, gram: int = 16, window: int = 32) -> Column:
    """``struct(hashes, positions)`` of a text column, by ``winnow``."""

    def compute(texts: pa.Array) -> pa.Array:
        found = [winnow(t.as_py(), gram, window) for t in texts]
        ends = pa.array(np.cumsum([0, *(len(h) for h, _ in found)], dtype=np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([x[i] for x in found] or [[]]).astype(np.int32)))
                 for i in (0, 1)]
        return pa.StructArray.from_arrays(lists, ["hashes", "positions"])

    return F.arrow_udf(compute, "hashes array<int>, positions array<int>")(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes of two fingerprints, 0 to 1: twice the common ones by the sum of both.

    Two empty fingerprints are alike (1), an empty and another one are not (0).
    """
    one, other = F.array_distinct(a.getField("hashes")), F.array_distinct(b.getField("hashes"))
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / both)
