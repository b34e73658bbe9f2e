"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words so far apart are equal.  A run
of at least four periods holds a point of the grid of every third multiple of
its period, so only these points are tried for each period (harmonically fewer
for longer ones).  From a point that agrees with the word one period on, the run
reaches as far as the text agrees with itself, onward and backward.

How far two places agree is answered in constant time.  Any two places come to
sampled ones after the same few words (a difference cover); only the suffixes
that start at samples are sorted, and the least common prefix between two of
them is a range minimum over their neighbours' common prefixes.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.blocks import text_blocks

#: Every difference modulo STRIDE is one of two members of COVER.
STRIDE, COVER = 13, np.array([0, 1, 3, 9])
#: SHIFT[a, b]: the fewest words after which places a and b (modulo STRIDE) are both sampled.
SHIFT = np.array([[min(s for s in range(STRIDE) if (a + s) % STRIDE in COVER and (b + s) % STRIDE in COVER)
                   for b in range(STRIDE)] for a in range(STRIDE)])
TEXT_AT_ONCE = 1 << 22


def _agreement(letters: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many letters agree from each pair of places, STRIDE at most."""
    count, alive = np.zeros(len(one), np.int64), np.arange(len(one))
    for step in range(STRIDE):
        alive = alive[letters[one[alive] + step] == letters[other[alive] + step]]
        if not alive.size:
            break
        count[alive] += 1
    return count


class CommonExtensions:
    """Answers how many letters agree from two different places of ``letters`` on.

    The last letter must occur nowhere else, so that no comparison runs past the end.
    """

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        places = np.flatnonzero(np.isin(np.arange(len(letters)) % STRIDE, COVER))
        padded = np.concatenate([letters, np.zeros(STRIDE, letters.dtype)])
        ranks = [np.unique(sliding_window_view(padded, STRIDE)[places], axis=0, return_inverse=True)[1].ravel()]
        while ranks[-1].max() + 1 < len(places):  # the next sample STRIDE letters on lies len(COVER) samples ahead
            onward = np.full(len(places), -1)
            ahead = len(COVER) << len(ranks) - 1
            onward[:-ahead] = ranks[-1][ahead:]
            ranks.append(np.unique(ranks[-1] * (len(places) + 1) + onward + 1, return_inverse=True)[1])
        order = np.argsort(ranks[-1])
        one, other, blocks = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            same = ranks[level][one] == ranks[level][other]
            blocks[same] += 1 << level
            one[same] += len(COVER) << level
            other[same] += len(COVER) << level
        self.sample = np.full(len(letters), -1)
        self.sample[places] = ranks[-1]
        self.minima = [blocks]
        while (width := 1 << len(self.minima)) <= len(blocks):
            half = self.minima[-1]
            self.minima.append(np.minimum(half[:len(blocks) - width + 1], half[width // 2:][:len(blocks) - width + 1]))

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        found = _agreement(self.letters, one, other)
        far = np.flatnonzero(found == STRIDE)
        one, other = one[far], other[far]
        shift = SHIFT[one % STRIDE, other % STRIDE]
        a, b = self.sample[one + shift], self.sample[other + shift]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            at = level == k
            blocks[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        shift += blocks * STRIDE
        found[far] = shift + _agreement(self.letters, one + shift, other + shift)
        return found


def periodic_runs(letters: np.ndarray, least: int = 6) -> np.ndarray:
    """Rows (start, length, period) of all runs of four periods and ``least`` letters at least, in this order.

    Each run has its smallest period.  ``letters`` starts and ends with a negative
    number, and others part texts that are searched together; none occurs twice.
    """
    size, part = len(letters), np.cumsum(letters < 0)
    points, periods = [], []
    for period in range(1, (int(np.bincount(part).max()) - 1) // 4 + 1):
        hit = np.flatnonzero(letters[:size - period:3 * period] == letters[period::3 * period]) * 3 * period
        hit = hit[part[hit] == part[hit + period]]
        if hit.size:
            points.append(hit)
            periods.append(np.full(hit.size, period))
    if not points:
        return np.empty((0, 3), np.int64)
    point, period = np.concatenate(points), np.concatenate(periods)
    ahead = _agreement(letters, point, point + period)
    back = _agreement(letters[::-1], size - point, size - point - period)
    far = np.flatnonzero((ahead == STRIDE) | (back == STRIDE))
    if far.size:  # only texts that hold such points are sorted
        chosen = np.isin(part, part[point[far]])
        chosen[-1] = True
        text, at, apart = letters[chosen], np.cumsum(chosen)[point[far]] - 1, period[far]
        ahead[far] = CommonExtensions(text)(at, at + apart)
        back[far] = CommonExtensions(text[::-1])(len(text) - at, len(text) - at - apart)
    length = back + period + ahead
    runs = np.column_stack([point - back, length, period])[length >= np.maximum(least, 4 * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)  # the same stretch also repeats after multiples of its period
    return runs[fresh]


def collapse_texts(texts: list[str]) -> tuple[list[int], list[np.ndarray], list[str]]:
    """Each text's number of words, its runs (starts counted from its first word), and its words without repetitions."""
    numbers: dict[bytes, int] = {}
    words = [t.encode().split() for t in texts]
    letters = [np.array([-1])]
    for place, part in enumerate(words):
        letters += [np.array([numbers.setdefault(w, len(numbers)) for w in part], np.int64), np.array([-2 - place])]
    letters = np.concatenate(letters)
    runs = periodic_runs(letters)
    change = np.zeros(len(letters) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change) > 0
    counts, found, kept = [len(part) for part in words], [], []
    starts = np.cumsum([1, *(n + 1 for n in counts)])
    cuts = np.searchsorted(runs[:, 0], starts)
    for part, start, low, high in zip(words, starts, cuts, cuts[1:]):
        found.append(runs[low:high] - [start, 0, 0])
        if low < high:
            part = [w for w, gone in zip(part, dropped[start:start + len(part)]) if not gone]
        kept.append(b" ".join(part).decode())
    return counts, found, kept


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``n_words``, ``runs``, ``collapsed``) of every row of ``docs``.

    Words are parted by ASCII white space and compared as they are.  ``runs`` are
    all stretches of at least six words and four periods, as (``start``, ``length``,
    ``period``) in words from 0, sorted; overlapping ones are all listed.
    ``collapsed`` holds the text's words, parted by blanks, with one period left of each
    run.  A null text counts as empty: no words, no runs, an empty text.
    """

    def search(batches):
        for rows, texts in text_blocks(batches, 1, TEXT_AT_ONCE):
            counts, runs, kept = collapse_texts(texts)
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            fields = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, fields), pa.array(kept)],
                ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"id {rows.schema[0].dataType.simpleString()}, n_words long, "
                                   "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
