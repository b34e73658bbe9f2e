"""Removal of passages that an earlier text, or an earlier place of the same text, has already.

Texts are bundled into packs of bounded size.  Every window of words holds a
phrase that the window's words alone choose (the one with the smallest hash), so
a repeated window leaves the same phrase at both places.  Phrases that occur
more than once are confirmed first.  Each pack then gets an Aho-Corasick automaton
of just the recurring phrases that it holds itself, so every text streams
through one automaton, however many phrases there are in all.  Only windows
around their occurrences are compared over all packs.

Each pack counts as one occurrence of a phrase or window there, so a passage
that very many texts share puts no more rows into a group than there are packs.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.blocks import text_blocks
from kabusieve.llm.storage import materialize
from kabusieve.llm.winnowing import window_minima

PACK_CHARACTERS = 1 << 23
#: Packs are written once and moved twice, so they are compressed well.
PACK_LEVEL = 6
BASE = 0x9E3779B97F4A7C15
LETTERS = 64
NO_ID = np.iinfo(np.int64).max
#: Packs whose keys one bucket holds together.
PACKS_PER_BUCKET = 4


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words, given the words' hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(words), BASE, np.uint64))
    back = np.cumprod(np.full(len(words) - size + 1, pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    found = (sums[size:] - sums[:-size]) * back
    return (found ^ (found >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


class Pack:
    """The words of a pack's texts in one sequence, by ascending id."""

    def __init__(self, content: bytes, size: int):
        texts = pa.decompress(content, size, codec="zstd", asbytes=True).split(b"\n")
        self.texts = [t.split() for t in texts]
        self.ends = np.cumsum([len(t) for t in self.texts])
        self.text_of = np.repeat(np.arange(len(texts)), [len(t) for t in self.texts])
        self.words = np.fromiter((xxhash.xxh64_intdigest(w) for t in self.texts for w in t), np.uint64, len(self.text_of))

    def phrases(self, phrase: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the phrases that windows choose, and their hashes."""
        values = phrase_hashes(self.words, phrase)
        places = window_minima(values, window - phrase + 1)
        return places, values[places]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the windows that lie within one text, and their hashes."""
        places = np.flatnonzero(self.text_of[size - 1:] == self.text_of[:len(self.text_of) - size + 1]) if len(self.words) >= size else []
        return np.asarray(places, np.int64), phrase_hashes(self.words, size)[places]

    def occurrences(self, places: np.ndarray, phrase: int) -> np.ndarray:
        """All places of the phrases that stand at ``places``, found by an automaton.

        A word is one of few letters to the automaton, whose nodes then have few branches.
        Unlike words may share a letter, which can only add places.
        """
        letters = (self.words % np.uint64(LETTERS) + np.uint64(32)).astype(np.uint8).tobytes().decode("ascii")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for at in places.tolist():
            automaton.add_word(letters[at:at + phrase])
        if not len(places):
            return places
        automaton.make_automaton()
        return np.fromiter((end for end, _ in automaton.iter(letters)), np.int64) - phrase + 1


def _packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Bundle texts where they lie: (``pack``, ``ids``, ``size``, ``content``), the words of each text on a line."""

    def pack(batches):
        number, codec = TaskContext.get().partitionId() << 32, pa.Codec("zstd", compression_level=PACK_LEVEL)
        for rows, texts in text_blocks(batches, 1, PACK_CHARACTERS):
            ids = rows.column(0)
            order = np.argsort(ids.fill_null(NO_ID).to_numpy(), kind="stable")
            content = b"\n".join(b" ".join(texts[n].encode().split()) for n in order)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
                 pa.array([len(content)]), pa.array([codec.compress(content, asbytes=True)])],
                ["pack", "ids", "size", "content"])
            number += 1

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, "pack long, ids array<long>, size long, content binary")


KEYS = "bucket long, pack long, keys binary, ids binary, many binary"


def _dealt(pack: int, keys: np.ndarray, ids: np.ndarray, many: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A pack's keys as rows for the buckets that compare them."""
    bucket = keys % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
    flat = lambda values: pa.array([values[p].tobytes() for p in parts], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), pa.array([pack] * len(parts), pa.int64()),
                                       flat(keys), flat(ids), flat(many)], ["bucket", "pack", "keys", "ids", "many"])


def _answers(keys: DataFrame, first_too: bool) -> DataFrame:
    """For each pack, which of its keys recur: (``pack``, ``elsewhere``, ``here``), lists of binary arrays.

    ``elsewhere`` are keys that another pack has with a smaller id or, if ``first_too``, with any.
    ``here`` are the others that occur more than once in the pack.  Of equal ids, that of the smaller pack counts as smaller.
    """

    def compare(rows: list[dict]) -> pa.RecordBatch:
        read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
        keys = read("keys", np.uint64)
        owner = np.repeat(np.arange(len(rows)), [len(k) for k in keys])
        keys, ids, many = np.concatenate(keys), np.concatenate(read("ids", np.int64)), np.concatenate(read("many", bool))
        order = np.lexsort((np.array([r["pack"] for r in rows])[owner], ids, keys))
        same = keys[order][1:] == keys[order][:-1]
        later = np.zeros(len(keys), bool)
        later[order[1:]] = same
        if first_too:
            later[order[:-1]] |= same
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
        pick = lambda chosen: [keys[a:b][chosen[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array([r["pack"] for r in rows]), pa.array(pick(later), pa.binary()),
                                           pa.array(pick(many & ~later), pa.binary())], ["pack", "elsewhere", "here"])

    def buckets(batches):
        rows = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and row["bucket"] != rows[0]["bucket"]:
                    yield compare(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield compare(rows)

    found = keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        buckets, "pack long, elsewhere binary, here binary")
    return found.where("length(elsewhere) + length(here) > 0").groupBy("pack").agg(
        F.collect_list("elsewhere").alias("elsewhere"), F.collect_list("here").alias("here"))


def _among(values: np.ndarray, lists: list[bytes] | None) -> np.ndarray:
    return np.isin(values, np.frombuffer(b"".join(lists or []), np.uint64))


def _each_pack(packs: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` (row -> record batches) to each pack."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                yield from work(batch.slice(at, 1).to_pylist()[0])

    return packs.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                   phrase: int = 10) -> DataFrame:
    """(``id``, ``n_words``, ``removed``, ``kept``) of every row of ``docs``.

    Words are parted by ASCII white space and compared as they are.  Each word is
    removed that lies in a ``window`` of words which also starts earlier: in a row with a
    smaller id, or further ahead in the same row.  Rows are compared as they came, not
    as they are left.  ``removed`` lists the stretches (``start``, ``length``) in words
    from 0, and ``kept`` has the other words, parted by blanks.

    Ids are whole numbers.  Rows without id come last; of rows with equal ids any may count as
    the earlier one.  A null text counts as empty.  Windows are told apart by 64-bit hashes.
    """
    packs = materialize(_packed(docs, id_col, text_col), "packs")
    buckets = max(1, packs.count() // PACKS_PER_BUCKET)

    def chosen_phrases(row):
        _, keys = Pack(row["content"], row["size"]).phrases(phrase, window)
        keys = np.unique(keys)
        yield _dealt(row["pack"], keys, np.zeros(len(keys), np.int64), np.zeros(len(keys), bool), buckets)

    def located_windows(row):
        pack = Pack(row["content"], row["size"])
        places, keys = pack.phrases(phrase, window)
        _, first, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        recurring = _among(keys[first], row["elsewhere"]) | (counts > 1)
        found = np.zeros(len(pack.words) + 1, np.int64)
        found[pack.occurrences(places[first[recurring]], phrase) + 1] = 1
        found = np.cumsum(found)
        at, keys = pack.windows(window)
        near = found[at + window - phrase + 1] > found[at]
        keys, first, counts = np.unique(keys[near], return_index=True, return_counts=True)
        ids = np.array([NO_ID if n is None else n for n in row["ids"]], np.int64)
        yield _dealt(row["pack"], keys, ids[pack.text_of[at[near][first]]], counts > 1, buckets)

    def kept_words(row):
        pack = Pack(row["content"], row["size"])
        at, keys = pack.windows(window)
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        repeated = at[_among(keys, row["elsewhere"]) | again & _among(keys, row["here"])]
        change = np.zeros(len(pack.words) + 1, np.int64)
        change[repeated] += 1
        change[repeated + window] -= 1
        gone = np.cumsum(change)[:-1] > 0
        kept, removed = [], []
        for words, end in zip(pack.texts, pack.ends):
            part = gone[end - len(words):end]
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False)).reshape(-1, 2)
            removed.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
            kept.append(b" ".join([w for w, x in zip(words, part.tolist()) if not x] if len(edges) else words).decode())
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["ids"], pa.int64()), pa.array([len(t) for t in pack.texts], pa.int64()), pa.array(removed, span),
             pa.array(kept)], ["id", "n_words", "removed", "kept"])

    recurring = _answers(_each_pack(packs, chosen_phrases, KEYS), first_too=True)
    windows = _each_pack(packs.join(recurring, "pack", "left"), located_windows, KEYS)
    repeated = materialize(_answers(windows, first_too=False), "repeated_windows")
    return _each_pack(packs.join(repeated, "pack", "left"), kept_words,
                      "id long, n_words long, removed array<struct<start: bigint, length: bigint>>, kept string")
