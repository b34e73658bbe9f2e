"""Exact byte-pair encoding in linear time, and decoding by an offset table.

The encoder walks a text once.  At each place it takes the longest token that
an Aho-Corasick automaton finds there, and keeps it only if merging could have
left it beside the token before: whether two tokens can be neighbours depends on
those two alone.  Otherwise it tries the next shorter token, and when none is
left it steps back over the last token.  Places found to be dead ends are
marked, so each is left at most once.
"""

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.tokens import SPLIT, merges, vocabulary

CACHED_WORDS = 1 << 18
WINDOW = 512
OUT_TOKENS = 1 << 20


class Codec:
    """Encodes and decodes with the vocabulary of one tokenizer file.

    Inside, tokens are numbered by their creation: bytes first, then merges in
    order.  ``ids`` maps these numbers to the file's ids.
    """

    def __init__(self, path: str):
        ids, special = vocabulary(path)
        number = {bytes([b]): b for b in range(256)}
        self.left, self.right, self.merged = [None] * 256, [None] * 256, {}
        for left, right in merges(path):
            self.merged[number[left], number[right]] = number[left + right] = len(self.left)
            self.left.append(number[left])
            self.right.append(number[right])
        self.ids = [ids[token] for token in number]
        self.sizes = [len(token) for token in number]
        self.shorter = [next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), None)
                        for t in number]
        self.longest = max(self.sizes)
        self.automaton = ahocorasick.Automaton()
        for token, n in number.items():
            self.automaton.add_word(token.decode("latin-1"), n)
        self.automaton.make_automaton()
        self.fit = lru_cache(1 << 18)(self._fit)
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.split = regex.compile(SPLIT)
        self.spaces = re.compile(r" (?=\S)")  # such a space always starts a new word
        self.parts, self.words = {}, {}
        self._make_offsets(ids | {text.encode(): n for text, n in special.items()})

    def _fit(self, a: int, b: int) -> bool:
        """Whether merging leaves token ``a`` and then ``b`` side by side.

        Undoes the merges inside both, newest first.  If the parts that then
        touch would have merged with each other earlier, they can't.
        """
        before = len(self.left)
        while True:
            if self.merged.get((a, b), before) < before:
                return False
            if a < 256 and b < 256:
                return True
            if a > b:
                before, a = a, self.right[a]
            else:
                before, b = b + 1, self.left[b]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one part of a text, within which merges happen.

        The automaton reads the word in windows, since each new start in a string costs a copy of all of it.
        """
        if not word:
            return ()
        text = word if word.isascii() else word.encode().decode("latin-1")
        sizes, fit, end = self.sizes, self.fit, len(text)
        find = lambda start: self.automaton.iter_long(text[start:start + WINDOW + self.longest])
        matches, window_end, moved, dead, out, at = find(0), WINDOW, False, set(), [], 0
        token = next(matches)[1]
        while at < end:
            after = at + sizes[token]
            if after not in dead and (not out or fit(out[-1], token)):
                out.append(token)
                at = after
                if at < end:
                    if moved or at >= window_end:
                        matches, window_end, moved = find(at), at + WINDOW, False
                    token = next(matches)[1]
                continue
            moved = True
            if self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
        return tuple([self.ids[n] for n in out])

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the texts of special tokens in it give their ids."""
        if self.special_split and (parts := self.special_split.split(text))[1:]:
            return [n for part in parts for n in ([self.special[part]] if part in self.special else self.encode(part))]
        first, *others = self.spaces.split(text)
        out = list(self._encode_part(first))
        known = self.parts
        for part in others:
            found = known.get(part)
            if found is None:
                found = self._encode_part(" " + part)
                if len(part) < 64:
                    if len(known) > CACHED_WORDS:
                        known.clear()
                    known[part] = found
            out += found
        return out

    def _encode_part(self, part: str) -> tuple[int, ...]:
        out, words = (), self.words
        for word in self.split.findall(part):
            found = words.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(word) < 64:
                    if len(words) > CACHED_WORDS:
                        words.clear()
                    words[word] = found
            out += found
        return out

    def _make_offsets(self, ids: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ids.values()) + 1)
        for token, n in ids.items():
            tokens[n] = token
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids) -> str:
        """The text of ``ids``: the bytes between their offsets, joined and read as UTF-8."""
        ids = np.asarray(ids, np.int64)
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        places = np.arange(sizes.sum()) + np.repeat(self.offsets[ids] - ends + sizes, sizes)
        return self.letters[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a tokenizer file, made once in each process."""
    return Codec(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids and the text that they decode to: (``doc_id``, ``ids``, ``decoded``).

    A null text counts as empty and has no ids.
    """

    def encode(batches):
        bpe = codec(tokenizer)
        for batch in batches:
            start, ids, texts = 0, [], []
            for row, text in enumerate(batch.column(1), 1):
                ids.append(np.array(bpe.encode(text.as_py() or ""), np.int32))
                texts.append(bpe.decode(ids[-1]))
                if row == batch.num_rows or row % 256 == 0 or len(ids[-1]) > OUT_TOKENS:
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, row - start),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))), pa.array(texts)],
                        ["doc_id", "ids", "decoded"])
                    start, ids, texts = row, [], []

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema[0].dataType.simpleString()}, ids array<int>, decoded string")
