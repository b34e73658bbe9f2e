"""Short license notices in texts, also slightly misspelt ones.

A notice with at most ``n`` edits contains one of ``n + 1`` equal parts
unchanged.  These parts are searched exactly; around each hit a regular
expression with bounded errors checks the whole notice.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """Words of a notice in lower case.  ``exact_end`` must follow without edits, such as a version number."""

    label: str
    words: str
    exact_end: str = ""
    edits: int = 2


#: Notices whose exact form is counted apart from the others.
BASE = (Notice("mit", "under the mit license"), Notice("apache-2", "apache license version", " 2"),
        Notice("cc-by-nc", "cc by nc", edits=0))
#: Further notices that mark a license.
FURTHER = (Notice("gpl-3", "gnu general public license version", " 3"),
           Notice("gpl-2", "gnu general public license version", " 2"),
           Notice("lgpl", "gnu lesser general public license"),
           Notice("mpl-2", "mozilla public license version", " 2"),
           Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", edits=4),
           Notice("bsd", "redistribution and use in source and binary forms with or without modification", edits=4),
           Notice("cc-by-nc", "creative commons attribution noncommercial"))

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes of words in lower case, and a blank for all others.
SPACED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
               for b in range(256))


class Finder:
    """Searches texts for a list of notices."""

    def __init__(self, base=BASE, further=FURTHER):
        self.notices = []
        for place, notice in enumerate((*base, *further)):
            whole, size, parts = notice.words.encode(), len(notice.words), notice.edits + 1
            cuts = [size * n // parts for n in range(parts + 1)]
            pattern = regex.compile(b" (?:%b){e<=%d}%b " % (regex.escape(whole, literal_spaces=True), notice.edits,
                                                          notice.exact_end.encode()), regex.BESTMATCH)
            self.notices.append((notice, place < len(base), b" " + whole + notice.exact_end.encode() + b" ",
                                 [(whole[a:b], a) for a, b in zip(cuts, cuts[1:])], pattern))

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words and the notices found, by place.

        Each has its label, whether it is an exact base notice, its first and
        last word (from 0), its place in the text in characters, and its edits.
        """
        words = (text or "").encode().translate(SPACED).split()
        line = b" " + b" ".join(words) + b" "
        blanks = np.cumsum([0, *(len(w) + 1 for w in words)])
        found = {}
        for notice, base, exact, parts, pattern in self.notices:
            tried = set()
            for part, ahead in parts:
                at = line.find(part)
                while at >= 0:
                    start = at - ahead - 1
                    at = line.find(part, at + 1)
                    if start in tried:
                        continue
                    tried.add(start)
                    if start >= 0 and line.startswith(exact, start):
                        span, edits = (start, start + len(exact)), 0
                    elif notice.edits and (hit := pattern.search(
                            line, max(0, start - notice.edits), start + len(exact) + 2 * notice.edits)):
                        span, edits = hit.span(), sum(hit.fuzzy_counts)
                    else:
                        continue
                    first, last = np.searchsorted(blanks, (span[0], span[1] - 1)).tolist()
                    last -= 1
                    key = notice.label, first
                    if key not in found or edits < found[key]["edits"]:
                        found[key] = {"label": notice.label, "base": base and not edits, "first_word": first,
                                      "last_word": last, "edits": edits, "size": len(exact) - 2}
        if found:
            places = [m.span() for m in WORD.finditer(_lower(text))]
            for hit in found.values():
                hit["start"], hit["end"] = places[hit["first_word"]][0], places[hit["last_word"]][1]
        return len(words), sorted(found.values(), key=lambda hit: (hit["first_word"], hit["label"]))


def _lower(text: str) -> str:
    """``text`` with A-Z in lower case; other letters stay, and so does the length."""
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


NOTICE_TYPE = ("array<struct<label: string, base: boolean, first_word: bigint, last_word: bigint, start: bigint, "
               "end: bigint, edits: int, size: int>>")


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``n_words``, ``notices``) of every row; a null text counts as empty."""
    kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("first_word", pa.int64()),
                               ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                               ("edits", pa.int32()), ("size", pa.int32())]))

    def search(batches):
        finder = Finder()
        for batch in batches:
            found = [finder.find(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], kind)],
                ["doc_id", "n_words", "notices"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(search, f"doc_id {rows.schema[0].dataType.simpleString()}, n_words long, notices {NOTICE_TYPE}")
