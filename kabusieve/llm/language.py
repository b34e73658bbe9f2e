"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first is rotated twice, the second once, and all
three are multiplied.  A text bundles (adds) the vectors of its letter triples,
and a language the unit vectors of its texts.  A text's language is the one
whose bundle has the largest cosine with its own.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.sampling import bounded_sample_each

UNDETERMINED = "und"
DOCS_AT_ONCE = 256
TRIPLES_AT_ONCE = 1 << 13


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=4096)
def _letter_vector(code: int, size: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, size, np.int8) * 2 - 1


def _triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of a text in lower case, as one number each, and their counts.

    Everything between two words counts as one blank.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.int64)
    letter = _letters()[codes]
    codes[~letter] = 0
    codes = codes[letter | np.concatenate([[True], letter[:-1]])]
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


def _bound(keys: np.ndarray, size: int) -> np.ndarray:
    """The vector of each letter triple in ``keys``."""
    bound = np.ones((len(keys), size), np.int8)
    for shift, turn in ((42, 2), (21, 1), (0, 0)):
        codes, which = np.unique(keys >> shift & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(_letter_vector(int(c), size), turn) for c in codes])[which]
    return bound


def text_vectors(texts: list[str | None], size: int) -> np.ndarray:
    """One unit vector for each text; all zeros for a null text or one without letters.

    Triples are bound in blocks, as scripts with many letters have very many of them.
    """
    found = [_triples(t or "") for t in texts]
    keys = np.concatenate([k for k, _ in found] or [[]]).astype(np.int64)
    counts = np.concatenate([n for _, n in found] or [[]])
    order = np.argsort(keys, kind="stable")
    rows = np.repeat(np.arange(len(texts)), [len(k) for k, _ in found])[order]
    keys, places = np.unique(keys[order], return_inverse=True)
    vectors = np.zeros((len(texts), size), np.float32)
    for start in range(0, len(keys), TRIPLES_AT_ONCE):
        part = keys[start:start + TRIPLES_AT_ONCE]
        here = slice(*np.searchsorted(places, (start, start + len(part))))
        shares = np.zeros((len(texts), len(part)), np.float32)
        shares[rows[here], places[here] - start] = counts[order[here]]
        vectors += shares @ _bound(part, size).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageProfiles:
    """Learned languages and their unit vectors, a row each."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, text: Column) -> Column:
        """``struct(language, score)``: the closest language and the cosine, 0 to 1.

        ``und`` and 0 for a null text, one without letters, or if no language was
        learned.  Of equally close languages the first by name is taken.
        """

        def compute(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for start in range(0, len(texts), DOCS_AT_ONCE):
                part = text_vectors(texts.slice(start, DOCS_AT_ONCE).to_pylist(), self.vectors.shape[1])
                if not self.languages:
                    names += [UNDETERMINED] * len(part)
                    scores += [0.0] * len(part)
                    continue
                cosines = part @ self.vectors.T
                known = part.any(axis=1)
                names += [self.languages[n] if k else UNDETERMINED for n, k in zip(cosines.argmax(1), known)]
                scores += np.where(known, cosines.max(1).clip(0, 1), 0).tolist()
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                              ["language", "score"])

        return F.arrow_udf(compute, "language string, score double")(text)


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang", size: int = 1024,
                  sample_rows: int = 20_000) -> LanguageProfiles:
    """Learn profiles from texts with a known language.

    Uses about ``sample_rows`` rows of each language at most, so rare languages are learned too.  Rows without a language or without
    letters teach nothing.  The driver receives one vector for each language.
    """
    rows = bounded_sample_each(labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language"))
                          .where("language is not null"), "language", sample_rows)

    def bundle(batches):
        sums = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for start in range(0, len(names), DOCS_AT_ONCE):
                vectors = text_vectors(batch.column(0).slice(start, DOCS_AT_ONCE).to_pylist(), size)
                part = names[start:start + DOCS_AT_ONCE]
                for name in set(part):
                    sums[name] = sums.get(name, 0) + vectors[part == name].sum(0, dtype=np.float64)
        for name, values in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * size), pa.array(range(size), pa.int32()), pa.array(values)], ["language", "place", "value"])

    sums = rows.mapInArrow(bundle, "language string, place int, value double").groupBy("language", "place").agg(
        F.sum("value").alias("value")).groupBy("language").agg(
        F.array_sort(F.collect_list(F.struct("place", "value"))).getField("value").alias("values"))
    learned = sorted((r for r in sums.collect() if any(r["values"])), key=lambda r: r["language"])
    vectors = np.array([r["values"] for r in learned], np.float32).reshape(-1, size)
    return LanguageProfiles([r["language"] for r in learned],
                            vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
