"""Small tables that the tests build."""

import random

DOCS = "doc_id long, text string, slot string, fingerprint string, label string"
#: Texts that operators must take: null, empty, blank, one word, other scripts, control characters, a very long word.
ODD_TEXTS = [None, "", " \n\t ", "word", "naïve Größe 日本語 🎉", "a\x00b\x1c c\x85d", "x" * 70_000, "1234 5678"]


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("red blue green stone river cloud light window paper garden music winter".split())
                    + rng.choice(["", "s", "ed", "ing"]) for _ in range(count))


def documents(spark, texts, first_id=0):
    """Documents with further columns, whose names operators use inside; ids are null where a text is a pair (None, text)."""
    rows = [(*t, "a", "b", "c") if isinstance(t, tuple) else (n, t, "a", "b", "c") for n, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCS)
