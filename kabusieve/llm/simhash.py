"""Near-duplicate texts by SimHash fingerprints.

A text's fingerprint has one bit per position, set if over half of its word
shingles have that bit set in their hash, so texts that share most shingles
differ in few bits.

Pairs within three bits are found through anchor points.  A fingerprint's two
halves of 32 bits can't both differ in two bits, so in one half a linked pair
differs in at most one.  The codewords of the Hamming code of length 31 serve
as anchors for a half: every 31-bit word lies within distance one (the covering
radius) of exactly one of them.  The anchor nearest to one fingerprint of the
pair is then within distance two (covering radius plus threshold) of both.
Every fingerprint is copied to each anchor within that distance (16 at most in
each half, out of 67 million) and compared only with the others there.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kabusieve.llm.components import connected_components
from kabusieve.llm.runs import equal_key_runs, spanning_forest
from kabusieve.llm.storage import free_name, materialize

SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of ``text`` over word shingles, letters A-Z in lower case.

    Words are separated by ASCII white space.  A text with fewer words than a
    shingle counts as one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle_words, 0) + 1
    ends = ends[min(shingle_words, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, last, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, last)].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def simhash_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """(``id``, ``text_hash``, ``fingerprint``) of every row of ``docs``, the fingerprint as a signed long."""

    def compute(batches):
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(values, pa.int64())],
                                             ["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, text_hash long, fingerprint long")


def _flips() -> list[list[int]]:
    """For each syndrome of a 31-bit word, the bit flips that lead to the anchors within distance two."""
    bit = lambda place: 1 << (place - 1)
    return [[0]] + [[bit(s)] + [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s] for s in range(1, 32)]


def _anchors(fingerprint, half: int):
    """Numbers of all anchors within distance two of one half of a fingerprint."""
    word = F.shiftrightunsigned(fingerprint, 32 * half).bitwiseAND(F.lit((1 << 31) - 1))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (place - 1) for place in range(1, 32) if place >> k & 1)
        syndrome = syndrome + F.bit_count(word.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    flips = F.from_json(F.lit(str(_flips())), "array<array<bigint>>")
    return F.transform(F.element_at(flips, (syndrome + 1).cast("int")),
                       lambda flip: word.bitwiseXOR(flip) + F.lit(half << 31))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` (3 at most) of each other.

    The links of each anchor form a spanning forest: fingerprints joined by a
    chain of close pairs stay joined, but a group doesn't yield all its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of up to 3 bits")

    def compare(batches):
        for run in equal_key_runs(batches, ["anchor"]):
            values = run.column("fingerprint").to_numpy().astype(np.int64)
            parents, children = spanning_forest(
                len(values), lambda row, others: np.bitwise_count((values[others] ^ values[row]).view(np.uint64)) <= max_bits)
            if parents.size:
                yield pa.RecordBatch.from_arrays([pa.array(values[parents]), pa.array(values[children])], ["a", "b"])

    value = F.col("fingerprint")
    placed = fingerprints.select("fingerprint").distinct().select(
        F.explode(F.concat(_anchors(value, 0), _anchors(value, 1))).alias("anchor"), "fingerprint")
    return placed.repartition("anchor").sortWithinPartitions("anchor", "fingerprint").mapInArrow(
        compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every row's fingerprint and the smallest id that it reaches through links.

    Returns (``id``, ``text_hash``, ``fingerprint``, ``component``, ``root``), one row
    per input row.  ``root`` is a fingerprint that stands for the class: ids may be null
    or repeated, so several classes can have the same ``component``.  Rows without words have fingerprint 0 and link like any other;
    a null id is never the smallest while its class has another one.  Exact
    copies share a fingerprint and are never compared with each other.
    """
    rows = materialize(simhash_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = materialize(connected_components(fingerprint_links(rows, max_bits)), "roots")
    rooted = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    classes = rooted.join(lowest, "root").select("fingerprint", "component", "root")
    return rows.join(classes, "fingerprint").select("id", "text_hash", "fingerprint", "component", "root")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with one row left of each class of near duplicates, the one with the smallest id.

    All columns stay as they are.  Rows with equal id and text are copies too,
    and one of them stays.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, shingle_words, max_bits)
    keys = classes.groupBy("root").agg(F.min_by(F.struct("id", "text_hash"), F.struct(
        F.col("id").isNull(), "id", "text_hash")).alias("kept")).select("kept.id", "kept.text_hash")
    row, place = free_name(docs, "row"), free_name(docs, "place")
    keys = keys.select(F.xxhash64("id", "text_hash").alias("key"))
    marked = docs.withColumn(row, F.xxhash64(F.col(id_col), F.xxhash64(text_col)))
    kept = marked.join(keys, marked[row] == keys.key, "left_semi")
    same_row = Window.partitionBy(row).orderBy(row)
    return kept.withColumn(place, F.row_number().over(same_row)).where(F.col(place) == 1).drop(row, place)
