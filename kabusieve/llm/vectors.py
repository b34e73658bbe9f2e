"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that brings the vectors close to the corners of a cube, so
that the signs of their coordinates, balanced around the medians, keep most of
their angles.  Several tables each look at some of these bits; vectors that
agree in all bits of one table are candidates, and the cosine of the original
vectors decides.

Tables have more bits where there are more vectors, so a bucket's size doesn't grow with
them.  How many tables are needed depends on the vectors: where all point in much the
same direction, near ones differ in more bits.  So tables are added, from rotations with
different starts, until enough pairs that are just alike enough share a bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.components import connected_components
from kabusieve.llm.runs import equal_key_runs, spanning_forest
from kabusieve.llm.sampling import bounded_sample
from kabusieve.llm.storage import materialize

ROWS_AT_ONCE = 512


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one in double precision, scaled first so that no square overflows or vanishes."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantiser:
    """Turns vectors into table keys.  Vectors of another size are cut or filled with zeros for this.

    ``sample`` holds unit vectors.  Tables are added until a share of ``recall`` of pairs with
    the least linked cosine, made from the sample, agree in one of them, or there are ``most``.
    """

    def __init__(self, sample: np.ndarray, bits: int, cosine: float, recall: float = 0.98, most: int = 96, rounds: int = 50):
        self.bits, self.size = bits, sample.shape[1]
        self.mean = sample.mean(0) if len(sample) else np.zeros(self.size)
        centred, rng = sample - self.mean, np.random.default_rng(7)
        axes = np.linalg.eigh(centred.T @ centred)[1].T
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        near = cosine * sample + np.sqrt(1 - cosine ** 2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        self.turned, self.middle = np.empty((self.size, 0)), np.empty(0)
        while True:
            turn = np.linalg.qr(rng.normal(size=(self.size, self.size)))[0]
            for _ in range(rounds if len(sample) else 0):
                corners = np.where(centred @ axes.T @ turn >= 0, 1.0, -1.0)
                left, _, right = np.linalg.svd((centred @ axes.T).T @ corners)
                turn = left @ right
            turn = (axes.T @ turn)[:, rng.permutation(self.size)]
            self.turned = np.concatenate([self.turned, turn], axis=1)
            self.middle = np.concatenate([self.middle, np.median(centred @ turn, axis=0) if len(sample) else np.zeros(self.size)])
            self.tables = self.turned.shape[1] // bits
            found = np.logical_or.accumulate(self.keys(sample) == self.keys(near), axis=1).mean(0) if len(sample) else np.ones(self.tables)
            if self.tables and (found[-1] >= recall or self.tables >= most):
                self.tables = min(int(np.searchsorted(found, recall)) + 1, self.tables, most)
                break

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One number per table for each row of unit vectors."""
        fitted = np.zeros((len(units), self.size))
        fitted[:, :units.shape[1]] = units[:, :self.size]
        used = self.tables * self.bits
        signs = (fitted - self.mean) @ self.turned[:, :used] >= self.middle[:used]
        return signs.reshape(len(units), self.tables, self.bits) @ (1 << np.arange(self.bits))


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", cosine: float = 0.98, bucket: int = 16,
                      sample_rows: int = 10_000, block: int = 4096) -> DataFrame:
    """Link vectors of equal label and size whose cosine is at least ``cosine``.

    Returns one row per input row: (``id``, ``n_links``, ``component``), the number
    of other rows linked directly and the smallest id reachable by links.  Rows
    with a null label, and vectors that are null or empty, all zeros, or hold
    nulls or numbers that aren't finite, link with nothing.

    Equal vectors are compared once, whatever their number.  Tables have so many bits that
    a bucket holds about ``bucket`` unrelated vectors.  Only vectors that share a bucket are
    sent to it.  A bucket with more than ``block`` vectors is split into blocks, and each pair of
    blocks is a group of its own, so no task holds a whole large bucket.  The
    rotations are learned from about ``sample_rows`` vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: F.abs(x) < float("inf")), F.lit(False))
             & F.exists("vector", lambda x: x != 0))
    distinct = rows.where(sound).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("number", F.xxhash64("label", "vector")), "vectors")

    sample = [r.vector for r in bounded_sample(distinct.select("vector"), sample_rows).collect()]
    sizes = [len(v) for v in sample]
    size = max(set(sizes), key=sizes.count) if sizes else 1
    kept = np.array(sorted(v for v in sample if len(v) == size)).reshape(-1, size)
    bits = max(4, round(np.log2(max(distinct.count(), 1) / bucket)))
    quantiser = Quantiser(unit_rows(kept) if len(kept) else kept, bits, cosine)

    def quantise(column: pa.Array) -> pa.Array:
        found = [quantiser.keys(unit_rows(np.array([v.as_py()])))[0].tolist() for v in column]
        return pa.array(found, pa.list_(pa.int64()))

    place = ["label", "size", "table", "key"]
    coded = materialize(distinct.withColumns({"keys": F.arrow_udf(quantise, "array<bigint>")("vector"), "size": F.size("vector")}),
                        "vector_codes")
    members = coded.select("number", "label", "size", F.posexplode("keys").alias("table", "key"))
    shared = members.groupBy(*place).count().where("count > 1").select(
        *place, F.ceil(F.col("count") / block).cast("int").alias("parts"))
    places = members.join(shared, place).groupBy("number").agg(F.collect_list(F.struct("table", "key", "parts")).alias("places"))
    spread = coded.join(places, "number").withColumn("place", F.explode("places")).select(
        *coded.columns, "place.*").withColumn("part", F.pmod("number", "parts").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other", "first")
    group = [*place, "low", "high"]

    def compare(batches):
        for run in equal_key_runs(batches, group):
            yield from _compare_bucket(run, cosine)

    found = materialize(spread.withColumn("label", F.xxhash64("label")).repartition(*group).sortWithinPartitions(
        *group, "number").mapInArrow(compare, "a long, b long, links long"), "vector_links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    roots = materialize(connected_components(found.where("b is not null").select("a", "b")), "vector_roots")
    classes = distinct.join(links, distinct.number == links.a, "left").join(
        roots, distinct.number == roots.node, "left").select(
        "label", "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "number").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("first").alias("component"))
    classes = classes.join(lowest, "root").select("label", "vector", "n_links", "component")
    linked = rows.where(sound).join(classes, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return linked.union(alone)


def _compare_bucket(run: pa.Table, cosine: float):
    """Counts of links of each vector of a group, and links that keep its connections.

    A pair that an earlier table has brought together is not counted again.
    """
    run = run.combine_chunks()
    size = run.column("size")[0].as_py()
    read = lambda name: run.column(name).to_numpy()
    units = unit_rows(run.column("vector").chunk(0).flatten().to_numpy().reshape(-1, size))
    numbers, copies, part = read("number"), read("copies"), read("part")
    keys = run.column("keys").chunk(0).flatten().to_numpy().reshape(len(numbers), -1)[:, :run.column("table")[0].as_py()]
    apart = run.column("low")[0] != run.column("high")[0]
    counts = np.zeros(len(numbers), np.int64)
    for start in range(0, len(numbers), ROWS_AT_ONCE):
        one, other = np.nonzero(units[start:start + ROWS_AT_ONCE] @ units.T >= cosine)
        one += start
        fresh = (one != other) & ~(apart & (part[one] == part[other]))
        one, other = one[fresh], other[fresh]
        for table in range(keys.shape[1]):
            fresh = keys[one, table] != keys[other, table]
            one, other = one[fresh], other[fresh]
        np.add.at(counts, one, copies[other])
    linked = np.flatnonzero(counts)
    if linked.size:
        yield pa.RecordBatch.from_arrays([pa.array(numbers[linked]), pa.nulls(linked.size, pa.int64()),
                                          pa.array(counts[linked])], ["a", "b", "links"])
        parents, children = spanning_forest(len(numbers), lambda row, others: units[others] @ units[row] >= cosine)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[parents]), pa.array(numbers[children]),
                                          pa.array(np.zeros(len(parents), np.int64))], ["a", "b", "links"])
