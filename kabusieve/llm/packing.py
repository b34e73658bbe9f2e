"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; all pieces are then placed by
bounded-space best fit: each goes into the open sequence with the least room
that still takes it.  Open sequences are keyed by their free space in a bitset,
so finding one is a shift and a lowest set bit, and a fixed number stays open:
beyond it the fullest closes first.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.llm.bpe import codec
from kabusieve.llm.tokens import encoder

OUT_TOKENS = 1 << 20


class BestFit:
    """Places lengths into sequences of ``capacity``; at most ``open_limit`` stay open."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.spaces = 0
        self.by_space = [[] for _ in range(capacity + 1)]
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and the offset there."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece must have 1 to {self.capacity} tokens, not {length}")
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.open_limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return number, self.capacity - space


def token_ids(text: str, tokenizer: str) -> list[int]:
    """Ids of ``text``, also where a run of blanks is too long for the fast encoder's expression."""
    try:
        return encoder(tokenizer).encode(text, allowed_special="all")
    except ValueError:
        return codec(tokenizer).encode(text)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Every document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns (``doc_id``, ``piece``, ``start``, ``length``, ``crc32``) and, unless
    ``with_ids`` is false, ``ids``.  Only the first piece of a document may be
    shorter than ``capacity``.  A null text counts as empty and gives one piece
    with ``end_id`` alone.  ``crc32`` is the checksum of the ids as little-endian
    unsigned 32-bit numbers.
    """
    id_type = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def batch_of(kind, ids, rows, pieces):
        piece, start, length, crc = zip(*rows)
        columns = [pa.array(ids, kind), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        names = ["doc_id", "piece", "start", "length", "crc32"]
        if with_ids:
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(pieces).view(np.int32))))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    def tokenize(batches):
        for batch in batches:
            ids, rows, pieces, held = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array(token_ids(text.as_py() or "", tokenizer) + [end_id], "<u4")
                cuts = [0, *range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = tokens[start:end]
                    ids.append(doc_id)
                    rows.append((piece, start, end - start, zlib.crc32(part)))
                    pieces.append(part if with_ids else None)
                held += len(tokens)
                if held > OUT_TOKENS:
                    yield batch_of(batch.column(0).type, ids, rows, pieces)
                    ids, rows, pieces, held = [], [], [], 0
            if rows:
                yield batch_of(batch.column(0).type, ids, rows, pieces)

    return docs.select(id_col, text_col).mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, crc32 long"
        + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, open_limit: int = 1 << 17) -> DataFrame:
    """Place ``pieces`` (``doc_id``, ``piece``, ``length`` and any others) into sequences.

    Adds ``sequence_id`` and ``offset``.  Pieces of a sequence follow each other
    without gaps from offset 0.  Partitions are packed independently, each as
    large as the session's advisory partition size allows.  The longest pieces
    come first, so that short ones fill what they leave, and the order depends
    only on the pieces: a task that runs again packs them alike.
    """

    def pack(batches):
        fit, base = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + n for n, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    spread = pieces.hint("rebalance", "doc_id").sortWithinPartitions(
        F.desc("length"), "doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return spread.mapInArrow(pack, f"{schema}, sequence_id long, offset long")
