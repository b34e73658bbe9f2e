"""Groups of rows with equal keys, read from sorted Arrow batches.

``groupBy(...).applyInPandas`` pays a fixed cost for each group, which is too
much for many millions of tiny groups.  Rows that Spark has partitioned and
sorted by their keys can instead be streamed, and groups of one row skipped
without any work in Python.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def equal_key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield each run of two or more rows with equal integer ``keys``.

    A run may span batches; only the run that is still open is carried over.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table])
        columns = [table.column(k).to_numpy() for k in keys]
        changed = np.zeros(table.num_rows - 1, bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
        sizes = np.diff(starts)
        for at in np.flatnonzero(sizes > 1):
            yield table.slice(starts[at], sizes[at])
        pending = table.slice(starts[-1])
    if pending is not None and pending.num_rows > 1:
        yield pending


def spanning_forest(size: int, linked) -> tuple[np.ndarray, np.ndarray]:
    """Edges (parents, children) of a spanning forest over rows 0..size-1.

    ``linked(row, others)`` tells which of ``others`` link with ``row``.  The
    forest keeps every connection of the full graph with fewer than ``size``
    edges, and memory stays proportional to ``size``.
    """
    left = np.arange(size)
    parents, children = [], []
    while left.size:
        frontier, left = [left[0]], left[1:]
        while frontier and left.size:
            row = frontier.pop()
            hit = linked(row, left)
            if hit.any():
                found, left = left[hit], left[~hit]
                parents.append(np.full(found.size, row))
                children.append(found)
                frontier.extend(found)
    if not parents:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(parents), np.concatenate(children)
