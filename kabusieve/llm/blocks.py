"""Rows of Arrow batches in blocks of bounded text, so that many short texts share each vectorised step."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def text_blocks(batches: Iterable[pa.RecordBatch], text_at: int, most: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield slices of ``batches`` with the texts of column ``text_at``, nulls as empty.

    A slice ends once its texts hold ``most`` characters; a longer text is a slice of its own.
    """
    for batch in batches:
        first, texts, held = 0, [], 0
        for row, text in enumerate(batch.column(text_at)):
            text = text.as_py() or ""
            if texts and held + len(text) > most:
                yield batch.slice(first, len(texts)), texts
                first, texts, held = row, [], 0
            texts.append(text)
            held += len(text)
        if texts:
            yield batch.slice(first, len(texts)), texts
