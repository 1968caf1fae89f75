"""Columns of Arrow batches as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the place where each begins plus the end.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else 0
            to = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, to - row)
            row = to


def texts_as_bytes(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; a null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
