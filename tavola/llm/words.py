"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z.  Two different words share a hash
with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text hashed in one step, which bounds the working memory.
WINDOW = 1 << 16
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FACTOR = 0x9E3779B97F4A7C15
_WORD = 1 << 64
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE_CODES[_IS_SPACE] = 0


def _powers(factor: int) -> np.ndarray:
    steps = np.full(WINDOW + 1, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_tables: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    if not _tables:
        _tables.extend([_powers(_FACTOR), _powers(pow(_FACTOR, -1, _WORD))])
    return _tables


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins and ends in them."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return flat, bounds - bounds[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in text order, and the bounds of each text's words.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``; a null or
    blank text has none.
    """
    flat, text_bounds = _flat(texts)
    begins = ~_IS_SPACE[flat]
    inner = begins[:-1].copy()
    inner[text_bounds[(text_bounds > 0) & (text_bounds < len(flat))] - 1] = False
    begins[1:] &= ~inner
    starts = np.flatnonzero(begins)
    hashes = np.zeros(len(starts), dtype=np.uint64)
    ahead, back = _power_tables()
    for low in range(0, len(flat), WINDOW):
        high = min(low + WINDOW, len(flat))
        first, end = np.searchsorted(starts, [low, high])
        codes = _BYTE_CODES[flat[low:high]] * ahead[: high - low]
        if first and (first == len(starts) or starts[first] > low):
            head = codes[: starts[first] - low] if first < end else codes
            shift = pow(_FACTOR, int(low - starts[first - 1]), _WORD)
            hashes[first - 1] = (int(hashes[first - 1]) + int(head.sum(dtype=np.uint64)) * shift) % _WORD
        if first < end:
            offsets = starts[first:end] - low
            hashes[first:end] = np.add.reduceat(codes, offsets) * back[offsets]
    return mix(hashes), np.searchsorted(starts, text_bounds)


def bound_batches(rows: DataFrame) -> None:
    """Let the session of ``rows`` pass at most 4 MB at once to Python, or one longer row.

    Spark's own limit counts rows only, so that long texts would fill the
    workers' memory.  A limit that the session already has stays.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "4m")


def cuts(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of about ``size`` bytes each, or of one longer text."""
    _, bounds = _flat(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, side="right")) - 1)
        yield low, high
        low = high


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches by the size of a string column, which bounds the working memory."""
    for batch in batches:
        for low, high in cuts(batch.column(column)):
            yield batch.slice(low, high - low)
