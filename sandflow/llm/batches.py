"""Text columns of Arrow batches as flat numpy arrays: rows, words, shingles and their hashes.

Functions that run inside Spark tasks work on the UTF-8 bytes of many rows at once, so the cost
of a word is a few vector operations and no Python object. All hashes are fixed functions of the
bytes: every task, run and machine gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes that separate words: space and the control characters from tab to carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 2_000_000

_SOLID = np.ones(256, bool)
_SOLID[list(SPACES)] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over the whole range, one to one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1 + salt * 1_000_003, 1 + salt * 1_000_003 + n, dtype=np.uint64) * _STEP) | np.uint64(1)


_EXACT = seeds(256)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_STEP, _STEP_INVERSE)):
            table = np.full(n * 5 // 4, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def extended(df: DataFrame, fields: str) -> T.StructType:
    """The schema of ``df`` with more fields, given as ``name type, ...``; fields of the same name are left out."""
    more = T.StructType.fromDDL(fields)
    return T.StructType([*(f for f in df.schema if f.name not in more.names), *more])


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``; one long row may exceed it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and the offset of each row and of the end. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    if not len(column) or content is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each row and the end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = _SOLID[data]
    joined = np.empty(len(data) + 1, bool)  # joined[i]: bytes i - 1 and i belong to one word
    joined[0] = joined[-1] = False
    np.logical_and(solid[1:], solid[:-1], out=joined[1:-1])
    joined[offsets] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; with ``fold``, A-Z count as a-z."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[0] - 1, 0, 1, ... counts[1] - 1, and so on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words of a row, and the number of runs before each row and the end.

    ``words`` are word hashes and ``first`` the number of words before each row and the end. A row of fewer
    words has one run, the whole of it; a row without words has none.
    """
    lengths = np.diff(first)
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    at = np.repeat(first[:-1], counts) + ranges(counts)
    ends = np.repeat(first[1:], counts)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(seeds(size, 1)):
        total += np.where(at + j < ends, padded[at + j] * factor, np.uint64(0))
    return mix(total), np.concatenate([[0], np.cumsum(counts)])
