"""Vectorised words, shingles and byte hashes of Arrow text columns.

Texts are handled in groups of about a megabyte, as one array of bytes with the
offset of each text, so that memory stays bounded and numpy does the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

GROUP_BYTES = 1 << 20
ROWS_AT_ONCE = 500
_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that end a word where punctuation doesn't count: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as any text so far needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 2**64))
        return self.up, self.down


POWERS = _Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows of a string column; nulls count as empty texts."""
    column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + group_bytes, side="right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and the offsets of each text's words."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    apart = separators[data]
    first = ~apart
    first[1:] &= apart[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = ~apart[edges]
    starts = np.flatnonzero(first)
    up, down = POWERS(len(data))
    values = _CODES[_LOWER[data]] * up[: len(data)]
    values[apart] = 0
    hashes = np.add.reduceat(values, starts) * down[starts] if len(starts) else np.zeros(0, dtype=np.uint64)
    return mixed(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, and the offsets of each text's runs.

    A text of fewer words has one run with all of them; one without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= k, counts - k + 1, counts > 0)
    out_offsets = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    steps = _powers(k + 1, 0xC2B2AE3D27D4EB4F)
    runs = np.zeros(len(words), dtype=np.uint64)
    for i in range(k):
        runs += padded[i : i + len(words)] * steps[i]
    take = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], sizes)
    out = runs[take]
    for text in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[offsets[text] : offsets[text + 1]]
        out[out_offsets[text]] = (own * steps[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(out), out_offsets


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and their offsets."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.argsort(values)
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(offsets)))


def dealt(part: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row for each value of ``part``, with the bytes of each column's entries that belong to it."""
    order = np.argsort(part, kind="stable")
    values, cuts = np.unique(part[order], return_index=True)
    packed = {name: [x.tobytes() for x in np.split(column[order], cuts[1:])][: len(values)] for name, column in columns.items()}
    return pd.DataFrame({"part": values.astype(np.int64), **packed})


def joined(rows: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    """The packed entries of a column of all rows, one after another."""
    return np.frombuffer(b"".join(rows[column]), dtype=kind)


def keep_rows(docs: DataFrame, decide: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for which ``decide`` returns true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = pa.array(decide(batch), pa.bool_())
            # Whole texts leave in small pieces, or a task would hold a large batch twice.
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield batch.slice(start, ROWS_AT_ONCE).filter(kept.slice(start, ROWS_AT_ONCE))

    return docs.mapInArrow(run, docs.schema)
