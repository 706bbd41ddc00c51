"""Finding benchmark items inside documents by size-partitioned MinHash.

An item is contained in a document when at least 80% of its distinct runs of
five words occur there.  Against a whole long document a short item's MinHash
would vanish, as their Jaccard similarity is tiny.  Items are therefore
partitioned by size, and for each partition a document is read in windows of
twice the partition's largest item, each half overlapping the next: whatever
passage holds an item also fills a good part of some window.  One equal minimum
among ``N_HASHES`` makes a candidate, which leaves fewer than one passage in ten
thousand unseen at the threshold and practically none above.  Candidates are
verified with the exact overlap over the whole document.

Items go to every task in blocks of bounded size; a larger set of items takes
more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.textblocks import PUNCTUATION, distinct_per_text, keep_rows, shingle_hashes, text_groups, word_hashes
from chronoledger.sources.tables import read_table

N_HASHES = 48
SHINGLE_WORDS = 5
BLOCK_CHARS = 20_000_000
LEAK_SCHEMA = "doc_id bigint, item_id bigint, n_item_shingles bigint, n_shared bigint, containment double"

_FACTORS = np.random.default_rng(11).integers(1, 2**63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_groups(column):
        yield first, *shingle_hashes(*word_hashes(data, offsets, PUNCTUATION), k)


class ItemIndex:
    """MinHash values and exact shingle sets of items, partitioned by their number of shingles."""

    def __init__(self, ids: list[int], texts: list[str | None], threshold: float = 0.8, k: int = SHINGLE_WORDS) -> None:
        self.threshold, self.k = threshold, k
        self.ids, self.sets = [], []
        for first, values, offsets in _shingles(pa.array(texts, pa.string()), k):
            values, offsets = distinct_per_text(values, offsets)
            for i in range(len(offsets) - 1):
                if offsets[i + 1] > offsets[i]:
                    self.ids.append(ids[first + i])
                    self.sets.append(values[offsets[i] : offsets[i + 1]])
        # Partition p holds items of 2**(p-1) + 1 to 2**p shingles.
        self.partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        classes = np.array([int(len(s) - 1).bit_length() for s in self.sets], dtype=np.int64)
        for p in np.unique(classes).tolist():
            members = np.flatnonzero(classes == p)
            lows = np.array([(self.sets[i][:, None] * _FACTORS).min(0) for i in members.tolist()])
            # One sorted list of all minima, marked with the number of the hash; a bit table in front spares most lookups.
            marked = (lows ^ np.arange(N_HASHES, dtype=np.uint64)).ravel()
            order = np.argsort(marked)
            hits = np.zeros(1 << 20, dtype=bool)
            hits[marked >> np.uint64(44)] = True
            self.partitions[1 << p] = (marked[order], np.repeat(members, N_HASHES)[order], hits)

    def candidates(self, values: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of one text, given its shingles in text order."""
        found: set[int] = set()
        for size, (minima, members, hits) in self.partitions.items():
            cuts = np.arange(0, len(values), size)
            for i in range(N_HASHES):
                lows = np.minimum.reduceat(values * _FACTORS[i], cuts)
                lows[:-1] = np.minimum(lows[:-1], lows[1:])
                lows ^= np.uint64(i)
                lows = lows[hits[lows >> np.uint64(44)]]
                if len(lows):
                    left, right = np.searchsorted(minima, lows, "left"), np.searchsorted(minima, lows, "right")
                    for a, b in zip(left.tolist(), right.tolist()):
                        found.update(members[a:b].tolist())
        return found

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item id, item's shingles, shared shingles) of every item contained in a text of the column."""
        for first, values, offsets in _shingles(column, self.k):
            for group in self._groups(values, offsets):
                for row in group:
                    own = values[offsets[row] : offsets[row + 1]]
                    for item in sorted(self.candidates(own)):
                        shared = int(np.isin(self.sets[item], own).sum())
                        if shared >= self.threshold * len(self.sets[item]):
                            yield first + row, self.ids[item], len(self.sets[item]), shared

    def _groups(self, values: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
        """Rows of texts worth a closer look: those that hold at least one shingle of any item."""
        if not self.sets:
            return
        if not hasattr(self, "_known"):
            self._known = np.unique(np.concatenate(self.sets))
            self._bits = np.zeros(1 << 22, dtype=bool)
            self._bits[self._known >> np.uint64(42)] = True
        at = np.flatnonzero(self._bits[values >> np.uint64(42)])
        at = at[np.isin(values[at], self._known)]
        yield np.unique(np.searchsorted(offsets, at, side="right") - 1).tolist()


def item_blocks(items: DataFrame, threshold: float = 0.8) -> Iterator[ItemIndex]:
    """Indexes over all rows (item_id, text) of ``items``, each of bounded size."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for i in range(blocks):
        rows = items.select("item_id", "text").where(block == i).collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], threshold)


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and item it contains, with the exact share of the item's shingles.

    Words are runs of letters and digits, compared without case.  An item of
    fewer than five words is one shingle and matches only a text of the same
    words; null or empty items and texts match nothing.  Repeated rows of
    either table are reported each.
    """
    spark = docs.sparkSession

    def search(index: ItemIndex) -> DataFrame:
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(shared.value.leaks(batch.column(1)))
                if found:
                    rows, items, sizes, counts = map(list, zip(*found))
                    columns = [
                        batch.column(0).take(pa.array(rows)), pa.array(items, pa.int64()), pa.array(sizes, pa.int64()),
                        pa.array(counts, pa.int64()), pa.array([c / s for c, s in zip(counts, sizes)], pa.float64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "n_item_shingles", "n_shared", "containment"])

        return docs.select("doc_id", "text").mapInArrow(run, LEAK_SCHEMA)

    return reduce(DataFrame.unionAll, map(search, item_blocks(items, threshold)))


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no item, all columns unchanged."""
    column = docs.columns.index("text")
    for index in item_blocks(items, threshold):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batch: pa.RecordBatch, shared=shared) -> np.ndarray:
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[[row for row, *_ in shared.value.leaks(batch.column(column))]] = False
            return keep

        docs = keep_rows(docs, clean)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document that contains a benchmark item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
