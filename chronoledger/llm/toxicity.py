"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the exact cosine of TF-IDF
vectors, and its nearest examples vote with weights that fall with distance.
The vectors hold the terms that mark toxic examples: whole words, and the
first letters of words, so that inflected and compounded forms are recognised.
Random shared vocabulary, which makes up nearly all of a long text, therefore
cannot drown a few telling words.

Examples lie in an inverted index of blocks.  For every term and block the
index keeps the largest weight; a query adds these up to a bound for each
block, visits blocks from the highest bound down, and stops when no block can
still hold a nearer example.  The result equals a full scan.

The examples are a bounded sample (``max_examples`` rows, chosen by a hash of
their id), so the index is small whatever the size of the corpus; every text
of the corpus is scored whole, in parallel, with one pass over the table.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.common import id_remainder
from chronoledger.llm.textblocks import keep_rows
from chronoledger.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (4, 5, 6)
BLOCK = 64
# Words and vectors whose terms and votes an index keeps; it starts anew when full.
KEPT_WORDS = 150_000
KEPT_VOTES = 20_000
SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, score double, predicted int, "
    "neighbours array<bigint>, similarities array<double>, terms array<string>"
)


def word_features(word: str) -> list[str]:
    """The word itself and its leading letters (marked with ``*``)."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n)]


def copy_bands(words: Iterable[str]) -> set[tuple[int, int, int]]:
    """Minimum hashes of the longer words, in pairs; two near copies almost surely share a pair."""
    hashes = np.array([zlib.crc32(w.encode()) for w in words if len(w) > 5], dtype=np.uint64)
    if len(hashes) < 8:
        return set()
    lows = [int((hashes * np.uint64(2 * i + 0x9E3779B1) % np.uint64(4294967291)).min()) for i in range(0, 3000, 300)]
    return {(i, lows[i], lows[i + 1]) for i in range(0, len(lows), 2)}


class ExampleIndex:
    """Labelled examples as TF-IDF vectors in a block-max inverted index.

    ``examples`` yields ``(id, text, label)``; of near copies only the first
    counts, or a text copied often would make its whole vocabulary look toxic.
    A term is used when at least ``min_df`` toxic examples hold it, and so many
    more than clean ones that among all terms tried fewer than ``max_error``
    would do so by chance.  Examples without any such term stay out of the
    index; their labels set the score of texts without evidence.
    """

    def __init__(
        self, examples: Iterable[tuple[int, str, int]], k: int = 15, min_df: int = 3, max_error: float = 0.05
    ) -> None:
        self.k = k
        rows, seen = [], set()
        for key, text, label in examples:
            words = Counter(WORD.findall((text or "").lower()))
            bands = copy_bands(words)
            if not bands & seen:
                rows.append((key, label, words))
            seen |= bands
        n1 = sum(label for _, label, _ in rows)
        n0 = len(rows) - n1
        toxic_df = Counter(f for _, label, words in rows if label for f in {f for w in words for f in word_features(w)})
        toxic_df = {f: n for f, n in toxic_df.items() if n >= min_df}
        of_word: dict[str, tuple[str, ...]] = {}
        clean_df: Counter = Counter()
        for _, label, words in rows:
            if not label:
                found = set()
                for w in words:
                    if w not in of_word:
                        of_word[w] = tuple(f for f in word_features(w) if f in toxic_df)
                    found.update(of_word[w])
                clean_df.update(found)
        self.terms: dict[str, int] = {}
        idf = []
        for term in sorted(toxic_df):
            a, b = toxic_df[term], clean_df[term]
            # Chernoff bound on the chance that a toxic examples among a + b arise without any link to the label.
            share, prior = a / (a + b), n1 / len(rows)
            gain = share * math.log(share / prior) + (1 - share and (1 - share) * math.log((1 - share) / (1 - prior)))
            if share > prior and math.exp(-(a + b) * gain) * len(toxic_df) < max_error:
                self.terms[term] = len(idf)
                idf.append(1 + math.log(len(rows) / (a + b)))
        self.names = list(self.terms)
        self.idf = np.array(idf)
        self._memo: dict[str, tuple[int, ...]] = {}
        self._votes: dict[tuple, tuple] = {}

        vectors, silent = [], [0, 0]
        for key, label, words in rows:
            ids, weights = self.vector(words)
            if len(ids):
                vectors.append((int(ids[np.argmax(weights)]), key, label, ids, weights))
            else:
                silent[label] += 1
        # Examples that share their strongest term lie together, which keeps block bounds tight.
        vectors.sort(key=lambda v: v[:2])
        self.keys = np.array([v[1] for v in vectors], dtype=np.int64)
        self.labels = np.array([v[2] for v in vectors], dtype=np.float64)
        self.base = (silent[1] + 0.5) / (sum(silent) + 1 if sum(silent) else 2)
        self.base = min(self.base, 0.49) if silent[1] <= silent[0] else self.base
        n_blocks = -(-len(vectors) // BLOCK)
        self.block_max = np.zeros((len(idf), n_blocks))
        self.postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = [{} for _ in idf]
        gathered: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for row, (_, _, _, ids, weights) in enumerate(vectors):
            for t, w in zip(ids.tolist(), weights.tolist()):
                gathered.setdefault((t, row // BLOCK), []).append((row % BLOCK, w))
        for (t, block), pairs in gathered.items():
            at, w = map(np.array, zip(*pairs))
            self.postings[t][block] = (at, w)
            self.block_max[t, block] = w.max()

    def __getstate__(self) -> dict:
        """The index alone: tasks need not load the words of all examples."""
        return self.__dict__ | {"_memo": {}, "_votes": {}}

    def _ids(self, word: str) -> tuple[int, ...]:
        found = self._memo.get(word)
        if found is None:
            if len(self._memo) >= KEPT_WORDS:
                self._memo.clear()
            found = tuple(self.terms[f] for f in word_features(word) if f in self.terms)
            self._memo[word] = found
        return found

    def vector(self, words: dict[str, int] | Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Term ids and TF-IDF weights of unit length; both are empty without any known term."""
        tf: dict[int, int] = {}
        if isinstance(words, dict):
            for w, n in words.items():
                for t in self._ids(w):
                    tf[t] = tf.get(t, 0) + n
        else:
            memo, ids_of = self._memo, self._ids
            for w in words:
                found = memo.get(w)
                for t in ids_of(w) if found is None else found:
                    tf[t] = tf.get(t, 0) + 1
        ids = np.array(sorted(tf), dtype=np.int64)
        if not len(ids):
            return ids, np.array([])
        weights = (1 + np.log([tf[t] for t in ids.tolist()])) * self.idf[ids]
        return ids, weights / np.linalg.norm(weights)

    def nearest(self, ids: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples that share a term; ties go to the earlier row."""
        bounds = weights @ self.block_max[ids]
        rows, sims = np.array([], dtype=np.int64), np.array([])
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(sims) == self.k and bounds[block] < sims[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for t, w in zip(ids.tolist(), weights.tolist()):
                if hit := self.postings[t].get(block):
                    scores[hit[0]] += w * hit[1]
            found = np.flatnonzero(scores)
            rows = np.concatenate([rows, found + block * BLOCK])
            sims = np.concatenate([sims, scores[found]])
            best = np.lexsort((rows, -sims.round(12)))[: self.k]
            rows, sims = rows[best], sims[best]
        return rows, sims

    def score(self, text: str | None) -> tuple[float, list[int], list[float], list[str]]:
        """Probability that the text is toxic, its nearest examples, their cosines and the terms that matched."""
        ids, weights = self.vector(WORD.findall((text or "").lower()))
        if not len(ids) or not len(self.keys):
            return self.base, [], [], []
        key = (ids.tobytes(), weights.tobytes())
        if key not in self._votes:
            if len(self._votes) >= KEPT_VOTES:
                self._votes.clear()
            rows, sims = self.nearest(ids, weights)
            votes = 1 / (0.1 + np.sqrt(np.maximum(0, 2 - 2 * sims)))
            # One vote of the farthest possible neighbour stands for the texts without evidence.
            far = 1 / (0.1 + math.sqrt(2))
            score = float((votes @ self.labels[rows] + far * self.base) / (votes.sum() + far))
            self._votes[key] = (score, self.keys[rows].tolist(), sims.tolist(), [self.names[t] for t in ids.tolist()])
        return self._votes[key]


def labelled_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """About ``max_examples`` rows (doc_id, text, toxic) at most, chosen by a hash of the id."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_examples / max(1, marked.count()))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about max_examples small rows, so they can go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def toxicity_scores(docs: DataFrame, index: ExampleIndex, folds: int = 5) -> DataFrame:
    """Every row of ``docs`` with its score, decision and evidence.

    Uses the columns ``doc_id`` and ``text`` alone.  A null or empty text, or
    one without any telling term, gets the share of toxic examples that were
    equally silent.  Repeated rows are scored alike; an empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, near, sims, terms = [], [], [], []
            for text in batch.column(2):
                s, n, c, t = model.score(text.as_py())
                scores.append(s)
                near.append(n)
                sims.append(c)
                terms.append(t)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                    pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                    pa.array(near, pa.list_(pa.int64())), pa.array(sims, pa.list_(pa.float64())),
                    pa.array(terms, pa.list_(pa.string())),
                ],
                names=["doc_id", "held_out", "score", "predicted", "neighbours", "similarities", "terms"],
            )

    rows = docs.select("doc_id", F.coalesce(id_remainder("doc_id", folds) == 0, F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(score, SCORE_SCHEMA)


def without_toxic(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """The rows of ``docs`` with a score below one half, all columns unchanged."""
    column = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(index)
    return keep_rows(docs, lambda batch: np.array([shared.value.score(t.as_py())[0] < 0.5 for t in batch.column(column)], dtype=bool))


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, folds: int = 5) -> ExampleIndex:
    """An index over labelled documents outside fold 0, which stays unseen for measuring accuracy."""
    learn = labels.where(id_remainder("doc_id", folds) != 0)
    rows = labelled_examples(docs, learn, max_examples).collect()
    return ExampleIndex(((r.doc_id, r.text, r.toxic) for r in rows))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document, learned from the stored labels."""
    docs = read_table(spark, root, "documents")
    return toxicity_scores(docs, fit_examples(docs, read_table(spark, root, "labels")))
