"""Language identification by a small convolutional network over bytes.

A text is lower-cased, encoded as UTF-8 and cut into windows of a fixed number
of bytes.  Filters of several widths slide over the embedded bytes of a window;
each keeps its largest response, and a softmax layer turns these into language
probabilities.  A text's probabilities are the mean over all of its windows, so
every byte counts and a foreign passage is outvoted by the rest.

The network is trained in numpy on a bounded sample of labelled texts.  For
scoring, embedding and filters are folded into lookup tables over byte pairs,
so a filter costs one or two lookups a byte instead of a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.common import id_remainder
from chronoledger.sources.tables import read_table

UNKNOWN = "und"
LANGUAGE_SCHEMA = "doc_id bigint, held_out boolean, lang_pred string, score double"


def byte_windows(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' windows as rows of bytes padded with zeros, and the number of windows of each text (at least one)."""
    parts, counts = [], []
    for text in texts:
        raw = text.lower().encode("utf-8", "replace")
        n = max(1, -(-len(raw) // length))
        parts.append(raw.ljust(n * length, b"\0"))
        counts.append(n)
    return np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, length), np.array(counts)


class ByteConvNet:
    """Byte embedding, filters of several widths, max pooling over the window, softmax."""

    def __init__(self, classes: list[str], length: int = 256, widths: tuple[int, ...] = (2, 3, 4), filters: int = 16,
                 embedding: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.classes, self.length, self.widths, self.filters = classes, length, widths, filters
        self.p = {"embed": rng.normal(0, 0.5, (256, embedding)).astype(np.float32)}
        self.p["embed"][0] = 0
        for w in widths:
            self.p[f"conv{w}"] = rng.normal(0, (w * embedding) ** -0.5, (w * embedding, filters)).astype(np.float32)
        self.p["out"] = rng.normal(0, 0.1, (filters * len(widths), len(classes))).astype(np.float32)
        self.p["bias"] = np.zeros(len(classes), dtype=np.float32)
        self._tables: list | None = None

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.p["out"] + self.p["bias"]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy; pooling passes them to each filter's best position alone."""
        n, e = len(x), self.p["embed"].shape[1]
        embedded = self.p["embed"][x]
        pooled, best = [], []
        for w in self.widths:
            spans = np.lib.stride_tricks.sliding_window_view(embedded, w, axis=1).transpose(0, 1, 3, 2).reshape(n, -1, w * e)
            z = spans @ self.p[f"conv{w}"]
            at = z.argmax(1)
            best.append((at, np.take_along_axis(spans, at[:, :, None], 1)))
            pooled.append(np.take_along_axis(z, at[:, None, :], 1)[:, 0])
        pooled = np.concatenate(pooled, 1)
        active = np.maximum(pooled, 0)
        error = self._softmax(active)
        error[np.arange(n), y] -= 1
        error /= n
        grads = {"out": active.T @ error, "bias": error.sum(0), "embed": np.zeros_like(self.p["embed"])}
        back = (error @ self.p["out"].T) * (pooled > 0)
        for i, w in enumerate(self.widths):
            at, spans = best[i]
            g = back[:, i * self.filters : (i + 1) * self.filters]
            grads[f"conv{w}"] = np.einsum("nf,nfe->ef", g, spans)
            to_input = (g[:, :, None] * self.p[f"conv{w}"].T[None]).reshape(n, self.filters, w, e)
            for j in range(w):
                np.add.at(grads["embed"], np.take_along_axis(x, at + j, 1), to_input[:, :, j])
        return grads

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.005) -> ByteConvNet:
        """Adam over shuffled batches."""
        rng = np.random.default_rng(1)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v2 = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), batch):
                step += 1
                rows = order[i : i + batch]
                for k, g in self._gradients(x[rows], y[rows]).items():
                    m[k] += 0.1 * (g - m[k])
                    v2[k] += 0.001 * (g * g - v2[k])
                    self.p[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v2[k] / (1 - 0.999**step)) + 1e-8)
        self._tables = None
        return self

    def _lookup(self) -> list:
        """For each width, tables that give all filters' responses to a byte pair (or a last single byte) at an offset."""
        if self._tables is None:
            e = self.p["embed"].shape[1]
            self._tables = []
            for w in self.widths:
                single = [self.p["embed"] @ self.p[f"conv{w}"][j * e : (j + 1) * e] for j in range(w)]
                pairs = [(j, (single[j][:, None] + single[j + 1][None]).reshape(65536, -1)) for j in range(0, w - 1, 2)]
                self._tables.append((w, pairs, (w - 1, single[-1]) if w % 2 else None))
        return self._tables

    def window_probabilities(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of each window."""
        out = []
        for i in range(0, len(x), 128):
            part = x[i : i + 128].T.astype(np.intp)
            pair = part[:-1] * 256 + part[1:]
            pooled = []
            for w, pairs, last in self._lookup():
                n = self.length - w + 1
                z = None
                for j, table in pairs:
                    found = table.take(pair[j : j + n], axis=0)
                    z = found if z is None else np.add(z, found, out=z)
                if last:
                    z += last[1].take(part[last[0] : last[0] + n], axis=0)
                pooled.append(z.max(0))
            out.append(self._softmax(np.maximum(np.concatenate(pooled, 1), 0)))
        return np.concatenate(out)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each whole text, and its probability."""
        if not texts:
            return [], []
        names, scores = [], []
        group: list[str] = []
        size = 0
        for text in [*texts, None]:
            if group and (text is None or size + len(text) > 2_000_000):
                x, counts = byte_windows(group, self.length)
                mean = np.add.reduceat(self.window_probabilities(x), np.cumsum(counts) - counts) / counts[:, None]
                names += [self.classes[k] for k in mean.argmax(1)]
                scores += np.minimum(mean.max(1), 1).tolist()
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)
        return names, scores


def train_language_model(docs: DataFrame, max_texts: int = 4000, max_windows: int = 12_000) -> ByteConvNet | None:
    """A network trained on about ``max_texts`` rows (text, lang) of ``docs`` at most, chosen by a hash of the text.

    At most ``max_windows`` of their windows are used, drawn evenly.  Rows
    without a language or a letter teach nothing; without any row left there is
    no model.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    share = min(1.0, max_texts / max(1, usable.count()))
    rows = usable.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).collect()
    if not rows:
        return None
    classes = sorted({r.lang for r in rows})
    model = ByteConvNet(classes)
    x, counts = byte_windows([r.text for r in rows], model.length)
    y = np.repeat([classes.index(r.lang) for r in rows], counts)
    # A window that is mostly padding shows too little; keep it only where a text has no other.
    full = (x != 0).sum(1) >= 32
    chosen = np.random.default_rng(3).permutation(np.flatnonzero(full if full.any() else ~full))[:max_windows]
    return model.fit(x[chosen], y[chosen], epochs=max(6, min(40, 40_000 // len(chosen))))


def identify_languages(docs: DataFrame, model: ByteConvNet | None, folds: int = 4, held: int = 2) -> DataFrame:
    """Every row of ``docs`` with its language and the probability of it.

    Uses ``doc_id`` (for the fold alone) and ``text``.  A text that is null or
    holds no letter is ``und`` with score 0, and so is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = batch.column(2).to_pylist()
            known = [i for i, t in enumerate(texts) if t is not None and net is not None]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                for i, name, score in zip(known, *net.predict([texts[i] for i in known])):
                    names[i], scores[i] = name, score
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    held_out = F.coalesce(id_remainder("doc_id", folds) == held, F.lit(False)).alias("held_out")
    rows = docs.select("doc_id", held_out, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    return rows.mapInArrow(predict, LANGUAGE_SCHEMA)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every stored document, learned from three of four folds."""
    docs = read_table(spark, root, "documents")
    return identify_languages(docs, train_language_model(docs.where(id_remainder("doc_id", 4) != 2)))
