"""Code length of texts under a context-tree weighting model of bytes.

Each byte is coded as eight binary decisions.  For every context (the last
``d`` bytes, ``d`` from 0 to ``DEPTH``) and every decision node, the model keeps
how often each branch was taken in training.  A Krichevsky-Trofimov estimate
turns such counts into a probability; context-tree weighting mixes the
estimates of all depths, each weighted by how well its context has coded the
training data so far (Willems, Shtarkov and Tjalkens, 1995).

Every context that occurs ``LEAST`` times in the training texts is kept, so the
model grows with the corpus.  Texts are packed into blocks.  Each block sends
its distinct sequences of ``DEPTH`` + 1 bytes, with their counts, to the part of
the model that holds their last two context bytes, and gets their probabilities
back.  Only the contexts of up to one byte are known everywhere; what they
weigh against longer ones is judged by the codes of two-byte contexts.

Beside it, each text gets a unigram score over words as a base line.  Word
counts cover the whole corpus and are exchanged by hash, in packed form.  Words
that a sample shows to be frequent are counted once a task instead of once a
text, which keeps them from piling up anywhere.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.common import id_remainder, stored
from chronoledger.llm.textblocks import WHITE_SPACE, dealt, joined, mixed, text_groups, word_hashes
from chronoledger.sources.tables import read_table

DEPTH = 6
LEAST = 8
SAMPLE_DOCS = 4_000
#: The larger a block, the fewer distinct sequences it has to send for each byte.
BLOCK_BYTES = 16_000_000
#: Sequences whose probabilities are computed at a time.
MODEL_STEP = 250_000
EXCHANGE_CHARS = 12_000_000
#: Hash that stands for the end of a text among the words.
END = np.uint64(0x5EED0FE2D0C5)


def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it as one number: nearest byte first, the byte itself last.

    Zeros stand before the start of a text.
    """
    out = data.astype(np.uint64)
    starts = offsets[:-1][np.diff(offsets) > 0]
    for depth in range(1, DEPTH + 1):
        before = np.zeros_like(data)
        before[depth:] = data[: max(0, len(data) - depth)]
        for i in range(depth):
            at = starts + i
            before[at[at < len(data)]] = 0
        out |= before.astype(np.uint64) << np.uint64(8 * (DEPTH + 1 - depth))
    return out


def _deeper_code(own: np.ndarray, below: np.ndarray, rest0: np.ndarray, rest1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's weighted code and its own estimate's share of it; ``rest`` lies under no known longer context."""
    both = np.logaddexp(own, below + _log_kt(rest0, rest1))
    return both - math.log(2), np.exp(own - both)


class ShortContexts:
    """Probabilities of a one bit at the 255 decisions of a byte after each single byte, and their shares of weight."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """``cells`` are the last byte, the one before it and the next byte as one number."""
        zeros, ones, below, rest0, rest1 = (np.zeros((256, 255)) for _ in range(5))
        for last in np.unique(cells >> 16).tolist():
            mine = cells >> 16 == last
            longer, of = np.unique(cells[mine] >> 8, return_inverse=True)
            totals = np.zeros((len(longer), 256))
            totals[of, cells[mine] & 255] = counts[mine]
            z, o = _branches(totals)
            known = totals.sum(1) >= LEAST
            zeros[last], ones[last], rest0[last], rest1[last] = z.sum(0), o.sum(0), z[~known].sum(0), o[~known].sum(0)
            below[last] = _log_kt(z[known], o[known]).sum(0)
        weighted, self.share = _deeper_code(_log_kt(zeros, ones), below, rest0, rest1)
        zero, one = zeros.sum(0), ones.sum(0)
        _, share = _deeper_code(_log_kt(zero, one), weighted.sum(0), np.zeros(255), np.zeros(255))
        root = (one + 0.5) / (zero + one + 1)
        self.one = share * root + (1 - share) * np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), root)


def _branches(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each branch of the 255 binary decisions was taken: first bit first, then its two followers, and so on."""
    branch = np.concatenate([np.zeros_like(totals), totals], 1)
    for i in range(255, 0, -1):
        branch[:, i] = branch[:, 2 * i] + branch[:, 2 * i + 1]
    return branch[:, 2:512:2], branch[:, 3:512:2]


def log_probabilities(found: np.ndarray, counts: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 of the weighted probability of the last byte of each sequence.

    ``found`` is sorted and holds all sequences that share their last two context
    bytes with any of its own; ``counts`` tells how often each occurs in training.
    """
    # Distinct pairs of context and byte for each depth from DEPTH to 2, and where the longer ones lie among them.
    pairs, numbers, up = [found], [counts.astype(np.float64)], []
    for _ in range(DEPTH - 2):
        values, of = np.unique(pairs[-1] >> np.uint64(16) << np.uint64(8) | pairs[-1] & np.uint64(255), return_inverse=True)
        pairs.append(values)
        up.append(of)
        numbers.append(np.bincount(of, weights=numbers[-1], minlength=len(values)))
    known = []
    for values, n in zip(pairs, numbers):
        first = np.r_[True, values[1:] >> np.uint64(8) != values[:-1] >> np.uint64(8)]
        known.append((np.add.reduceat(n, np.flatnonzero(first)) >= LEAST)[np.cumsum(first) - 1])
    has_longer = [np.zeros(len(found), dtype=bool)]
    for i, of in enumerate(up):
        # Whether any longer context is known holds for the whole context, not only for one byte after it.
        own = np.bincount(of, weights=known[i], minlength=len(pairs[i + 1])) > 0
        first = np.r_[True, pairs[i + 1][1:] >> np.uint64(8) != pairs[i + 1][:-1] >> np.uint64(8)]
        has_longer.append(np.logical_or.reduceat(own, np.flatnonzero(first))[np.cumsum(first) - 1])

    logs = np.zeros(len(found))
    for level in range(8):
        starts, groups, zeros, ones, shares = [], [], [], [], []
        below = probability = np.zeros(0)
        for i, (values, n) in enumerate(zip(pairs, numbers)):
            decision = values >> np.uint64(8 - level)
            # The byte's leading bits only; its context stays whole.
            first = np.r_[True, decision[1:] != decision[:-1]]
            start, group = np.flatnonzero(first), np.cumsum(first) - 1
            bit = (values >> np.uint64(7 - level) & np.uint64(1)).astype(bool)
            one = np.add.reduceat(n * bit, start)
            zero = np.add.reduceat(n, start) - one
            own = _log_kt(zero, one)
            weighted, share = own, np.ones(len(start))
            if i:
                # Longer contexts hand their codes and counts to the decision they extend.
                to, keep = group[up[i - 1][starts[-1]]], known[i - 1][starts[-1]]
                total = lambda x: np.bincount(to[keep], weights=x[keep], minlength=len(start))
                mixed_code, mixed_share = _deeper_code(own, total(below), zero - total(zeros[-1]), one - total(ones[-1]))
                inner = has_longer[i][start]
                weighted, share = np.where(inner, mixed_code, own), np.where(inner, mixed_share, 1.0)
            below = weighted
            for column, x in zip((starts, groups, zeros, ones, shares), (start, group, zero, one, share)):
                column.append(x)
        # From the shortest context down: each passes on its share of weight to the longer one.
        for i in range(len(pairs) - 1, -1, -1):
            start = starts[i]
            if i == len(pairs) - 1:
                last = (pairs[i][start] >> np.uint64(16)).astype(np.int64)
                node = (1 << level) + (pairs[i][start] & np.uint64(255)).astype(np.int64) // (1 << 8 - level) - 1
                above, share = short.one[last, node], short.share[last, node]
            else:
                to = groups[i + 1][up[i][start]]
                above, share = probability[to], shares[i + 1][to]
            seen = zeros[i] + ones[i]
            estimate = np.where(seen > 0, (ones[i] + 0.5) / (seen + 1), above)
            probability = np.where(known[i][start], share * above + (1 - share) * estimate, above)
        of_each = probability[groups[0]]
        logs += np.log10(np.where(found >> np.uint64(7 - level) & np.uint64(1), of_each, 1 - of_each))
    return logs


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x > 0 by Stirling's series after shifting small arguments up."""
    shift = np.zeros_like(x)
    small = x < 8
    y = np.where(small, x + 8, x)
    for i in range(8):
        shift += np.where(small, np.log(x + i), 0)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def frequent_words(train: DataFrame, rows: int) -> np.ndarray:
    """Hashes of words that a bounded sample shows to be frequent."""
    share = min(1.0, SAMPLE_DOCS / max(1, rows))
    sample = train.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("text").collect()
    words = [np.array([END])]
    for _, raw, offsets in text_groups(pa.array([r.text for r in sample], pa.string())):
        hashes, at = word_hashes(raw, offsets, WHITE_SPACE)
        words += [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    values, counts = np.unique(np.concatenate(words), return_counts=True)
    return np.union1d(values[counts > max(2, len(sample) // 200)], [END])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of about ``BLOCK_BYTES``, each compressed and with a number of its own."""
    for batch in batches:
        for first, _, offsets in text_groups(batch.column(2), BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(first, len(offsets) - 1))
            number = int.from_bytes(os.urandom(8), "big") >> 1
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])


def _unpack(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def _merged(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted arrays in ascending order, and the place of each given value among them."""
    values = np.concatenate(runs)
    # The stable sort makes use of the order that the runs already have.
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    of = np.empty(len(values), dtype=np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], of


def _part_of(found: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that knows the context of each sequence, by its last two bytes."""
    return (mixed(found >> np.uint64(8 * (DEPTH - 1))) % np.uint64(parts)).astype(np.int32)


def _block_sequences(rows: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each part of the model, a block's distinct sequences in ascending order and their counts in training rows.

    Parts are put together one at a time, so that no array but those of the
    single groups of texts is as long as the block.
    """
    learn = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)

    def run(first: int, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A group's sequences by part, their counts, and where the parts begin."""
        keys = sequences(data, offsets) << np.uint64(1)
        keys |= np.repeat(learn[first : first + len(offsets) - 1], np.diff(offsets))
        keys, n = np.unique(keys, return_counts=True)
        taught = np.where(keys & np.uint64(1), n, 0).astype(np.int32)
        keys >>= np.uint64(1)
        part = _part_of(keys, parts)
        order = np.argsort(part, kind="stable")
        return keys[order], taught[order], np.searchsorted(part[order], np.arange(parts + 1))

    runs = [run(*group) for group in text_groups(rows.column(2), 2 << 20)]
    for p in range(parts):
        mine = [(keys[cuts[p] : cuts[p + 1]], taught[cuts[p] : cuts[p + 1]]) for keys, taught, cuts in runs]
        if any(len(keys) for keys, _ in mine):
            found, of = _merged([keys for keys, _ in mine])
            yield p, found, np.bincount(of, weights=np.concatenate([taught for _, taught in mine]), minlength=len(found))


def _short_contexts(blocks: DataFrame) -> ShortContexts:
    """The contexts of up to one byte, from the counts of all runs of three bytes in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 24, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(1):
                rows = _unpack(packed.as_py())
                for _, data, offsets in text_groups(rows.filter(rows.column(1)).column(2)):
                    found = sequences(data, offsets)
                    cells = found >> np.uint64(8 * (DEPTH - 1)) << np.uint64(8) | found & np.uint64(255)
                    values, n = np.unique(cells.astype(np.int64), return_counts=True)
                    total[values] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    sums = blocks.mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    return ShortContexts(sums["cell"].to_numpy(dtype=np.int64), sums["n"].to_numpy(dtype=np.int64))


def _sequence_logs(blocks: DataFrame, short, parts: int) -> DataFrame:
    """(block, part, logs): log-probabilities of each block's distinct sequences, in ascending order within a part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                for p, found, counts in _block_sequences(_unpack(packed.as_py()), parts):
                    # Steps between neighbours are small numbers, which compress well.
                    steps = np.diff(found, prepend=np.uint64(0))
                    packs = [pa.array([x.tobytes()], pa.binary()) for x in (steps, counts.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([block]), *packs], names=["part", "block", "steps", "counts"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        sent = [np.cumsum(np.frombuffer(x, dtype=np.uint64), dtype=np.uint64) for x in rows["steps"]]
        found, of = _merged(sent)
        counts = np.bincount(of, weights=joined(rows, "counts", np.int32))
        # Steps end where the last two context bytes change.
        pair = found >> np.uint64(8 * (DEPTH - 1))
        edges = np.r_[np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]), len(found)]
        logs, at = np.empty(len(found), dtype=np.float32), 0
        while at < len(found):
            end = edges[max(np.searchsorted(edges, at + MODEL_STEP, side="right") - 1, np.searchsorted(edges, at, side="right"))]
            logs[at:end] = log_probabilities(found[at:end], counts[at:end], short.value)
            at = end
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "logs": [logs[x].tobytes() for x in np.split(of, cuts)]})

    sent = blocks.mapInArrow(send, "part bigint, block bigint, steps binary, counts binary")
    return sent.groupBy("part").applyInPandas(meet, "block bigint, part bigint, logs binary")


def _word_statistics(docs: DataFrame, frequent, exchanges: int) -> DataFrame:
    """Sums over words.

    Rows of kind ``doc`` hold a text's number of known words and its sum of
    log10(c + 1); ``word`` rows the counts of frequent words; ``all`` rows the
    number of training tokens and of distinct training tokens.
    """
    n_frequent = len(frequent.value)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(n_frequent, dtype=np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            learn = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            found = []
            for first, data, offsets in text_groups(batch.column(2)):
                words, at = word_hashes(data, offsets, WHITE_SPACE)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
                place = np.minimum(np.searchsorted(frequent.value, words), n_frequent - 1)
                known = frequent.value[place] == words
                common += np.bincount(place[known & learn[first + text]], minlength=n_frequent)
                found.append((words[~known], first + text[~known]))
            words, text = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))
            common[np.searchsorted(frequent.value, END)] += learn.sum()
            part = (words % np.uint64(exchanges)).astype(np.int64)
            order = np.lexsort((words, part))
            words, text, part = words[order], text[order], part[order]
            cuts = np.searchsorted(part, np.arange(exchanges + 1))
            for p in range(exchanges):
                w, t = words[cuts[p] : cuts[p + 1]], text[cuts[p] : cuts[p + 1]]
                if len(w):
                    new = np.flatnonzero(np.r_[True, w[1:] != w[:-1]])
                    packed = (w[new], np.diff(np.r_[new, len(w)]).astype(np.int32), t.astype(np.int32), ids, learn)
                    yield pa.RecordBatch.from_arrays([pa.array([p]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=names)
        own = np.flatnonzero(common)
        for p in np.unique(own % exchanges).tolist():
            mine = own[own % exchanges == p]
            packed = (frequent.value[mine], common[mine], np.zeros(0), np.zeros(0), np.zeros(0))
            yield pa.RecordBatch.from_arrays([pa.array([p]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=names)

    names = ["part", "words", "counts", "texts", "ids", "learn"]

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        frequent_counts: dict[int, int] = {}
        words, docs_of, learned = [], [], []
        for w, n, t, ids, learn in zip(*(rows[c] for c in names[1:])):
            w = np.frombuffer(w, dtype=np.uint64)
            if not len(t):
                for word, count in zip(w.tolist(), np.frombuffer(n, dtype=np.int64).tolist()):
                    frequent_counts[word] = frequent_counts.get(word, 0) + count
                continue
            t = np.frombuffer(t, dtype=np.int32)
            words.append(np.repeat(w, np.frombuffer(n, dtype=np.int32)))
            docs_of.append(np.frombuffer(ids, dtype=np.int64)[t])
            learned.append(np.frombuffer(learn, dtype=bool)[t])
        out = [("word", np.uint64(w).view(np.int64), n, 0.0) for w, n in frequent_counts.items()]
        totals = [sum(frequent_counts.values()), len(frequent_counts)]
        frame = []
        if words:
            words, docs_of, learned = map(np.concatenate, (words, docs_of, learned))
            _, of = np.unique(words, return_inverse=True)
            counts = np.bincount(of, weights=learned).astype(np.int64)
            totals = [totals[0] + int(counts.sum()), totals[1] + int((counts > 0).sum())]
            ids, row = np.unique(docs_of, return_inverse=True)
            known = np.bincount(row, weights=counts[of] > 0).astype(np.int64)
            sums = np.bincount(row, weights=np.log10(counts[of] + 1))
            frame = [dealt(ids % exchanges, ids=ids, known=known, sums=sums).assign(kind="doc")]
        out.append(("all", 0, totals[0], float(totals[1])))
        key, n, x = (np.array(c) for c in list(zip(*out))[1:])
        kinds = np.array([kind == "all" for kind, *_ in out], dtype=np.int64)
        rest = dealt(kinds, ids=key.astype(np.int64), known=n.astype(np.int64), sums=x.astype(np.float64))
        return pd.concat([*frame, rest.assign(kind=["all" if p else "word" for p in rest["part"]])])

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind, own in rows.groupby("kind"):
            ids, row = np.unique(joined(own, "ids", np.int64), return_inverse=True)
            known = np.bincount(row, weights=joined(own, "known", np.int64)).astype(np.int64)
            out.append(pd.DataFrame({"kind": kind, "key": ids, "n": known, "x": np.bincount(row, weights=joined(own, "sums", np.float64))}))
        return pd.concat(out)

    sent = docs.mapInArrow(send, "part bigint, words binary, counts binary, texts binary, ids binary, learn binary")
    # Sums go back to the documents in packed form too, not in a row for each pair of part and document.
    met = sent.groupBy("part").applyInPandas(meet, "part bigint, ids binary, known binary, sums binary, kind string")
    return met.groupBy("part").applyInPandas(by_document, "kind string, key bigint, n bigint, x double")


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Scores of every row of ``docs``; rows for which ``held_out`` is true teach nothing.

    ``score`` is log10 of the model's probability of the text's ``n_bytes`` bytes;
    ``bits_per_byte`` is the code length that this comes to, null for an empty text.
    ``base_score`` is the unigram base line.  A null text counts as empty: one
    token (the end), score 0.  Rows that repeat an id are scored by themselves,
    but share the base line of all their words.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", (~F.coalesce(held_out, F.lit(False))).alias("learn"), "text")
    train = rows.where("learn")
    size = rows.agg(F.count("*"), F.sum(F.col("learn").cast("long")), F.sum(F.length("text"))).first()
    parts = (size[2] or 0) // EXCHANGE_CHARS + 1
    words = frequent_words(train, size[1] or 0)
    frequent = spark.sparkContext.broadcast(words)
    # Stored, as a block must keep its number.
    blocks = stored(spark, rows.mapInArrow(_pack, "block bigint, rows binary"), "blocks")
    answers = _sequence_logs(blocks, spark.sparkContext.broadcast(_short_contexts(blocks)), parts)

    statistics = stored(spark, _word_statistics(rows.where("doc_id is not null"), frequent, parts), "words")
    totals = statistics.where("kind = 'all'").agg(F.sum("n"), F.sum("x")).first()
    n_train, n_distinct = int(totals[0] or 0), int(totals[1] or 0)
    # One row for each frequent word, of which a bounded sample can hold a bounded number.
    counted = {r.key: r.n for r in statistics.where("kind = 'word'").collect()}
    counts = spark.sparkContext.broadcast(np.array([counted.get(int(w), 0) for w in words.view(np.int64)], dtype=np.int64))

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        batch = _unpack(block.column("rows")[0].as_py())
        known = {p: found for p, found, _ in _block_sequences(batch, parts)}
        logs = {p: np.frombuffer(x.as_buffer(), dtype=np.float32) for p, x in zip(answered.column("part").to_pylist(), answered.column("logs"))}
        out = []
        for first, data, offsets in text_groups(batch.column(2)):
            n = len(offsets) - 1
            text = np.repeat(np.arange(n), np.diff(offsets))
            # Looked up part by part in ascending order, which keeps to neighbouring memory.
            asked = sequences(data, offsets)
            part = _part_of(asked, parts)
            order = np.lexsort((asked, part))
            bits = np.empty(len(asked), dtype=np.float32)
            for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
                p = int(part[mine[0]])
                bits[mine] = logs[p][np.searchsorted(known[p], asked[mine])]
            hashes, at = word_hashes(data, offsets, WHITE_SPACE)
            of = np.repeat(np.arange(n), np.diff(at))
            place = np.minimum(np.searchsorted(frequent.value, hashes), len(frequent.value) - 1)
            common = frequent.value[place] == hashes
            seen = counts.value[place[common]]
            end = counts.value[np.searchsorted(frequent.value, END)]
            columns = [
                batch.column(0).slice(first, n), pa.array(~batch.column(1).slice(first, n).to_numpy(zero_copy_only=False)),
                pa.array(np.diff(at) + 1), pa.array(np.bincount(of[common], weights=seen > 0, minlength=n).astype(np.int64) + (end > 0)),
                pa.array(np.bincount(of[common], weights=np.log10(seen + 1), minlength=n) + np.log10(end + 1)),
                pa.array(np.bincount(text, weights=bits, minlength=n)), pa.array(np.diff(offsets)),
            ]
            out.append(pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "n_tokens", "known", "logs", "score", "n_bytes"]))
        return pa.Table.from_batches(out)

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, known bigint, logs double, score double, n_bytes bigint"
    )
    rare = statistics.where("kind = 'doc'").select(F.col("key").alias("doc_id"), F.col("n").alias("rare"), F.col("x").alias("rare_logs"))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(n_train + n_distinct + 1)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
        "n_bytes", F.when(F.col("n_bytes") > 0, -F.col("score") / (F.col("n_bytes") * math.log10(2))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every stored document, learned from six of seven folds."""
    return score_texts(read_table(spark, root, "documents"), id_remainder("doc_id", 7) == 2)
