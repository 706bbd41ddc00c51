"""Removal of repeated passages with a distributed, sampled suffix array.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
in a document with a smaller id.  Sorting every suffix of a corpus would move
dozens of bytes for each byte of text.  Three things avoid that:

* Suffixes are sampled by content.  Every window of ``LENGTH`` bytes has an
  anchor, the smallest hash among its runs of ``TOKEN`` bytes.  Equal windows
  have equal anchors, so it is enough to sort the suffixes that start at
  anchors, about one in seventeen, each with the windows it stands for.
* A first exchange of hashes settles most of them: a run of windows that share
  an anchor and also occurs as a whole in a smaller document is repeated, and
  one whose anchor occurs nowhere else is not.  Only the remaining ones, at the
  edges of repeated passages, are sorted and compared with their text.
* Runs that a bounded sample already holds in smaller documents are settled on
  the spot, so a passage in a third of all documents never piles up anywhere.

The suffixes are range-partitioned by their leading bytes with splitters from a
sample, so equal ones never lie on two sides of a boundary.  Each range is
sorted and read once in order, comparing windows with those of smaller ids.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoledger.llm.common import stored
from chronoledger.llm.textblocks import POWERS, _CODES, dealt, joined, mixed, text_groups
from chronoledger.sources.tables import read_table

LENGTH = 50
TOKEN = 18
SPAN = LENGTH - TOKEN + 1
POSITION_BITS = np.uint64(28)
SAMPLE_DOCS = 4_000
EXCHANGE_BYTES = 48_000_000
RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes at each position (none in the last ``length - 1``)."""
    up, down = POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


def anchored_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: (text, first window, last window, anchor, hash at the anchor)."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none.view(np.uint64)
    tokens = run_hashes(data, TOKEN)
    # The low bits hold the position, so the minimum is the leftmost smallest hash.
    low = (tokens >> POSITION_BITS << POSITION_BITS) | np.arange(len(tokens), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(data) - LENGTH + 1], low[SPAN - width : SPAN - width + len(data) - LENGTH + 1])
    anchor = (low & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[: len(anchor)] == text[LENGTH - 1 :]
    starts = inside.copy()
    starts[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return text[first], first, last, anchor[first], tokens[anchor[first]]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes from ``start`` to ``end``."""
    up, down = POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first bytes of the suffixes at ``at``, as numbers in the same order."""
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | data[at + i].astype(np.uint64)
    return out


def _sampled(texts: DataFrame, rows: int, partitions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From a bounded sample: units of several documents with their smallest one, and splitters of leading bytes."""
    share = min(1.0, SAMPLE_DOCS / max(1, rows))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                text, start, last, at, _ = anchored_units(data, offsets)
                numbers = (span_hashes(data, start, last + LENGTH), _leading(data, at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + text)), *(pa.array(x.view(np.int64)) for x in numbers)],
                    names=["doc_id", "unit", "leading"],
                )

    units = stored(texts.sparkSession, sample.mapInArrow(run, "doc_id bigint, unit bigint, leading bigint"), "sample")
    met = units.groupBy("unit").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    met = met.select("unit", "least").toPandas().to_numpy(dtype=np.int64).reshape(-1, 2)
    known = np.ascontiguousarray(met[:, 0]).view(np.uint64)
    order = np.argsort(known)
    thinned = units.where(F.pmod("unit", F.lit(50)) == 0).select("leading").toPandas().to_numpy(dtype=np.int64).ravel()
    leading = np.sort(thinned.view(np.uint64))
    cuts = leading[np.linspace(0, len(leading) - 1, partitions + 1).astype(int)[1:-1]] if len(leading) else leading
    return known[order], met[order, 1], np.unique(cuts)


def _joined_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ordered by document and start, with overlapping neighbours joined."""
    if not len(doc):
        return doc, start, end
    base = np.cumsum(np.r_[0, doc[1:] != doc[:-1]]) << 32
    reach = np.maximum.accumulate(base + end)
    new = np.flatnonzero(np.r_[True, base[1:] + start[1:] > reach[:-1]])
    return doc[new], start[new], (reach - base)[np.r_[new[1:] - 1, len(doc) - 1]]


def _settled(texts: DataFrame, known, exchanges: int) -> DataFrame:
    """(doc_id, open, runs): units still to be compared, by their first byte, and byte runs known to be repeated."""
    names = ["part", "tokens", "units", "starts", "widths", "docs", "counts"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, least = known.value
        for number, batch in enumerate(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            found = []
            for first, data, offsets in text_groups(batch.column(1)):
                text, start, last, _, token = anchored_units(data, offsets)
                found.append((token, span_hashes(data, start, last + LENGTH), start - offsets[text], last - start, ids[first + text]))
            if not found:
                continue
            token, unit, start, width, doc = map(np.concatenate, zip(*found))
            repeated = np.zeros(len(unit), dtype=bool)
            if len(units):
                at = np.minimum(np.searchsorted(units, unit), len(units) - 1)
                repeated = (units[at] == unit) & (least[at] < doc)
            runs = _joined_runs(doc[repeated], start[repeated], start[repeated] + width[repeated] + LENGTH)
            if len(runs[0]):
                none = b""
                packed = [none, none, runs[1].astype(np.int32).tobytes(), runs[2].astype(np.int32).tobytes(), runs[0].tobytes(), none]
                yield pa.RecordBatch.from_arrays([pa.array([number % exchanges]), *(pa.array([x], pa.binary()) for x in packed)], names=names)
            token, unit, start, width, doc = (x[~repeated] for x in (token, unit, start, width, doc))
            part = (token % np.uint64(exchanges)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(exchanges + 1))
            for p in range(exchanges):
                rows = order[cuts[p] : cuts[p + 1]]
                if len(rows):
                    # A document is named once for each run of its units.
                    new = np.flatnonzero(np.r_[True, doc[rows][1:] != doc[rows][:-1]])
                    packed = (
                        (token[rows] >> np.uint64(32)).astype(np.uint32), unit[rows], start[rows].astype(np.int32),
                        width[rows].astype(np.uint8), doc[rows][new], np.diff(np.r_[new, len(rows)]).astype(np.int32),
                    )
                    yield pa.RecordBatch.from_arrays([pa.array([p]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=names)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows[rows["tokens"].str.len() == 0]
        rows = rows[rows["tokens"].str.len() > 0]
        token, unit, start = joined(rows, "tokens", np.uint32), joined(rows, "units", np.uint64), joined(rows, "starts", np.int32)
        end = start + joined(rows, "widths", np.uint8) + LENGTH
        doc = np.repeat(joined(rows, "docs", np.int64), joined(rows, "counts", np.int32))
        runs = [joined(done, "docs", np.int64), joined(done, "starts", np.int32), joined(done, "widths", np.int32)]
        waiting = np.zeros(0, dtype=np.int64)
        if len(token):
            order = np.lexsort((unit, token))
            new_unit = np.r_[True, (unit[order][1:] != unit[order][:-1]) | (token[order][1:] != token[order][:-1])]
            starts = np.flatnonzero(new_unit)
            least = np.minimum.reduceat(doc[order], starts)[np.cumsum(new_unit) - 1]
            repeated = doc[order] > least
            new_token = np.r_[True, token[order][1:] != token[order][:-1]]
            several = np.add.reduceat(new_unit.astype(np.int64), np.flatnonzero(new_token))[np.cumsum(new_token) - 1] > 1
            full, waiting = order[repeated], order[~repeated & several]
            runs = [np.r_[a, b[full]] for a, b in zip(runs, (doc, start, end))]
        order = np.lexsort((runs[1], runs[0]))
        doc_of, *bounds = _joined_runs(*(x[order] for x in runs))
        runs = dealt(doc_of % exchanges, docs=doc_of, values=np.column_stack(bounds).astype(np.int32)).assign(kind="runs")
        return pd.concat([runs, dealt(doc[waiting] % exchanges, docs=doc[waiting], values=start[waiting]).assign(kind="open")])

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for name, width in (("open", 1), ("runs", 2)):
            own = rows[rows["kind"] == name]
            docs, values = joined(own, "docs", np.int64), joined(own, "values", np.int32).reshape(-1, width)
            order = np.argsort(docs, kind="stable")
            ids, at = np.unique(docs[order], return_index=True)
            out.append(pd.Series([x.tobytes() for x in np.split(values[order], at[1:])][: len(ids)], index=ids, name=name, dtype=object))
        found = pd.concat(out, axis=1)
        found = found.where(found.notna(), None)
        return pd.DataFrame({"doc_id": found.index.astype(np.int64), "open": found["open"].to_numpy(), "runs": found["runs"].to_numpy()})

    sent = texts.mapInArrow(send, ", ".join([f"{names[0]} bigint", *(f"{n} binary" for n in names[1:])]))
    # What the parts have found goes back to the documents in packed form too, not in a row for each pair of the two.
    met = sent.groupBy("part").applyInPandas(meet, "part bigint, docs binary, values binary, kind string")
    return met.groupBy("part").applyInPandas(by_document, "doc_id bigint, open binary, runs binary")


def _suffixes(texts: DataFrame, settled: DataFrame, splitters) -> DataFrame:
    """(part, token, doc_id, first, span): each anchored suffix still to be compared, with all of its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                text, start, last, at, tokens = anchored_units(data, offsets)
                wanted = [
                    offsets[i] + np.frombuffer(batch.column(2)[first + i].as_py(), dtype=np.int32).astype(np.int64)
                    for i in range(len(offsets) - 1)
                ]
                keep = np.searchsorted(start, np.sort(np.concatenate(wanted)))
                text, start, last, at, tokens = (x[keep] for x in (text, start, last, at, tokens))
                sizes = last - start + LENGTH
                ends = np.cumsum(sizes)
                spans = data[np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())] if len(sizes) else data[:0]
                part = np.searchsorted(splitters.value, _leading(data, at), side="right")
                binary = pa.BinaryArray.from_buffers(
                    pa.binary(), len(sizes), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(spans))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part.astype(np.int32)), pa.array(tokens.view(np.int64)), batch.column(0).take(pa.array(first + text)),
                        pa.array(start - offsets[text]), binary,
                    ],
                    names=["part", "token", "doc_id", "first", "span"],
                )

    joined = texts.join(settled.where("open is not null"), "doc_id").select("doc_id", "text", "open")
    return joined.mapInArrow(run, "part int, token bigint, doc_id bigint, first bigint, span binary")


def compare_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated bytes (doc_id, packed start and end) from suffixes sorted by token and document.

    Of the suffixes seen so far only the distinct windows of the current token
    are remembered, each with its smallest document.
    """
    seen, owner, current = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), None
    for whole in batches:
        for batch in (whole.slice(i, 20_000) for i in range(0, whole.num_rows, 20_000)):
            token, doc, first = (batch.column(i).to_numpy() for i in (1, 2, 3))
            spans = batch.column(4)
            ends = np.frombuffer(spans.buffers()[1], dtype=np.int32)[spans.offset : spans.offset + len(spans) + 1].astype(np.int64)
            data = np.frombuffer(spans.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
            ends -= ends[0]
            n = np.diff(ends) - LENGTH + 1
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hashes = run_hashes(data, LENGTH)[ends[row] + at]
            if token[0] != current:
                seen, owner = seen[:0], owner[:0]
            keys, owners = np.r_[seen, hashes], np.r_[owner, doc[row]]
            order = np.lexsort((owners, keys))
            new = np.r_[True, keys[order][1:] != keys[order][:-1]]
            least = np.empty_like(owners)
            least[order] = owners[order][np.flatnonzero(new)][np.cumsum(new) - 1]
            repeated = least[len(seen) :] < doc[row]
            # What the next rows may meet: windows of the last token.
            current = token[-1]
            recent = np.r_[np.full(len(seen), token[0] == current), token[row] == current]
            kept = order[new & recent[order]]
            seen, owner = keys[kept], owners[kept]
            begin = repeated & np.r_[True, ~repeated[:-1] | (row[1:] != row[:-1])]
            end = repeated & np.r_[~repeated[1:] | (row[1:] != row[:-1]), True]
            a, b = np.flatnonzero(begin), np.flatnonzero(end)
            runs = np.column_stack([first[row[a]] + at[a], first[row[b]] + at[b] + LENGTH]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row[a]]), pa.array([r.tobytes() for r in runs], pa.binary())], names=["doc_id", "runs"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, packed in zip(*(batch.column(i) for i in range(3))):
            raw = (text.as_py() or "").encode("utf-8")
            runs = np.frombuffer(b"".join(packed.as_py() or ()), dtype=np.int32).reshape(-1, 2)
            kept, removed, spans, done, end = hashlib.sha256(), 0, 0, 0, -1
            for start, stop in runs[np.argsort(runs[:, 0])].tolist():
                if start > end:
                    spans += 1
                    kept.update(raw[done:start])
                removed += max(0, stop - max(start, end))
                end = done = max(end, stop)
            kept.update(raw[done:])
            rows.append((doc.as_py(), len(raw), removed, spans, kept.hexdigest()))
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, runs): the bytes to remove, as packed pairs of 32-bit start and end; runs may touch or overlap."""
    spark = texts.sparkSession
    size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    total = size[1] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 200_000_000)
    units, least, cuts = _sampled(texts, size[0], partitions)
    known, splitters = spark.sparkContext.broadcast((units, least)), spark.sparkContext.broadcast(cuts)
    settled = stored(spark, _settled(texts, known, total // EXCHANGE_BYTES + 1), "settled")
    ordered = _suffixes(texts, settled, splitters).repartition(partitions, "part").sortWithinPartitions("token", "doc_id")
    compared = ordered.mapInArrow(compare_in_order, "doc_id bigint, runs binary")
    both = settled.where("runs is not null").select("doc_id", "runs").unionAll(compared)
    return both.groupBy("doc_id").agg(F.collect_list("runs").alias("runs"))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every row of ``docs``.

    A null text counts as empty.  Rows that repeat an id are parts of one
    document as far as others are concerned.  Rows without an id are never
    changed.
    """
    spark = docs.sparkSession
    # Texts are laid out by id once, so that the two joins below need not move them again.
    table = f"texts_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.select("doc_id", "text").write.bucketBy(buckets, "doc_id").format("parquet").saveAsTable(table)
    texts = spark.table(table)
    runs = stored(spark, repeated_runs(texts.where("doc_id is not null")), "runs")
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(_without, RESULT_SCHEMA)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every stored document without passages from earlier ones."""
    return remove_repeated_text(read_table(spark, root, "documents"))
