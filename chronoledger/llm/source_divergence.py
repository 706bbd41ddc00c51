"""How the sources of a corpus differ in their choice of words.

For every language the operator counts each term in each source and compares
the sources in pairs, and each source with its whole language.  It shows which
sources are alike, and which terms make one stand out: boilerplate, mislabelled
languages, spam.

A count becomes a smoothed share ``p = 1 + floor(10**9 * (count + 2) / (size + 2 * terms))``
and two shares differ by ``floor((p - q)**2 / (p + q))``; both are exact integers.

The matrix of sources by terms is mostly empty.  It is cut into column blocks,
and each block becomes a quadtree (K = 2) that holds the quadrants with counts
only.  Two sources are compared by walking down both of their rows together:

* where both quadrants are empty, every term has the same two shares, so the
  quadrant costs one multiplication however large it is;
* where one of them holds counts, the walk goes on to the leaves, whose terms
  are compared one by one.

Blocks hold a bounded number of cells and rows a bounded number of sources, so
the work is spread evenly however large one language or source is.  Counts are
summed within tasks before they are shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoledger.llm.common import stored
from chronoledger.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE_STEPS = 3  # shares are scaled by 1000 three times
CELLS = 500_000  # cells of one column block, over all sources of the language
STRIPE = 256  # sources of one stripe of rows
LEAF = 8  # side of the smallest quadrants
PAIR, TERM = "pair", "term"

_ENTRIES = 400_000  # counts that a task holds before it passes them on
_PIECE = 1 << 20  # bytes of a long text that are cut into words at a time
# Letters and all bytes beyond ASCII belong to terms, A-Z in lower case; the rest separates them.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_COUNTS = "lang string, source string, term string, n long, docs long"
_COMPARED = "lang string, source string, part string, item string, value long"


# -- counting ------------------------------------------------------------------
def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    data = text.translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def _rows(totals: dict, in_docs: dict) -> pa.RecordBatch:
    columns = [[], [], [], [], []]
    for (lang, source), counts in totals.items():
        docs = in_docs[lang, source]
        # The empty term stands for the group itself, so that groups without terms are known too.
        for column, values in zip(columns, ([lang] * (len(counts) + 1), [source] * (len(counts) + 1), [b"", *counts],
                                            [0, *counts.values()], [0, *(docs[t] for t in counts)])):
            column.extend(values)
    types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    arrays[2] = arrays[2].cast(pa.string())
    return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, summed over many documents at a time."""
    totals, in_docs, unchecked = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        for text, lang, source in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text.as_py()
            seen = set()
            for words in _pieces(text):
                totals[lang, source].update(words)
                seen.update(words)
            totals[lang, source].update()
            in_docs[lang, source].update(seen)
            unchecked += len(text)
            if unchecked > _PIECE:
                unchecked = 0
                if sum(map(len, totals.values())) > _ENTRIES:
                    yield _rows(totals, in_docs)
                    totals, in_docs = defaultdict(Counter), defaultdict(Counter)
    yield _rows(totals, in_docs)


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``lang, source, term, n`` (occurrences) and ``docs`` (documents), and a row with an empty term for each group."""
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in (("t", text), ("l", lang), ("s", source))))
    return filled.mapInArrow(_count, _COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


# -- comparing -----------------------------------------------------------------
def shares(counts: np.ndarray, sizes: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (sizes + 2 * terms))``, exact for counts below 10**15."""
    rest, whole = np.asarray(counts, dtype=np.int64) + 2, np.maximum(np.asarray(sizes, dtype=np.int64) + 2 * terms, 1)
    out = np.zeros(np.broadcast(rest, whole).shape, dtype=np.int64)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def quadtree(row: np.ndarray, col: np.ndarray, height: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The quadrants that hold any of the given cells.

    Returns, from the root down, the four children of each such quadrant (-1: an
    empty one), the row block of each leaf, and each cell's leaf.
    """
    code = np.zeros(len(row), dtype=np.int64)
    for bit in range(height):
        code |= ((row // LEAF >> bit & 1) << 2 * bit + 1) | ((col // LEAF >> bit & 1) << 2 * bit)
    nodes, leaf = np.unique(code, return_inverse=True)
    block = np.zeros(len(nodes), dtype=np.int64)
    block[leaf] = row // LEAF
    levels = []
    for _ in range(height):
        parents, own = np.unique(nodes >> 2, return_inverse=True)
        children = np.full((len(parents), 4), -1, dtype=np.int64)
        children[own, nodes & 3] = np.arange(len(nodes))
        levels.append(children)
        nodes = parents
    return levels[::-1], block, leaf


def pair_differences(row: np.ndarray, col: np.ndarray, share: np.ndarray, empty: np.ndarray, width: int, cut: int = 0) -> np.ndarray:
    """Summed differences over ``width`` terms between all pairs of rows; right above the diagonal only.

    ``share`` belongs to the given cells, ``empty`` is each row's share of terms
    it does not hold.  With ``cut``, pairs within the first ``cut`` rows and
    within the others are left out.
    """
    n_rows = len(empty)
    height = int(max(n_rows, col.max(initial=0) + 1) - 1).bit_length()
    height = max(height - (LEAF.bit_length() - 1), 0)
    side = LEAF << height
    levels, block, leaf = quadtree(row, col, height)
    # The shares in each leaf, followed by one empty leaf for each block of rows.
    blocks = -(-n_rows // LEAF)
    base = np.concatenate([empty, np.ones(blocks * LEAF - n_rows, dtype=np.int64)]).reshape(-1, LEAF)
    values = np.repeat(np.concatenate([base[block], base])[:, :, None], LEAF, axis=2).astype(np.int32)
    values[leaf, row % LEAF, col % LEAF] = share

    # Quadrants of two row blocks over the same columns, from the root on.
    i = j = np.zeros(1, dtype=np.int64)
    a = b = np.zeros(1, dtype=np.int64) if len(row) else np.full(1, -1)
    both_empty = np.zeros((1, 1), dtype=np.int64)
    size = side
    qi, qj, qc = np.indices((2, 2, 2)).reshape(3, -1)
    child = lambda level, node, q: np.where(node[:, None] >= 0, level[node][:, q], -1).ravel()
    for step in range(height + 1):
        if step:
            size //= 2
            level = levels[step - 1] if len(row) else np.full((1, 4), -1)
            i, j, a, b = (2 * i[:, None] + qi).ravel(), (2 * j[:, None] + qj).ravel(), child(level, a, 2 * qi + qc), child(level, b, 2 * qj + qc)
            wanted = (i <= j) & (j * size < n_rows)
            if cut:
                wanted &= (i * size < cut) & ((j + 1) * size > cut)
            i, j, a, b = i[wanted], j[wanted], a[wanted], b[wanted]
            rows = -(-n_rows // size)
            both_empty = both_empty.repeat(2, axis=0)[:rows].repeat(2, axis=1)[:, :rows]
        alike = (a < 0) & (b < 0)
        np.add.at(both_empty, (i[alike], j[alike]), size)
        i, j, a, b = i[~alike], j[~alike], a[~alike], b[~alike]

    sums = np.zeros((blocks, blocks, LEAF, LEAF), dtype=np.int64)
    a, b = np.where(a < 0, len(block) + i, a), np.where(b < 0, len(block) + j, b)
    for k in range(0, len(i), 1024):
        part = slice(k, k + 1024)
        p, q = values[a[part]].astype(np.int64)[:, :, None, :], values[b[part]].astype(np.int64)[:, None, :, :]
        np.add.at(sums, (i[part], j[part]), difference(p, q).sum(axis=3))
    sums = sums.transpose(0, 2, 1, 3).reshape(blocks * LEAF, -1)[:n_rows, :n_rows]
    # Terms that no row here holds count as empty, columns beyond the last term not at all.
    empties = both_empty.repeat(LEAF, axis=0).repeat(LEAF, axis=1)[:n_rows, :n_rows] + width - side
    return sums + empties * difference(empty[:, None], empty[None, :])


def _compare(groups: pa.Table, cells: pa.Table) -> pa.Table:
    """Differences of the pairs of sources, and the terms that stand out, in one block of columns."""
    groups = groups.sort_by([("stripe", "ascending"), ("size", "descending"), ("source", "ascending")])
    one = {name: groups[name][0].as_py() for name in ("lang", "terms", "lang_size", "width", "low", "high")}
    sources, sizes = groups["source"].combine_chunks(), groups["size"].to_numpy()
    row = pc.index_in(cells["source"], value_set=sources).to_numpy().astype(np.int64)
    counts, totals = cells["n"].to_numpy(), cells["total"].to_numpy()
    terms = cells["term"].combine_chunks().dictionary_encode()
    term = terms.indices.to_numpy().astype(np.int64)
    # Columns with like rows side by side leave more quadrants empty.
    n_terms = len(terms.dictionary)
    first = np.full(n_terms, len(sizes))
    np.minimum.at(first, term, row)
    place = np.empty(n_terms, dtype=np.int64)
    place[np.lexsort((first, -np.bincount(term, minlength=n_terms)))] = np.arange(n_terms)
    share = shares(counts, sizes[row], one["terms"])
    empty = shares(np.zeros(len(sizes)), sizes, one["terms"])

    crossing = one["low"] != one["high"]
    cut = int((groups["stripe"].to_numpy() == one["low"]).sum()) if crossing else 0
    sums = pair_differences(row, place[term], share, empty, one["width"], cut)
    a, b = np.triu_indices(len(sizes), 1)
    if crossing:
        a, b = a[(a < cut) & (b >= cut)], b[(a < cut) & (b >= cut)]
    out = [(PAIR, sources.take(pa.array(a)), sources.take(pa.array(b)), sums[a, b])]
    if not crossing:
        usual = shares(totals, np.int64(one["lang_size"]), one["terms"])
        value = difference(share, usual)
        order = np.empty(n_terms, dtype=np.int64)
        order[pc.sort_indices(terms.dictionary).to_numpy()] = np.arange(n_terms)
        more = np.flatnonzero(share > usual)
        more = more[np.lexsort((order[term[more]], -value[more], row[more]))]
        starts = np.searchsorted(row[more], row[more])
        more = more[np.arange(len(more)) - starts < TOP_TERMS]
        out.append((TERM, sources.take(pa.array(row[more])), terms.dictionary.take(pa.array(term[more])), value[more]))
    return pa.concat_tables(
        pa.table({
            "lang": pa.array([one["lang"]] * len(value), pa.string()), "source": source.cast(pa.string()),
            "part": pa.array([part] * len(value), pa.string()), "item": item.cast(pa.string()), "value": pa.array(value, pa.int64()),
        })
        for part, source, item, value in out
    )


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Every source compared with the others of its language and with the language as a whole.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case; those in fewer than ``MIN_DOCUMENTS`` documents of the language are
    left out.  Rows, for each ``lang`` and ``source``:

    * ``part = 'pair'``: ``item`` is another source, ``value`` the difference summed over all terms;
    * ``part = 'term'``: ``item`` is a term that the source uses more than the language, the ``TOP_TERMS`` largest.

    ``rank`` counts from 1 by falling value, then by item.  Null columns count as
    empty strings.  Sources without terms are compared too, repeated rows count
    each time, and a language without any frequent term has differences of 0.  A
    language with one source has no pairs; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    counts = stored(spark, term_counts(docs, text, lang, source), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    terms = stored(spark, terms.where(F.col("docs") >= MIN_DOCUMENTS).drop("docs"), "frequent-terms")
    cells = counts.join(terms, ["lang", "term"])

    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("cells"))
    groups = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.sum("cells") / CELLS), F.lit(1)).alias("blocks"), F.ceil(F.count("*") / STRIPE).alias("stripes")
    ).join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")), "lang", "left").fillna(0)

    block, stripe = F.pmod(F.xxhash64("term"), "blocks").alias("block"), F.pmod(F.xxhash64("source"), "stripes").alias("stripe")
    widths = terms.join(langs, "lang").groupBy("lang", block).agg(F.count("*").alias("width"))
    # Rows and cells go to every pair of stripes that theirs belongs to.
    other = F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("other")
    ends = F.least("stripe", "other").alias("low"), F.greatest("stripe", "other").alias("high")
    keys = ["lang", "block", "low", "high"]
    rows = groups.join(langs, "lang").select("*", stripe).select("*", other)
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = rows.join(widths, ["lang", "block"], "left").select(*keys[:2], *ends, "stripe", "source", "size", "terms", "lang_size", F.coalesce("width", F.lit(0)).alias("width"))
    dealt = cells.join(langs.select("lang", "blocks", "stripes"), "lang").select("*", block, stripe).select("*", other)
    # Both sides of the comparison read the same tables, so one of them gets columns of its own.
    own = [F.col(c).alias(c) for c in ("lang", "block", "low", "high", "source", "term", "n", "total")]
    dealt = dealt.select("*", *ends).select(*own)
    compared = rows.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(_compare, _COMPARED)

    is_pair = F.col("part") == PAIR
    first, second = F.least("source", "item"), F.greatest("source", "item")
    summed = compared.select(
        "lang", "part", F.when(is_pair, first).otherwise(F.col("source")).alias("source"), F.when(is_pair, second).otherwise(F.col("item")).alias("item"), "value"
    ).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    way = lambda a, b: F.struct(F.col(a).alias("source"), F.col(b).alias("item"))
    both = F.when(is_pair, F.array(way("source", "item"), way("item", "source"))).otherwise(F.array(way("source", "item")))
    ranked = summed.select("lang", "part", "value", F.inline(both)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    )
    return ranked.where(is_pair | (F.col("rank") <= TOP_TERMS)).select("lang", "source", "part", "item", "value", "rank")


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """The sources of the stored documents, compared."""
    return source_divergence(read_table(spark, root, "documents").select("text", "lang", "source"))
