"""Sources compared by the quadtree against all pairs and terms computed one by one.  All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from chronoledger.llm import source_divergence as sd


def lowered_terms(text):
    lower = lambda m: m[0].lower()
    return [re.sub("[A-Z]", lower, w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def one_by_one(rows, top=sd.TOP_TERMS):
    groups, in_docs, out = defaultdict(Counter), defaultdict(Counter), {}
    for text, lang, source in rows:
        groups[lang or "", source or ""].update(lowered_terms(text))
        in_docs[lang or ""].update(set(lowered_terms(text)))
    for lang, docs in in_docs.items():
        kept = [t for t in docs if docs[t] >= 10]
        counts = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        counts[None] = {t: sum(c[t] for c in counts.values()) for t in kept}
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in counts.items()}
        apart = lambda s, other, t: (share[s][t] - share[other][t]) ** 2 // (share[s][t] + share[other][t])
        for s in counts.keys() - {None}:
            pairs = {o: sum(apart(s, o, t) for t in kept) for o in counts if o not in (s, None)}
            terms = {t: apart(s, None, t) for t in kept if counts[s][t] and share[s][t] > share[None][t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda i: (-values[i], i.encode()))[:limit]
                out |= {(lang, s, part, item): (values[item], rank + 1) for rank, item in enumerate(ranked)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["Été", "straße", "x", "don't", "日本"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    out = []
    for i in range(400):
        source = min(int(rng.expovariate(0.3)), 18)
        own = words[source * 3 : source * 3 + 40]
        out.append((" ".join(rng.choice(own) for _ in range(rng.randrange(30))), rng.choice("ab"), f"s{source}"))
    odd = [(None, "a", "s1"), ("", "a", "silent"), ("  12 !", "b", None), ("once only", None, "s1"), ("once more", None, "s2")]
    return out + odd + out[:3] + [("far " * 400_000, "a", "s0")]


@pytest.mark.parametrize("cells, stripe", [(sd.CELLS, sd.STRIPE), (150, 4)])
def test_sources_equal_all_pairs_one_by_one(spark, rows, monkeypatch, cells, stripe):
    monkeypatch.setattr(sd, "CELLS", cells)
    monkeypatch.setattr(sd, "STRIPE", stripe)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = sd.source_divergence(docs).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in found} == one_by_one(rows)
    assert len(found) == len(one_by_one(rows))


def test_an_empty_table_has_no_sources(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
