"""Differences between the sources of small made-up corpora, counted directly."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from candlestack.llm.source_audit import audit_sources
from candlestack.llm.transducer import Transducer


def _direct(rows, least: int, top: int) -> set:
    rows = [(t or "", lang or "", source or "") for t, lang, source in rows]
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", t)]
    out = set()
    for lang in {r[1] for r in rows}:
        mine = [(terms(t), s) for t, l, s in rows if l == lang]
        seen = Counter(w for t, _ in mine for w in set(t))
        kept = sorted((w for w, n in seen.items() if n >= least), key=str.encode)
        counts = {s: Counter(w for t, o in mine if o == s for w in t if seen[w] >= least) for s in {s for _, s in mine}}
        everything = sum(counts.values(), Counter())
        p = lambda c: {w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept)) for w in kept}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        shares, q = {s: p(c) for s, c in counts.items()}, p(everything)
        for s, mine_ in shares.items():
            pairs = [(o, sum(f(mine_[w], other[w]) for w in kept)) for o, other in shares.items() if o != s]
            more = [(w, f(mine_[w], q[w])) for w in kept if counts[s][w] and mine_[w] > q[w]]
            for part, items, limit in (("pair", pairs, None), ("term", more, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, v, rank) for rank, (item, v) in enumerate(items[:limit], 1)}
    return out


@pytest.mark.parametrize("block, at_once", [(1 << 17, 1 << 25), (7, 20)])
def test_differences_equal_a_direct_count(spark, block, at_once):
    rng = random.Random(7)
    word = lambda: rng.choice(["", "É", "日", "Ab", "z"]) + "".join(rng.choices("abC", k=rng.randrange(1, 4)))
    rows = [(" 1-".join(word() for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("once only", "xx", "a"), ("", "xx", "b"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, source string, place int").repartition(3)
    got = audit_sources(docs, least_docs=3, top=4, block=block, at_once=at_once)
    found = [tuple(r) for r in got.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found)) and set(found) == _direct(rows, 3, 4)
    assert audit_sources(docs.limit(0)).count() == 0


def test_transducer_knows_places_and_terms():
    rng = random.Random(1)
    draw = lambda: bytes(rng.choices(b"abc\xc3", k=rng.randrange(0, 7)))
    for size in (0, 1, 5, 60, 60, 60):
        terms = sorted({draw() for _ in range(size)})
        t = Transducer.build(terms)
        asked = [*terms, *(draw() + b"d" * (i % 2) for i in range(40))]
        assert t.places(asked).tolist() == [terms.index(x) if x in terms else -1 for x in asked]
        assert [t.term(i) for i in range(len(t))] == terms
    # Endings are shared: the states of one word serve all.
    assert len(Transducer.build([b"read", b"reading", b"walk", b"walking"]).ends) < 12
