"""Spelling variants of made-up words against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from candlestack.llm.spelling import count_words, near_words, pivots, spelling_forms


def _differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _near(words) -> dict:
    return {w: {o for o in words if _differ_by_one(w, o)} for w in words}


def _vocabulary(letters: str, seed: int) -> list[str]:
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randrange(7, 12))) for _ in range(150)}
    for w in sorted(words):
        at, c = rng.randrange(len(w) + 1), rng.choice(letters)
        words |= {w[:at] + c + w[at:], w[:at] + c + w[at + 1 :], w[: max(0, at - 1)] + w[at:]}
    return sorted(w for w in words if len(w) >= 7)


def test_all_near_words_are_found(spark):
    for letters, seed in (("ab", 1), ("abcdefgh", 2), ("aéñ日本😀", 3)):
        words = _vocabulary(letters, seed)
        got = near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()
        assert sorted(map(tuple, got)) == sorted((w, o) for w, others in _near(words).items() for o in others)


def test_pivots_are_the_rarest_pairs_without_overlap():
    rng = random.Random(4)
    for _ in range(300):
        rarity = [rng.randrange(6) for _ in range(rng.randrange(3, 12))]
        limit, prefix, (i, j) = pivots(rarity)
        assert prefix == [k for k, r in enumerate(rarity) if r <= limit] and len(prefix) >= 3
        assert j - i >= 2 and rarity[i] + rarity[j] == min(rarity[a] + rarity[b] for a in prefix for b in prefix if b - a >= 2)


def test_words_are_counted_with_known_typos(spark):
    rng = random.Random(5)
    texts = [None, "", "short words", "Éclairage ÉCLAIRAGE éclairage�abcdefgh1abcdefgh", *(" ".join(rng.choices(["Therefore", "whatever,", "anything", "SEVENTH"], k=30)) for _ in range(60))]
    rows = [(None if i == 5 else i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    plain, changed = Counter(), Counter()
    for i, t, _ in rows:
        for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            plain[w] += len(w) >= 7
            h = zlib.crc32(f"{'' if i is None else i}:{w}".encode())
            if h % 5 == 0:
                w = w[: h % len(w)] + w[h % len(w) + 1 :]
            changed[w] += len(w) >= 7
    for rate, counts in ((None, plain), (5, changed)):
        assert {r.word: r.n for r in count_words(docs, rate).collect()} == {w: n for w, n in counts.items() if n}


def test_forms_lead_to_the_most_usual_word(spark):
    """A made-up chain of ever more usual words, ties, and a word that isn't usual enough."""
    chain = [("aaaaaaaa", 1), ("aaaaaaab", 10), ("aaaaaabb", 100), ("aaaaabbb", 1000), ("aaaabbbb", 10000)]
    rows = [*chain, ("zzzzzzzy", 20), ("zzzzzzzx", 20), ("zzzzzzz", 2), ("qqqqqqq", 9), ("qqqqqqqq", 80), ("alonealone", 3)]
    got = {r.word: tuple(r)[1:] for r in spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    n, near = dict(rows), _near(dict(rows))
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form = best if best and n[best] >= 10 * n[w] else None
        root = w
        while (up := min(near[root], key=lambda o: (-n[o], o), default=None)) and n[up] >= 10 * n[root]:
            root = up
        assert got[w] == (form, root, n[w], len(near[w]), n[form] if form else None)
    assert got["aaaaaaaa"][1] == "aaaabbbb" and got["zzzzzzz"][0] == "zzzzzzzx"
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
