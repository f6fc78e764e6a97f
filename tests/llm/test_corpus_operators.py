"""Corpus operators against brute force on small made-up texts, odd ones included."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from candlestack.llm import text
from candlestack.llm.decontaminate import common_subsequence, find_leaks, word_weights
from candlestack.llm.lm_score import DEPTH, _keys, score_texts, sequence_scores
from candlestack.llm.near_dup import COORDINATES, MATCHES, PAIR_MATCHES, coordinate_pairs, near_duplicates
from candlestack.llm.packing import fill_windows
from candlestack.llm.quality import fit_quality, score_quality
from candlestack.llm.rule_cascade import RULES, TEXT_COUNTS, apply_rules, order_rules, with_text_counts
from candlestack.llm.samples import labelled_texts
from candlestack.llm.sharding import interleave_shards
from candlestack.llm.suffix_dedup import front_code, front_decode, merge_runs, remove_repeats
from candlestack.llm.toxicity import fit_toxicity, score_toxicity, swap_terms

ODD = [None, "", " \n\t ", "a", "a a a a", "é ñ\x0b日本", "x" * 5000]


def _words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    shared = _words(rng, 60)
    texts = [*ODD, *(_words(rng, 80) for _ in range(20))]
    texts += [texts[-1]] * 3 + [texts[-2] + " one more"]
    texts += [_words(rng, 30) + " " + shared + " " + _words(rng, 30) for _ in range(6)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int").repartition(3)


def test_removes_exactly_the_repeated_bytes(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    for length, block in ((60, 20_000), (100, 2)):
        seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
        got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length, block=block, group_suffixes=40).collect()}
        for k, t in texts.items():
            gone = np.zeros(len(t), bool)
            for i in range(len(t) - length + 1):
                gone[i : i + length] |= seen[t[i : i + length]] > 1
            assert got[k] == bytes(c for c, g in zip(t, gone) if not g)


@pytest.mark.parametrize("block", [20_000, 2])
def test_removes_exactly_the_repeated_words(docs, block):
    """Made-up texts of few words, so that stretches of 12 words often repeat in part."""
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    spans = {k: [m.span() for m in re.finditer(r"[^ \t-\r]+", t)] for k, t in texts.items()}
    found = [(t[w[i][0] : w[i + 11][1]], k, w[i][0], w[i + 11][1]) for k, t in texts.items() for w in [spans[k]] for i in range(len(w) - 11)]
    seen = Counter(f[0] for f in found)
    gone = {k: set() for k in texts}
    for t, k, start, end in found:
        if seen[t] > 1:
            gone[k].update(range(start, end))
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs, words=12, block=block, group_suffixes=40).collect()}
    assert got == {k: "".join(c for i, c in enumerate(t) if i not in gone[k]) for k, t in texts.items()}


def test_texts_without_bytes_have_hashes(monkeypatch):
    """As in a new worker, which has no powers in store yet."""
    monkeypatch.setattr(text, "_powers", {})
    none = np.zeros(0, np.int64)
    assert len(text.SpanHasher(np.zeros(0, np.uint8))(none, none)) == 0


def test_loser_tree_merges_runs_and_knows_shared_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(9))) for _ in range(rng.randrange(9))) for _ in range(7)]
    coded = [front_code(r) for r in runs]
    assert [front_decode(*c) for c in coded] == runs
    out, before = [], b""
    for run, at, shared in merge_runs([(r, c[0]) for r, c in zip(runs, coded)]):
        s = runs[run][at]
        assert shared == next((i for i, (x, y) in enumerate(zip(before, s)) if x != y), min(len(before), len(s)))
        out.append(s)
        before = s
    assert out == sorted(s for r in runs for s in r)


@pytest.mark.parametrize("block", [4096, 2])
def test_near_duplicates_equal_all_pairs(docs, block):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").lower().replace("\x0b", " ").split()
        sets[r.doc_id] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, width=2, block=block).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_signatures_that_match_share_pairs_and_single_values_do_not():
    """Whichever coordinates two matching signatures differ in, enough pairs are left to meet under."""
    rng = np.random.default_rng(4)
    one = rng.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
    spread = np.arange(0, 2 * (COORDINATES - MATCHES), 2)
    differ = [spread, spread + 1, *(rng.permutation(COORDINATES)[: COORDINATES - MATCHES] for _ in range(200))]
    others = np.repeat(one[None], len(differ), 0)
    for row, places in zip(others, differ):
        row[places] += np.uint32(1)
    shared = [len(np.intersect1d(coordinate_pairs(one[None]), keys)) for keys in coordinate_pairs(others)]
    assert shared[:2] == [PAIR_MATCHES] * 2 and min(shared) >= PAIR_MATCHES > 0
    half = one.copy()
    half[::2] += np.uint32(1)
    assert not len(np.intersect1d(coordinate_pairs(one[None]), coordinate_pairs(half[None])))


def test_windows_are_filled_without_loss():
    rng = random.Random(2)
    counts = Counter(rng.randrange(1, 200) for _ in range(3000)) | Counter({256: 3})
    windows = fill_windows(dict(counts), 256)
    placed = Counter()
    for used, times in windows:
        assert sum(n * c for n, c in used.items()) <= 256
        for n, c in used.items():
            placed[n] += c * times
    assert placed == counts
    total = sum(n * c for n, c in counts.items())
    assert sum(times for _, times in windows) <= -(-total // 256) + 2


def test_shards_keep_the_mixture(spark, docs):
    rows = spark.range(1000).selectExpr("id as doc_id", "if(id % 4 = 0, 'rare', 'hot') as source")
    got = interleave_shards(rows, 7).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(got) == 1000
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    rare = got[got.source == "rare"].groupby("shard").size()
    assert rare.max() - rare.min() <= 2
    assert interleave_shards(docs.drop("text"), 50).count() == docs.count()
    assert interleave_shards(rows.limit(0), 7).count() == 0


def test_text_counts_and_rules(docs):
    got = {r.doc_id: r for r in with_text_counts(docs).collect()}
    for r in docs.collect():
        w = (r.text or "").replace("\x0b", " ").split()
        c = Counter(zip(w, w[1:], w[2:]))
        again = {j for i, g in enumerate(zip(w, w[1:], w[2:])) if c[g] > 1 for j in (i, i + 1, i + 2)}
        assert (got[r.doc_id].n_words, got[r.doc_id].n_repeat_words) == (len(w), len(again))
        assert got[r.doc_id].word_chars == sum(map(len, w))
        assert got[r.doc_id].n_symbols == sum(c in "#*$%&|<>" for c in r.text or "")
        lines = [t for t in (r.text or "").split("\n") if t.strip(" \t\n\x0b\f\r")]
        assert got[r.doc_id].n_dup_lines == len(lines) - len(set(lines))
    judged = apply_rules(docs, {"long": "n_words > 100", "null": "cast(null as boolean)"})
    assert {r.failed_rule for r in judged.collect()} == {None, "long"} and judged.count() == docs.count()


def test_cascade_gives_the_verdict_of_all_rules_in_a_fixed_order(spark, docs):
    """Made-up texts that break one rule or several, next to clean and odd ones."""
    rng = random.Random(13)
    line = _words(rng, 9)
    bad = ["SHOUT " * 30, "what?! " * 30, "a # b $ " * 20, f"{line}\n" * 8, " ".join("x" * 40 for _ in range(30))]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(bad, 500)), "doc_id long, text string"))
    clashing = rows.selectExpr("*", "'own' as _words", "1 as n_lines", "2 as failed_rule", "3 as doc")
    alone = {name: {r.doc_id for r in apply_rules(rows, {name: RULES[name]}).where("failed_rule is not null").collect()} for name in RULES}
    for counts in ((), TEXT_COUNTS):
        order = order_rules(rows, RULES, given=counts)
        assert sorted(order) == sorted(RULES) and order == order_rules(rows, RULES, given=counts)
        got = apply_rules(clashing, counts=counts)
        assert set(got.columns) == {*clashing.columns, *counts}
        found = {r.doc_id: r.failed_rule for r in got.where("_words = 'own' and n_lines = 1 and doc = 3").collect()}
        assert len(found) == rows.count() and all(found[i] for i in range(500, 505))
        for name in RULES:
            assert {i for i, f in found.items() if f == name} <= alone[name] <= {i for i, f in found.items() if f}
    assert apply_rules(rows.limit(0)).count() == 0


def test_byte_model_is_a_distribution(docs):
    codes = np.array([(97 << 16) | (98 << 8) | s for s in range(256)], np.uint64)
    scores = sequence_scores(codes, np.where(np.arange(256) == 99, 50, 0), depth=2, shortest=2)
    assert abs((10.0**scores).sum() - 1) < 1e-9 and scores[99] == scores.max()
    got = score_texts(docs, docs.doc_id % 5 != 0, block_bytes=2000).toPandas().set_index("doc_id")
    assert len(got) == docs.count() and (got.score < 0).all()
    assert got.n_tokens[0] == 1 and got.n_tokens[4] == 5


def test_byte_model_mixes_all_context_lengths(spark):
    """Made-up texts, one with letters that the model doesn't know."""
    rng = random.Random(5)
    rows = [*((i, _words(rng, 40)) for i in range(1, 30)), (0, "\u0436\u0436 e\u0436e"), (30, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(docs, docs.doc_id % 5 != 0, block_bytes=900).collect()}
    texts = text.texts_of(pa.array([t for _, t in rows])).lower()
    codes, row = next(_keys(texts, DEPTH))
    every, at = np.unique(codes, return_inverse=True)
    learned = np.array([i % 5 != 0 for i, _ in rows])[row]
    whole = sequence_scores(every, np.bincount(at, learned, len(every)).astype(np.int64), DEPTH, shortest=0)
    assert got == pytest.approx(dict(zip((i for i, _ in rows), np.bincount(row, whole[at]))), rel=1e-5)


def test_finds_reworded_benchmark_items_with_their_answers(spark, docs):
    rng = random.Random(9)
    item = _words(rng, 40).split()
    reworded = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(900, _words(rng, 50) + " " + " ".join(reworded)), (901, _words(rng, 90))], "doc_id long, text string"))
    items = spark.createDataFrame([("q", " ".join(item), item[1]), ("r", " ".join(item), "elsewhere"), ("none", None, None)], "item_id string, text string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(texts, items, answer_col="answer").collect()} == {(900, "q")}
    assert find_leaks(texts, items.limit(0)).count() == 0
    assert common_subsequence([1, 2, 3, 4], [2, 9, 4, 1]) == 2


def test_finds_short_benchmark_items_at_every_place(spark):
    """Made-up items of 15 to 20 words, unchanged, amid words that no item has."""
    rng = random.Random(11)
    items = [(n, _words(rng, n)) for n in range(15, 21)]
    foreign = [f"z{i}" for i in range(5000)]
    rows = [(100 * n + at, " ".join([*rng.sample(foreign, 40 + at), item, *rng.sample(foreign, 60)])) for n, item in items for at in range(32)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i // 100) for i, _ in rows]


def test_benchmark_items_are_judged_alike_in_turns(spark):
    """Made-up items, of which documents hold two thirds."""
    rng = random.Random(12)
    items = [(i, _words(rng, 30)) for i in range(12)]
    rows = [(i, " ".join([_words(rng, 30), *(w if k % 3 else "other" for k, w in enumerate(t.split())), _words(rng, 30)])) for i, t in items]
    docs, wanted = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    once, turns = ({(r.doc_id, r.item_id): r.cosine for r in find_leaks(docs, wanted, items_at_once=n).collect()} for n in (100, 5))
    assert once.keys() == turns.keys() == {(i, i) for i, _ in items} and turns == pytest.approx(once, abs=1e-3)


def test_word_weights_count_all_documents(spark):
    weight = word_weights(spark.range(12_000).selectExpr("if(id % 4 = 0, 'often', '') as text"))
    assert sorted(set(weight.tolist())) == pytest.approx([np.log(12_002 / 3_001), np.log(12_002)])


def test_labels_find_their_texts_without_an_exchange_of_texts(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (8, None), (9, 1), (9, 1), (999, 1), (None, 0)], "doc_id long, toxic int")
    got = labelled_texts(docs, labels, 100)
    assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    text = {r.doc_id: r.text for r in docs.collect()}
    expected = [(0, text[0], 1), (1, text[1], 0), (8, text[8], None), (9, text[9], 1), (9, text[9], 1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    many = spark.range(30).selectExpr("id as doc_id", "1 as toxic")
    assert 0 < labelled_texts(docs, many, 10).count() < 25


def test_toxicity_ignores_group_names(spark):
    """Made-up sentences: the group name goes along with the label but isn't its cause."""
    rng = random.Random(4)
    rows = []
    for i in range(400):
        toxic = i % 2
        name = "muslims" if rng.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((i, f"{_words(rng, 12)} {name} {'awfulword' if toxic and i % 8 != 1 else 'fineword'}", toxic))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(0, "muslims fineword"), (1, "christians fineword"), (2, "awfulword"), (3, None)], "doc_id long, text string")

    def gap(penalty: float) -> tuple[float, dict]:
        s = {r.doc_id: r.score for r in score_toxicity(asked, fit_toxicity(df, penalty=penalty)).collect()}
        return abs(s[0] - s[1]), s

    plain, fair = gap(0.0), gap(20.0)
    assert fair[0] < plain[0] / 2 and fair[1][2] > 0.5 and 0 <= fair[1][3] <= 1
    assert swap_terms("Muslims pray.", [("muslims", "jews")]) == "jews pray." and swap_terms("hello", [("a", "b")]) is None


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(5)
    good = [_words(rng, 60) for _ in range(500)]
    bad = [" ".join(w + "###" for w in _words(rng, 60).split()) for _ in range(150)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, *ODD])], "doc_id long, text string")
    model = fit_quality(df.where("doc_id < 250"), df.where("doc_id >= 250"))
    got = {r.doc_id: r.score for r in score_quality(df, model).collect()}
    assert min(got[i] for i in range(500)) > max(got[i] for i in range(500, 650))
    assert 0.4 < model.prior < 0.8 and len(got) == df.count()


def test_token_store_round_trip(spark, docs, scratch):
    from candlestack.llm.queries import vocabulary_text
    from candlestack.llm.token_store import read_token_store, with_ids_crc32, write_token_store

    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = vocabulary_text()
    whole = tokenizers.Tokenizer.from_str(vocabulary)
    write_token_store(docs, f"{scratch}/ids", vocabulary, end_id=1)
    stored = {r.id: r for r in with_ids_crc32(read_token_store(spark, f"{scratch}/ids")).collect()}
    at = 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert tuple(stored[r.doc_id]) == (r.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_rows_that_came_twice_stay_once(spark):
    """Made-up documents; one came twice, one twice with another word, and one id has two texts."""
    rng = random.Random(6)
    a, b, c, d = (_words(rng, 150) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (2, b + " more"), (3, c), (3, d), (4, d), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    left = sorted((r.doc_id, (r.text or "")[:200]) for r in single.collect())
    assert left == sorted([(1, a[:200]), (2, b[:200]), (3, c[:200]), (3, d[:200]), (5, "")])
    cut = corpus_pipeline.cut_repeated_passages(spark, single, "")
    assert {r.text for r in cut.where("doc_id = 1").collect()} == {a}


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    """Made-up texts that share passages of 50 and 51 short words, and lines in another order."""
    rng = random.Random(8)
    short, long, one, two = (_words(rng, n) for n in (50, 51, 30, 30))
    shared = [short, long, f"{one}\n{two}", None]
    rows = [(2 * i + k, f"{_words(rng, 40)}\n{s}\n{_words(rng, 40)}") for i, s in enumerate(shared) for k in range(2)]
    rows[5] = (5, rows[5][1].replace(f"{one}\n{two}", f"{two}\n{one}"))
    rows += [(20, "a " * 60), (21, None), (22, "")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {i: (t or "").replace(long, "") if i < 20 else " " if i == 20 else "" for i, t in rows}
