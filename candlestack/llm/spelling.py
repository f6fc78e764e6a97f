"""Group spelling variants: words that one inserted, deleted or replaced letter parts.

Words meet through their rare letter pairs. A word's prefix is its three rarest pairs
(more if they tie), and its pivots are the two of them that don't overlap and are
rarest together. One change can spoil only one of two pairs that don't overlap, so of
two near words, the one whose prefix ends earlier in the order of rarity has a pivot in
the other's prefix. The change lies on one side of that pair: the other side is equal,
which also fixes the pair's place from one end, and so is one half of the changed side.
Only words that meet in all of this are compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestack.llm.text import slices
from candlestack.sources.store import materialize

SHORTEST = 7
# One row in so many is misspelt on purpose, where that is asked for.
TYPO_RATE = 31
# Distinct words a task counts before it hands them on.
COUNTED = 1 << 18

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# With so many equal letters on one side of a pair, the other side isn't looked at.
_ENOUGH = 6


def count_words(docs: DataFrame, typo_rate: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n`` for every run of Latin letters of at least ``SHORTEST`` letters in the
    texts, A-Z lower-cased.

    With ``typo_rate``, about one in so many distinct words of a document loses a letter
    first; the document's id and the word decide which. This makes variants with known
    originals, to measure a grouping by. Null texts have no words."""
    run = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

        for batch, texts in slices(batches):
            for i, id_ in enumerate(batch.column(0).to_pylist()):
                words = run.findall(texts.one(i).translate(_LOWER).decode("utf-8", "replace"))
                if not typo_rate:
                    total.update(words)
                    continue
                start = zlib.crc32(f"{id_ or ''}:".encode())
                for word, n in Counter(words).items():
                    h = zlib.crc32(word.encode(), start)
                    if h % typo_rate == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= SHORTEST:
                        total[word] += n
            if len(total) > COUNTED:
                yield counted()
                total.clear()
        yield counted()

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_pairs(word: str) -> np.ndarray:
    """A number below 65536 for each two neighbouring letters; Latin pairs have their own."""
    points = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64)
    return ((points[:-1] << 8) ^ points[1:]) & 0xFFFF


def pivots(rarity: list[int]) -> tuple[int, list[int], tuple[int, int]]:
    """For the rarity of a word's letter pairs (low is rare): the value where the prefix
    ends, the prefix's places, and the two pivots' places.

    The pivots are found from left to right, with the rarest pair so far that ends
    before the present one as the only state."""
    limit = sorted(rarity)[2]
    prefix = [i for i, r in enumerate(rarity) if r <= limit]
    best, chosen, left, waiting = None, (0, 0), None, []
    for i in prefix:
        while waiting and waiting[0] <= i - 2:
            j = waiting.pop(0)
            left = j if left is None or rarity[j] < rarity[left] else left
        if left is not None and (best is None or rarity[left] + rarity[i] < best):
            best, chosen = rarity[left] + rarity[i], (left, i)
        waiting.append(i)
    return limit, prefix, chosen


def meeting_keys(word: str, place: int) -> set[str]:
    """What ``word`` shares with a near word in which its letter pair at ``place`` stands
    too: the letters up to the pair's end or those from its start on, with one half of
    the rest. A near word's rest can be longer or shorter by one, and its half with it."""
    keys = set()
    for side, equal, rest in (("<", word[: place + 2], word[place + 2 :]), (">", word[place:], word[:place])):
        if len(equal) >= _ENOUGH:
            keys.add(side + equal)
            continue
        for half in {len(rest) // 2, max(0, len(rest) - 1) // 2}:
            keys.add(f"{side}{equal}<{rest[:half]}")
            keys.add(f"{side}{equal}>{rest[len(rest) - half :]}")
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``word, other`` for all words of ``words`` (distinct, of four letters or more) that
    exactly one inserted, deleted or replaced letter parts; each pair comes both ways."""
    spark = words.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                np.add.at(total, letter_pairs(word), 1)
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    often = np.zeros(1 << 16, np.int64)
    # At most 65536 rows, whatever the words.
    for r in words.select("word").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        often[r["pair"]] = r["n"]
    rank = np.empty(1 << 16, np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(1 << 16)
    shared = spark.sparkContext.broadcast(rank)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, ends, letters, pivot = [], [], [], [], []
            for r, word in enumerate(batch.column(0).to_pylist()):
                limit, prefix, chosen = pivots(shared.value[letter_pairs(word)].tolist())
                found = {k: False for i in prefix for k in meeting_keys(word, i)} | {k: True for i in chosen for k in meeting_keys(word, i)}
                rows += [r] * len(found)
                keys += found.keys()
                ends += [limit] * len(found)
                letters += [sum({1 << (ord(c) & 31) for c in word})] * len(found)
                pivot += found.values()
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.string()), pa.array(ends, pa.int32()), pa.array(letters, pa.int64()), pa.array(pivot, pa.bool_())]
            yield pa.record_batch(columns, names=["word", "key", "ends", "letters", "pivot"])

    indexed = words.select("word").mapInArrow(index, "word string, key string, ends int, letters long, pivot boolean").withColumn("key", F.xxhash64("key"))
    indexed = materialize(spark, indexed, "letter-pairs")
    # One change takes away one letter and brings another; most words that don't match fail here already.
    alike = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    one_change = alike & (F.levenshtein("a.word", "b.word", 1) == 1)
    met = indexed.where("pivot").alias("a").join(indexed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.ends") <= F.col("b.ends")) & one_change)
    both = F.explode(F.array(F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other")), F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"))))
    return met.select(both.alias("pair")).select("pair.*").distinct()


def spelling_forms(counts: DataFrame, times: int = 10) -> DataFrame:
    """Name the usual form of each word of ``counts`` (distinct ``word``, its count ``n``).

    A word's form is its near word with the largest count (the first in code-point order
    if several have it), provided that it occurs at least ``times`` as often. Returns
    ``word, form, root, n, n_near, form_n``: ``root`` is where following forms ends, the
    word itself if it has none; ``n_near`` is how many near words there are."""
    spark = counts.sparkSession
    counts = materialize(spark, counts.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("other").alias("form")))
    near = near_words(counts).join(counts.withColumnRenamed("word", "other"), "other").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = counts.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    judged = materialize(spark, judged, "forms")
    # Counts grow with every step, so forms never lead in a circle; each round doubles the steps taken.
    links = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(spark, links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = further.select("word", "root")
        if not further.where("moved").limit(1).count():
            break
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
