"""Quality rules that stop at the first one a text fails.

Rules are SQL expressions that hold for texts to reject. On a small sample each rule is
judged by the texts it rejects and by the work it takes: the counts it looks at, as far as
no earlier rule needed them. The rule that rejects most for its work goes first, then the
best among those left for the texts that are left. A count is made only when a text comes
to a rule that needs it. Work is reckoned in steps, not seconds, so equal input gives equal
order. Everything runs as SQL expressions, without Python.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestack.llm.samples import bounded_sample
from candlestack.sources.store import materialize

SAMPLE_ROWS = 2_000
_BLANK = " \t\n\x0b\f\r"

# What rules can look at, each made from the text or from other entries: its SQL, and the
# steps it takes for one text, as SQL that may use all entries.
_COUNTS: dict[str, tuple[str, str]] = {
    "_words": (f"array_remove(split(text, '[{_BLANK}]+'), '')", "2 * length(text)"),
    "_lines": (f"filter(split(text, '\n'), l -> length(translate(l, '{_BLANK}', '')) > 0)", "2 * length(text)"),
    "word_chars": (f"cast(length(translate(text, '{_BLANK}', '')) as bigint)", "length(text)"),
    "n_symbols": ("cast(length(text) - length(translate(text, '#*$%&|<>', '')) as bigint)", "length(text)"),
    "n_capitals": ("length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))", "length(text)"),
    "n_marks": ("length(text) - length(translate(text, '!?', ''))", "length(text)"),
    "n_lines": ("size(split(text, '\n'))", "length(text)"),
    "n_words": ("cast(size(_words) as bigint)", "1"),
    "n_distinct_words": ("size(array_distinct(_words))", "4 * n_words"),
    "n_dup_lines": ("cast(size(_lines) - size(array_distinct(_lines)) as bigint)", "length(text)"),
    "_windows": ("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))", "12 * n_words"),
    # Windows in the order of their hashes, only for texts where one comes twice.
    "_sorted": ("if(size(array_distinct(_windows)) = size(_windows), null, array_sort(transform(_windows, (h, i) -> struct(h as h, i as i))))", "n_words * if(_sorted is null, 4, 4 + log2(n_words))"),
    "_again": ("sort_array(transform(filter(_sorted, (x, k) -> x.h = get(_sorted, k + 1).h or x.h = get(_sorted, k - 1).h), x -> x.i))", "if(_sorted is null, 1, 4 * n_words)"),
    "n_repeat_words": (
        "coalesce(aggregate(transform(_again, (i, k) -> least(3, coalesce(get(_again, k + 1) - i, 3))), cast(0 as bigint), (n, x) -> n + x), cast(0 as bigint))",
        "n_repeat_words + 1",
    ),
}

TEXT_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RULES: dict[str, str] = {
    "symbols": "100 * n_symbols > 8 * word_chars",
    "repeats": "100 * n_repeat_words > 40 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "marks": "10 * n_marks > word_chars",
    "one_word": "n_words > 20 and 10 * n_distinct_words < n_words",
}


def _needs(sql: str) -> set[str]:
    """The entries of ``_COUNTS`` that an expression needs, those behind them included."""
    named = {n for n in re.findall(r"\w+", sql) if n in _COUNTS}
    return named.union(*(_needs(_COUNTS[n][0]) for n in named))


def _with_counts(df: DataFrame, names: Collection[str], when: Column | None = None) -> DataFrame:
    """Add the named counts, for rows where ``when`` holds (else they are null)."""
    left = [n for n in _COUNTS if n in names]
    while left:
        ready = [n for n in left if not (_needs(_COUNTS[n][0]) & set(left))]
        made = {n: F.expr(_COUNTS[n][0]) for n in ready}
        df = df.withColumns(made if when is None else {n: F.when(when, c) for n, c in made.items()})
        left = [n for n in left if n not in ready]
    return df


def _packed(docs: DataFrame, text_col: str) -> DataFrame:
    """The rows as ``doc`` next to their ``text``, so that no column meets a count's name."""
    return docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def _unpacked(df: DataFrame, columns: Iterable[str], added: Sequence[str]) -> DataFrame:
    return df.select(*(F.col("doc")[c].alias(c) for c in columns if c.lower() not in added), *added)


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of each whole text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in three-word windows that the text holds twice or more). All
    are 0 for a null or empty text, and a very long text is counted whole. Repeated rows
    stay. Arrays stay within their row: nothing is shuffled. Columns of these names are replaced."""
    return _unpacked(_with_counts(_packed(docs, text_col), set().union(*map(_needs, TEXT_COUNTS))), docs.columns, TEXT_COUNTS)


def order_rules(docs: DataFrame, rules: Mapping[str, str], text_col: str = "text", given: Collection[str] = (), sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names in the order to apply them, from a sample of ``docs``: always the
    one that rejects most of the remaining texts per step of work; of equal ones, the first
    in ``rules``. Counts in ``given`` are there anyway and cost nothing."""
    sample = _with_counts(materialize(docs.sparkSession, _packed(bounded_sample(docs, sample_rows), text_col), "sample"), _COUNTS)
    verdicts = F.array(*(F.coalesce(F.expr(r), F.lit(False)) for r in rules.values()))
    steps = [F.sum(F.expr(f"coalesce({cost}, 0)").cast("double")).alias(n) for n, (_, cost) in _COUNTS.items()]
    # One row for each set of rules that fail together: no more than the sample has.
    groups = sample.groupBy(verdicts.alias("failed")).agg(F.count(F.lit(1)).alias("rows"), *steps).collect() if rules else []
    place, order, known = {name: i for i, name in enumerate(rules)}, [], set(given)

    def value(name: str) -> float:
        work = sum(g["rows"] + sum(g[n] for n in _needs(rules[name]) - known) for g in groups)
        return sum(g["rows"] for g in groups if g["failed"][place[name]]) / max(work, 1)

    while len(order) < len(rules):
        best = max((n for n in rules if n not in order), key=value)
        order.append(best)
        known |= _needs(rules[best])
        groups = [g for g in groups if not g["failed"][place[best]]]
    return order


def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, text_col: str = "text", counts: Sequence[str] = (), sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``failed_rule``, the first rule in the cascade that rejects a text (null: it
    passes), and those of the ``TEXT_COUNTS`` named in ``counts``.

    Rules see ``text`` (a null text is empty), the counts, and the other columns as
    ``doc.<name>``. A rule that is null for a row doesn't reject it. Every row stays,
    repeated ones too, and texts are judged whole. Columns of the added names are replaced."""
    known = set().union(*map(_needs, counts))
    order = order_rules(docs, rules, text_col, known, sample_rows)
    judged = _with_counts(_packed(docs, text_col), known).withColumn("failed_rule", F.lit(None).cast("string"))
    waiting: list[str] = []

    def settle(df: DataFrame) -> DataFrame:
        """Put the texts still in the race to the rules whose counts are there."""
        verdict = F.col("failed_rule")
        return df.withColumn("failed_rule", F.coalesce(verdict, *(F.when(F.expr(rules[n]), F.lit(n)) for n in waiting))) if waiting else df

    for name in order:
        new = _needs(rules[name]) - known
        if new:
            judged, waiting = settle(judged), []
            judged = _with_counts(judged, new, F.col("failed_rule").isNull())
            known |= new
        waiting.append(name)
    return _unpacked(settle(judged), docs.columns, [*counts, "failed_rule"])
