"""Quality rules: a decision list learned from labelled documents, applied as SQL conditions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import spaced_words

MAX_LABELLED = 20_000      # labelled documents that rules are learned from, at most
MIN_PRECISION = 0.95       # a rule must be right so often on documents it was not grown on
MAX_CONDITIONS = 4
SPLITS = 8                 # ways to divide the labelled documents that are tried for each rule
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_distinct"]

# What rules may test, as SQL over the counts. Shares are 0 for texts without words.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_upper / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.measure] > self.threshold if self.above else x[self.measure] <= self.threshold


def repeated_words(codes: np.ndarray, width: int = 8) -> int:
    """Words that lie in a window of ``width`` words found at least twice, the first one included."""
    n = len(codes) - width + 1
    if n < 2:
        return 0
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    sums = sum(mixed[i:i + n] * np.uint64(2 * i + 1) for i in range(width))
    ordered = np.sort(sums)
    if not (ordered[1:] == ordered[:-1]).any():  # equal windows have equal sums
        return 0
    _, first, count = np.unique(np.lib.stride_tricks.sliding_window_view(codes, width), axis=0,
                                return_inverse=True, return_counts=True)
    inside = np.zeros(len(codes) + 1, int)
    starts = np.flatnonzero(count[first.ravel()] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + width, -1)
    return int((np.cumsum(inside)[:-1] > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all 0 if it is null or empty."""
    words = spaced_words(text)
    if not words:
        return (0,) * len(COUNTS)
    code: dict[bytes, int] = {}
    codes = np.fromiter((code.setdefault(w, len(code)) for w in words), np.int64, len(words))
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode()), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(codes), len(lines), sum(map(str.isupper, text)) if not text.islower() else 0, len(code))


def with_counts(docs: DataFrame, keep: list[str | Column], text: str | Column = "text") -> DataFrame:
    """The ``keep`` columns and the counts of each text, one row per input row."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text") if isinstance(text, str) else text.alias("text"))

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(t) for t in batch], columns=COUNTS)

    return rows.select("row", counts("text").alias("counts")).select("row", "counts.*")


def _gain(p0: int, n0: int, p: int, n: int) -> float:
    return p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0.0


def _grow(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Add the condition with the best information gain until only bad documents are left."""
    rule: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (~bad & inside).any():
        p0, n0 = (bad & inside).sum(), (~bad & inside).sum()
        best = (1e-9, None)
        for name, values in x.items():
            own, label = values[inside], bad[inside]
            for cut in np.unique(np.quantile(own, np.linspace(0, 1, 65), method="lower")):
                for above in (True, False):
                    fits = own > cut if above else own <= cut
                    gain = _gain(p0, n0, (label & fits).sum(), (~label & fits).sum())
                    best = max(best, (gain, Condition(name, above, float(cut))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(x)
    return rule


def _worth(rule: list[Condition], x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, float]:
    """Precision and (p - n) / (p + n) of a rule."""
    inside = np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(bad), bool)
    p, n = (bad & inside).sum(), (~bad & inside).sum()
    return p / max(p + n, 1), (p - n) / max(p + n, 1)


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, seed: int = 7) -> list[list[Condition]]:
    """Sequential covering: grow a rule on two thirds of the documents, prune its last conditions on
    the others, and remove what it covers.

    With few labels, much depends on which documents it is grown on. So every rule is the best of
    ``SPLITS``: the most precise one, and of several the one that covers most. It counts only if it is
    precise both on the documents that it was not grown on and on all that are left.
    """
    rules: list[list[Condition]] = []
    left, rng = np.ones(len(bad), bool), np.random.default_rng(seed)
    part = lambda rows: ({k: v[rows] for k, v in x.items()}, bad[rows])
    while (bad & left).sum() >= 5:
        found = []
        for _ in range(SPLITS):
            grow = left & (rng.random(len(bad)) < 2 / 3)
            rule, held = _grow(*part(grow)) if (bad & grow).any() else [], part(left & ~grow)
            if rule:
                rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: _worth(r, *held)[1])
                precision, inside = _worth(rule, *part(left))[0], np.logical_and.reduce([c.holds(x) for c in rule]) & left
                if min(precision, _worth(rule, *held)[0]) >= MIN_PRECISION:
                    found.append((precision, inside.sum(), rule))
        if not found:
            break
        rules.append(max(found)[2])
        left &= ~np.logical_and.reduce([c.holds(x) for c in rules[-1]])
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that rejects the document, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        test = " and ".join(f"{MEASURES[c.measure]} {'>' if c.above else '<='} {c.threshold!r}D" for c in rules[number - 1])
        out = F.when(F.expr(test), F.lit(number)).otherwise(out)
    return out


def learn_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> list[list[Condition]]:
    """Learn what marks documents of quality 0, from at most ``max_labelled`` labelled ones.

    Rows without an id or label are ignored. Without bad examples there are no rules.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    found = (with_counts(known, ["id", "label"])
             .select("row.label", *[F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()]).toPandas())
    return learn_rules({name: found[name].to_numpy() for name in MEASURES}, found["label"].to_numpy() == 0)


def judge_quality(docs: DataFrame, labels: DataFrame, keep: list[str | Column], text: str | Column = "text",
                  **columns: str) -> DataFrame:
    """``row`` (a struct of ``keep``), the counts, ``failed`` (hard limits) and ``rule`` (first learned rule
    that rejects, else null), one row per document. A null or empty text has no words and fails.
    """
    rules = learn_quality_rules(docs, labels, **columns)
    return (with_counts(docs, keep, text)
            .withColumn("failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
            .withColumn("rule", verdict(rules)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    judged = judge_quality(docs, labels, [F.col(f"`{c}`") for c in docs.columns])
    return judged.where("not failed and rule is null").select("row.*")
