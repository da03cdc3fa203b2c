"""Toxicity by multiple-instance learning: sentence scores, combined by noisy-or, learned from document labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import alnum_words

MAX_PER_LABEL = 6_000      # labelled documents per label that the model is fitted on, at most
MAX_TERMS = 4_000          # terms the model knows, at most
PREFIXES = (4, 5, 6)       # word beginnings stand for inflected forms
LEAST_SCORE = 1e-3         # of a text without a known term
SENTENCE = re.compile(r"[.!?\n]+")


def terms_of(word: bytes) -> list[bytes]:
    """A word, and its beginnings as ``begin*``."""
    text = word.decode()
    return [word, *((text[:n] + "*").encode() for n in PREFIXES if len(text) > n)]


class SentenceModel:
    """Weights per term; a sentence's logit is the bias plus the weights of its different terms."""

    def __init__(self, terms: list[bytes], weights: np.ndarray, bias: float):
        self.weight, self.bias = dict(zip(terms, weights.tolist())), bias
        self._known: dict[bytes, tuple] = {}

    def known(self, word: bytes) -> tuple:
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 500_000:
                self._known.clear()
            found = self._known[word] = tuple(t for t in terms_of(word) if t in self.weight)
        return found

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The document's probability and its sentences with a probability of 0.5 or more."""
        if not any(map(self.known, set(alnum_words(text)))):
            return LEAST_SCORE, []
        clean, offending = 1 - LEAST_SCORE, []
        for sentence in SENTENCE.split(text):
            found = {t for w in alnum_words(sentence) for t in self.known(w)}
            if found:
                p = 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(self.weight[t] for t in found)))))
                clean *= 1 - p
                if p >= 0.5:
                    offending.append(sentence.strip())
        return 1 - clean, offending


def fit_noisy_or(doc: np.ndarray, sentence: np.ndarray, term: np.ndarray, toxic: np.ndarray, n_terms: int,
                 weight: np.ndarray | None = None, steps: int = 300, rate: float = 0.1,
                 ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Fit by gradient descent (Adam) on the likelihood of the document labels.

    ``doc[s]`` is the document of sentence ``s``; ``(sentence[i], term[i])`` are its terms.
    A document counts ``weight`` times, once by default.
    """
    weight = np.ones(len(toxic)) if weight is None else weight
    w, moment, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    w[-1] = -2.0
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(w[-1] + np.bincount(sentence, w[term], len(doc)), -30, 30)))
        p = np.clip(p, 1e-9, 1 - 1e-9)
        whole = np.clip(1 - np.exp(np.bincount(doc, np.log1p(-p), len(toxic))), 1e-9, 1)
        slope = p * (weight * (1 - toxic / whole))[doc] / weight.sum()
        grad = np.append(np.bincount(term, slope[sentence], n_terms), slope.sum()) + ridge * np.append(w[:-1], 0) / n_terms
        moment, square = 0.9 * moment + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", max_per_label: int = MAX_PER_LABEL) -> SentenceModel:
    """Learn from at most ``max_per_label`` documents of each label; rows without id or label are ignored.

    Terms at least three times as common in toxic documents as in others are candidates;
    the ``MAX_TERMS`` with the strongest association are kept. Where a label has more documents
    than are taken, each taken one counts for as many more, so that scores keep the labels' true shares.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")).dropna()
    sample = known.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(max_per_label).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(max_per_label))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), "id").select("toxic", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter({b"": 0}), Counter({b"": 0}))
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                seen[toxic].update({b""} | {t for w in set(alnum_words(text)) for t in terms_of(w)})
        yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[1] if t == b"" or seen[1][t]],
                           columns=["term", "toxic", "clean"])
        yield pd.DataFrame([(t, 0, n) for t, n in seen[0].items() if t not in seen[1]], columns=["term", "toxic", "clean"])

    counts = (texts.mapInPandas(count, "term binary, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = counts.where("toxic >= 3 or term = X''")
    # The empty term is in every document, so its counts are the numbers of documents.
    total = sample.groupBy().agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("t"), F.count("*").alias("n")).first()
    n_toxic, n_clean = max(total["t"], 1), max(total["n"] - total["t"], 1)
    labelled = known.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    rate = f"((toxic + 0.5D) / {n_toxic}) / ((clean + 0.5D) / {n_clean})"
    best = (counts.where(f"term != X'' and {rate} >= 3").withColumn("strength", F.expr(f"toxic * ln({rate})"))
            .orderBy(F.desc("strength"), "term").limit(MAX_TERMS).select("term").toPandas()["term"])
    terms = [bytes(t) for t in best]
    code = {t: i for i, t in enumerate(terms)}

    def sentences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(toxic, [sorted(s) for part in SENTENCE.split(text or "")
                             if (s := {code[t] for w in alnum_words(part) for t in terms_of(w) if t in code})])
                    for toxic, text in zip(batch["toxic"], batch["text"])]
            yield pd.DataFrame(rows, columns=["toxic", "sentences"])

    found = texts.mapInPandas(sentences, "toxic int, sentences array<array<int>>").where("size(sentences) > 0").toPandas()
    flat = [(d, s) for d, parts in enumerate(found["sentences"]) for s in parts]
    if not flat:
        return SentenceModel([], np.empty(0), -5.0)
    size = [len(s) for _, s in flat]
    toxic = found["toxic"].to_numpy()
    weights, bias = fit_noisy_or(np.array([d for d, _ in flat]), np.repeat(np.arange(len(flat)), size),
                                 np.concatenate([np.asarray(s, np.int64) for _, s in flat]), toxic, len(terms),
                                 np.where(toxic == 1, labelled[1] / n_toxic, labelled[0] / n_clean))
    return SentenceModel(terms, weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score, offending)`` per input row: the probability that the text is toxic, and its
    toxic sentences. Null and empty texts, and texts without a known term, get ``LEAST_SCORE``."""
    @F.pandas_udf("score double, offending array<string>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.score(t) for t in batch], columns=["score", "offending"])

    return docs.select(F.col(id_col), score(text_col).alias("found")).select(id_col, "found.*")
