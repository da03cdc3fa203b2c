"""Main text of web pages: boosted trees judge every element, then one consistent choice is made."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.dom import FEATURES, Tree, features, text_of
from quayside.llm.sample_pages import sample_page

TRAINING_PAGES = 500
PAGES_AT_ONCE = 64


class BoostedTree(NamedTuple):
    """Nodes as arrays; a leaf's children are the leaf itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def main_elements(tree: Tree) -> np.ndarray:
    """Which elements of a marked page hold main text: the article without what is marked as
    other, and everything around the article."""
    inside, out = np.zeros(len(tree.tag), bool), np.zeros(len(tree.tag), bool)
    for i in range(1, len(tree.tag)):
        inside[i] = (inside[tree.parent[i]] or "data-main" in tree.marks[i]) and "data-other" not in tree.marks[i]
    for i in np.flatnonzero(inside).tolist():
        while i >= 0 and not out[i]:
            out[i], i = True, tree.parent[i]
    return out


def _flatten(root) -> BoostedTree:
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2], rows[at][3] = add(node.leftChild()), add(node.rightChild())
        return at

    add(root)
    feature, threshold, left, right, value = zip(*rows)
    return BoostedTree(np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))


def train_model(spark: SparkSession, pages: int = TRAINING_PAGES) -> list[BoostedTree]:
    """Fit gradient-boosted trees to the elements of made-up pages with known main text."""
    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                tree = Tree(sample_page(int(seed)))
                yield pd.DataFrame({"x": list(features(tree)), "label": main_elements(tree).astype(float)})

    rows = (spark.range(0, pages, 1, 4).mapInPandas(elements, "x array<double>, label double")
            .select(array_to_vector("x").alias("features"), "label"))
    fitted = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=1).fit(rows)
    flat = [_flatten(tree._call_java("rootNode")) for tree in fitted.trees]
    return [tree._replace(value=tree.value * weight) for tree, weight in zip(flat, fitted.treeWeights)]


def main_probability(model: list[BoostedTree], x: np.ndarray) -> np.ndarray:
    score = np.zeros(len(x))
    rows = np.arange(len(x))
    for tree in model:
        at = np.zeros(len(x), int)
        while True:
            step = np.where(x[rows, tree.feature[at]] <= tree.threshold[at], tree.left[at], tree.right[at])
            if (step == at).all():
                break
            at = step
        score += tree.value[at]
    return 1 / (1 + np.exp(-2 * score))


def choose(parent: list[int], probability: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which nothing is kept under a dropped element."""
    p = np.clip(probability, 1e-6, 1 - 1e-6)
    keep, drop = np.log(p), np.log(1 - p)  # of whole subtrees, summed from the leaves up
    for i in range(len(p) - 1, 0, -1):
        drop[parent[i]] += drop[i]
        keep[parent[i]] += max(keep[i], drop[i])
    chosen = keep >= drop
    for i in range(1, len(p)):
        chosen[i] &= chosen[parent[i]]
    return chosen


def extract_main_text(pages: DataFrame, model: list[BoostedTree], keep: list[str], html_col: str = "html") -> DataFrame:
    """``keep`` columns and ``main_text``, one row per input row.

    The text has one line per block, with white space inside a block as single spaces. A null
    or empty page, and one without main text, gives an empty text.
    """
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            texts: list[str] = []
            for at in range(0, len(batch), PAGES_AT_ONCE):
                trees = [Tree(html) for html in batch.iloc[at:at + PAGES_AT_ONCE]]
                likely = main_probability(model, np.concatenate([features(t) for t in trees]))
                ends = np.cumsum([len(t.tag) for t in trees])[:-1]
                texts += [text_of(t, choose(t.parent, p)) for t, p in zip(trees, np.split(likely, ends))]
            yield pd.Series(texts, dtype=object)

    return pages.select(*keep, extract(html_col).alias("main_text"))
