"""Texts with very many matches or very deep nesting take time in proportion to their length."""

import time

from quayside.llm.dom import Tree, features
from quayside.llm.licenses import BLOCK, scan_licenses


def test_many_license_mentions(spark):
    sizes = [1, BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK, 16_000]
    docs = spark.createDataFrame([(n, "x the MIT license, " * n) for n in sizes], "doc_id int, text string")
    found = {r["doc_id"]: r["found"] for r in scan_licenses(docs).selectExpr(
        "doc_id", "filter(detections, d -> d.rule = 'phrase-mit') as found").collect()}
    for n in sizes:
        assert [(d["first"], d["last"]) for d in found[n]] == [(4 * i + 2, 4 * i + 3) for i in range(n)]


def test_deep_nesting():
    start = time.monotonic()
    tree = Tree("<p>x<table><td>" + "<div>" * 50_000 + "y" + "</div>" * 50_000 + "</b></td></table>z")
    assert len(features(tree)) == len(tree.tag) == 50_004 and tree.parent[-1] == 50_002
    assert time.monotonic() - start < 30


def test_where_open_elements_end():
    """A paragraph ends at the next block, a list item at the next item of its own list."""
    tree = Tree("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><p>e<b>f<div>g</p>h</div>i</b>")
    assert [(tag, tree.tag[up]) for tag, up in zip(tree.tag[1:], tree.parent[1:])] == [
        ("ul", "#page"), ("li", "ul"), ("ul", "li"), ("li", "ul"), ("li", "ul"), ("li", "ul"), ("p", "#page"), ("b", "p"), ("div", "#page")]
    assert tree.parent[6] == 1
