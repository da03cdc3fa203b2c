"""Phrases are found only where their words stand."""

import pytest

from quayside.llm import phrase_index
from quayside.llm.phrase_index import find_overlaps


@pytest.mark.parametrize("slop", [0, 2])
def test_words_in_reverse_order_are_no_match(spark, slop):
    item = [f"w{i}" for i in range(10)]
    rest = [f"x{i}" for i in range(30)]
    docs = [(1, " ".join(item[::-1] + rest)), (2, " ".join(rest + item))]
    found = find_overlaps(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                          spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"), slop=slop)
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {1: 0, 2: 10}
    alone = find_overlaps(spark.createDataFrame(docs[:1], "doc_id long, text string"),
                          spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"), slop=slop)
    assert [(r["n_hit"], r["items"]) for r in alone.collect()] == [(0, [])]


def test_blocks_of_items_and_one_item_many_times(spark, monkeypatch):
    """Items looked up in several blocks give what one block gives, also if 10,000 of them are the same short text."""
    docs = spark.createDataFrame([(i, f"a b c d{i} " * 50) for i in range(20)] + [(99, None)], "doc_id long, text string")
    items = spark.createDataFrame([(i, "b c") for i in range(10_000)] + [(-1, "d3 a b"), (-2, "x"), (None, "d4")], "item_id long, text string")
    whole = {r["doc_id"]: r for r in find_overlaps(docs, items).collect()}
    assert [(whole[i]["n_hit"], len(whole[i]["items"])) for i in (0, 3, 4, 99)] == [(100, 10_000), (198, 10_001), (150, 10_000), (0, 0)]
    monkeypatch.setattr(phrase_index, "BLOCK_TOKENS", 9_000)
    assert {r["doc_id"]: r for r in find_overlaps(docs, items).collect()} == whole
