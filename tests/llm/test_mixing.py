"""Budgets, repetition and blocks of a source mix."""

import math
from collections import Counter

from quayside.llm.mixing import mix_sources, with_places


def corpus(spark):
    # Texts made up for the test: 900 documents of one source, 90 and 30 of two others.
    return spark.createDataFrame(
        [(i, "w " * (i % 7 + 3), "big" if i < 900 else "mid" if i < 990 else None) for i in range(1020)],
        "doc_id long, text string, source string")


def tokens_by_source(mixed):
    return dict(map(tuple, mixed.groupBy("source").agg({"tokens": "sum"}).collect()))


def test_repetition_limit(spark):
    docs = corpus(spark)
    mixed = with_places(mix_sources(docs, ["doc_id"], repetition_limit=1.5, block_tokens=500)).cache()
    whole = tokens_by_source(mixed.where("copy = 0"))
    assert mixed.where("copy = 0").select("row.doc_id").distinct().count() == 1020  # nothing is left out
    ratio = {s: n / whole[s] for s, n in tokens_by_source(mixed).items()}
    assert abs(ratio["big"] - 1) < 0.01 and 1 < ratio["mid"] < 1.5 and abs(ratio[None] - 1.5) < 0.1
    per_block = [r["n"] for r in mixed.groupBy("block").agg({"tokens": "sum"}).toDF("block", "n").collect()]
    assert max(per_block) < 600 and min(per_block) > 400
    assert mixed.select("block", "place").distinct().count() == mixed.count()
    mixed.unpersist()


def test_target_entropy(spark):
    mixed = tokens_by_source(mix_sources(corpus(spark), ["doc_id"], entropy=0.9))
    total = sum(mixed.values())
    assert abs(-sum(n / total * math.log(n / total) for n in mixed.values()) - 0.9) < 0.02


def test_empty_table(spark):
    assert mix_sources(corpus(spark).limit(0), ["doc_id"], repetition_limit=2.0).count() == 0


def test_every_block_has_every_source_at_its_weight(spark):
    """What a source has in a block, and how often it repeats each document, differs by at most one document."""
    docs = corpus(spark)
    mixed = mix_sources(docs, ["doc_id"], repetition_limit=3.0, block_tokens=500).collect()
    blocks = 1 + max(r["block"] for r in mixed)
    for source in ("big", "mid", None):
        own = [r for r in mixed if r["source"] == source]
        share = [sum(r["tokens"] for r in own if r["block"] == b) for b in range(blocks)]
        assert max(share) - min(share) <= 2 * max(r["tokens"] for r in own)
        copies = Counter(r["row"]["doc_id"] for r in own).values()
        assert max(copies) - min(copies) <= 1


def test_tokens_of_any_script(spark):
    # Texts made up for the test.
    texts = {"one two": 2, "one\ttwo\n3": 3, "漢字かな": 5, "ภาษา x": 6, "": 1, None: 1}
    docs = spark.createDataFrame([(None, t, "s") for t in texts], "doc_id long, text string, source string")
    found = mix_sources(docs, ["text"], repetition_limit=1.0).where("copy = 0").collect()
    assert {r["row"]["text"]: r["tokens"] for r in found} == texts


def test_texts_are_shuffled_once_to_be_put_in_order(spark):
    plan = mix_sources(corpus(spark), ["text"], repetition_limit=1.5)._jdf.queryExecution().executedPlan().toString()
    after = plan[:plan.index("Window")]  # plans are printed from their last step on
    assert "Join" in after and "Exchange" not in after
