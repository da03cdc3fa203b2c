"""Large groups of near duplicates and texts at their edge."""

import random

from quayside.llm.near_duplicates import near_duplicates


def test_texts_similar_to_few_members_of_a_large_group(spark):
    # Made up for the test: each text lacks 4 of 100 words; each of the last 60 lacks 19 more than one of the others.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    texts = [rng.sample(words, 96) for _ in range(1500)]
    texts += [rng.sample(texts[rng.randrange(1500)], 77) for _ in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates(docs, width=1)
    assert [r["doc_id"] for r in found.where("component_id != 0").collect()] == []
