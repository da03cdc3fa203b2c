"""Token files keep the order in which sources were mixed."""

import corpus_pipeline

from quayside.llm.mixing import mix_sources


def test_token_files_follow_the_mixed_blocks(spark, tmp_path):
    # Texts made up for the test; the small source has the highest ids.
    docs = spark.createDataFrame([(i, "w " * 2000, "big" if i < 1500 else "small") for i in range(1600)],
                                 "doc_id long, text string, source string")
    mixed = mix_sources(docs, ["doc_id"], repetition_limit=1.5).orderBy("block", "turn", "copy").select("row.doc_id", "block").collect()
    assert len({r["block"] for r in mixed}) > 1
    corpus_pipeline.mixing(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    found = corpus_pipeline.tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r["doc_id"] for r in found.orderBy("start").collect()] == [r["doc_id"] for r in mixed]
