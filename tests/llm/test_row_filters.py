"""Corpus stages act on rows, whether or not their ids are null or repeated."""

import corpus_pipeline

from quayside.llm.near_duplicates import keep_one_of_each
from quayside.llm.phrase_index import drop_overlapping
from quayside.session import checkpoint_root
from quayside.sinks.snapshots import list_children


def text(name):
    return " ".join(f"{name}{i}" for i in range(30))


def test_one_of_equal_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (1, text("c"))],
                                 "doc_id long, text string")
    assert sorted(r["text"] for r in keep_one_of_each(docs).collect()) == [text("a"), text("b"), text("c")]


def test_passages_are_found_without_ids(spark):
    docs = spark.createDataFrame([(None, text("a")), (2, text("b")), (2, text("c")), (None, text("d"))], "doc_id long, text string")
    items = spark.createDataFrame([(1, text("a")), (None, text("b")), (3, None)], "item_id long, text string")
    assert sorted(r["text"] for r in drop_overlapping(docs, items).collect()) == [text("c"), text("d")]


def test_columns_with_reserved_names_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, text(f"t{i}_"), i * 7, "m", str(i), "s") for i in (1, 2, 3, 3)],
                                 "doc_id long, text string, row_number long, _metadata string, _row string, source string")
    items = spark.createDataFrame([(1, text("t2_"))], "item_id long, text string")
    found = drop_overlapping(keep_one_of_each(docs), items)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.select("doc_id", "row_number", "_metadata", "_row").collect())) == [(1, 7, "m", "1"), (3, 21, "m", "3")]
    corpus_pipeline.mixing(spark, found, "").write.parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.tokens(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert {r["doc_id"] for r in tokens.collect()} == {1, 3}


def test_only_the_rows_and_the_finding_stay_on_disk(spark):
    docs = spark.createDataFrame([(i, text(f"t{i % 3}_")) for i in range(6)], "doc_id long, text string")
    items = spark.createDataFrame([(1, text("t2_"))], "item_id long, text string")
    root = f"{checkpoint_root(spark)}/quayside"
    before = set(list_children(spark, root))
    found = drop_overlapping(keep_one_of_each(docs), items)
    assert sorted(r["text"] for r in found.collect()) == [text("t0_"), text("t1_")]
    left = sorted(name.rsplit("-", 1)[0] for name in set(list_children(spark, root)) - before)
    assert left == ["found-rows"] * 2 + ["numbered-rows"] * 2


def test_rows_of_files_are_not_written_again(spark, tmp_path):
    docs = spark.createDataFrame([(None, text(f"t{i % 3}_"), i, "m") for i in range(6)], "doc_id long, text string, row_number_file long, _metadata string")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, text("t2_"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    root = f"{checkpoint_root(spark)}/quayside"
    before = set(list_children(spark, root))
    corpus_pipeline.deduplication(spark, spark.read.parquet(f"{tmp_path}/docs"), "").write.parquet(f"{tmp_path}/kept")
    found = corpus_pipeline.decontamination(spark, spark.read.parquet(f"{tmp_path}/kept"), str(tmp_path))
    assert found.columns == docs.columns
    assert sorted(r["text"] for r in found.collect()) == [text("t0_"), text("t1_")]
    assert {name.rsplit("-", 1)[0] for name in set(list_children(spark, root)) - before} == {"found-rows"}
