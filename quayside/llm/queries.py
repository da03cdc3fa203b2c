"""The corpus queries: each applies one operator to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.alignment import align_tokenizers
from quayside.llm.license_rules import PHRASES
from quayside.llm.licenses import scan_licenses
from quayside.llm.main_text import extract_main_text, train_model
from quayside.llm.mixing import mix_sources, with_places
from quayside.llm.near_duplicates import near_duplicates
from quayside.llm.phrase_index import find_overlaps
from quayside.llm.pseudonyms import pseudonymise
from quayside.llm.quality import judge_quality
from quayside.llm.token_files import token_file_digest
from quayside.llm.toxicity import learn_model, score_toxicity
from quayside.llm.urls import judge_urls
from quayside.llm.vector_groups import vector_groups
from quayside.llm.whitening import whiten

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_file() -> str:
    """The vocabulary for token files, in the folder that TOKENIZER_DIR names."""
    return vocabulary("word_bpe_49k.json")


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in each document, with the places of the plain license phrases."""
    phrases = ", ".join(f"'phrase-{label}'" for label in PHRASES.values())
    found = scan_licenses(read(spark, sf_dir, "documents")).withColumn(
        "base", F.expr(f"filter(detections, d -> d.rule in ({phrases}))"))
    return found.select(
        "doc_id", "n_words", F.expr("cast(size(base) as bigint)").alias("n_base"),
        F.expr("cast(array_min(base.first) as bigint)").alias("first_word"),
        F.expr("cast(array_max(base.first) as bigint)").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(base.label)), ',')").alias("base_labels"),
        F.expr("""array_join(array_sort(array_union(base.label, filter(detections, d -> d.kept).label)), ',')""")
        .alias("labels"),
        F.expr("coalesce(array_max(filter(detections, d -> d.kept).confidence), 0D)").alias("score"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    listed = spark.createDataFrame(URL_RULES, "entry string, verdict string")
    return judge_urls(read(spark, sf_dir, "pages"), listed)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with personal values replaced. The key comes from the session; without
    one, a fixed key is used, which links equal values but keeps no secret."""
    key = spark.conf.get("spark.quayside.pseudonymKey", "not secret")
    return pseudonymise(read(spark, sf_dir, "documents"), key)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word."""
    found = find_overlaps(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the corpus's token files."""
    return token_file_digest(read(spark, sf_dir, "documents"), tokenizer_file())


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on two-word shingles."""
    return near_duplicates(read(spark, sf_dir, "documents"), width=2)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each document and whether hard limits and learned rules keep it."""
    judged = judge_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("failed").alias("base_failed"), F.expr("not failed and rule is null").alias("kept"), "rule")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has seen no label of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = learn_model(docs, read(spark, sf_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each page."""
    found = extract_main_text(read(spark, sf_dir, "pages"), train_model(spark), ["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("bigint").alias("n_chars"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents dealt out to blocks, small sources more often."""
    mixed = mix_sources(read(spark, sf_dir, "documents"), ["doc_id"], repetition_limit=1.5)
    return with_places(mixed).select("row.doc_id", "source", "tokens", "copy", "block", "place")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's links to similar ones of its label, and its group."""
    return vector_groups(read(spark, sf_dir, "embeddings"), least=0.93)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened coordinates of each embedding."""
    white = whiten(read(spark, sf_dir, "embeddings"), "vec_id", "embedding", components=8)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in each document."""
    return align_tokenizers(read(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
