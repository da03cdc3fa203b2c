"""The corpus queries against brute force, on small tables and on rows made up for these tests."""

import os

import pytest
from brute_force import (duplicate_groups, leaks, license_places, quality_counts, token_digest,
                         url_verdict)

from quayside.llm import queries

# Made up for the tests: odd spacing, non-ASCII letters, short, repeated and long texts.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "one two", "One TWO", "The MIT License, MIT license. mit\u00a0license", "MİT License \u212a",
    "GNU General Public License\nApache-License " * 3, "a b c d e f g h " * 9, "a\x0bb\x0cc\x1cd \u2003 e\u0085f",
    "É é e\u0301 ÀÀ x\x00y", "same line\nsame line\n \nsame line ", "# * $ % & | < >", "word " * 3000,
    " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(57)) + " x y z", "<|endoftext|> it's don't 123 4-5",
    "Released under the MIT License.", "Σας ΟΔΟΣ 漢字 😀 ǅ",
]


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    docs = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame([(*r, "s1" if r[0] % 3 else None, 0) for r in docs],
                          "doc_id long, text string, source string, n_words int").write.parquet(f"{folder}/documents.parquet")
    items = [(0, None), (1, ""), (2, "the mit license"), (3, " ".join(f"w{i}" for i in range(3, 30))), (10, "w5 W6"), (11, "w5 w6")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x=/fr/", "http://a.example.net", "http://net/", "http://x.org/fr/#a",
            "http://x.org/fr", "a://b://c.net/", "http://example.com/de/x", "http://notexample.com/de/", "http://net:80/", "http://.net//",
            "http://net/" + "a/" * 500, "line\nhttp://b.net/c\nd?e"]
    pages = [(i, u, None if i % 2 else "<p>x") for i, u in enumerate(urls + urls[3:5])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.fixture(params=["odd", "sample"])
def folder(request, sf001):
    return request.getfixturevalue("odd") if request.param == "odd" else sf001


def rows(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def by_id(found, *columns):
    return {r[0]: tuple(r[c] for c in columns) for r in found.collect()}


def test_license_places(spark, folder):
    found = queries.license_scan(spark, folder)
    got = by_id(found, "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {d: license_places(t) for d, t in rows(spark, folder, "documents", "doc_id", "text")}
    for r in found.collect():
        assert 0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))


def test_duplicate_groups(spark, folder):
    got = by_id(queries.duplicate_groups(spark, folder), "n_shingles", "component_id")
    assert got == duplicate_groups(rows(spark, folder, "documents", "doc_id", "text"), 2)


def test_benchmark_leaks(spark, folder):
    items = rows(spark, folder, "benchmark", "item_id", "text")
    got = by_id(queries.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {d: leaks(t, items) for d, t in rows(spark, folder, "documents", "doc_id", "text")}


def test_quality_counts(spark, folder):
    got = by_id(queries.quality_verdicts(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed")
    assert got == {d: quality_counts(t) for d, t in rows(spark, folder, "documents", "doc_id", "text")}


def test_url_verdicts(spark, folder):
    got = by_id(queries.url_verdicts(spark, folder), "host", "path", "rule", "verdict")
    assert got == {p: url_verdict(u) for p, u in rows(spark, folder, "pages", "page_id", "url")}


def test_token_ids(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = sorted(map(tuple, queries.token_ids(spark, folder).collect()), key=lambda r: r[1])
    assert got == token_digest(rows(spark, folder, "documents", "doc_id", "text"), tokenizer)


def test_every_query_takes_odd_rows(spark, odd):
    assert queries.toxicity_scores(spark, odd).where("score between 0 and 1").count() == len(ODD_TEXTS)
    assert queries.personal_data(spark, odd).count() == len(ODD_TEXTS)
    assert queries.source_mix(spark, odd).select("doc_id").distinct().count() == len(ODD_TEXTS)
