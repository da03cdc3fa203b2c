"""Tokenizer alignment against a plain walk over every pair of tokens."""

import hashlib
import json
import os
from collections import Counter

import pytest

from quayside.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = (os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
TEXTS = ["The quick brown fox doesn't jump", "the the the", "Ångström  naïve\n\ttabs", "", None, "日本語 🎉 mixed",
         "a▁b", "<|endoftext|> </s> plain", " leading", "x" * 5000, "The quick brown fox doesn't jump", "\x00", "1234.5"]


def spans(ids, pieces):
    start, out = 0, []
    for i in ids:
        out.append((start, start + len(pieces[i]), i))
        start += len(pieces[i])
    return out


def expected(texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(FILES[0])
    plain.encode_special_tokens = True
    a_pieces, b_pieces = (alignment.load_pieces(f).bytes_of for f in FILES)
    found, docs_of = [], Counter()
    for text in texts:
        a = b = []
        if text:
            a = plain.encode(" " + text, add_special_tokens=False).ids
            b = alignment.load_pieces(FILES[1]).encode([text])[0]
            if b"".join(b_pieces[i] for i in b) != b" " + text.encode():
                a = b = []
        a, b = spans(a, a_pieces), spans(b, b_pieces)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[str(t[2]) for t in side if low < t[1] <= high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        line = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(line.encode()).hexdigest() if a else ""))
        docs_of.update(set(links))
    most = {}
    for (a, _), n in docs_of.items():
        most[a] = max(n, most.get(a, 0))
    return [(na, nb, ng, len(links), sum(docs_of[p] == most[p[0]] for p in links), sum(docs_of[p] for p in links), sha)
            for na, nb, ng, links, sha in found]


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 3])
def test_equals_plain_walk(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 40)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    found = sorted(map(tuple, alignment.align_tokenizers(docs, *FILES).collect()))
    assert found == [(i, *rest) for i, rest in enumerate(expected(TEXTS))]


def test_equal_and_null_ids_stay(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], "doc_id long, text string")
    found = alignment.align_tokenizers(docs, *FILES).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in found) == [(0, 0), (0, 1), (1, 2), (1, 2)]
    assert alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_letters_of_all_bytes():
    letters = alignment.byte_letters()
    assert sorted(letters.values()) == list(range(256))
    with open(FILES[0], encoding="utf-8") as file:
        assert set(letters) >= {c for word in json.load(file)["model"]["vocab"] for c in word if word != "<|endoftext|>"}
