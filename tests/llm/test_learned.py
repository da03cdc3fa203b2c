"""Accuracy of the learned operators on rows that they were not trained on."""

import html as markup
import re
from hashlib import sha256

import numpy as np

from quayside.llm import queries
from quayside.llm.pseudonyms import ROUNDS, _digits, pseudonymise
from quayside.llm.quality import learn_rules
from quayside.llm.toxicity import fit_noisy_or


def test_page_texts(spark, sf001):
    """The sample pages hold their article in an element of that name, one block per paragraph or heading."""
    found = {r["page_id"]: r["text"] for r in queries.page_texts(spark, sf001).collect()}
    right = 0
    for page, html in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect():
        article = re.search(r"<article>(.*)</article>", html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(markup.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in blocks]
        right += found[page] == "\n".join(filter(None, lines))
    assert right == len(found)


def test_toxicity_of_held_out_documents(spark, sf001):
    rows = (queries.toxicity_scores(spark, sf001).where("held_out")
            .join(spark.read.parquet(f"{sf001}/labels.parquet").dropna(subset=["toxic"]), "doc_id").select("toxic", "score").collect())
    bad, good = ([s for t, s in rows if t == label] for label in (1, 0))
    area = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    print("area under the curve:", area)
    assert area > 0.8


def test_pseudonyms(spark):
    # All values are made up for the test.
    texts = ["Card 4111 1111 1111 1111, born 1980-02-29.", "4111-1111-1111-1111 and 29.02.1980", "+1 (202) 555-0143 or 10.0.0.1",
             "ann.lee@example.com 0123456789abcdef0123", "no numbers", None, ""]
    rows = [r["text"] for r in pseudonymise(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"),
                                            "key").orderBy("doc_id").collect()]
    card, day = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d)\.", rows[0]).groups()
    other, other_day = re.fullmatch(r"(\d{4}-\d{4}-\d{4}-\d{4}) and (\d\d\.\d\d\.\d{4})", rows[1]).groups()
    assert card != "4111 1111 1111 1111" and card.replace(" ", "") == other.replace("-", "")
    assert sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card.replace(" ", "")))) % 10 == 0
    assert day != "1980-02-29" and day == "-".join(reversed(other_day.split(".")))
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} or \d+\.\d+\.\d+\.\d+", rows[2]) and "555-0143" not in rows[2]
    assert "ann" not in rows[3] and "0123456789abcdef0123" not in rows[3]
    assert rows[4:] == texts[4:]


def test_digits_are_permuted(spark):
    """Against the same keyed permutation by plain loops; no two numbers share a pseudonym."""
    def permuted(digits):
        half = len(digits) // 2
        sizes, parts = (10 ** half, 10 ** (len(digits) - half)), [int(digits[:half]), int(digits[half:])]
        for r in range(1, ROUNDS + 1):
            at = (r + 1) % 2
            mix = int(sha256(f"key|{len(digits)}|{r}|{parts[1 - at]}".encode()).hexdigest()[:14], 16)
            parts[at] = (parts[at] + mix) % sizes[at]
        return f"{parts[0]:0{half}}{parts[1]:0{len(digits) - half}}"

    rows = spark.range(1000).selectExpr("lpad(id, 3, '0') as d", "'key' as secret_key").selectExpr("d", _digits("d") + " as p").collect()
    assert {r["d"]: r["p"] for r in rows} == {f"{i:03}": permuted(f"{i:03}") for i in range(1000)}
    assert len({r["p"] for r in rows}) == 1000


def test_noisy_or_finds_the_toxic_term():
    """Term 0 makes a sentence toxic, term 1 is everywhere. A weight of 2 is the same as two documents."""
    toxic = np.array([1, 0] * 50)
    doc = np.repeat(np.arange(100), 2)  # two sentences each; the first has term 1, the second term 0 if toxic
    sentence = np.concatenate([np.arange(0, 200, 2), np.arange(1, 200, 4)])
    term = np.concatenate([np.ones(100, int), np.zeros(50, int)])
    weights, bias = fit_noisy_or(doc, sentence, term, toxic, 2)
    assert weights[0] + bias > 1 and weights[1] + bias < -1
    doubled = fit_noisy_or(np.concatenate([doc, doc + 100]), np.concatenate([sentence, sentence + 200]), np.tile(term, 2), np.tile(toxic, 2), 2)
    weighted = fit_noisy_or(doc, sentence, term, toxic, 2, np.full(100, 2.0))
    assert np.allclose(doubled[0], weighted[0]) and np.isclose(doubled[1], weighted[1])


def test_rules_are_learned_from_few_labels():
    """Twelve bad documents among a hundred are enough, whichever way these are divided."""
    draw = np.random.default_rng(1)
    bad = np.arange(100) < 12
    x = {"symbols_per_word": np.where(bad, draw.uniform(0.5, 2, 100), 0.0), "words": draw.uniform(20, 900, 100)}
    for seed in range(20):
        rules = learn_rules(x, bad, seed)
        assert rules and (np.logical_or.reduce([np.logical_and.reduce([c.holds(x) for c in r]) for r in rules]) == bad).mean() > 0.97
