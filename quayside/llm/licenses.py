"""License scan: ordered signature rules over whole texts, as SQL expressions."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.license_rules import GRANT, GRANTED, Rule, signature_rules

RULE_TYPE = "array<struct<name:string,label:string,keywords:array<string>,pattern:string,confidence:double,priority:int>>"

# Number of words in a normalised piece of text: each has one space before it.
WORDS_IN = "(octet_length({0}) - octet_length(replace({0}, ' ', '')))"

BLOCK = 256


def running(values: str, start: int, step: str) -> str:
    """SQL: for each of the array ``values``, what ``step`` (of ``{s}`` and ``{x}``) makes of all before it.

    Appending to an array copies it, so results are gathered in blocks: the time stays in proportion to the length.
    """
    fold = f"(s, x) -> array_append(s, {step.format(s='element_at(s, -1)', x='x')})"
    return f"""
transform(array({values}), v -> transform(array(transform(sequence(0, size(v) div {BLOCK}), b -> slice(v, b * {BLOCK} + 1, {BLOCK}))),
  blocks -> flatten(zip_with(blocks,
    slice(aggregate(transform(blocks, b -> aggregate(b, {start}, (s, x) -> {step.format(s='s', x='x')})), array({start}), {fold}), 1, size(blocks)),
    (b, before) -> slice(aggregate(b, array(before), {fold}), 1, size(b)))))[0])[0]"""


# Places of every rule that applies. Splitting at the pattern gives the text between
# matches, so running word counts give each match's first and last word.
DETECTIONS = f"""
flatten(transform(
  filter(rules, r -> exists(r.keywords, k -> contains(words, k)) and words rlike r.pattern),
  r -> transform(array(zip_with(regexp_extract_all(words, r.pattern, 0), split(words, r.pattern, -1),
         (hit, gap) -> named_struct('gap', {WORDS_IN.format("gap")}, 'hit', {WORDS_IN.format("hit")}))),
    m -> filter(zip_with(m, {running("transform(m, x -> x.gap + coalesce(x.hit, 0))", 0, "{s} + {x}")},
      (x, at) -> named_struct('first', at + x.gap, 'minus_last', 1 - at - x.gap - x.hit, 'priority', r.priority,
                              'rule', r.name, 'label', r.label, 'confidence', r.confidence)),
      x -> x.minus_last is not null))[0]))
"""

# In order of first word, longest first, then priority, a span lies inside an earlier
# one exactly if it ends no later than the furthest end so far.
SUPPRESSED = f"""
transform(array(array_sort(found)), spans -> zip_with(spans, {running("transform(spans, x -> -x.minus_last)", -1, "greatest({s}, {x})")},
  (x, reach) -> named_struct('first', x.first, 'last', -x.minus_last, 'rule', x.rule, 'label', x.label,
                             'confidence', x.confidence, 'kept', -x.minus_last > reach)))[0]
"""


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters, one space before
    each and one at the end. Only A-Z may turn into a-z: the two other characters
    whose lower case is ASCII are replaced first."""
    safe = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")),
                     F.lit("K"), F.lit("ĸ"))
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(safe), F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] | None = None) -> DataFrame:
    """Detect licenses in each text: ``(id_col, n_words, detections)``, one row per input row.

    ``detections`` lists every match of every rule with its first and last word (from 0),
    label and confidence. ``kept`` is false where the match lies inside a longer one, or
    where a rule earlier in the list covers the same words. Repeated rows stay repeated,
    null and empty texts have no words and no detections, other columns are ignored.
    """
    rules = signature_rules() if rules is None else rules
    table = json.dumps([{**r._asdict(), "priority": i} for i, r in enumerate(rules)])
    none = "cast(array() as array<struct<first:int,minus_last:int,priority:int,rule:string,label:string,confidence:double>>)"
    words = docs.select(F.col(id_col), normalised_words(F.col(text_col)).alias("words"))
    found = words.select(
        id_col, F.expr(f"cast({WORDS_IN.format('words')} - 1 as bigint)").alias("n_words"),
        F.expr(f"if({_gate(rules)}, {DETECTIONS.replace('filter(rules', 'filter(' + _literal(table))}, {none})").alias("found"))
    return found.select(id_col, "n_words", F.expr(SUPPRESSED).alias("detections"))


def _gate(rules: list[Rule]) -> str:
    """SQL condition that a text with any match meets. Most texts don't, and stop here, so plain texts are
    looked for as such, which is many times faster than a pattern."""
    def any_of(texts: list[str]) -> str:
        return "(" + " or ".join(f"contains(words, '{text}')" for text in texts) + ")"

    plain, tests = [], []
    for gate in dict.fromkeys(r.gate for r in rules):
        if re.fullmatch(r"[\w |]+", gate):
            plain += gate.split("|")
        else:
            pattern = "words rlike '" + gate.replace("\\", "\\\\").replace("'", "\\'") + "'"
            tests.append(f"({any_of([f' {verb} ' for verb in GRANTED])} and {pattern})" if gate == GRANT else pattern)
    return " or ".join([any_of(list(dict.fromkeys(plain)))] * bool(plain) + tests) or "false"


def _literal(table: str) -> str:
    return "from_json('" + table.replace("\\", "\\\\").replace("'", "\\'") + f"', '{RULE_TYPE}')"
