"""Every wording that a license rule accepts is found in a text with nothing else."""

from re import _parser

from quayside.llm.license_rules import signature_rules
from quayside.llm.licenses import scan_licenses


def wordings(parsed) -> list[str]:
    """Texts that match: each alternative of each part, with the first and with the last ones of all other parts."""
    parts = []
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts.append([chr(value)])
            case "BRANCH":
                parts.append([text for branch in value[1] for text in wordings(branch)])
            case "SUBPATTERN":
                parts.append(wordings(value[3]))
            case "MAX_REPEAT":
                parts.append([""] * (value[0] == 0) + wordings(value[2]))
            case "IN":
                parts.append([chr(x if str(k) == "LITERAL" else x[0]) for k, x in value])
            case "ANY":
                parts.append(["x"])
            case "ASSERT":
                parts.append([""])
            case other:
                raise ValueError(other)
    return list(dict.fromkeys("".join(text if i == j else others[end] for j, others in enumerate(parts))
                              for end in (0, -1) for i, part in enumerate(parts) for text in part))


def test_every_wording_is_found(spark):
    cases = [(rule.name, text.strip()) for rule in signature_rules() for text in wordings(_parser.parse(rule.pattern))]
    cases += [("grant-5-gpl-3.0", "distributed by the GPL v3"), ("name-0-mit", "Expat License"),
              ("name-14-bsd-2-clause", "FreeBSD License"), ("name-17-0bsd", "0BSD License")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: r["rules"] for r in scan_licenses(docs).selectExpr("doc_id", "detections.rule as rules").collect()}
    assert [case for i, case in enumerate(cases) if case[0] not in found[i]] == []
