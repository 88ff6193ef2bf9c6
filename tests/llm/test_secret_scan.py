"""Secret findings and redaction against plain regular expressions, on texts with many matches."""

from __future__ import annotations

import random
import re

from orderlens.llm import secret_scan

BASE = (("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A, 6),
        ("access", r"(AKIA[A-Z0-9]+)", 0, 20), ("hex", r"([0-9a-f]+)", 0, 24))


def _expected(text: str) -> list[tuple]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, flags, least) in enumerate(BASE)
             for m in re.finditer(pattern, text, flags) if len(m[1]) >= least]
    return [(kind, start, stop) for start, _, kind, stop in sorted(found)]


def _texts() -> list[str | None]:
    """Texts with credentials made up for this test, in some hundreds of places each."""
    r = random.Random(7)
    parts = ["password = 'hunter22'", "API_KEY:abc", "Token=\"a.b-c=d\"", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "0a1b2c" * 4,
             "0a1b2c" * 3 + "deadb", "secretsecret=abcdef", "\U0001f511", "é", "plain words", "\n", "passwd=", "x" * 30]
    return [None, "", *["".join(r.choice(parts) + r.choice([" ", "", ","]) for _ in range(n)) for n in (3, 40, 900, 3000)]]


def test_base_findings_equal_plain_expressions(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs).collect():
        found = [(s.kind, s.start, s.stop) for s in row.spans if s.kind != "random"]
        assert found == _expected(texts[row.doc_id] or "")


def test_redaction_cuts_all_spans(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs).collect()}
    for row in secret_scan.redact_secrets(docs, mark="#").collect():
        text, at, kept = texts[row.doc_id], 0, ""
        for s in spans[row.doc_id]:
            if s.start >= at:
                kept += text[at:s.start] + "#"
            at = max(at, s.stop)
        assert row.text == (None if text is None else kept + text[at:])
