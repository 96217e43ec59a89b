"""Secret spans in invented text. Every credential here is made up."""

from __future__ import annotations

import random
import re

from launchbay.llm import secrets

RULE = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def plain(text):
    found = [("assign", *m.span()) for m in RULE.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_spans(spark):
    rng = random.Random(9)
    pieces = ["token", "Secret", "API_KEY", "apikey", "pasſword", "password", " ", ":", "=", "'", '"', "é", "😀",
              "AKIA", "ABCDEF123456", "AKIAX", "0a1b2c3d", "deadbeef" * 4, "abc", "\n", ".", "longvalue99"]
    texts = ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(300)]
    novel = "é the private key is Zx81kQpL0vRt7YwN3sHdU5 as given"
    name = "the private key is configuration_settings_value_1 as given"
    texts += [None, "", novel, name, "x " * 50_000 + "token = 'q1w2e3r4t5'"]
    data = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], None), (None, texts[0], None)]
    rows = secrets.scan(spark.createDataFrame(data, "doc_id long, text string, secrets string")).collect()
    assert len(rows) == len(data)
    for (i, text, _), row in zip(data, rows):
        spans = [tuple(s) for s in row.secrets]
        assert row.doc_id == i and [s for s in spans if s[0] != "novel"] == plain(text or "")
    assert [tuple(s) for s in rows[302].secrets] == [("novel", novel.index("Zx"), novel.index(" as"))]
    assert rows[303].secrets == []
    assert secrets.scan(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_novel_secrets_on_either_side_of_a_word():
    key, compressor = "Zx81kQpL0vRt7YwN3sHdU5", secrets._compressor()
    far = "the private one for the new machine in the second room is "
    for before, after in (("", " is the private key"), (far, " as given"), ("see ", " " * 60 + "token")):
        assert secrets.find_spans(before + key + after, compressor) == [("novel", len(before), len(before + key))]
    for text in (f"{key}{' ' * 61}token", f"token{' ' * 61}{key}", f"see {key} as given"):
        assert secrets.find_spans(text, compressor) == []
