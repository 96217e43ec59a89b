"""Dice coefficients against computing every passage and template."""

from __future__ import annotations

import re
from collections import Counter

from launchbay.llm import licenses


def pairs(text: str) -> Counter:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return Counter(zip(words, words[1:]))


def expected(text: str | None) -> list[tuple]:
    found = []
    for kind, parts in (("line", (text or "").split("\n")), ("block", re.split(r"\n[\W_]*\n", f"\n{text or ''}\n"))):
        for number, part in enumerate(parts):
            own = pairs(part)
            scores = [(-2 * (own & t).total() / (own.total() + t.total()), name)
                      for name, t in ((n, pairs(x)) for n, x in licenses.templates()) if own]
            if (kind == "line" or "\n" in part.strip("\n")) and scores and -min(scores)[0] >= 0.8:
                found.append((kind, number, min(scores)[1], round(-min(scores)[0], 9)))
    return found


def test_matches_equal_comparing_all(spark):
    mit = dict(licenses.PASSAGES)["MIT"][0]
    wrapped = "\n".join(re.findall(r".{1,70}(?:\s|$)", mit))
    texts = [None, "", "\n", "word", "Licensed under CC BY-NC 4.0.", "licensed UNDER cc-by 4.0!",
             f"Some prose here.\nReleased under the MIT License.\n\n{wrapped}\n\nmore text\nand more",
             "This work is licensed under the GNU General Public License, version 3.", mit + " and then some",
             "the license is under the public work of the software", mit + " long" * 200]
    data = [(None if i == 4 else i, t, "clash", 1) for i, t in enumerate(texts)] + [(5, texts[5], None, None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, license string, row int")
    got = sorted(((r.doc_id, r.kind, r.passage, r.license, round(r.dice, 9))
                  for r in licenses.find_licenses(frame).collect()), key=str)
    assert got == sorted(((i, *row) for i, t, *_ in data for row in expected(t)), key=str)
    assert {"MIT", "CC-BY-NC-4.0", "CC-BY-4.0", "GPL-3.0"} <= {row[3] for row in got}
    assert licenses.find_licenses(frame.limit(0)).isEmpty()


def test_every_licence_is_found_in_comments(spark):
    """Headers as source files carry them, wrapped behind comment signs."""
    def comment(paragraphs, sign):
        wrapped = ["\n".join(f"{sign} {line}" for line in re.findall(r".{1,70}(?:\s|$)", text)) for text in paragraphs]
        return "/*\n" + f"\n{sign}\n".join(wrapped) + "\n*/\ncode follows here"

    data = [(name, comment(texts, sign)) for name, texts in licenses.PASSAGES.items() for sign in ("#", " *", "//")]
    rows = licenses.find_licenses(spark.createDataFrame(data, "doc_id string, text string")).collect()
    found = Counter((r.doc_id, name) for r in rows for name in r.licenses if r.kind == "block")
    for name, texts in licenses.PASSAGES.items():
        long = [text for text in texts if len(text) > 70]
        assert found[name, name] >= 3 * len(long)
