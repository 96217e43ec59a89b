"""Passages found in documents against a plain search of every window."""

from __future__ import annotations

import random
import re

from launchbay.llm import decontaminate

DOCS = "doc_id long, text string, row long, tokens string"


def words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, benchmark):
    own, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        w = words(passage)
        for i in range(max(1, len(w) - 12) if w else 0):
            window = w[i:i + 13]
            for s in range(len(own) - len(window) + 1):
                if own[s:s + len(window)] == window:
                    hit |= set(range(s, s + len(window)))
                    items |= {str(item)} - {"None"}
    return len(own), len(hit), sorted(items), len(hit) > 0 and 20 * len(hit) >= len(own)


def tables():
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["the", "of", "Été", "a1", "x", "ſ", "K"] + [f"r{i}" for i in range(40)])
                              for _ in range(n))
    benchmark = [(i, some(rng.randrange(1, 40))) for i in range(12)]
    benchmark += [(11, benchmark[2][1]), (None, some(20)), (20, None), (21, " .,"), (22, "the the the"), benchmark[4]]
    docs = [(1, None), (2, ""), (3, "..."), (4, "The THE, the of the the the the")]
    for i, (_, passage) in enumerate(benchmark):
        if passage:
            near = words(passage)
            near[len(near) // 2:len(near) // 2] = ["inserted"]
            docs += [(10 + i, f"{some(9)}\n{passage.upper()}! {some(rng.randrange(700))}"),
                     (40 + i, f"{some(5)} {' '.join(near)} {some(5)}")]
    return docs + [docs[7], (None, docs[8][1])], benchmark


def test_hits_match_a_plain_search(spark):
    docs, benchmark = tables()
    frame = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], DOCS)
    bench = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontaminate.contamination(frame, bench).collect()
    got = sorted(((r.doc_id, (r.n_words, r.n_hit, r.items, r.contaminated)) for r in found), key=str)
    assert got == sorted(((i, expected(t, benchmark)) for i, t in docs), key=str)
    assert any(r.near_items for r in found)
    kept = decontaminate.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert (sorted(map(str, [r.doc_id for r in kept.collect()]))
            == sorted(str(i) for i, t in docs if not expected(t, benchmark)[3]))


def test_windows_in_several_passes(spark, monkeypatch):
    docs, benchmark = tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(benchmark, "item_id long, text string")
    once = sorted(decontaminate.contamination(frame, bench).collect(), key=str)
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_PASS", 60)
    assert sorted(decontaminate.contamination(frame, bench).collect(), key=str) == once


def test_empty_tables(spark):
    docs, benchmark = tables()
    none = spark.createDataFrame([], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert all(r.n_hit == 0 and r.items == [] for r in decontaminate.contamination(frame, none).collect())
    assert decontaminate.drop_contaminated(frame.limit(0), none).isEmpty()
