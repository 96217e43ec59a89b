"""Counts agree with applying the filters one after the other."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from launchbay.llm import filters

WORDS = " ".join(f"w{n}" for n in range(60))
TEXTS = [None, "", " \t\n", WORDS, WORDS, WORDS.upper(), WORDS + " #", "one two", WORDS.replace("w1", "w2"), "a " * 60,
         "\x0bA\x0cb\r" * 30 + "\x1c|", WORDS.replace(" ", " "), WORDS + " É" * 40, "long " * 40_000, "ONE two $"]
SCHEMA = "doc_id long, text string, source string, fails int, part string"


def fails(text: str, repeated: bool) -> dict[str, bool]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": repeated}


def test_counts_match_plain_filtering(spark):
    sources = ["a", "b", None, ""]
    docs = [(i * 37 % 101, text, sources[i % 3 if i < 12 else 3], 7, "clash") for i, text in enumerate(TEXTS * 2)]
    labels = [(d[0], i % 2, [0, 1, None][i % 3]) for i, d in enumerate(docs[::2])] + [(docs[0][0], 1, 1), (None, 1, 1), (999, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    first = {}
    for doc in sorted(docs, key=lambda d: d[0]):
        first.setdefault(doc[1] or "", doc[0])
    judged = [(d[0], d[2] or "", fails(d[1] or "", first[d[1] or ""] != d[0])) for d in docs]
    want, shapley = {}, Counter()
    for part in {part for _, part, _ in judged}:
        for order in permutations("ABCDE"):
            left, own = [j for j in judged if j[1] == part], [j for j in judged if j[1] == part]
            for step, letter in enumerate(order, 1):
                removed = [j for j in left if j[2][letter]]
                left = [j for j in left if not j[2][letter]]
                failing = [j for j in own if j[2][letter]]
                shapley[part, letter] += len(removed)
                want[part, "".join(order), step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(sum(j[2].values()) == 1 for j in failing),
                    sum(j[0] in good for j in removed), sum(j[0] in toxic for j in removed))
    rows = filters.audit(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in rows}
    assert len(rows) == len(want) and got == want
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_repeats_after_the_first_fail_and_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, WORDS, "a", 0, ""), (3, WORDS, "a", 0, ""), (3, WORDS, "a", 0, "")], SCHEMA)
    row = filters.audit(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed) == (1, 2)
    assert filters.audit(docs.limit(0), labels).isEmpty()
