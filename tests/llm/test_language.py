"""Held-out accuracy on invented languages, and decoding against all paths."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from launchbay.llm import language


def test_paths_are_the_best_of_all():
    rng = np.random.default_rng(1)
    lengths = np.array([6, 5, 5, 1])
    scores = rng.normal(size=(17, 3)) * 3
    path, at = language._best_paths(scores, lengths, 2.5), 0
    for n in lengths:
        own = scores[at:at + n]
        value = lambda p: own[np.arange(n), p].sum() - 2.5 * np.count_nonzero(np.diff(p))
        assert np.isclose(value(path[at:at + n]), max(value(np.array(p)) for p in product(range(3), repeat=int(n))))
        at += n


SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["str", "eng", "ich", "auf"], "cc": ["да", "но", "ки"]}


def sentence(rng, lang, words=12):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


def test_held_out_texts_and_spans(spark):
    rng = random.Random(3)
    known = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("x", None)]
    model = language.fit(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == sorted(SYLLABLES)
    held_out = [(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(20)]
    first, second, third = (sentence(rng, lang) for lang in SYLLABLES)
    odd = [(f"1 {first}. {second}, {third}!", None), (None, None), ("", None), ("12 !?", None), (third + " ω" * 3, "cc")]
    frame = spark.createDataFrame(held_out + odd, "text string, lang string")
    rows = frame.select("lang", language.identify(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == r.lang for r in rows if r.lang)
    mixed = rows[len(held_out)].found
    text = odd[0][0]
    assert [(text[s.start:s.end], s.lang) for s in mixed.spans] == [(first, "aa"), (second, "bb"), (third, "cc")]
    assert all(tuple(r.found) == ("und", 0.0, []) for r in rows[-4:-1])


def test_numbers_are_no_letters_and_long_texts_are_decoded(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_CHARACTERS", 5000)
    rng = random.Random(4)
    known = spark.createDataFrame([(sentence(rng, lang), lang) for lang in SYLLABLES for _ in range(40)], "text string, lang string")
    model = language.fit(known)
    texts = ["½", "² ① ③", sentence(rng, "bb", 3000), "½" + sentence(rng, "aa") + "²", sentence(rng, "bb", 3000)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i int, text string, lang string").coalesce(1)
    found = {r.i: r.found for r in frame.select("i", language.identify(F.col("text"), model).alias("found")).collect()}
    assert [found[i].lang for i in range(5)] == ["und", "und", "bb", "aa", "bb"]
    assert (found[3].spans[0].start, found[3].spans[0].end) == (1, len(texts[3]) - 1)
    assert frame.limit(0).select(language.identify(F.col("text"), model)).isEmpty()


def test_nothing_to_learn_from(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    frame = spark.createDataFrame([("some words",)], "text string")
    assert frame.select(language.identify(F.col("text"), model).alias("found")).first().found.lang == "und"
