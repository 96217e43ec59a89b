"""The sampler against sorting, and the weights on held-out made-up text."""

from __future__ import annotations

import random

from launchbay.llm import quality

LABELS = "doc_id long, quality int, toxic int"


def test_kth_largest_equals_sorting(spark):
    rng = random.Random(2)
    keys = [rng.gauss(0, 1) for _ in range(400)] + [1.5] * 40 + [-1e9, 1e9]
    frame = spark.createDataFrame([(k,) for k in keys], "key double").repartition(3).cache()
    for k in (1, 2, 30, 60, 100, 441, 442):
        assert quality.kth_largest(frame, k) == sorted(keys, reverse=True)[k - 1]


def corpus():
    rng = random.Random(8)
    words = [f"word{i}" for i in range(150)]
    docs, labels = [], []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randrange(30, 90))]
        junk = i % 5 == 0
        if junk:
            text = [w + "###" for w in text] if i % 2 else [w for w in text[:20] for _ in range(4)]
        docs.append((i, " ".join(text), 1.0, "clash"))
        if i % 3:
            labels.append((i, int(not junk), 0))
    return docs, labels


def test_held_out_junk_is_rejected_and_good_text_kept(spark):
    docs, labels = corpus()
    docs += [(None, None, None, None), (900, "", 1.0, "x"), docs[1]]
    labels += [(None, 1, 0), (2, 1, 0), (7, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, key double, rec string")
    rows = quality.resample(frame, spark.createDataFrame(labels, LABELS)).collect()
    assert len(rows) == len(docs)
    held_out = [r for r in rows if r.rec.doc_id is not None and r.rec.doc_id % 3 == 0 and r.rec.doc_id < 900]
    right = sum(r.kept == (r.rec.doc_id % 5 != 0) for r in held_out)
    assert right >= 0.98 * len(held_out)
    assert all(r.kept and r.log_weight == 0 for r in rows if not r.rec.text)


def test_chance_decides_between_good_text_and_junk(spark):
    docs, labels = corpus()
    rng = random.Random(3)
    for i in range(300):
        words = [f"word{rng.randrange(150)}" for _ in range(60)]
        docs.append((1000 + i, " ".join([w + "###" if n < i // 5 else w for n, w in enumerate(words)]), 1.0, ""))
    frame, labelled = spark.createDataFrame(docs, "doc_id long, text string, key double, rec string"), spark.createDataFrame(labels, LABELS)
    draws = [{r.doc_id: r for r in quality.sample_ids(frame, labelled, seed=seed).collect()} for seed in (1, 2)]
    kept = [{i for i, r in draw.items() if r.kept} for draw in draws]
    assert len(kept[0]) == len(kept[1]) and kept[0] != kept[1]
    changed = kept[0] ^ kept[1]
    assert all(abs(draws[0][i].log_weight + 15) < 15 for i in changed)
    whole = quality.resample(frame, labelled, seed=1).where("kept").select("rec.doc_id").collect()
    assert {r.doc_id for r in whole} == kept[0]


def test_k_is_exact_and_missing_tables_are_defined(spark):
    docs, labels = corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string, key double, rec string")
    labelled, none = spark.createDataFrame(labels, LABELS), spark.createDataFrame([], LABELS)
    assert quality.resample(frame, labelled, k=37).where("kept").count() == 37
    assert quality.resample(frame, none, k=0).where("kept").isEmpty()
    assert quality.resample(frame, none).where("log_weight = 0 and kept").count() == len(docs)
    assert quality.resample(frame.limit(0), labelled).isEmpty()


def test_held_out_toxic_text_is_rejected_however_long(spark):
    # Made-up insults in made-up text.
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(600):
        text = [f"word{rng.randrange(300)}" for _ in range(rng.choice([40, 2000]))]
        if i % 7 == 0:
            for insult in rng.sample(["grobnik", "snarfle", "blortface"], 2):
                text.insert(rng.randrange(len(text)), insult)
        docs.append((i, " ".join(text)))
        if i % 3:
            labels.append((i, 1, int(i % 7 == 0)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = quality.resample(frame, spark.createDataFrame(labels, LABELS)).collect()
    held_out = [r for r in rows if r.rec.doc_id % 3 == 0]
    assert all(r.kept == (r.rec.doc_id % 7 != 0) for r in held_out)
