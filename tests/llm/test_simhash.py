"""Fingerprints and groups against a plain all-pairs computation."""

from __future__ import annotations

import random
import re

import xxhash

from launchbay.llm import graph, simhash

SCHEMA = "doc_id long, text string, row long, fingerprint string"


def fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    low = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a in nodes:
            best = min([low[b] for b in nodes if b == a or linked(a, b)])
            changed |= best < low[a]
            low[a] = min(low[a], best)
        if not changed:
            return low
    return low


def rows(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "ÉA", "ı"]
    long = [rng.choice(words) for _ in range(900)]
    texts = [None, "", " \t\n", "One", "one", "a b", "A  b", "a b c", "x\x0by z\x0c"]
    for i in range(25):
        near = list(long)
        near[rng.randrange(900)] = f"n{i}"
        texts.append("\n".join(near))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 40))) for _ in range(30)]
    data = [(i * 7 % 101, t, 1, "clash") for i, t in enumerate(texts)]
    return data + [data[3], (None, "one", None, None), (None, "only here", None, None)]


def test_groups_match_all_pairs(spark):
    data = rows(spark)
    got = simhash.group_documents(spark.createDataFrame(data, SCHEMA)).collect()
    prints = {t: fingerprint(t) for _, t, *_ in data}
    low = components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    ids = {}
    for i, t, *_ in data:
        if i is not None:
            ids[low[prints[t]]] = min(i, ids.get(low[prints[t]], i))
    want = sorted(((i, prints[t], ids.get(low[prints[t]])) for i, t, *_ in data), key=str)
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in got), key=str) == want
    assert len(set(low.values())) < len(low)


def test_one_row_of_each_group_is_kept(spark):
    data = rows(spark)
    docs = spark.createDataFrame(data, SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    groups = simhash.group_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component_id").distinct().count()
    named = {r.component_id for r in groups.collect()} - {None}
    assert named <= {r.doc_id for r in kept.collect()}


def test_close_fingerprints_link_like_all_pairs(spark):
    rng = random.Random(1)
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.add(base)
            base ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {r.fingerprint: r.component for r in simhash.near_duplicates(frame).collect()}
    assert got == components(sorted(signed), lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)


def test_components_of_paths_stars_and_nothing(spark):
    links = ([(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)]
             + [(41, 41), (None, 3), (50, 51), (51, 50)])
    got = {r.node: r.component for r in
           graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)} | {50: 50, 51: 50}
    assert got == want
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.group_documents(empty).isEmpty()
    assert simhash.drop_near_duplicates(empty).isEmpty()
