"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to eight dimensions, several times, and
each projection is decoded to the nearest point of the E8 lattice. Vectors
are compared in double precision where one's lattice point is among the
other's nearest ones. Copies of a vector are compared once, for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.llm.graph import connected_components
from launchbay.session import materialize

COSINE = 0.98
TABLES = 8
PROBES = 4
#: Lattice steps that a unit vector is long, before projection. Larger values
#: compare fewer vectors and find fewer pairs.
SCALE = 10.0
#: Vectors of a bucket that are compared with as many others at once.
BLOCK = 512


def _shortest_steps() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its closest neighbours."""
    steps = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(steps + halves)


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole points whose coordinates have an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    gap = (x - near)[odd]
    worst = np.abs(gap).argmax(axis=1)
    near[odd, worst] += np.where(gap[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def lattice_cells(x: np.ndarray, probes: int = PROBES) -> np.ndarray:
    """The nearest E8 point of each row, then its neighbours by distance, each
    as one long."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    point = np.where(nearer[:, None], whole, half)
    steps = _shortest_steps()
    order = np.argsort(-(x - point) @ steps.T, axis=1, kind="stable")[:, :probes]
    cells = np.concatenate([point[:, None], point[:, None] + steps[order]], axis=1)
    return np.ascontiguousarray((2 * cells).astype(np.int8)).view(np.int64)[..., 0]


def _bucket_keys(vectors: np.ndarray, labels: np.ndarray, probes: int) -> np.ndarray:
    """(vector, table, 1 + probes) bucket numbers, which labels don't share."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    size = vectors.shape[1]
    keys = []
    for table in range(TABLES):
        projection = np.random.default_rng((table, size)).normal(size=(size, 8)) / np.sqrt(size)
        salt = (labels.astype(np.int64) * TABLES + table) * 0x9E3779B1 + size
        mixed = lattice_cells(unit @ projection * SCALE, probes).view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + salt.view(np.uint64)[:, None]
        keys.append((mixed * np.uint64(0x94D049BB133111EB)).view(np.int64))
    return np.stack(keys, axis=1)


def _hash_vectors(batches):
    for batch in batches:
        sizes = batch["embedding"].map(len)
        for _, same in batch.groupby(sizes):
            keys = _bucket_keys(np.stack(same["embedding"]).astype(float), same["label"].to_numpy(), PROBES)
            yield same.assign(buckets=list(keys.reshape(len(same), -1)))


def _close_pairs(unit: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one group, of which each is a run, with a cosine of 0.98 or
    more. Groups of one size are compared together."""
    pairs = [(np.zeros(0, np.int64),) * 2]
    for size in np.unique(sizes[sizes > 1]):
        rows = starts[sizes == size][:, None] + np.arange(size)
        at_once = max(1, BLOCK * BLOCK * 4 // int(size) ** 2)
        for part in (rows[i:i + at_once] for i in range(0, len(rows), at_once)):
            vectors = unit[part]
            group, a, b = np.nonzero(np.triu(vectors @ vectors.transpose(0, 2, 1) >= COSINE, 1))
            pairs.append((part[group, a], part[group, b]))
    a, b = map(np.concatenate, zip(*pairs))
    return a, b


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each group of ``rows``, which are sorted by group: one block
    of a bucket, or two. A pair that meets in several buckets is counted in that
    with the smallest number."""
    group = rows[["bucket", "low", "high"]].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(axis=1)]))
    vectors = np.stack(rows["embedding"]).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = _close_pairs(unit, starts, np.diff(np.append(starts, len(rows))))

    bucket, part = group[:, 0], rows["part"].to_numpy()
    keys = np.stack(rows["buckets"]).reshape(len(rows), TABLES, -1)
    own = keys[:, :, 0]
    home = (own == bucket[:, None]).any(axis=1)
    meant = (home[a] | home[b]) & ((part[a] != part[b]) | (group[a, 1] == group[a, 2]))
    a, b = a[meant], b[meant]
    first = np.full(len(a), np.iinfo(np.int64).max)
    root = np.arange(len(rows))
    for table in range(TABLES):
        for x, y in ((a, b), (b, a)):
            met = (keys[y, table] == own[x, table][:, None]).any(axis=1)
            first = np.where(met, np.minimum(first, own[x, table]), first)
    while len(a) and (root[a] != root[b]).any():
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    copies, counted = rows["copies"].to_numpy(), first == bucket[a]
    links = (np.bincount(a[counted], copies[b[counted]], len(rows))
             + np.bincount(b[counted], copies[a[counted]], len(rows)))
    vector = rows["vector"].to_numpy()
    return pd.DataFrame({"vector": vector, "root": vector[root], "links": links.astype(np.int64)})[(links > 0) | (root != np.arange(len(rows)))]


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_compare`` of all groups of a sorted partition, many at once. A group
    that a batch may have cut waits for the next one."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        last = (rows[["bucket", "low", "high"]] == rows[["bucket", "low", "high"]].iloc[-1]).all(axis=1)
        waiting = rows[last]
        yield from _by_length(rows[~last])
    if waiting is not None:
        yield from _by_length(waiting)


def _by_length(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for _, same in rows.groupby(rows["embedding"].map(len)):
        yield _compare(same)


def _comparable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows of the same label
    with a cosine of 0.98 or more), ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is its own).

    Vectors without a label, and null, zero, empty or partly null or
    non-finite ones, link with nothing. Only vectors of one length link.
    Labels are whole numbers.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("embedding"))
    rows = rows.withColumn("vector", F.when(F.col("label").isNotNull() & _comparable(F.col("embedding")),
                                            F.xxhash64("label", "embedding")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.first("label").cast("long").alias("label"), F.first("embedding").alias("embedding"),
        F.min("id").cast("string").alias("id"), F.count("*").alias("copies"))
    schema = distinct.withColumn("buckets", F.array(F.lit(0).cast("long"))).schema
    # Ids pass as text, since pandas would read whole numbers with nulls as floats.
    hashed = materialize(distinct.mapInPandas(_hash_vectors, schema)
                         .withColumn("id", F.col("id").cast(vectors.schema[id_column].dataType)), "hashed-vectors")

    members = hashed.select("vector", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (members.join(shared, "bucket").withColumn("parts", parts)
              .withColumn("part", F.expr("cast(pmod(xxhash64(vector), parts) as int)"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    compared = (placed.select("vector", "bucket", "part", F.least("part", "with").alias("low"),
                              F.greatest("part", "with").alias("high"))
                .join(hashed.select("vector", "embedding", "copies", "buckets"), "vector"))
    group = ["bucket", "low", "high"]
    links = materialize(compared.repartition(*group).sortWithinPartitions(*group).mapInPandas(
        _compare_sorted, "vector long, root long, links long"), "vector-links")

    groups = connected_components(links.select(F.col("vector").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vector").agg(F.sum("links").alias("links"))
    found = (hashed.select("vector", "id", "copies").join(counts, "vector", "left")
             .join(groups.withColumnRenamed("node", "vector"), "vector", "left")
             .select("vector", "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "vector").alias("component")))
    named = found.groupBy("component").agg(F.min("id").alias("component_id"))
    result = rows.select("id", "vector").join(found.join(named, "component").drop("id"), "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
