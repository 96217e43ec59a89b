"""Quality by importance resampling towards text that was labelled good.

Two generative models of hashed words and word pairs are fitted: one on the
labelled good documents, one on all of them. A document's importance weight
is the ratio of the two probabilities for 100 features like its own, so that
long documents weigh no more or less than short ones. Words and pairs that
labels tie to toxic documents lower the weight by the worst passage alone, so
that the length of the rest doesn't matter. Gumbel noise on the
logarithms makes taking the k largest the same as drawing k documents by
weight, without replacement.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.session import broadcast_below, materialize

BUCKETS = 1 << 13
#: Features of weight zero that each bucket and each document has besides its
#: own, so that little text decides little.
PRIOR = 20
#: A document that all text makes e^15 times likelier than good text does has
#: even odds of being drawn.
EVEN_LOG_WEIGHT = -15.0
#: Many, so that a toxic word seldom shares its bucket with an ordinary one.
TOXIC_BUCKETS = 1 << 21
#: The likelihood ratio statistic from which a feature counts as toxic; chance
#: gives one in some ten million features as much.
SIGNIFICANT = 30.0
#: Tokens of a passage, and how often its log ratio is taken off the weight.
PASSAGE, TOXIC_STRENGTH = 30, 5.0
CACHED_TOKENS = 200_000
REPEATED = 1

_tokens = re.compile(r"\w+|[^\w\s]+").findall


class _Hashes(dict):
    def __missing__(self, token: str) -> int:
        self[token] = value = zlib.crc32(token.encode("utf-8", "surrogatepass")) + 2
        return value


def features(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """24-bit hashes of a text's tokens, then of its pairs of neighbours. Case
    counts, and a token right after itself is read as a repetition."""
    if len(hashes) > CACHED_TOKENS:
        hashes.clear()
    words = np.fromiter(map(hashes.__getitem__, _tokens(text or "")), np.uint64)
    words[1:][words[1:] == words[:-1]] = REPEATED
    pairs = words[:-1] * np.uint64(0x100000001B3) + words[1:]
    mixed = np.concatenate([words, pairs]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40)).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, all_text, good = _Hashes(), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, is_good in zip(batch["text"], batch["good"]):
            counts = np.bincount(features(text, hashes) % BUCKETS, minlength=BUCKETS)
            all_text += counts
            if is_good:
                good += counts
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "all_text": all_text, "good": good})


def fit(docs: DataFrame, good_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """The log ratio of each bucket's share in good text and in all text.

    ``good_ids(id)`` names the good documents, each once. All zero if none
    of them has a token.
    """
    marked = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(broadcast_below(good_ids.select("id", F.lit(True).alias("good"))), "id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    sums = (marked.mapInPandas(_count, "bucket int, all_text long, good long")
            .groupBy("bucket").agg(F.sum("all_text").alias("all_text"), F.sum("good").alias("good"))).toPandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"]] = sums["good"], sums["all_text"]
    if not counts[0].any():
        return np.zeros(BUCKETS)
    expected = counts[1] * (counts[0].sum() / counts[1].sum())
    return np.log((counts[0] + PRIOR) / (expected + PRIOR))


def _count_toxic(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, counts = _Hashes(), np.zeros((2, TOXIC_BUCKETS), np.int32)
    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["toxic"]):
            counts[int(is_toxic), np.unique(features(text, hashes) % TOXIC_BUCKETS)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "other": counts[0, seen], "toxic": counts[1, seen]})


def fit_toxic(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> pd.Series:
    """The log ratio of toxic to other labelled documents with a feature, by
    bucket, for those that are significantly more frequent in toxic ones.

    ``labels(id, toxic)`` has each labelled document once.
    """
    marked = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
              .join(broadcast_below(labels), "id").select("text", "toxic"))
    totals = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    toxic_docs, other_docs = totals.get(True, 0), totals.get(False, 0)
    if not toxic_docs or not other_docs:
        return pd.Series(dtype=float)
    share = toxic_docs / (toxic_docs + other_docs)
    toxic, both = F.col("toxic"), F.col("toxic") + F.col("other")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    statistic = 2 * (part(toxic, both * share) + part(F.col("other"), both * (1 - share)))
    found = (marked.mapInPandas(_count_toxic, "bucket int, other int, toxic int").groupBy("bucket")
             .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .where((toxic > both * share) & (statistic >= SIGNIFICANT))).toPandas()
    ratios = np.log((found["toxic"] + 0.5) / toxic_docs) - np.log((found["other"] + 0.5) / other_docs)
    return pd.Series(ratios.to_numpy(float), found["bucket"].to_numpy(int))


def _worst_passage(ratios: np.ndarray) -> float:
    """The largest sum within a passage, from the ratios of ``features``."""
    if not ratios.any():
        return 0.0
    tokens = (len(ratios) + 1) // 2
    own = ratios[:tokens].copy()
    own[1:] += ratios[tokens:]
    sums = np.concatenate([[0.0], np.cumsum(own)])
    length = min(PASSAGE, tokens)
    return float((sums[length:] - sums[:-length]).max())


def log_weight(text: Column, ratios: np.ndarray, toxic: pd.Series) -> Column:
    """The logarithm of a text's importance weight; 0 without tokens."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, toxic_ratios = _Hashes(), np.zeros(TOXIC_BUCKETS)
        toxic_ratios[toxic.index.to_numpy(int)] = toxic

        def weight(text: str | None) -> float:
            own = features(text, hashes)
            likeness = 100 * float(ratios[own % BUCKETS].sum()) / (len(own) + PRIOR)
            return likeness - TOXIC_STRENGTH * _worst_passage(toxic_ratios[own % TOXIC_BUCKETS])

        for batch in batches:
            yield pd.Series([weight(text) for text in batch], dtype=float)

    return weigh(text)


def gumbel(seed: int, *of: Column) -> Column:
    """Standard Gumbel noise that depends on the seed and the values only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest of ``keys(key)``, which has k rows or more.

    Counts keys in 1,000 ranges, then in 1,000 parts of the right one, until
    one value is left; no task sorts or holds them all.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        width = (high - low) / 1000
        part = F.least(F.lit(999), F.floor((F.col("key") - low) / width)) if width > 0 else F.lit(0)
        parts = (keys.where(F.col("key").between(low, high)).groupBy(part.alias("part"))
                 .agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
                 .orderBy(F.desc("part")).collect())
        for found in parts:
            if k <= found["n"]:
                break
            k -= found["n"]
        if (low, high) == (found["low"], found["high"]):
            return high if k == 1 else low
        low, high = found["low"], found["high"]
    return low


def _weighed(docs: DataFrame, labels: DataFrame, seed: int, id_column: str, text_column: str) -> DataFrame:
    """``docs`` as ``rec`` with ``log_weight`` and ``key``."""
    good = materialize(labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.min(F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))).alias("good"))
        .where("good and id is not null").select("id"), "good-documents")
    ratios = fit(docs, good, id_column, text_column)
    known = materialize(labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").alias("id"))
                        .agg(F.max(F.col("toxic") == 1).alias("toxic")), "toxic-labels")
    toxic = fit_toxic(docs, known, id_column, text_column)
    text = F.col(text_column)
    weighed = docs.select(F.struct("*").alias("rec"), log_weight(text, ratios, toxic).alias("log_weight"),
                          gumbel(seed, F.col(id_column), text).alias("noise"))
    return weighed.select("rec", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key"))


def _kept(keys: DataFrame, k: int | None) -> Column:
    """Whether a key is among the k largest of the stored ``keys``."""
    if k is None:
        odds = F.exp(F.least(F.col("log_weight") - EVEN_LOG_WEIGHT, F.lit(40.0)))
        k = round(keys.agg(F.sum(odds / (odds + 1))).first()[0] or 0)
    if k >= keys.count():
        return F.lit(True)
    return F.col("key") >= (kth_largest(keys, k) if k > 0 else float("inf"))


def sample_ids(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """As ``resample``, with the document's id alone in place of ``rec``. Each
    text is weighed once."""
    keys = materialize(_weighed(docs.select(id_column, text_column), labels, seed, id_column, text_column)
                       .select(F.col(f"rec.`{id_column}`").alias(id_column), "log_weight", "key"), "weights")
    return keys.withColumn("kept", _kept(keys, k))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``rec``, with ``log_weight``, ``key`` (that
    with Gumbel noise) and ``kept``: whether its key is among the k largest.

    Good text is what ``labels(doc_id, quality, toxic)`` calls quality 1 and
    not toxic, in every row of that id. ``k`` defaults to the number that would
    be kept on average if each document were drawn alone, with even odds at a
    log weight of -15. Clean text lies far above and stays; text unlike any
    good text and toxic text go; between them, chance decides by weight.
    Documents are toxic that any row of their id calls so. Equal rows have
    equal keys, and all that tie for the last place are kept. Null texts weigh
    as much as empty ones. Without labels, all documents weigh the same.
    """
    keyed = _weighed(docs, labels, seed, id_column, text_column)
    # Weights depend on a row's values alone, so they are the same when the
    # result is read; storing them alone takes far less room than the texts.
    return keyed.withColumn("kept", _kept(materialize(keyed.select("log_weight", "key"), "weights"), k))
