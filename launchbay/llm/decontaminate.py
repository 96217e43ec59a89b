"""Benchmark passages that occur in training documents.

Every run of 13 words of a benchmark item is a window. A positional inverted
index stores where the training documents hold the benchmark's terms. A
window is searched by the posting lists of its two rarest terms, each moved
back by the term's place in the window: where both lists hold the same start,
the whole phrase is compared. Where they only come close, the words around are
compared without their order, which finds edited passages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.llm.rows import ascii_lower, number_rows
from launchbay.session import broadcast_below, materialize, temporary_tables

WINDOW_WORDS = 13
#: ASCII characters that no word holds; all others are part of one.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows searched in one pass over the tokens, which bounds the broadcast.
WINDOWS_PER_PASS = 500_000
NEAR_SHARE = 0.8
NEAR_SLACK = 4


def tokenized(text: Column) -> Column:
    """The text's words, lower-cased from A to Z, with single spaces."""
    return F.btrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), BREAKS, " "), F.lit(" "))


def _words(tokens: Column) -> Column:
    return F.when(tokens == "", F.array().cast("array<string>")).otherwise(F.split(tokens, " "))


def windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
            size: int = WINDOW_WORDS) -> DataFrame:
    """``(item, phrase)``: each distinct window of each item; an item with
    fewer words, but not none, is one window."""
    items = benchmark.select(F.col(id_column).alias("item"), _words(tokenized(F.col(text_column))).alias("words"))
    return (items.where(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1)))
                    .alias("start"))
            .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("phrase")).distinct())


def positional_index(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Store the postings ``(term, row, pos)`` of ``terms(term)``, each once, in
    ``tokens(row, tokens)``; positions count words from 0."""
    words = tokens.select("row", F.posexplode(F.split("tokens", " ")).alias("pos", "term"))
    return materialize(words.join(broadcast_below(terms), "term").select("term", "row", "pos"), "postings")


def _anchored(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Each window with the two rarest of its terms that documents hold, and
    their places. Windows without any such term are left out."""
    terms = phrases.select("window", "phrase", F.posexplode("phrase").alias("at", "term"))
    ranked = terms.join(index.groupBy("term").count(), "term").withColumn("rank", F.row_number().over(
        Window.partitionBy("window").orderBy("count", "term", "at")))
    return ranked.where("rank <= 2").groupBy("window", "phrase").agg(
        F.max(F.when(F.col("rank") == 1, F.col("term"))).alias("term"),
        F.max(F.when(F.col("rank") == 1, F.col("at"))).alias("at"),
        F.max(F.when(F.col("rank") == 2, F.col("term"))).alias("next_term"),
        F.max(F.when(F.col("rank") == 2, F.col("at"))).alias("next_at"))


def _starts(index: DataFrame, anchored: DataFrame, longest: int) -> DataFrame:
    """``(row, window, start)``: where a window's rarest term puts its start,
    and the second rarest, if there is one, occurs nearby."""
    def moved(term: str, at: str, enough: Column) -> DataFrame:
        lists = anchored.select("window", F.col(term).alias("term"), F.col(at).alias("at"), enough.alias("enough"))
        return index.join(F.broadcast(lists), "term").select(
            "row", "window", (F.col("pos") - F.col("at")).alias("start"), F.lit(term == "term").alias("rarest"), "enough")

    both = moved("term", "at", F.col("next_term").isNull()).unionByName(moved("next_term", "next_at", F.lit(True)))
    reach = longest + NEAR_SLACK
    nearby = Window.partitionBy("row", "window").orderBy("start").rangeBetween(-reach, reach)
    return both.withColumn("met", F.max("enough").over(nearby)).where("rarest and met").select("row", "window", "start")


def matches(tokens: DataFrame, phrases: DataFrame, longest: int = WINDOW_WORDS) -> DataFrame:
    """``(row, window, start, length, exact)``: where windows occur.

    ``tokens(row, tokens)`` is a stored table of training texts as
    ``tokenized`` gives them; ``phrases(window, phrase)`` holds each window
    once, under a number, with ``longest`` words at most. All exact matches are
    found. The others hold at least 80% of a window's distinct words within
    four words of it, its rarest one at its place.
    """
    terms = materialize(phrases.select(F.explode("phrase").alias("term")).distinct(), "benchmark-terms")
    index = positional_index(tokens, terms)
    anchored = materialize(_anchored(phrases, index), "anchored-windows")
    passes = max(1, math.ceil(phrases.count() / WINDOWS_PER_PASS))
    found = None
    for part in range(passes):
        # At most WINDOWS_PER_PASS windows of 13 words each.
        some = anchored.where(F.col("window") % passes == part)
        starts = materialize(_starts(index, some, longest), "starts")
        rows = broadcast_below(materialize(starts.select("row").distinct(), "searched-rows"))
        words = tokens.join(rows, "row", "left_semi").select("row", F.split("tokens", " ").alias("words"))
        start, length = F.col("start"), F.size("phrase")
        exact = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase"))
        around = F.slice("words", F.greatest(start - NEAR_SLACK, F.lit(0)) + 1, length + 2 * NEAR_SLACK)
        near = (F.array_contains(around, F.col("next_term"))
                & (F.size(F.array_intersect("phrase", around)) >= NEAR_SHARE * F.size(F.array_distinct("phrase"))))
        hits = (words.join(broadcast_below(starts), "row").join(F.broadcast(some), "window").where(exact | near)
                .select("row", "window", "start", length.alias("length"), exact.alias("exact")))
        found = hits if found is None else found.unionByName(hits)
    return found


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["words"] + new).alias("words"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["words"])


def _hits(tokens: DataFrame, benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """``(row, n_hit, items, near_items)`` for the rows that windows occur in."""
    named = materialize(windows(benchmark, item_column, text_column), "windows")
    phrases = materialize(named.select("phrase").distinct().select(
        F.monotonically_increasing_id().alias("window"), "phrase"), "phrases")
    names = materialize(named.join(phrases, "phrase").select("window", F.col("item").cast("string").alias("item")), "window-items")
    found = materialize(matches(tokens, phrases), "matches")
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans = found.where("exact").groupBy("row").agg(F.collect_set(span).alias("spans"))
    items = (found.groupBy("row", "window").agg(F.max("exact").alias("exact")).join(broadcast_below(names), "window")
             .groupBy("row", "item").agg(F.max("exact").alias("exact"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
                                 F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("item")))).alias("near_items")))
    return items.join(spans, "row", "left").select(
        "row", F.coalesce(_covered(F.col("spans")), F.lit(0).cast("long")).alias("n_hit"), "items", "near_items")


def _n_words(tokens: Column) -> Column:
    return F.when(tokens == "", 0).otherwise(F.size(F.split(tokens, " "))).cast("long")


CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` (words
    inside exact matches), ``items`` (ids with exact matches, as sorted
    strings), ``near_items`` (ids with near ones only) and ``contaminated``:
    one word at least, and a twentieth of all, is hit.

    Null texts have no words. Items with a null id are matched but not
    named. Repeated rows are each reported; no benchmark means no hits.
    """
    stored = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        tokenized(F.col(text_column)).alias("tokens")), "tokens")
    with temporary_tables(docs.sparkSession):
        hits = materialize(_hits(stored, benchmark, item_column, item_text_column), "hit-rows", lasting=True)
    none = F.array().cast("array<string>")
    return (stored.select("row", "id", _n_words(F.col("tokens")).alias("n_words")).join(hits, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
            .withColumn("contaminated", F.expr(CONTAMINATED)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that ``contamination`` calls contaminated."""
    stored = number_rows(docs)
    with temporary_tables(docs.sparkSession):
        tokens = materialize(stored.select("row", tokenized(F.col(f"rec.`{text_column}`")).alias("tokens")), "tokens")
        hit = materialize(_hits(tokens, benchmark, item_column, item_text_column).select("row", "n_hit"), "hit-rows")
        judged = tokens.join(broadcast_below(hit), "row").withColumn("n_words", _n_words(F.col("tokens")))
        contaminated = materialize(judged.where(CONTAMINATED).select("row"), "contaminated-rows", lasting=True)
    return stored.join(broadcast_below(contaminated), "row", "left_anti").select("rec.*")
