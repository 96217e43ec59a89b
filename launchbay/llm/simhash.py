"""Near-duplicate documents: SimHash fingerprints at most two bits apart.

Links are found on a grid. A fingerprint is cut into 16 segments of four
bits, and its point is the number of ones in each. Flipping a bit moves a
point by one step, so two fingerprints never differ in fewer bits than
their points' Manhattan distance. Fingerprints within two bits therefore
share a grid cell within one step of both. Only in cells that several
fingerprints reach are bits compared: two fingerprints differ in at most
two bits exactly if some 64-bit value differs from each in at most one. All
that meet at such a value link with the smallest of them, so a large group
of near copies costs rows in proportion to its size, not to its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.llm.graph import connected_components
from launchbay.llm.rows import ascii_lower, majority_fingerprint, number_rows
from launchbay.session import broadcast_below, materialize, temporary_tables

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 3


def fingerprints(docs: DataFrame, text: Column, *keys: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(*keys, fingerprint)``: one 64-bit SimHash per key of ``docs``.

    Words are lower-cased (A to Z) runs without white space. Shingles count
    as often as they occur; a shorter text is one shingle, and a null text or
    one without words has fingerprint 0.
    """
    words = docs.select(*keys, F.split(F.btrim(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE)),
                                       r"[\x20\x09-\x0D]+").alias("words"))
    at = words.select(*keys, "words", F.posexplode("words").alias("pos", "word"))
    at = at.where((F.col("pos") == 0) | (F.col("pos") <= F.size("words") - shingle_words))
    shingle = F.concat_ws(" ", "word", *[F.get("words", F.col("pos") + i) for i in range(1, shingle_words)])
    return majority_fingerprint(
        at.select(*keys, F.when(F.col("word") != "", F.xxhash64(shingle)).alias("hash")), *keys)


def _ones_by_segment(bits: Column) -> Column:
    """16 counts of ones, each in the four bits that it counts."""

    def half(x: Column) -> Column:
        pairs = x.bitwiseAND(F.lit(0x55555555)) + F.shiftright(x, 1).bitwiseAND(F.lit(0x55555555))
        return pairs.bitwiseAND(F.lit(0x33333333)) + F.shiftright(pairs, 2).bitwiseAND(F.lit(0x33333333))

    return F.shiftleft(half(F.shiftrightunsigned(bits, 32)), 32).bitwiseOR(
        half(bits.bitwiseAND(F.lit(0xFFFFFFFF))))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all pairs of
    ``distinct(fingerprint)`` that differ in one or two bits."""
    points = distinct.select("fingerprint", _ones_by_segment(F.col("fingerprint")).alias("point"))
    steps = F.array(*[F.struct(F.lit(segment).alias("segment"), F.lit(step).alias("step"))
                      for segment, step in [(0, 0)] + [(s, d) for s in range(16) for d in (1, -1)]])
    reach = points.select("fingerprint", "point", F.explode(steps).alias("to")).select("fingerprint", "point", "to.*")
    ones = F.call_function("shiftrightunsigned", "point", F.col("segment") * 4).bitwiseAND(F.lit(15))
    # A step touches one segment's count alone, which stays between 0 and 4.
    changed = F.call_function("shiftleft", (ones + F.col("step")).bitwiseXOR(ones), F.col("segment") * 4)
    reach = (reach.where((ones + F.col("step")).between(0, 4))
             .select("fingerprint", "segment", "step", F.col("point").bitwiseXOR(changed).alias("cell")))
    shared = (reach.withColumn("met", F.count("*").over(Window.partitionBy("cell")))
              .where("met > 1").drop("met", "cell"))
    flips = F.when(F.col("step") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array(
        *[F.call_function("shiftleft", F.lit(1 << bit).cast("long"), F.col("segment") * 4) for bit in range(4)]))
    values = shared.select("fingerprint", "step", F.explode(flips).alias("flip")).where(
        (F.col("step") == 0)
        | ((F.col("fingerprint").bitwiseAND(F.col("flip")) == 0) == (F.col("step") == 1)))
    return (values.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
            .withColumn("first", F.min("fingerprint").over(Window.partitionBy("value")))
            .where("fingerprint <> first")
            .select(F.col("fingerprint").alias("a"), F.col("first").alias("b")).distinct())


def near_duplicates(prints: DataFrame) -> DataFrame:
    """``(fingerprint, component)`` for each distinct value in ``prints``:
    the smallest fingerprint reachable by steps of at most two bits."""
    distinct = materialize(prints.select("fingerprint").distinct(), "fingerprints")
    linked = connected_components(close_fingerprints(distinct))
    return distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def group_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group; null if the
    group has no other. Repeated rows are returned as often as they occur.
    """
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"))
    prints = materialize(fingerprints(keyed, F.col("text"), "row", "id"), "document-fingerprints")
    groups = near_duplicates(prints)
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).join(groups, "fingerprint")
    named = groups.join(smallest.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group: that with the smallest id, null
    ids last. Documents without words form one group."""
    stored = number_rows(docs)
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    with temporary_tables(docs.sparkSession):
        prints = materialize(fingerprints(stored.withColumn("id", F.col(f"rec.`{id_column}`")),
                                          F.col(f"rec.`{text_column}`"), "row", "id"), "document-fingerprints")
        first = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
        kept = first.join(near_duplicates(prints), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
        others = materialize(prints.select("row").join(kept.select(F.col("first.row").alias("row")), "row", "left_anti"),
                             "near-duplicates", lasting=True)
    return stored.join(broadcast_below(others), "row", "left_anti").select("rec.*")
