"""How the filters of a corpus interact, for every order of applying them.

Whether a document fails a filter doesn't depend on the order; who removes it
does. So documents are counted by the set of filters that they fail, and each
set is played through all orders of the filters. The counts of all sets then
add up, step by step, to what each filter removes, repeats and costs there.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.session import materialize

#: Filters by letter; the bit of each in a set is its place here.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
REPEATED = 1 << FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_SPACE = " \t\n\x0b\f\r"


def failed_filters(text: Column) -> Column:
    """The set of text filters that a text fails, null counting as empty.

    A: it has under 50 words. B: under 65% of its words are different. C: over
    5% of its characters are capitals A to Z. D: it has one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(_SPACE))
    words, none = F.split(bare, r"[ \t-\r]+"), (bare == "").cast("int")
    n_words, n_different = F.size(words) - none, F.size(F.array_distinct(words)) - none
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n_words < 50, 100 * n_different < 65 * n_words, 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((fail.cast("int") * (1 << bit) for bit, fail in enumerate(fails)), F.lit(0))


def _sets(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, part_column: str) -> DataFrame:
    """``(part, fails, docs, good, toxic)``: documents by part and failed filters."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    judged = materialize(docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        failed_filters(text).alias("fails"), F.sha2(text, 256).alias("digest")), "judged-documents")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"))
    labelled = materialize(judged.join(known, "id", "left").select(
        "id", "part", "fails", "digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]), "labelled-documents")
    first = labelled.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "part", "fails", "good", "toxic")).alias("first")).select("first.*")
    # All count as repeated texts, then the first of each text is moved.
    cell = lambda rows, times, repeated: rows.select(
        "part", (F.col("fails") + repeated).alias("fails"), F.lit(times).alias("docs"),
        (F.col("good") * times).alias("good"), (F.col("toxic") * times).alias("toxic"))
    counted = [cell(labelled, 1, REPEATED), cell(first, -1, REPEATED), cell(first, 1, 0)]
    return counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy("part", "fails").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("docs", "good", "toxic")])


def _played() -> Column:
    """One struct of counts for each step of each order, one order after the
    other, for the documents that fail the filters of ``fails``."""
    fails, zero = F.col("fails"), F.lit(0).cast("long")
    when = lambda condition, count: F.when(condition, F.col(count)).otherwise(zero)

    def step(state: Column, bit: Column) -> Column:
        failing, gone = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(state["applied"]) != 0
        counts = F.struct(
            when(~failing & ~gone, "docs").alias("kept"), when(failing & ~gone, "docs").alias("removed"),
            when(failing & gone, "docs").alias("redundant"), when(fails == bit, "docs").alias("unique_fails"),
            when(failing & ~gone, "good").alias("good_lost"), when(failing & ~gone, "toxic").alias("toxic_lost"))
        return F.struct(state["applied"].bitwiseOR(bit).alias("applied"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(letter)) for letter in order]) for order in ORDERS])
    none = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>")
    start = F.struct(F.lit(0).alias("applied"), none.alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          part_column: str = "source") -> DataFrame:
    """For each part of the documents, each order of the filters and each step
    of it: documents ``kept`` after it, ``removed`` by it, failing it but gone
    already (``redundant``), failing it alone (``unique_fails``), removed
    though ``labels(doc_id, quality, toxic)`` calls them good or toxic, and
    ``shapley``: what the step's filter removes in all orders together.

    The filters are those of ``failed_filters`` and E, which fails every
    document but the first of those with one text, by id; null ids come last.
    Null texts are empty texts, and a null part is the part named by the empty
    text. A document is good or toxic if any label of its id says so. Every
    step has a row, also if all its counts are zero. No documents give no rows.
    """
    steps = len(FILTERS)
    sets = materialize(_sets(docs, labels, id_column, text_column, part_column), "failed-sets")
    added = (sets.select("part", F.posexplode(_played()).alias("place", "counts")).groupBy("part", "place")
             .agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS]))
    order = F.get(F.array(*map(F.lit, ORDERS)), F.floor(F.col("place") / steps).cast("int"))
    named = added.select("part", order.alias("filter_order"), (F.col("place") % steps + 1).cast("int").alias("step"), *COUNTS)
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
