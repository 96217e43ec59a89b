"""Licence notices in text, found by comparing it with licence templates.

Each line of a text, and each block of lines between those without a letter or
digit, is compared with every template by the Dice coefficient of their word pairs. Texts whose
sizes differ too much can't reach the least coefficient, so a template is
only counted against passages within its size bounds.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchbay.llm.license_texts import NAMES, NOTICES, PASSAGES

DICE = 0.8

#: What parts blocks: one or more lines without a letter or digit, such as the
#: bare comment signs between the paragraphs of a file's header.
BLANK_LINES = r"\n[^\p{L}\p{M}\p{N}]*\n"


def templates() -> list[tuple[str, str]]:
    """``(licence, text)`` of every template."""
    return ([(name, notice.format(called)) for name, called in NAMES.items() for notice in NOTICES]
            + [(name, text) for name, texts in PASSAGES.items() for text in texts])


def normalized(text: Column) -> Column:
    """Lower-case letters and digits with single spaces between words."""
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "), F.lit(" "))


def _template_pairs(docs: DataFrame, given: list[tuple[str, str]], dice: float) -> DataFrame:
    """A row for each word pair of each template, with the sizes that a
    passage may have. Templates come with the code, so the table is small."""
    import re

    rows = []
    for number, (name, text) in enumerate(given):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        size = len(words) - 1
        for pair, times in Counter(zip(words, words[1:])).items():
            rows.append((" ".join(pair), number, name, times, size, size * dice / (2 - dice), size * (2 - dice) / dice))
    return docs.sparkSession.createDataFrame(
        rows, "pair string, template int, license string, times long, template_size int, least double, most double")


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", dice: float = DICE,
                  given: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per passage that a template matches: the document's id, ``row``
    (its number), ``kind`` (``line`` or ``block``), ``passage`` (its number,
    from 0), ``license``, ``dice`` and ``licenses``.

    The most similar template counts. Licences share paragraphs: ``licenses``
    holds all those with an equally similar one, sorted, and ``license`` the first.
    A block of one line is only reported as a line. Null and empty texts
    match nothing. ``given`` replaces the templates with ``(licence, text)``.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                           F.col(text_column).alias("text"))
    parts = F.array(F.struct(F.lit("line").alias("kind"), F.split("text", "\n").alias("passages")),
                    F.struct(F.lit("block").alias("kind"),
                             F.split(F.concat(F.lit("\n"), "text", F.lit("\n")), BLANK_LINES).alias("passages")))
    passages = (numbered.select("row", "id", F.explode(parts).alias("part"))
                .select("row", "id", "part.kind", F.posexplode("part.passages").alias("passage", "text"))
                .where("kind = 'line' or contains(trim(both '\n' from text), '\n')"))
    words = passages.select("row", "id", "kind", "passage", F.split(normalized(F.col("text")), " ").alias("words"))
    pairs = (words.select("row", "id", "kind", "passage", "words", F.posexplode("words").alias("at", "word"))
             .select("row", "id", "kind", "passage", (F.size("words") - 1).alias("size"),
                     F.concat_ws(" ", "word", F.get("words", F.col("at") + 1)).alias("pair")))
    of_templates = F.broadcast(_template_pairs(docs, templates() if given is None else given, dice))
    common = (pairs.join(of_templates, "pair").where("size between least and most")
              .groupBy("row", "id", "kind", "passage", "size", "template", "license", "template_size", "pair", "times")
              .count()
              .groupBy("row", "id", "kind", "passage", "size", "template", "license", "template_size")
              .agg(F.sum(F.least("count", "times")).alias("common")))
    scored = common.withColumn("dice", 2 * F.col("common") / (F.col("size") + F.col("template_size")))
    # At most one entry for each template.
    matched = (scored.where(F.col("dice") >= dice).groupBy("row", "id", "kind", "passage")
               .agg(F.max("dice").alias("dice"), F.collect_set(F.struct("dice", "license")).alias("found")))
    best = F.filter("found", lambda one: one["dice"] == F.col("dice"))
    return (matched.withColumn("licenses", F.array_sort(F.array_distinct(F.transform(best, lambda one: one["license"]))))
            .select(F.col("id").alias(id_column), "row", "kind", "passage", F.get("licenses", F.lit(0)).alias("license"),
                    "dice", "licenses"))
