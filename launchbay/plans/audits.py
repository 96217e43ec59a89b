"""Data-quality audits of the raw tables.

They answer, before the model is trained: which raw texts clean to what,
how many values fail to clean, which keys repeat, where the busy keys are,
and where the joins lose or multiply rows. Each audit aggregates first and
joins only aggregated tables, so no join fan-out is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchbay.functions.cleaning import (
    clean_flag,
    clean_money,
    clean_percentage,
    flag_is_unusual,
)
from launchbay.operators.sketches import distinct_and_overlap, heavy_hitters
from launchbay.plans.prepare import (
    COMPANY_COLUMNS,
    REVIEW_COLUMNS,
    SHUTTLE_COLUMNS,
    no_nulls,
    preprocess_companies,
    preprocess_shuttles,
)


def _stack(pairs: list[tuple[str, Column]], names=("column_name", "raw_value")) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(label).alias(names[0]), value.alias(names[1])) for label, value in pairs]))


def clean_flag_values(companies: DataFrame, shuttles: DataFrame) -> DataFrame:
    """Every distinct raw flag text per flag column, its boolean and row count."""
    company_flags = companies.select(_stack([
        ("companies.iata_approved", F.col("iata_approved"))]))
    shuttle_flags = shuttles.select(_stack([
        ("shuttles.d_check_complete", F.col("d_check_complete")),
        ("shuttles.moon_clearance_complete", F.col("moon_clearance_complete"))]))
    return (company_flags.unionByName(shuttle_flags)
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw_value", clean_flag("raw_value").alias("flag"), "rows"))


def clean_percentage_values(companies: DataFrame) -> DataFrame:
    """Every distinct raw ``company_rating`` text, its fraction and row count."""
    return (companies.groupBy(F.col("company_rating").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_value", clean_percentage("raw_value").alias("value"), "rows"))


def clean_money_values(shuttles: DataFrame) -> DataFrame:
    """Every distinct raw ``price`` text, its number and row count."""
    return (shuttles.groupBy(F.col("price").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_value", clean_money("raw_value").alias("value"), "rows"))


def clean_money_all_separators(shuttles: DataFrame) -> DataFrame:
    """Per shuttles row: ``id``, raw ``price`` and the price read with every
    thousands separator removed."""
    return shuttles.select("id", "price",
                           clean_money("price", all_separators=True).alias("value"))


def raw_input_validation(companies: DataFrame, shuttles: DataFrame) -> DataFrame:
    """Per cleaned raw column: all rows, null texts, and texts that fail.

    For a flag, texts other than exactly ``t`` or ``f`` count as failing,
    although cleaning reads them as false.
    """
    def stats(label: str, c: str, failed: Column):
        return (F.count(F.lit(1)).alias(f"{label}_rows"),
                F.count_if(F.col(c).isNull()).alias(f"{label}_null"),
                F.count_if(F.col(c).isNotNull() & failed).alias(f"{label}_bad"))

    def layout(table: str, labels: list[tuple[str, str]]) -> Column:
        return F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{lab}_rows").alias("rows"), F.col(f"{lab}_null").alias("null_raw"),
                     F.col(f"{lab}_bad").alias("unparsed"))
            for lab, c in labels]))

    comp = companies.agg(
        *stats("rating", "company_rating", clean_percentage("company_rating").isNull()),
        *stats("iata", "iata_approved", flag_is_unusual("iata_approved")))
    shut = shuttles.agg(
        *stats("dcheck", "d_check_complete", flag_is_unusual("d_check_complete")),
        *stats("moon", "moon_clearance_complete", flag_is_unusual("moon_clearance_complete")),
        *stats("price", "price", clean_money("price").isNull()))
    return (comp.select(layout("companies", [("rating", "company_rating"),
                                             ("iata", "iata_approved")]))
            .unionByName(shut.select(layout("shuttles", [
                ("dcheck", "d_check_complete"),
                ("moon", "moon_clearance_complete"),
                ("price", "price")]))))


def unparseable_companies(companies: DataFrame) -> DataFrame:
    """Companies rows whose rating text is present but does not clean."""
    r = F.col("company_rating")
    return companies.filter(r.isNotNull() & clean_percentage(r).isNull())


def unparseable_shuttles(shuttles: DataFrame) -> DataFrame:
    """Shuttles rows whose price text is present but does not clean."""
    p = F.col("price")
    return shuttles.filter(p.isNotNull() & clean_money(p).isNull())


def unparseable_values(companies: DataFrame, shuttles: DataFrame) -> DataFrame:
    """Per failing raw text: rows holding it and the sorted distinct ids.

    Ids are de-duplicated in a first aggregation (spread over many tasks by
    the full key) before each text's list is assembled, so repeated rows
    never travel twice.
    """
    bad = (unparseable_companies(companies)
           .select(F.lit("company_rating").alias("column_name"),
                   F.col("company_rating").alias("raw_value"), "id")
           .unionByName(unparseable_shuttles(shuttles)
                        .select(F.lit("price").alias("column_name"),
                                F.col("price").alias("raw_value"), "id")))
    per_id = bad.groupBy("column_name", "raw_value", "id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("column_name", "raw_value")
            .agg(F.sum("n").alias("rows"),
                 F.sort_array(F.collect_list("id")).alias("ids")))


def duplicate_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Non-null keys on two or more rows, with the number of different rows.

    Exact copies collapse in the first (map-side combined) aggregation, so
    a key repeated on a third of the table still costs one row per variant.
    """
    variants = (df.filter(F.col(key).isNotNull())
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return (variants.groupBy(key)
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"),
                    "rows", "distinct_rows"))


def duplicate_key_report(companies: DataFrame, shuttles: DataFrame) -> DataFrame:
    return duplicate_keys(companies, "companies").unionByName(duplicate_keys(shuttles, "shuttles"))


def review_counts(reviews: DataFrame, with_complete: bool = False) -> DataFrame:
    """Reviews per non-null ``shuttle_id``; with ``with_complete`` also the
    rows without a null (``complete_reviews``), from the same aggregation."""
    aggs = [F.count(F.lit(1)).alias("reviews")]
    if with_complete:
        aggs.append(F.count_if(no_nulls(REVIEW_COLUMNS)).alias("complete_reviews"))
    return reviews.filter(F.col("shuttle_id").isNotNull()).groupBy("shuttle_id").agg(*aggs)


def review_fanout_by_shuttle(shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewed shuttle id: reviews, matching shuttle rows, join rows."""
    listed = (shuttles.filter(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("shuttle_id"))
              .agg(F.count(F.lit(1)).alias("shuttle_rows")))
    return (review_counts(reviews).join(listed, "shuttle_id", "left")
            .select("shuttle_id", "reviews",
                    F.coalesce(F.col("shuttle_rows"), F.lit(0)).cast("long").alias("shuttle_rows"))
            .withColumn("join_rows", F.col("reviews") * F.col("shuttle_rows")))


def join_loss_report(companies: DataFrame, shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Row counts at each stage of building the model input table.

    Join sizes are sums of products of per-key counts, so the multiplied
    rows are counted without being produced. Reviews are aggregated once
    per ``shuttle_id`` (the null key included, which gives the null-key
    count); every stage is an aggregate of that table or of the raw
    tables, and the result is one lazy plan of one-row aggregates.
    """
    per_review_key = reviews.groupBy("shuttle_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(no_nulls(REVIEW_COLUMNS)).alias("reviews_complete"))
    keyed = per_review_key.filter(F.col("shuttle_id").isNotNull())

    comp_counts = (preprocess_companies(companies).filter(F.col("id").isNotNull())
                   .groupBy(F.col("id").alias("company_id"))
                   .agg(F.count(F.lit(1)).alias("companies"),
                        F.count_if(no_nulls(COMPANY_COLUMNS)).alias("companies_complete")))
    shut = preprocess_shuttles(shuttles).select(
        F.col("id").alias("shuttle_id"), "company_id",
        no_nulls(SHUTTLE_COLUMNS).alias("_complete"))
    per_shuttle = (shut.filter(F.col("shuttle_id").isNotNull())
                   .join(keyed, "shuttle_id")
                   .join(comp_counts, "company_id", "left"))
    zero = F.lit(0).cast("long")
    joined = per_shuttle.agg(
        F.sum("reviews").alias("shuttles_reviews"),
        F.sum(F.col("reviews") * F.coalesce(F.col("companies"), zero)).alias("with_companies"),
        F.sum(F.when(F.col("_complete"),
                     F.col("reviews_complete") * F.coalesce(F.col("companies_complete"), zero))
              ).alias("complete"))

    listed_ids = shuttles.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("shuttle_id")).distinct()
    orphans = keyed.join(listed_ids, "shuttle_id", "left_anti").agg(
        F.sum("reviews").alias("orphan_reviews"))
    raw_reviews = per_review_key.agg(
        F.sum("reviews").alias("reviews"),
        F.sum(F.when(F.col("shuttle_id").isNull(), F.col("reviews"))).alias("null_key_reviews"))

    def stages(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("stage"),
                     F.coalesce(F.col(n), zero).cast("long").alias("rows")) for n in names])))

    return (stages(companies.agg(F.count(F.lit(1)).alias("companies")), ["companies"])
            .unionByName(stages(shuttles.agg(F.count(F.lit(1)).alias("shuttles")), ["shuttles"]))
            .unionByName(stages(raw_reviews.select("reviews"), ["reviews"]))
            .unionByName(stages(joined, ["shuttles_reviews", "with_companies", "complete"]))
            .unionByName(stages(orphans, ["orphan_reviews"]))
            .unionByName(stages(raw_reviews.select("null_key_reviews"), ["null_key_reviews"])))


def approx_review_heavy_hitters(reviews: DataFrame, min_share: float = 0.01,
                                error_share: float = 0.001) -> DataFrame:
    """Shuttles receiving at least ``min_share`` of the reviews, estimated
    with a bounded sketch: ``shuttle_id, reviews, share``."""
    return (heavy_hitters(reviews, "shuttle_id", min_share, error_share)
            .select(F.col("key").alias("shuttle_id"), F.col("estimate").alias("reviews"),
                    "share"))


def approx_distinct_reviewed_shuttles(shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewed shuttle ids and how many are listed."""
    est = distinct_and_overlap(reviews, "shuttle_id", shuttles, "id")
    return est.select(F.col("distinct").alias("reviewed"), F.col("overlap").alias("matched"))


def company_coverage(companies: DataFrame, shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per company key, how its listings reach the model input table.

    One row per non-null company id found in ``companies`` or in
    ``shuttles.company_id``: the company rows and complete (cleaned, no
    null) company rows, the shuttle rows listing it, those with a price
    that cleans, those that are complete, those with at least one review,
    and the model input rows the company ends up with. A company whose
    listings drop to zero model rows shows at which step they were lost.

    Reviews are first reduced to per-shuttle counts (partial aggregation
    on every task, so a busy shuttle costs one row per task), and model
    rows are sums of products of those counts: no join rows are produced.
    """
    clean_comp = preprocess_companies(companies).filter(F.col("id").isNotNull())
    per_company = (clean_comp.groupBy(F.col("id").alias("company_id"))
                   .agg(F.count(F.lit(1)).alias("company_rows"),
                        F.count_if(no_nulls(COMPANY_COLUMNS)).alias("complete_company_rows")))

    rev = review_counts(reviews, with_complete=True)
    listed = (preprocess_shuttles(shuttles).filter(F.col("company_id").isNotNull())
              .select(F.col("id").alias("shuttle_id"), "company_id",
                      F.col("price").isNotNull().alias("_priced"),
                      (F.col("id").isNotNull() & no_nulls(SHUTTLE_COLUMNS)).alias("_complete")))
    per_listing = listed.join(rev, "shuttle_id", "left")
    per_shuttle_side = per_listing.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("listed_shuttles"),
        F.count_if("_priced").alias("priced_shuttles"),
        F.count_if("_complete").alias("complete_shuttles"),
        F.count_if(F.col("reviews").isNotNull()).alias("reviewed_shuttles"),
        F.sum(F.when(F.col("_complete"), F.coalesce(F.col("complete_reviews"), F.lit(0)))
              .otherwise(F.lit(0))).alias("_complete_pairs"))

    zero = F.lit(0).cast("long")
    return (per_company.join(per_shuttle_side, "company_id", "full")
            .select("company_id",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in (
                        "company_rows", "complete_company_rows", "listed_shuttles",
                        "priced_shuttles", "complete_shuttles", "reviewed_shuttles")],
                    (F.coalesce(F.col("_complete_pairs"), zero)
                     * F.coalesce(F.col("complete_company_rows"), zero))
                    .cast("long").alias("model_input_rows")))


def null_drop_report(companies: DataFrame, shuttles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per column of the cleaned three-way join, the joined rows with a null
    there: what each column costs the model input table when incomplete
    rows are dropped.

    A shuttles row with id ``s`` and company ``k`` appears in
    ``reviews(s) · companies(k)`` joined rows, so a shuttle column's nulls
    are the sum of that product over its null rows; a review column's are
    ``Σ null_reviews(s) · companies(k)`` and a company column's
    ``Σ reviews(s) · null_companies(k)``, both over shuttles rows. Reviews
    and companies are reduced to one row per key first (partial aggregation
    on every task), so no joined row is produced and a busy key costs one
    row per task.
    """
    def per_key(df: DataFrame, key: str, columns: list[str], prefix: str) -> DataFrame:
        return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"_{prefix}_key"))
                .agg(F.count(F.lit(1)).alias(f"_{prefix}_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_{prefix}_{c}") for c in columns]))

    rev = per_key(reviews, "shuttle_id", REVIEW_COLUMNS, "r")
    comp = per_key(preprocess_companies(companies), "id", COMPANY_COLUMNS, "c")
    shut = (preprocess_shuttles(shuttles)
            .filter(F.col("id").isNotNull() & F.col("company_id").isNotNull())
            .join(rev, F.col("id") == F.col("_r_key"))
            .join(comp, F.col("company_id") == F.col("_c_key")))
    pairs = F.col("_r_rows") * F.col("_c_rows")
    sums = [F.sum(pairs).alias("_joined")]
    sums += [F.sum(F.when(F.col(c).isNull(), pairs).otherwise(F.lit(0))).alias(f"s_{c}")
             for c in SHUTTLE_COLUMNS]
    sums += [F.sum(F.col(f"_r_{c}") * F.col("_c_rows")).alias(f"r_{c}") for c in REVIEW_COLUMNS]
    sums += [F.sum(F.col("_r_rows") * F.col(f"_c_{c}")).alias(f"c_{c}") for c in COMPANY_COLUMNS]
    labels = ([("shuttles", c, f"s_{c}") for c in SHUTTLE_COLUMNS]
              + [("reviews", c, f"r_{c}") for c in REVIEW_COLUMNS]
              + [("companies", c, f"c_{c}") for c in COMPANY_COLUMNS])
    zero = F.lit(0).cast("long")
    per_column = F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.coalesce(F.col("_joined"), zero).cast("long").alias("joined_rows"),
                 F.coalesce(F.col(a), zero).cast("long").alias("null_rows"))
        for t, c, a in labels]))
    return (shut.agg(*sums).select(per_column)
            .withColumn("share", F.when(F.col("joined_rows") > 0,
                                        F.col("null_rows") / F.col("joined_rows"))))


def normalised_text(column: str) -> Column:
    """Text with runs of spaces, tabs and line breaks made one space,
    trimmed and lower-cased: the form under which spellings are compared."""
    return F.lower(F.trim(F.regexp_replace(F.col(column), r"[ \t\n\r\f]+", " ")))


def shuttle_type_variants(shuttles: DataFrame) -> DataFrame:
    """Every raw ``shuttle_type`` spelling with its normalised form, its rows,
    and how many spellings share that form.

    The capacity report groups types exactly, so a type entered with other
    case or spacing forms its own group; spellings with ``spellings`` above
    one show where that happens. Rows are counted per raw spelling first
    (partial aggregation on every task), so the second step sees one row
    per spelling.
    """
    per_spelling = (shuttles.groupBy(F.col("shuttle_type").alias("raw_type"))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .withColumn("normalised_type", normalised_text("raw_type")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalised_type"))
    return per_spelling.select("normalised_type", "raw_type", "rows",
                               spellings.alias("spellings"))


def _content(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a row, of its columns forwards and backwards."""
    marked = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(*marked).alias("_forwards"), F.xxhash64(*marked[::-1]).alias("_backwards")]


def model_input_changes(before: DataFrame, after: DataFrame, key: str = "company_id") -> DataFrame:
    """Per ``key``, the rows of two versions of a model input table and the
    rows one would add and remove to turn the first into the second.

    Rows compare by value as multisets (a row present twice before and
    three times after is one added row; NaN equals NaN). Of each row only the
    key and 128 bits of hashes are shuffled, once for both versions; among a
    trillion different rows of one key, any two share theirs with a chance of
    one in 10^14. Copies combine on every task, and the differences are summed
    per key, so no per-key group is ever collected.
    """
    columns = before.columns
    if after.columns != columns:
        raise ValueError("both versions must have the same columns in the same order")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = before.select(key, *_content(columns), one.alias("_before"), none.alias("_after")).unionByName(
        after.select(key, *_content(columns), none.alias("_before"), one.alias("_after")))
    b, a = F.col("_before"), F.col("_after")
    return (rows.groupBy(key, "_forwards", "_backwards").agg(F.sum(b).alias("_before"), F.sum(a).alias("_after"))
            .groupBy(key)
            .agg(F.sum(b).alias("rows_before"), F.sum(a).alias("rows_after"),
                 F.sum(F.greatest(a - b, none)).alias("rows_added"),
                 F.sum(F.greatest(b - a, none)).alias("rows_removed")))


def price_rule_changes(joined: DataFrame, price: str, other_price: str,
                       key: str = "company_id") -> DataFrame:
    """``model_input_changes`` between two price rules, from one join.

    ``joined`` holds the joined rows with every other column complete and
    both prices: ``price`` under the first rule, ``other_price`` under the
    second. Row counts per key come from one aggregation. A row whose two
    prices agree appears identically in both versions and cancels, so the
    multiset comparison runs only on the rows whose prices differ.
    """
    p, q = F.col(price), F.col(other_price)
    counts = (joined.groupBy(key)
              .agg(F.count_if(p.isNotNull()).alias("rows_before"),
                   F.count_if(q.isNotNull()).alias("rows_after"))
              .filter((F.col("rows_before") > 0) | (F.col("rows_after") > 0)))
    columns = [c for c in joined.columns if c != other_price]
    differ = joined.filter(~p.eqNullSafe(q))
    before = differ.filter(p.isNotNull()).select(*columns)
    after = differ.filter(q.isNotNull()).select(
        *[q.alias(price) if c == price else F.col(c) for c in columns])
    changes = model_input_changes(before, after, key).select(key, "rows_added", "rows_removed")
    zero = F.lit(0).cast("long")
    return (counts.join(changes, key, "left")
            .select(key, "rows_before", "rows_after",
                    F.coalesce(F.col("rows_added"), zero).alias("rows_added"),
                    F.coalesce(F.col("rows_removed"), zero).alias("rows_removed")))
