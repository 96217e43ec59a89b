"""The corpus operators over a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads whole tables:
``documents(doc_id, text, lang, source, n_chars)``, ``benchmark(item_id,
text)``, ``embeddings(vec_id, embedding, label)``, ``pages(page_id, url,
html)`` and ``labels(doc_id, quality, toxic)``, each a parquet table of that
name. Results are keyed by the table's id and hold one row per input row
unless stated otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchbay.llm import (decontaminate, filters, language, licenses, manifest, packing, quality, rendering,
                           secrets, simhash, token_files, vectors)
from launchbay.session import run_id, tables_key, work_dir
from launchbay.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash (16 hex digits) and near-duplicate group."""
    groups = simhash.group_documents(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and a
    hash of the items, to compare runs by."""
    found = decontaminate.contamination(*[read_table(spark, tables_dir, t) for t in ("documents", "benchmark")])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The documents' tokens as training sequences of up to 2048, with a
    checksum of each one's ids. The tokenizer is ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names, unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"), "bucket")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's importance weight towards labelled good text, and
    whether resampling keeps it."""
    docs, labels = [read_table(spark, tables_dir, t) for t in ("documents", "labels")]
    return quality.sample_ids(docs, labels)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links with others of its label, and its group."""
    return vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, one row for each passage."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.visible_text(read_table(spark, tables_dir, "pages"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each kind, where, and a hash of
    those that the fixed patterns find, to compare runs by."""
    found = secrets.scan(read_table(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KINDS],
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language and the spans of it in each. A third of the
    documents, by a checksum of their ids, is held out of the learning."""
    docs = read_table(spark, tables_dir, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language.fit(docs.where(part != 1).select("text", "lang"))
    return (docs.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"),
                        language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each source, at every step of
    all 120 orders of applying them."""
    return filters.audit(*[read_table(spark, tables_dir, t) for t in ("documents", "labels")])


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's place, length and a checksum of its token ids, read
    back from the token files that this writes. The tokenizer is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given."""
    path = work_dir(spark, "outputs", tables_key(tables_dir), "token-files", run_id())
    docs = read_table(spark, tables_dir, "documents")
    token_files.write(docs, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read(spark, path, docs.schema["doc_id"].dataType.simpleString()).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's Merkle proof, tried on the document as a careless copy
    would hold it: half of them, by a checksum of their ids, without their
    line feeds. ``verified`` tells which still lead to the dataset's root."""
    docs = read_table(spark, tables_dir, "documents")
    values = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    stripped = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    copied = docs.withColumn("copy", F.when(stripped, values(F.replace("text", F.lit("\n"), F.lit("")))))
    proofs = manifest.prove(copied, "source", "doc_id", values(F.col("text")), keep=("copy",))
    folded = proofs.withColumn("folded_root", manifest.fold(F.coalesce("kept.copy", "leaf"), F.col("path")))
    return folded.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
