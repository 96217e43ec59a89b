"""Corpora as files of token ids, in the order of their documents.

``write`` encodes every text with a byte-level tokenizer and stores whole
documents, a few million ids to a row, as the compressed blocks of ``blocks``
beside the documents' ids and lengths. ``read`` gives them back, with each
document's place among all ids. The rows lie in Parquet files, which Spark
commits once all of them are written, so a lost executor leaves no half file.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchbay.llm import blocks
from launchbay.session import broadcast_below

END_ID = 2
#: A row is full from so many ids on; it holds whole documents.
ROW_IDS = 4_000_000
#: Words and pieces of words whose ids a Python worker keeps.
CACHED_WORDS = 600_000

#: How byte-level tokenizers write each byte: printable ones as themselves.
_printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_letters = {b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(_printable)))}
#: A word with the white space before it; no token reaches over its edges.
_words = re.compile(r"\s*\S+|\s+").findall
#: The pieces of a word up to U+024F that the tokenizer looks at alone.
_pieces = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[0-9²³¹¼½¾]+| ?(?:[^\s\w²³¹¼½¾]|_)+|\s+(?!\S)|\s+").findall

#: The encoders of this Python worker, by path; workers outlive their tasks.
_loaded: dict[str, ByteEncoder] = {}


class ByteEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    For byte-level tokenizers with the usual pattern of words. Each word's ids
    are the same in every text and are kept for the next one, so the result
    equals the tokenizer's own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        # Python counts the four separators as white space, the tokenizer doesn't.
        if any(token in text for token in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _words(text)))

    def __missing__(self, word: str) -> bytes:
        if max(word) > "ɏ":
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif word[1:].isalpha() and (word[0] == " " or word[0].isalpha()) or len(pieces := _pieces(word)) == 1:
            seen = word.encode().decode("latin-1").translate(_letters)
            ids = _packed([token.id for token in self.model.tokenize(seen)])
        else:
            # Each piece alone is a word of one piece.
            ids = b"".join([self[piece] for piece in pieces])
        self[word] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _rows(documents: Iterator[tuple], encode, end: bytes, row_ids: int) -> Iterator[pd.DataFrame]:
    part, number = TaskContext.get().partitionId(), 0
    names, lengths, texts, size = [], [], [], 0

    def full() -> pd.DataFrame:
        ids = np.frombuffer(b"".join(texts), "<u4")
        return pd.DataFrame({"part": [part], "number": [number], "n_ids": [len(ids)], "names": [names],
                             "lengths": [lengths], "data": [blocks.encode(ids)]})

    for name, text in documents:
        ids = (encode(text) if text else b"") + end
        names.append(name)
        lengths.append(len(ids) // 4)
        texts.append(ids)
        size += len(ids) // 4
        if size >= row_ids:
            yield full()
            number, names, lengths, texts, size = number + 1, [], [], [], 0
    if names:
        yield full()


def write(docs: DataFrame, path: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
          end_id: int = END_ID, row_ids: int = ROW_IDS) -> None:
    """Store the token ids of every document, ``end_id`` after each, in the new
    folder ``path``, in ascending order of the documents' ids.

    A null text counts as empty and has ``end_id`` alone. Null ids come first;
    rows of one id are ordered by a hash of their text. Other columns are left
    out. The tokenizer's file must be at ``tokenizer_path`` on every executor.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _loaded:
            _loaded[tokenizer_path] = ByteEncoder(tokenizer_path)
        documents = (document for batch in batches for document in zip(batch["name"], batch["text"]))
        yield from _rows(documents, _loaded[tokenizer_path].encode, end, row_ids)

    order = [F.col("id"), F.xxhash64("text")]
    ordered = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    # Ids pass as text, since pandas would read whole numbers with nulls as floats.
    rows = ordered.select(F.col("id").cast("string").alias("name"), "text").mapInPandas(
        encode, "part int, number int, n_ids long, names array<string>, lengths array<long>, data binary")
    rows.write.mode("errorifexists").parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, names, lengths, data in zip(batch["start"], batch["names"], batch["lengths"], batch["data"]):
            ids = memoryview(blocks.decode(data)).cast("B")
            ends = np.cumsum(lengths)
            begins = ends - lengths
            yield pd.DataFrame({"name": names, "start": start + begins, "n_tokens": lengths,
                                "ids": [bytes(ids[4 * a:4 * b]) for a, b in zip(begins, ends)]})


def read(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document that ``write`` stored:
    ``start`` counts the ids of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers. An empty table gives no rows. A
    damaged block fails the read.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = lambda ids, window: F.coalesce(F.sum(ids).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote.
    parts = parts.select("part", earlier("ids", Window.orderBy("part")).alias("before"))
    starts = (rows.select("part", "number", earlier("n_ids", Window.partitionBy("part").orderBy("number")).alias("inside"))
              .join(F.broadcast(parts), "part").select("part", "number", (F.col("before") + F.col("inside")).alias("start")))
    return (rows.join(broadcast_below(starts), ["part", "number"]).select("start", "names", "lengths", "data")
            .mapInPandas(_documents, "name string, start long, n_tokens long, ids binary")
            .select(F.col("name").cast(id_type).alias("id"), "start", "n_tokens", "ids"))
