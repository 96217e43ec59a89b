"""Token sequences for training, each cut from one document.

A document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then those that the rest has in
binary. Each piece is a sequence of its own, so no sequence crosses
documents and none needs padding; ``bucket`` is the same for equal lengths,
from which a loader draws its batches.
"""

from __future__ import annotations

import struct
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LENGTH = 2048
END_ID = 1
CACHED_WORDS = 400_000
#: Documents whose sequences are handed to Spark at once.
DOCUMENTS_AT_ONCE = 500

#: The tokenizers of this Python worker, by path; workers outlive their tasks.
_loaded: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Token ids of a text as little-endian unsigned 32-bit integers.

    For tokenizers files that drop white space, split letters from other
    characters and so encode each word alone. A word's ids are then the same
    in every text, and are kept for the next one; ``encode`` equals the
    tokenizer's own result. Keeps at most ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _Letters(self.tokenizer)
        self.parts: dict[str, bytes] = {}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        for cache in (self, self.parts):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?*$%&#")
        # Other characters before the cut form one piece with those after it.
        if stem == word or stem and not (stem[-1].isdecimal() or self.letters[ord(stem[-1])] != "\0"):
            ids = self._part(word)
        else:
            ids = self._part(stem) + self._part(word[len(stem):])
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if part.isalpha() and (part.isascii() or unicodedata.is_normalized("NFC", part)):
            symbols = part.translate(self.letters)
            if "\0" not in symbols:
                ids = self.parts.get(symbols)
                if ids is None:
                    ids = _packed([token.id for token in self.model.tokenize(symbols)])
                    self.parts[symbols] = ids
                return ids
        if part not in self.parts:
            self.parts[part] = _packed(self.tokenizer.encode(part, add_special_tokens=False).ids)
        return self.parts[part]


class _Letters(dict):
    """How the tokenizer's model sees each letter; NUL for letters that only
    a whole word decides."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(code))
        seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
        self[code] = seen[0][0] if len(seen) == 1 and len(plain) == 1 and plain.isalpha() else "\0"
        return self[code]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         max_length: int = MAX_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut every document's tokens, ``end_id`` after them, into sequences.

    Returns one row per sequence: the document's id (null and repeated ids
    stay as they are), ``sequence_id``, ``bucket`` (its length's exponent),
    ``start`` (tokens of the document before it), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty
    text gives one sequence, of ``end_id`` alone; an empty table none.
    ``max_length`` must be a power of two. The tokenizer's file must be at
    ``tokenizer_path`` on every executor.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    id_type = docs.schema[id_column].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tokenizer_path not in _loaded:
            _loaded[tokenizer_path] = WordEncoder(tokenizer_path)
        encode = _loaded[tokenizer_path].encode
        parts = (b.iloc[i:i + DOCUMENTS_AT_ONCE] for b in batches for i in range(0, len(b), DOCUMENTS_AT_ONCE))
        for batch in parts:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = (encode(text) if text else b"") + end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, max_length):
                    rows.append((doc, start, length, tokens, ids[4 * start:4 * (start + length)]))
                    start += length
            yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "ids"])

    # As text, since pandas would read whole numbers with nulls as floats.
    pieces = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).mapInPandas(
        cut, f"id string, start long, length long, doc_tokens long, ids binary")
    return pieces.select(F.col("id").cast(id_type).alias(id_column), F.monotonically_increasing_id().alias("sequence_id"),
                         F.log2("length").cast("int").alias("bucket"), "start", "length", "doc_tokens", "ids")
