"""Credentials left in text.

Three patterns find assignments, access keys and long hex strings. Other
strings near a word such as "key" or "password" are judged by novelty: how
many bytes they add to their surroundings when both are compressed with a
dictionary of ordinary code and identifiers. Names and words compress;
secrets don't.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
#: Compressed bytes that each character of a secret adds at least.
NOVELTY = 0.68
AROUND = 200
#: Characters between a candidate's start or end and a sensitive word, at most.
NEAR = 60

#: A text without these, in lower case, has no assignment; and no other secret
#: but for keys and hex strings without the second line's either.
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE = (*ASSIGNED, "credential", "private", "bearer", "auth", "key")
_assign = re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
_access = re.compile(r"AKIA[A-Z0-9]{12,}")
_hex = re.compile(r"[0-9a-f]{32,}")
_sensitive = re.compile(r"(?i:password|passwd|secret|token|credential|private|bearer|auth|api.?key|access.?key)", re.A)
_candidate = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

#: Ordinary code and identifiers, which the compressor knows beforehand.
COMMON_CODE = """
import return class function public private static final string integer boolean float double value default
config configuration settings environment parameter variable property attribute username password secret token api_key access_key private_key client_id client_secret
authorization bearer header request response session cookie connection database server localhost hostname address
http:// https:// www. .com .org .net index.html application/json text/plain utf-8 version 1.0.0 2.0.0 example
get_value set_value user_name first_name last_name created_at updated_at file_name file_path directory
for while if else try except catch throw raise with open read write close print log error warning info debug
true false null none undefined self this new delete update insert select from where order by group limit
0123456789 ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 2020-01-01 2021 2022 2023 2024 2025 00:00:00
"""


def _compressor():
    import zstandard

    known = zstandard.ZstdCompressionDict(COMMON_CODE.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False)


def novelty(compressor, before: str, candidate: str, after: str) -> float:
    """Compressed bytes that each of the candidate's characters adds."""
    size = lambda text: len(compressor.compress(text.encode("utf-8", "surrogatepass")))
    return (size(before + after + candidate) - size(before + after)) / len(candidate)


def find_spans(text: str, compressor) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind."""
    spans, lower = [], text.lower()
    if any(word in lower for word in ASSIGNED):
        spans += [("assign", *m.span()) for m in _assign.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _access.finditer(text)]
    spans += [("hex", *m.span()) for m in _hex.finditer(text)]
    taken = sorted(span[1:] for span in spans)
    words = [m.span() for m in _sensitive.finditer(text)] if any(word in lower for word in SENSITIVE) else []
    for m in _candidate.finditer(text) if words else ():
        start, end = m.span()
        at = bisect_left(words, start - NEAR, key=lambda word: word[1])
        if at == len(words) or words[at][0] > end + NEAR or any(a < end and start < b for a, b in taken):
            continue
        if novelty(compressor, text[max(0, start - AROUND):start], m[0], text[end:end + AROUND]) >= NOVELTY:
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of ``kind``,
    ``start`` and ``end`` (in characters, the end exclusive) by start.

    Kinds: ``assign`` (a value of 8 or more characters given to a password,
    secret, token or API key), ``access`` (an access key of 16 or more),
    ``hex`` (32 or more hex digits) and ``novel``, which overlaps none of
    those. Null and empty texts hold none.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = _compressor()
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text or "", compressor)]
                             for text in batch], dtype=object)

    return docs.select(F.col(id_column), spans(F.col(text_column)).alias("secrets"))
