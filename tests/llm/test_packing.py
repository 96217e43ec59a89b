"""Sequences give back the tokenizer's own ids of every text."""

from __future__ import annotations

import os
from array import array

import pytest

from launchbay.llm import packing

TEXTS = [None, "", " ", "One", "don't DON'T 'tis l'été", "été 가 İstanbul ΟΔΟΣ straße ſ",
         "a\x1cb c\x85d e", "x<|endoftext|>y", "THE!! of*** a,b.c; 12 3.5%%% 漢字 😀 ...", "word " * 5000,
         "A" * 3000, "tab\tand\nline\r\n", "(see above). \"yes\". the \"end.\", f(x)[1]; 'a1b2'### e\u0301. ⒈. x²!"]


@pytest.fixture
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_pieces_join_to_the_tokenizers_ids(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    data = [(None if i == 3 else (1 << 60) + i, text, 5, "clash") for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(data + [data[4]], "doc_id long, text string, length int, ids string")
    rows = packing.pack(frame, tokenizer_path).orderBy("sequence_id").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == 1 << r.bucket <= 2048 and len(r.ids) == 4 * r.length for r in rows)
    docs = []
    for r in rows:
        if r.start == 0:
            docs.append((r.doc_id, r.doc_tokens, array("I")))
        assert r.start == len(docs[-1][2])
        docs[-1][2].frombytes(bytes(r.ids))
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, *_ in data + [data[4]]]
    assert sorted([(i, list(ids)) for i, _, ids in docs], key=str) == sorted(want, key=str)
    assert all(n == len(ids) for _, n, ids in docs)


def test_lengths_are_falling_powers_of_two():
    assert packing.piece_lengths(2048 * 2 + 11) == [2048, 2048, 8, 2, 1]
    assert packing.piece_lengths(1) == [1]


def test_empty_table_and_bad_length(spark, tokenizer_path):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert packing.pack(empty, tokenizer_path).isEmpty()
    with pytest.raises(ValueError):
        packing.pack(empty, tokenizer_path, max_length=1000)
