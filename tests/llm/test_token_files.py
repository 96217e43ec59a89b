"""Token files give back the tokenizer's own ids, in the documents' order."""

from __future__ import annotations

import os
import random
import tracemalloc
from array import array

import numpy as np
import pytest

from launchbay.llm import blocks, token_files


@pytest.mark.parametrize("ids", [
    [], [0], [7] * 9000, list(range(5000)) * 3, [(1 << 20) - 1] * 50, [i * i % 50_021 for i in range(30_000)],
    [0, 1] * 700 + [3]], ids=lambda ids: str(len(ids)))
def test_blocks_round_trip(ids):
    data = blocks.encode(np.array(ids, np.uint32), block=1000)
    assert blocks.decode(data).tolist() == ids


def test_random_blocks_round_trip_and_repeats_shrink():
    rng = np.random.default_rng(1)
    for _ in range(30):
        ids = rng.integers(0, rng.integers(1, 1 << 20), rng.integers(1, 3000)) >> rng.integers(0, 18)
        assert (blocks.decode(blocks.encode(ids, block=700)) == ids).all()
    phrase = rng.integers(0, 50_000, 100)
    assert len(blocks.encode(np.tile(phrase, 40))) < 2000


def test_memory_of_encoding_does_not_grow_with_the_ids():
    ids = np.arange(400_000, dtype=np.uint32) % 997
    tracemalloc.start()
    try:
        data = blocks.encode(ids, block=100)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * len(ids)
    assert (blocks.decode(data) == ids).all()


def test_damage_is_found_and_ids_are_bounded():
    data = bytearray(blocks.encode(np.arange(3000) % 17, block=1000))
    data[-30] ^= 4
    with pytest.raises(blocks.DamagedBlock):
        blocks.decode(bytes(data))
    with pytest.raises(blocks.DamagedBlock):
        blocks.decode(bytes(data[:-8]))
    with pytest.raises(ValueError):
        blocks.decode(b"something else")
    with pytest.raises(ValueError):
        blocks.encode(np.array([1 << 20]))


@pytest.fixture
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_words_are_encoded_as_the_tokenizer_does(tokenizer_path):
    encoder = token_files.ByteEncoder(tokenizer_path)
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x250)] + list(" \n\t'''sdmt\xa0　é漢😀가̈_") * 6 + ["'ll", "'ve", "  ", "½", "٣", "<|endoftext|>"]
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        assert list(array("I", encoder.encode(text))) == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, tokenizer_path, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, "", " ", "One two,\n\n  three...", "long text " * 3000, "#", "été 漢字 😀"] * 3
    rows = [((1 << 60) - i * 7919 % 101, text, 3, "clash") for i, text in enumerate(texts)]
    rows += [(None, "no id", 3, ""), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(5)
    token_files.write(docs, str(tmp_path / "files"), tokenizer_path, row_ids=5000)
    found = sorted(token_files.read(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows]
    want.sort(key=lambda w: (w[0] is not None, w[0]))
    assert [(r.id, list(array("I", bytes(r.ids)))) for r in found] == want
    assert [r.start for r in found] == [sum(len(ids) for _, ids in want[:n]) for n in range(len(want))]
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_empty_table(spark, tokenizer_path, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "files"), tokenizer_path)
    assert token_files.read(spark, str(tmp_path / "files")).isEmpty()
