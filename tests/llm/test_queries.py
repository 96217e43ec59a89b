"""What the queries return, worked out again in plain Python."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from launchbay.llm import queries


@pytest.fixture(scope="module")
def tables() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(folder, "odd")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return sorted(spark.read.parquet(f"{tables}/documents.parquet").collect(), key=lambda r: r.doc_id)


def test_token_files_list_every_document_in_order(spark, tables, docs):
    from tokenizers import Tokenizer

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for doc in docs:
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        want.append((doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_documents(spark, tables).collect())) == want


def test_proofs_fail_for_documents_that_lost_their_line_feeds(spark, tables, docs):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda d: sha("".join(map(part, (d.doc_id, d.source, d.lang, d.n_chars, d.text))))
    found = {r.doc_id: r for r in queries.document_proofs(spark, tables).collect()}
    assert len(found) == len(docs) and len({r.root for r in found.values()}) == 1
    for doc in docs:
        row = found[doc.doc_id]
        changed = zlib.crc32(str(doc.doc_id).encode()) % 2 == 0 and "\n" in (doc.text or "")
        assert row.leaf == leaf(doc) and row.verified == (not changed) == (row.folded_root == row.root)
    subroots = {}
    for doc in docs:
        assert subroots.setdefault(doc.source, found[doc.doc_id].subroot) == found[doc.doc_id].subroot
    level = [subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))]
    while len(level) > 1:
        level = [sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
    assert level[0] == found[docs[0].doc_id].root


def test_filter_counts_add_up(spark, tables, docs):
    rows = queries.filter_interactions(spark, tables).collect()
    parts = {d.source or "" for d in docs}
    assert len(rows) == 600 * len(parts) and {r.part for r in rows} == parts
    own = {p: sum((d.source or "") == p for d in docs) for p in parts}
    left = {}
    for r in sorted(rows, key=lambda r: (r.part, r.filter_order, r.step)):
        before = own[r.part] if r.step == 1 else left[r.part, r.filter_order]
        assert r.kept == before - r.removed
        left[r.part, r.filter_order] = r.kept
    assert all(len({n for (p, _), n in left.items() if p == part}) == 1 for part in parts)
