"""Token ids, counts and the token store against the tokenizer libraries and plain versions."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest

from tessera.llm.byte_bpe import encoding_digests
from tessera.llm.token_counts import token_counts
from tessera.llm.token_store import (
    build_index,
    find_slots,
    lookup_documents,
    stored_documents,
    write_token_store,
)
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [*ODD_TEXTS, *(" ".join(made_up_words(50, seed)) for seed in range(20))]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}


def test_byte_pair_ids_equal_the_library(spark, folder, ranks):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in encoding_digests(documents(spark, TEXTS), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()}
    assert len(got) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS, 1):
        ids = library.encode_ordinary(text or "")
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_greedy_counts_equal_a_plain_loop(spark, folder, ranks):
    import regex

    def greedy(piece: bytes) -> int:
        count = 0
        while piece:
            size = next(n for n in range(len(piece), 0, -1) if piece[:n] in ranks)
            piece, count = piece[size:], count + 1
        return count

    got = {r.doc_id: r.n_tokens for r in token_counts(documents(spark, TEXTS), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()}
    for doc_id, text in enumerate(TEXTS, 1):
        assert got[doc_id] == sum(greedy(p.encode()) for p in regex.findall(PATTERN, text or "")), text


def test_token_store_round_trip(spark, folder, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    docs = documents(spark, TEXTS).unionByName(spark.createDataFrame(
        [(None, "no key", "en", "made-up", 6), (3, "a repeated key", "en", "made-up", 14)], DOCUMENTS))
    path = str(tmp_path / "store")
    write_token_store(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    rows = sorted(stored_documents(spark, path).collect(), key=lambda r: r.start)
    keyed = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()))
    start = 0
    assert len(rows) == len(keyed)
    for row, (doc_id, text) in zip(rows, keyed, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row.doc_id if row.doc_id is not None else -1, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    found = {r.doc_id: r.ids for r in lookup_documents(spark, path, [5, 9, 10**12]).collect()}
    assert found == {k: [*library.encode(TEXTS[k - 1], add_special_tokens=False).ids, 0] for k in (5, 9)}


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_index_gives_each_key_its_own_slot(n):
    hashes = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    assert sorted(find_slots(hashes, build_index(hashes), n)) == list(range(n))


def test_empty_table(spark, folder, tmp_path):
    docs = documents(spark, [])
    ranks_path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    assert encoding_digests(docs, ranks_path).count() == token_counts(docs, ranks_path).count() == 0
    write_token_store(docs, str(tmp_path / "none"), os.path.join(folder, "byte_bpe_50k.json"))
    assert stored_documents(spark, str(tmp_path / "none")).count() == 0
