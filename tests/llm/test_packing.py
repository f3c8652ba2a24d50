"""Packed sequences against the tokenizer library: no token is lost, repeated or padded."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import packing
from tessera.llm.bytetext import pieces
from tessera.llm.packing import balanced_steps, packed_parts, packed_sequences
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, documents, made_up_words


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("pool_tokens", [1 << 20, 5000])
def test_every_token_lies_in_one_full_sequence(spark, tokenizer_path, monkeypatch, pool_tokens):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "POOL_TOKENS", pool_tokens)
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, "́ leading mark", "ΑΣ ΟΔΟΣ Σ", *(" ".join(made_up_words(n, n)) for n in range(3, 900, 17)), " ".join(made_up_words(9000))]
    docs = documents(spark, texts).unionByName(spark.createDataFrame([(None, "no id", "", "", 0)], DOCUMENTS))
    rows = packed_parts(docs, tokenizer_path).collect()
    texts = {**dict(enumerate(texts, 1)), None: "no id"}
    own, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        own[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    assert own.keys() == texts.keys()
    for doc_id, parts in own.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for row in sorted(parts, key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(ids[row.start:at].tobytes())
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for row in sorted(parts, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at == parts[0].size <= 2048 and at & (at - 1) == 0
    short = [s for s in sequences.values() if s[0].size < 256]
    assert len(short) <= 8 * docs.rdd.getNumPartitions()
    assert len(rows) <= len(texts) + len(sequences)  # at most one cut closes a sequence


def test_units_are_encoded_like_whole_texts(tokenizer_path):
    """Random strings of characters that normalization joins, splits or lowers, and of contractions."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = True
    rng = random.Random(2)
    alphabet = ["a", "S", "T", "ll", "'", "'", " ", " ", ".", "7", "½", "é", "e", "\u0301", "İ", "\u0958", "\u1100", "\u1161", "\u11A8",
                "K", "\u2ADC", "\u00A0", "\u3000", "\n", "Σ", "😀", "中", "\u0387", "-", "\x00", "\u0340"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 12))) for _ in range(20000)]
    with open(tokenizer_path, encoding="utf-8") as file:
        encode = packing._encoder(file.read())
    at = 0
    for piece in pieces(pa.array(texts)):
        ids, bounds = encode(piece)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == library.encode(texts[at], add_special_tokens=False).ids, ascii(texts[at])
            at += 1
    assert at == len(texts)


def test_stored_ids_are_those_of_the_parts(spark, tokenizer_path):
    for row in packed_sequences(documents(spark, [" ".join(made_up_words(700, k)) for k in range(4)]), tokenizer_path).collect():
        assert len(row.ids) == 4 * row.size == 4 * sum(p.length for p in row.parts)
        assert row.attention == sum(p.length**2 for p in row.parts)


def test_steps_hold_equal_tokens_and_similar_costs(spark):
    rows = [(k, size, size * size // (1 + k % 7)) for k, size in enumerate([2048] * 300 + [512] * 500 + [4])]
    steps = defaultdict(list)
    for row in balanced_steps(spark.createDataFrame(rows, "sequence bigint, size int, attention bigint"), 1 << 14).collect():
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps)))
    assert all(len({r.size for r in own}) == 1 for own in steps.values())
    assert sum(sum(r.size for r in own) != 1 << 14 for own in steps.values()) <= 3
    assert sum(len({r.attention for r in own}) > 1 for own in steps.values()) <= 14


def test_empty_table_has_no_sequences(spark, tokenizer_path):
    assert packed_parts(documents(spark, []), tokenizer_path).count() == 0
