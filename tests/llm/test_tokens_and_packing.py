"""Token counts against the tokenizer itself, and packings against their own rules."""

import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import pack_documents, plan_sequences
from tidemark.llm.tokens import count_tokens

# Texts made up for the test.
ODD = ["", " ", "a", "  two  spaces ", "it's they'll I'D", "\n\n x\t\ty \r\n", "x<|endoftext|>y", "naïve œuvre ½ ²³ ¿qué?",
       "日本語のテキスト and 😀 emoji", "a b\u0085c d\x1ce", "ﬁ ǅ ʰ", "0123456789 3.14", "a" * 5000, "!?" * 40, "ᾴ́ x"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts(n):
    rng = random.Random(3)
    parts = ["the", " tion", " Été", "er", " 12", ".", "!!", "\n", "  ", " ing", "'s", " <", "schön", " über"]
    return ODD + ["".join(rng.choices(parts, k=rng.choice([1, 5, 60, 700, 3000]))) for _ in range(n)]


def test_counts_equal_the_tokenizer(spark, tokenizer_path):
    texts = [*made_up_texts(60), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = Tokenizer.from_file(tokenizer_path)
    expected = [(i, len((t or "").encode()), n := len(own.encode(t or "", add_special_tokens=False).ids), n > 50)
                for i, t in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(rows, tokenizer_path, 50).collect())) == expected


def test_packed_documents_come_back(spark, tokenizer_path):
    texts = [*made_up_texts(150), None]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = pack_documents(rows, tokenizer_path, 2, 256).collect()
    own = Tokenizer.from_file(tokenizer_path)
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for doc, pieces in by_doc.items():
        ids = np.array([*own.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for number, p in enumerate(sorted(pieces, key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (number, at)
            assert p["length"] == 256 or number == 0
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids) and (len(ids) > 256 or len(pieces) == 1)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256
    assert len(by_sequence) <= 1.05 * math.ceil(sum(r["length"] for r in got) / 256)


def test_plan_uses_every_piece_and_wastes_little():
    rng = random.Random(2)
    histogram = {x: rng.randrange(1, 8000 // x) for x in range(1, 129)}
    plan = plan_sequences(histogram, 128)
    held = {}
    for configuration, times in plan:
        assert sum(x * n for x, n in configuration) <= 128
        for x, n in configuration:
            held[x] = held.get(x, 0) + n * times
    assert held == histogram
    assert sum(n for _, n in plan) <= 1.002 * math.ceil(sum(x * n for x, n in histogram.items()) / 128)
    assert plan_sequences({}, 128) == []
    assert sum(n for _, n in plan_sequences({70: 100_000}, 128)) == 100_000
    # A scarce length that completes the common one must not hold up the rest.
    assert sorted(n for _, n in plan_sequences({900: 1_000_000, 124: 10}, 1024)) == [10, 999_990]


def test_empty_tables(spark, tokenizer_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_path, 2).collect() == []
    assert count_tokens(none, tokenizer_path, 9).collect() == []
