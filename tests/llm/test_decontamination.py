"""Benchmark items in documents against a brute-force search."""

import random
import re

import pytest

from tidemark.llm import decontamination
from tidemark.llm.decontamination import contained_items


def shingles(text, width=None):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    width = width or min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


@pytest.mark.parametrize("broadcast", [2_000_000, 0])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", broadcast)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(200)] + ["É", "ß"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 4, 5, 6, 20, 50])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, items[3][1]), (None, items[4][1])]
    docs = [(0, None), (1, ""), (2, "w1"), (3, items[4][1].upper())]
    for _ in range(60):
        text = rng.choices(words, k=rng.choice([3, 100, 2000]))
        passage = (rng.choice(items)[1] or "").split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            if passage:
                passage[rng.randrange(len(passage))] = "changed"
        docs.append((len(docs), " ".join(text + passage) + "!, " + " ".join(text)))
    wanted = [(i, q, len(min(q))) for i, x in items if (q := shingles(x))]
    expected = sorted((d, -1 if i is None else i, len(q & s), len(q)) for d, t in docs
                      for i, q, width in wanted for s in [shingles(t, width)] if 10 * len(q & s) >= 8 * len(q))
    got = contained_items(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, hash string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert expected
    assert sorted((r[0], -1 if r[1] is None else r[1], r[2], r[3]) for r in got) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(docs, items).collect() == []


def test_short_items_are_found(spark):
    items = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Quiz: who wrote Hamlet"), (2, "Hamlet wrote who"), (3, "who")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in contained_items(docs, items).collect()] == [(1, 1, 1, 1)]


def test_items_without_spaces_are_found(spark):
    items = [(1, "哪一座城市是这个国家的首都"), (2, "この国の首都はどこですか"), (3, "เมืองหลวงของประเทศนี้คือเมืองใด")]
    docs = [(i, f"以上{text}以下 and more") for i, text in items] + [(4, "这是另一个没有关系的句子")]
    got = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in got.collect()) == [(i, i, 1.0) for i in (1, 2, 3)]
