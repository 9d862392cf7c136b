"""Similar documents against a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm import set_join
from tidemark.llm.components import connected_components
from tidemark.llm.set_join import Signer, similar_documents


def brute_force(rows, width, num, den):
    """Expected (id, set size, component), from the definition."""
    sets = {}
    for i, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[j:j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(sets[i]), label[i]) for i in sets)


def made_up_rows(seed=5):
    """Texts made up for the test: near copies at all distances, repeats and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Zürich", "ÉTÉ", "a b"]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "ONE"), (5, "one two three"), (6, "one two\x0bthree")]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 5, 9, 30, 80, 300]))
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width,similarity", [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_equals_brute_force(spark, width, similarity):
    rows = made_up_rows()
    level = Fraction(similarity)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, family int")
    got = similar_documents(docs, width=width, similarity=similarity)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, width, level.numerator, level.denominator)


def test_split_families_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", 150)
    monkeypatch.setattr(set_join, "BROADCAST_PLACES", 0)
    rows = made_up_rows(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(docs, width=4, similarity="0.85")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 85, 100)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(1)
    signer = Signer(Fraction("0.85"))
    for size in [1, 2, 6, 7, 13, 20, 57, 200, 1111]:
        for _ in range(60):
            one = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = int(rng.integers(0, size * 15 // 100 + 1))
            other = rng.permutation(one)[gone:]
            room = len(other) * 100 // 85 - len(one)
            other = np.unique(np.concatenate([other, rng.integers(0, 2**64, max(0, room), np.uint64)]))
            common = len(np.intersect1d(one, other))
            if 100 * common >= 85 * (len(one) + len(other) - common):
                assert set(signer.signatures(one).tolist()) & set(signer.signatures(other).tolist())


@pytest.mark.parametrize("similarity", ["0.8", "0.85"])
@pytest.mark.parametrize("size", [5, 9, 60, 200])
def test_unrelated_sets_share_no_signature(similarity, size):
    rng = np.random.default_rng(size)
    signer = Signer(Fraction(similarity))
    signed = [np.unique(signer.signatures(np.sort(rng.integers(0, 2**64, size, np.uint64)))) for _ in range(3000)]
    _, shared = np.unique(np.concatenate(signed), return_counts=True)
    assert shared.max() == 1


def test_similar_sets_meet_when_their_common_signature_is_empty():
    rng = np.random.default_rng(2)
    signer = Signer(Fraction("0.8"))
    for _ in range(20_000):
        both = rng.integers(0, 2**64, 8, np.uint64)
        one, other = (np.sort(np.append(both, rng.integers(0, 2**64, 1, np.uint64))) for _ in range(2))
        assert np.isin(signer.signatures(one), signer.signatures(other)).any()


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, x) for x in range(101, 160)] + [(7, 7), (None, 3), (160, 159)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 161)}
    assert {r["id"]: r["component"] for r in got.collect()} == expected
    assert got.count() == len(expected)
