"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tidemark.llm import vector_links
from tidemark.llm.vector_links import similar_vectors


def made_up_vectors():
    """Vectors made up for the test: groups around random centres, repeats and unusable ones."""
    rng = np.random.default_rng(4)
    rows = [(None, 1), ([0.0] * 24, 1), ([float("nan")] + [1.0] * 23, 1), ([None] + [1.0] * 23, 1),
            ([float("inf")] * 24, 1), ([], 1), ([1.0] * 24, None), ([1.0] * 24, None), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    for group in range(25):
        centre = rng.standard_normal(24)
        for _ in range(int(rng.choice([1, 2, 5, 30]))):
            vector = centre + rng.standard_normal(24) * rng.choice([0, 0.08, 0.12, 0.2])
            rows.append((vector.tolist(), group % 3))
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


def brute_force(rows):
    units = {}
    for i, v, label in rows:
        if label is not None and v and None not in v and np.isfinite(v).all() and any(v):
            units[i] = (label, np.array(v) / np.linalg.norm(v))
    links = {i: {j for j, (other, y) in units.items() if j != i and other == units[i][0] and len(y) == len(units[i][1])
                 and y @ units[i][1] >= 0.98} if i in units else set() for i, _, _ in rows}
    result = []
    for i in links:
        seen, queue = {i}, [i]
        while queue:
            new = links[queue.pop()] - seen
            seen |= new
            queue += new
        result.append((i, len(links[i]), min(seen), min(seen) == i))
    return result


@pytest.mark.parametrize("block, strangers", [(1024, 64), (7, 64), (1024, 1e-2), (7, 1e-9)])
def test_equals_brute_force(spark, monkeypatch, block, strangers):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_links, "STRANGERS", strangers)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, similar_vectors(table).collect())) == brute_force(rows)


def test_larger_labels_get_more_hashes(spark):
    sizes = spark.createDataFrame([(n, size) for size in (2, 64, 768) for n in (1, 10**5, 10**7, 10**9)], "n long, size int")
    got = [r[0] for r in sizes.select(vector_links.hashes_for(sizes.n, sizes["size"])).collect()]
    assert got == [2, 2, 2, 2, 2, 3, 4, 4, 2, 2, 3, 3]


def test_more_hashes_part_strangers_but_not_similar_vectors():
    rng = np.random.default_rng(5)
    one, turn = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    turn -= (turn * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + np.sqrt(1 - 0.98**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    rates = []
    for hashes in (2, 3, 4):
        a, b = vector_links._buckets(one, hashes), vector_links._buckets(other, hashes)
        both, pairs = np.concatenate([a, b]), np.arange(3000)
        assert (vector_links._meets(both, pairs, pairs + 3000)[:, 0] >= 0).mean() > 0.999
        strangers = [(vector_links._meets(both, pairs, np.roll(pairs, shift))[:, 0] >= 0).mean() for shift in range(1, 41)]
        rates.append(np.mean(strangers))
    assert rates[1] < rates[0] / 10 and rates[2] <= rates[1] / 4


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
