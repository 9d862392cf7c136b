"""Licence notices in made-up texts, and the alignment against a plain longest common subsequence."""

import random
from pathlib import Path

from tidemark.llm import licences
from tidemark.llm.licences import BAND, NOTICES, align, find_licences


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = _next(row, x, b)
    return row[-1]


def _next(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
    return new


def test_alignment_equals_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        template = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randrange(1, BAND))
        text = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randrange(1, BAND))
        pairs = align(template, text, 0)
        assert all(template[i] == text[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
        assert len(pairs) == longest_common(template, text)


def test_notices_are_found_with_their_spans(spark):
    filler = "Über words that say nothing. " * 40
    changed = NOTICES["MIT"].replace("free of charge,", "without any charge").upper()
    rows = [(1, f"{filler}{NOTICES['CC-BY-NC-4.0']}. {filler}"), (2, changed), (3, filler), (4, None), (5, ""),
            (6, NOTICES["GPL-3.0"] + " x " + filler + NOTICES["GPL-3.0"]), (7, "Licensed under the"), (8, "licensed")]
    got = sorted(map(tuple, find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    start = len(filler)
    end = len(NOTICES["GPL-3.0"])
    assert got[0] == (1, "CC-BY-NC-4.0", 1.0, start, start + len(NOTICES["CC-BY-NC-4.0"]))
    assert got[1][:2] == (2, "MIT") and 0.8 < got[1][2] < 1 and got[1][3:] == (0, len(changed))
    assert [x for x in got if x[0] == 6] == [(6, "GPL-3.0", 1.0, 0, end), (6, "GPL-3.0", 1.0, end + 3 + start, 2 * end + 3 + start)]
    assert {x[0] for x in got} == {1, 2, 6}


def test_short_statements_and_whole_licences_are_found(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    whole = {name: (folder / f"{name}.txt").read_text().strip() for name in ("MIT", "ISC", "BSD-2-Clause", "GPL-3.0", "LGPL-3.0")}
    texts = {"MIT-released": "Released under the MIT License", "AGPL-header": NOTICES["AGPL-header"], "GPL-header": NOTICES["GPL-header"],
             "EPL-2.0": NOTICES["EPL-2.0"], "CC-BY-SA-4.0-short": "Licensed under CC BY-SA 4.0",
             **{f"{name}-text": text for name, text in whole.items()}}
    rows = [(i, f"Über words. {text}. More words.") for i, text in enumerate(texts.values())]
    rows.append((99, "Released under the Unheard-of License"))
    got = sorted(map(tuple, find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert [x[:3] for x in got] == [(i, name, 1.0) for i, name in enumerate(texts)]
    assert all(x[3] == 12 and x[4] >= 12 + len(text) - 4 for x, text in zip(got, texts.values()))
