"""Licence notices in texts: winnowed fingerprints find them, alignment measures them.

The templates' fingerprints (the least of every WINDOW neighbouring hashes of GRAM
words) lie in an inverted index. A text's own hashes look up the index; hits of one
template on nearby diagonals are one candidate, which is aligned word by word within
a band around its diagonal. So notices with changed, added or missing words are still
found, with the share of the template that they cover and their place in the text.
Whole licence texts are templates too; of places that overlap, the best match counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import shingles_of_words, word_hashes

GRAM = 3
WINDOW = 3
#: Words by which a notice may run ahead of its template or fall behind it.
BAND = 8
#: Notices of up to so many words must hold all words of their licence's name that the template has.
SHORT = 20

#: Notices by which works state common public licences.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                         "License at http://www.apache.org/licenses/LICENSE-2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "all-rights-reserved": "All rights reserved",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-header": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation",
    "AGPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "EPL-1.0": "All rights reserved. This program and the accompanying materials are made available under the terms of the "
               "Eclipse Public License v1.0",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
# Short statements, as they stand in read-me files and page footers.
_SHORT_NAMES = {
    "MIT": "MIT License", "ISC": "ISC License", "BSD": "BSD License", "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License", "Apache-2.0": "Apache License 2.0", "MPL-2.0": "Mozilla Public License 2.0",
    "EPL-2.0": "Eclipse Public License 2.0", "GPL": "GNU General Public License",
    **{f"{short}-{v}": f"GNU {name}General Public License, version {v}"
       for short, name, versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")) for v in versions},
}
NOTICES |= {f"{licence}-{verb.lower()}": f"{verb} under the {name}"
            for licence, name in _SHORT_NAMES.items() for verb in ("Released", "Licensed", "Distributed")}
_CC = {"BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives", "BY": "Attribution"}
for _short, _long in _CC.items():
    for _version, _port in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES.setdefault(f"CC-{_short}-{_version}", f"This work is licensed under a Creative Commons {_long} {_version} {_port} License")
        if (_short, _version) != ("BY-NC", "4.0"):
            NOTICES[f"CC-{_short}-{_version}-short"] = f"Licensed under CC {_short} {_version}"
NOTICES["CC-BY-NC-4.0-long"] = ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                                "International License")


def licence_texts() -> dict[str, str]:
    """Whole texts of common licences, named like `MIT-text`."""
    folder = resources.files("tidemark.llm") / "licence_texts"
    return {f"{x.name.removesuffix('.txt')}-text": x.read_text("utf-8") for x in folder.iterdir() if x.name.endswith(".txt")}

# Words are runs of letters, digits and characters beyond ASCII, for both ways of splitting.
_APART = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))
_WORD = re.compile("[^\0-/:-@\\[-`{-\x7f]+")


def _words(text: str) -> list[bytes]:
    return [m[0].encode().lower() for m in _WORD.finditer(text)]


def winnow(hashes: np.ndarray, window: int) -> list[int]:
    """Positions of the least hash of every `window` neighbours (the last of equal ones)."""
    window = min(window, len(hashes))
    return sorted({i + window - 1 - int(np.argmin(hashes[i:i + window][::-1]))
                   for i in range(len(hashes) - window + 1)})


def fingerprint_index(notices: dict[str, str]) -> tuple[np.ndarray, list[tuple[str, int]]]:
    """Fingerprints of all templates in ascending order, and the template and word of each."""
    found = []
    for name, notice in notices.items():
        words, _ = word_hashes([notice.encode().translate(_APART)])
        hashes = shingles_of_words(words, GRAM)
        found += [(int(hashes[i]), name, i) for i in winnow(hashes, WINDOW)]
    found.sort()
    return np.array([x[0] for x in found], np.uint64), [x[1:] for x in found]


def align(template: list[bytes], text: list[bytes], diagonal: int) -> list[tuple[int, int]]:
    """The longest common sequence of words within a band around the diagonal, as (template word, text word)."""
    best: dict[tuple[int, int], int] = {}
    for i in range(len(template) - 1, -1, -1):
        for j in range(min(len(text), i + diagonal + BAND + 1) - 1, max(0, i + diagonal - BAND) - 1, -1):
            best[i, j] = (best.get((i + 1, j + 1), 0) + 1 if template[i] == text[j]
                          else max(best.get((i + 1, j), 0), best.get((i, j + 1), 0)))
    pairs = []
    i, j = 0, max(0, diagonal - BAND)
    while i < len(template) and best.get((i, j), 0) or (i, j + 1) in best or (i + 1, j) in best:
        if (i, j) in best and template[i] == text[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best.get((i, j + 1), 0) >= best.get((i + 1, j), 0) and (i, j + 1) in best:
            j += 1
        else:
            i += 1
    return pairs


def _candidates(hits: list[tuple[str, int]]) -> Iterator[tuple[str, int]]:
    """One diagonal for each run of hits of a template on nearby diagonals."""
    last: tuple[str, int] | None = None
    for name, diagonal in sorted(set(hits)):
        if last is None or last[0] != name or diagonal - last[1] > BAND:
            last = (name, diagonal)
            yield last


def best_places(places: list[tuple[str, int, int, int, int]]) -> list[int]:
    """Which places to keep so that none overlap: those with most matching and fewest other words first.

    A place is its licence, matching words, words of the template, and first and last word in the text.
    """
    def worth(k: int) -> int:
        _, same, template, first, last = places[k]
        return 3 * same - template - (last - first + 1)

    kept: list[tuple[int, int, int]] = []
    for k in sorted(range(len(places)), key=lambda k: (-worth(k), places[k])):
        first, last = places[k][3:]
        at = bisect_left(kept, (first,))
        if (at == len(kept) or kept[at][0] > last) and (not at or kept[at - 1][1] < first):
            kept.insert(at, (first, last, k))
    return [k for _, _, k in kept]


def find_licences(documents: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every place where a text holds at least the share `coverage` of a notice's words.

    Returns `doc_id`, `licence`, `coverage`, `start` and `end` (code points of the
    matched span, the end excluded), one row per place. Letters match in any case and
    punctuation is ignored. Of overlapping places the best match is returned, so a whole
    licence is one row. Null and empty texts hold nothing. `notices` (by default NOTICES
    and all licence_texts) go to every task, so they should be some hundreds at most.
    """
    notices = NOTICES | licence_texts() if notices is None else notices
    index, owners = fingerprint_index(notices)
    templates = {name: _words(notice) for name, notice in notices.items()}
    bags = {name: Counter(words) for name, words in templates.items()}
    needed = {name: set(_words(name)) & set(words) if len(words) <= SHORT else set() for name, words in templates.items()}

    def places(text: str) -> Iterator[tuple[str, float, int, int]]:
        words, _ = word_hashes([text.encode().translate(_APART)])
        hashes = shingles_of_words(words, GRAM)
        at = np.searchsorted(index, hashes)
        hits = []
        for position in np.flatnonzero(index[np.minimum(at, len(index) - 1)] == hashes).tolist():
            k = int(at[position])
            while k < len(index) and index[k] == hashes[position]:
                hits.append((owners[k][0], position - owners[k][1]))
                k += 1
        if not hits:
            return
        spans = [m.span() for m in _WORD.finditer(text)]
        found = []
        for name, diagonal in _candidates(hits):
            template = templates[name]
            first, end = max(0, diagonal - BAND), min(len(spans), diagonal + len(template) + BAND + 1)
            if end - first < coverage * len(template):
                continue
            near = [text[a:b].encode().lower() for a, b in spans[first:end]]
            # No alignment has more words than both have in common in any order.
            if (bags[name] & Counter(near)).total() < coverage * len(template):
                continue
            pairs = align(template, near, diagonal - first)
            if len(pairs) >= coverage * len(template) and needed[name] <= {template[i] for i, _ in pairs}:
                found.append((name, len(pairs), len(template), first + pairs[0][1], first + pairs[-1][1]))
        for name, same, size, first, last in (found[k] for k in best_places(found)):
            yield name, same / size, spans[first][0], spans[last][1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *place) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for place in places(text.as_py() or "")]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)],
                ["doc_id", "licence", "coverage", "start", "end"])

    return documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        scan, "doc_id long, licence string, coverage double, start long, end long")
