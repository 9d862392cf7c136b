"""How much of a text repeats itself: characters in repeated word runs and lines.

Rolling hashes find the runs of several lengths that a text holds more than once. The
characters inside their copies after the first count, each once for a length. A run
repeated at one length is repeated at all shorter ones, so each length only looks at
what the one before it left. Runs whose hashes agree are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import mix

#: The largest share of a text's word characters that copies of earlier runs of so many words may hold.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines that are equal to an earlier one.
LINE_LIMIT = 0.20
SYMBOLS = "#*$%&|<>"

_SPACE = r"[\t-\r ]+"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 22


def _split(texts: pa.StringArray, pattern: str) -> tuple[pa.StringArray, np.ndarray]:
    """The non-empty pieces of all texts in order, and the position of each piece's text."""
    pieces = pc.split_pattern_regex(texts, pattern)
    owners = np.repeat(np.arange(len(texts)), pieces.value_lengths().to_numpy(zero_copy_only=False))
    pieces = pieces.flatten()
    full = pc.not_equal(pieces, "")
    return pieces.filter(full), owners[full.to_numpy(zero_copy_only=False)]


def _ids(values: pa.StringArray) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _lengths(values: pa.StringArray) -> np.ndarray:
    return pc.utf8_length(values).to_numpy(zero_copy_only=False).astype(np.int64)


def repeated_runs(words: np.ndarray, owners: np.ndarray, lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, in rising order, mark the words inside runs that their text holds
    twice or more, and those inside copies of an earlier run.

    `words` are numbers that are equal for equal words, and `owners` the text of each word.
    """
    def inside(starts: np.ndarray) -> np.ndarray:
        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
        return np.cumsum(edges[:len(words)]) > 0

    values = mix((words.astype(np.uint64) + np.uint64(1)) * _STEP)
    hashes, size = mix((owners.astype(np.uint64) + np.uint64(1)) * _STEP), 0
    starts = np.arange(len(words))
    for length in lengths:
        for size in range(size + 1, length + 1):
            hashes = hashes[:len(words) - size + 1] * _STEP + values[size - 1:]
        starts = starts[starts <= len(words) - length]
        starts = starts[owners[starts] == owners[starts + length - 1]]
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        alike = np.flatnonzero(hashes[starts[1:]] == hashes[starts[:-1]])
        one, other = starts[alike], starts[alike + 1]
        equal = owners[one] == owners[other]
        for k in range(length):
            equal &= words[one + k] == words[other + k]
        starts = np.union1d(one[equal], other[equal])
        yield inside(starts), inside(other[equal])


def measure(texts: pa.StringArray, run_lengths: list[int]) -> dict[str, np.ndarray]:
    """The figures of repetition_measures for each text."""
    def total(owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owners, weights, len(texts)).astype(np.int64)

    words, word_owners = _split(texts, _SPACE)
    chars = _lengths(words)
    lines, line_owners = _split(texts, "\n")
    worded = pc.match_substring_regex(lines, r"[^\t-\r ]").to_numpy(zero_copy_only=False).astype(bool)
    _, first = np.unique(np.stack([line_owners, _ids(lines)]), axis=1, return_index=True)
    again = worded.copy()
    again[first] = False
    symbols = pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(zero_copy_only=False)
    runs = list(repeated_runs(_ids(words), word_owners, run_lengths))
    return {
        "n_words": total(word_owners), "word_chars": total(word_owners, chars), "n_symbols": symbols.astype(np.int64),
        "n_dup_lines": total(line_owners[again]),
        "line_chars": total(line_owners, _lengths(lines)), "dup_line_chars": total(line_owners[again], _lengths(lines)[again]),
        "run_words": np.stack([total(word_owners[found]) for found, _ in runs], axis=1),
        "run_chars": np.stack([total(word_owners[copied], chars[copied]) for _, copied in runs], axis=1)}


def _chunks(texts: pa.StringArray) -> Iterator[pa.StringArray]:
    """Cut a column so that a chunk holds one text or up to _CHUNK_BYTES."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _CHUNK_BYTES, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def repetition_measures(documents: DataFrame, run_lengths: list[int], id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Measure the repetition within each whole text.

    Words are runs of characters other than ASCII white space. Returns a row per row of
    `documents`, equal ones included: `id_col`, `n_words`, `word_chars` (characters of
    words), `n_symbols` (characters of SYMBOLS), `n_dup_lines` (lines with a word that equal
    an earlier line), `line_chars` and `dup_line_chars` (characters of all lines and of
    those), and for each of `run_lengths`, `run_words` (words inside runs that occur twice or
    more) and `run_chars` (characters of words inside copies of an earlier run). A null text counts as empty, and
    an empty text has zeros. Other columns are ignored.
    """
    lengths = sorted(run_lengths)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "line_chars", "dup_line_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _chunks(batch.column(1)):
                found = measure(texts, lengths)
                lists = {k: pa.FixedSizeListArray.from_arrays(pa.array(found[k].ravel()), len(lengths)).cast(pa.list_(pa.int64()))
                         for k in ("run_words", "run_chars")}
                columns = {id_col: batch.column(0).slice(done, len(texts))} | {k: pa.array(found[k]) for k in longs} | lists
                yield pa.RecordBatch.from_pydict(columns)
                done += len(texts)

    rows = documents.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    schema = ", ".join(f"{c} long" for c in longs)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {schema}, "
                                "run_words array<long>, run_chars array<long>")


def flag_repetitive(documents: DataFrame, run_limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """repetition_measures with `repetitive`: whether copies of runs or lines hold more of a text than the limits allow."""
    limits = sorted((run_limits or RUN_LIMITS).items())
    measures = repetition_measures(documents, [n for n, _ in limits], id_col, text_col)
    over = F.col("dup_line_chars") > line_limit * F.col("line_chars")
    for k, (_, limit) in enumerate(limits):
        over |= F.col("run_chars")[k] > limit * F.col("word_chars")
    return measures.withColumn("repetitive", over)
