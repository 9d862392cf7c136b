"""Token counts and token ids of whole texts, without merging common words again.

A byte-level tokenizer first splits a text into words and then merges the bytes of
each word by itself. So the tokens of a word never depend on its neighbours: words
that are one vocabulary entry count as one token, and every other word is merged
once by the tokenizer and remembered. Texts with special tokens, or with characters
beyond Latin script, go to the tokenizer whole, as do all texts of a tokenizer that
works another way. The results equal the tokenizer's own.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Merged words that a task remembers at most; then it starts anew.
REMEMBERED_WORDS = 500_000

_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_SPACE = "\t-\r \x85\xa0"
_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                   f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def load_tokenizer(path: str) -> str:
    """The text of a tokenizer file; tasks get it from the driver, so only the driver reads the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Merged(dict):
    """What `encode` gives for a word, worked out when it is first asked for."""

    def __init__(self, known: dict, encode):
        super().__init__(known)
        self.known, self.encode = known, encode

    def __missing__(self, word: str):
        if len(self) >= len(self.known) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.known)
        self[word] = value = self.encode(word)
        return value


def _word_merger(model: dict) -> Callable[[str], list[int]] | None:
    """A faster merger of single words, for vocabularies that are numbered in the order of merging."""
    merged = [model["vocab"].get("".join(pair.split(" ") if isinstance(pair, str) else pair)) for pair in model["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        return None
    # Byte-level files write each byte as a printable character: its own, or the next one from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if rank < 256 + len(merged)}
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordTokenizer:
    """Counts and ids of a text's tokens as the tokenizer of a `tokenizers` file gives them."""

    def __init__(self, spec: str, whole: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        special = [re.escape(x["content"]) for x in parts["added_tokens"]]
        by_word = parts["normalizer"] is None and parts["pre_tokenizer"] == _BYTE_LEVEL
        self.beyond = re.compile("|".join([*special, "[^\0-ɏ]"]) if by_word else "(?s).|$")
        merge = _word_merger(parts["model"]) or self._encode
        whole = whole or {}
        self.counts = _Merged(dict.fromkeys(whole, 1), lambda word: len(merge(word)))
        self.words = _Merged({k: v.to_bytes(4, "little") for k, v in whole.items()},
                             lambda word: struct.pack(f"<{len(ids := merge(word))}I", *ids))

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _packed(self, text: str) -> bytes:
        ids = self._encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def count(self, text: str) -> int:
        if self.beyond.search(text):
            return len(self._encode(text))
        return sum(map(self.counts.__getitem__, _WORD.findall(text)))

    def ids(self, text: str) -> bytes:
        """All ids, as little-endian unsigned 32-bit numbers."""
        if self.beyond.search(text):
            return self._packed(text)
        return b"".join(map(self.words.__getitem__, _WORD.findall(text)))


def whole_tokens(spec: str) -> dict[str, int]:
    """The vocabulary entries that, as texts of their own, encode as that one token."""
    tokenizer = Tokenizer.from_str(spec)
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    found = {}
    while batch := list(islice(ids, 10_000)):
        texts = tokenizer.decode_batch([[i] for i in batch], skip_special_tokens=False)
        for i, text, encoded in zip(batch, texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
            if encoded.ids == [i] and _WORD.fullmatch(text):
                found[text] = i
        ids = ids[len(batch):]
    return found


def find_whole_tokens(spark: SparkSession, spec: str) -> dict[str, int]:
    """whole_tokens, worked out by a task: the tokenizer would take much of the driver's memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            found = whole_tokens(spec)
            yield pa.RecordBatch.from_pydict({"text": list(found), "id": list(found.values())})

    found = spark.range(0, 1, 1, 1).mapInArrow(run, "text string, id long").toArrow()
    return dict(zip(found["text"].to_pylist(), found["id"].to_pylist()))


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the UTF-8 bytes and the tokens of every whole text.

    Returns `id_col`, `n_bytes`, `n_tokens` and `over_limit` (more tokens than
    `limit`), one row per input row. A null text counts as empty.
    """
    spec = load_tokenizer(tokenizer_path)
    whole = find_whole_tokens(documents.sparkSession, spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(spec, whole)
        for batch in batches:
            counts = [tokenizer.count(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
