"""The language of a text, from all evidence there is about it.

Bayes' rule joins four kinds of evidence: how likely each language makes the text's
letter triples, the language that the markup declares, the suffix of the address
(.de, .fr) and what the other texts of the host are in. Hosts with few texts lean on
their domain, domains on their suffix, and suffixes on all texts; these counts are
grouped aggregates over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import sent_if_small

#: Labelled texts that the triples are counted in, at most.
TRAINING_TEXTS = 4_000
#: A long text speaks no louder than so many independent triples.
INDEPENDENT_TRIPLES = 60
#: How often the declared language is right.
DECLARED_RIGHT = 0.9
#: Texts of its parent that a host, domain or suffix starts from.
PARENT_TEXTS = 5.0
#: Up to this number, hosts are sent to every task.
BROADCAST_HOSTS = 500_000
UNKNOWN = "und"

_CELLS = 1 << 14
# Letters in lower case; every other ASCII character separates words.
_LETTERS = np.arange(256, dtype=np.int64)
_LETTERS[:128] = [ord(chr(i).lower()) if chr(i).isalpha() else 0 for i in range(128)]


def triples(text: bytes) -> np.ndarray:
    """Hashed counts of the triples of letters (as UTF-8 bytes) in a text."""
    raw = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    codes = (raw[:-2] * 7919 + raw[1:-1] * 263 + raw[2:] * 31) % _CELLS
    return np.bincount(codes[raw[1:-1] > 0], minlength=_CELLS)


def train_triples(texts: DataFrame, languages: list[str], id_col: str, text_col: str, lang_col: str) -> np.ndarray:
    """Log likelihood of each triple in each language, from a sample of labelled texts.

    The last row is of unknown languages, in which all triples are alike.
    """
    sample = (texts.where(F.col(lang_col).isin(languages) & F.col(text_col).isNotNull())
              .select(id_col, lang_col).orderBy(F.xxhash64(id_col)).limit(TRAINING_TEXTS))
    rows = texts.join(F.broadcast(sample.select(id_col)), id_col, "left_semi").select(lang_col, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {x: np.zeros(_CELLS) for x in languages}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[lang] += triples(text.encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages), pa.array([x.tolist() for x in counts.values()], pa.list_(pa.float64()))], ["lang", "n"])

    cells = rows.mapInArrow(count, "lang string, n array<double>").select("lang", F.posexplode("n").alias("cell", "n"))
    table = np.ones((len(languages) + 1, _CELLS))
    for r in cells.groupBy("lang", "cell").agg(F.sum("n").alias("n")).where("n > 0").collect():
        table[languages.index(r["lang"]), r["cell"]] += r["n"]
    return np.log(table / table.sum(axis=1, keepdims=True))


def identify_languages(texts: DataFrame, model: np.ndarray, languages: list[str], id_col: str = "doc_id",
                       text_col: str = "text", declared_col: str | None = None,
                       host_col: str | None = None) -> DataFrame:
    """Name the most probable language of each whole text.

    `declared_col` holds the language that the markup declares (its part before a
    hyphen counts) and `host_col` the host of the address; missing and null values
    say nothing. Returns `id_col`, `language` (null without any letters in the text),
    `probability` and `text_language`, which goes by the text alone. `und` stands for
    languages other than the given ones.
    """
    weights = model.T.copy()
    names = [*languages, UNKNOWN]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(3):
                counts = triples((text.as_py() or "").encode())
                n = counts.sum()
                at = np.flatnonzero(counts)
                found.append((counts[at] @ weights[at] * min(1, INDEPENDENT_TRIPLES / n)).tolist() if n else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))],
                                             ["id", "declared", "host", "scores"])

    def given(name: str | None) -> Column:
        return F.lower(F.col(name).cast("string")) if name else F.lit(None).cast("string")

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.regexp_extract(given(declared_col), "^[a-z]+", 0).alias(
        "declared"), given(host_col).alias("host"), F.col(text_col).cast("string").alias("text"))
    scored = rows.mapInArrow(score, "id long, declared string, host string, scores array<double>")
    scored = scored.withColumn("text_language", _best(F.col("scores"), names)).checkpoint()
    priors = _host_priors(scored, names)
    wrong = (1 - DECLARED_RIGHT) / len(languages)
    said = F.array(*[F.when(F.coalesce("declared", F.lit("")).isin(*languages), F.log(F.when(
        F.col("declared") == x, DECLARED_RIGHT).otherwise(wrong))).otherwise(0.0) for x in names])
    total = F.zip_with(F.zip_with("scores", said, lambda a, b: a + b),
                       F.coalesce("prior", F.array(*[F.lit(0.0)] * len(names))), lambda a, b: a + b)
    joined = (scored.join(sent_if_small(priors, BROADCAST_HOSTS), "host", "left").withColumn("total", total)
              .withColumn("best", F.array_max("total")))
    odds = F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))
    return joined.select(F.col("id").alias(id_col), _best(F.col("total"), names).alias("language"),
                         (1 / odds).alias("probability"), "text_language")


def page_evidence(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """What identify_languages needs to know about web pages: `page_id`, `text`, `declared` and `host`.

    `pages` has `page_id`, `url` and `html`, and `texts` the main text of each page. The declared
    language is that of the <html> element, and the host has no port. Pages without either have
    null there; of rows with equal ids, the first address and language count.
    """
    tag = F.regexp_extract("html", r"(?i)<html\b([^>]*)", 1)
    declared = F.regexp_extract(tag, r"(?i)(?:^|\s)(?:xml:)?lang\s*=\s*[\"']?([a-z]+)", 1)
    host = F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    evidence = pages.groupBy("page_id").agg(*[F.min(F.nullif(c, F.lit(""))).alias(n) for c, n in ((declared, "declared"), (host, "host"))])
    return texts.select("page_id", "text").join(evidence, "page_id")


def _best(scores: Column, names: list[str]) -> Column:
    at = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.when(scores.isNotNull(), F.element_at(F.array(*map(F.lit, names)), at))


def _host_priors(scored: DataFrame, names: list[str]) -> DataFrame:
    """Log prior of each language on each host, smoothed by its domain, suffix and all texts."""
    counts = [F.count(F.when(F.col("text_language") == x, 1)).cast("double").alias(f"n{i}") for i, x in enumerate(names)]
    hosts = scored.where("text_language is not null and host is not null").groupBy("host").agg(*counts).checkpoint()
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)).withColumn(
        "suffix", F.substring_index("host", ".", -1))
    columns = [f"n{i}" for i in range(len(names))]
    sums = [x or 0.0 for x in hosts.agg(*map(F.sum, columns)).first()]
    share = sum(sums) + PARENT_TEXTS
    overall = F.array(*[F.lit((n + PARENT_TEXTS / len(names)) / share) for n in sums])

    def level(keys: list[str], parent: DataFrame | None) -> DataFrame:
        counted = hosts.groupBy(*keys).agg(F.array(*map(F.sum, columns)).alias("n"))
        counted = counted.withColumn("p", overall) if parent is None else counted.join(parent, keys[:-1])
        texts = F.aggregate("n", F.lit(PARENT_TEXTS), lambda a, x: a + x)
        return counted.withColumn("texts", texts).select(
            *keys, F.zip_with("n", "p", lambda n, p: (n + PARENT_TEXTS * p) / F.col("texts")).alias("p"))

    host = level(["suffix", "domain", "host"], level(["suffix", "domain"], level(["suffix"], None)))
    return host.select("host", F.transform("p", lambda x: F.log(x)).alias("prior"))
