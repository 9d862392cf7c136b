"""Benchmark items that long documents contain, found with DataFrame functions alone.

A shingle is a run of a few words, or all of an item that has fewer. Documents are
searched by shingles of each width that the items have.

An item of q shingles is contained when a document holds at least the share t of
them, so at most q - ceil(t q) are missing. Ordered by hash, the item's first
q - ceil(t q) + 1 shingles (its minimum hashes) then include one that the document
has. Items are partitioned by size, as the size sets how many minimum hashes they
need: a few suffice, however long the documents are. Documents are looked up by all
their shingles, so no containing document is missed, and every candidate pair is
verified by counting the item's distinct shingles in the document.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.joins import sent_if_small

#: Up to this number, hashes and ids (8 to 24 bytes each) are sent to every task.
BROADCAST_HASHES = 2_000_000


# Scripts that are written without spaces between words; all begin at U+0E00, which is quicker to tell.
_UNSPACED = r"(?=[\u0E00-\x{10FFFF}])([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: str) -> Column:
    """Words of a text: runs of letters and digits, in lower case, and single letters of unspaced scripts."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(F.col(text), _UNSPACED, " $1 ")), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of `width` words; none for fewer words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - (width - 1)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(width)]))


def _all_shingles(words: Column, widths: list[int]) -> Column:
    if len(widths) == 1:
        return _shingles(words, widths[0])
    return F.concat(*[F.coalesce(_shingles(words, w), F.array().cast("array<long>")) for w in widths])


def minimum_hashes(items: DataFrame, containment: Fraction) -> DataFrame:
    """For each item of `item` and `hashes`, the smallest hashes that a containing text cannot all lack."""
    size = F.size("hashes")
    need = F.ceil(size * F.lit(containment.numerator) / F.lit(containment.denominator))
    return items.withColumn("needed", need.cast("int")).select(
        "item", "needed", F.explode(F.slice(F.array_sort("hashes"), 1, size - F.col("needed") + 1)).alias("hash"))


def contained_items(documents: DataFrame, benchmark: DataFrame, width: int = 5, containment: str = "0.8",
                    doc_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """Find benchmark items whose shingles a document contains.

    Words are runs of letters and digits in lower case, or single letters in scripts
    written without spaces. A shingle is `width` of them, or the whole item if it has
    fewer, so a short item is contained where its words follow each other. Returns one
    row per document and contained item: `doc_id`, `item_id`, `n_shared` and `n_item`
    (distinct shingles shared and in the item) and `containment`, at least the asked
    share. Null texts and texts without words are contained in nothing and contain
    nothing. Rows with equal ids count as one document or item; other columns are ignored.
    """
    level = Fraction(containment)
    items = (benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("words"))
             .where(F.size("words") > 0).withColumn("width", F.least(F.size("words"), F.lit(width))))
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [width]
    by_width = F.coalesce(*[F.when(F.col("width") == w, _shingles(F.col("words"), w)) for w in widths])
    items = items.select("item", F.array_distinct(by_width).alias("hashes"))
    keys = minimum_hashes(items, level).checkpoint()
    wanted = items.select("item", F.explode("hashes").alias("hash"), F.size("hashes").alias("n_item")).checkpoint()
    texts = documents.select(F.col(doc_col).alias("doc"), _words(text_col).alias("words"))
    shingles = texts.select("doc", F.explode(_all_shingles(F.col("words"), widths)).alias("hash"))
    found = (shingles.join(sent_if_small(keys.select("hash").distinct(), BROADCAST_HASHES), "hash", "left_semi").distinct()
             .join(sent_if_small(keys, BROADCAST_HASHES), "hash").select("doc", "item").distinct().checkpoint())
    # Only documents with a candidate are read again, to count all their shingles in the item.
    again = texts.join(sent_if_small(found.select("doc").distinct(), BROADCAST_HASHES), "doc", "left_semi")
    shared = (again.select("doc", F.explode(_all_shingles(F.col("words"), widths)).alias("hash"))
              .join(sent_if_small(wanted.select("hash").distinct(), BROADCAST_HASHES), "hash", "left_semi").distinct())
    counted = (shared.join(sent_if_small(wanted, BROADCAST_HASHES), "hash").groupBy("doc", "item")
               .agg(F.count("hash").alias("n_shared"), F.first("n_item").cast("long").alias("n_item")))
    return (counted.where(F.col("n_shared") * F.lit(level.denominator) >= F.col("n_item") * F.lit(level.numerator))
            .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "n_shared", "n_item",
                    (F.col("n_shared") / F.col("n_item")).alias("containment")))
