"""Documents whose shingle sets overlap, found by partitioned set signatures.

Two sets of sizes a and b with Jaccard similarity of at least s differ in at most
(a + b)(1 - s)/(1 + s) elements. The hash range of the shingles is cut into
groups of PARTS parts, so many groups that among any so few differences one group
has at most one. A set therefore signs each group PARTS times, each time leaving
out another part: similar sets share a signature. The number of groups
depends on the band of sizes; a set signs for every band in which it can have a
smaller partner.

A signature whose parts happen to hold no shingle says nothing, and a fixed share of
all sets would have it. It is left out, and the set signs once more, with its hashes
dealt anew. A similar set that shares the empty signature does so too, and meets it there.

Sets that share a signature form a family around the smallest document id in it,
and families whose heads share many signatures are joined.
Each family compares its sets exactly, and only until they are known to hang
together, so copies are never expanded into all pairs. A large family is cut into
blocks, and each two blocks meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingle_sets

PARTS = 3
BAND_GROWTH = 1.25
#: The chance that two similar large sets share no signature, at most.
MISSED = 1e-10
#: The share of its signatures that a head shares with that of the family it joins.
ALIKE = 0.25
#: Times that a set may be dealt anew. Low similarities, below about 0.7, would need more; they keep empty signatures.
MOST_DEALS = 12
#: Shingles that one block of a family holds about.
BLOCK_SHINGLES = 1 << 20
#: Up to this number, the places of documents in families are sent to every task
#: (up to 100 bytes each there); more of them are joined by a shuffle.
BROADCAST_PLACES = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def groups_for(apart: int) -> int:
    """Groups of which one surely has at most one of `apart` differing elements.

    By counting, apart // 2 + 1 always suffice. Hashes spread large differences so
    evenly that fewer do, up to a chance of MISSED.
    """
    groups = np.arange(1, apart // 2 + 1)
    few = (1 - 1 / groups) ** apart + apart / groups * (1 - 1 / groups) ** max(0, apart - 1)
    enough = np.flatnonzero((1 - few) ** groups <= MISSED)
    return int(groups[enough[0]]) if len(enough) else apart // 2 + (apart > 0)


def deals_for(common: int, groups: int) -> int:
    """How often to deal sets with so many common elements, until the chance is at most
    MISSED that a signature that they share is empty each time; 0 if that is too often."""
    if not groups:
        return 1
    empty = (1 - (PARTS - 1) / (PARTS * groups)) ** common
    deals = int(np.ceil(np.log(MISSED) / np.log(empty)))
    return deals if deals <= MOST_DEALS else 0


class Signer:
    """Signatures of sorted sets of 64-bit hashes for one similarity."""

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.bands: list[tuple[int, int, int, int]] = []  # largest smaller and larger size, groups, deals
        self.starts = [1]

    def _grow(self, size: int) -> None:
        s = self.similarity
        while self.starts[-1] <= size:
            first = self.starts[-1]
            self.starts.append(max(first + 1, int(first * BAND_GROWTH)))
            small = self.starts[-1] - 1
            large = small * s.denominator // s.numerator
            apart = (small + large) * (s.denominator - s.numerator) // (s.denominator + s.numerator)
            common = -(-first * s.numerator // s.denominator)  # at least, as the union is no smaller than either set
            groups = groups_for(apart)
            self.bands.append((small, large, groups, deals_for(common, groups)))

    def _cells(self, size: int) -> Iterator[tuple[int, int]]:
        """The bands in which a set of this size signs, and its signatures there."""
        self._grow(size)
        band = int(np.searchsorted(self.starts, size, "right")) - 1
        while band >= 0 and size <= self.bands[band][1]:
            yield band, max(1, self.bands[band][2] * PARTS)
            band -= 1

    def count(self, size: int) -> int:
        return sum(cells for _, cells in self._cells(size)) if size else 0

    def signatures(self, hashes: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return np.empty(0, np.uint64)
        dealt = [_with_sums(hashes)]
        out = []
        for band, cells in self._cells(len(hashes)):
            deals = self.bands[band][3]
            for deal in range(max(1, deals)):
                if deal == len(dealt):
                    dealt.append(_with_sums(np.sort(mix(hashes ^ np.uint64(deal)))))
                values, empty = _cover(*dealt[deal], cells)
                cell = np.arange(cells, dtype=np.uint64) + np.uint64((band + 1) << 32) + np.uint64(deal << 56)
                signed = mix(values + mix(cell * _STEP))
                out.append(signed[~empty] if deals else signed)
                if not empty.any():
                    break
        return np.concatenate(out)


def _with_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    return hashes, sums


def _cover(hashes: np.ndarray, sums: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the sum of the other parts of its group, and whether they hold nothing."""
    bounds = np.arange(1, cells, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // cells)
    ends = np.concatenate([[0], np.searchsorted(hashes, bounds), [len(hashes)]])
    values, held = sums[ends[1:]] - sums[ends[:-1]], np.diff(ends)
    if cells == 1:
        return values, held == 0
    values, held = values.reshape(-1, PARTS), held.reshape(-1, PARTS)
    return ((values.sum(axis=1, dtype=np.uint64)[:, None] - values).ravel(),
            (held.sum(axis=1)[:, None] == held).ravel())


def _describe(width: int, similarity: Fraction):
    """The size of each text's set, its number of signatures and two hashes of the whole set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(similarity)
        for batch in batches:
            sizes, keys = [], []
            for hashes in shingle_sets(batch.column(1), width):
                sizes.append(len(hashes))
                keys.append(_set_key(hashes))
            keys = np.array(keys, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(map(signer.count, sizes), pa.int64()),
                 pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["id", "n_shingles", "n_signatures", "key_a", "key_b"])
    return describe


def _set_key(hashes: np.ndarray) -> tuple[np.uint64, np.uint64]:
    return mix(hashes).sum(dtype=np.uint64), mix(hashes ^ _STEP).sum(dtype=np.uint64)


def _sign(width: int, similarity: Fraction):
    """Signatures of all sets; a set that the same task has signed before is left out."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(similarity)
        done = set()
        for batch in batches:
            ids, signed = [], []
            for doc, hashes in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)):
                if len(hashes) and (key := _set_key(hashes)) not in done:
                    done.add(key)
                    ids.append(doc)
                    signed.append(signer.signatures(hashes))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(x) for x in signed])),
                     pa.array(np.concatenate(signed).view(np.int64))], ["id", "signature"])
    return sign


def linked(one: np.ndarray, common: np.ndarray, others: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Whether sets of the given sizes with so many common elements are similar enough."""
    return common * similarity.denominator >= similarity.numerator * (one + others - common)


def spanning_links(sets: list[np.ndarray], similarity: Fraction) -> Iterator[tuple[int, int]]:
    """Links that connect all sets which direct links connect, as pairs of positions."""
    numbers, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(len(numbers), np.int32)
    rest = np.arange(len(sets))
    rest_ids, rest_starts = ids, starts[:-1]
    queue: list[int] = []
    while len(rest):
        now = queue.pop() if queue else int(rest[0])
        mine = ids[starts[now]:starts[now + 1]]
        marked[mine] = 1
        common = np.add.reduceat(marked[rest_ids], rest_starts)
        marked[mine] = 0
        near = linked(sizes[now], common, sizes[rest], similarity)
        if near.any():
            found = [int(x) for x in rest[near] if x != now]
            yield from ((now, x) for x in found)
            queue += found
            rest_ids = rest_ids[np.repeat(~near, sizes[rest])]
            rest = rest[~near]
            rest_starts = np.concatenate([[0], np.cumsum(sizes[rest])])[:-1]


def _compare(width: int, similarity: Fraction):
    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        sets = [x for part in table.column("text").chunks for x in shingle_sets(part, width)]
        links = list(spanning_links(sets, similarity))
        return pa.table({"one": pa.array([ids[a] for a, _ in links], pa.int64()),
                         "other": pa.array([ids[b] for _, b in links], pa.int64())})
    return compare


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents whose sets of `width`-word shingles are similar.

    Two documents are linked when the Jaccard similarity of their sets is at least
    `similarity`, a decimal or a fraction as text. Returns `id_col`, `n_shingles`
    (the size of the set) and `component_id`, the smallest id reachable by links,
    itself included; one row per document. A null text counts as empty, and texts
    without words are linked with nothing. Ids must not be null or repeated.
    Whole texts are compared, and every link is exact. Two similar sets are missed with a
    chance of under 3 * MISSED.
    """
    level = Fraction(similarity)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = texts.mapInArrow(_describe(width, level), "id long, n_shingles long, n_signatures long, key_a long, key_b long").checkpoint()
    signed = texts.mapInArrow(_sign(width, level), "id long, signature long")
    stars = (signed.withColumn("family", F.min("id").over(Window.partitionBy("signature")))
             .where("family != id").groupBy("family", "id").agg(F.count(F.lit(1)).alias("shared")).checkpoint())
    same = sets.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("id").alias("first"), F.count("id").alias("n"))
    repeats = sets.join(same.where("n > 1"), ["key_a", "key_b"]).select(F.col("id").alias("one"), F.col("first").alias("other"))
    links = _family_links(texts, sets.select("id", "n_shingles"), _join_families(stars, sets), width, level)
    components = connected_components(links.union(repeats), "one", "other")
    return (sets.select("id", "n_shingles").join(components, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id")))


def _join_families(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """Let families whose heads are much alike be one, so that copies are in one family and not in many."""
    heads = stars.select(F.col("family").alias("id")).distinct()
    alike = stars.join(heads, "id").join(sets.select("id", "n_signatures"), "id").where(
        F.col("shared") >= ALIKE * F.col("n_signatures"))
    joined = connected_components(alike, "family", "id").select(F.col("id").alias("family"), "component").checkpoint()
    return (stars.select("family", "id").union(heads.select("id", "id")).join(joined, "family", "left")
            .select(F.coalesce("component", "family").alias("family"), "id").distinct().checkpoint())


def _family_links(texts: DataFrame, sizes: DataFrame, families: DataFrame, width: int,
                  level: Fraction) -> DataFrame:
    """Compare the sets of each family exactly."""
    members = families.join(sizes, "id")
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("long").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("block"))
    tiles = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        others, lambda x: F.least(x, F.col("block")) * F.col("blocks") + F.greatest(x, F.col("block"))))
    # A document has few places: no more than signatures, times the blocks of a large family.
    places = (members.join(blocks, "family").withColumn("block", block)
              .select("id", "family", F.explode(tiles).alias("tile"))
              .groupBy("id").agg(F.collect_list(F.struct("family", "tile")).alias("places")).checkpoint())
    few = places.agg(F.sum(F.size("places"))).first()[0] or 0
    wanted = texts.join(F.broadcast(places) if few <= BROADCAST_PLACES else places, "id")
    return (wanted.select("id", "text", F.inline("places")).groupBy("family", "tile")
            .applyInArrow(_compare(width, level), "one long, other long"))
