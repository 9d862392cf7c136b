"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard
transform) and hashed to the axis, with its sign, that it is closest to. Two to four
such hashes make a bucket, in each of several tables. A vector lives in its own bucket
of a table and also visits those of its second choices (multiprobe), so that vectors at
a cosine of 0.98 meet with a probability of over 0.9999 at up to 768 dimensions. All
pairs that meet are verified by cosine in double precision.

The more vectors share a label, the more hashes make a bucket: a vector then meets few
strangers however many there are. More tables make up for the pairs that this parts.

A pair that meets several times is counted only where it meets first. Large buckets
are cut into blocks, and each two blocks meet in one task, which returns counts and
a spanning forest, never the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.joins import sent_if_small

SEED = 17
#: Unrelated vectors that one meets in a table, about, before its buckets get another hash.
STRANGERS = 64
#: Each hash doubles the places of a vector in a table, and four are enough for billions of vectors.
MOST_HASHES = 4
#: Up to this number, labels are sent to every task.
BROADCAST_LABELS = 100_000
#: Vectors in a block of a large bucket, about.
BLOCK_VECTORS = 1024


def _hadamard(x: np.ndarray) -> np.ndarray:
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        half *= 2
    return x


def axes_of(size: int) -> int:
    """The axes that vectors of so many dimensions are rotated in."""
    return max(2, 1 << (size - 1).bit_length())


def hashes_for(vectors: Column, size: Column) -> Column:
    """Hashes in a bucket for so many vectors of a label: enough that each meets at most STRANGERS in a table."""
    needed = F.ceil(F.log(vectors / STRANGERS) / F.log(size / 2))
    return F.when(size <= 4, 2).otherwise(F.least(F.lit(MOST_HASHES), F.greatest(F.lit(2), needed))).cast("int")


def tables_for(hashes: int) -> int:
    return 2 + 2 * hashes


def closest_axes(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """For each vector, table and hash, the closest and second closest signed axis."""
    n, size = vectors.shape
    wide = np.zeros((n, axes_of(size)))
    wide[:, :size] = vectors
    random = np.random.default_rng(SEED)
    out = np.empty((n, tables_for(hashes), hashes, 2), np.int64)
    for table in range(out.shape[1]):
        for part in range(hashes):
            turned = wide
            for signs in random.choice([-1.0, 1.0], (3, wide.shape[1])):
                turned = _hadamard(turned * signs)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            out[:, table, part] = 2 * axes + (np.take_along_axis(turned, axes, 1) > 0)
    return out


def _buckets(vectors: np.ndarray, hashes: int) -> np.ndarray:
    """The numbers of a vector's own and visited buckets, its own first: [vector, table, bucket]."""
    axes = closest_axes(vectors, hashes)
    numbers = np.zeros((*axes.shape[:2], 1), np.int64)
    for part in range(hashes):
        numbers = (numbers[..., None] * (2 * axes_of(vectors.shape[1])) + axes[:, :, part, None]).reshape(*axes.shape[:2], -1)
    return numbers


def _units(vectors: pa.ListArray | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes = np.asarray(batch.column(2).value_lengths()), np.asarray(batch.column(3))
        for size, count in np.unique(np.stack([sizes, hashes]), axis=1).T.tolist():
            part = batch.filter(pa.array((sizes == size) & (hashes == count)))
            buckets = _buckets(_units(part.column(2), size), count)
            vectors, tables, places = buckets.shape
            row = pa.array(np.repeat(np.arange(vectors), tables * places))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), pa.array(np.full(len(row), size, np.int32)),
                 part.column(3).take(row), pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), places), vectors)),
                 pa.array(buckets.ravel()), pa.array(np.tile(np.arange(places) == 0, vectors * tables))],
                ["id", "label", "size", "hashes", "table", "bucket", "own"])


def _meets(buckets: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For pairs of positions: the table and bucket where they meet first, as [pair, 2]."""
    result = np.full((len(one), 2), -1)
    for table in range(buckets.shape[1] - 1, -1, -1):
        a, b = buckets[one, table], buckets[other, table]
        in_a = (a[:, :1] == b).any(axis=1)  # the other lives in or visits this one's bucket
        in_b = (b[:, :1] == a).any(axis=1)
        far = np.int64(2**62)
        bucket = np.minimum(np.where(in_a, a[:, 0], far), np.where(in_b, b[:, 0], far))
        met = in_a | in_b
        result[met, 0], result[met, 1] = table, bucket[met]
    return result


def _compare(cosine: float):
    def compare(rows: pa.Table) -> pa.Table:
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        block = rows.column("block").to_numpy()
        units = _units(rows.column("vector"), rows.column("size")[0].as_py())
        near = np.triu(units @ units.T >= cosine, 1)
        if rows.column("tile_a")[0].as_py() != rows.column("tile_b")[0].as_py():
            near &= block[:, None] != block  # pairs inside a block meet in a tile of their own
        one, other = np.nonzero(near)
        if len(one):
            used = np.union1d(one, other)
            buckets = _buckets(units[used], rows.column("hashes")[0].as_py())
            first = _meets(buckets, np.searchsorted(used, one), np.searchsorted(used, other))
        else:
            first = np.empty((0, 2), np.int64)
        here = (first == [rows.column("table")[0].as_py(), rows.column("bucket")[0].as_py()]).all(axis=1)
        one, other = one[here], other[here]
        links = np.bincount(one, copies[other], len(ids)) + np.bincount(other, copies[one], len(ids))
        parent = _forest(len(ids), one, other)
        told = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[told]), "links": pa.array(links[told].astype(np.int64)),
                         "linked_id": pa.array(ids[parent[told]])})
    return compare


def _forest(n: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each position, another one so that these links connect what all links connect; roots have themselves."""
    order = np.argsort(np.concatenate([one, other]), kind="stable")
    ends = np.concatenate([other, one])[order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate([one, other]), minlength=n))])
    parent = np.arange(n)
    seen = np.zeros(n, bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root] = True
        queue = [root]
        while queue:
            now = queue.pop()
            new = ends[starts[now]:starts[now + 1]]
            new = new[~seen[new]]
            seen[new] = True
            parent[new] = now
            queue += new.tolist()
    return parent


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least `cosine`.

    Returns one row per vector: `id_col`, `n_links` (other vectors linked directly),
    `component_id` (smallest id reachable by links, itself included) and `kept`
    (whether that is itself). Vectors that are null, empty or zero or hold null or
    non-finite components link with nothing, and neither do those without a label.
    Ids must not be null or repeated.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    usable = rows.where(F.col("label").isNotNull() & usable)
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies")).checkpoint()
    sized = distinct.withColumn("size", F.size("vector"))
    hashes = sized.groupBy("label", "size").agg(F.count("id").alias("n")).select(
        "label", "size", hashes_for(F.col("n"), F.col("size")).alias("hashes")).checkpoint()
    places = (sized.join(sent_if_small(hashes, BROADCAST_LABELS), ["label", "size"])
              .select("id", "label", "vector", "hashes").mapInArrow(
                  _place, "id long, label string, size int, hashes int, table int, bucket long, own boolean").checkpoint())
    bucket = ["label", "size", "hashes", "table", "bucket"]
    used = (places.groupBy(*bucket).agg(F.count("id").alias("n"), F.bool_or("own").alias("lived_in"))
            .where("n > 1 and lived_in")
            .select(*bucket, F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = (places.join(used, bucket).withColumn("block", block).select("*", others.alias("met"))
             .select("id", *bucket, "block", F.least("block", "met").alias("tile_a"), F.greatest("block", "met").alias("tile_b")))
    found = (tiles.join(distinct.select("id", "vector", "copies"), "id").groupBy(*bucket, "tile_a", "tile_b")
             .applyInArrow(_compare(cosine), "id long, links long, linked_id long").checkpoint())
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    repeated = usable.join(distinct.where("copies > 1").withColumnRenamed("id", "first"), ["label", "vector"]).select(
        "id", "first", "copies")
    components = connected_components(
        found.select("id", F.col("linked_id").alias("other")).union(repeated.select("id", "first")), "id", "other")
    same = F.coalesce(F.col("copies") - 1, F.lit(0))
    return (rows.select("id").join(repeated, "id", "left")
            .join(counts.withColumnRenamed("id", "first_id"), F.coalesce("first", "id") == F.col("first_id"), "left")
            .join(components, "id", "left")
            .select(F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + same).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
