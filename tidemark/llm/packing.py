"""Packing documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for how sequences can be filled.
So the choice is made on the length histogram, which has at most `capacity` rows:
a linear program over configurations (multisets of lengths that fit a sequence) is
solved by multiplicative weights, where a knapsack over the current weights prices
the next configuration. Its solution is rounded up as far as there are pieces, solved
again for what is left, and the last few pieces go where they fit best. Each piece then finds its
place from its rank among the pieces of its length, in a distributed join.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokens import WordTokenizer, find_whole_tokens, load_tokenizer

#: Rounds of the linear program; each places an equal share of every length.
STEPS = 6
#: How fast the worth of a length falls as more of it is placed.
RATE = 0.1
#: Pieces that are numbered together in one task.
RANKED_TOGETHER = 200_000


def fill_rooms(worth: np.ndarray, capacity: int) -> list[int]:
    """Knapsack over lengths: for each room, the piece to put in first so that its pieces are worth most."""
    best = np.zeros(capacity + 1)
    first = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = worth[room:0:-1] + best[:room]
        rest = int(value.argmax())
        best[room], first[room] = value[rest], room - rest
    return first.tolist()


def _fractional(counts: np.ndarray, capacity: int) -> Counter[tuple]:
    """How often to use each configuration, by multiplicative weights.

    Every round raises the share of each length that is placed by the same step. A
    length's worth grows a little faster than the length, as long pieces are harder
    to place, and falls the more of it is placed already; the
    knapsack over these prices completes the configuration of each length that lags.
    """
    there = np.flatnonzero(counts)
    size = np.arange(capacity + 1) * (1 + np.arange(capacity + 1) / capacity)
    placed = np.zeros(capacity + 1)
    used: Counter[tuple] = Counter()
    for step in range(1, STEPS + 1):
        worth = np.zeros(capacity + 1)
        worth[there] = (size * np.exp(-RATE * (placed - step / STEPS)))[there]
        first = fill_rooms(worth, capacity)
        for length in there[::-1].tolist():
            lag = step / STEPS - placed[length]
            if lag <= 0:
                continue
            lengths, room = Counter([length]), capacity - length
            while room > 0:
                if counts[first[room]]:
                    lengths[first[room]] += 1
                room -= first[room]
            amount = lag * counts[length] / lengths[length]
            used[tuple(sorted(lengths.items(), reverse=True))] += amount
            for x, n in lengths.items():
                placed[x] += amount * n / counts[x]
    return used


def _best_fit(counts: np.ndarray, capacity: int, plan: Counter[tuple]) -> Counter[tuple]:
    """Add pieces to the sequences of a plan, where the least room is left, the longest first.

    Equal pieces, and sequences that are filled alike, go together, so that the work
    depends on the number of lengths and not on that of pieces.
    """
    filled: dict[int, Counter[tuple]] = {}  # by the room that is left: contents, and how many sequences have them
    rooms: list[int] = []

    def put(room: int, contents: tuple, times: int) -> None:
        if room not in filled:
            filled[room] = Counter()
            insort(rooms, room)
        filled[room][contents] += times

    for contents, times in plan.items():
        if times:
            put(capacity - sum(x * n for x, n in contents), contents, times)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(left, capacity // length)
                put(capacity - each * length, ((length, each),), left // each)
                left %= each
                continue
            room = rooms[at]
            contents, there = filled[room].popitem()
            each = min(left, room // length)
            times = min(there, left // each)
            if times < there:
                filled[room][contents] = there - times
            elif not filled[room]:
                del filled[room], rooms[at]
            put(room - each * length, (*contents, (length, each)), times)
            left -= each * times
    return sum(filled.values(), Counter())


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple, int]]:
    """Configurations, as ((length, pieces), ...), and how many sequences use each.

    Together they hold every piece of the histogram exactly once.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan: Counter[tuple] = Counter()
    plan[((capacity, 1),)] += int(counts[capacity])
    counts[capacity] = 0
    before = np.inf
    while 0 < counts.sum() < 0.9 * before:
        before = counts.sum()
        for configuration, amount in sorted(_fractional(counts, capacity).items(), key=lambda x: -x[1]):
            times = min([ceil(amount), *(int(counts[x]) // n for x, n in configuration)])
            plan[configuration] += times
            for x, n in configuration:
                counts[x] -= times * n
    return list(_best_fit(counts, capacity, plan).items())


def _places(plan: list[tuple[tuple, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length and configuration: the ranks it takes, and where they go."""
    taken: Counter[int] = Counter()
    first = 0
    rows = []
    for configuration, times in plan:
        offset = 0
        for length, n in configuration:
            rows.append((length, taken[length], taken[length] + times * n, n, first, offset))
            taken[length] += times * n
            offset += length * n
        first += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece, a row with `doc_id`, `piece` and `length`, its sequence and offset."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = sum(histogram.values()) // RANKED_TOGETHER + 1
    places = pieces.sparkSession.createDataFrame(
        _places(plan_sequences(histogram, capacity)),
        "length long, from_rank long, to_rank long, pieces long, first_sequence long, first_offset long")
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    ranked = (grouped.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1)
        .join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    # Configurations are bounded by the capacity, not by the number of pieces.
    at = F.col("rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(places), "length").where("rank >= from_rank and rank < to_rank")
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(at / F.col("pieces")))
            .withColumn("offset", F.col("first_offset") + at % F.col("pieces") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def _cut(spec: str, whole: dict[str, int], end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(spec, whole)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(tokenizer.ids(text.as_py() or "") + end)
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start - 1) % capacity + 1 if not piece else capacity)
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most `capacity` tokens.

    A document is its token ids and then `end_id`; a null text counts as empty. A
    document that fits a sequence stays whole. A longer one is cut into pieces of
    exactly `capacity` tokens, but for the first, which may be shorter. Returns a row
    per piece: `doc_id`, `piece`, `start` (ids of the document before it), `length`,
    `ids_crc32` (of its ids as little-endian 32-bit numbers), `sequence_id` and
    `offset` there. Rows with equal ids count as further documents.
    """
    spec = load_tokenizer(tokenizer_path)
    pieces = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _cut(spec, find_whole_tokens(documents.sparkSession, spec), end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long").checkpoint()
    return pack_pieces(pieces, capacity)
