"""Packing documents into as few fixed-length token sequences as possible.

Only the lengths of the pieces matter for the packing, so it is solved on the
count of pieces of each length, which has as many entries at any corpus size.
Bin completion takes the longest remaining piece, enumerates ways to fill the
rest of its sequence, applies the chosen filling to as many sequences as the
counts allow, and backtracks while the wasted space may still be reduced.  The
pieces then find their places by their rank among pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.tables import stored
from tabsight.llm.tokens import default_vocabulary, encoder

CAPACITY = 1024
END = 2
#: Steps back after which the best packing found so far is taken. Steps down aren't counted, so any number of lengths is packed to the end.
STEPS = 800

Filling = tuple[int, ...]
Plan = list[tuple[Filling, int]]


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of ``capacity`` ids if longer; the first piece may be shorter.

    Returns doc_id, piece, start, length, ids_crc32 (and ids, if wanted), with the
    task that made a piece and the piece's rank among that task's of its length.
    """
    with open(vocabulary or default_vocabulary(), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = encoder(ranks.value), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(text), np.uint32(END)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = ids[start:end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(own.tobytes()), own if keep_ids else None,
                                 task, seen[end - start]))
                    seen[end - start] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, task int, nth long")
    return pieces if keep_ids else pieces.drop("ids")


def best_fit(counts: np.ndarray) -> Plan:
    """Best-fit decreasing: each piece goes to the fullest sequence that has room. ``counts[n]``: pieces of length n."""
    open_: dict[int, dict[Filling, int]] = defaultdict(lambda: defaultdict(int))
    capacity = len(counts) - 1
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, groups in open_.items() if r >= length and groups), default=None)
            if room is None:
                each = capacity // length
                full, rest = divmod(left, each)
                for parts, copies in ((each, full), (rest, 1)):
                    if parts and copies:
                        open_[capacity - parts * length][(length,) * parts] += copies
                break
            filling, copies = open_[room].popitem()
            used = min(left, copies)
            if copies > used:
                open_[room][filling] = copies - used
            open_[room - length][(*filling, length)] += used
            left -= used
    return [(filling, copies) for groups in open_.values() for filling, copies in groups.items()]


def fillings(counts: np.ndarray, room: int, most: int = 3) -> Iterator[Filling]:
    """Ways to fill ``room`` with the pieces at hand, least waste first, up to ``most`` of them.

    Of fillings with the same total, those of few long pieces come first: they
    dominate the ones that split a piece further, as short pieces fit anywhere.
    """
    sizes = np.flatnonzero(counts[: room + 1])[::-1]
    found = 0
    if not len(sizes):
        yield ()
        return
    for total in range(room, 0, -1):
        if counts[total]:
            yield (total,)
            found += 1
        if found < most:
            for filling in _exact(counts, total, sizes):
                yield filling
                found += 1
                if found >= most:
                    return
        if found >= most:
            return


def _exact(counts: np.ndarray, total: int, sizes: np.ndarray, tries: int = 24) -> Iterator[Filling]:
    """A few fillings of two or more pieces that add up to ``total``."""
    low = np.arange(1, total // 2 + 1)
    pairs = low[(counts[low] > 0) & (counts[total - low] > (low * 2 == total))]
    if len(pairs):
        yield int(total - pairs[0]), int(pairs[0])
        return
    for first in sizes[sizes < total][:tries]:  # the longest piece, then the same for what is left
        left = counts.copy()
        taken: list[int] = []
        rest, size = total, int(first)
        while size and rest > 0:
            left[size] -= 1
            taken.append(size)
            rest -= size
            if rest == 0 or left[rest]:
                yield (*taken, *([rest] if rest else []))
                return
            low = np.arange(1, rest // 2 + 1)
            pairs = low[(left[low] > 0) & (left[rest - low] > (low * 2 == rest))]
            if len(pairs):
                yield (*taken, int(rest - pairs[0]), int(pairs[0]))
                return
            fits = np.flatnonzero(left[: min(size, rest) + 1])
            size = int(fits[-1]) if len(fits) else 0


def fewest_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences needed: no two long pieces share one, and short ones only get the room beside them.

    For every threshold t: pieces longer than capacity - t are alone among those
    of at least t, and pieces from t to half the capacity need the room that the
    other long ones leave.
    """
    capacity = len(counts) - 1
    half, sizes = capacity // 2, np.arange(capacity + 1)
    n, filled = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(half + 1)
    below = np.maximum(t - 1, 0)
    long_, middle = n[-1] - n[half], n[capacity - t] - n[half]
    room = middle * capacity - (filled[capacity - t] - filled[half])
    short = filled[half] - filled[below]
    return int((long_ + np.maximum(0, -((room - short) // capacity))).max())


def complete_bins(counts: np.ndarray, steps: int = STEPS) -> Plan:
    """Fillings and how often each is used, so that all pieces are packed into few sequences."""
    capacity = len(counts) - 1
    total = int((counts * np.arange(capacity + 1)).sum())
    least = fewest_sequences(counts)
    best = best_fit(counts)
    fewest = sum(copies for _, copies in best)
    plan: Plan = []
    used = waste = 0

    def branches(left: np.ndarray) -> Iterator[Filling]:
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        return ((longest, *f) for f in fillings(rest, capacity - longest))

    if fewest == least:
        return best
    stack = [(counts.copy(), branches(counts), 0)]
    down = True  # the first filling of a new node
    while stack and (down or steps):
        steps -= not down
        down = False
        left, options, wasted = stack[-1]
        del plan[len(stack) - 1 :]
        filling = next(options, None)
        if filling is None:
            stack.pop()
            continue
        need = np.bincount(filling, minlength=capacity + 1)
        kinds = np.flatnonzero(need)
        copies = int((left[kinds] // need[kinds]).min())
        waste = wasted + copies * (capacity - sum(filling))
        if waste > (fewest - 1) * capacity - total:  # can't beat the best packing any more
            continue
        plan.append((filling, copies))
        rest = left - copies * need
        if rest.any():
            stack.append((rest, branches(rest), waste))
            down = True
            continue
        used = sum(c for _, c in plan)
        if used < fewest:
            best, fewest = plan.copy(), used
            if fewest == least:
                break
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to the rows of ``token_pieces``; every sequence is filled from 0 without gaps.

    Null texts are packed as empty ones (their end id only), and rows that share a doc_id are packed one by one.
    """
    pieces = stored(pieces, "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    spots, taken, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for filling, copies in complete_bins(counts):
        offset = 0
        for length in filling:
            spots.append((length, taken[length], sequence, offset))
            taken[length] += copies
            offset += length
        sequence += copies
    spots = np.array(sorted(spots), dtype=np.int64).reshape(-1, 4)
    first_spot = np.searchsorted(spots[:, 0], np.arange(capacity + 2))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(rank), dtype=np.int64)
        for n in np.unique(length):
            own, begin = length == n, first_spot[n]
            at[own] = begin + np.searchsorted(spots[begin : first_spot[n + 1], 1], rank[own], side="right") - 1
        return pa.StructArray.from_arrays([pa.array(spots[at, 2] + rank - spots[at, 1]), pa.array(spots[at, 3])],
                                          ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    placed = pieces.join(ahead, ["length", "task"]).withColumn("at", place("length", F.col("ahead") + F.col("nth")))
    return placed.select(*[c for c in pieces.columns if c not in ("task", "nth")], "at.sequence_id", "at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the ids of every sequence, from packed pieces that kept theirs."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
