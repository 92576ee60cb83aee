"""Packing of tokenised documents into sequences of fixed capacity.

Few-document length patterns that fill a sequence are fitted to the histogram
of piece lengths by non-negative least squares; rounded repeat counts give most
sequences, and best-fit decreasing packs what is left over.

The plan needs only the histogram, whose size is bounded by the capacity.  It
assigns places by length and rank among the pieces of that length, and prefix
sums over input parts give the ranks, so pieces never meet in one task.

A null or empty text is one piece with the end id alone; an empty table gives
no pieces; repeated rows are packed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ensure_importable
from .components import written
from .tokens import library_encoder, strings

PIECES = "piece int, start long, length long, ids binary, part long, rank long"
#: Lengths are grouped into so many bins for the fit.
BINS = 64


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids`` (unsigned 32-bit little-endian), and ``part`` and
    ``rank``, the input partition and the place among its pieces of equal
    length.  Of a longer document only the first piece may be short.  Write
    the result before packing, so that parts stay as they are."""
    ensure_importable(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, "i8")
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                rows: list[tuple] = []
                for k, encoded in enumerate(encoder.encode(strings(batch.column("text")))):
                    ids = encoded + np.array([end_id], "<u4").tobytes()
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        rows.append((k, piece, a, b - a, ids[4 * a : 4 * b], part, seen[b - a]))
                        seen[b - a] += 1
                place, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(place)), *map(pa.array, columns, kinds)],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "rank"],
                )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_id}, {PIECES}")


def _least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = -np.inf
        if gradient.max(initial=-np.inf) <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[gradient.argmax()] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (fit <= 1e-12)
            if not low.any():
                break
            step = min(x[low] / np.maximum(x[low] - fit[low], 1e-300))
            x = x + step * (fit - x)
            active &= x > 1e-12
            x[~active] = 0
        x = fit
    return x


def _patterns() -> np.ndarray:
    """How many pieces of each bin (1 to BINS) a pattern of up to three
    pieces that fills a sequence has; one pattern per column."""
    found = []
    for a in range(1, BINS + 1):
        for b in range(0, a + 1):
            c = BINS - a - b
            if 0 <= c <= b:
                found.append(np.bincount([a, b, c], minlength=BINS + 1)[1:])
    return np.array(found, float).T


class _Plan:
    """Runs of equal sequences while they are filled."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, "i8")
        for length, count in histogram.items():
            self.left[length] = count
        self.used = np.zeros(capacity + 1, "i8")
        self.capacity = capacity
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}  # by free space: first sequence and count
        self.places: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.places.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def longest(self, most: int, least: int = 1) -> int:
        """The longest length from ``least`` to ``most`` with pieces left."""
        there = np.flatnonzero(self.left[least : most + 1])
        return least + int(there[-1]) if len(there) else 0

    def follow(self, bins: list[int], repeats: int) -> None:
        """Fill ``repeats`` sequences by a pattern: all pieces but the last
        come from their bins, and the last is the longest that fits."""
        width = self.capacity / BINS
        while repeats > 0:
            lengths: list[int] = []
            for b in bins[:-1]:
                lengths.append(self.longest(int(b * width), int((b - 1) * width) + 1))
            if 0 in lengths:
                return
            last = self.longest(self.capacity - sum(lengths))
            lengths += [last] * (last > 0)
            if last < (bins[-1] - 1) * width:
                return
            count = min(repeats, *(int(self.left[x]) // lengths.count(x) for x in lengths))
            if not count:
                return
            offset = 0
            for length in lengths:
                self.put(length, self.sequences, count, offset)
                offset += length
            self.open.setdefault(self.capacity - offset, []).append((self.sequences, count))
            self.sequences += count
            repeats -= count

    def best_fit(self) -> None:
        """Place what is left, longest first, where the least space remains."""
        for length in range(self.capacity, 0, -1):
            while count := int(self.left[length]):
                space = min((s for s in self.open if s >= length), default=None)
                if space is None:
                    # Sequences opened here take further pieces of this length.
                    first, free = self.sequences, -(-count // (self.capacity // length))
                    self.sequences += free
                    space = self.capacity
                else:
                    first, free = self.open[space].pop()
                    if not self.open[space]:
                        del self.open[space]
                taken = min(free, count)
                self.put(length, first, taken, self.capacity - space)
                self.open.setdefault(space - length, []).append((first, taken))
                if free > taken:
                    self.open.setdefault(space, []).append((first + taken, free - taken))


def plan_sequences(histogram: dict[int, int], capacity: int = 2048) -> list[tuple[int, int, int, int]]:
    """Places for all pieces of a length histogram, as runs ``(length, first
    rank, first sequence, offset)``: the piece of that length with rank
    ``first rank + i`` goes to sequence ``first sequence + i``."""
    plan = _Plan(histogram, capacity)
    counts = np.zeros(BINS)
    for length, count in histogram.items():
        counts[-(-length * BINS // capacity) - 1] += count
    patterns = _patterns()
    repeats = np.floor(_least_squares(patterns, counts)).astype(int)
    for i in np.argsort(-repeats, kind="stable"):
        bins = [b + 1 for b in np.flatnonzero(patterns[:, i])[::-1] for _ in range(int(patterns[b, i]))]
        plan.follow(bins, int(repeats[i]))
    plan.best_fit()
    return sorted(plan.places)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (a written table with ``length``, ``part`` and ``rank`` as
    ``cut_documents`` gives them) with ``sequence_id`` and ``offset`` in place
    of ``part`` and ``rank``."""
    ensure_importable(pieces.sparkSession)
    by_part = pieces.groupBy("length", "part").count()
    histogram = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = np.array(plan_sequences(histogram, capacity), "i8").reshape(-1, 4)
    # Runs are found by length and rank in one number.
    keys = places[:, 0] * 2**48 + places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * 2**48 + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": places[run, 2] + rank - places[run, 1], "offset": places[run, 3]})

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # Spark knows the size of a written table: it broadcasts a small one, so that
    # ids are not shuffled, and sorts and merges beyond its threshold.
    bases = written(by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("base")), "piece-ranks")
    ranked = pieces.join(bases, ["length", "part"]).withColumn("place", place("length", F.col("base") + F.col("rank")))
    return ranked.select(*[c for c in pieces.columns if c not in ("part", "rank")], "place.sequence_id", "place.offset")
