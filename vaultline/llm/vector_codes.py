"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import discard, materialize

#: Scaled components beyond this count as it, so that squared distances fit 64 bits.
LIMIT = 2**27
#: What single precision may add to or take from a bound.
SLACK = np.float32(1e-6)
#: Share of parts that may need a comparison with every entry before fewer entries are remembered for each.
FULL_SHARE = 0.01

FINITE = "v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows to ``entries``: all of them (k, w), or those chosen for each row (n, z, w)."""
    if entries.ndim == 3:
        return ((x[:, None, :].astype(np.int64) - entries) ** 2).sum(axis=2)
    largest = 2 * max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if x.shape[1] * int(largest) ** 2 < 2**53 else np.int64  # whole numbers that doubles hold exactly
    a, b = x.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Nearest:
    """The nearest codebook entry of every row of one part, kept from round to round with bounds on distances.

    ``near`` holds each row's entry and the next ``b`` ones.  ``high`` bounds the distance to the first from above;
    ``low`` bounds those to the others from below, its last column those to all entries not in ``near``.
    """

    def __init__(self, near: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.near, self.low, self.high = near, low, high

    @classmethod
    def compare(cls, x: np.ndarray, book: np.ndarray, b: int) -> Nearest:
        """Compare rows with every entry; of equally near ones the first counts."""
        squares = squared_distances(x, book)
        order = np.argsort(squares, axis=1, kind="stable")
        far = np.sqrt(np.take_along_axis(squares, order, axis=1)).astype(np.float32)
        far = np.pad(far, ((0, 0), (0, max(0, b + 2 - len(book)))), constant_values=np.inf)
        order = np.pad(order, ((0, 0), (0, max(0, b + 1 - len(book)))), mode="edge")
        return cls(order[:, : b + 1].astype(np.uint16), far[:, 1 : b + 2] * (1 - SLACK), far[:, 0] * (1 + SLACK))

    def remember(self, b: int) -> None:
        """Keep ``b`` entries besides the nearest; the last bound takes in those left out."""
        self.near = self.near[:, : b + 1]
        self.low = np.column_stack([self.low[:, :b], self.low[:, b:].min(axis=1)])

    def follow(self, x: np.ndarray, book: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """Find the nearest entries after each entry moved by ``moved``; how many bounds each row had to look behind."""
        b = self.near.shape[1] - 1
        shift = np.column_stack([moved[self.near[:, 1:]], np.full(len(x), moved.max(initial=0))]).astype(np.float32)
        low = self.low - shift - SLACK * (np.where(np.isinf(self.low), 0, np.abs(self.low)) + shift)
        self.low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        self.high = (self.high + moved[self.near[:, 0]].astype(np.float32)) * (1 + SLACK)
        open_ = np.flatnonzero(self.high >= self.low[:, 0])
        own = squared_distances(x[open_], book[self.near[open_, :1]])[:, 0]
        self.high[open_] = np.sqrt(own).astype(np.float32) * (1 + SLACK)
        needed = np.zeros(len(x), np.int64)
        needed[open_] = (self.high[open_, None] >= self.low[open_]).sum(axis=1)
        for z in range(1, b + 1):
            rows = np.flatnonzero(needed == z)
            if not len(rows):
                continue
            near = self.near[rows, : z + 1]
            squares = squared_distances(x[rows], book[near])
            order = np.lexsort((near, squares), axis=1)
            far = np.sqrt(np.take_along_axis(squares, order, axis=1)).astype(np.float32)
            self.near[rows, : z + 1] = np.take_along_axis(near, order, axis=1)
            self.high[rows], self.low[rows, :z] = far[:, 0] * (1 + SLACK), far[:, 1:] * (1 - SLACK)
        rows = np.flatnonzero(needed > b)
        if len(rows):
            new = Nearest.compare(x[rows], book, b)
            self.near[rows], self.low[rows], self.high[rows] = new.near, new.low, new.high
        return needed


def _sums(x: np.ndarray, entry: np.ndarray, entries: int) -> np.ndarray:
    """For each entry, the sum of every component over its rows, and their number."""
    columns = [np.bincount(entry, weights=c, minlength=entries) for c in x.T] + [np.bincount(entry, minlength=entries)]
    return np.column_stack(columns).astype(np.int64)


def _list(values: pa.Array) -> pa.Array:
    """An array as the only value of a list column."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Learn a codebook for each part position over all vectors, and code every vector by its parts' nearest entries.

    Components become ``floor(scale * x)``; from there on all results are exact integers.  A codebook starts as that part
    of the vectors with the ``entries`` smallest ids (at most 65,536).  A round gives each part its nearest entry (the
    first of equally near ones) and then moves every entry to the componentwise floor of its parts' mean; entries
    without parts stay.  Between rounds each part keeps its closest entries with bounds on their distances.  Only where
    those leave a doubt are distances computed again.

    Blocks of vectors and their bounds are stored after each round, and the table before is removed.  What reaches the
    driver is one number per codebook component.

    Vectors that are NULL or hold NULL or non-finite components are left out.  Those of another length than the vector
    with the smallest id get a NULL code and error.  Lengths that ``parts`` does not divide give parts that differ by
    one component.  Repeated rows count as often as they occur; other columns are ignored; an empty table gives none.

    Returns ``<id_col>, code`` (two hex digits a part, four where ``entries`` exceeds 256)``, error`` (squared distance
    to the coded vector)``, label_error`` (errors summed over equal labels, NULLs together)``, codebooks_sha256``.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("v")).where(FINITE)
    first = rows.select("v").orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    dims = len(first[0].v) if first else 0
    edges = [dims * p // parts for p in range(parts + 1)]
    spans = list(zip(edges, edges[1:]))

    def whole(x: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(scale * x), -LIMIT, LIMIT).astype(np.int32)

    first = [r.v for r in first if len(r.v) == dims]
    start = whole(np.array(first, np.float64).reshape(len(first), dims)).astype(np.int64)
    books, k, b = [start[:, i:j] for i, j in spans], len(start), max(1, entries // 4)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = (f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, v binary, near binary, low binary, high binary, "
              "b int, sums array<long>")

    def block(ids: pa.Array, labels: pa.Array, x: np.ndarray, found: list[Nearest], needed: np.ndarray) -> pa.RecordBatch:
        sums = np.concatenate([*(_sums(x[:, i:j], n.near[:, 0], k).ravel() for n, (i, j) in zip(found, spans)), needed])
        stacked = [np.stack([getattr(n, name) for n in found]).tobytes() for name in ("near", "low", "high")]
        return pa.RecordBatch.from_arrays(
            [_list(ids), _list(labels), *(pa.array([data], pa.binary()) for data in (x.tobytes(), *stacked)),
             pa.array([found[0].near.shape[1] - 1], pa.int32()), _list(pa.array(sums, pa.int64()))],
            names=["ids", "labels", "v", "near", "low", "high", "b", "sums"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = whole(batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), dims))
                found = [Nearest.compare(x[:, i:j], book, b) for book, (i, j) in zip(books, spans)]
                yield block(batch.column(0), batch.column(1), x, found, np.zeros(entries + 2, np.int64))

    def blocks(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], moved: list[np.ndarray], b: int) -> Iterator[tuple]:
        """Stored blocks with their nearest entries brought up to date."""
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (batch.column(c)[row].values for c in (0, 1))
                v, near, low, high = (batch.column(c)[row].as_buffer() for c in (2, 3, 4, 5))
                x, n, had = np.frombuffer(v, np.int32).reshape(len(ids), dims), len(ids), batch.column(6)[row].as_py() + 1
                stored = zip(np.frombuffer(near, np.uint16).reshape(parts, n, had).copy(),
                             np.frombuffer(low, np.float32).reshape(parts, n, had),
                             np.frombuffer(high, np.float32).reshape(parts, n))
                found, needed = [Nearest(*s) for s in stored], np.zeros(entries + 2, np.int64)
                for part, book, move, (i, j) in zip(found, books, moved, spans):
                    part.remember(b)
                    needed += np.bincount(part.follow(x[:, i:j], book, move), minlength=entries + 2)
                yield ids, labels, x, found, needed

    state = materialize(rows.where(F.size("v") == dims).mapInArrow(begin, schema), "vector-codes")
    for done in range(1, rounds + 1):
        total = state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        sums = np.array([r.n for r in total] or np.zeros(k * (dims + parts) + entries + 2), np.int64)
        old, moved, at = books, [], 0
        books = []
        for book in old:
            part = sums[at : at + k * (book.shape[1] + 1)].reshape(k, book.shape[1] + 1)
            at += part.size
            books.append(np.where(part[:, -1:] > 0, part[:, :-1] // np.maximum(part[:, -1:], 1), book))
            moved.append(np.sqrt(((books[-1] - book) ** 2).sum(axis=1)) * (1 + 1e-6))
        if done > 2:  # the first comparison says nothing of how many bounds suffice
            behind = sums[at:][::-1].cumsum()[::-1]  # parts that had to look behind so many bounds, or more
            while b > max(1, entries // 8) and behind[b] <= FULL_SHARE * behind[0]:
                b -= 1
        if done < rounds:
            def step(batches, books=books, moved=moved, b=b):
                return (block(*found) for found in blocks(batches, books, moved, b))

            before, state = state, materialize(state.mapInArrow(step, schema), "vector-codes")
            discard(before)

    digits = 2 if entries <= 256 else 4

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, x, found, _ in blocks(batches, books, moved, b):
            codes = np.column_stack([n.near[:, 0] for n in found])
            error = sum(squared_distances(x[:, i:j], book[n.near[:, :1]])[:, 0] for n, book, (i, j) in zip(found, books, spans))
            text = codes.astype(">u2" if digits == 4 else np.uint8).tobytes().hex()
            width = digits * parts
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.array([text[i : i + width] for i in range(0, len(text), width)], pa.string()),
                 pa.array(error, pa.int64())], names=["id", "label", "code", "error"])

    coded = state.mapInArrow(finish, f"id {kinds['id']}, label {kinds['label']}, code string, error long")
    other = rows.where(F.size("v") != dims).select("id", "label", F.lit(None).cast("string"), F.lit(None).cast("long"))
    coded = materialize(coded.union(other), "codes")
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    numbers = ",".join(str(n) for book in books for entry in book for n in entry)
    return coded.join(by_label.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")), "left").select(
        F.col("id").alias(id_col), "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
