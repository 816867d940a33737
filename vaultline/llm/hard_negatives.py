"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.vector_codes import FINITE
from vaultline.session import materialize

#: Vectors per tile, and how many anchors of one tile are scored at once.
TILE, BLOCK = 8192, 256
#: Scaled components beyond this count as it.
LIMIT = 2**24
#: Below this all whole numbers are exact in single precision.
EXACT = 2**24


def moduli(dims: int, bound: int) -> list[int]:
    """Primes, largest first, whose residues multiply exactly in single precision and whose product exceeds 4 * ``bound``.

    Residues lie within half a prime around zero, so a product of ``dims`` terms stays below ``EXACT``.
    """
    prime, product, found = int(min(2047, 2 * (EXACT / max(dims, 1)) ** 0.5)) + 1, 1, []
    while product <= 4 * bound:
        prime -= 1
        if prime < 3:
            raise ValueError(f"vectors of {dims} components are too long")
        if all(prime % d for d in range(2, int(prime**0.5) + 1)):
            found.append(prime)
            product *= prime
    return found


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues around zero."""
    return x - np.rint(x / x.dtype.type(prime)) * x.dtype.type(prime)


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Signed integer products of all rows, from those of their residues by each prime.

    The digits of a product in mixed radix follow one by one from the residue products; as they lie around zero, the
    sum carries the right sign.
    """
    total, digits, radix = None, [], 1
    for a, b, prime in zip(left, right, primes):
        digit = centred(a @ b.T, prime)
        below = 1
        for known, earlier in zip(digits, primes):
            digit = centred((digit - centred(known, prime)) * np.float32(pow(earlier, -1, prime)), prime)
            below *= earlier
        digits.append(digit)
        total = digit.astype(np.int64) * radix + (0 if total is None else total)
        radix *= prime
    return total


def best_columns(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` best allowed scores of each row; of equal scores the first columns count."""
    lowest = np.iinfo(np.int64).min
    open_ = np.where(allowed, scores, lowest)
    if open_.shape[1] > most:
        least = np.partition(open_, open_.shape[1] - most, axis=1)[:, -most]
        allowed = allowed & (open_ >= least[:, None])
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < most], columns[place < most]


def _tiles(rows: DataFrame, dims: int, tiles: int, extra: list[str]) -> DataFrame:
    """Rows packed ``TILE`` at a time, dealt by their id; of rows with one id the first by label and vector stays."""

    def pack(tile: pa.Table) -> pa.Table:
        frame = pd.DataFrame({"id": tile["id"].to_numpy(), "label": tile["label"].to_numpy()})
        x = tile["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(frame), dims).astype(np.int32)
        order = np.lexsort((*x.T[::-1], frame["label"], frame["id"]))
        order = order[np.append(True, np.diff(frame["id"].to_numpy()[order]) != 0)]
        columns = [frame["id"].to_numpy()[order], frame["label"].to_numpy()[order], x[order]]
        columns += [np.array(tile[c].to_pylist(), np.int64).reshape(len(frame), -1)[order] for c in extra]
        return pa.table({"tile": [tile["tile"][0].as_py()], **{c: pa.array([v.tobytes()], pa.binary()) for c, v in
                                                              zip(["ids", "labels", "vectors", *extra], columns)}})

    packed = rows.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("long")).groupBy("tile").applyInArrow(
        pack, "tile long, ids binary, labels binary, vectors binary" + "".join(f", {c} binary" for c in extra))
    return materialize(packed, "tiles")


def _cells(anchors: DataFrame, rows: DataFrame, across: int, down: int) -> DataFrame:
    """Every tile of anchors beside every tile of rows, as pairs of lines with one ``cell`` number."""
    def place(tiles: DataFrame, other: int, number: Column, is_anchor: bool) -> DataFrame:
        return tiles.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(other - 1)))).withColumn(
            "cell", number).withColumn("is_anchor", F.lit(is_anchor)).drop("tile", "other")

    left = place(anchors, across, F.col("tile") * across + F.col("other"), True)
    right = place(rows, down, F.col("other").cast("long") * across + F.col("tile"), False)
    return left.unionByName(right, allowMissingColumns=True)


def _scored(cell: pa.Table, dims: int, primes: list[int]) -> Iterator[tuple]:
    """Anchors of a cell ``BLOCK`` at a time: their position, ids, labels and windows, the rows' ids and labels, all scores."""
    sides = {line["is_anchor"]: line for line in cell.to_pylist()}
    if len(sides) < 2:
        return
    (a_ids, a_labels, a), (ids, labels, x) = (
        (np.frombuffer(s["ids"], np.int64), np.frombuffer(s["labels"], np.int64),
         np.frombuffer(s["vectors"], np.int32).reshape(-1, dims).astype(np.float64)) for s in (sides[True], sides[False]))
    residues = [centred(x, p).astype(np.float32) for p in primes]
    windows = np.frombuffer(sides[True].get("positives") or b"", np.int64).reshape(len(a_ids), -1)
    for start in range(0, len(a_ids), BLOCK):
        at = slice(start, start + BLOCK)
        own = [centred(a[at], p).astype(np.float32) for p in primes]
        yield a_ids[at], a_labels[at], windows[at], ids, labels, exact_products(own, residues, primes)


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: np.concatenate(parts or [np.zeros(0, np.int64)]) for name, parts in columns.items()})


def mine_negatives(table: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score from ``low`` to ``high`` percent.

    Components become ``floor(scale * x)``; a row's score is its inner product with the anchor, an exact integer.  Higher
    scores come first, ties by smaller id.  Positives are other rows of the anchor's label, negatives rows of any other
    label.  A negative fits if ``low * positive score <= 100 * its score <= high * positive score``.

    Anchors and rows are packed into tiles, and every tile of anchors meets every tile of rows in a task of its own.
    There the rows' residues by a few small primes are multiplied in single precision, which is exact, and the scores
    follow by Chinese remaindering.  A first pass finds the positives, a second one the negatives inside the windows that
    these set.  Each task keeps only its best rows for an anchor, and a window over them picks the final ones.

    Rows with a NULL id, label or vector, or a NULL or non-finite component take no part, nor do vectors of another length
    than the longest.  Of rows with one id the first by label and vector counts.  Scaled components beyond ``LIMIT`` count
    as it.  Other columns are ignored; an empty table or one without anchors gives no rows.

    Returns ``anchor_id, positive_id, rank`` (from 1 for each positive)``, negative_id, positive_score, negative_score``.
    """
    usable = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(
        f"id IS NOT NULL AND label IS NOT NULL AND {FINITE}")
    whole = F.transform("v", lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x, F.lit(1e12)), F.lit(-1e12)) * scale),
                                                         F.lit(LIMIT)), F.lit(-LIMIT)))
    rows = usable.withColumn("v", whole)
    facts = rows.agg(F.max(F.size("v")).alias("dims"), F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                     F.max(F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x)).alias("norm")).first()
    dims, primes = facts.dims or 0, moduli(facts.dims or 0, facts.norm or 0)
    across, down = max(1, -(-facts.rows // TILE)), max(1, -(-facts.anchors // TILE))
    rows = rows.where(F.size("v") == dims)
    tiles = _tiles(rows, dims, across, [])
    anchors = rows.where("anchor").select("id", "label", "v")

    def nearest(cell: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "id": [], "score": []}
        for a_ids, a_labels, _, ids, labels, scores in _scored(cell, dims, primes):
            r, c = best_columns(scores, (a_labels[:, None] == labels) & (a_ids[:, None] != ids), positives)
            for name, values in zip(out, (a_ids[r], ids[c], scores[r, c])):
                out[name].append(values)
        return _table(out)

    found = _cells(_tiles(anchors, dims, down, []), tiles, across, down).groupBy("cell").applyInArrow(
        nearest, "anchor_id long, id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    # Id and score of each positive in turn, NULLs as a score of -1, which no negative fits.
    pairs = [F.coalesce(F.max(F.when(F.col("n") == i + 1, F.col(c))), F.lit(-1)) for i in range(positives) for c in ("id", "score")]
    windows = materialize(chosen.groupBy("anchor_id").agg(F.array(*pairs).alias("positives")), "positives")
    anchors = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")

    def fitting(cell: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        for a_ids, a_labels, windows, ids, labels, scores in _scored(cell, dims, primes):
            other = a_labels[:, None] != labels
            for k in range(0, 2 * positives, 2):
                positive = windows[:, k + 1 : k + 2]
                fits = other & (100 * scores >= low * positive) & (100 * scores <= high * positive)
                r, c = best_columns(scores, fits, negatives)
                for name, values in zip(out, (a_ids[r], windows[r, k], positive[r, 0], ids[c], scores[r, c])):
                    out[name].append(values)
        return _table(out)

    found = _cells(_tiles(anchors, dims, down, ["positives"]), tiles, across, down).groupBy("cell").applyInArrow(
        fitting, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
