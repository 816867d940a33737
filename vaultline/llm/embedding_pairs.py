"""Near-duplicate vectors: every pair compared by cosine, with pruning along principal axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.components import CELL_SCHEMA, CellLinks, connected_components
from vaultline.session import materialize

#: Vectors per tile, and those of one tile that are compared at once.
TILE, BLOCK = 4096, 512
#: Vectors from which the axes are fitted.  Any rotation gives the same links, so this only affects speed.
AXES_SAMPLE = 5_000
#: Share of pairs still open at which they are finished one by one.
SPARSE = 0.01
#: Room for rounding in single precision; what passes is computed again in double precision.
SLACK = 1e-4


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95) -> DataFrame:
    """Link all vectors of equal length whose cosine is ``threshold`` or more.

    Equal vectors stand as one.  Those of a length with at most ``TILE`` vectors are one comparison.  Larger lengths are
    ordered by their first principal component and cut into tiles; every pair of tiles is one comparison, dealt over
    the cluster.  Inside it, products are summed over the leading axes first; what the remaining axes can add is at most
    the product of the norms left there, and vectors that cannot reach the threshold any more drop out.

    Vectors that are NULL, empty, zero, or hold NULL or non-finite components link with nothing.  ``id_col`` must be
    unique; rows with a NULL id are left out; other columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, n_links`` (other vectors linked directly)``, component_id`` (smallest id reachable by links)
    ``, kept`` (id equals component_id).
    """
    rows = table.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")
    )
    usable = F.expr(
        "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(v, x -> x <> 0)"
    )
    unique = materialize(
        rows.where(usable).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
        "vectors",
    )
    found = materialize(_links(unique, threshold), "links")
    classes = connected_components(found.select("a", "b"))
    per_vector = (
        unique.join(found.groupBy("a").agg(F.sum("links").alias("links")), F.col("rep") == F.col("a"), "left")
        .join(classes, F.col("rep") == F.col("node"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    return (
        rows.withColumn("v", F.when(usable, F.col("v"))).join(per_vector, "v", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def principal_axes(vectors: DataFrame, dims: int) -> np.ndarray:
    """Orthogonal axes, widest first, fitted on at most ``AXES_SAMPLE`` vectors."""
    sample = vectors.orderBy(F.xxhash64("rep")).limit(AXES_SAMPLE).select("v").collect()
    return _axes(np.array([r["v"] for r in sample], np.float64).reshape(-1, dims))


def _axes(x: np.ndarray) -> np.ndarray:
    x = unit(x)
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def _links(unique: DataFrame, threshold: float) -> DataFrame:
    """Links between different vectors of one length, as rows of ``CELL_SCHEMA``."""
    size = F.size("v")
    many = unique.groupBy(size.alias("n")).count().where(F.col("count") > TILE).collect()
    found = unique.where(~size.isin([r["n"] for r in many])).groupBy(size).applyInPandas(
        lambda vectors: _one_length(vectors, threshold), CELL_SCHEMA
    )
    for r in many:
        found = found.unionByName(_tile_links(unique.where(size == r["n"]), r["n"], r["count"], threshold))
    return found


def _one_length(vectors: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare all vectors of a length that fit one tile."""
    x = np.stack(list(vectors["v"])).astype(np.float64)
    packed = [vectors["rep"].to_numpy().tobytes(), vectors["copies"].to_numpy().tobytes(), x.tobytes()]
    return similar_in_cell(pd.DataFrame([packed], columns=["reps", "copies", "vectors"]), _axes(x), threshold)


def _tile_links(unique: DataFrame, dims: int, count: int, threshold: float) -> DataFrame:
    """Links between ``count`` different vectors of length ``dims``, tile by tile."""
    axes = principal_axes(unique, dims)
    tiles = -(-count // TILE)
    placed = unique.mapInArrow(lambda b: _place(b, axes), "rep long, copies long, first double, v binary")
    bounds = np.array(placed.approxQuantile("first", [i / tiles for i in range(1, tiles)], 0.1 / tiles)) if tiles > 1 else []

    @F.pandas_udf("int")
    def tile(first: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, first).astype(np.int32))

    packed = placed.withColumn("tile", tile("first")).groupBy("tile").applyInPandas(
        _pack, "tile int, reps binary, copies binary, vectors binary"
    )
    cells = materialize(packed, "tiles").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        "tile", "reps", "copies", "vectors", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")
    )
    return cells.groupBy("low", "high").applyInPandas(lambda cell: similar_in_cell(cell, axes, threshold), CELL_SCHEMA)


def _place(batches: Iterator[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Position on the first axis, moved by up to 1e-6 so that a crowd at one point can be cut into tiles."""
    for batch in batches:
        v, reps, copies = (batch.column(batch.schema.get_field_index(c)) for c in ("v", "rep", "copies"))
        x = v.flatten().to_numpy(zero_copy_only=False).reshape(len(v), len(axes))
        exact = x.astype(np.float32) if np.array_equal(x, x.astype(np.float32)) else x
        nudge = np.random.default_rng(int(reps[0].as_py()) if len(reps) else 0).random(len(v)) * 1e-6
        first = unit(x) @ axes[:, 0] + nudge
        yield pa.RecordBatch.from_arrays(
            [reps, copies, pa.array(first), pa.array([row.tobytes() for row in exact], pa.binary())],
            names=["rep", "copies", "first", "v"],
        )


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that no square over- or underflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pack(tile: pd.DataFrame) -> pd.DataFrame:
    width = tile["v"].str.len()
    if width.nunique() > 1:  # single and double precision met in one tile
        tile = tile.assign(v=[np.frombuffer(v, "f4").astype("f8").tobytes() if len(v) < width.max() else v for v in tile["v"]])
    packed = [tile["rep"].to_numpy().tobytes(), tile["copies"].to_numpy().tobytes(), b"".join(tile["v"])]
    return pd.DataFrame([[tile["tile"].iloc[0], *packed]], columns=["tile", "reps", "copies", "vectors"])


def similar_in_cell(cell: pd.DataFrame, axes: np.ndarray, threshold: float) -> pd.DataFrame:
    """Compare the vectors of one tile with each other, or with those of another tile."""
    ids, copies, vectors = [], [], []
    for reps, n, v in zip(cell["reps"], cell["copies"], cell["vectors"]):
        ids.append(np.frombuffer(reps, np.int64))
        copies.append(np.frombuffer(n, np.int64))
        dtype = "f4" if len(v) == 4 * len(axes) * len(ids[-1]) else "f8"
        vectors.append(unit(np.frombuffer(v, dtype).reshape(-1, len(axes)).astype(np.float64)))
    found = CellLinks(np.concatenate(ids), np.concatenate(copies))
    exact = np.concatenate(vectors)
    turned = (exact @ axes).astype(np.float32)
    split = len(ids[0]) if len(ids) == 2 else 0
    for start in range(0, split or len(exact), BLOCK):
        left = np.arange(start, min(start + BLOCK, split or len(exact)))
        right = np.arange(split or start, len(exact))
        a, b = candidates(turned[left], turned[right], threshold - SLACK)
        a, b = left[a], right[b]
        a, b = (a, b) if split else (a[a < b], b[a < b])
        keep = np.concatenate([
            np.einsum("ij,ij->i", exact[a[i : i + 50_000]], exact[b[i : i + 50_000]]) >= threshold
            for i in range(0, len(a), 50_000)
        ] or [np.zeros(0, bool)])
        found.add(a[keep], b[keep])
    return pd.DataFrame(found.rows())


def candidates(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs whose product may reach ``least``, summing a few leading axes at a time.

    After each step a pair stays open if its sum so far plus the product of both suffix norms reaches ``least``.
    """
    dims, done = left.shape[1], 0
    rows, columns = np.arange(len(left)), np.arange(len(right))
    total = np.zeros((len(left), len(right)), np.float32)
    while True:
        step = max(8, done)
        total += left[rows, done : done + step] @ right[columns, done : done + step].T
        done = min(dims, done + step)
        if done == dims:
            a, b = np.nonzero(total >= least)
            return rows[a], columns[b]
        rest_l, rest_r = (np.sqrt((x[:, done:] ** 2).sum(axis=1)) for x in (left[rows], right[columns]))
        may = total + rest_l[:, None] * rest_r[None, :] >= least
        if may.mean() < SPARSE:
            a, b = np.nonzero(may)
            a, b, sums = rows[a], columns[b], total[a, b]
            for at in range(done, dims, 8):
                sums = sums + np.einsum("ij,ij->i", left[a, at : at + 8], right[b, at : at + 8])
                rest = np.sqrt((left[a, at + 8 :] ** 2).sum(axis=1) * (right[b, at + 8 :] ** 2).sum(axis=1))
                open_ = sums + rest >= least
                a, b, sums = a[open_], b[open_], sums[open_]
            return a, b
        r, c = may.any(axis=1), may.any(axis=0)
        if not (r.all() and c.all()):
            rows, columns, total = rows[r], columns[c], total[np.ix_(r, c)]
