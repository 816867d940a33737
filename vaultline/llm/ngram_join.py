"""Near-duplicate texts: a similarity join on word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.components import CELL_SCHEMA, CellLinks, connected_components
from vaultline.llm.words import MIX, WordHashes, shingles
from vaultline.session import materialize

#: Texts of a candidate group that one task compares with as many others.
TILE = 512
#: Shared n-grams counted by one matrix product.
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which a pair at ``threshold`` is found with at least ``recall``.

    A pair of similarity s meets in a band of r rows with probability s^r.  More rows leave fewer false candidates,
    but need more bands; ``max_hashes`` bounds their product.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        chance = threshold**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"no banding of {max_hashes} hashes reaches recall {recall} at similarity {threshold}")
    return best


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link texts whose sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    Words are runs without ASCII white space, A-Z lower-cased; a text of fewer than ``n`` words is one n-gram.
    Texts with equal sets are joined first and stand as one from there on.  MinHash bands, dealt out by band hash,
    propose which sets may be similar: each bucket gives one link from every member to its smallest, so a bucket of
    any size yields no more rows than members.  All sets that such links connect are then compared pair by pair on
    their full n-gram sets, in blocks of ``TILE`` by ``TILE``; nothing is capped.

    Texts that are NULL or hold no word link with nothing.  ``id_col`` must be unique; rows with a NULL id are left
    out.  Repeated texts link with each other; other columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, class_id`` (smallest id reachable by links)``, n_links`` (other rows linked directly)``, kept``.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    profiles = materialize(
        texts.mapInArrow(lambda b: _profiles(b, n, bands, rows), "id long, set_key binary, bands array<long>"), "minhash"
    )
    sets = materialize(
        profiles.where("set_key is not null").groupBy("set_key").agg(
            F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "sets",
    )
    found = materialize(_compare(texts, sets, n, threshold), "links")
    classes = connected_components(found.select("a", "b"))
    degrees = found.groupBy("a").agg(F.sum("links").alias("links"))
    linked = (
        sets.select("set_key", "rep", "copies")
        .join(degrees.withColumnRenamed("a", "rep"), "rep", "left")
        .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
        .select("set_key", F.coalesce("component", "rep").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        profiles.select("id", "set_key").join(linked, "set_key", "left")
        .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .withColumn("kept", F.col(id_col) == F.col("class_id"))
    )


def _profiles(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Digest of each text's n-gram set and one hash per MinHash band."""
    rng = np.random.default_rng(5)
    scale = rng.integers(0, 2**31, (bands * rows, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 2**32, (bands * rows, 1)).astype(np.uint32)
    weight = rng.integers(1, 2**62, (1, rows)).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    order = np.arange(1, bands + 1, dtype=np.uint64) * MIX
    words = WordHashes()
    for batch in batches:
        keys, signs = [], []
        for text in batch.column(1):
            grams = np.unique(shingles(words.of(text.as_py() or b""), n))
            if not len(grams):
                keys.append(None)
                signs.append(None)
                continue
            least = np.full(bands * rows, 2**32 - 1, np.uint32)
            values = (grams >> np.uint64(32)).astype(np.uint32)
            for at in range(0, len(values), 2048):
                np.minimum(least, (values[at : at + 2048] * scale + shift).min(axis=1), out=least)
            mixed = (least.reshape(bands, rows).astype(np.uint64) * weight).sum(axis=1) + order
            keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
            signs.append((mixed ^ (mixed >> np.uint64(31))).astype(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(signs, pa.list_(pa.int64()))],
            names=["id", "set_key", "bands"],
        )


def _compare(texts: DataFrame, sets: DataFrame, n: int, threshold: float) -> DataFrame:
    """Links between different sets, as rows of ``CELL_SCHEMA``."""
    members = sets.select("rep", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    proposed = members.join(shared, "band").select(F.col("rep").alias("a"), F.col("low").alias("b"))
    groups = connected_components(proposed)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = groups.join(sizes, "component").join(sets.select("rep", "copies"), F.col("node") == F.col("rep")).select(
        "rep", "copies", "component", "tiles", F.expr("pmod(hash(rep), tiles)").alias("tile")
    )
    cells = (
        texts.join(placed, F.col("id") == F.col("rep"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("rep", "copies", "text", "tile", "component", F.least("tile", "other").alias("low"),
                F.greatest("tile", "other").alias("high"))
    )
    return cells.groupBy("component", "low", "high").applyInPandas(
        lambda cell: similar_sets(cell, n, threshold), CELL_SCHEMA
    )


def similar_sets(cell: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    """Compare the sets of one tile with each other, or with those of another tile."""
    words = WordHashes()
    cell = cell.sort_values("tile")
    sets = [np.unique(shingles(words.of(text), n)) for text in cell["text"]]
    size = np.array([len(s) for s in sets])
    found = CellLinks(cell["rep"].to_numpy(), cell["copies"].to_numpy())
    _, gram, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    repeated = seen[gram] > 1
    row, gram = row[repeated], (np.cumsum(seen > 1) - 1)[gram[repeated]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, COLUMNS):
        part = slice(*np.searchsorted(gram, [start, start + COLUMNS]))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[row[part], gram[part] - start] = 1
        shared += block @ block.T
    tile = cell["tile"].to_numpy()
    wanted = np.triu(np.ones(shared.shape, bool), 1)
    if tile[0] != tile[-1]:
        wanted &= tile[:, None] != tile[None, :]
    inter = shared.astype(np.float64)
    wanted &= inter >= threshold * (size[:, None] + size[None, :] - inter) - 1e-9
    found.add(*np.nonzero(wanted))
    return pd.DataFrame(found.rows())
