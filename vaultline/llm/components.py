"""Connected components of links between rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every neighbour larger than a node is hooked to the node's smallest
    neighbour, then the smaller neighbours of a node are hooked to the smallest of them.  Both keep the components and
    never hold more links than there were.  The smallest neighbours are partial aggregates and each step is an
    equi-join, so a node with very many links is split over tasks.  Each round is stored in the shared folder.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.union(low).distinct(), "links")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the graph with the links ``left[i] - right[i]`` and the smallest node of each one's component."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


class CellLinks:
    """Links found in one block of comparisons, kept as one row per linked node."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids, copies
        self.links = np.zeros(len(ids), np.int64)
        self.stars: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Pairs of positions; every pair comes once."""
        if len(left):
            self.links += np.bincount(left, self.copies[right], len(self.ids)).astype(np.int64)
            self.links += np.bincount(right, self.copies[left], len(self.ids)).astype(np.int64)
            self.stars.append(star_edges(left, right))

    def rows(self) -> dict[str, np.ndarray]:
        """``a``: the node, ``b``: a node of its component in this block, ``links``: rows it is linked with here."""
        if not self.stars:
            empty = np.zeros(0, np.int64)
            return {"a": empty, "b": empty, "links": empty}
        node, root = star_edges(*(np.concatenate(side) for side in zip(*self.stars)))
        return {"a": self.ids[node], "b": self.ids[root], "links": self.links[node]}


CELL_SCHEMA = "a long, b long, links long"
