"""Exact and near duplicates against brute force, on small made-up rows."""

import random

import numpy as np
import pytest

from vaultline.llm.components import connected_components, star_edges
from vaultline.llm.embedding_pairs import candidates, similar_vectors
from vaultline.llm.exact_dedup import exact_duplicates
from vaultline.llm.ngram_join import choose_bands, near_duplicates

WORDS = [f"w{i}" for i in range(300)]


def root_of(links, nodes):
    """Smallest reachable node of each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_chain_a_star_and_a_hot_node(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 301), (301, 300), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: r for n, r in root_of(links, {x for e in links for x in e}).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_star_edges_name_each_component_by_its_smallest_node():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.integers(0, 30, (2, 15))
        nodes, roots = star_edges(a, b)
        assert dict(zip(nodes.tolist(), roots.tolist())) == root_of(list(zip(a.tolist(), b.tolist())), nodes.tolist())


def test_exact_duplicates(spark):
    long = "x" * 5000
    texts = ["Abc", "aBC", "abc ", None, "", "É", "é", long, long + "a", long[:-1] + "Y", long[:-1] + "y", "ab", "ab\0"]
    rows = [(i, t, i, "other") for i, t in enumerate(texts)] + [(7, long, 0, "repeated row"), (None, "solo", 0, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int, rest string")
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(lower(t), []).append(i)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        group = next(g for g in groups.values() if r.doc_id in g)
        assert (r.keep_id, r.group_size) == (max(group, key=lambda i: -1 if i is None else i), len(group))
    assert sum(r.kept for r in got) == len(groups)
    assert exact_duplicates(docs.limit(0)).count() == 0


def near_rows():
    rng = random.Random(2)
    rows = []
    for i in range(0, 60, 3):
        words = rng.choices(WORDS, k=rng.choice([30, 80, 200]))
        rows.append((i, " ".join(words)))
        for k in (1, 2):
            changed = list(words)
            for _ in range(k):
                changed[rng.randrange(len(words))] = "other"
            rows.append((i + k, " ".join(changed)))
    return rows + [(100, None), (101, ""), (102, "one two"), (103, "ONE  two"), (104, rows[0][1].upper()), (105, " \n")]


def test_near_duplicates_equal_all_pairs(spark):
    rows = near_rows()
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = root_of(links, sets)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    for r in near_duplicates(docs).collect():
        assert r.class_id == root[r.doc_id] and r.n_links == sum(r.doc_id in e for e in links)
        assert r.kept == (r.class_id == r.doc_id)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("vaultline.llm.ngram_join.TILE", 4)
    base = WORDS[:120]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(20)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 19)}


def test_bands_reach_the_recall():
    for recall in (0.9, 0.99, 0.999):
        bands, rows = choose_bands(0.8, recall)
        assert 1 - (1 - 0.8**rows) ** bands >= recall and bands * rows <= 160
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999999, 8)


@pytest.mark.parametrize("tile", [16, 4096])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr("vaultline.llm.embedding_pairs.TILE", tile)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 20))
    x = np.repeat(base, 6, axis=0) + rng.normal(size=(72, 20)) * np.tile([0, 0, 0.1, 0.2, 0.25, 0.5], 12)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(80, (x[0] * 1e150).tolist())]
    unit = np.array([v for _, v in rows])
    unit = unit / np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids = [i for i, _ in rows]
    links = [(ids[a], ids[b]) for a in range(len(ids)) for b in range(a) if unit[a] @ unit[b] >= 0.95]
    odd = [(90, None), (91, [0.0] * 20), (92, [float("nan")] * 20), (93, [1.0]), (94, [None] * 20), (95, []),
           (96, [float("inf")] + [0.0] * 19)]
    root = root_of(links, ids + [i for i, _ in odd])
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, copies int")
    got = similar_vectors(table).collect()
    assert len(got) == len(rows) + len(odd) and links
    for r in got:
        assert (r.component_id, r.n_links) == (root[r.vec_id], sum(r.vec_id in e for e in links))
    assert similar_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [2.0, 4.1]),
                                                           (13, [-1.0, 2.0]), (20, [3.0]), (21, [5.0]), (22, [-5.0])]
    got = {r.vec_id: (r.component_id, r.n_links)
           for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in (10, 11, 12, 13)] == [(10, 2), (10, 2), (10, 2), (13, 0)]
    assert [got[i] for i in (20, 21, 22)] == [(20, 1), (20, 1), (22, 0)]


def test_pruned_products_lose_no_pair():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 32)) * np.linspace(3, 0.1, 32)
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    for least in (0.5, 0.8, 0.95):
        found = set(zip(*(side.tolist() for side in candidates(x[:90], x[90:], least))))
        assert found >= set(zip(*(side.tolist() for side in np.nonzero(x[:90] @ x[90:].T >= least + 1e-5))))
