"""Vector codes and hard negatives against brute force over rows made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from vaultline.llm import hard_negatives, vector_codes
from vaultline.llm.hard_negatives import centred, exact_products, mine_negatives, moduli
from vaultline.llm.vector_codes import compress_vectors

COLUMNS = "vec_id long, embedding array<double>, label int, id string, v int"


def _rows(n, dims, seed=0):
    """Vectors around a few centres, with copies, ties, odd values and columns named like internal ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = [[int(i), (centres[i % 6] + rng.normal(size=dims) * rng.choice([0.05, 0.6])).tolist(), int(i * 7 % 5), "x", 1]
            for i in rng.permutation(n)]
    for i in range(0, n, 3):
        rows[i][1] = rows[0][1]
    rows[1][1], rows[2][1], rows[4][1] = None, [math.nan] * dims, [None] * dims
    rows[5][2], rows[7][1] = None, [0.0] * dims
    return [tuple(r) for r in rows]


def _usable(rows):
    return sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])


def _codes(rows, parts, entries, rounds):
    """Plain version in whole numbers."""
    kept = _usable(rows)
    vectors = [[math.floor(4096 * x) for x in r[1]] for r in kept]
    width = len(vectors[0]) // parts
    split = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(parts)]
    books = [[list(v) for v in part[:entries]] for part in split]

    def near(v, book):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(split, books):
            own = [near(v, book)[1] for v in part]
            for k in range(len(book)):
                mine = [v for v, o in zip(part, own) if o == k]
                if mine:
                    book[k] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[near(v, book) for v in part] for part, book in zip(split, books)]
    numbers = ",".join(str(x) for book in books for e in book for x in e)
    errors = {r[0]: sum(f[i][0] for f in found) for i, r in enumerate(kept)}
    by_label = {label: sum(errors[r[0]] for r in kept if r[2] == label) for label in {r[2] for r in kept}}
    return {r[0]: ("".join(f"{f[i][1]:02x}" for f in found), errors[r[0]], by_label[r[2]],
                   hashlib.sha256(numbers.encode()).hexdigest()) for i, r in enumerate(kept)}


@pytest.mark.parametrize("n, dims, parts, entries, rounds", [(400, 8, 4, 16, 6), (9, 4, 2, 16, 3), (300, 6, 3, 5, 8)])
def test_codes_equal_plain_rounds(spark, n, dims, parts, entries, rounds):
    rows = _rows(n, dims, n)
    got = compress_vectors(spark.createDataFrame(rows, COLUMNS), parts=parts, entries=entries, rounds=rounds).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == _codes(rows, parts, entries, rounds)
    assert len(got) == len(_usable(rows))


def test_bounds_save_comparisons_and_change_nothing(monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.integers(-4000, 4000, (5000, 4)).astype(np.int32)
    book = x[:16].astype(np.int64)
    part = vector_codes.Nearest.compare(x, book, 4)
    for step in range(12):
        new = book + rng.integers(-200, 200, book.shape) // (step + 1)
        needed = part.follow(x, new, np.sqrt(((new - book) ** 2).sum(axis=1)) * (1 + 1e-6))
        book = new
        assert np.array_equal(part.near[:, 0], vector_codes.squared_distances(x, book).argmin(axis=1))
        part.remember(max(1, 4 - step // 3))
    assert (needed == 0).mean() > 0.5


def test_codes_of_odd_tables(spark):
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [1e30, -1e30], None), (3, [1.0], 2), (4, [], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = compress_vectors(table).collect()
    assert len(got) == 5 and {r.vec_id: r.code is None for r in got} == {1: False, None: False, 3: True, 4: True}
    assert compress_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("dims, largest", [(1, 5), (64, 256), (64, 2**20), (1500, 300), (3, 2**24)])
def test_residue_products_are_exact(dims, largest):
    rng = np.random.default_rng(dims)
    a, b = (rng.integers(-largest, largest + 1, (n, dims)) for n in (30, 40))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = moduli(dims, dims * largest**2)
    parts = [[centred(m.astype(np.float64), p).astype(np.float32) for p in primes] for m in (a, b)]
    assert np.array_equal(exact_products(*parts, primes), a @ b.T)


def _negatives(rows):
    kept = [(r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in _usable(rows) if r[2] is not None]
    out = set()
    for a, va, la in kept:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in kept)
        for p, i, _ in [s for s in scored if s[2] == la and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != la and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out |= {(a, i, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("tile", [8192, 70])
def test_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    rows = _rows(500, 8, 5)
    table = spark.createDataFrame(rows, COLUMNS)
    got = [tuple(r) for r in mine_negatives(table, table.vec_id % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == _negatives(rows)


def test_negatives_of_odd_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 9.0], 2), (2, [0.5, 9.0], 2),
            (3, [1.0], 2), (None, [1.0, 1.0], 2), (4, [0.5, 1e30], 3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = mine_negatives(table, table.vec_id == 0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 4, 65536, 32768)]
    assert mine_negatives(table.limit(0), table.vec_id == 0).count() == 0
    assert mine_negatives(table, table.vec_id == 99).count() == 0
