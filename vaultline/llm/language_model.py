"""Word n-gram language model: counted in Spark, kept as sorted arrays, memory-mapped by the tasks that score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.shared_files import memory_mapped, write_file
from vaultline.llm.words import MIX, WordHashes
from vaultline.session import materialize, scratch_path

#: Bytes of training text per shard of the model.
SHARD_BYTES = 8_000_000
#: Texts that a task counts or scores at once.
BLOCK = 1000
#: Type and number of the values that each kind of file holds per key.
VALUES = {"words": ("<i8", 1), "pairs": ("<f4", 1), "once": ("<f4", 0), "contexts": ("<f4", 4), "follows": ("<i8", 1)}
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
LOW, U0 = np.uint64(32), np.uint64(0)
PACKED = "kind string, shard int, keys binary, counts binary"
ARROW = pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _short(words: np.ndarray) -> np.ndarray:
    """32-bit hashes, of which a pair makes one 64-bit key."""
    return (words * MIX) >> LOW


def _tokens(texts: list[bytes | None], words: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens in a row, each text closed by ``END``, and the number of tokens of each text."""
    parts = [np.append(words.of(text or b""), END) for text in texts]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def _pairs(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it, or with ``START``: the context in the high half."""
    before = np.append(START, tokens[:-1])
    before[np.cumsum(sizes)[:-1]] = START
    return (_short(before) << LOW) | _short(tokens)


def _by_shard(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[tuple]:
    """Sorted keys cut into equal ranges of hash values."""
    cuts = np.searchsorted(keys, _edges(shards))
    for shard, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(keys)))):
        if a < b:
            yield kind, shard, _planes(np.diff(keys[a:b], prepend=U0)), _planes(counts[a:b].astype("<u8"))


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit integers byte by byte, all lowest bytes first: small ones leave long runs of zeros to compress."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _edges(shards: int) -> np.ndarray:
    """First key of each shard, with a low half of zero: all pairs of a context lie in the shard of its totals."""
    return np.array([i * 2**64 // shards >> 32 << 32 for i in range(shards)], np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_numbers(data), dtype=np.uint64) for data in rows["keys"]]
    return _summed(np.concatenate(keys), np.concatenate([_numbers(data) for data in rows["counts"]]).astype(np.int64))


def _discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2, and 3 or more, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(float(x), 1e-9) for x in seen)
    y = n1 / (n1 + 2 * n2)
    raw = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    # A small or odd corpus can put an estimate out of range; half a count less is then as good.
    return np.where((raw > 0) & (raw < [1, 1, 2, 3]), raw, [0, 0.5, 0.5, 0.5])


@dataclass(frozen=True)
class LanguageModel:
    """Where the model's arrays lie, and its totals.

    ``words``: count of each token; ``pairs``: count of each token with its predecessor; ``once``: the pairs that
    occur a single time, which need no count and are most of them; ``contexts``: for each
    predecessor the sum of its pairs' counts and how many occur once, twice, more often; ``follows``: number of
    distinct predecessors of each token.  A file holds its sorted keys, then the values.
    """

    folder: str
    files: dict[str, list[tuple[int, str]]]
    shards: int
    tokens: int
    vocabulary: int
    distinct_pairs: int
    pair_discounts: np.ndarray
    follow_discounts: np.ndarray
    #: Tokens with one, two, and more distinct predecessors.
    follow_classes: np.ndarray

    def open(self) -> dict[str, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """The arrays of every file, mapped into memory."""
        opened: dict[str, dict[int, tuple[np.ndarray, np.ndarray]]] = {}
        for kind, (dtype, width) in VALUES.items():
            opened[kind] = {}
            for shard, path in self.files.get(kind, []):
                data = memory_mapped(self.folder, path)
                keys = 8 * (len(data) // (8 + width * np.dtype(dtype).itemsize))
                values = np.frombuffer(data[keys:], dtype).reshape(keys // 8, width)
                opened[kind][shard] = np.frombuffer(data[:keys], "<u8"), values
        return opened

    def score(self, opened: dict, texts: list[bytes | None], words: WordHashes) -> dict[str, np.ndarray]:
        """For each text: tokens, known tokens, log10 probability by smoothed single counts and by the model."""
        tokens, sizes = _tokens(texts, words)
        starts = np.cumsum(sizes) - sizes
        unique, at = np.unique(tokens, return_inverse=True)
        count = _look_up(opened["words"], self.shards, unique, "words")[:, 0]
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))

        short = _short(unique) << LOW
        order = np.argsort(short)
        follows = np.zeros(len(unique))
        follows[order] = _look_up(opened["follows"], self.shards, short[order], "follows")[:, 0]
        spread = (self.follow_discounts[1:] * self.follow_classes).sum() / (self.vocabulary + 1)
        lower = (follows - self.follow_discounts[np.minimum(follows, 3).astype(int)] + spread) / max(self.distinct_pairs, 1)
        lower = lower[at] if self.distinct_pairs else np.full(len(tokens), 1.0)

        pairs, pair_at = np.unique(_pairs(tokens, sizes), return_inverse=True)
        seen = _look_up(opened["pairs"], self.shards, pairs, "pairs")[:, 0].astype(np.float64)
        seen += _look_up(opened["once"], self.shards, pairs, "once")[:, 0]
        context = _look_up(opened["contexts"], self.shards, pairs >> LOW << LOW, "contexts").astype(np.float64)
        total = np.maximum(context[:, 0], 1e-300)
        higher = (seen - self.pair_discounts[np.minimum(seen, 3).astype(int)]) / total
        weight = np.where(context[:, 0] > 0, context[:, 1:] @ self.pair_discounts[1:] / total, 1.0)
        log = np.log10(higher[pair_at] + weight[pair_at] * lower)
        return {
            "n_tokens": sizes, "n_known": np.add.reduceat((count > 0)[at].astype(np.int64), starts),
            "base_score": np.add.reduceat(base[at], starts), "score": np.add.reduceat(log, starts),
        }


def _look_up(files: dict[int, tuple[np.ndarray, np.ndarray]], shards: int, keys: np.ndarray, kind: str) -> np.ndarray:
    """Values of each key, 0 where it is unknown; ``keys`` ascend, so each array is walked from front to back.

    Of a kind without values, 1 for the keys that are there.
    """
    dtype, width = VALUES[kind]
    out = np.zeros((len(keys), max(width, 1)), dtype)
    cuts = np.append(np.searchsorted(keys, _edges(shards)), len(keys))
    for shard, (known, values) in files.items():
        part = keys[cuts[shard] : cuts[shard + 1]]
        if len(part) and len(known):
            at = np.minimum(np.searchsorted(known, part), len(known) - 1)
            hit = known[at] == part
            out[cuts[shard] : cuts[shard + 1]][hit] = values[at[hit]] if width else 1
    return out


def count_model(texts: DataFrame) -> LanguageModel:
    """Count words and pairs of neighbours over the column ``text`` of every row.

    Each task adds up what it has read and deals it out by hash range; a shard's size is set by the amount of text, so
    shards grow in number and not in size.  Frequent words are summed before they are sent.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, folder = max(1, -(-size // SHARD_BYTES)), scratch_path(spark, "model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                tokens, sizes = _tokens(batch.column(0).slice(start, BLOCK).to_pylist(), words)
                rows = []
                for kind, keys in (("words", tokens), ("pairs", _pairs(tokens, sizes))):
                    rows += _by_shard(kind, *np.unique(keys, return_counts=True), shards)
                yield pa.RecordBatch.from_pylist([dict(zip(ARROW.names, r)) for r in rows], ARROW)

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        kind, shard = rows["kind"].iloc[0], int(rows["shard"].iloc[0])
        keys, counts = _unpacked(rows)
        classes = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        kept = counts > 1 if kind == "pairs" else slice(None)
        path = write_file(folder, kind, keys[kept].tobytes(), counts[kept].astype(VALUES[kind][0]).tobytes())
        out = [[kind, shard, path, len(keys), int(counts.sum()), classes, None, None]]
        if kind == "pairs":
            ends, n = np.unique(keys << LOW, return_counts=True)
            out[0][-2:] = _planes(np.diff(ends, prepend=U0)), _planes(n)
            first = np.flatnonzero(np.append(True, keys[1:] >> LOW != keys[:-1] >> LOW))
            sums = [np.add.reduceat(x.astype("<f8"), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
            path = write_file(folder, "contexts", (keys[first] >> LOW << LOW).tobytes(), np.stack(sums, 1).astype("<f4").tobytes())
            out.append(["contexts", shard, path, len(first), 0, [0] * 4, None, None])
            path = write_file(folder, "once", keys[counts == 1].tobytes())
            out.append(["once", shard, path, 0, 0, [0] * 4, None, None])
        return pd.DataFrame(out, columns=names)

    names = ["kind", "shard", "path", "distinct", "total", "classes", "keys", "counts"]
    schema = "kind string, shard int, path string, distinct long, total long, classes array<long>, keys binary, counts binary"
    packed = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, PACKED)
    stored = materialize(packed.groupBy("kind", "shard").applyInPandas(store, schema), "shards")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = _by_shard("follows", np.cumsum(_numbers(keys), dtype=np.uint64), _numbers(counts), shards)
                yield pa.RecordBatch.from_pylist([dict(zip(ARROW.names, r)) for r in rows], ARROW)

    followed = stored.where("kind = 'pairs'").select("keys", "counts").mapInArrow(deal, PACKED)
    last = materialize(followed.groupBy("kind", "shard").applyInPandas(store, schema), "shards")
    files: dict[str, list[tuple[int, str]]] = {kind: [] for kind in VALUES}
    total, distinct = dict.fromkeys(files, 0), dict.fromkeys(files, 0)
    classes = {kind: np.zeros(4, np.int64) for kind in files}
    for r in stored.union(last).drop("keys", "counts").collect():
        files[r["kind"]].append((r["shard"], r["path"]))
        total[r["kind"]] += r["total"]
        distinct[r["kind"]] += r["distinct"]
        classes[r["kind"]] += np.array(r["classes"])
    ones, twos = classes["follows"][:2]
    return LanguageModel(
        folder, files, shards, total["words"], distinct["words"], distinct["pairs"], _discounts(classes["pairs"]),
        _discounts(classes["follows"]), np.array([ones, twos, distinct["follows"] - ones - twos]),
    )


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out: Column | None = None) -> DataFrame:
    """Score every text with a model of the texts that are not ``held_out``.

    The model is an interpolated modified Kneser-Ney model of word pairs: the discounted share of a word after its
    predecessor, plus what the discounts free times the word's share of distinct predecessors.  Words are runs without
    ASCII white space, A-Z lower-cased, and an end follows each text.  Pairs are told apart by two 32-bit hashes.

    NULL counts as an empty text, which has one token, its end.  Repeated rows count as often as they occur; other
    columns are ignored; where nothing is left to learn from, every token has probability one.

    Returns ``<id_col>, held_out, n_tokens, n_known`` (tokens seen in training)``, train_tokens, base_score`` (log10
    probability by smoothed single counts)``, score`` (log10 probability)``, perplexity``.
    """
    held_out = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    rows = docs.select(F.col(id_col), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = count_model(rows.where(~F.col("held_out")).select("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, opened = WordHashes(), model.open()
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                found = model.score(opened, part.column(2).to_pylist(), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, found.values())], names=[id_col, "held_out", *found]
                )

    key = f"`{id_col}` {rows.schema[0].dataType.simpleString()}"
    scored = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        score, f"{key}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long")).withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )
