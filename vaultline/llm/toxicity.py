"""Toxicity classifier: online logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.words import MIX, WordHashes

#: Labelled texts that the weights are fitted on at most.
MAX_FIT_ROWS = 20_000
BITS = 20


def hashed_grams(words: np.ndarray) -> np.ndarray:
    """Feature numbers below 2**BITS: each word, pair of neighbours, and pair with one word skipped."""
    parts = [words * MIX]
    for skip in (1, 2):
        if len(words) > skip:
            parts.append((words[:-skip] * MIX + np.uint64(skip)) * MIX + words[skip:] * MIX)
    return (np.concatenate(parts) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class FtrlProximal:
    """Logistic regression learned one example at a time, with a learning rate per coordinate.

    ``z`` and ``n`` hold each coordinate's adjusted gradient sum and squared gradient sum; a weight is zero until
    ``|z|`` exceeds ``l1``, which keeps the model sparse.  The last coordinate is the intercept, without penalty.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros(2**BITS + 1)
        self.n = np.zeros(2**BITS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.where(at == 2**BITS, 0.0, self.l1)
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, features: np.ndarray, label: int) -> None:
        """``features``: distinct feature numbers of one example."""
        at = np.append(features, 2**BITS)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def fit_weights(labelled: DataFrame, epochs: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the weights that are not zero, from rows of ``text`` and a 0/1 ``label``.

    The caller bounds the rows: learning goes through them one by one, ``epochs`` times, in one task.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = WordHashes(), FtrlProximal()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                model.learn(np.unique(hashed_grams(words.of(text.as_py()))), label.as_py())
        every = np.arange(2**BITS + 1)
        weights = model.weights(every)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["at", "weight"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    passes = labelled.select(text, F.col("label").cast("int").alias("label")).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    )
    ordered = passes.repartition(1).sortWithinPartitions("epoch", F.xxhash64("text", "epoch"), "label").drop("epoch")
    rows = ordered.mapInArrow(learn, "at long, weight double").toPandas()
    return rows["at"].to_numpy(), rows["weight"].to_numpy()


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", held_out: Column | None = None, max_rows: int = MAX_FIT_ROWS) -> Column:
    """Learn from the labelled rows of ``docs`` that are not ``held_out``; the score as an expression over ``text_col``.

    At most ``max_rows`` labelled rows, picked by a hash of their id, are learned from, so the fit takes bounded time
    and memory whatever the size of the corpus.  The weights that the penalty leaves are few and travel with the
    scoring tasks.
    """
    learned = docs if held_out is None else docs.where(~F.coalesce(held_out, F.lit(False)))
    rows = learned.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    wanted = rows.select("id").join(known, "id").distinct().orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    numbers, values = fit_weights(rows.join(F.broadcast(wanted), "id"))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, weights = WordHashes(), np.zeros(2**BITS + 1)
        weights[numbers] = values
        for texts in batches:
            sums = np.full(len(texts), weights[-1])
            for i, text in enumerate(texts):
                features = hashed_grams(words.of(text.as_py() or b""))
                sums[i] += weights[np.unique(features[weights[features] != 0])].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))

    return score(F.col(text_col).cast("binary"))


def classify_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "toxic", held_out: Column | None = None, max_rows: int = MAX_FIT_ROWS) -> DataFrame:
    """Score every text for toxicity with weights learned from labelled rows that are not ``held_out``.

    ``labels`` holds ``id_col`` and ``label_col``; NULL labels are ignored.  NULL texts count as empty, whole texts are
    read, repeated rows stay repeated, other columns are ignored.  Without labels every text scores 0.5.

    Returns ``<id_col>, held_out, score`` (0 to 1, higher: more likely toxic)``, predicted`` (1 from 0.5 on).
    """
    score = toxicity_score(docs, labels, id_col, text_col, label_col, held_out, max_rows)
    held_out = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    return docs.select(F.col(id_col), held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
