"""Language of a text: first its family, then support vector machines that tell that family's languages apart."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import materialize

#: Families of languages by their codes; a language of no family here is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
    "semitic": "ar he mt",
}
FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: Texts learned from for each language, and languages learned, the most frequent ones.
MAX_FIT_ROWS, MAX_LANGUAGES = 1500, 40
BITS = 12
#: Bytes of a text that are taken up at once, and texts scored at once.
PIECE, ROWS = 1 << 20, 256
UNKNOWN = "und"
#: ASCII characters other than a-z part words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def gram_counts(text: bytes) -> np.ndarray:
    """How often each hashed run of three bytes occurs in the words of a lower-cased text, blanks at their ends included."""
    data = np.frombuffer(b" %b " % b" ".join(text.translate(LETTERS).split()), np.uint8)
    counts = np.zeros(2**BITS, np.int64)
    for start in range(0, max(len(data) - 2, 0), PIECE):
        d = data[start : start + PIECE + 2].astype(np.uint32)
        codes = ((d[:-2] << 16) + (d[1:-1] << 8) + d[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
        counts += np.bincount(codes, minlength=2**BITS)
    return counts


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of all runs, a row of length one for each text."""
    counts = np.array([gram_counts(text) for text in texts], np.float32).reshape(-1, 2**BITS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_machine(x: np.ndarray, sign: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights and intercept of a linear support vector machine with squared hinge loss, by dual coordinate descent.

    Both sides weigh the same however many rows they have.
    """
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    share = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean())
    ridge = share / cost
    norms, alpha, w = (x * x).sum(axis=1) + ridge, np.zeros(len(x)), np.zeros(x.shape[1])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        largest = 0.0
        for i in order.permutation(len(x)):
            gradient = sign[i] * (x[i] @ w) - 1 + ridge[i] * alpha[i]
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                w += (new - alpha[i]) * sign[i] * x[i]
                largest = max(largest, abs(new - alpha[i]))
                alpha[i] = new
        if largest < 1e-3:
            break
    return w


@dataclass(frozen=True)
class LanguageTree:
    """Families with their languages, and a machine for each two families and each two languages of one family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str, str], np.ndarray]

    @classmethod
    def of(cls, languages: list[str], family: Mapping[str, str]) -> LanguageTree:
        families: dict[str, list[str]] = {}
        for language in sorted(languages):
            families.setdefault(family.get(language, f"only {language}"), []).append(language)
        return cls(families, {})

    def contests(self) -> list[tuple[str, str, str]]:
        """All pairs to be told apart, after the family that they are in ("" for pairs of families)."""
        return [(node, a, b) for node, members in [("", list(self.families)), *self.families.items()]
                for a, b in combinations(members, 2)]

    def choose(self, x: np.ndarray, node: str, members: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The member that wins most of its contests for each row, ties by sum of margins, and its smallest margin."""
        votes, least = np.zeros((len(x), len(members))), np.full((len(x), len(members)), np.inf)
        for (i, a), (j, b) in combinations(enumerate(members), 2):
            w = self.machines[node, a, b]
            margin = x @ w[:-1].astype(np.float32) + w[-1]
            for k, m in ((i, margin), (j, -margin)):
                votes[:, k] += (m > 0) + np.tanh(m) / (2 * len(members))
                least[:, k] = np.minimum(least[:, k], m)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(x)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language of each row, and how sure it is: the logistic value of the narrowest margin on the way there."""
        names = list(self.families)
        family, margin = self.choose(x, "", names)
        languages = np.full(len(x), UNKNOWN, object)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            best, own = self.choose(x[rows], name, self.families[name])
            languages[rows] = np.array(self.families[name], object)[best]
            margin[rows] = np.minimum(margin[rows], own)
        return languages, 1 / (1 + np.exp(-2 * np.clip(margin, -300, 300)))


def learn_languages(labelled: DataFrame, family: Mapping[str, str] = FAMILY, max_rows: int = MAX_FIT_ROWS,
                    max_languages: int = MAX_LANGUAGES) -> LanguageTree:
    """Fit the tree from rows of ``text`` (lower-cased) and ``lang``.

    Each of the ``max_languages`` most frequent languages gives up to ``max_rows`` different texts, picked by their hash, so
    the fit takes bounded time and memory.  Each machine is fitted in a task of its own.
    """
    hashed = labelled.select("lang", F.xxhash64("text").alias("h"))
    counts = hashed.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    tree = LanguageTree.of([r.lang for r in counts], family)
    sides: dict[str, list[tuple[int, int]]] = {r.lang: [] for r in counts}
    for number, (node, a, b) in enumerate(tree.contests()):
        for name, sign in ((a, 1), (b, -1)):
            for language in [name] if node else tree.families[name]:
                sides[language].append((number, sign))
    first = Window.partitionBy("lang").orderBy("h")
    picked = hashed.where(F.col("lang").isin(list(sides))).distinct().withColumn("n", F.row_number().over(first)).where(
        F.col("n") <= max_rows).drop("n")
    sample = labelled.withColumn("h", F.xxhash64("text")).join(
        F.broadcast(materialize(picked, "picked")), ["lang", "h"]).dropDuplicates(["lang", "h"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's features once for every machine that learns from it, without the zeros."""
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = features([text])[0]
                at = np.flatnonzero(x)
                part = [(n, s, at.astype(np.uint16).tobytes(), x[at].tobytes()) for n, s in sides[language]]
                if part:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (
                        pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["machine", "sign", "at", "x"])

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["sign", "x"], ignore_index=True)  # so that the order of arrival changes nothing
        x = np.zeros((len(part), 2**BITS), np.float32)
        for i, (at, values) in enumerate(zip(part["at"], part["x"])):
            x[i, np.frombuffer(at, np.uint16)] = np.frombuffer(values, np.float32)
        return pd.DataFrame({"machine": [part["machine"].iloc[0]], "w": [fit_machine(x, part["sign"].to_numpy()).tobytes()]})

    examples = sample.select("lang", F.col("text").cast("binary")).mapInArrow(rows, "machine int, sign int, at binary, x binary")
    fitted = examples.groupBy("machine").applyInPandas(fit, "machine int, w binary").collect()
    contests = tree.contests()
    tree.machines.update({contests[r.machine]: np.frombuffer(r.w, np.float64) for r in fitted})
    return tree


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       held_out: Column | None = None, family: Mapping[str, str] = FAMILY,
                       max_rows: int = MAX_FIT_ROWS, max_languages: int = MAX_LANGUAGES) -> DataFrame:
    """Predict the language of every text, learning from the rows with a language that are not ``held_out``.

    Texts are compared by the runs of three bytes in their lower-cased words.  Machines for each two families choose the
    family by votes, then machines for each two of its languages the language.  Whole texts are read.

    A text that is NULL or has no letter gets ``und`` with a score of 0, as does every text where nothing could be learned;
    with one language learned, all others get that with a score of 1.  Repeated rows stay repeated; other columns are
    ignored; an empty table gives no rows.

    Returns ``<id_col>, held_out, lang_pred, score`` (0 to 1, higher: surer).
    """
    out = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), out.alias("held_out"), F.lower(text_col).alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    tree = learn_languages(rows.where(~F.col("held_out") & F.col("lang").isNotNull() & letters).select("lang", "text"),
                           family, max_rows, max_languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                texts = part.column(2).to_pylist()
                known = np.array([t is not None for t in texts]) & bool(tree.families)
                languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    languages[known], scores[known] = tree.predict(features([t for t, k in zip(texts, known) if k]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(languages, pa.string()),
                                                  pa.array(scores)], names=["id", "held_out", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "held_out", F.when(letters, F.col("text")).cast("binary").alias("text")).mapInArrow(
        predict, f"id {kind}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)
