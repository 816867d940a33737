"""Text quality classifier: a sparse set of readable rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize

#: Labelled rows that the trees and weights are fitted on at most.
MAX_FIT_ROWS = 20_000
SYMBOLS = "#$%&*+<=>@[]\\^_`{|}~"
STATISTICS = ("n_words", "mean_word", "symbols", "bars", "digits", "capitals", "stops", "distinct_words", "distinct_lines")


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``stats``, a struct of the numbers in ``STATISTICS``; shares are of the text's characters, words or lines.

    NULL counts as empty; an empty text has zeros throughout.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumn("_words", F.split(F.trim(F.lower(text)), r"\s+")).withColumn("_lines", F.split(text, "\n"))
    length = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / length

    n_words = F.size("_words")
    stats = {
        "n_words": n_words,
        "mean_word": F.length(text) / n_words,
        "symbols": share(SYMBOLS),
        "bars": share("|"),
        "digits": share("0123456789"),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "stops": share(".!?"),
        "distinct_words": F.size(F.array_distinct("_words")) / n_words,
        "distinct_lines": F.size(F.array_distinct("_lines")) / F.size("_lines"),
    }
    filled = F.length(F.trim(text)) > 0
    values = [F.when(filled, stats[name].cast("double")).otherwise(0.0).alias(name) for name in STATISTICS]
    return counted.withColumn("stats", F.struct(*values)).drop("_words", "_lines")


@dataclass(frozen=True)
class Condition:
    statistic: str
    at_most: bool
    bound: float

    def column(self) -> Column:
        value = F.col(f"stats.{self.statistic}")
        return value <= self.bound if self.at_most else value > self.bound


@dataclass(frozen=True)
class RuleModel:
    """``score`` is the logistic function of ``intercept`` plus the weights of the rules that hold."""

    intercept: float
    rules: tuple[tuple[frozenset[Condition], float], ...]

    def score(self) -> Column:
        """The model as one expression over ``stats``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: frozenset[Condition]) -> Column:
    conditions = [c.column() for c in sorted(rule, key=lambda c: (c.statistic, c.at_most, c.bound))]
    both = conditions[0]
    for condition in conditions[1:]:
        both = both & condition
    return both


def tree_rules(debug_text: str) -> set[frozenset[Condition]]:
    """Every path from the root of a tree to one of its nodes, read from the tree's printed form.

    Of several conditions on one statistic along a path, the strictest stays.
    """
    rules, path = set(), []
    for line in debug_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, Condition(STATISTICS[int(found[2])], found[3] == "<=", float(found[4]))))
            strictest: dict[tuple[str, bool], Condition] = {}
            for _, c in path:
                other = strictest.get((c.statistic, c.at_most))
                if other is None or (c.bound < other.bound) == c.at_most:
                    strictest[c.statistic, c.at_most] = c
            rules.add(frozenset(strictest.values()))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit a model on rows with ``stats`` and a 0/1 ``label``; the caller bounds their number.

    Shallow trees of a random forest supply the rules; a logistic regression with an L1 penalty then keeps the few
    that carry weight.  Where the labels are of one kind, or there are none, the model scores everything as that
    kind, or as 1.
    """
    stats = [F.col(f"stats.{name}").alias(name) for name in STATISTICS]
    sample = materialize(labelled.select(F.col("label").cast("double").alias("label"), *stats), "fit")
    kinds = [r["label"] for r in sample.select("label").distinct().limit(3).collect()]
    if len(kinds) < 2:
        return RuleModel(-10.0 if kinds == [0.0] else 10.0, ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)), key=lambda r: sorted(map(str, r)))
    held = sample.select("label", F.struct(*STATISTICS).alias("stats")).select(
        "label", *(_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules))
    )
    assembler = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features")
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(assembler.transform(held))
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", held_out: Column | None = None, max_rows: int = MAX_FIT_ROWS) -> RuleModel:
    """Fit a model on at most ``max_rows`` labelled rows of ``docs`` that are not ``held_out``, picked by a hash of their id."""
    learned = docs if held_out is None else docs.where(~F.coalesce(held_out, F.lit(False)))
    rows = learned.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label is not null")
    wanted = rows.select("id").join(known, "id").distinct().orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    return fit_rules(with_statistics(rows.join(F.broadcast(wanted), "id")))


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", held_out: Column | None = None) -> DataFrame:
    """Score every text for quality with rules learned from the labelled rows that are not ``held_out``.

    ``labels`` holds ``id_col`` and ``label_col``; NULL labels are ignored.  Scoring is one expression over the text
    and needs no shuffle.  Repeated rows stay repeated; other columns are ignored.

    Returns ``<id_col>, held_out, score`` (0 to 1)``, predicted`` (1 where the score is 0.5 or more).
    """
    model = quality_model(docs, labels, id_col, text_col, label_col, held_out)
    held_out = F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"), held_out.alias("held_out"))
    return with_statistics(rows).select(id_col, "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
