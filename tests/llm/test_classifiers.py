"""Classifiers on small made-up texts: held-out accuracy and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from vaultline.llm.quality import classify_quality, tree_rules
from vaultline.llm.toxicity import classify_toxicity

PLAIN = [f"{a}{b}" for a in ("re", "con", "par", "mo", "ti") for b in ("ten", "der", "lat", "sive", "ral", "mon")]


def made_up(bad, seed):
    """Rows of which every fourth is bad: ``bad`` turns plain words into such a text."""
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        words = rng.choices(PLAIN, k=rng.randrange(20, 80))
        rows.append((i, " ".join(bad(words, rng) if i % 4 == 0 else words), int(i % 4 == 0)))
    return rows


ODD = [(900, None), (901, ""), (902, "   "), (903, "word " * 30000), (904, "ü\n" * 5)]


@pytest.mark.parametrize("classify, bad, flips", [
    (classify_quality, lambda words, rng: [w + rng.choice(["%%%", "$$$"]) for w in words], True),
    (classify_toxicity, lambda words, rng: [*words[:5], "nasty", "grumble", *words[5:]], False),
])
def test_held_out_accuracy(spark, classify, bad, flips):
    rows = made_up(bad, 3)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(i, t, "x") for i, t in ODD + ODD[:1]],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y != flips) for i, _, y in rows], "doc_id long, label boolean").select(
        "doc_id", F.col("label").cast("int"))
    labels = labels.union(spark.createDataFrame([(900, None), (None, 1), (5000, 1)], "doc_id long, label int"))
    got = classify(docs, labels, label_col="label", held_out=F.col("doc_id") % 3 == 0).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {i: int(bool(y) != flips) for i, _, y in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)


@pytest.mark.parametrize("classify", [classify_quality, classify_toxicity])
def test_without_labels_every_text_still_gets_a_score(spark, classify):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in classify(docs, labels, label_col="label").collect())
    assert classify(docs.limit(0), labels, label_col="label").count() == 0


def test_rules_are_the_paths_of_a_tree():
    text = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 5.0)
   If (feature 0 <= 2.0)
    Predict: 0.0
   Else (feature 0 > 2.0)
    Predict: 1.0
  Else (feature 0 > 5.0)
   Predict: 1.0"""
    rules = {tuple(sorted((c.statistic, c.at_most, c.bound) for c in rule)) for rule in tree_rules(text)}
    assert rules == {(("n_words", True, 5.0),), (("n_words", True, 2.0),), (("n_words", False, 2.0), ("n_words", True, 5.0)),
                     (("n_words", False, 5.0),)}
