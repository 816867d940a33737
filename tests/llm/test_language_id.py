"""Language identification: held-out accuracy on the given documents, and odd tables."""

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm.language_id import PIECE, features, fit_machine, gram_counts, identify_languages


def test_held_out_documents_get_their_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 2
    got = identify_languages(docs, held_out=held_out).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 150 and (got["lang_pred"] == got["lang"]).mean() > 0.97
    assert got["score"].between(0, 1).all()


def test_odd_rows(spark):
    texts = {"en": "the house and the garden of that man", "de": "das haus und der garten von dem mann",
             "fr": "la maison et le jardin de cet homme", "xx": "qaa zuu qii xoo zaa"}
    rows = [(i, f"{text} {i % 7}", lang, 3) for lang, text in texts.items() for i in range(10)]
    rows += [(100, None, "en", 1), (101, "", "de", 1), (102, "12 -- 7!", None, 1), (103, "THE GARDEN!", None, 1),
             (103, "THE GARDEN!", None, 1), (104, "Ж", None, 1), (None, "der mann " * 400_000, "nope", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = identify_languages(docs, held_out=F.col("doc_id").isNull()).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "en", "de"]
    assert found[104] in texts and all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify_languages(docs, held_out=F.lit(True)).collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, held_out=F.coalesce(F.col("lang") != "de", F.lit(True))).collect()} == {
        "und", "de"}
    assert identify_languages(docs.limit(0)).count() == 0


def test_long_texts_count_whole():
    text = b"abc defg " * (PIECE // 4)
    counts = gram_counts(text)
    assert counts.sum() == len(text) - 1 and np.count_nonzero(counts) == len(set(zip(*(b" abc defg abc"[i:] for i in range(3)))))


def test_machine_parts_separable_rows():
    x = features([b"aaa bbb", b"aaa bbc", b"xyz", b"xyz xyy", b"zzz xyz"])
    sign = np.array([1, 1, -1, -1, -1])
    w = fit_machine(x, sign)
    assert (np.sign(x @ w[:-1] + w[-1]) == sign).all()
