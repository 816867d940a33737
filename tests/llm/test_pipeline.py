"""The stages of the corpus pipeline, on small made-up documents."""

import os
import tempfile

from corpus_pipeline import drop_exact_copies, drop_near_copies, drop_toxic, keep_good, pack_batches, run

LONG = " ".join(f"w{i}" for i in range(60))


def test_repeated_rows_and_ids_leave_one_copy(spark):
    rows = [(1, "same"), (1, "same"), (1, "other text"), (2, "SAME"), (2, "SAME"), (None, "no id"), (None, "No id"),
            (None, "alone"), (None, "same"), (3, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    left = drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    got = [(r.doc_id, (r.text or "").lower()) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(2, "same"), (1, "other text"), (None, "no id"), (None, "alone"), (3, "")], key=str)
    assert pack_batches(spark, left, "").count() == len(got)
    assert drop_exact_copies(spark, docs.limit(0), "").count() == 0


def test_near_copies_are_told_apart_by_row(spark):
    rows = [(None, LONG + " a"), (7, LONG + " b"), (5, LONG + " c"), (5, LONG + " d"), (5, "another text of that id"),
            (None, LONG[::-1] + " a"), (None, LONG[::-1] + " b"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_near_copies(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in got) == ["5", "5", "9", "None", "None"]
    assert sum((r.text or "").startswith(LONG) for r in got) == sum((r.text or "").startswith(LONG[::-1]) for r in got) == 1
    assert drop_near_copies(spark, docs.limit(0), "").count() == 0


def _folder(spark, docs, labels):
    folder = tempfile.mkdtemp(prefix="run-")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    labels.write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def test_classifiers_drop_what_their_labels_mark(spark):
    """Made-up junk and insults among plain sentences, beside columns named like those of the operators."""
    plain = [f"The {w} house stood by the river, and people walked there in the evening." for w in map(str, range(60))]
    junk = ["### $$$ %%% " * (5 + i % 7) for i in range(60)]
    rude = [f"You stupid worthless idiot number {i}, nobody likes you and your garbage." for i in range(60)]
    rows = [(i, t, "x", 1, "s", 7, "d") for i, t in enumerate(plain + junk + rude)]
    rows += [(None, None, None, None, None, None, None), (5, plain[5], "x", 1, "s", 7, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _words string, row int, stats string, _row int, doc string")
    labels = spark.createDataFrame([(i, int(not 60 <= i < 120), int(i >= 120)) for i in range(180)],
                                   "doc_id long, quality int, toxic int")
    folder = _folder(spark, docs, labels)
    for stage, dropped in ((keep_good, range(60, 120)), (drop_toxic, range(120, 180))):
        left = stage(spark, docs, folder)
        ids = [r.doc_id for r in left.collect()]
        assert left.columns == docs.columns and left.where("doc_id = 5").first() == docs.where("doc_id = 5").first()
        assert not set(ids) & set(dropped) and ids.count(5) == 2 and len(set(ids) - {None}) == 120
        assert stage(spark, docs.limit(0), folder).count() == 0
    for stage in (drop_exact_copies, drop_near_copies):
        assert stage(spark, docs, folder).columns == docs.columns
    packed = {r.doc_id for r in run(spark, folder).collect()} - {None}
    assert packed and packed <= set(range(60))


def test_pipeline_without_documents_or_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    assert run(spark, _folder(spark, docs, labels)).count() == 2
    assert run(spark, _folder(spark, docs.limit(0), labels)).count() == 0
