"""From raw documents to training batches: filter, remove duplicates, pack.

Each stage takes ``(spark, docs, sf_dir)`` and works on every document that the stage before it kept.  ``sf_dir`` is
the folder that holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.exact_dedup import exact_duplicates
from vaultline.llm.ngram_join import near_duplicates
from vaultline.llm.packing import pack
from vaultline.llm.quality import quality_model, with_statistics
from vaultline.llm.toxicity import toxicity_score
from vaultline.session import materialize

def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A NULL text counts as empty; without labels all documents stay.  The scores are stored before the filter, or Spark
    would work out the statistics again for each rule.
    """
    model = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = with_statistics(_whole_rows(docs).select("doc", "doc.text")).select("doc", (model.score() >= 0.5).alias("good"))
    return materialize(scored, "quality").where("good").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier flags; a score of 0.5 says nothing, so those stay.  NULL counts as empty."""
    score = toxicity_score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score <= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id; one without an id only if none has any."""
    rows = _numbered(docs)
    key = F.struct(F.col("doc.doc_id").alias("doc_id"), "row").alias("key")
    marked = exact_duplicates(rows.select(key, "doc.text"), "key")
    return _without(rows, marked.where(~F.col("kept")).select("key.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate texts, keep the document with the smallest id; one without an id only if none has any."""
    rows = _numbered(docs)
    ids = rows.select("row", "doc.doc_id", "doc.text")
    linked = materialize(near_duplicates(ids, "row").where("n_links > 0").select("row", "class_id"), "linked")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    kept = linked.join(ids.select("row", "doc_id"), "row").groupBy("class_id").agg(first).select("first.row")
    return _without(rows, linked.select("row").join(kept, "row", "left_anti"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange the documents in batches of similar length."""
    return pack(docs)


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value ``doc``, so that columns of any name pass through a stage."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows with a unique number, as ids may repeat or be NULL; stored, so that every reader sees the same numbers."""
    return materialize(_whole_rows(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents less those ``dropped``, whose numbers are stored first, so that Spark knows their size when it plans."""
    return rows.join(materialize(dropped, "dropped"), "row", "left_anti").select("doc.*")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity classifier", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "stage")
    return docs
