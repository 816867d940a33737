"""Exact duplicates by splitting texts on successive bytes."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import materialize

#: Bytes compared in the first pass; each later pass compares sixteen times as many.
FIRST_WIDTH = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows hold the same text, and which one of them stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.  The most significant bytes part the
    rows first: a pass groups the rows of each group by their next bytes, rows alone in their group are finished, and
    the rest go on with the bytes that follow until the texts end.  No digest decides equality.

    A group is counted by partial aggregation and its rows learn the result by an equi-join, so a text that a third of
    all rows share never meets in one task.  Only texts that share length and first bytes are carried past the first
    pass.  Other columns are ignored.  Equal rows, also with equal or NULL ids, are counted one by one; of rows with
    the largest id, one stays.  An empty table gives an empty result.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``, one row per input row.
    """
    lower = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col(id_col).alias("id"), lower.cast("binary").alias("rest")).select(
        "id",
        F.monotonically_increasing_id().alias("row"),
        F.sha2("rest", 256).alias("text_sha256"),
        F.octet_length("rest").cast("long").alias("grp"),
        "rest",
    )
    width, finished = FIRST_WIDTH, []
    while True:
        split = materialize(_split(rows, width), "radix")
        rows = split.where("rest is not null").drop("keep_id", "group_size")
        finished.append(split.where("rest is null"))
        if rows.isEmpty():
            break
        width *= 16
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("grp")).alias("kept"), "text_sha256"
    )


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Part each group by the next ``width`` bytes; ``rest`` is NULL where nothing is left to compare.

    A group is named by its row with the largest id.  Its texts are of one length, so they end together.
    """
    parted = rows.withColumn("head", F.expr(f"substring(rest, 1, {width})"))
    groups = parted.groupBy("grp", "head").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("last")
    )
    left = F.expr(f"CASE WHEN group_size > 1 AND octet_length(rest) > {width} THEN substring(rest, {width + 1}) END")
    return parted.join(groups, ["grp", "head"]).select(
        "id", "row", "text_sha256", F.col("last.row").alias("grp"), F.col("last.id").alias("keep_id"), "group_size",
        left.alias("rest"),
    )
