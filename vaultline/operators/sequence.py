"""Ordered per-key scans that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(offset)`` sends every row of a key to
one task; a key holding a third of a feed would then hold a third of the data in
one task.  Here each key's rows are cut into buckets of ``bucket_size``
consecutive offsets (a key's changes come from one topic partition, where
offsets are unique, so a bucket holds at most ``bucket_size`` rows).  Windows run
per ``(key, bucket)``; a per-bucket summary (``rows / bucket_size`` rows per key)
carries state -- last hash, version count, running maximum -- from one bucket to
the next with a second, small window.  The summaries join back on the same
``(key, bucket)`` partitioning, so the large side shuffles once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import materialize

DEFAULT_BUCKET_SIZE = 1 << 20


def _bucket(order: str, bucket_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket_size)).cast("long")


def drop_repeats(changes: DataFrame, keys: Sequence[str], order: str, fingerprint: str,
                 prior: DataFrame | None = None, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Keep each change whose fingerprint differs from the previous change of its key.

    The output keeps the bucket column ``_b`` for :func:`number_versions`.

    The previous change of a key's first change in this batch is its stored latest
    version (``prior``: ``keys`` + ``prior_fingerprint``), if any.  Rows with a NULL
    fingerprint are never equal to anything.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    df = changes.withColumn("_b", _bucket(order, bucket_size))
    df = df.withColumn("_lag", F.lag(fingerprint).over(w))
    wk = Window.partitionBy(*keys).orderBy("_b")
    summary = df.groupBy(*keys, "_b").agg(F.max_by(fingerprint, order).alias("_last"))
    if prior is None:
        summary = summary.select(*keys, "_b", F.lag("_last").over(wk).alias("_carry"))
    else:
        summary = summary.join(prior.select(*keys, "prior_fingerprint"), keys, "left").select(
            *keys, "_b", F.when(F.row_number().over(wk) == 1, F.col("prior_fingerprint"))
            .otherwise(F.lag("_last").over(wk)).alias("_carry"))
    df = df.join(summary, [*keys, "_b"], "left")
    prev = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_carry"))
    keep = prev.isNull() | ~F.col(fingerprint).eqNullSafe(prev) | F.col(fingerprint).isNull()
    # The bucket column stays, so a following number_versions reuses this partitioning.
    return df.where(keep).drop("_lag", "_carry")


def number_versions(kept: DataFrame, keys: Sequence[str], order: str, ts: str,
                    prior: DataFrame | None = None, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Turn kept changes into type-2 versions.

    Adds ``version_no`` (1.. in ``order`` per key, continuing after ``prior_version_no``),
    ``effective_from`` (``ts`` raised to every earlier version's start, so validity never
    runs backwards), ``effective_to`` (the next version's start) and ``is_current``.
    ``prior`` holds per key ``prior_version_no`` and ``prior_effective_from``.
    """
    keys = list(keys)
    df = kept if "_b" in kept.columns else kept.withColumn("_b", _bucket(order, bucket_size))
    w = Window.partitionBy(*keys, "_b").orderBy(order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumns({"_n": F.row_number().over(w), "_mx": F.max(ts).over(w_run)})
    summary = df.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max(ts).alias("_bmx"), F.min_by(ts, order).alias("_bfirst"))
    wk = Window.partitionBy(*keys).orderBy("_b")
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    carry_n = F.coalesce(F.sum("_cnt").over(before), F.lit(0))
    carry_mx = F.max("_bmx").over(before)
    if prior is not None:
        summary = summary.join(prior.select(*keys, "prior_version_no", "prior_effective_from"), keys, "left")
        carry_n = carry_n + F.coalesce(F.col("prior_version_no"), F.lit(0))
        carry_mx = F.greatest(carry_mx, F.col("prior_effective_from"))
    summary = summary.select(*keys, "_b", "_bfirst", carry_n.alias("_carry_n"), carry_mx.alias("_carry_mx"))
    summary = summary.select(*keys, "_b", "_carry_n", "_carry_mx", F.lead(
        F.greatest(F.col("_bfirst"), F.col("_carry_mx"))).over(wk).alias("_next_from"))
    df = df.join(summary, [*keys, "_b"], "left").withColumns({
        "version_no": (F.col("_carry_n") + F.col("_n")).cast("int"),
        "effective_from": F.greatest(F.col("_mx"), F.col("_carry_mx"))})
    df = df.withColumn("effective_to", F.coalesce(F.lead("effective_from").over(w), F.col("_next_from")))
    return df.withColumn("is_current", F.col("effective_to").isNull()).drop(
        "_b", "_n", "_mx", "_carry_n", "_carry_mx", "_next_from")


def first_occurrences(changes: DataFrame, keys: Sequence[str], order: str, fingerprint: str,
                      history: DataFrame | None = None) -> DataFrame:
    """Keep only the first change of each ``(key, fingerprint)``; content seen before is rejected.

    ``history`` lists ``keys + fingerprint`` already stored.  This is an aggregation,
    not a window, so partial aggregation keeps a hot key balanced.  The stored contents are first narrowed to those
    that the changes hold too: for a small batch this side is broadcast, and the history is read but not shuffled.
    """
    keys = list(keys)
    firsts = changes.groupBy(*keys, fingerprint).agg(F.min(order).alias("_first"))
    out = changes.join(firsts, [*keys, fingerprint]).where(F.col(order) == F.col("_first")).drop("_first")
    if history is not None:
        content = [*keys, fingerprint]
        seen = firsts.select(*content).join(history.select(*content), content).distinct()
        out = out.join(seen, content, "left_anti")
    return out


def global_row_index(df: DataFrame, order_cols: Sequence[str], name: str = "row_index") -> DataFrame:
    """0-based position of each row in ``order_cols`` order, without a single-task window.

    Rows are range-partitioned and sorted; each row is tagged with its partition and its
    position inside it, and the tagged rows are stored once: computing them twice could
    split partitions differently (adaptive execution), so counts and rows must come
    from the same stored copy.  Per-partition counts -- one row per partition, bounded
    by the partition count, not the data -- are summed and broadcast back.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select("*", F.shiftright(mid, 33).alias("_part"),
                            mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
    tagged = materialize(tagged, "row-index")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_pos"))
            .drop("_part", "_pos", "_start"))
