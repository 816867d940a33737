"""Staging: every broker record once per ``(topic, partition, offset)``.

Staging is insert-only.  A replayed or redelivered record is recognised by its
key and ignored, so at-least-once delivery takes effect once.  Only the newly
staged rows of a batch go on to the vault.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.envelope import broker_millis, decode_envelope

KEY = ["topic", "partition", "offset"]
STAGING_COLUMNS = ("topic", "partition", "offset", "kafka_ts_ms", "key_bytes", "value_bytes", "payload_json", "op",
                   "source_ts_ms", "loaded_at", "error_msg", "kafka_ts_us")


def staging_rows(raw: DataFrame, loaded_at: dt.datetime | None = None, parsed: bool = False) -> DataFrame:
    """Decode raw records into staging rows (no deduplication), with ``payload`` for ``payload_json`` if ``parsed``."""
    load_ts = F.lit(loaded_at).cast("timestamp") if loaded_at else F.current_timestamp()
    return decode_envelope(raw, parsed).select(
        "topic", "partition", "offset",
        broker_millis(F.col("timestamp")).alias("kafka_ts_ms"),
        F.col("key").alias("key_bytes"), F.col("value").alias("value_bytes"),
        "payload" if parsed else "payload_json", "op", "source_ts_ms", load_ts.alias("loaded_at"), "error_msg",
        # Full-precision broker time, to order a key's first records across topics.
        F.unix_micros(F.col("timestamp")).alias("kafka_ts_us"),
    )


def unstaged(raw: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Raw records whose key is not yet staged, one per key, sorted by key.

    Copies of one offset are identical, so any one may be kept.  Stored staging is read only within each topic partition's
    range of offsets in this batch.  The ranges, one row per topic partition and so bounded by the broker's configuration,
    are fetched and become literals of the scan's filter: staged files are sorted by key, and their statistics rule out
    whatever lies before.
    """
    batch = raw.dropDuplicates(KEY).sortWithinPartitions(*KEY)
    if staged is None:
        return batch
    ranges = raw.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    if not ranges:
        return batch
    known = staged.select(*KEY).where(_any([
        (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & F.col("offset").between(r["low"], r["high"])
        for r in ranges]))
    return batch.join(known, KEY, "left_anti")


def _any(conditions: list[Column]) -> Column:
    """Whether any condition holds, as a balanced tree, so that thousands of them don't nest too deeply."""
    if len(conditions) == 1:
        return conditions[0]
    half = len(conditions) // 2
    return _any(conditions[:half]) | _any(conditions[half:])


def stage_new(raw: DataFrame, staged: DataFrame | None = None, loaded_at: dt.datetime | None = None,
              parsed: bool = False) -> DataFrame:
    """Staging rows for the records of ``raw`` not already in ``staged``; rows that are not kept may stay ``parsed``."""
    return staging_rows(unstaged(raw, staged), loaded_at, parsed)
