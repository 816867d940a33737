"""Source-system registry: one row per source code, id = hash key of the code."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hashing import hash_key

REGISTRY_SCHEMA = ("source_system_id bigint, source_code string, source_name string, source_description string, "
                   "is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")


def source_registry_upsert(existing: DataFrame, incoming: DataFrame, now: dt.datetime) -> DataFrame:
    """Type-1 upsert by code: new codes get ``hash_key(code)`` and ``created_at = now``; known codes keep
    id and creation time and take the incoming name and description with ``updated_at = now``."""
    ts = F.lit(now).cast("timestamp_ntz")
    e = existing.alias("e")
    i = incoming.select("source_code", "source_name", "source_description").alias("i")
    joined = e.join(i, F.col("e.source_code") == F.col("i.source_code"), "full")
    has_in = F.col("i.source_code").isNotNull()
    has_old = F.col("e.source_code").isNotNull()
    code = F.coalesce(F.col("e.source_code"), F.col("i.source_code"))
    return joined.select(
        F.when(has_old, F.col("e.source_system_id")).otherwise(hash_key(code)).alias("source_system_id"),
        code.alias("source_code"),
        F.when(has_in, F.col("i.source_name")).otherwise(F.col("e.source_name")).alias("source_name"),
        F.when(has_in, F.col("i.source_description")).otherwise(F.col("e.source_description"))
        .alias("source_description"),
        F.when(has_old, F.col("e.is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(has_old, F.col("e.created_at")).otherwise(ts).alias("created_at"),
        F.when(has_in, ts).otherwise(F.col("e.updated_at")).alias("updated_at"))


def source_id_lookup(df: DataFrame, registry: DataFrame, code_col: str = "source_code") -> DataFrame:
    """Attach ``source_system_id`` by code; NULL for an unknown code.

    The registry holds one row per source system -- a handful, fixed by
    configuration -- so it is broadcast.
    """
    reg = registry.select(F.col("source_code").alias(code_col), "source_system_id")
    return df.join(F.broadcast(reg), code_col, "left")
