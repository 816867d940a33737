"""Data-quality audits and progress reports.

They restate the warehouse's constraints (primary keys, NOT NULL, foreign keys)
and the operational checks (offsets consumed, records per layer) as aggregations.
Foreign-key checks first count child rows per key -- a partial aggregation that
collapses hot keys -- and anti-join only the distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their count; NULL is a key value of its own."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def not_null_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of rows where it is NULL (0 included), from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
                      for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select("p.*")


def orphan_count(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Child rows with a non-NULL key, and those whose key matches no parent row exactly."""
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"))
    parents = (parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
               .withColumn("_found", F.lit(True)))
    joined = per_key.join(parents, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
    ).select(F.lit(name).alias("relationship"), "child_rows", "orphan_rows")


def orphan_key_audit(relations: Sequence[tuple[DataFrame, str, DataFrame, str, str]]) -> DataFrame:
    """Union of :func:`orphan_count` over ``(child, child_key, parent, parent_key, name)`` relationships."""
    return reduce(DataFrame.unionByName, [orphan_count(*r) for r in relations])


def offset_high_water(raw: DataFrame) -> DataFrame:
    """Per topic partition: highest offset, next offset to read and distinct offsets seen."""
    return raw.groupBy("topic", "partition").agg(
        F.max("offset").alias("max_offset"), (F.max("offset") + 1).alias("next_offset"),
        F.count_distinct("offset").alias("records"))


def layer_reconciliation(raw: DataFrame, staged: DataFrame, archive: DataFrame) -> DataFrame:
    """Record counts per topic in the feed, staging and archive, with the differences."""
    feed = raw.groupBy("topic").agg(F.count(F.lit(1)).alias("feed_records"),
                                    F.count_distinct("partition", "offset").alias("distinct_offsets"))
    st = staged.groupBy("topic").agg(F.count(F.lit(1)).alias("staged_records"))
    ar = archive.groupBy("topic").agg(F.count(F.lit(1)).alias("archived_records"),
                                      F.count_distinct("partition", "offset").alias("_archived_offsets"))
    out = feed.join(st, "topic", "full").join(ar, "topic", "full").na.fill(
        0, ["feed_records", "distinct_offsets", "staged_records", "archived_records", "_archived_offsets"])
    return out.select(
        "topic", F.col("feed_records").cast("long"), F.col("distinct_offsets").cast("long"),
        F.col("staged_records").cast("long"), F.col("archived_records").cast("long"),
        (F.col("feed_records") - F.col("staged_records")).cast("long").alias("feed_minus_staged"),
        (F.col("distinct_offsets") - F.col("_archived_offsets")).cast("long").alias("staged_minus_archived"))


def archive_daily_counts(archive: DataFrame) -> DataFrame:
    """Archived records per day, source database and operation (NULL operation is its own group)."""
    return archive.groupBy("event_date", "source_db", "event_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("topic", "partition", "offset").alias("distinct_records"))


# DuckDB statement of the offsets consumed per topic partition of ``change_feed``.
OFFSET_HIGH_WATER_SQL = """
SELECT topic, "partition", max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records
FROM change_feed GROUP BY topic, "partition"
"""


def vault_orphan_audit(vault, model) -> DataFrame:
    """Rows of links and satellites whose parent hub or link row is missing, per relationship.

    A loaded vault has none: every key a record carries reaches its hub, even when the
    record's other parents are missing.
    """
    rels = []
    for link in model.links:
        if link.name not in vault:
            continue
        for p in link.parents:
            hub = model.hub(p.hub)
            if hub.name in vault:
                rels.append((vault[link.name], link.parent_id_column(p), vault[hub.name], hub.id_column,
                             f"{link.name}.{link.parent_id_column(p)}->{hub.name}.{hub.id_column}"))
    for table in model.tables:
        sat = table.satellite
        parent_col = model.parent_id_column(table.parent)
        if sat.name in vault and table.parent in vault:
            rels.append((vault[sat.name], parent_col, vault[table.parent], parent_col,
                         f"{sat.name}.{parent_col}->{table.parent}.{parent_col}"))
    return orphan_key_audit(rels)

_RELATIONSHIPS = [
    ("user_addresses", "user_external_id", "app_users", "user_external_id"),
    ("shop_orders", "user_external_id", "app_users", "user_external_id"),
    ("shop_orders", "delivery_address_external_id", "user_addresses", "address_external_id"),
    ("order_lines", "order_external_id", "shop_orders", "order_external_id"),
    ("order_lines", "product_sku", "products", "product_sku"),
    ("shipments", "order_external_id", "shop_orders", "order_external_id"),
    ("shipments", "origin_warehouse_code", "warehouses", "warehouse_code"),
    ("shipments", "destination_pickup_point_code", "pickup_points", "pickup_point_code"),
    ("shipment_movements", "shipment_external_id", "shipments", "shipment_external_id"),
]

# DuckDB statement of child rows and orphans per foreign-key relationship of the exported tables.
SOURCE_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{ck}->{p}.{pk}' AS relationship, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS BIGINT) "
    f"AS orphan_rows FROM {c} WHERE {ck} IS NOT NULL"
    for c, ck, p, pk in _RELATIONSHIPS)


def hot_parent_profile(changes: DataFrame, versions: DataFrame, parent: str, bucket_size: int,
                       top: int = 20) -> DataFrame:
    """The ``top`` parents by change count: changes, versions kept, offset buckets and the largest bucket.

    Shows how a hot parent is spread: its changes fall into ``buckets`` window tasks
    of at most ``largest_bucket`` rows each.  Aggregations only; the limit is the report.
    """
    per_bucket = (changes.groupBy(parent, F.floor(F.col("offset") / bucket_size).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    per_parent = per_bucket.groupBy(parent).agg(F.sum("_n").cast("long").alias("changes"),
                                                F.count(F.lit(1)).alias("buckets"),
                                                F.max("_n").alias("largest_bucket"))
    kept = versions.groupBy(parent).agg(F.count(F.lit(1)).alias("versions"))
    return (per_parent.join(kept, parent, "left")
            .select(parent, "changes", F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
                    F.col("buckets").cast("long"), F.col("largest_bucket").cast("long"))
            .orderBy(F.col("changes").desc(), F.col(parent)).limit(top))
