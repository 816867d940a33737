"""Change-feed decoding, staging, archiving and progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.decimals import decode_decimal
from vaultline.functions.hashing import hash_key
from vaultline.jobs.common import LOAD_TIME, feed, images, read, topic_images
from vaultline.operators import audits as A
from vaultline.operators.envelope import decode_envelope, raw_event_projection, tombstone_filter
from vaultline.operators.images import (nested_values, project_attributes, resolve_parent_key, route, row_images,
                                        type_check, typed_value)
from vaultline.operators.registry import source_id_lookup as lookup
from vaultline.operators.staging import stage_new
from vaultline.plans.archive import raw_event_archive as append_archive
from vaultline.plans.archive import read_archive
from vaultline.plans.replica import replica_audit, write_replica
from vaultline.plans.vault_load import STAGING, load_batch, read_table, write_slice
from vaultline.retail import EXPORT_TOPICS, RETAIL_MODEL
from vaultline.session import scratch_path
from vaultline.sources.feed import cdc_snapshot_source as snapshot
from vaultline.sources.tables import table_scan as scan

STAGING_OUT = ["topic", "partition", "offset", "kafka_ts_ms", "key_bytes", "value_bytes", "payload_json", "op",
               "source_ts_ms", "error_msg"]


def cdc_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded envelope, operation, change time and error flag of every broker record."""
    d = decode_envelope(feed(spark, data_dir))
    return d.select("topic", "partition", "offset", "payload_json", "op", "source_ts_ms",
                    F.col("error_msg").isNotNull().alias("is_error"))


def cdc_tombstone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records without the tombstones (NULL values)."""
    return tombstone_filter(feed(spark, data_dir))


def cdc_raw_event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive columns of every non-empty broker record."""
    return raw_event_projection(feed(spark, data_dir), LOAD_TIME)


def staging_table(spark: SparkSession, raw: DataFrame, target: str, batch_id: int) -> None:
    """Stage ``raw`` as batch ``batch_id`` against every earlier batch of ``target``."""
    before = read_table(spark, target, STAGING, batch_id)
    write_slice(stage_new(raw, before, LOAD_TIME), target, STAGING, batch_id)


def cdc_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed into an empty staging table, then replay it: the replay stages nothing."""
    target = scratch_path(spark, "staging")
    raw = feed(spark, data_dir)
    staging_table(spark, raw, target, 0)
    staging_table(spark, raw, target, 1)
    return read_table(spark, target, STAGING).select(*STAGING_OUT)


def cdc_topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged, well-formed records of the modelled topics with their source database and table."""
    routed = route(stage_new(feed(spark, data_dir), None, LOAD_TIME), RETAIL_MODEL.topics())
    return routed.select("source_db", "source_table", "topic", "partition", "offset")


def cdc_row_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row image (before for deletes, else after) and delete flag of every routed record."""
    return images(spark, data_dir).select("topic", "partition", "offset", "op", "is_deleted", "image_json")


ORDER_ATTRIBUTES = [c.name for c in RETAIL_MODEL.table("orders").satellite.attributes]


def cdc_attribute_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared order attributes of each order record as received text."""
    img = topic_images(spark, data_dir, "orders")
    fields = ["order_external_id", *ORDER_ATTRIBUTES]
    return project_attributes(img, fields).select("offset", *fields)


def cdc_temporal_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates decoded from epoch numbers, by declared type and by the name rule."""
    img = project_attributes(topic_images(spark, data_dir, "orders"),
                             ["order_date", "expected_delivery_date", "actual_delivery_date"], "a_")
    attrs = {c.name: c for c in RETAIL_MODEL.table("orders").satellite.attributes}
    return img.select(
        "offset",
        typed_value("a_order_date", attrs["order_date"]).alias("order_date"),
        typed_value("a_expected_delivery_date", attrs["expected_delivery_date"]).alias("expected_delivery_date"),
        typed_value("a_actual_delivery_date", attrs["actual_delivery_date"]).alias("actual_delivery_date"),
        typed_value("a_order_date", attrs["order_date"], by="name").alias("order_date_by_name"))


def cdc_decimal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unit and total prices of order-item records, from numbers or scaled bytes."""
    img = project_attributes(topic_images(spark, data_dir, "order_items"), ["unit_price", "total_price"], "a_")
    return img.select("offset", decode_decimal("a_unit_price", 18, 2).alias("unit_price"),
                      decode_decimal("a_total_price", 18, 2).alias("total_price"))


def cdc_nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested objects and lists found in row images, as JSON text."""
    return nested_values(images(spark, data_dir))


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address records, rejects set aside, and list for each the columns that do not fit."""
    table, target = RETAIL_MODEL.table("user_addresses"), scratch_path(spark, "addresses")
    load_batch(spark, feed(spark, data_dir).where(F.col("topic") == table.topic), RETAIL_MODEL, target, 0, LOAD_TIME,
               only=[table.parent, table.satellite.name, *(link.name for link in table.links)])
    staged = read_table(spark, target, STAGING)
    checked = type_check(row_images(route(staged, [table.topic])), RETAIL_MODEL, table)
    return project_attributes(checked, ["address_external_id"]).select(
        "offset", "address_external_id", "accepted", "failed_columns")


def link_parent_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment record's order, warehouse, pickup point and address keys, aliases included."""
    m = RETAIL_MODEL
    table = m.table("shipments")
    wanted = {"order_key": ("hub_order", "order_external_id"),
              "warehouse_key": ("hub_warehouse", "origin_warehouse_code"),
              "pickup_point_key": ("hub_pickup_point", "destination_pickup_point_code"),
              "address_key": ("hub_address", "destination_address_external_id")}
    names = {"shipment_external_id"}
    for hub, field in wanted.values():
        names.update(m.resolve_fields(table, hub, field))
    img = project_attributes(topic_images(spark, data_dir, "shipments"), sorted(names), "a_")
    return img.select("offset", F.col("a_shipment_external_id").alias("shipment_external_id"),
                      *[resolve_parent_key(m, table, hub, field, "a_").alias(out)
                        for out, (hub, field) in wanted.items()])


def registry(spark: SparkSession) -> DataFrame:
    """The model's source systems with their ids (a handful of rows)."""
    codes = [(c,) for c in RETAIL_MODEL.sources]
    return spark.createDataFrame(codes, "source_code string").withColumn("source_system_id",
                                                                         hash_key("source_code"))


def source_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered source id of every distinct broker record."""
    keys = feed(spark, data_dir).select("topic", "partition", "offset").distinct()
    keys = keys.withColumn("source_code", F.get(F.split("topic", r"\."), 0))
    return lookup(keys, registry(spark)).select("topic", "partition", "offset", "source_code", "source_system_id")


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption progress per topic partition."""
    return A.offset_high_water(feed(spark, data_dir))


def archive_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed into a fresh table and read it back."""
    target = scratch_path(spark, "archive")
    append_archive(feed(spark, data_dir), target, LOAD_TIME)
    return read_archive(spark, target)


def raw_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed partitioned by day and source, and read it back."""
    return archive_table(spark, data_dir)


def archive_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records per day, source and operation."""
    return A.archive_daily_counts(archive_table(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per topic in the feed, staging and archive, with the differences."""
    raw = feed(spark, data_dir)
    target = scratch_path(spark, "staging")
    staging_table(spark, raw, target, 0)
    return A.layer_reconciliation(raw, read_table(spark, target, STAGING), archive_table(spark, data_dir))


def source_replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each exported table that equal, differ from or lack the row rebuilt from the feed, and surplus rebuilt rows."""
    exported = {name: read(spark, data_dir, name) for name in EXPORT_TOPICS}
    replica = write_replica(spark, feed(spark, data_dir), EXPORT_TOPICS, {n: df.schema for n, df in exported.items()},
                            scratch_path(spark, "replica"), LOAD_TIME)
    return replica_audit(exported, replica)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table read with its declared schema."""
    return scan(spark, data_dir, "shop_orders").select(
        "order_id", "order_external_id", "user_external_id", "order_date", "status", "total_amount",
        "expected_delivery_date")


def cdc_snapshot_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot change records (op r) for every order row, for a first vault load."""
    return snapshot(read(spark, data_dir, "shop_orders"), "order_service.public.orders", "order_id", LOAD_TIME)
