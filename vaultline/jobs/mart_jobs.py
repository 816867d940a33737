"""Purchase and warehouse-delivery marts from the vault, their audits and related metrics."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.temporal import delayed_flag as delayed
from vaultline.functions.temporal import processing_minutes as minutes
from vaultline.jobs.common import BUSINESS_DATE, LOAD_TIME, feed, read, vault
from vaultline.operators import audits as A
from vaultline.plans import marts as MT
from vaultline.plans.parcels import parcel_step_times as step_times
from vaultline.plans.sinks import mart_date_replace as replace_date
from vaultline.plans.sinks import mart_date_slices, mart_full_refresh
from vaultline.plans.vault_load import load_batch, read_current
from vaultline.retail import RETAIL_MODEL
from vaultline.session import materialize, scratch_path

LOG = logging.getLogger(__name__)

PURCHASE_TABLES = ["link_order_product", "hub_order", "hub_product", "sat_order_details", "sat_order_item_details",
                   "sat_product_details"]
DELIVERY_TABLES = ["sat_shipment_details", "link_shipment_warehouse", "hub_warehouse", "sat_warehouse_details",
                   "link_shipment_order", "sat_order_details", "link_order_user"]
PURCHASE_KEY = ["purchase_date", "product_id", "supplier_id"]
PURCHASE_NOT_NULL = ["purchase_date", "product_id", "product_name", "category", "supplier_id", "supplier_name",
                     "purchase_qty", "total_purchase_amount", "avg_unit_price"]
DELIVERY_OUT = ["shipment_date", "warehouse_id", "warehouse_name", "order_count", "total_shipment_qty",
                "avg_processing_time_min", "delayed_orders_count", "unique_customers_count"]


def _purchase_lines(spark, data_dir) -> DataFrame:
    return MT.purchase_lines(vault(spark, data_dir, PURCHASE_TABLES))


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-product links with current order, item and product details."""
    return _purchase_lines(spark, data_dir)


def fallback_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every purchase line."""
    return MT.fallback_labels(_purchase_lines(spark, data_dir)).select(
        "link_order_product_id", "product_name", "category", "supplier_name")


def purchase_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, amount and average price per date, SKU, name, category and supplier."""
    return MT.purchase_rollup(MT.fallback_labels(_purchase_lines(spark, data_dir)))


def _purchase_mart(spark, data_dir) -> DataFrame:
    return MT.purchase_mart(_purchase_lines(spark, data_dir), LOAD_TIME)


def refresh_checked(mart: DataFrame, target: str) -> tuple[bool, DataFrame, DataFrame]:
    """Replace the mart only if its key is unique and no column is NULL; otherwise keep the old one.

    Returns whether it was written, and the duplicate and NULL reports.
    """
    mart = materialize(mart)
    dups = A.duplicate_key_audit(mart, PURCHASE_KEY)
    nulls = A.not_null_audit(mart, PURCHASE_NOT_NULL)
    dup_keys = dups.count()
    null_columns = [r["column_name"] for r in nulls.where(F.col("null_rows") > 0).collect()]
    ok = dup_keys == 0 and not null_columns
    if ok:
        mart_full_refresh(mart, target)
    else:
        LOG.warning("purchase mart not replaced: %d duplicate keys, NULLs in %s", dup_keys, null_columns)
    return ok, dups, nulls


def purchase_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the purchase mart; it replaces the stored table only when the key and NOT NULL checks pass."""
    target = scratch_path(spark, "purchase-mart")
    mart = MT.purchase_mart(_purchase_lines(spark, data_dir))
    written, _, _ = refresh_checked(mart, target)
    return spark.read.parquet(target) if written else mart


def purchase_mart_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase mart computed from the exported tables, to reconcile with the vault's."""
    lines = MT.purchase_lines_from_sources(read(spark, data_dir, "order_lines"), read(spark, data_dir, "shop_orders"),
                                           read(spark, data_dir, "products"))
    return MT.purchase_mart(lines, LOAD_TIME).drop("loaded_at")


def purchase_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and SKUs whose purchases differ between the stored vault, deleted lines left out, and the exported tables."""
    target = scratch_path(spark, "vault")
    load_batch(spark, feed(spark, data_dir), RETAIL_MODEL, target, 0, LOAD_TIME, only=PURCHASE_TABLES)
    stored = MT.purchase_lines(read_current(spark, target, RETAIL_MODEL, PURCHASE_TABLES), with_deleted=False)
    return MT.reconcile_purchases(stored, MT.ordered_lines(read(spark, data_dir, "order_lines"), read(spark, data_dir, "shop_orders")))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate (date, product, supplier) keys of the computed purchase mart."""
    return A.duplicate_key_audit(_purchase_mart(spark, data_dir), PURCHASE_KEY)


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column of the computed purchase mart."""
    return A.not_null_audit(_purchase_mart(spark, data_dir), PURCHASE_NOT_NULL)


def _lines(spark, data_dir, business_date: dt.date | None) -> DataFrame:
    return MT.shipment_lines(vault(spark, data_dir, DELIVERY_TABLES), business_date)


def shipment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments dispatched on the business date with warehouse, order and user."""
    return _lines(spark, data_dir, BUSINESS_DATE).drop("shipment_date")


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business date's shipment lines aggregated per warehouse."""
    return MT.delivery_rollup(_lines(spark, data_dir, BUSINESS_DATE)).drop("shipment_date")


def warehouse_delivery_daily(spark: SparkSession, data_dir: str, business_date: dt.date = BUSINESS_DATE) -> DataFrame:
    """One business date of the delivery mart, written as that date's slice and read back."""
    target = scratch_path(spark, "delivery-mart")
    mart = MT.delivery_mart(_lines(spark, data_dir, business_date), LOAD_TIME)
    replace_date(mart, target, business_date)
    return spark.read.parquet(target).select(*DELIVERY_OUT, "loaded_at")


def delivery_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dispatch date at once: each date's rows as its daily run gives them, one slice per date."""
    target = scratch_path(spark, "delivery-mart")
    mart = MT.delivery_mart(_lines(spark, data_dir, None), LOAD_TIME)
    mart_date_slices(mart, target)
    mart_date_slices(mart, target)
    return spark.read.parquet(target).select(*DELIVERY_OUT)


def mart_date_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, replace the business date twice, then clear the earliest date with an empty result."""
    target = scratch_path(spark, "delivery-mart")
    vt = vault(spark, data_dir, DELIVERY_TABLES)
    backfill = MT.delivery_mart(MT.shipment_lines(vt, None), LOAD_TIME)
    mart_date_slices(backfill, target)
    day = MT.delivery_mart(MT.shipment_lines(vt, BUSINESS_DATE), LOAD_TIME)
    replace_date(day, target, BUSINESS_DATE)
    replace_date(day, target, BUSINESS_DATE)
    earliest = spark.read.parquet(target).agg(F.min("shipment_date")).first()[0]
    if earliest is not None:
        replace_date(day.where(F.lit(False)), target, earliest)
    return spark.read.parquet(target).select(*DELIVERY_OUT)


def processing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from order placement to dispatch for every shipment."""
    ships = read(spark, data_dir, "shipments").select("shipment_id", "order_external_id", "dispatched_date")
    orders = read(spark, data_dir, "shop_orders").select("order_external_id", "order_date")
    return (ships.join(orders, "order_external_id", "left")
            .select("shipment_id", minutes(F.col("order_date"), F.col("dispatched_date")).alias("processing_minutes")))


def delayed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay flag of every shipment for the business date."""
    s = read(spark, data_dir, "shipments")
    return s.select("shipment_id", delayed(F.col("actual_delivery_date"), F.col("estimated_delivery_date"),
                                           F.col("status"), BUSINESS_DATE).alias("delayed"))


def dense_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of each shipment's origin warehouse code."""
    s = read(spark, data_dir, "shipments").select("shipment_id", "origin_warehouse_code")
    return MT.dense_surrogate_id(s, "origin_warehouse_code", "warehouse_rank")


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows and orphans per foreign-key relationship of the exported tables."""
    t = {n: read(spark, data_dir, n) for n in ["app_users", "user_addresses", "products", "shop_orders",
                                              "order_lines", "shipments", "shipment_movements", "warehouses",
                                              "pickup_points"]}
    rels = [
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
    return A.orphan_key_audit([(t[c], ck, t[p], pk, f"{c}.{ck}->{p}.{pk}") for c, ck, p, pk in rels])


def parcel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of the hours between parcels' scans, by month, place and kind of both scans."""
    return step_times(read(spark, data_dir, "shipment_movements"))
