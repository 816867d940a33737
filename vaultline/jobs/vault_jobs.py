"""Vault loads from the change feed: hubs, links, satellites and the whole model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.common import AS_OF, LOAD_TIME, feed, vault
from vaultline.operators.audits import hot_parent_profile
from vaultline.operators.audits import vault_orphan_audit as orphan_audit
from vaultline.operators.sequence import drop_repeats
from vaultline.operators.staging import stage_new
from vaultline.operators.vault import build_vault, current_versions, satellite_changes
from vaultline.operators.vault import satellite_latest as latest
from vaultline.plans.archive import archive_as_feed, read_archive
from vaultline.plans.archive import raw_event_archive as append_archive
from vaultline.plans.order_status import order_status_daily as status_by_day
from vaultline.plans.vault_load import build_from_feed, change_sets, dead_letters, load_batch, read_vault, row_counts
from vaultline.retail import RETAIL_MODEL
from vaultline.session import scratch_path

M = RETAIL_MODEL
ORDERS = "order_service.public.orders"


def _one(spark, data_dir, table: str, topics: list[str], content_unique: bool = False) -> DataFrame:
    return build_from_feed(feed(spark, data_dir), M, only=[table], loaded_at=LOAD_TIME, topics=topics,
                           content_unique=content_unique)[table]


def _loaded(spark: SparkSession, data_dir: str, tables: list[str], topic: str) -> dict[str, DataFrame]:
    """Load one topic's records into the named tables of an empty stored vault, and read these back."""
    target = scratch_path(spark, "vault")
    load_batch(spark, feed(spark, data_dir).where(F.col("topic") == topic), M, target, 0, LOAD_TIME, only=tables)
    return read_vault(spark, target, M, only=tables)


def hub_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order hub loaded from order records."""
    return _loaded(spark, data_dir, ["hub_order"], ORDERS)["hub_order"].drop("first_seen")


def hub_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user hub loaded from every feed carrying a user key."""
    topics = ["user_service.public.users", "user_service.public.user_status_history",
              "user_service.public.user_addresses", ORDERS]
    return _one(spark, data_dir, "hub_user", topics).drop("first_seen")


def link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-user link loaded from order records."""
    return _one(spark, data_dir, "link_order_user", [ORDERS])


def association_link_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-product link loaded from order-item records, which also add their keys to both hubs."""
    tables = ["link_order_product", "hub_order", "hub_product"]
    return _loaded(spark, data_dir, tables, "order_service.public.order_items")["link_order_product"]


def satellite_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order changes that differ from the previous change of the same order."""
    table = M.table("orders")
    changes = change_sets(stage_new(feed(spark, data_dir), None, LOAD_TIME, parsed=True), M, [ORDERS])[ORDERS]
    sat = satellite_changes(changes, M, table)
    kept = drop_repeats(sat, ["order_id", "source_system_id"], "offset", "hash_diff")
    return kept.select("offset", F.col("a_order_external_id").alias("order_external_id"), "op")


def _order_sat(spark, data_dir) -> DataFrame:
    return _one(spark, data_dir, "sat_order_details", [ORDERS])


def satellite_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 order details satellite."""
    return _order_sat(spark, data_dir).select(
        "order_id", "source_system_id", "version_no", "offset", "effective_from", "effective_to", "is_current",
        "is_deleted", "status", "total_amount", "order_date")


def satellite_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every order."""
    return current_versions(_order_sat(spark, data_dir), "order_id").select(
        "order_id", "version_no", "offset", "is_deleted", "status", "total_amount")


def satellite_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version and its fingerprint per order and source."""
    return latest(_order_sat(spark, data_dir), "order_id").select(
        "order_id", "source_system_id", "version_no", "offset", "hash_diff")


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and their amount in each status at the end of every day."""
    return status_by_day(_order_sat(spark, data_dir))


def satellite_as_of(spark: SparkSession, data_dir: str, instant: dt.datetime = AS_OF) -> DataFrame:
    """The version valid at ``instant``: started at or before it and not yet superseded."""
    t = F.lit(instant).cast("timestamp_ntz")
    sat = _order_sat(spark, data_dir)
    valid = sat.where((F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t)))
    return valid.select("order_id", "version_no", "effective_from", "status", "is_deleted")


def link_satellite_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 order item satellite on the order-product link."""
    sat = _one(spark, data_dir, "sat_order_item_details", ["order_service.public.order_items"])
    return sat.select("link_order_product_id", "version_no", "offset", "effective_from", "effective_to",
                      "is_current", "is_deleted", "quantity", "unit_price", "total_price")


def history_satellite_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order status log as a satellite of the order hub, to which it adds its keys."""
    name = "sat_order_status_history"
    sat = _loaded(spark, data_dir, [name, "hub_order"], "order_service.public.order_status_history")[name]
    return sat.select("order_id", "version_no", "offset", "effective_from", "effective_to", "is_current",
                      "old_status", "new_status", "changed_at")


def _address_sat(spark, data_dir, content_unique: bool) -> DataFrame:
    sat = _one(spark, data_dir, "sat_address_details", ["user_service.public.user_addresses"], content_unique)
    return sat.select("address_id", "version_no", "offset", "effective_from", "is_current", "is_deleted", "city",
                      "apartment")


def satellite_delete_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address satellite, deletes recorded as versions."""
    return _address_sat(spark, data_dir, False)


def satellite_content_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address satellite where content held before is rejected."""
    return _address_sat(spark, data_dir, True)


def vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into an empty stored vault, replay it as a second batch, and count the tables."""
    target = scratch_path(spark, "vault")
    raw = feed(spark, data_dir)
    load_batch(spark, raw, M, target, 0, LOAD_TIME)
    load_batch(spark, raw, M, target, 1, LOAD_TIME)
    return row_counts(spark, read_vault(spark, target, M, validity=False), M)


def vault_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed, replay it, and list the records that could not be used, with the reasons."""
    target = scratch_path(spark, "vault")
    raw = feed(spark, data_dir)
    load_batch(spark, raw, M, target, 0, LOAD_TIME)
    load_batch(spark, raw, M, target, 1, LOAD_TIME)
    return dead_letters(spark, target, M)


def vault_rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, then load the archived records into an empty stored vault and count its tables."""
    archive = scratch_path(spark, "archive")
    append_archive(feed(spark, data_dir), archive, LOAD_TIME)
    target = scratch_path(spark, "vault")
    load_batch(spark, archive_as_feed(read_archive(spark, archive)), M, target, 0, LOAD_TIME)
    return row_counts(spark, read_vault(spark, target, M, validity=False), M)


def vault_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphaned link and satellite rows of the vault loaded from the whole feed (expected: none)."""
    return orphan_audit(vault(spark, data_dir), M)


def satellite_hot_parent_profile(spark: SparkSession, data_dir: str, bucket_size: int = 64) -> DataFrame:
    """The most-changed users of the user details satellite and how their changes spread over window buckets."""
    from_feed = change_sets(stage_new(feed(spark, data_dir), None, LOAD_TIME, parsed=True), M, ["user_service.public.users"])
    changes = satellite_changes(from_feed["user_service.public.users"], M, M.table("users"))
    versions = build_vault(from_feed, M, None, LOAD_TIME, ["sat_user_details"], bucket_size=bucket_size)["sat_user_details"]
    return hot_parent_profile(changes, versions, "user_id", bucket_size)
