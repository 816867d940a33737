"""Bring the stored delivery mart up to date after a load, replacing only the dates whose figures changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.model import VaultModel
from vaultline.plans.marts import delivery_mart, shipment_lines
from vaultline.plans.sinks import mart_date_replace, mart_date_slices
from vaultline.plans.vault_load import read_current, read_table
from vaultline.session import materialize, path_exists

DELIVERY_TABLES = ("sat_shipment_details", "link_shipment_warehouse", "hub_warehouse", "sat_warehouse_details",
                   "link_shipment_order", "sat_order_details", "link_order_user")
DATE = "shipment_date"
FIGURES = ("warehouse_name", "order_count", "total_shipment_qty", "delayed_orders_count", "unique_customers_count")


def affected_dates(spark: SparkSession, target: str, since_batch: int) -> DataFrame:
    """Dispatch dates that rows stored in or after a batch may touch, as ``shipment_date``: one row a day.

    A shipment is touched by its own versions and links, and by those of its order and warehouse.  All dates that it was
    ever dispatched on count, as a new version may move it from one to another.
    """
    def added(name: str, column: str, as_: str) -> DataFrame:
        return read_table(spark, target, name, since_batch=since_batch).select(F.col(column).alias(as_)).distinct()

    by_order = read_table(spark, target, "link_shipment_order").select("hub_shipment_id", "hub_order_id")
    by_warehouse = read_table(spark, target, "link_shipment_warehouse").select("hub_shipment_id", "hub_warehouse_id")
    orders = added("sat_order_details", "order_id", "hub_order_id").union(added("link_order_user", "hub_order_id", "hub_order_id"))
    warehouses = added("sat_warehouse_details", "warehouse_id", "hub_warehouse_id")
    touched = reduce(DataFrame.union, [
        added("sat_shipment_details", "shipment_id", "shipment_id"),
        added("link_shipment_order", "hub_shipment_id", "shipment_id"),
        added("link_shipment_warehouse", "hub_shipment_id", "shipment_id"),
        by_order.join(orders, "hub_order_id", "left_semi").select("hub_shipment_id"),
        by_warehouse.join(warehouses, "hub_warehouse_id", "left_semi").select("hub_shipment_id")])
    shipped = read_table(spark, target, "sat_shipment_details").where("dispatched_date IS NOT NULL")
    return shipped.join(touched, "shipment_id", "left_semi").select(F.to_date("dispatched_date").alias(DATE)).distinct()


def stored_delivery_mart(spark: SparkSession, target: str, model: VaultModel, dates: DataFrame | None = None,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Delivery mart rows of all dispatch dates, or of some ``dates``, from a stored vault's current rows."""
    vault = read_current(spark, target, model, DELIVERY_TABLES)
    if dates is not None:
        shipments = vault["sat_shipment_details"]
        vault["sat_shipment_details"] = shipments.join(dates, F.to_date("dispatched_date") == F.col(DATE), "left_semi")
    return delivery_mart(shipment_lines(vault), loaded_at)


def fill_delivery_mart(spark: SparkSession, target: str, model: VaultModel, mart: str, loaded_at: dt.datetime | None = None) -> None:
    """Write the whole delivery mart of a stored vault, one replaceable slice a date."""
    mart_date_slices(stored_delivery_mart(spark, target, model, loaded_at=loaded_at), mart)


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates on which two versions of the mart differ in any column but the load time; averages may differ by rounding."""
    old, new = (df.select(DATE, "warehouse_id", F.struct(*FIGURES).alias(f"{side}_row"),
                          F.col("avg_processing_time_min").alias(f"{side}_avg")) for side, df in (("old", before), ("new", after)))
    gap = F.abs(F.col("old_avg") - F.col("new_avg"))
    close = F.col("old_avg").eqNullSafe(F.col("new_avg")) | F.coalesce(
        gap <= 1e-9 * F.greatest(F.abs("old_avg"), F.abs("new_avg")), F.lit(False))
    both = old.join(new, [DATE, "warehouse_id"], "full")
    return both.where(~(F.col("old_row").eqNullSafe(F.col("new_row")) & close)).select(DATE).distinct()


def catch_up_delivery_mart(spark: SparkSession, target: str, model: VaultModel, mart: str, since_batch: int,
                           loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace the dates of the stored ``mart`` whose figures changed with the batches from ``since_batch`` on.

    Only dates that the new rows may touch are computed again, and of those only the ones that differ are replaced; dates
    left without rows are cleared.  Running it again without new changes replaces nothing.

    Returns for each replaced date its warehouses, packages and delayed lines before and after (0 without rows).
    """
    dates = materialize(affected_dates(spark, target, since_batch), "dates")
    after = materialize(stored_delivery_mart(spark, target, model, dates, loaded_at), "mart-after")
    before = after.where(F.lit(False))
    if path_exists(spark, mart):
        before = spark.read.parquet(mart).join(F.broadcast(dates), DATE, "left_semi")
    changed = materialize(_changed(before, after), "changed-dates")
    both = before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))
    measures = {"warehouses": F.lit(1), "packages": F.col("total_shipment_qty"), "delayed": F.col("delayed_orders_count")}
    types = {"packages": "decimal(38,0)"}
    report = both.join(F.broadcast(changed), DATE, "left_semi").groupBy(DATE).agg(*(
        F.sum(F.when(F.col("side") == side, value).otherwise(0)).cast(types.get(name, "long")).alias(f"{name}_{side}")
        for name, value in measures.items() for side in ("before", "after")))
    report = materialize(report, "replaced-dates")  # before the mart's old rows go
    new = after.join(F.broadcast(changed), DATE, "left_semi")
    mart_date_slices(new, mart)
    for row in report.where("warehouses_after = 0").select(DATE).collect():
        mart_date_replace(new, mart, row[0])
    return report
