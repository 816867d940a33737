"""Purchase and warehouse-delivery marts built from the vault.

Joins run on 64-bit hash keys.  Only current satellite versions are used
(deleted versions included: a delete keeps its last image), selected before any
outer join.  Surrogate ids are dense ranks of *distinct* keys, computed with a
range-partitioned index instead of a single-task global window, then joined back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.labels import category_label, product_label, supplier_label
from vaultline.functions.temporal import delayed_flag, processing_minutes
from vaultline.operators.sequence import global_row_index
from vaultline.operators.vault import current_versions
from vaultline.session import materialize

Vault = Mapping[str, DataFrame]


def dense_surrogate_id(df: DataFrame, key: str, name: str) -> DataFrame:
    """Attach the dense rank (1..n, binary string order, NULL last) of ``key`` among its distinct values."""
    distinct = df.select(key).distinct()
    ranked = global_row_index(distinct.withColumn("_null", F.col(key).isNull()), ["_null", key], "_idx")
    ranked = ranked.select(key, (F.col("_idx") + 1).cast("int").alias(name))
    return df.join(ranked, df[key].eqNullSafe(ranked[key]), "left").drop(ranked[key])


def _current(vault: Vault, sat: str, parent: str) -> DataFrame:
    return current_versions(vault[sat], parent)


def purchase_lines(vault: Vault, with_deleted: bool = True) -> DataFrame:
    """Order-product links with their current order date, current item version and current product details.

    Without ``with_deleted``, lines whose order or item has been deleted are left out.
    """
    def kept(sat: DataFrame) -> DataFrame:
        return sat if with_deleted else sat.where("NOT is_deleted")

    link = vault["link_order_product"]
    orders = vault["hub_order"].select(F.col("order_id").alias("hub_order_id"), "order_external_id")
    products = vault["hub_product"].select(F.col("product_id").alias("hub_product_id"), "product_sku")
    order_sat = kept(_current(vault, "sat_order_details", "order_id")).select(
        F.col("order_id").alias("hub_order_id"), "order_date")
    item_sat = kept(_current(vault, "sat_order_item_details", "link_order_product_id")).select(
        "link_order_product_id", "quantity", "total_price", "product_name_snapshot",
        "product_category_snapshot", "product_brand_snapshot")
    product_sat = _current(vault, "sat_product_details", "product_id").select(
        F.col("product_id").alias("hub_product_id"), "product_name", "category", "brand")
    return (link.select("link_order_product_id", "hub_order_id", "hub_product_id")
            .join(orders, "hub_order_id").join(products, "hub_product_id")
            .join(order_sat, "hub_order_id").join(item_sat, "link_order_product_id")
            .join(product_sat, "hub_product_id", "left")
            .select("link_order_product_id", "order_external_id", "product_sku", "order_date", "quantity",
                    "total_price", "product_name_snapshot", "product_category_snapshot",
                    "product_brand_snapshot", "product_name", "category", "brand"))


def fallback_labels(lines: DataFrame) -> DataFrame:
    """Display labels: snapshot, then catalogue, then a default; only brands treat '' as missing."""
    return lines.withColumns({
        "product_name": product_label(F.col("product_name_snapshot"), F.col("product_name"), F.col("product_sku")),
        "category": category_label(F.col("product_category_snapshot"), F.col("category")),
        "supplier_name": supplier_label(F.col("product_brand_snapshot"), F.col("brand")),
    })


def purchase_rollup(labelled: DataFrame) -> DataFrame:
    """Quantity, amount and average unit price per date, SKU, name, category and supplier."""
    keyed = labelled.withColumn("purchase_date", F.to_date("order_date"))
    agg = keyed.groupBy("purchase_date", "product_sku", "product_name", "category", "supplier_name").agg(
        F.sum("quantity").cast("decimal(38,0)").alias("purchase_qty"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_purchase_amount"))
    avg = F.when(F.col("purchase_qty") != 0, F.col("total_purchase_amount").cast("double")
                 / F.col("purchase_qty").cast("double"))
    return agg.withColumn("avg_unit_price", avg)


def purchase_mart(lines: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The purchase mart rows: rollup plus dense product ids (over lines) and supplier ids (over output rows)."""
    rolled = materialize(purchase_rollup(fallback_labels(lines)))
    with_product = dense_surrogate_id(rolled, "product_sku", "product_id")
    with_supplier = dense_surrogate_id(with_product, "supplier_name", "supplier_id")
    ts = F.lit(loaded_at) if loaded_at else F.localtimestamp()
    return with_supplier.select("purchase_date", "product_id", "product_name", "category", "supplier_id",
                                "supplier_name", "purchase_qty", "total_purchase_amount", "avg_unit_price",
                                ts.cast("timestamp_ntz").alias("loaded_at"))


def ordered_lines(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The last exported line per (order, SKU) with its order's date."""
    last = (order_lines.where(F.col("order_external_id").isNotNull() & F.col("product_sku").isNotNull())
            .groupBy("order_external_id", "product_sku")
            .agg(F.max_by(F.struct("quantity", "total_price", "product_name_snapshot", "product_category_snapshot",
                                   "product_brand_snapshot"), F.col("order_item_id")).alias("_l"))
            .select("order_external_id", "product_sku", "_l.*"))
    return last.join(orders.select("order_external_id", "order_date"), "order_external_id")


def purchase_lines_from_sources(order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines straight from exported tables: the last line per (order, SKU), its order and product."""
    p = products.select("product_sku", "product_name", "category", "brand")
    return ordered_lines(order_lines, orders).join(p, "product_sku", "left")


def reconcile_purchases(vault_lines: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Days and SKUs whose quantity or amount differs between the vault's lines and the exported ones, or that one side lacks.

    Both sides are summed in one aggregation, so a product in many lines is added up before the shuffle.  NULL values are
    left out of a sum, which is NULL where nothing else is there; lines without a date form groups of their own.
    """
    columns = ["order_date", "product_sku", "quantity", "total_price"]
    both = (vault_lines.select(*columns, F.lit("vault").alias("side"))
            .unionByName(source_lines.select(*columns, F.lit("source").alias("side"))))

    def figures(side: str) -> list:
        mine = F.col("side") == side
        return [F.count_if(mine).alias(f"{side}_lines"),
                F.sum(F.when(mine, F.col("quantity"))).cast("decimal(38,0)").alias(f"{side}_qty"),
                F.sum(F.when(mine, F.col("total_price"))).cast("decimal(38,2)").alias(f"{side}_amount")]

    groups = both.groupBy(F.to_date("order_date").alias("purchase_date"), "product_sku").agg(*figures("vault"), *figures("source"))
    agrees = (F.col("vault_qty").eqNullSafe(F.col("source_qty")) & F.col("vault_amount").eqNullSafe(F.col("source_amount"))
              & (F.col("vault_lines") > 0) & (F.col("source_lines") > 0))
    return groups.where(~agrees).select("purchase_date", "product_sku", "vault_qty", "source_qty", "vault_amount", "source_amount")


def shipment_lines(vault: Vault, business_date: dt.date | None = None) -> DataFrame:
    """Current shipments dispatched on the business date (every date when None) with warehouse, order and user.

    Links never close, so a shipment may give several rows.  ``shipment_date`` is the
    business date each line belongs to; the delay rule uses it.
    """
    ship = _current(vault, "sat_shipment_details", "shipment_id").where(F.col("dispatched_date").isNotNull())
    ship = ship.withColumn("shipment_date", F.to_date("dispatched_date"))
    if business_date is not None:
        ship = ship.where(F.col("shipment_date") == F.lit(business_date))
    ship = ship.select("shipment_id", "shipment_date", "package_count", "dispatched_date",
                       "estimated_delivery_date", "actual_delivery_date", "status")
    sw = vault["link_shipment_warehouse"].select(F.col("hub_shipment_id").alias("shipment_id"), "hub_warehouse_id")
    wh = vault["hub_warehouse"].select(F.col("warehouse_id").alias("hub_warehouse_id"), "warehouse_code")
    wh_name = _current(vault, "sat_warehouse_details", "warehouse_id").select(
        F.col("warehouse_id").alias("hub_warehouse_id"), "warehouse_name")
    so = vault["link_shipment_order"].select(F.col("hub_shipment_id").alias("shipment_id"),
                                             F.col("hub_order_id").alias("order_id"))
    order_sat = _current(vault, "sat_order_details", "order_id").select("order_id", "order_date")
    ou = vault["link_order_user"].select(F.col("hub_order_id").alias("order_id"), F.col("hub_user_id").alias("user_id"))
    lines = (ship.join(sw, "shipment_id").join(wh, "hub_warehouse_id").join(wh_name, "hub_warehouse_id", "left")
             .join(so, "shipment_id").join(order_sat, "order_id").join(ou, "order_id", "left"))
    return lines.select(
        "shipment_date", "shipment_id", "warehouse_code", "warehouse_name", "order_id", "user_id", "package_count",
        "order_date", "dispatched_date",
        processing_minutes(F.col("order_date"), F.col("dispatched_date")).alias("processing_minutes"),
        delayed_flag(F.col("actual_delivery_date"), F.col("estimated_delivery_date"), F.col("status"),
                     F.col("shipment_date")).alias("delayed_flag"))


def delivery_rollup(lines: DataFrame) -> DataFrame:
    """Per shipment date and warehouse: distinct orders, packages, mean minutes, delayed lines, customers."""
    return lines.groupBy("shipment_date", "warehouse_code").agg(
        F.coalesce(F.first("warehouse_name", ignorenulls=True), F.first("warehouse_code")).alias("warehouse_name"),
        F.count_distinct("order_id").cast("int").alias("order_count"),
        F.sum(F.coalesce(F.col("package_count"), F.lit(0))).cast("decimal(38,0)").alias("total_shipment_qty"),
        F.avg("processing_minutes").alias("avg_processing_time_min"),
        F.sum("delayed_flag").cast("int").alias("delayed_orders_count"),
        F.count_distinct("user_id").cast("int").alias("unique_customers_count"))


def delivery_mart(lines: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Delivery mart rows; ``warehouse_id`` ranks the day's warehouse codes (ids shift between days).

    The rank window is partitioned by date and holds one row per warehouse of that day.
    """
    rolled = delivery_rollup(lines)
    rank = F.dense_rank().over(Window.partitionBy("shipment_date").orderBy("warehouse_code"))
    ts = F.lit(loaded_at) if loaded_at else F.localtimestamp()
    return rolled.select("shipment_date", rank.cast("int").alias("warehouse_id"), "warehouse_name", "order_count",
                         "total_shipment_qty", "avg_processing_time_min", "delayed_orders_count",
                         "unique_customers_count", ts.cast("timestamp_ntz").alias("loaded_at"))


# DuckDB statement of the delay flag of every shipment for business date 2025-11-29.
DELAYED_FLAG_SQL = """
SELECT shipment_id,
  CASE WHEN actual_delivery_date IS NOT NULL AND estimated_delivery_date IS NOT NULL
            AND CAST(actual_delivery_date AS DATE) > CAST(estimated_delivery_date AS DATE) THEN 1
       WHEN actual_delivery_date IS NULL AND estimated_delivery_date IS NOT NULL
            AND CAST(estimated_delivery_date AS DATE) < DATE '2025-11-29'
            AND status IN ('failed_delivery', 'cancelled') THEN 1
       ELSE 0 END AS delayed
FROM shipments
"""

# DuckDB statement of the minutes from order placement to dispatch of every shipment.
PROCESSING_MINUTES_SQL = """
SELECT s.shipment_id,
       CAST(date_diff('microsecond', o.order_date, s.dispatched_date) AS DOUBLE) / 60000000.0 AS processing_minutes
FROM shipments s LEFT JOIN shop_orders o ON o.order_external_id = s.order_external_id
"""

# DuckDB statement of the dense rank of each shipment's origin warehouse code.
WAREHOUSE_RANK_SQL = """
SELECT shipment_id, origin_warehouse_code,
       CAST(dense_rank() OVER (ORDER BY origin_warehouse_code COLLATE "binary" NULLS LAST) AS INTEGER)
         AS warehouse_rank
FROM shipments
"""

# DuckDB statement of the purchase mart computed straight from the exported tables: the last line per
# (order, SKU), its order's day, label fallbacks, sums, and dense ids of SKUs and supplier names.
PURCHASE_MART_FROM_SOURCES_SQL = """
WITH l AS (
  SELECT order_external_id, product_sku,
         arg_max(struct_pack(q := quantity, t := total_price, ns := product_name_snapshot,
                             cs := product_category_snapshot, bs := product_brand_snapshot), order_item_id) AS x
  FROM order_lines WHERE order_external_id IS NOT NULL AND product_sku IS NOT NULL
  GROUP BY order_external_id, product_sku),
j AS (
  SELECT l.product_sku, CAST(o.order_date AS DATE) AS purchase_date, x.q AS q, x.t AS t,
         coalesce(x.ns, p.product_name, l.product_sku) AS product_name,
         coalesce(x.cs, p.category, 'unknown') AS category,
         coalesce(nullif(x.bs, ''), nullif(p.brand, ''), 'Unknown Supplier') AS supplier_name
  FROM l JOIN shop_orders o ON o.order_external_id = l.order_external_id
  LEFT JOIN products p ON p.product_sku = l.product_sku),
r AS (
  SELECT purchase_date, product_sku, product_name, category, supplier_name,
         CAST(sum(q) AS DECIMAL(38,0)) AS purchase_qty, CAST(sum(t) AS DECIMAL(38,2)) AS total_purchase_amount
  FROM j GROUP BY purchase_date, product_sku, product_name, category, supplier_name)
SELECT purchase_date,
       CAST(dense_rank() OVER (ORDER BY product_sku COLLATE "binary") AS INTEGER) AS product_id,
       product_name, category,
       CAST(dense_rank() OVER (ORDER BY supplier_name COLLATE "binary") AS INTEGER) AS supplier_id,
       supplier_name, purchase_qty, total_purchase_amount,
       CASE WHEN purchase_qty <> 0 THEN CAST(total_purchase_amount AS DOUBLE) / CAST(purchase_qty AS DOUBLE) END
         AS avg_unit_price
FROM r
"""
