"""Declared schemas of the exported source tables and of the change feed, and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHANGE_FEED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"

_AUDIT = ("effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean, created_at timestamp_ntz, "
          "updated_at timestamp_ntz, created_by string, updated_by string")

SCHEMAS = {
    "change_feed": CHANGE_FEED_SCHEMA,
    "app_users": "user_id bigint, user_external_id string, email string, first_name string, last_name string, "
                 "phone string, date_of_birth date, registration_date timestamp_ntz, status string, " + _AUDIT,
    "user_addresses": "address_id bigint, address_external_id string, user_external_id string, address_type string, "
                      "country string, region string, city string, street_address string, postal_code string, "
                      "apartment string, is_default boolean, " + _AUDIT,
    "products": "product_id bigint, product_sku string, product_name string, category string, brand string, "
                "price decimal(18,2), currency string, weight_grams int, dimensions_length_cm decimal(18,2), "
                "dimensions_width_cm decimal(18,2), dimensions_height_cm decimal(18,2), is_active boolean, " + _AUDIT,
    "shop_orders": "order_id bigint, order_external_id string, user_external_id string, order_number string, "
                   "order_date timestamp_ntz, status string, subtotal decimal(18,2), tax_amount decimal(18,2), "
                   "shipping_cost decimal(18,2), discount_amount decimal(18,2), total_amount decimal(18,2), "
                   "currency string, delivery_address_external_id string, delivery_type string, "
                   "expected_delivery_date date, actual_delivery_date date, payment_method string, "
                   "payment_status string, " + _AUDIT,
    "order_lines": "order_item_id bigint, order_external_id string, product_sku string, quantity int, "
                   "unit_price decimal(18,2), total_price decimal(18,2), product_name_snapshot string, "
                   "product_category_snapshot string, product_brand_snapshot string, created_at timestamp_ntz, "
                   "updated_at timestamp_ntz, created_by string, updated_by string",
    "shipments": "shipment_id bigint, shipment_external_id string, order_external_id string, tracking_number string, "
                 "status string, weight_grams int, volume_cubic_cm int, package_count int, "
                 "origin_warehouse_code string, destination_type string, destination_pickup_point_code string, "
                 "destination_address_external_id string, created_date timestamp_ntz, dispatched_date timestamp_ntz, "
                 "estimated_delivery_date timestamp_ntz, actual_delivery_date timestamp_ntz, delivery_notes string, "
                 "recipient_name string, delivery_signature string, " + _AUDIT,
    "shipment_movements": "movement_id bigint, shipment_external_id string, movement_type string, "
                          "location_type string, location_code string, movement_datetime timestamp_ntz, "
                          "operator_name string, notes string, latitude decimal(11,8), longitude decimal(11,8), "
                          "created_at timestamp_ntz, created_by string",
    "warehouses": "warehouse_id bigint, warehouse_code string, warehouse_name string, warehouse_type string, "
                  "country string, region string, city string, street_address string, postal_code string, "
                  "is_active boolean, max_capacity_cubic_meters decimal(18,2), operating_hours string, "
                  "contact_phone string, manager_name string, " + _AUDIT,
    "pickup_points": "pickup_point_id bigint, pickup_point_code string, pickup_point_name string, "
                     "pickup_point_type string, country string, region string, city string, street_address string, "
                     "postal_code string, is_active boolean, max_capacity_packages int, operating_hours string, "
                     "contact_phone string, partner_name string, " + _AUDIT,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table by name from a folder of ``<name>.parquet`` files with its declared schema.

    Columns are selected by name, so column order in the files does not matter;
    unknown tables are read as stored.
    """
    df = spark.read.parquet(table_path(base, name))
    ddl = SCHEMAS.get(name)
    if ddl is None:
        return df
    declared = spark.createDataFrame([], ddl).schema
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


# DuckDB statement of the orders table as declared (the selected columns, unchanged).
ORDERS_SCAN_SQL = """
SELECT order_id, order_external_id, user_external_id, order_date, status, total_amount, expected_delivery_date
FROM shop_orders
"""
