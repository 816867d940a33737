"""Hash keys and fingerprints over exported tables, and their SQL registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import hashing as H
from vaultline.jobs.common import read
from vaultline.retail import RETAIL_MODEL

ITEM_ATTRIBUTES = ["quantity", "unit_price", "total_price", "product_name_snapshot", "product_category_snapshot",
                   "product_brand_snapshot"]


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash keys of each user's external id and e-mail."""
    users = read(spark, data_dir, "app_users")
    return users.select("user_id", H.hash_key("user_external_id").alias("user_hk"),
                        H.hash_key("email").alias("email_hk"))


def link_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-product link key of every order line."""
    lines = read(spark, data_dir, "order_lines")
    return lines.select("order_item_id", H.link_hash_key({"hub_order": "order_external_id",
                                                          "hub_product": "product_sku"}).alias("link_hk"))


def hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change fingerprint of every order line's item attributes."""
    lines = read(spark, data_dir, "order_lines")
    return lines.select("order_item_id", H.hash_diff(ITEM_ATTRIBUTES, False).alias("hash_diff"))


def delimited_hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited hash of each order line's name, category and brand snapshots."""
    lines = read(spark, data_dir, "order_lines")
    arr = F.array("product_name_snapshot", "product_category_snapshot", "product_brand_snapshot")
    return lines.select("order_item_id", H.delimited_hash_diff(arr).alias("dhd"))


def typed_satellite_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hash of each order line's six item attributes."""
    lines = read(spark, data_dir, "order_lines")
    return lines.select("order_item_id", H.typed_satellite_hash(ITEM_ATTRIBUTES).alias("tsh"))


def sql_hash_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the hash functions and source lookup for SQL, then use them over the users."""
    H.register_sql_functions(spark, RETAIL_MODEL.sources)
    read(spark, data_dir, "app_users").createOrReplaceTempView("app_users")
    return spark.sql(
        "SELECT user_id, hash_key(user_external_id) AS user_hk, "
        "delimited_hash_diff(array(first_name, last_name)) AS name_dhd, "
        "get_source_id('user_service') AS source_system_id FROM app_users")
