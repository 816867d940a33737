import datetime as dt

from vaultline.functions.hashing import hash_key
from vaultline.sources.tables import table_scan

ORDERS = "order_service.public.orders"


def test_table_scan_keeps_values(spark, sf001):
    df = table_scan(spark, sf001, "shop_orders")
    raw = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert df.count() == raw.count()
    assert df.select("order_id", "status").exceptAll(raw.select("order_id", "status")).count() == 0
