"""Mart tests on change records made up for the tests (orders, items, products and shipments)."""

import datetime as dt
import decimal

from tests.conftest import feed_df, record
from vaultline.plans import marts as MT
from vaultline.plans.vault_load import build_from_feed
from vaultline.retail import RETAIL_MODEL

D = decimal.Decimal
O1 = "00000000-0000-4000-8000-0000000000a1"
O2 = "00000000-0000-4000-8000-0000000000b2"
USER = "00000000-0000-4000-8000-0000000000c3"
ORDERS = "order_service.public.orders"
ITEMS = "order_service.public.order_items"
PRODUCTS = "order_service.public.products"
SHIPMENTS = "logistics_service.public.shipments"


def _us(y, mo, d, h=0, mi=0):
    return int((dt.datetime(y, mo, d, h, mi) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _item(order, sku, qty, total, brand=None):
    return {"order_external_id": order, "product_sku": sku, "quantity": qty, "total_price": total,
            "product_brand_snapshot": brand}


def test_purchase_mart_hand_example(spark):
    rows = [record(ORDERS, 0, after={"order_external_id": O1, "order_date": _us(2024, 1, 5, 10)}),
            record(ORDERS, 1, after={"order_external_id": O2, "order_date": _us(2024, 1, 5, 11)}),
            record(PRODUCTS, 0, after={"product_sku": "SKU-1", "product_name": "Lamp", "category": "Home",
                                       "brand": "Acme"}),
            record(ITEMS, 0, after=_item(O1, "SKU-1", 1, 10.0)),
            record(ITEMS, 1, after=_item(O1, "SKU-1", 2, 20.0)),
            record(ITEMS, 2, after=_item(O2, "SKU-1", 1, 13.0, "")),
            record(ITEMS, 3, after=_item(O2, "SKU-2", 4, 8.0))]
    vault = build_from_feed(feed_df(spark, rows), RETAIL_MODEL)
    mart = MT.purchase_mart(MT.purchase_lines(vault)).orderBy("product_id").collect()
    got = [(r["purchase_date"], r["product_id"], r["product_name"], r["category"], r["supplier_id"],
            r["supplier_name"], r["purchase_qty"], r["total_purchase_amount"], r["avg_unit_price"]) for r in mart]
    assert got == [(dt.date(2024, 1, 5), 1, "Lamp", "Home", 1, "Acme", D(3), D("33.00"), 11.0),
                   (dt.date(2024, 1, 5), 2, "SKU-2", "unknown", 2, "Unknown Supplier", D(4), D("8.00"), 2.0)]


def _ship(n, dispatched, estimated, actual, status, packages):
    return {"shipment_external_id": f"00000000-0000-4000-8000-00000000000{n}", "order_external_id": O1,
            "origin_warehouse_code": "W1", "dispatched_date": dispatched, "estimated_delivery_date": estimated,
            "actual_delivery_date": actual, "status": status, "package_count": packages}


def test_delivery_mart_hand_example(spark):
    rows = [record(ORDERS, 0, after={"order_external_id": O1, "user_external_id": USER,
                                     "order_date": _us(2024, 1, 5, 12)}),
            record(SHIPMENTS, 0, after=_ship(1, _us(2024, 1, 6, 12), _us(2024, 1, 8, 9), _us(2024, 1, 8, 23),
                                             "delivered", 2)),
            record(SHIPMENTS, 1, after=_ship(2, _us(2024, 1, 6, 18), _us(2024, 1, 8, 9), _us(2024, 1, 9, 1),
                                             "delivered", None)),
            record(SHIPMENTS, 2, after=_ship(3, _us(2024, 1, 6), _us(2024, 1, 5, 9), None, "cancelled", 1)),
            record(SHIPMENTS, 3, after=_ship(4, _us(2024, 1, 7, 8), _us(2024, 1, 9, 9), None, "in_transit", 5))]
    vault = build_from_feed(feed_df(spark, rows), RETAIL_MODEL)
    out = MT.delivery_mart(MT.shipment_lines(vault, dt.date(2024, 1, 6))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["shipment_date"], r["warehouse_id"], r["warehouse_name"], r["order_count"], r["total_shipment_qty"],
            r["avg_processing_time_min"], r["delayed_orders_count"], r["unique_customers_count"]) == \
        (dt.date(2024, 1, 6), 1, "W1", 1, D(3), 1320.0, 2, 1)
    by_name = build_from_feed(feed_df(spark, rows), RETAIL_MODEL, by="name")
    r2 = MT.delivery_mart(MT.shipment_lines(by_name, dt.date(2024, 1, 6))).first()
    assert r2["avg_processing_time_min"] == 1440.0
