"""The delivery mart after a second load: only dates with changed figures are replaced, and it equals a full fill."""

import os
import tempfile

from pyspark.sql import functions as F

from vaultline.plans.catch_up import catch_up_delivery_mart, fill_delivery_mart
from vaultline.plans.marts import delivery_mart, shipment_lines
from vaultline.plans.vault_load import build_from_feed, load_batch
from vaultline.retail import RETAIL_MODEL as M


def _rows(df):
    return sorted((str(r.shipment_date), r.warehouse_id, r.warehouse_name, r.order_count, r.total_shipment_qty,
                   r.delayed_orders_count, r.unique_customers_count, round(r.avg_processing_time_min or 0, 6)) for r in df.collect())


def test_catch_up_equals_a_full_fill(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/change_feed.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    vault, mart = os.path.join(folder, "vault"), os.path.join(folder, "mart")
    late = F.col("offset") >= F.when(F.col("topic").endswith(".shipments"), 60).otherwise(10**9)
    load_batch(spark, raw.where(~late), M, vault, 0)
    fill_delivery_mart(spark, vault, M, mart)
    before = _rows(spark.read.parquet(mart))
    load_batch(spark, raw.where(late), M, vault, 1)
    report = catch_up_delivery_mart(spark, vault, M, mart, 1).collect()
    after = _rows(spark.read.parquet(mart))
    assert after == _rows(delivery_mart(shipment_lines(build_from_feed(raw, M))))
    changed = {r[0] for r in set(before) ^ set(after)}
    assert changed and {str(r.shipment_date) for r in report} == changed
    for r in report:
        for side, rows in (("before", before), ("after", after)):
            day = [x for x in rows if x[0] == str(r.shipment_date)]
            assert (r[f"warehouses_{side}"], r[f"packages_{side}"], r[f"delayed_{side}"]) == (
                len(day), sum(x[4] for x in day), sum(x[5] for x in day))
    assert catch_up_delivery_mart(spark, vault, M, mart, 1).count() == 0
