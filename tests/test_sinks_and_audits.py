import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from vaultline.functions.hashing import hash_key
from vaultline.operators import audits as A
from vaultline.operators.registry import REGISTRY_SCHEMA, source_id_lookup, source_registry_upsert
from vaultline.plans.sinks import mart_date_replace, mart_date_slices, mart_full_refresh

DAY1, DAY2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _mart(spark, rows):
    return spark.createDataFrame(rows, "shipment_date date, warehouse_id int, order_count int")


def test_date_replace_keeps_other_dates_and_clears_on_empty(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "mart")
    mart_date_slices(_mart(spark, [(DAY1, 1, 5), (DAY2, 1, 7), (DAY2, 2, 1)]), target)
    day2 = _mart(spark, [(DAY2, 1, 9)])
    mart_date_replace(day2, target, DAY2)
    mart_date_replace(day2, target, DAY2)
    got = sorted(tuple(r) for r in spark.read.parquet(target).select("shipment_date", "warehouse_id",
                                                                      "order_count").collect())
    assert got == [(DAY1, 1, 5), (DAY2, 1, 9)]
    mart_date_replace(day2.where(F.lit(False)), target, DAY1)
    assert [tuple(r) for r in spark.read.parquet(target).select("shipment_date", "order_count").collect()] == \
        [(DAY2, 9)]


def test_full_refresh_leaves_one_copy(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "mart")
    df = _mart(spark, [(DAY1, 1, 5), (DAY2, 1, 7)])
    mart_full_refresh(df, target)
    mart_full_refresh(df, target)
    assert spark.read.parquet(target).count() == 2


def test_duplicate_and_not_null_audits(spark):
    df = spark.createDataFrame([(DAY1, 1, "a"), (DAY1, 1, "b"), (None, 2, None), (None, 2, "c")],
                               "d date, k int, v string")
    dups = {(r["d"], r["k"], r["occurrences"]) for r in A.duplicate_key_audit(df, ["d", "k"]).collect()}
    assert dups == {(None, 2, 2), (DAY1, 1, 2)}
    nulls = {r["column_name"]: r["null_rows"] for r in A.not_null_audit(df, ["d", "k", "v"]).collect()}
    assert nulls == {"d": 2, "k": 0, "v": 1}


def test_registry_upsert_and_lookup(spark):
    seeded = dt.datetime(2024, 1, 1)
    now = dt.datetime(2026, 1, 2)
    existing = spark.createDataFrame([(None, "user_service", "USER_SERVICE", None, True, seeded, seeded)],
                                     REGISTRY_SCHEMA).withColumn("source_system_id", hash_key("source_code"))
    incoming = spark.createDataFrame([("user_service", "users", "feed"), ("order_service", "orders", "feed")],
                                     "source_code string, source_name string, source_description string")
    out = {r["source_code"]: r for r in source_registry_upsert(existing, incoming, now).collect()}
    assert out["user_service"]["created_at"] == seeded and out["user_service"]["updated_at"] == now
    assert out["user_service"]["source_name"] == "users"
    assert out["order_service"]["source_system_id"] == -3244914505449247082
    assert out["order_service"]["created_at"] == now
    keys = spark.createDataFrame([("order_service",), ("nope",)], "source_code string")
    ids = {r["source_code"]: r["source_system_id"] for r in
           source_id_lookup(keys, source_registry_upsert(existing, incoming, now)).collect()}
    assert ids == {"order_service": -3244914505449247082, "nope": None}
