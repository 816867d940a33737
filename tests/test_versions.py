import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import feed_df, record
from vaultline.plans.vault_load import build_from_feed
from vaultline.retail import RETAIL_MODEL

ADDR = "user_service.public.user_addresses"
KEY = "00000000-0000-4000-8000-000000000001"
USER = "00000000-0000-4000-8000-0000000000aa"


def _img(city, apartment="1"):
    return {"address_external_id": KEY, "user_external_id": USER, "city": city, "apartment": apartment,
            "updated_at": 1}


def _versions(spark, rows, unique=False, bucket_size=1 << 20):
    v = build_from_feed(feed_df(spark, rows), RETAIL_MODEL, only=["sat_address_details"], topics=[ADDR],
                        bucket_size=bucket_size, content_unique=unique)["sat_address_details"]
    return [(r["city"], r["is_deleted"], r["is_current"]) for r in v.orderBy("version_no").collect()]


def test_repeats_are_dropped(spark):
    rows = [record(ADDR, 0, after=_img("A")), record(ADDR, 1, op="u", after=_img("A")),
            record(ADDR, 2, op="u", after=_img("B"))]
    assert _versions(spark, rows) == [("A", False, False), ("B", False, True)]


def test_return_to_old_content(spark):
    rows = [record(ADDR, 0, after=_img("A")), record(ADDR, 1, op="u", after=_img("B")),
            record(ADDR, 2, op="u", after=_img("A"))]
    assert [c for c, _, _ in _versions(spark, rows)] == ["A", "B", "A"]
    assert [c for c, _, _ in _versions(spark, rows, unique=True)] == ["A", "B"]


def test_audit_columns_do_not_count(spark):
    changed = dict(_img("A"), updated_at=999)
    rows = [record(ADDR, 0, after=_img("A")), record(ADDR, 1, op="u", after=changed)]
    assert len(_versions(spark, rows)) == 1


def test_delete_is_a_version(spark):
    rows = [record(ADDR, 0, after=_img("A")), record(ADDR, 1, op="d", before=_img("A")),
            record(ADDR, 2, op="c", after=_img("A")),
            record(ADDR, 3, op="d", before={"address_id": 5})]
    assert _versions(spark, rows) == [("A", False, False), ("A", True, False), ("A", False, True)]


def test_null_differs_from_empty(spark):
    rows = [record(ADDR, 0, after=_img("A", None)), record(ADDR, 1, op="u", after=_img("A", ""))]
    assert len(_versions(spark, rows)) == 2


def test_validity_never_runs_backwards(spark):
    rows = [record(ADDR, 0, after=_img("A"), ts_ms=1704067200000),
            record(ADDR, 1, op="u", after=_img("B"), ts_ms=1704067100000)]
    v = build_from_feed(feed_df(spark, rows), RETAIL_MODEL, only=["sat_address_details"],
                        topics=[ADDR])["sat_address_details"].orderBy("version_no").collect()
    assert v[1]["effective_from"] == v[0]["effective_from"] == dt.datetime(2024, 1, 1)
    assert v[0]["effective_to"] == v[1]["effective_from"]


def test_hot_key_split_into_buckets_gives_same_versions(spark):
    """One parent with many changes: tiny buckets spread it over many tasks, with identical output."""
    cities = ["A", "A", "B", "C", "C", "C", "B", "A", "D", "D", "E", "A", "A", "F", "B", "B", "C"]
    rows = [record(ADDR, i, op="u", after=_img(c)) for i, c in enumerate(cities)]
    assert _versions(spark, rows, bucket_size=3) == _versions(spark, rows)
    assert [c for c, _, _ in _versions(spark, rows)] == ["A", "B", "C", "B", "A", "D", "E", "A", "F", "B", "C"]


def test_matches_brute_force_window_on_feed(spark, sf001):
    """The bucketed scan equals a plain per-parent window over the whole order feed."""
    raw = spark.read.parquet(f"{sf001}/change_feed.parquet")
    sat = build_from_feed(raw, RETAIL_MODEL, only=["sat_order_details"], bucket_size=4)["sat_order_details"]
    small = build_from_feed(raw, RETAIL_MODEL, only=["sat_order_details"])["sat_order_details"]
    cols = ["order_id", "version_no", "offset", "effective_from", "effective_to", "is_current", "hash_diff"]
    assert sat.select(*cols).exceptAll(small.select(*cols)).count() == 0
    w = Window.partitionBy("order_id").orderBy("offset")
    brute = (small.withColumn("_prev", F.lag("hash_diff").over(w))
             .withColumn("_n", F.row_number().over(w)))
    assert brute.where(F.col("_prev") == F.col("hash_diff")).count() == 0
    assert brute.where(F.col("_n") != F.col("version_no")).count() == 0
    assert small.groupBy("order_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")) \
        .where("c != 1").count() == 0
