"""The view over growing orders, the capped stream, JSON validity and the daily status, on rows made up for the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import feed_df, record
from vaultline.operators.envelope import decode_envelope
from vaultline.plans.cohorts import cohort_analysis, register_cohort_view
from vaultline.session import ensure_utc
from vaultline.sources.tables import table_scan


def test_view_equals_the_report_and_shows_new_orders(spark, sf001):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "orders")
    orders = table_scan(spark, sf001, "shop_orders").select("user_external_id", "order_date", "total_amount")
    orders.write.parquet(folder)
    view = register_cohort_view(spark, f"parquet.`{folder}`", "live_cohorts")
    report = cohort_analysis(orders)
    found = spark.table(view)
    assert found.dtypes == report.dtypes
    assert found.exceptAll(report).count() == report.exceptAll(found).count() == 0
    users = spark.sql(f"SELECT sum(cohort_size) FROM {view}").first()[0]
    one = orders.where("order_date IS NOT NULL").limit(1).withColumn("user_external_id", F.lit("a new user"))
    one.write.mode("append").parquet(folder)
    assert spark.sql(f"SELECT sum(cohort_size) FROM {view}").first()[0] == users + 1


def test_only_whole_json_texts_are_valid(spark):
    ensure_utc(spark)
    topic, good = "order_service.public.orders", b'{"op":"c","after":{"a":1}}'
    cases = [(good, b'{"id":1}', False), (b'{"op":"u","op":"c"}', b'{"id":1,"id":2}', False), (b' {"op":"c"} ', b' 7 ', False),
             (good, b'{"id":1}{"x":2}', True), (good, b'{"id":1}],[{}', True), (good, b'1,2', True), (good, b'', True),
             (b'{"op":"c"}],[{}', b'1', True), (b'{"op":"c"}},{"v":{}', b'1', True), (b'{"op":"c"} x', b'1', True),
             (b'[1]', b'1', True), (b'{"op":"c"', b'1', True), (b'', b'1', True), (b'null', b'null', True)]
    rows = [record(topic, i, raw_value=value, key=key) for i, (value, key, _) in enumerate(cases)]
    found = {r.offset: r for r in decode_envelope(feed_df(spark, rows)).collect()}
    assert [found[i].error_msg is not None for i in range(len(cases))] == [bad for _, _, bad in cases]
    assert found[1].op == "c"
