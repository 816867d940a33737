import base64
import datetime as dt
import decimal
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import feed_df, record
from vaultline.functions.decimals import decode_decimal
from vaultline.functions.temporal import decode_temporal, decode_temporal_sql
from vaultline.operators.envelope import decode_envelope, is_one_value, raw_event_projection, tombstone_filter
from vaultline.operators.images import project_attributes, route, row_images, type_check
from vaultline.operators.staging import stage_new
from vaultline.retail import RETAIL_MODEL

ORDERS = "order_service.public.orders"


def _envelope_rows(spark):
    rows = [
        record(ORDERS, 0, after={"order_external_id": "a"}),                       # bare
        record(ORDERS, 1, after={"order_external_id": "a"}, wrap=True),            # wrapped
        record(ORDERS, 2, after={"x": 1}, ts_ms=0),                                # source time 0
        record(ORDERS, 3, raw_value=None),                                         # tombstone
        record(ORDERS, 4, raw_value=b'{"payload": null}'),                        # null payload
        record(ORDERS, 5, raw_value=b"{bad"),                                      # not JSON
        record(ORDERS, 6, raw_value=b"[1]"),                                       # not an object
        record(ORDERS, 7, raw_value=b"\xff\xfe{}"),                                # not UTF-8
        record(ORDERS, 8, after={"x": 1}, key=b"{oops"),                           # malformed key
        record(ORDERS, 9, raw_value=b'{"op": "c", "source": null, "after": {}}'),  # explicit null source
    ]
    rows[3] = rows[3][:5] + (None,)
    return feed_df(spark, rows)


def test_envelope_decode_cases(spark):
    got = {r["offset"]: r for r in decode_envelope(_envelope_rows(spark)).collect()}
    assert got[0]["op"] == "c" and got[0]["error_msg"] is None
    assert json.loads(got[1]["payload_json"])["after"] == {"order_external_id": "a"}
    assert got[2]["source_ts_ms"] == 5
    assert got[3]["payload_json"] is None and got[3]["error_msg"] is None
    assert got[4]["payload_json"] is None and got[4]["error_msg"] is None
    for bad in (5, 6, 7, 8, 9):
        assert got[bad]["error_msg"] is not None, bad
        assert got[bad]["payload_json"] is None and got[bad]["op"] is None


def test_tombstones_and_archive_projection(spark):
    raw = _envelope_rows(spark)
    assert tombstone_filter(raw).count() == 9
    proj = {r["offset"]: r for r in raw_event_projection(raw).collect()}
    assert 3 not in proj
    assert proj[2]["event_ts_ms"] == 0
    assert proj[2]["event_timestamp"] == dt.datetime(1970, 1, 1)
    assert proj[0]["source_db"] == "order_service" and proj[0]["source_table"] == "orders"
    assert proj[5]["event_ts_ms"] is None and proj[5]["event_timestamp"] is not None


def test_staging_is_once_per_key(spark):
    raw = _envelope_rows(spark)
    doubled = raw.unionByName(raw)
    first = stage_new(doubled)
    assert first.count() == 10
    assert stage_new(doubled, first).count() == 0


def test_row_images_pick_before_for_deletes(spark):
    rows = [record(ORDERS, 0, after={"order_external_id": "a"}),
            record(ORDERS, 1, op="d", before={"order_external_id": "a"}),
            record(ORDERS, 2, op="u", after=None),
            record(ORDERS, 3, op="u", after={}),
            record("order_service.public.promo_codes", 4, after={"code": "X"})]
    imgs = {r["offset"]: r for r in row_images(route(stage_new(feed_df(spark, rows)), RETAIL_MODEL.topics()))
            .collect()}
    assert set(imgs) == {0, 1}
    assert imgs[1]["is_deleted"] and json.loads(imgs[1]["image_json"]) == {"order_external_id": "a"}


def test_temporal_values(spark):
    df = spark.createDataFrame([("7305", "1704067207179575", "1704067207179", "1704067207", "1704110400000000")],
                               "d string, us string, ms string, s string, od string")
    row = df.select(decode_temporal("d", "date").alias("d"), decode_temporal("us", "timestamp").alias("us"),
                    decode_temporal("ms", "timestamp").alias("ms"), decode_temporal("s", "timestamp").alias("s"),
                    decode_temporal("od", "timestamp").alias("by_type"),
                    decode_temporal("od", "timestamp", by="name", attribute="order_date").alias("by_name")).first()
    assert row["d"] == dt.date(1990, 1, 1)
    assert row["us"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179575)
    assert row["ms"] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert row["s"] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert row["by_type"] == dt.datetime(2024, 1, 1, 12, 0)
    assert row["by_name"] == dt.datetime(2024, 1, 1)


def test_decimal_values(spark):
    df = spark.createDataFrame([('{"scale":2,"value":"Jw8="}',), ('{"scale":2,"value":"2PE="}',),
                                ('{"scale":0,"value":"AIA="}',), ("7234.59",), (None,)], "t string")
    got = [r["v"] for r in df.select(decode_decimal("t", 18, 2).alias("v")).collect()]
    assert got == [decimal.Decimal("99.99"), decimal.Decimal("-99.99"), decimal.Decimal("128.00"),
                   decimal.Decimal("7234.59"), None]


def test_quarantine_names_failing_columns(spark):
    products = "order_service.public.products"
    rows = [record(products, 0, after={"product_sku": "SKU-1", "price": 100000000, "currency": "RUB"}),
            record(products, 1, after={"product_sku": "SKU-2", "price": 1.5, "currency": "EURO"}),
            record(products, 2, after={"product_sku": "SKU-3", "price": {"scale": 2, "value": "Jw8="},
                                       "is_active": "yes", "weight_grams": 10})]
    imgs = row_images(route(stage_new(feed_df(spark, rows)), [products]))
    out = {r["offset"]: r for r in type_check(imgs, RETAIL_MODEL, RETAIL_MODEL.table(products)).collect()}
    assert out[0]["failed_columns"] == ["price"]
    assert out[1]["failed_columns"] == ["currency"]
    assert out[2]["failed_columns"] == ["is_active"]
    assert not out[2]["accepted"]


def test_feed_decoding_on_tables(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/change_feed.parquet")
    decoded = decode_envelope(raw)
    assert decoded.count() == raw.count()
    staged = stage_new(raw)
    assert staged.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert staged.where(F.col("error_msg").isNotNull() & F.col("payload_json").isNotNull()).count() == 0


def scaled(number, size, scale):
    """A scaled decimal as the connector sends it."""
    return json.dumps({"scale": scale, "value": base64.b64encode(number.to_bytes(size, "big", signed=True)).decode()})


def test_scaled_decimals_are_exact(spark):
    cases = [(6182430191, 5, 8, "61.82430191"), (-1, 8, 0, "-1"), (9999, 16, 2, "99.99"), (-6182430191, 16, 8, "-61.82430191"),
             (2**63, 9, 0, str(2**63)), (-(2**63), 8, 0, str(-(2**63))), (5, 1, -2, "500")]
    df = spark.createDataFrame([(scaled(n, size, s), want) for n, size, s, want in cases], "x string, want string")
    for r in df.select(decode_decimal("x", 38, 8).alias("got"), "want").collect():
        assert r.got == Decimal(r.want)


def test_numbers_keep_their_text_and_one_record_stops_no_other(spark):
    after = '{"a":4500.00,"b":0.0,"c":123456789012345678,"d":"7 x","e":{"k":1.50},"f":1234567890123456.78,"g":-3}'
    values = [f'{{"op":"c","after":{after},"source":{{"ts_ms":1}}}}', f'{{"payload":{{"op":"c","after":{after}}}}}',
              '{"op":"c","after":{"a":1}}{"b":2}']
    raw = feed_df(spark, [record("s.public.t", i, raw_value=v.encode()) for i, v in enumerate(values)])
    staged = stage_new(raw, None)
    assert {r.offset for r in staged.where("error_msg is not null").collect()} == {2}
    images = row_images(route(staged, ["s.public.t"]))
    got = project_attributes(images, list("abcdefg")).select(*"abcdefg").collect()
    assert [tuple(r) for r in got] == [("4500.00", "0.0", "123456789012345678", "7 x", '{"k":1.5}', "1234567890123456.78", "-3")] * 2
    long = spark.createDataFrame([("12345678901234567890",)], "x string")
    assert long.selectExpr(decode_temporal_sql("x", "timestamp")).first()[0] is None


def test_only_single_json_values_pass(spark):
    good = ['{"a":1}', ' {"a":[1]} ', '{"a":"]"}', '"x"']
    bad = ['{"a":1}]', '{"a":1}],[{"b":2}', '{"a":[1]}]', '{"a":1}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1', ""]
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r.t for r in texts.where(is_one_value(F.col("t"))).collect()} == set(good)
