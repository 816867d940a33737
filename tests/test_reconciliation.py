"""Rebuilt source tables, purchase reconciliation and parcel steps, on rows made up for the tests."""

import datetime as dt
import decimal
import tempfile

from tests.conftest import feed_df, record
from tests.oracle import duck, same_rows
from vaultline.plans import marts as MT
from vaultline.plans.parcels import PARCEL_STEP_TIMES_SQL, parcel_step_times
from vaultline.plans.replica import newest_images, replica_audit, write_replica
from vaultline.plans.vault_load import build_from_feed
from vaultline.retail import RETAIL_MODEL
from vaultline.sources.tables import table_scan

D = decimal.Decimal
ORDERS, ITEMS = "order_service.public.orders", "order_service.public.order_items"
DAY = dt.datetime(2024, 1, 5)
MICROS = 1704412800000000  # 2024-01-05


def test_replica_audit_counts(spark):
    topic = "shop.public.things"
    ddl = "id bigint, name string, price decimal(18,2), made date, seen timestamp_ntz, good boolean"

    def row(i, **values):
        return {"id": i, "name": f" n{i}", "price": 1.5, "made": 19727, "seen": MICROS, "good": True} | values

    rows = [record(topic, 0, after=row(1, name="old")), record(topic, 9, after=row(1)),
            record(topic, 5, after=row(1, name="late in the file")),
            record(topic, 10, after=row(2, price={"scale": 1, "value": "Dw=="}, seen="1704412800")),  # 15 at scale 1
            record(topic, 11, after=row(3, seen=MICROS + 999999)),
            record(topic, 12, after={"id": 4}), record(topic, 13, after=row(5, name="n5")),
            record(topic, 14, after=row(6)), record(topic, 15, op="d", before={"id": 6}),
            record(topic, 16, after=row(7)), record(topic, 17, after=row(None)),
            record(topic, 18, raw_value=b"{cut"), record("shop.public.others", 99, after=row(1, name="elsewhere"))]
    same = (D("1.50"), dt.date(2024, 1, 5), DAY, True)
    exported = spark.createDataFrame(
        [(1, " n1", *same), (2, " n2", *same), (3, " n3", *same), (4, None, None, None, None, None),
         (5, " n5", *same), (6, " n6", *same), (8, " n8", *same)], ddl)
    folder = tempfile.mkdtemp(prefix="run-")
    empty = exported.where("false")
    replica = write_replica(spark, feed_df(spark, rows * 2), {"things": topic, "unseen": "shop.public.unseen"},
                            {"things": exported.schema, "unseen": exported.schema}, folder)
    assert sorted(r.id for r in spark.read.parquet(f"{folder}/things").collect()) == [1, 2, 3, 4, 5, 7]
    found = {r.table_name: tuple(r)[1:] for r in replica_audit({"things": exported, "unseen": empty}, replica).collect()}
    assert found == {"things": (4, 1, 2, 1), "unseen": (0, 0, 0, 0)}


def test_row_keys_are_parsed_once_for_all_topics(spark):
    keys = {f"shop.public.t{i}": f"id{i}" for i in range(4)}
    images = spark.createDataFrame([("shop.public.t1", 0, 1, False, '{"id1":7}', '{"id1":"7"}')],
                                   "topic string, partition int, offset long, is_deleted boolean, image_json string, image_text string")
    newest = newest_images(images, keys)
    assert [(r.topic, r.row_key) for r in newest.collect()] == [("shop.public.t1", "7")]
    assert newest._jdf.queryExecution().optimizedPlan().toString().count("from_json") <= 2


def test_purchases_that_disagree(spark):
    ids = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(5)]

    def item(order, sku, quantity, total):
        return {"order_external_id": ids[order], "product_sku": sku, "quantity": quantity, "total_price": total}

    rows = [record(ORDERS, i, after={"order_external_id": ids[i], "order_date": MICROS if i < 3 else None}) for i in range(4)]
    rows += [record(ORDERS, 10, op="d", before={"order_external_id": ids[2], "order_date": MICROS})]
    rows += [record(ITEMS, 0, after=item(0, "A", 1, 5.0)), record(ITEMS, 1, after=item(1, "A", 2, 10.0)),
             record(ITEMS, 2, after=item(2, "A", 50, 99.0)),  # its order is deleted
             record(ITEMS, 3, after=item(0, "B", 1, 1.0)), record(ITEMS, 4, op="d", before=item(0, "B", 1, 1.0)),
             record(ITEMS, 5, after=item(1, "C", 3, 3.0)), record(ITEMS, 6, after=item(3, "D", None, None)),
             record(ITEMS, 7, after=item(3, "E", 1, 2.0))]
    vault = build_from_feed(feed_df(spark, rows), RETAIL_MODEL)
    orders = spark.createDataFrame([(ids[0], DAY), (ids[1], DAY), (ids[3], None)], "order_external_id string, order_date timestamp_ntz")
    lines = [(1, 0, "A", 7, "7.00"), (2, 0, "A", 1, "5.00"), (3, 1, "A", 2, "10.00"), (4, 1, "C", 4, "3.00"), (5, 3, "E", 1, "2.00"),
             (6, 1, "c", None, None), (7, 4, "A", 9, "9.00")]
    exported = spark.createDataFrame(
        [(i, ids[o], sku, q, t and D(t), None, None, None) for i, o, sku, q, t in lines],
        "order_item_id bigint, order_external_id string, product_sku string, quantity int, total_price decimal(18,2), "
        "product_name_snapshot string, product_category_snapshot string, product_brand_snapshot string")
    source = MT.ordered_lines(exported, orders)
    found = {tuple(r) for r in MT.reconcile_purchases(MT.purchase_lines(vault, with_deleted=False), source).collect()}
    day = DAY.date()
    assert found == {(day, "C", D(3), D(4), D("3.00"), D("3.00")), (day, "c", None, None, None, None),
                     (None, "D", None, None, None, None)}
    skus = {r.product_sku for r in MT.reconcile_purchases(MT.purchase_lines(vault), source).collect()}
    assert skus == {"A", "B", "C", "c", "D"}


def test_parcel_steps_equal_sql(spark, data_root, sf001):
    for folder in (sf001, f"{data_root}/sf0.01"):
        found = parcel_step_times(table_scan(spark, folder, "shipment_movements"))
        same_rows(found, duck(folder, PARCEL_STEP_TIMES_SQL, ["shipment_movements"]), None)


def test_parcel_steps_by_hand(spark):
    def scan(i, parcel, kind, hours):
        return i, parcel, kind, "W", None if hours is None else DAY + dt.timedelta(hours=hours)

    rows = [scan(i * 2, f"p{i}", "arrival", 0) for i in range(4)] + [scan(i * 2 + 1, f"p{i}", None, h) for i, h in enumerate((1, 1, 2, 10))]
    rows += [scan(90, None, "arrival", 1), scan(91, "p0", "arrival", None), scan(92, "alone", "arrival", 0)]
    ddl = "movement_id bigint, shipment_external_id string, movement_type string, location_code string, movement_datetime timestamp_ntz"
    found = parcel_step_times(spark.createDataFrame(rows, ddl)).collect()
    assert [tuple(r)[:6] for r in found] == [(dt.date(2024, 1, 1), "W", "arrival", None, 4, 1.5)]
    assert abs(found[0].p95_hours - 8.8) < 1e-9
    assert parcel_step_times(spark.createDataFrame([], ddl)).count() == 0
