import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.conftest import feed_df, record
from vaultline.operators.audits import vault_orphan_audit
from vaultline.operators.images import nested_values, route, row_images, type_check
from vaultline.operators.staging import stage_new, staging_rows
from vaultline.plans import cohorts as C
from vaultline.plans import marts as MT
from vaultline.plans.vault_load import build_from_feed, load_batch, read_vault
from vaultline.retail import RETAIL_MODEL
from vaultline.sources.tables import CHANGE_FEED_SCHEMA

LOADED = dt.datetime(2026, 1, 2)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/change_feed.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    vault = build_from_feed(raw, RETAIL_MODEL, loaded_at=LOADED)
    plans = [C.cohort_analysis(orders), MT.purchase_lines(vault), MT.shipment_lines(vault, None),
             vault["sat_order_details"], vault["hub_user"], vault["link_order_product"],
             vault_orphan_audit(vault, RETAIL_MODEL)]
    for df in plans:
        text = _plan(df)
        assert not any(f in text for f in FORBIDDEN), text[:2000]


def test_incremental_load_equals_full_load(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/change_feed.parquet")
    medians = raw.groupBy("topic", "partition").agg(F.percentile("offset", 0.5).alias("m"))
    tagged = raw.join(medians, ["topic", "partition"])
    target = tempfile.mkdtemp(prefix="run-")
    load_batch(spark, tagged.where("offset < m").drop("m"), RETAIL_MODEL, target, 0, LOADED)
    load_batch(spark, tagged.where("offset >= m").drop("m"), RETAIL_MODEL, target, 1, LOADED)
    stored = read_vault(spark, target, RETAIL_MODEL)
    full = build_from_feed(raw, RETAIL_MODEL, loaded_at=LOADED)
    for name in ("hub_user", "link_order_user", "sat_order_details", "sat_user_details", "sat_address_details",
                 "sat_order_item_details"):
        cols = [c for c in full[name].columns if c not in ("created_at", "loaded_at")]
        a, b = stored[name].select(*cols), full[name].select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_replay_adds_nothing(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/change_feed.parquet")
    target = tempfile.mkdtemp(prefix="run-")
    load_batch(spark, raw, RETAIL_MODEL, target, 0, LOADED)
    first = {k: v.count() for k, v in read_vault(spark, target, RETAIL_MODEL, validity=False).items()}
    load_batch(spark, raw, RETAIL_MODEL, target, 1, LOADED)
    load_batch(spark, raw, RETAIL_MODEL, target, 1, LOADED)
    again = {k: v.count() for k, v in read_vault(spark, target, RETAIL_MODEL, validity=False).items()}
    assert first == again


def test_global_row_index_is_a_permutation(spark):
    """Many input partitions and adaptive coalescing must not lose or repeat positions."""
    from vaultline.operators.sequence import global_row_index

    df = spark.range(0, 50000, numPartitions=37).select((F.col("id") * 7919 % 50000).alias("k"))
    idx = global_row_index(df, ["k"], "i")
    stats = idx.agg(F.count("*").alias("n"), F.countDistinct("i").alias("d"), F.min("i").alias("lo"),
                    F.max("i").alias("hi"), F.sum((F.col("i") != F.col("k")).cast("int")).alias("bad")).first()
    assert (stats["n"], stats["d"], stats["lo"], stats["hi"], stats["bad"]) == (50000, 50000, 0, 49999, 0)


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_on_decoded_records_do_not_parse_them_again(spark):
    raw = spark.createDataFrame([], CHANGE_FEED_SCHEMA)
    usable = staging_rows(raw).where("error_msg IS NULL AND payload_json IS NOT NULL").select("payload_json")
    assert _optimized(usable).count("parseJson(") == 1


def test_filters_on_row_images_do_not_parse_them_again(spark):
    staged = staging_rows(spark.createDataFrame([], CHANGE_FEED_SCHEMA))
    images = row_images(route(staged, RETAIL_MODEL.topics())).select("image_json")
    assert _optimized(images).count("parseJson(") == 2  # the record, then its payload


def test_vault_tables_read_checked_values_and_parse_nothing_again(spark):
    orders = "order_service.public.orders"
    raw = feed_df(spark, [record(orders, 1, after={
        "order_external_id": "0d9b1f4e-0000-4000-8000-000000000001", "user_external_id": "0d9b1f4e-0000-4000-8000-000000000002"})])
    vault = build_from_feed(raw, RETAIL_MODEL, only=["hub_order", "link_order_user"], topics=[orders])
    for name, table in vault.items():
        assert table.count() == 1
        assert "from_json" not in _plan(table), name


def test_row_images_of_a_feed_are_parsed_once_and_not_written_for_it(spark):
    raw = spark.createDataFrame([], CHANGE_FEED_SCHEMA)
    nested = nested_values(row_images(route(stage_new(raw, parsed=True), RETAIL_MODEL.topics())))
    plan = _optimized(nested)
    assert plan.count("parseJson(") == 1
    assert "from_json" not in plan


def test_whole_numbers_fit_integer_columns_however_they_are_written(spark):
    shipments = "logistics_service.public.shipments"
    sent = ["3", "3.0", "3e0", "3.5", "3000000000", '"3"']
    rows = [record(shipments, i, raw_value=f'{{"op":"c","after":{{"package_count":{n}}},"source":{{"ts_ms":1}}}}'.encode())
            for i, n in enumerate(sent)]
    for parsed in (False, True):
        images = row_images(route(stage_new(feed_df(spark, rows), parsed=parsed), [shipments]))
        checked = type_check(images, RETAIL_MODEL, RETAIL_MODEL.table(shipments)).collect()
        assert {sent[r.offset] for r in checked if r.accepted} == {"3", "3.0", "3e0"}
