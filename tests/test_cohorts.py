import datetime as dt
import decimal

from tests.oracle import duck, same_rows
from vaultline.plans import cohorts as C

D = decimal.Decimal


def _orders(spark):
    rows = [("u1", dt.datetime(2024, 1, 31), D("100.00")), ("u1", dt.datetime(2024, 2, 1), D("50.00")),
            ("u1", dt.datetime(2024, 7, 1), D("999.00")), ("u2", dt.datetime(2024, 1, 5), D("10.00")),
            ("u2", dt.datetime(2024, 6, 30), D("20.00")), ("u3", dt.datetime(2024, 1, 10), D("0.01")),
            ("u4", dt.datetime(2024, 3, 15), D("5.00")), (None, dt.datetime(2024, 1, 1), D("7.00")),
            ("u5", None, D("7.00"))]
    df = spark.createDataFrame(rows, "user_external_id string, order_date timestamp_ntz, total_amount decimal(18,2)")
    return df


def test_cohort_report_hand_example(spark):
    out = {r["cohort_month"]: r for r in C.cohort_analysis(_orders(spark)).collect()}
    jan = out[dt.date(2024, 1, 1)]
    assert jan["cohort_size"] == 3
    assert [jan[f"period_{k}_pct"] for k in range(6)] == [D("100.00"), D("33.33"), D("0.00"), D("0.00"),
                                                           D("0.00"), D("33.33")]
    assert jan["total_cohort_revenue"] == D("180.01") and jan["avg_revenue_per_customer"] == D("60.00")
    mar = out[dt.date(2024, 3, 1)]
    assert mar["cohort_size"] == 1 and mar["period_0_pct"] == D("100.00") and mar["period_1_pct"] == D("0.00")
    assert mar["total_cohort_revenue"] == D("5.00")
    assert len(out) == 2


def test_spine_and_retention_shape(spark):
    orders = _orders(spark)
    cohorts = C.cohort_assign(orders)
    sizes, stats = C.cohort_sizes(cohorts), C.period_stats(C.cohort_activity(orders, cohorts))
    ret = C.cohort_retention(sizes, stats).collect()
    assert len(ret) == 12
    idle = [r for r in ret if r["active_users"] == 0]
    assert all(r["revenue"] is None and r["retention_pct"] == D("0.00") for r in idle)


def test_cohort_report_matches_oracle(spark, sf01):
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    expected = duck(sf01, C.COHORT_REPORT_SQL, ["shop_orders"])
    same_rows(C.cohort_analysis(orders), expected, ["cohort_month"])


def test_cohort_assign_matches_oracle(spark, sf01):
    orders = spark.read.parquet(f"{sf01}/shop_orders.parquet")
    same_rows(C.cohort_assign(orders), duck(sf01, C.COHORT_ASSIGN_SQL, ["shop_orders"]), ["user_external_id"])
    same_rows(C.cohort_sizes(C.cohort_assign(orders)), duck(sf01, C.COHORT_SIZES_SQL, ["shop_orders"]),
              ["cohort_month"])


def test_view_is_queryable(spark):
    name = C.register_cohort_view(spark, _orders(spark), "test_cohort_view")
    assert spark.sql(f"SELECT count(*) c FROM {name} WHERE cohort_size >= 3").first()["c"] == 1
