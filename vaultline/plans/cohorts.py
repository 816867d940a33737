"""Monthly acquisition cohorts: sizes, six-month retention and revenue.

A user belongs to the cohort of the month of their first order.  An order is in
the window when it falls within six calendar months of the cohort month; its
period is the calendar-month difference (0..5).

Plan shape: one aggregation per user (first order), one join back to the orders,
then aggregations per (cohort, period, user) and per (cohort, period).  Joins and
aggregations on the user key are skew-safe: aggregations combine map-side and a
hot user's join partition is split by adaptive execution.  No window is
partitioned by user, and the six periods are spread per cohort (a handful of rows
per month), never per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.rounding import ratio_2dp
from vaultline.functions.temporal import age_month_part, months_between_calendar

PERIODS = 6
VIEW_NAME = "cohort_analysis_view"


def ordering_users(orders: DataFrame, user: str = "user_external_id", at: str = "order_date") -> DataFrame:
    """Orders that can join a cohort: a user and a date are both present."""
    return orders.where(F.col(user).isNotNull() & F.col(at).isNotNull())


def cohort_assign(orders: DataFrame, user: str = "user_external_id", at: str = "order_date") -> DataFrame:
    """One row per user: first order time, cohort month (first day), its year and month number."""
    firsts = ordering_users(orders, user, at).groupBy(user).agg(F.min(at).alias("first_order_at"))
    month = F.trunc(F.to_date("first_order_at"), "month")
    return firsts.select(
        user, "first_order_at", month.alias("cohort_month"),
        F.year(month).alias("cohort_year"), F.month(month).alias("cohort_month_num"))


def cohort_sizes(cohorts: DataFrame, user: str = "user_external_id") -> DataFrame:
    return cohorts.groupBy("cohort_month").agg(F.count(user).alias("cohort_size"))


def orders_with_cohort(orders: DataFrame, cohorts: DataFrame, user: str = "user_external_id",
                       at: str = "order_date") -> DataFrame:
    """Every order of a cohort user with its cohort month and calendar months since it."""
    joined = ordering_users(orders, user, at).join(cohorts.select(user, "cohort_month"), user)
    return joined.withColumn("months_since_cohort", months_between_calendar(F.col(at), F.col("cohort_month")))


def cohort_activity(orders: DataFrame, cohorts: DataFrame, periods: int = PERIODS,
                    user: str = "user_external_id", at: str = "order_date") -> DataFrame:
    """Orders in ``[cohort_month, cohort_month + periods months)`` with their period number."""
    tagged = orders_with_cohort(orders, cohorts, user, at)
    window_end = F.add_months(F.col("cohort_month"), periods).cast("timestamp_ntz")
    return (tagged.where(F.col(at) < window_end)
            .withColumn("period", F.col("months_since_cohort").cast("int"))
            .drop("months_since_cohort"))


def cohort_period_number(orders: DataFrame, cohorts: DataFrame, user: str = "user_external_id",
                         at: str = "order_date") -> DataFrame:
    """Months since the cohort month for every order, and the month field of the age (modulo 12)."""
    tagged = orders_with_cohort(orders, cohorts, user, at)
    return tagged.withColumn("age_month_part", age_month_part(F.col(at), F.col("cohort_month")).cast("int"))


def period_stats(activity: DataFrame, user: str = "user_external_id", amount: str = "total_amount") -> DataFrame:
    """Per (cohort, period): distinct active users and summed revenue.

    Users are first reduced to one row per (cohort, period, user) -- a partial
    aggregation, so a user with very many orders collapses map-side.
    """
    per_user = activity.groupBy("cohort_month", "period", user).agg(F.sum(amount).alias("_rev"),
                                                                     F.count(amount).alias("_n"))
    return per_user.groupBy("cohort_month", "period").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.when(F.sum("_n") > 0, F.sum("_rev")).cast("decimal(38,2)").alias("revenue"))


def cohort_period_spine(sizes: DataFrame, stats: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Every cohort with all periods 0..periods-1; idle periods get 0 active users."""
    spine = sizes.select("cohort_month", "cohort_size",
                         F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("period"))
    return (spine.join(stats, ["cohort_month", "period"], "left")
            .withColumn("active_users", F.coalesce(F.col("active_users"), F.lit(0)).cast("long")))


def cohort_retention(sizes: DataFrame, stats: DataFrame, periods: int = PERIODS) -> DataFrame:
    spine = cohort_period_spine(sizes, stats, periods)
    pct = ratio_2dp(F.col("active_users") * F.lit(100), F.col("cohort_size"), "decimal(10,2)")
    return spine.select("cohort_month", "period", F.col("cohort_size").cast("long"), "active_users",
                        F.coalesce(pct, F.lit(0).cast("decimal(10,2)")).alias("retention_pct"),
                        F.col("revenue").cast("decimal(38,2)"))


def cohort_pivot(retention: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Periods spread into ``period_N_pct`` and ``period_N_revenue`` columns (conditional aggregation)."""
    pcts = [F.max(F.when(F.col("period") == k, F.col("retention_pct"))).cast("decimal(10,2)")
            .alias(f"period_{k}_pct") for k in range(periods)]
    revs = [F.max(F.when(F.col("period") == k, F.col("revenue"))).cast("decimal(38,2)")
            .alias(f"period_{k}_revenue") for k in range(periods)]
    return retention.groupBy("cohort_month").agg(*pcts, *revs)


def cohort_revenue(activity: DataFrame, user: str = "user_external_id", amount: str = "total_amount") -> DataFrame:
    """Six-month revenue per cohort and per distinct customer among its window orders."""
    per_user = activity.groupBy("cohort_month", user).agg(F.sum(amount).alias("_rev"), F.count(amount).alias("_n"))
    agg = per_user.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.when(F.sum("_n") > 0, F.sum("_rev")).cast("decimal(38,2)").alias("total_cohort_revenue"))
    return agg.withColumn("avg_revenue_per_customer",
                          ratio_2dp(F.col("total_cohort_revenue"), F.col("customers")))


def monthly_activity(orders: DataFrame, user: str = "user_external_id", at: str = "order_date",
                     amount: str = "total_amount") -> DataFrame:
    """Orders pre-aggregated to one row per (user, month): revenue, amounts counted, first order time.

    This runs before any join, as a partial aggregation, so a user with millions of
    orders is reduced map-side to one row per month before the shuffle.
    """
    return ordering_users(orders, user, at).groupBy(user, F.trunc(F.to_date(at), "month").alias("order_month")).agg(
        F.sum(amount).alias("_rev"), F.count(amount).alias("_n"), F.min(at).alias("_first"))


def cohort_analysis(orders: DataFrame, periods: int = PERIODS, user: str = "user_external_id",
                    at: str = "order_date", amount: str = "total_amount") -> DataFrame:
    """The cohort report: size, retention per period, six-month revenue and revenue per customer.

    Idle and not-yet-reached periods show 0.00.  Revenue covers only the window.
    The cohort month is a month start, so "within six months of it" is "order month
    less than six months after it", and the per-(user, month) rows suffice.
    """
    monthly = monthly_activity(orders, user, at, amount)
    cohorts = monthly.groupBy(user).agg(F.min("order_month").alias("cohort_month"))
    sizes = cohort_sizes(cohorts, user)
    window = (monthly.join(cohorts, user)
              .withColumn("period", months_between_calendar(F.col("order_month"), F.col("cohort_month")).cast("int"))
              .where(F.col("period") < periods))
    stats = window.groupBy("cohort_month", "period").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.when(F.sum("_n") > 0, F.sum("_rev")).cast("decimal(38,2)").alias("revenue"))
    retention = cohort_retention(sizes, stats, periods)
    wide = cohort_pivot(retention, periods)
    totals = stats.groupBy("cohort_month").agg(F.sum("revenue").alias("_total"))
    out = (sizes.join(wide, "cohort_month").join(totals, "cohort_month", "left")
           .withColumn("total_cohort_revenue", F.col("_total").cast("decimal(38,2)"))
           .withColumn("avg_revenue_per_customer",
                       ratio_2dp(F.col("total_cohort_revenue"), F.col("cohort_size"))))
    return out.select("cohort_month", F.col("cohort_size").cast("long"),
                      *[f"period_{k}_pct" for k in range(periods)],
                      "total_cohort_revenue", "avg_revenue_per_customer")


def register_cohort_view(spark: SparkSession, orders: DataFrame | str, name: str = VIEW_NAME,
                         periods: int = PERIODS) -> str:
    """Publish the report as a temporary view over ``orders``: a table's name, ``parquet.`<folder>` ``, or a DataFrame.

    The view is kept as text and worked out anew by each query, so over a table or folder it shows orders that were
    added later.  Every user of a cohort is active in its first month, so that month's users are the cohort's size.
    """
    if isinstance(orders, DataFrame):
        orders.createOrReplaceTempView(f"{name}_orders")
        orders = f"{name}_orders"
    shares = ", ".join(f"CAST((20000 * coalesce(users_{k}, 0) + cohort_size) DIV (2 * cohort_size) * 0.01 AS DECIMAL(10,2)) "
                       f"AS period_{k}_pct" for k in range(periods))
    counts = ", ".join(f"sum(users) FILTER (WHERE period = {k}) AS users_{k}" for k in range(periods))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH monthly AS (
          SELECT user_external_id AS user, trunc(to_date(order_date), 'month') AS month, sum(total_amount) AS revenue
          FROM {orders} WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
          GROUP BY user_external_id, trunc(to_date(order_date), 'month')),
        cohorts AS (SELECT user, min(month) AS cohort_month FROM monthly GROUP BY user),
        active AS (
          SELECT cohort_month, 12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS period,
                 count(*) AS users, sum(revenue) AS revenue
          FROM monthly JOIN cohorts USING (user) GROUP BY 1, 2),
        wide AS (
          SELECT cohort_month, sum(users) FILTER (WHERE period = 0) AS cohort_size, {counts},
                 CAST(sum(revenue) FILTER (WHERE period < {periods}) AS DECIMAL(38,2)) AS total_cohort_revenue
          FROM active GROUP BY cohort_month)
        SELECT cohort_month, cohort_size, {shares}, total_cohort_revenue,
               CAST(sign(total_cohort_revenue) * ((CAST(abs(total_cohort_revenue) * 200 AS DECIMAL(38,0)) + cohort_size)
                    DIV (2 * cohort_size)) * 0.01 AS DECIMAL(38,2)) AS avg_revenue_per_customer
        FROM wide""")
    return name


def report_preview(report: DataFrame, order: str = "cohort_month", n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``: a top-k report, so the limit is the feature."""
    return report.orderBy(order).limit(n)


def stamp_loaded_at(df: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    ts = F.lit(loaded_at) if loaded_at else F.localtimestamp()
    return df.withColumn("loaded_at", ts.cast("timestamp_ntz"))


# DuckDB statement of the cohort report over ``shop_orders``; percentages and the
# per-customer average round half away from zero in integer arithmetic.
COHORT_REPORT_SQL = """
WITH o AS (
  SELECT user_external_id AS u, order_date AS d, total_amount AS a FROM shop_orders
  WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT u, CAST(date_trunc('month', min(d)) AS DATE) AS cm FROM o GROUP BY u),
s AS (SELECT cm, count(*) AS n FROM c GROUP BY cm),
w AS (
  SELECT c.cm, o.u, o.a, (year(o.d) - year(c.cm)) * 12 + month(o.d) - month(c.cm) AS p
  FROM o JOIN c USING (u) WHERE o.d < c.cm + INTERVAL 6 MONTH),
act AS (SELECT cm, p, count(DISTINCT u) AS k FROM w GROUP BY cm, p),
rev AS (SELECT cm, sum(a) AS r FROM w GROUP BY cm),
pct AS (
  SELECT s.cm, p.p,
         CAST(CAST((20000 * coalesce(act.k, 0) + s.n) // (2 * s.n) AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2)) AS v
  FROM s CROSS JOIN (SELECT unnest(range(6)) AS p) p LEFT JOIN act ON act.cm = s.cm AND act.p = p.p)
SELECT s.cm AS cohort_month, CAST(s.n AS BIGINT) AS cohort_size,
  max(CASE WHEN pct.p = 0 THEN pct.v END) AS period_0_pct,
  max(CASE WHEN pct.p = 1 THEN pct.v END) AS period_1_pct,
  max(CASE WHEN pct.p = 2 THEN pct.v END) AS period_2_pct,
  max(CASE WHEN pct.p = 3 THEN pct.v END) AS period_3_pct,
  max(CASE WHEN pct.p = 4 THEN pct.v END) AS period_4_pct,
  max(CASE WHEN pct.p = 5 THEN pct.v END) AS period_5_pct,
  CAST(rev.r AS DECIMAL(38,2)) AS total_cohort_revenue,
  CAST(CAST((2 * CAST(rev.r * 100 AS HUGEINT) + s.n) // (2 * s.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
    AS avg_revenue_per_customer
FROM s JOIN pct ON pct.cm = s.cm LEFT JOIN rev ON rev.cm = s.cm
GROUP BY s.cm, s.n, rev.r
ORDER BY cohort_month
"""

# DuckDB statement of each user's cohort assignment over ``shop_orders``.
COHORT_ASSIGN_SQL = """
SELECT user_external_id, min(order_date) AS first_order_at,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
       CAST(year(min(order_date)) AS INTEGER) AS cohort_year, CAST(month(min(order_date)) AS INTEGER) AS cohort_month_num
FROM shop_orders WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY user_external_id
"""

# DuckDB statement of the cohort sizes over ``shop_orders``.
COHORT_SIZES_SQL = """
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM (
  SELECT user_external_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
  FROM shop_orders WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_external_id)
GROUP BY cohort_month
"""

_ORACLE_ORDERS = """
WITH o AS (
  SELECT order_id, user_external_id AS u, order_date AS d, total_amount AS a FROM shop_orders
  WHERE user_external_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT u, CAST(date_trunc('month', min(d)) AS DATE) AS cm FROM o GROUP BY u),
j AS (SELECT o.*, c.cm, CAST((year(o.d) - year(c.cm)) * 12 + month(o.d) - month(c.cm) AS INTEGER) AS p
      FROM o JOIN c USING (u))"""

# DuckDB statement of the months since the cohort month for every order.
COHORT_PERIOD_NUMBER_SQL = _ORACLE_ORDERS + """
SELECT order_id, cm AS cohort_month, p AS months_since_cohort, CAST(p % 12 AS INTEGER) AS age_month_part FROM j
"""

# DuckDB statement of the orders inside each user's six-month window.
COHORT_ACTIVITY_SQL = _ORACLE_ORDERS + """
SELECT order_id, u AS user_external_id, cm AS cohort_month, p AS period, d AS order_date, a AS total_amount
FROM j WHERE d < cm + INTERVAL 6 MONTH
"""

# DuckDB statement of six-month revenue per cohort and per distinct customer.
COHORT_REVENUE_SQL = _ORACLE_ORDERS + """,
r AS (SELECT cm, count(DISTINCT u) AS n, sum(a) AS t FROM j WHERE d < cm + INTERVAL 6 MONTH GROUP BY cm)
SELECT cm AS cohort_month, CAST(n AS BIGINT) AS customers, CAST(t AS DECIMAL(38,2)) AS total_cohort_revenue,
       CAST(CAST((2 * CAST(t * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS avg_revenue_per_customer
FROM r
"""

# DuckDB statement of the cohorts with at least five users, as the published view is queried.
COHORT_VIEW_QUERY_SQL = f"SELECT * FROM ({COHORT_REPORT_SQL.replace('ORDER BY cohort_month', '')}) WHERE cohort_size >= 5"

# DuckDB statement of the first five cohorts of the report.
COHORT_PREVIEW_SQL = f"SELECT * FROM ({COHORT_REPORT_SQL.replace('ORDER BY cohort_month', '')}) ORDER BY cohort_month LIMIT 5"
