"""Cohort retention report and its building blocks over the exported orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.jobs.common import LOAD_TIME, read
from vaultline.plans import cohorts as C
from vaultline.plans.sinks import mart_full_refresh as write_full
from vaultline.session import scratch_path


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "shop_orders").select("order_id", "user_external_id", "order_date", "total_amount")


def cohort_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly acquisition cohorts: size, six-month retention per period and revenue."""
    return C.cohort_analysis(_orders(spark, data_dir)).orderBy("cohort_month")


def cohort_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cohort report as a SQL view over the stored orders and query the cohorts with at least five users."""
    name = C.register_cohort_view(spark, f"parquet.`{data_dir}/shop_orders.parquet`")
    return spark.sql(f"SELECT * FROM {name} WHERE cohort_size >= 5")


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ordering user's first order time and cohort month."""
    return C.cohort_assign(_orders(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per monthly cohort."""
    return C.cohort_sizes(C.cohort_assign(_orders(spark, data_dir)))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders inside each user's six-month cohort window, with their period."""
    orders = _orders(spark, data_dir)
    act = C.cohort_activity(orders, C.cohort_assign(orders))
    return act.select("order_id", "user_external_id", "cohort_month", "period", "order_date", "total_amount")


def cohort_period_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months from the cohort month to every order, and the month field of that age."""
    orders = _orders(spark, data_dir)
    out = C.cohort_period_number(orders, C.cohort_assign(orders))
    return out.select("order_id", "cohort_month", F.col("months_since_cohort").cast("int"), "age_month_part")


def _stats(orders: DataFrame):
    cohorts = C.cohort_assign(orders)
    return C.cohort_sizes(cohorts), C.period_stats(C.cohort_activity(orders, cohorts))


def cohort_period_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort with all six periods and its active users (0 when idle)."""
    sizes, stats = _stats(_orders(spark, data_dir))
    return C.cohort_period_spine(sizes, stats).select("cohort_month", "period", "active_users")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, retention percentage and revenue per cohort and period."""
    sizes, stats = _stats(_orders(spark, data_dir))
    return C.cohort_retention(sizes, stats)


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention percentage and revenue of the six periods spread into columns."""
    sizes, stats = _stats(_orders(spark, data_dir))
    return C.cohort_pivot(C.cohort_retention(sizes, stats))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month revenue per cohort and per distinct customer."""
    orders = _orders(spark, data_dir)
    return C.cohort_revenue(C.cohort_activity(orders, C.cohort_assign(orders)))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cohorts of the report."""
    return C.report_preview(C.cohort_analysis(_orders(spark, data_dir)))


def mart_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort report to a mart table twice, each replacing the last; return it as read back."""
    target = scratch_path(spark, "cohort-mart")
    report = C.cohort_analysis(_orders(spark, data_dir))
    write_full(C.stamp_loaded_at(report, LOAD_TIME), target)
    write_full(C.stamp_loaded_at(report), target)
    return spark.read.parquet(target)
