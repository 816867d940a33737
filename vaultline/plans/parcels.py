"""Where parcels lose time: the hours between consecutive movement scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("month", "location_code", "from_movement", "to_movement")
_HOUR = 3_600_000_000


def parcel_step_times(movements: DataFrame) -> DataFrame:
    """Number of steps and exact median and 95th percentile of their hours, by month, place and movement types.

    A step leads from one scan of a shipment to its next, by time and then ``movement_id``; it belongs to the month and place
    of its first scan.  Scans without a shipment or time are left out; other NULLs are values of their own.

    Equal lengths are counted before they are ranked.  A busy warehouse therefore sorts one row per distinct length, with
    spilling, and no task holds its steps in memory.
    """
    scans = movements.where("shipment_external_id IS NOT NULL AND movement_datetime IS NOT NULL")
    order = Window.partitionBy("shipment_external_id").orderBy("movement_datetime", "movement_id")
    steps = scans.select(
        F.trunc("movement_datetime", "month").alias("month"), "location_code", F.col("movement_type").alias("from_movement"),
        F.lead("movement_type").over(order).alias("to_movement"),
        F.timestamp_diff("MICROSECOND", F.col("movement_datetime"), F.lead("movement_datetime").over(order)).alias("length"))
    lengths = steps.where("length IS NOT NULL").groupBy(*GROUP, "length").agg(F.count("*").alias("n"))
    ascending = Window.partitionBy(*GROUP).orderBy("length")
    ranked = lengths.select(*GROUP, "length", "n", F.sum("n").over(ascending).alias("until"))
    ranked = ranked.join(_sizes(lengths), [ranked[c].eqNullSafe(F.col(f"s_{c}")) for c in GROUP])

    def at(percent: int) -> Column:
        """The value at position ``percent`` % of (steps - 1), between its two neighbours in proportion."""
        scaled = F.col("steps") * percent - percent  # position times 100, exact
        low = F.floor(scaled / 100)
        high = F.least(low + 1, F.col("steps") - 1)

        def value(position: Column) -> Column:
            inside = (F.col("until") > position) & (F.col("until") - F.col("n") <= position)
            return F.max(F.when(inside, F.col("length")))

        first, second = value(low), value(high)
        return (first + (second - first) * F.max(scaled % 100) / 100) / _HOUR

    return ranked.groupBy(*GROUP).agg(F.max("steps").alias("steps"), at(50).alias("median_hours"), at(95).alias("p95_hours"))


def _sizes(lengths: DataFrame) -> DataFrame:
    """Number of steps of each group."""
    return lengths.groupBy(*[F.col(c).alias(f"s_{c}") for c in GROUP]).agg(F.sum("n").alias("steps"))


# DuckDB statement of the hours between parcels' scans.
PARCEL_STEP_TIMES_SQL = """
WITH steps AS (
  SELECT CAST(date_trunc('month', movement_datetime) AS DATE) AS month, location_code, movement_type AS from_movement,
         lead(movement_type) OVER w AS to_movement,
         epoch_us(lead(movement_datetime) OVER w) - epoch_us(movement_datetime) AS length
  FROM shipment_movements
  WHERE shipment_external_id IS NOT NULL AND movement_datetime IS NOT NULL
  WINDOW w AS (PARTITION BY shipment_external_id ORDER BY movement_datetime, movement_id)
)
SELECT month, location_code, from_movement, to_movement, count(*) AS steps,
       quantile_cont(length / 3600000000.0, 0.5) AS median_hours, quantile_cont(length / 3600000000.0, 0.95) AS p95_hours
FROM steps WHERE length IS NOT NULL GROUP BY ALL
"""
