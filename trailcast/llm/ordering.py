"""Running totals over a whole table in key order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcast.llm.storage import materialize


def running_totals(df: DataFrame, order: str, total_of: str, into: str, within: str | None = None) -> DataFrame:
    """Add ``into``: the sum of ``total_of`` over all rows that come before in ``order``.

    With ``within``, every value of that column has a total of its own.  Rows
    are dealt into ranges; each range is summed by itself and then shifted by
    the totals of the ranges before it.  Only those totals, one for each range
    and group, are broadcast.  Ties in ``order`` follow one another in any order.
    """
    groups = [within] if within else []
    dealt = materialize(
        df.repartitionByRange(*groups, order).withColumn("range_id", F.spark_partition_id()), "ranges")
    earlier_ranges = Window.partitionBy(*groups).orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (dealt.groupBy(*groups, "range_id").agg(F.sum(total_of).alias("range_total"))
              .withColumn("shift", F.coalesce(F.sum("range_total").over(earlier_ranges), F.lit(0)))
              .drop("range_total"))
    earlier_rows = Window.partitionBy(*groups, "range_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    same_group = [F.col(f"r.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups]
    joined = (dealt.withColumn("inside", F.coalesce(F.sum(total_of).over(earlier_rows), F.lit(0))).alias("r")
              .join(F.broadcast(shifts).alias("s"), [F.col("r.range_id") == F.col("s.range_id"), *same_group]))
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], (F.col("inside") + F.col("shift")).cast("long").alias(into))
