"""Exact interpolated percentiles without holding a column's values in one task.

A quantile sketch brackets each percentile.  Values outside all brackets are
only counted; those inside, a few in ten thousand, are counted one by one, and
the wanted ranks are read off the running count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.text import is_complete_number

#: The sketch is off by one rank in this many at most; the brackets reach twice as far.
ACCURACY = 10_000


def percentiles(values: DataFrame, ps: list[float], by: str | None = None) -> DataFrame:
    """Percentiles ``ps`` of ``v`` by linear interpolation, as the array ``q``, for each value of ``by``.

    Nulls and NaN are left out.  Without values the percentiles are null; with
    ``by``, a group without values is absent.
    """
    keys = [by] if by else []
    rows = values.select(*keys, F.col("v").cast("double").alias("v")).where(is_complete_number(F.col("v")))
    edges = [min(max(p + side * 2 / ACCURACY, 0.0), 1.0) for p in ps for side in (-1, 1)]
    sketch = F.struct(F.count("v").alias("n"), F.percentile_approx("v", edges, ACCURACY).alias("edges")).alias("sketch")
    if by:
        sketches = rows.groupBy(by).agg(sketch)
        rows = rows.alias("r").join(F.broadcast(sketches).alias("s"), F.col(f"r.{by}").eqNullSafe(F.col(f"s.{by}"))) \
            .select("r.*", "s.sketch")
    else:
        rows = rows.withColumn("sketch", rows.agg(sketch).scalar())

    v, edge = F.col("v"), F.col("sketch.edges")
    inside, brackets_below = F.lit(False), F.lit(0)
    for i in range(0, len(edges), 2):
        inside = inside | v.between(edge[i], edge[i + 1])
        brackets_below = brackets_below + (v > edge[i + 1]).cast("int")
    counted = rows.groupBy(*keys, F.col("sketch.n").alias("n"), brackets_below.alias("gap"), F.when(inside, v).alias("single")) \
        .agg(F.count("v").alias("count"), F.min("v").alias("least"), F.max("v").alias("most"))
    ranked = counted.withColumn("end", F.sum("count").over(
        Window.partitionBy(*keys, "n").orderBy("least").rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    def at(rank: Column) -> Column:
        # next to a bracket, the wanted value is the last or the first of those only counted
        here = (rank >= F.col("end") - F.col("count")) & (rank < F.col("end"))
        return F.max(F.when(here, F.when(rank == F.col("end") - 1, F.col("most")).otherwise(F.col("least"))))

    def interpolated(p: float) -> Column:
        place = (F.col("n") - 1) * F.lit(float(p))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy(*keys).agg(F.array(*[interpolated(p) for p in ps]).alias("q"))


def percentile(values: DataFrame, p: float) -> Column:
    """One percentile of all values, as a scalar subquery."""
    return percentiles(values, [p]).select(F.col("q")[0]).scalar()
