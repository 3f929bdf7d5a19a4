"""What each monthly run must score, derived from the log of arrivals alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcast.plans.context import context
from trailcast.plans.monthly import AIRPORT_FRESHNESS_SQL, freshness

SOURCES = ["flights", "aircraft"]


def run_that_sees(moment: Column) -> Column:
    """The first run, at the start of a month, at or after a moment."""
    start = F.date_trunc("month", moment)
    return F.when(start == moment, start).otherwise(F.add_months(start, 1).cast("timestamp"))


def run_plan(arrivals: DataFrame, commits: DataFrame) -> DataFrame:
    """Batch months to score in each monthly run: newly ready ones, and those whose files changed since the run before.

    Every arrival belongs to the one run that sees it first, so that no run
    has to be replayed.  A file delivered again unchanged counts for nothing.
    """
    arrivals = arrivals.where(F.col("source").isin(SOURCES))
    of_file = Window.partitionBy("source", "file_name").orderBy("arrived_at", "arrival_id")
    first = F.row_number().over(of_file) == 1
    seen = arrivals.select("source", "batch_month", "file_name", "arrived_at", run_that_sees(F.col("arrived_at")).alias("seen_in"),
                           (first | ~F.lag("modified_at").over(of_file).eqNullSafe(F.col("modified_at"))).alias("is_change"))
    complete = seen.groupBy("batch_month").agg(*[F.min(F.when(F.col("source") == s, F.col("arrived_at"))).alias(s) for s in SOURCES])
    fresh = freshness(arrivals.select("batch_month").distinct(), commits).select("batch_month", "first_change")
    begin = F.when(F.col("flights").isNotNull() & F.col("aircraft").isNotNull() & F.col("first_change").isNotNull(),
                   run_that_sees(F.greatest("flights", "aircraft", "first_change")))
    scorable = complete.join(fresh, "batch_month").select("batch_month", begin.alias("begin")).where("begin is not null")
    rows = seen.join(F.broadcast(scorable), "batch_month")  # one row for each calendar month
    files = F.count_distinct(F.struct("source", "file_name")).alias("files")
    new = rows.where("seen_in <= begin").groupBy(F.col("begin").alias("run_at"), "batch_month").agg(files).withColumn("reason", F.lit("new"))
    changed = rows.where("seen_in > begin and is_change").groupBy(F.col("seen_in").alias("run_at"), "batch_month").agg(files) \
        .withColumn("reason", F.lit("changed"))
    return new.unionByName(changed).select("run_at", "batch_month", "reason", "files")


def monthly_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each monthly run, the batch months it must score, why, and how many files that concerns."""
    ctx = context(spark, tables_dir)
    return run_plan(ctx.table("source_arrivals"), ctx.table("airport_commits"))


# every run is played here: what it sees, and what is new since the run before
MONTHLY_RUN_PLAN_SQL = f"""
WITH a AS (SELECT *, row_number() OVER w AS k, lag(modified_at) OVER w AS before FROM source_arrivals WHERE source IN ('flights', 'aircraft')
           WINDOW w AS (PARTITION BY source, file_name ORDER BY arrived_at, arrival_id)),
fresh AS ({AIRPORT_FRESHNESS_SQL}),
span AS (SELECT date_trunc('month', min(arrived_at)) AS lo,
                greatest(max(arrived_at), (SELECT max(first_change) FROM fresh)) + INTERVAL 1 MONTH AS hi FROM a),
runs AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS run_at FROM span),
ready AS (SELECT run_at, a.batch_month FROM runs JOIN a ON arrived_at <= run_at JOIN fresh USING (batch_month)
          WHERE first_change <= run_at GROUP BY 1, 2 HAVING count(DISTINCT source) = 2),
begin AS (SELECT batch_month, min(run_at) AS run_at FROM ready GROUP BY 1)
SELECT b.run_at, batch_month, 'new' AS reason, count(DISTINCT (source, file_name)) AS files
FROM begin b JOIN a USING (batch_month) WHERE arrived_at <= b.run_at GROUP BY 1, 2
UNION ALL
SELECT r.run_at, batch_month, 'changed', count(DISTINCT (source, file_name))
FROM ready r JOIN begin b USING (batch_month) JOIN a USING (batch_month)
WHERE r.run_at > b.run_at AND arrived_at <= r.run_at AND arrived_at > r.run_at - INTERVAL 1 MONTH AND (k = 1 OR before IS DISTINCT FROM modified_at)
GROUP BY 1, 2
"""
