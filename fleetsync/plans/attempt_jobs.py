"""Jobs over the landed API attempts: reading, classifying, accepting, retry planning and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import request_bounds, window_end, window_of, window_start
from fleetsync.operators import attempts as A
from fleetsync.operators.roster import active_roster
from fleetsync.plans import defaults as D
from fleetsync.plans.roster_jobs import ACTIVE_ROSTER_SQL
from fleetsync.schemas import struct_of
from fleetsync.session import work_folder
from fleetsync.sources.tables import load_registry, table


def attempts_of(spark: SparkSession, tables: str, run_date: str | None = None) -> DataFrame:
    """Landed attempts, optionally only those of one run date (pushed down to the scan)."""
    a = table(spark, tables, "stats_attempts")
    return a if run_date is None else a.where(F.col("run_date") == F.lit(run_date).cast("date"))


def landed_attempts(spark: SparkSession, tables: str, *, out: str | None = None) -> DataFrame:
    """Landed attempts read with their declared schema, copies dropped, written partitioned by run_date.

    Returns the written table. Bodies are kept byte for byte.
    """
    folder = out or work_folder(spark, "landed_attempts")
    attempts = A.distinct_attempts(table(spark, tables, "stats_attempts"))
    attempts.write.mode("overwrite").partitionBy("run_date").parquet(folder)
    schema = struct_of("stats_attempts")
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def classify_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct landed attempt classified as ok, empty, http_error or failed."""
    return A.classify_attempts(attempts_of(spark, tables))


def resolve_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and plate, the accepted attempt (first terminal of attempts 1-3) or exhausted."""
    return A.resolve_attempts(A.parse_attempts(attempts_of(spark, tables)))


def plates_to_retry(spark: SparkSession, tables: str) -> DataFrame:
    """Plates whose first attempt of a run must be retried, and whether to pause before."""
    return A.plates_to_retry(A.classify_attempts(attempts_of(spark, tables)))


def attempt_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per run date and outcome: distinct attempts, plates and retried attempts."""
    return A.outcome_counts(A.classify_attempts(attempts_of(spark, tables)))


def month_to_date_window(spark: SparkSession, tables: str) -> DataFrame:
    """The window each run date implies, and whether every landed attempt used exactly those bounds."""
    a = table(spark, tables, "stats_attempts")
    start_text, end_text = request_bounds(F.col("run_date"))
    same = (F.col("window_start") == start_text) & (F.col("window_end") == end_text)
    g = a.groupBy("run_date").agg(F.bool_and(F.coalesce(same, F.lit(False))).alias("landed_ok"))
    return g.select(
        "run_date",
        window_start(F.col("run_date")).alias("window_start"),
        window_end(F.col("run_date")).alias("window_end"),
        "landed_ok",
    )


def duplicate_landings(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts the landing wrote more than once, with their number of copies."""
    a = table(spark, tables, "stats_attempts")
    g = a.groupBy("attempt_id").agg(
        F.count("*").alias("copies"),
        F.first("run_date").alias("run_date"),
        F.first("plate").alias("plate"),
        F.first("attempt").alias("attempt"),
    )
    return g.where(F.col("copies") > 1)


def requests_outside_roster(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Plates requested by a run but not in its roster, and roster plates it never requested."""
    _, end = window_of(run_date)
    requested = attempts_of(spark, tables, run_date).select("plate").distinct().withColumn("_req", F.lit(True))
    roster = active_roster(load_registry(spark, tables), end).select("plate").withColumn("_ros", F.lit(True))
    j = requested.join(roster, "plate", "full_outer")
    side = F.when(F.col("_ros").isNull(), "requested_only").when(F.col("_req").isNull(), "roster_only")
    return j.select("plate", side.alias("side")).where(F.col("side").isNotNull())


MONTH_TO_DATE_WINDOW_SQL = """
SELECT run_date, CAST(date_trunc('month', run_date - INTERVAL 1 DAY) AS DATE) AS window_start,
       CAST(run_date - INTERVAL 1 DAY AS DATE) AS window_end,
       bool_and(coalesce(window_start = strftime(date_trunc('month', run_date - INTERVAL 1 DAY), '%Y-%m-%d 00:00:00')
                AND window_end = strftime(run_date - INTERVAL 1 DAY, '%Y-%m-%d 23:59:59'), false)) AS landed_ok
FROM stats_attempts GROUP BY run_date
"""

DUPLICATE_LANDINGS_SQL = """
SELECT attempt_id, count(*) AS copies, any_value(run_date) AS run_date, any_value(plate) AS plate,
       any_value(attempt) AS attempt
FROM stats_attempts GROUP BY attempt_id HAVING count(*) > 1
"""

LANDED_ATTEMPTS_SQL = """
SELECT DISTINCT attempt_id, run_date, plate, window_start, window_end, attempt, requested_at, http_status, body
FROM stats_attempts
"""


REQUESTS_OUTSIDE_ROSTER_SQL = f"""
WITH req AS (SELECT DISTINCT plate FROM stats_attempts WHERE run_date = DATE '{D.RUN_DATE}'),
     ros AS (SELECT plate FROM ({ACTIVE_ROSTER_SQL}))
SELECT coalesce(req.plate, ros.plate) AS plate,
       CASE WHEN ros.plate IS NULL THEN 'requested_only' ELSE 'roster_only' END AS side
FROM req FULL OUTER JOIN ros ON req.plate = ros.plate
WHERE req.plate IS NULL OR ros.plate IS NULL
"""
