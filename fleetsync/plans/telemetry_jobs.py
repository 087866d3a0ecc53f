"""Jobs that turn accepted API records into typed daily rows, and the audits of those rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import window_end, window_of, window_start
from fleetsync.operators import attempts as A
from fleetsync.operators import raw_records as R
from fleetsync.operators import telemetry as T
from fleetsync.operators.roster import active_roster
from fleetsync.plans import defaults as D
from fleetsync.plans.attempt_jobs import attempts_of
from fleetsync.schemas import DAILY_FACT_COLUMNS
from fleetsync.session import work_folder
from fleetsync.sources.tables import load_registry


def records_of(spark: SparkSession, tables: str, run_date: str | None = None, lenient: bool = False) -> DataFrame:
    """Normalised day rows of the accepted ok attempts (of one run date, or of all)."""
    parsed = A.parse_attempts(attempts_of(spark, tables, run_date), lenient=lenient)
    return T.normalize_records(parsed, lenient=lenient)


def run_roster(spark: SparkSession, tables: str, run_date: str) -> DataFrame:
    """The active roster a run uses: cutoff at the end of its window (the day before the run)."""
    return active_roster(load_registry(spark, tables), window_of(run_date)[1])


def run_daily_rows(spark: SparkSession, tables: str, run_date: str, lenient: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """History rows of one run: accepted records of roster plates, idle days dropped, duplicates kept."""
    records = records_of(spark, tables, run_date, lenient)
    return T.daily_rows(records, run_roster(spark, tables, run_date), keep=keep)


def run_updates(spark: SparkSession, tables: str, run_date: str) -> DataFrame:
    """The upserts of one run: its daily rows reduced to the last record per plate and day."""
    rows = run_daily_rows(spark, tables, run_date, keep=("position",))
    return T.last_write_wins(rows).select(*DAILY_FACT_COLUMNS)


def normalize_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every dated record of every accepted ok attempt as a typed day row with six metrics."""
    return records_of(spark, tables).select(*T.RECORD_COLUMNS)


def record_date_parse(spark: SparkSession, tables: str) -> DataFrame:
    """How each dated record's date text reads, NULL where it is not a calendar day."""
    return T.date_parse_audit(A.parse_attempts(attempts_of(spark, tables)))


def quarantine_bad_records(spark: SparkSession, tables: str, *, out: str | None = None) -> DataFrame:
    """The record fields that make attempts fail, written to their own table and returned from it."""
    folder = out or work_folder(spark, "quarantine")
    bad = T.bad_fields(A.parse_attempts(attempts_of(spark, tables)))
    bad.write.mode("overwrite").partitionBy("run_date").parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder).select("attempt_id", "run_date", "plate", "position", "field", "alias",
                                                                "raw_value")


def out_of_window_records(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted records dated outside the request window of the run that returned them."""
    return T.out_of_window(records_of(spark, tables))


def duplicate_record_days(spark: SparkSession, tables: str) -> DataFrame:
    """Plate-days reported more than once in one accepted response, with first and last distance."""
    return T.duplicate_days(records_of(spark, tables))


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """When each plate-day was first reported inside a run window, and how many runs reported it."""
    return T.first_reports(records_of(spark, tables))


def sync_lag_by_vendor(spark: SparkSession, tables: str) -> DataFrame:
    """Per device vendor, the distribution of days until a run first reported a plate-day."""
    return T.lag_by_vendor(records_of(spark, tables))


def restatement_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Days whose distance or fuel changed between consecutive runs reporting them."""
    return T.restatements(records_of(spark, tables))


def rescaled_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose distance was read as metres, and metre readings left as they were."""
    return T.rescaled(records_of(spark, tables))


def record_key_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Every JSON key the API's records carry, how often and since when, and whether the sync reads it."""
    return R.key_inventory(attempts_of(spark, tables))


def driving_behaviour(spark: SparkSession, tables: str) -> DataFrame:
    """Harsh braking, harsh acceleration and speeding per engine hour for each vehicle and month."""
    return R.driving_by_month(records_of(spark, tables), attempts_of(spark, tables))


def daily_telemetry(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Typed daily rows of one run: accepted records of roster plates, idle days dropped, duplicates kept."""
    return run_daily_rows(spark, tables, run_date)


def daily_telemetry_lenient(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Daily rows of one run with bare-array bodies accepted and bad records dropped one by one."""
    return run_daily_rows(spark, tables, run_date, lenient=True)


def enrich_telemetry(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Each normalised record of a roster plate with the roster's vehicle attributes, no activity filter."""
    records = records_of(spark, tables, run_date)
    rows = T.enrich(records, run_roster(spark, tables, run_date))
    return rows.select("attempt_id", "position", F.col("plate").alias("placa"), "data_registro", "frota", "marca",
                       "modelo", "tracao", "grupo_veiculos")


def last_write_wins(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """One run's daily rows reduced to one per plate and day: the last record of the response."""
    return run_updates(spark, tables, run_date)


def run_counts(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """The figures a run reports: active vehicles, rows sent and distinct keys among them."""
    roster = run_roster(spark, tables, run_date).select(
        F.lit(1).alias("_vehicle"), F.lit(None).cast("string").alias("placa"),
        F.lit(None).cast("date").alias("data_registro"))
    rows = run_daily_rows(spark, tables, run_date).select(F.lit(0).alias("_vehicle"), "placa", "data_registro")
    u = roster.unionByName(rows)
    return u.agg(
        F.coalesce(F.sum("_vehicle"), F.lit(0)).cast("bigint").alias("active_vehicles"),
        F.count(F.when(F.col("_vehicle") == 0, True)).alias("rows_sent"),
        F.count_distinct("placa", "data_registro").alias("keys_sent"),
    )


def unsynced_plates(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Active plates that got no daily row from a run, with the reason."""
    roster = run_roster(spark, tables, run_date).select("plate")
    synced = run_daily_rows(spark, tables, run_date).select(F.col("placa").alias("plate")).distinct()
    missing = roster.join(synced, "plate", "left_anti")
    resolved = A.resolve_attempts(A.parse_attempts(attempts_of(spark, tables, run_date))).select("plate", "result")
    j = missing.join(resolved, "plate", "left")
    reason = (
        F.when(F.col("result").isNull(), "not_requested")
        .when(F.col("result") == "exhausted", "exhausted")
        .when(F.col("result") == "empty", "empty")
        .otherwise("idle")
    )
    return j.select("plate", reason.alias("reason"))


def window_coverage(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Per active plate of a run's roster: the days of the request window with and without a daily row."""
    start, end = window_of(run_date)
    rows = run_daily_rows(spark, tables, run_date).where(F.col("data_registro").between(F.lit(start), F.lit(end)))
    reported = rows.groupBy(F.col("placa").alias("plate")).agg(F.count_distinct("data_registro").cast("int").alias("n"))
    days = F.lit((end - start).days + 1).cast("int")
    n = F.coalesce("n", F.lit(0))
    return run_roster(spark, tables, run_date).select("plate").join(reported, "plate", "left").select(
        "plate", days.alias("window_days"), n.alias("reported_days"), (days - n).alias("missing_days"))


def run_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed run: roster size, plates requested, accepted ok, empty, exhausted, rows and keys sent.

    One row per run date of the landing, for monitoring the daily sync.
    """
    from fleetsync.plans.sync_jobs import run_rosters, runs_daily_rows

    rosters = run_rosters(spark, tables).groupBy("run_date").agg(F.count("*").alias("active_vehicles"))
    resolved = A.resolve_attempts(A.parse_attempts(attempts_of(spark, tables))).groupBy("run_date").agg(
        F.count("*").alias("plates_requested"),
        F.count(F.when(F.col("result") == "ok", True)).alias("plates_ok"),
        F.count(F.when(F.col("result") == "empty", True)).alias("plates_empty"),
        F.count(F.when(F.col("result") == "exhausted", True)).alias("plates_exhausted"),
    )
    sent = runs_daily_rows(spark, tables).groupBy("run_date").agg(
        F.count("*").alias("rows_sent"), F.count_distinct("placa", "data_registro").alias("keys_sent"))
    j = resolved.join(rosters, "run_date", "left").join(sent, "run_date", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "run_date", F.coalesce("active_vehicles", zero).alias("active_vehicles"), "plates_requested", "plates_ok",
        "plates_empty", "plates_exhausted", F.coalesce("rows_sent", zero).alias("rows_sent"),
        F.coalesce("keys_sent", zero).alias("keys_sent"),
    )
