"""Month-to-date sync jobs: merging a run (or many) into the consolidated history, and merge audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import as_date
from fleetsync.operators import attempts as A
from fleetsync.operators import history as H
from fleetsync.operators import merge as M
from fleetsync.operators import status as S
from fleetsync.operators import telemetry as T
from fleetsync.operators import versions as V
from fleetsync.operators.roster import active_roster_by_day
from fleetsync.plans import defaults as D
from fleetsync.plans.attempt_jobs import attempts_of
from fleetsync.plans.telemetry_jobs import records_of, run_updates
from fleetsync.session import materialize, work_folder
from fleetsync.sources.tables import load_registry, table


def history_of(spark: SparkSession, tables: str) -> DataFrame:
    """The consolidated history table."""
    return table(spark, tables, "telemetry_history")


def sync_month_to_date(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """The history after merging one run's month-to-date updates (only the touched months are rewritten)."""
    return M.merge_touched(history_of(spark, tables), materialize(run_updates(spark, tables, run_date)))


def _run_span(spark: SparkSession, attempts: DataFrame, run_dates: Sequence[str] | None) -> tuple[str, str]:
    if run_dates is not None:
        return min(run_dates), max(run_dates)
    bounds = attempts.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    if bounds["lo"] is None:
        return "1970-01-02", "1970-01-02"
    return bounds["lo"].isoformat(), bounds["hi"].isoformat()


def run_rosters(spark: SparkSession, tables: str, run_dates: Sequence[str] | None = None) -> DataFrame:
    """The active roster of every landed run (cutoff run date - 1), with a run_date column."""
    attempts = attempts_of(spark, tables)
    runs = attempts.select("run_date").distinct()
    if run_dates is not None:
        runs = runs.where(F.col("run_date").isin(*[F.lit(d).cast("date") for d in run_dates]))
    first, last = _run_span(spark, attempts, run_dates)
    day = dt.timedelta(days=1)
    rosters = active_roster_by_day(load_registry(spark, tables), as_date(first) - day, as_date(last) - day)
    rosters = rosters.withColumn("run_date", F.date_add("day", 1)).drop("day")
    return rosters.join(F.broadcast(runs), "run_date", "left_semi")


def runs_daily_rows(spark: SparkSession, tables: str, run_dates: Sequence[str] | None = None,
                    records: DataFrame | None = None) -> DataFrame:
    """Daily rows of the given runs (all landed runs when None), with run_date and record position.

    Each run meets the roster of its own cutoff (run date - 1), computed for all
    cutoffs in one pass, and only its own attempts. ``records`` are the runs' normalised
    records, if the caller has them already.
    """
    attempts = attempts_of(spark, tables)
    if run_dates is not None:
        attempts = attempts.where(F.col("run_date").isin(*[F.lit(d).cast("date") for d in run_dates]))
    first, last = _run_span(spark, attempts, run_dates)
    day = dt.timedelta(days=1)
    rosters = active_roster_by_day(load_registry(spark, tables), as_date(first) - day, as_date(last) - day)
    records = records or T.normalize_records(A.parse_attempts(attempts))
    return T.daily_rows(records, rosters, on_day=True, keep=("run_date", "position"))


def runs_updates(spark: SparkSession, tables: str, run_dates: Sequence[str] | None = None) -> DataFrame:
    """The update that applying the given runs (all landed runs when None) in date order amounts to."""
    return M.fold_runs(runs_daily_rows(spark, tables, run_dates))


def replay_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The history rebuilt by applying every landed run in run-date order, each with its own roster."""
    return M.merge_touched(history_of(spark, tables), materialize(runs_updates(spark, tables)))


def history_versions(spark: SparkSession, tables: str, *, out: str | None = None) -> DataFrame:
    """Every state each stored day has had over all landed runs, written as a table that later runs add to."""
    return V.add_runs(out or work_folder(spark, "history_versions"), history_of(spark, tables), runs_daily_rows(spark, tables))


def reconcile_history(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which the synced history and the API's last word differ: never stored, or left stale."""
    records = materialize(records_of(spark, tables).select(*T.RECORD_COLUMNS))
    updates = materialize(M.fold_runs(runs_daily_rows(spark, tables, records=records)))
    return H.unreflected(H.last_words(records), M.merge_touched(history_of(spark, tables), updates))


def fleet_utilization(spark: SparkSession, tables: str, *, first: str = D.FIRST_DAY, last: str = D.LAST_DAY) -> DataFrame:
    """Per month and vehicle group, how many available vehicle-days were driven, idle or silent."""
    rosters = active_roster_by_day(load_registry(spark, tables), first, last)
    return H.utilization(rosters, replay_runs(spark, tables))


def trip_fuel(spark: SparkSession, tables: str, *, until: str = D.STATUS_END) -> DataFrame:
    """Distance and fuel of every trip, shared out from the synced history's daily totals."""
    reg = load_registry(spark, tables)
    trips = S.trips(S.status_intervals(reg.status_history, reg.status))
    return S.share_over_trips(trips, replay_runs(spark, tables), until)


def backfill_months(spark: SparkSession, tables: str, *,
                    run_dates: Sequence[str] = D.BACKFILL_RUN_DATES) -> DataFrame:
    """Closed months re-synced from the runs made on the first of the following month, in calendar order."""
    return M.merge_touched(history_of(spark, tables), materialize(runs_updates(spark, tables, sorted(run_dates))))


def upsert_diff(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Per update key of a run: insert, update or unchanged, and which refreshed columns change."""
    return M.upsert_actions(history_of(spark, tables), run_updates(spark, tables, run_date))


def kept_column_drift(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """Stored days whose never-refreshed columns differ from what the run offers."""
    return M.kept_drift(history_of(spark, tables), run_updates(spark, tables, run_date))
