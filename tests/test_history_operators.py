"""Repairs, outliers, reconciliation and utilisation on made-up rows, and against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetsync.operators import history as H
from fleetsync.operators import status as S
from fleetsync.operators import telemetry as T
from fleetsync.operators.roster import active_roster_by_day
from fleetsync.plans import status_jobs, sync_jobs, telemetry_jobs
from fleetsync.sources.tables import load_registry
from tests.conftest import Expected, assert_same
from tests.test_sync import HISTORY_SCHEMA

NAN, INF = math.nan, math.inf


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def history(spark, rows):
    """Rows of (plate, day number, km, fuel, odometer)."""
    full = [("TELEMETRY", 2024, 1, day(n), "FROTA", p, "B", "M", "T", "G", None, km, None, fuel, None, odo) for p, n, km, fuel, odo in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_only_distances_in_metres_are_mended(spark):
    cases = [
        # plate, day, km, fuel, odometer, km afterwards
        ("A", 0, 50000.0, 1.0, 1000.0, 50000.0),  # no earlier reading
        ("A", 1, 50000.0, 1.0, 1050.0, 50.0),
        ("A", 2, 60000.0, 1.0, None, 60000.0),  # no reading
        ("A", 3, 60000.0, 1.0, NAN, 60000.0), ("A", 4, 60000.0, 1.0, INF, 60000.0), ("A", 5, 60000.0, 1.0, 0.0, 60000.0),
        ("A", 90, 70000.0, 1.0, 1120.0, 70.0),  # the last reading is 89 days old
        ("A", 91, 80000.0, 1.0, 1120.0, 80000.0), ("A", 92, 80000.0, 1.0, 1100.0, 80000.0),  # stood still, fell
        ("A", 93, 80.0, 1.0, 1180.0, 80.0), ("A", 94, 0.0, 1.0, 1190.0, 0.0), ("A", 95, -5.0, 1.0, 1200.0, -5.0),
        ("A", 96, None, 1.0, 1210.0, None), ("A", 97, NAN, 1.0, 1220.0, NAN), ("B", 98, 90000.0, 1.0, 1310.0, 90000.0),
    ]
    rows = history(spark, [c[:5] for c in cases])
    want = history(spark, [(p, n, after, fuel, odo) for p, n, _, fuel, odo, after in cases])
    assert_same(H.mend_metres(rows), want)


def test_medians_cover_calendar_days_not_rows(spark):
    rows = [("A", 0, 10.0, 1.0), ("A", 1, 10.0, 3.0), ("A", 2, 10.0, 4.1), ("A", 3, NAN, 1.0), ("A", 4, 10.0, INF), ("A", 5, 0.0, 1.0),
            ("A", 31, 10.0, 1.5), ("A", 32, 10.0, 8.3), ("A", 63, 10.0, 99.0), ("B", 3, 10.0, 99.0)]
    got = [(r.placa, r.data_registro, round(r.baseline, 9), r.baseline_days, r.direction) for r in H.fuel_outliers(history(spark, [(*r, None) for r in rows])).collect()]
    # Day 1 is three times day 0; day 2 meets the mean of both; day 31 sees days 1 and 2 only; day 63 sees none.
    assert sorted(got) == [("A", day(1), 0.1, 1, "high"), ("A", day(2), 0.2, 2, "high"), ("A", day(31), 0.355, 2, "low"), ("A", day(32), 0.28, 2, "high")]


def test_missing_and_stale_days(spark):
    said = [("A", 1, 5.0, 0.0), ("B", 1, 0.0, 0.0), ("C", 1, NAN, 0.0), ("D", 1, 0.0, 0.0), ("E", 1, NAN, 2.0), ("F", 1, 7.0, 2.0), ("G", 1, 7.0, 2.0)]
    words = spark.createDataFrame([(p, day(n), day(9), km, fuel) for p, n, km, fuel in said],
                                  "plate string, data_registro date, run_date date, reported_km double, reported_fuel double")
    stored = history(spark, [("D", 1, 3.0, 1.0, None), ("E", 1, NAN, 2.0, None), ("F", 1, 7.0, None, None), ("G", 1, 7.0, 2.0, None), ("H", 1, 1.0, 1.0, None)])
    assert {(r.plate, r.issue, r.stored_km) for r in H.unreflected(words, stored).collect()} == {("A", "missing", None), ("D", "stale", 3.0), ("F", "stale", 7.0)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconciliation_equals_a_row_by_row_comparison(spark, request, folder):
    tables = request.getfixturevalue(folder)
    words = {}
    for r in telemetry_jobs.normalize_records(spark, tables).collect():
        key = (r.plate, r.data_registro)
        if key not in words or (r.run_date, r.position) > words[key][:2]:
            words[key] = (r.run_date, r.position, r.km_total, r.consumo_total)
    stored = {(r.placa, r.data_registro): (r.km_total, r.consumo_total) for r in sync_jobs.replay_runs(spark, tables).collect()}
    same = lambda a, b: a == b or (a is not None and b is not None and a != a and b != b)
    want = []
    for key, (run, _, km, fuel) in words.items():
        old = stored.get(key)
        if old is None and ((km or 0) > 0 or (fuel or 0) > 0):
            want.append((*key, "missing", run, km, fuel, None, None))
        elif old is not None and not (same(km, old[0]) and same(fuel, old[1])):
            want.append((*key, "stale", run, km, fuel, *old))
    got = sync_jobs.reconcile_history(spark, tables)
    assert_same(got, Expected(got.columns, want))


def test_utilization_counts_every_available_day_once(spark, sf001):
    stored = {(r.placa, r.data_registro): r.km_total for r in sync_jobs.replay_runs(spark, sf001).collect()}
    cells = defaultdict(lambda: [set(), 0, 0, 0, 0, 0.0])
    for r in active_roster_by_day(load_registry(spark, sf001), "2024-01-01", "2024-02-29").collect():
        c, km = cells[(r.day.replace(day=1), r.group_name)], stored.get((r.plate, r.day), "none")
        c[0].add(r.plate)
        c[1] += 1
        kind = 4 if km == "none" else 2 if (km or 0) > 0 else 3
        c[kind] += 1
        c[5] += km if kind == 2 else 0.0
    got = sync_jobs.fleet_utilization(spark, sf001)
    assert_same(got, Expected(got.columns, [(*k, len(c[0]), *c[1:], c[2] / c[1]) for k, c in cells.items()]))
    assert all(r.driven_days + r.idle_days + r.silent_days == r.available_days for r in got.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vendor_lags_equal_the_first_reports(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = telemetry_jobs.sync_lag_by_vendor(spark, tables).collect()
    lags = Counter(r.lag_days for r in telemetry_jobs.late_arrivals(spark, tables).collect())
    assert Counter({lag: sum(r.plate_days for r in got if r.lag_days == lag) for lag in lags}) == lags
    for vendor in {r.vendor for r in got}:
        mine = sorted((r.lag_days, r.plate_days, r.share, r.share_by_then) for r in got if r.vendor == vendor)
        total = sum(r[1] for r in mine)
        for k, (_, days, share, by_then) in enumerate(mine):
            assert share == pytest.approx(days / total) and by_then == pytest.approx(sum(r[1] for r in mine[: k + 1]) / total)
        assert mine[-1][3] == 1.0


def test_a_vendor_is_read_from_the_last_record_of_the_first_run(spark):
    rows = [("P", 10, 0, "date"), ("P", 10, 3, "period"), ("P", 12, 9, "data"), ("Q", 12, 0, "date")]
    records = spark.createDataFrame([(p, day(run), pos, day(8), alias) for p, run, pos, alias in rows],
                                    "plate string, run_date date, position int, data_registro date, date_alias string")
    assert {tuple(r)[:3] for r in T.lag_by_vendor(records).collect()} == {("period", 1, 1), ("date", 3, 1)}


def test_status_hours_fill_every_month(spark, sf001):
    hours, first = defaultdict(float), {}
    for r in status_jobs.status_hours_by_month(spark, sf001).collect():
        hours[(r.plate, r.month)] += r.hours
        first[r.plate] = min(first.get(r.plate, r.month), r.month)
    assert first
    for plate, start in first.items():
        for year in range(start.year, 2025):
            for month in range(1, 13):
                m = dt.date(year, month, 1)
                if start < m <= dt.date(2024, 2, 1):
                    length = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - m
                    assert hours[(plate, m)] == pytest.approx(24 * length.days), (plate, m)


def test_intervals_split_at_month_boundaries(spark):
    rows = [("A", "X", "2023-12-31 23:00:00", "2024-02-01 00:00:00"), ("A", None, "2024-02-01 00:00:00", None), ("B", "X", "2024-03-05 00:00:00", None)]
    intervals = spark.createDataFrame(rows, "plate string, status string, valid_from string, valid_to string")
    intervals = intervals.select("plate", "status", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("valid_from", "valid_to")])
    got = {(r.plate, r.month.month, r.status, r.hours) for r in S.hours_by_month(intervals, "2024-03-01 00:00:00").collect()}
    assert got == {("A", 12, "X", 1.0), ("A", 1, "X", 744.0), ("A", 2, None, 696.0)}
