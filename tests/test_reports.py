"""History reports and status-log jobs against their reference SQL, plus the approximate reports' bounds."""

from __future__ import annotations

import math

import pytest

from fleetsync.plans import history_reports as H
from fleetsync.plans import status_jobs as S
from tests.conftest import assert_same, duck_rows

SQL_CASES = [
    (H.monthly_vehicle_totals, H.MONTHLY_VEHICLE_TOTALS_SQL),
    (H.fleet_daily_totals, H.FLEET_DAILY_TOTALS_SQL),
    (H.group_month_summary, H.GROUP_MONTH_SUMMARY_SQL),
    (H.fuel_efficiency_by_model, H.FUEL_EFFICIENCY_BY_MODEL_SQL),
    (H.top_vehicles_by_distance, H.TOP_VEHICLES_BY_DISTANCE_SQL),
    (H.odometer_regressions, H.ODOMETER_REGRESSIONS_SQL),
    (H.reporting_gaps, H.REPORTING_GAPS_SQL),
    (H.vehicle_last_seen, H.VEHICLE_LAST_SEEN_SQL),
    (H.idle_fuel_days, H.IDLE_FUEL_DAYS_SQL),
    (H.odometer_distance_mismatch, H.ODOMETER_DISTANCE_MISMATCH_SQL),
    (H.history_integrity, H.HISTORY_INTEGRITY_SQL),
    (H.fuel_anomalies, H.FUEL_ANOMALIES_SQL),
    (H.repair_distance_units, H.REPAIR_DISTANCE_UNITS_SQL),
    (S.status_intervals, S.STATUS_INTERVALS_SQL),
    (S.trip_sessions, S.TRIP_SESSIONS_SQL),
    (S.status_hours_by_month, S.STATUS_HOURS_BY_MONTH_SQL),
    (S.status_as_of_day, S.STATUS_AS_OF_DAY_SQL),
    (S.busiest_status_days, S.BUSIEST_STATUS_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck_rows(tables, sql))


def test_score_quantiles_are_within_the_rank_bound(spark, sf001):
    import pandas as pd

    h = pd.read_parquet(f"{sf001}/telemetry_history.parquet")
    h = h[h.nota_geral.notna()]
    got = {r["grupo_veiculos"]: r for r in H.score_quantiles_by_group(spark, sf001).collect()}
    for group, rows in h.groupby("grupo_veiculos", dropna=False):
        values = sorted(rows.nota_geral)
        key = None if (isinstance(group, float) and math.isnan(group)) else group
        r = got[key]
        assert r["n_rows"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_distinct_plate_estimates_are_within_two_percent(spark, sf001):
    import pandas as pd

    h = pd.read_parquet(f"{sf001}/telemetry_history.parquet")
    exact = h.groupby(["ano", "mes"]).placa.nunique().to_dict()
    rows = H.approx_plates_by_month(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r["plates"] - exact[(r["ano"], r["mes"])]) <= 0.02 * exact[(r["ano"], r["mes"])]
