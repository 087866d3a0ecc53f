"""Acceptance, retry planning and the record audits against the row-at-a-time model."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
import pytest

from fleetsync.plans import attempt_jobs, sync_jobs, telemetry_jobs
from fleetsync.schemas import DAILY_FACT_COLUMNS, REFRESHED_COLUMNS
from tests import model
from tests.conftest import Expected, assert_same, duck
from tests.test_attempts import _fix, landed
from fleetsync.plans import roster_jobs

RUN = dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def attempts(sf001):
    return list(map(_fix, landed(sf001)))


@pytest.fixture(scope="module")
def records(attempts):
    return pd.DataFrame(model.records_of(attempts))


def test_resolve_attempts(spark, sf001, attempts):
    rows = [(k[0], k[1], result, None if a is None else a["attempt_id"], None if a is None else a["attempt"], made)
            for k, (result, a, made) in model.accepted(attempts).items()]
    cols = ["run_date", "plate", "result", "accepted_attempt_id", "accepted_attempt", "attempts_made"]
    assert_same(attempt_jobs.resolve_attempts(spark, sf001), Expected(cols, rows))


def test_plates_to_retry_and_outcome_counts(spark, sf001, attempts):
    distinct = {a["attempt_id"]: a for a in attempts}.values()
    classified = [(a, model.classify(a["http_status"], a["body"])[0]) for a in distinct]
    retry = {(a["run_date"], a["plate"], 2, o == "failed") for a, o in classified
             if a["attempt"] == 1 and o in ("http_error", "failed")}
    assert_same(attempt_jobs.plates_to_retry(spark, sf001),
                Expected(["run_date", "plate", "next_attempt", "pause"], retry))
    counts = {}
    for a, o in classified:
        c = counts.setdefault((a["run_date"], o), [0, set(), 0])
        c[0] += 1
        c[1].add(a["plate"])
        c[2] += a["attempt"] > 1
    rows = [(k[0], k[1], v[0], len(v[1]), v[2]) for k, v in counts.items()]
    assert_same(attempt_jobs.attempt_outcome_counts(spark, sf001),
                Expected(["run_date", "outcome", "attempts", "plates", "retried"], rows))


def _window(run_date):
    end = run_date - dt.timedelta(days=1)
    return end.replace(day=1), end


def test_out_of_window_and_late_arrivals(spark, sf001, records):
    rows, inside = [], []
    for r in records.to_dict("records"):
        start, end = _window(r["run_date"])
        d = r["data_registro"]
        if d < start:
            rows.append((r["run_date"], r["plate"], r["attempt_id"], r["position"], d, (d - start).days))
        elif d > end:
            rows.append((r["run_date"], r["plate"], r["attempt_id"], r["position"], d, (d - end).days))
        else:
            inside.append(r)
    assert_same(telemetry_jobs.out_of_window_records(spark, sf001),
                Expected(["run_date", "plate", "attempt_id", "position", "data_registro", "days_outside"], rows))
    first = {}
    for r in inside:
        first.setdefault((r["plate"], r["data_registro"]), set()).add(r["run_date"])
    late = [(p, d, min(runs), (min(runs) - d).days - 1, len(runs)) for (p, d), runs in first.items()]
    assert_same(telemetry_jobs.late_arrivals(spark, sf001),
                Expected(["plate", "data_registro", "first_run", "lag_days", "runs"], late))


def test_duplicate_days_and_restatements(spark, sf001, records):
    groups = {}
    for r in records.sort_values("position").to_dict("records"):
        groups.setdefault((r["run_date"], r["plate"], r["data_registro"]), []).append(r)
    dups = [(k[0], k[1], k[2], len(v), v[0]["km_total"], v[-1]["km_total"]) for k, v in groups.items() if len(v) > 1]
    assert_same(telemetry_jobs.duplicate_record_days(spark, sf001),
                Expected(["run_date", "plate", "data_registro", "copies", "first_km", "last_km"], dups))
    by_day = {}
    for (run, plate, day), v in groups.items():
        by_day.setdefault((plate, day), []).append((run, v[-1]["km_total"], v[-1]["consumo_total"]))

    def same(a, b):
        return (math.isnan(a) and math.isnan(b)) or a == b

    rows = []
    for (plate, day), runs in by_day.items():
        runs.sort()
        for (r0, k0, f0), (r1, k1, f1) in zip(runs, runs[1:]):
            if not same(k0, k1) or not same(f0, f1):
                rows.append((plate, day, r1, r0, k0, k1, f0, f1))
    assert_same(telemetry_jobs.restatement_changes(spark, sf001),
                Expected(["plate", "data_registro", "run_date", "previous_run", "km_before", "km_after",
                          "fuel_before", "fuel_after"], rows))


def test_rescaled_distances(spark, sf001, records):
    rows = []
    for r in records.to_dict("records"):
        d = r["raw_km"]
        above = not math.isnan(d) and d > 100000
        if above or (r["km_alias"] == "distance" and d <= 100000):
            rows.append((r["attempt_id"], r["position"], r["plate"], r["data_registro"], d, r["km_total"], above))
    assert_same(telemetry_jobs.rescaled_distances(spark, sf001),
                Expected(["attempt_id", "position", "plate", "data_registro", "raw_km", "km_total", "rescaled"], rows))


def test_date_parse_and_quarantine(spark, sf001, attempts):
    dates, bad = [], []
    for a in {x["attempt_id"]: x for x in attempts}.values():
        if a["http_status"] != 200:
            continue
        try:
            j = json.loads(a["body"]) if a["body"] is not None else None
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        recs = j.get("records") or j.get("data")
        if not isinstance(recs, list) or not recs or not all(isinstance(r, dict) for r in recs):
            continue
        for pos, r in enumerate(recs):
            _, date_v = model.first_truthy(r, model.DATE_KEYS)
            if date_v is None:
                continue
            text = model.as_text(date_v)
            try:
                day = model.to_day(text)
            except model.Bad:
                day = None
            dates.append((a["attempt_id"], pos, text, day))
            for field, alias, raw in model.problems(r):
                bad.append((a["attempt_id"], a["run_date"], a["plate"], pos, field, alias, raw))
    assert_same(telemetry_jobs.record_date_parse(spark, sf001),
                Expected(["attempt_id", "position", "raw_date", "day"], dates))
    assert_same(telemetry_jobs.quarantine_bad_records(spark, sf001),
                Expected(["attempt_id", "run_date", "plate", "position", "field", "alias", "raw_value"], bad))


def _roster(tables, run_date):
    return duck(tables).execute(roster_jobs.roster_sql((run_date - dt.timedelta(days=1)).isoformat())).df()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lenient_daily_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    recs = pd.DataFrame(model.records_of([a for a in map(_fix, landed(tables)) if a["run_date"] == RUN],
                                         lenient=True))
    j = recs.merge(_roster(tables, RUN), on="plate")
    j = j[((j.km_total > 0) & j.km_total.notna()) | ((j.consumo_total > 0) & j.consumo_total.notna())]
    rows = [("TELEMETRY", d.year, d.month, d, r.modality, r.plate, r.brand, r.model, r.traction, r.group_name,
             r.nota_geral, r.km_total, r.velocidade_media, r.consumo_total, r.media_computador_bordo, r.odometro)
            for r, d in zip(j.itertuples(), j.data_registro)]
    assert_same(telemetry_jobs.daily_telemetry_lenient(spark, tables), Expected(DAILY_FACT_COLUMNS, rows))


def test_enrich_run_counts_and_unsynced(spark, sf001, attempts):
    run_attempts = [a for a in attempts if a["run_date"] == RUN]
    recs = pd.DataFrame(model.records_of(run_attempts))
    roster = _roster(sf001, RUN)
    j = recs.merge(roster, on="plate")
    rows = [(r.attempt_id, r.position, r.plate, r.data_registro, r.modality, r.brand, r.model, r.traction,
             r.group_name) for r in j.itertuples()]
    assert_same(telemetry_jobs.enrich_telemetry(spark, sf001),
                Expected(["attempt_id", "position", "placa", "data_registro", "frota", "marca", "modelo", "tracao",
                          "grupo_veiculos"], rows))
    active = j[((j.km_total > 0) & j.km_total.notna()) | ((j.consumo_total > 0) & j.consumo_total.notna())]
    keys = {(p, d) for p, d in zip(active.plate, active.data_registro)}
    assert_same(telemetry_jobs.run_counts(spark, sf001),
                Expected(["active_vehicles", "rows_sent", "keys_sent"], [(len(roster), len(active), len(keys))]))
    resolved = model.accepted(run_attempts)
    synced = set(active.plate)
    rows = []
    for plate in roster.plate:
        if plate in synced:
            continue
        result = resolved.get((RUN, plate), (None,))[0]
        reason = {None: "not_requested", "exhausted": "exhausted", "empty": "empty"}.get(result, "idle")
        rows.append((plate, reason))
    assert_same(telemetry_jobs.unsynced_plates(spark, sf001), Expected(["plate", "reason"], rows))


def test_upsert_diff_and_kept_drift(spark, sf001):
    updates = {(r["placa"], r["data_registro"]): r for r in telemetry_jobs.last_write_wins(spark, sf001).collect()}
    target = {(r["placa"], r["data_registro"]): r for r in sync_jobs.history_of(spark, sf001).collect()}

    def eq(a, b):
        if a is None or b is None:
            return a is None and b is None
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return a == b

    diff, drift = [], []
    for key, u in updates.items():
        t = target.get(key)
        if t is None:
            diff.append((*key, "insert", []))
            continue
        changed = [c for c in REFRESHED_COLUMNS if not eq(u[c], t[c])]
        diff.append((*key, "update" if changed else "unchanged", changed))
        for c in ("frota", "tracao", "grupo_veiculos"):
            if not eq(u[c], t[c]):
                drift.append((*key, c, t[c], u[c]))
    assert_same(sync_jobs.upsert_diff(spark, sf001),
                Expected(["placa", "data_registro", "action", "changed_columns"], diff))
    assert_same(sync_jobs.kept_column_drift(spark, sf001),
                Expected(["placa", "data_registro", "column_name", "stored", "offered"], drift))


@pytest.mark.parametrize("run", ["2024-01-02", "2024-02-01", "2024-03-01"])
def test_run_health_and_coverage_agree_with_single_run_jobs(spark, sf001, run):
    from pyspark.sql import functions as F

    day = dt.date.fromisoformat(run)
    health = telemetry_jobs.run_health(spark, sf001).where(F.col("run_date") == day).collect()
    counts = telemetry_jobs.run_counts(spark, sf001, run_date=run).first()
    resolved = [r["result"] for r in attempt_jobs.resolve_attempts(spark, sf001).where(F.col("run_date") == day)
                .collect()]
    assert len(health) == 1
    h = health[0]
    assert (h["active_vehicles"], h["rows_sent"], h["keys_sent"]) == tuple(counts)
    assert (h["plates_requested"], h["plates_ok"], h["plates_empty"], h["plates_exhausted"]) == (
        len(resolved), resolved.count("ok"), resolved.count("empty"), resolved.count("exhausted"))
    start, end = _window(day)
    rows = telemetry_jobs.daily_telemetry(spark, sf001, run_date=run).collect()
    days = {}
    for r in rows:
        if start <= r["data_registro"] <= end:
            days.setdefault(r["placa"], set()).add(r["data_registro"])
    roster = [r["plate"] for r in roster_jobs.active_roster(spark, sf001, cutoff=end.isoformat()).collect()]
    n = (end - start).days + 1
    expected = [(p, n, len(days.get(p, ())), n - len(days.get(p, ()))) for p in roster]
    got = telemetry_jobs.window_coverage(spark, sf001, run_date=run)
    assert_same(got, Expected(["plate", "window_days", "reported_days", "missing_days"], expected))
