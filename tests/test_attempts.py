"""Attempt classification and record normalisation against the row-at-a-time model, and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from fleetsync.operators import attempts as A
from fleetsync.operators import telemetry as T
from fleetsync.plans import attempt_jobs, telemetry_jobs
from tests import model
from tests.conftest import assert_same

ATTEMPT_SCHEMA = ("attempt_id bigint, run_date date, plate string, window_start string, window_end string, "
                  "attempt int, requested_at timestamp_ntz, http_status int, body string")


def landed(folder: str) -> list[dict]:
    return pd.read_parquet(f"{folder}/stats_attempts.parquet").to_dict("records")


def _fix(a: dict) -> dict:
    a = dict(a)
    a["http_status"] = None if pd.isna(a["http_status"]) else int(a["http_status"])
    a["run_date"] = pd.Timestamp(a["run_date"]).date()
    return a


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classification_matches_model(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {}
    for a in map(_fix, landed(tables)):
        outcome, recs = model.classify(a["http_status"], a["body"])
        rows[a["attempt_id"]] = (a["attempt_id"], outcome, len(recs) if outcome == "ok" else 0)
    expected = pd.DataFrame(list(rows.values()), columns=["attempt_id", "outcome", "n_records"])
    got = attempt_jobs.classify_attempts(spark, tables).select("attempt_id", "outcome", "n_records")
    assert_same(got, expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalized_records_match_model(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = pd.DataFrame(model.normalize(map(_fix, landed(tables))))
    got = telemetry_jobs.normalize_records(spark, tables)
    assert_same(got, expected[list(T.RECORD_COLUMNS)])


def attempts_df(spark, rows):
    """Attempts from (attempt_id, plate, attempt, http_status, body) tuples; run 2024-02-01."""
    full = [(i, dt.date(2024, 2, 1), p, "2024-01-01 00:00:00", "2024-01-31 23:59:59", n,
             dt.datetime(2024, 2, 1, 2, 0, i), s, b) for i, p, n, s, b in rows]
    return spark.createDataFrame(full, ATTEMPT_SCHEMA)


def one_record(spark, record: str):
    """Outcome and normalised row of a single-record body (made-up telemetry)."""
    df = attempts_df(spark, [(1, "A", 1, 200, '{"records":[' + record + ']}')])
    parsed = A.parse_attempts(df)
    outcome = parsed.select("outcome").first()["outcome"]
    rows = T.normalize_records(parsed).collect()
    return outcome, (rows[0] if rows else None)


@pytest.mark.parametrize("record,km", [
    ('{"date":"2024-01-05","totalMileage":0,"mileage":12}', 12.0),
    ('{"date":"2024-01-05","totalMileage":"0","mileage":12}', 0.0),
    ('{"date":"2024-01-05","totalMileage":null,"mileage":"","distance":false,"kmTotal":" 7.5 "}', 7.5),
    ('{"date":"2024-01-05","totalMileage":true}', 1.0),
    ('{"date":"2024-01-05","distance":100000}', 100000.0),
    ('{"date":"2024-01-05","distance":100001}', 100.001),
    ('{"date":"2024-01-05","distance":200000000}', 200000.0),
    ('{"date":"2024-01-05","totalMileage":"1e3"}', 1000.0),
    ('{"date":"2024-01-05","totalMileage":-5}', -5.0),
])
def test_distance_aliases_and_rescale(spark, record, km):
    outcome, row = one_record(spark, record)
    assert outcome == "ok"
    assert row["km_total"] == pytest.approx(km)


@pytest.mark.parametrize("record", [
    '{"date":"2024-01-05","totalMileage":"12,5","mileage":3}',
    '{"date":"05/01/2024"}',
    '{"date":"2024-02-30"}',
    '{"date":1704412800}',
    '{"date":"2024-01-05","odometer":{"km":1}}',
    '{"date":"2024-01-05","totalMileage":"12d"}',
])
def test_unreadable_records_fail_the_attempt(spark, record):
    assert one_record(spark, record)[0] == "failed"


@pytest.mark.parametrize("record,day", [
    ('{"date":"2024-01-05T23:30:00-03:00"}', dt.date(2024, 1, 5)),
    ('{"date":"2024-1-5"}', dt.date(2024, 1, 5)),
    ('{"date":"","startDate":"2024-01-07"}', dt.date(2024, 1, 7)),
    ('{"date":"2023-12-31"}', dt.date(2023, 12, 31)),
])
def test_days(spark, record, day):
    outcome, row = one_record(spark, record)
    assert outcome == "ok" and row["data_registro"] == day


def test_undated_record_is_skipped_and_never_checked(spark):
    outcome, row = one_record(spark, '{"totalMileage":"x"}')
    assert outcome == "ok" and row is None


def test_nan_text_reads_as_nan(spark):
    outcome, row = one_record(spark, '{"date":"2024-01-05","totalMileage":"NaN"}')
    assert outcome == "ok" and math.isnan(row["km_total"])


def test_attempt_shapes_and_acceptance(spark):
    good = '{"records":[{"date":"2024-01-02","totalMileage":10}]}'
    rows = [
        (1, "A", 1, 500, "<html/>"), (2, "A", 2, None, None), (3, "A", 3, 200, good),        # third accepted
        (4, "B", 1, 503, "x"), (5, "B", 2, 503, "x"), (6, "B", 3, 503, "x"),                  # exhausted
        (7, "C", 1, 200, '{"records":[]}'), (8, "C", 2, 200, good),                           # empty is final
        (9, "D", 1, 200, "null"), (10, "D", 2, 200, "[1]"), (11, "D", 3, 200, '{"records":{"a":1}}'),
        (12, "E", 1, 200, '{"records":[3]}'),
        (13, "F", 1, 200, '{"records":[{"date":"2024-01-09","totalMileage":1}],"data":[{"date":"2024-01-08"}]}'),
        (14, "G", 1, 200, '{"records":[],"data":[{"date":"2024-01-03","totalMileage":2}]}'),
        (15, "H", 1, 200, '[{"date":"2024-01-04","totalMileage":2}]'),
        (16, "I", 1, 200, '{"records":[{"date":"2024-01-01","totalMileage":5}'),               # cut off mid-way
    ]
    parsed = A.parse_attempts(attempts_df(spark, rows))
    outcomes = {r["attempt_id"]: r["outcome"] for r in parsed.collect()}
    assert outcomes == {1: "http_error", 2: "failed", 3: "ok", 4: "http_error", 5: "http_error", 6: "http_error",
                        7: "empty", 8: "ok", 9: "failed", 10: "failed", 11: "failed", 12: "failed", 13: "ok",
                        14: "ok", 15: "failed", 16: "failed"}
    resolved = {r["plate"]: (r["result"], r["accepted_attempt"], r["attempts_made"])
                for r in A.resolve_attempts(parsed).collect()}
    assert resolved == {"A": ("ok", 3, 3), "B": ("exhausted", None, 3), "C": ("empty", 1, 2),
                        "D": ("exhausted", None, 3), "E": ("exhausted", None, 1), "F": ("ok", 1, 1),
                        "G": ("ok", 1, 1), "H": ("exhausted", None, 1), "I": ("exhausted", None, 1)}
    days = sorted((r["plate"], r["data_registro"].day) for r in T.normalize_records(parsed).collect())
    assert days == [("A", 2), ("F", 9), ("G", 3)]
    lenient = A.parse_attempts(attempts_df(spark, rows), lenient=True)
    assert {r["attempt_id"]: r["outcome"] for r in lenient.collect()}[15] == "ok"


def test_lenient_drops_bad_records_one_by_one(spark):
    body = '{"records":[{"date":"2024-01-02","totalMileage":10},{"date":"31/01/2024"}]}'
    df = attempts_df(spark, [(1, "A", 1, 200, body)])
    assert A.parse_attempts(df).first()["outcome"] == "failed"
    rows = T.normalize_records(A.parse_attempts(df, lenient=True), lenient=True).collect()
    assert [r["data_registro"].day for r in rows] == [2]
