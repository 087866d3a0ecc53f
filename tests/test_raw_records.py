"""Keys of raw records, driving behaviour and trip fuel against plain Python and DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pytest

from tests.conftest import Expected, assert_same, data_dir
from fleetsync.operators.records import ALL_KEYS
from fleetsync.plans import defaults, status_jobs, sync_jobs, telemetry_jobs


def _kind(v) -> str:
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(v), "number")


def _records(body: str | None) -> list[tuple[int, dict]]:
    """Positions and records of an answer; NaN is no JSON."""
    try:
        parsed = json.loads(body or "", parse_constant=lambda _: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return []
    if isinstance(parsed, dict):
        parsed = parsed.get("records") or parsed.get("data")
    return [(i, r) for i, r in enumerate(parsed) if isinstance(r, dict)] if isinstance(parsed, list) else []


def _answers(tables: str):
    sql = f"SELECT DISTINCT attempt_id, run_date, plate, body FROM '{tables}/stats_attempts.parquet' WHERE http_status = 200"
    return duckdb.sql(sql).fetchall()


def _keys(record: dict, prefix: str = ""):
    for key, value in record.items():
        yield prefix + key, _kind(value)
        if isinstance(value, dict):
            yield from _keys(value, f"{prefix}{key}.")


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_key_of_every_record_is_counted(spark, name):
    seen = {}
    for _, run, plate, body in _answers(data_dir(name)):
        for _, record in _records(body):
            for key in _keys(record):
                seen.setdefault(key, []).append((run, plate))
    expected = {(*key, len(at), len({p for _, p in at} - {None}), min(r for r, _ in at), max(r for r, _ in at), key[0] in ALL_KEYS) for key, at in seen.items()}
    got = telemetry_jobs.record_key_inventory(spark, data_dir(name)).collect()
    assert len(expected) > 10 and {tuple(r) for r in got} == expected and len(got) == len(expected)


TRIP_FUEL_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS n, *, coalesce(ended_at, greatest(started_at, TIMESTAMP '{defaults.STATUS_END}')) AS stop FROM trips),
     parts AS (SELECT t.n, h.rowid AS day_row, km_total, consumo_total,
                      date_diff('microsecond', greatest(started_at, data_registro::TIMESTAMP), least(stop, data_registro::TIMESTAMP + INTERVAL 1 DAY)) AS time
               FROM t JOIN history h ON plate = placa AND started_at < data_registro::TIMESTAMP + INTERVAL 1 DAY AND stop > data_registro::TIMESTAMP),
     shares AS (SELECT *, time / sum(time) OVER (PARTITION BY day_row) AS part FROM parts WHERE time > 0)
SELECT history_id, plate, started_at, ended_at,
       sum(km_total * part) FILTER (km_total >= 0 AND km_total < 'Infinity'::DOUBLE) AS km,
       sum(consumo_total * part) FILTER (consumo_total >= 0 AND consumo_total < 'Infinity'::DOUBLE) AS fuel
FROM t LEFT JOIN shares USING (n) GROUP BY n, history_id, plate, started_at, ended_at
"""


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_trips_share_the_totals_of_their_days(spark, name):
    con = duckdb.connect()
    trips, history = status_jobs.trip_sessions(spark, data_dir(name)).toArrow(), sync_jobs.replay_runs(spark, data_dir(name)).toArrow()
    con.register("trip_rows", trips)
    con.register("history_rows", history)
    con.execute("CREATE TABLE trips AS FROM trip_rows")
    con.execute("CREATE TABLE history AS FROM history_rows")
    found = con.execute(TRIP_FUEL_SQL)
    expected = Expected([d[0] for d in found.description], found.fetchall())
    assert any(row[4] for row in expected.rows)
    assert_same(sync_jobs.trip_fuel(spark, data_dir(name)), expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_daily_rows_parse_each_body_once(spark):
    assert _plan(telemetry_jobs.driving_behaviour(spark, data_dir("sf0.001"))).count("parseJson") == 1
