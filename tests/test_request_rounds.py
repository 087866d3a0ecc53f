"""Request rounds: each answer decides whether its plate is asked again. The answers are made up."""

from __future__ import annotations

import tempfile

from fleetsync.plans.request_rounds import Journal, RequestRounds, fetch_statistics
from fleetsync.schemas import TABLE_SCHEMAS
from fleetsync.sources.requests import replay_transport
from fleetsync.sources.tables import table

OK = '{"records": [{"date": "2024-01-05", "distance": 5}]}'
ANSWERS = [
    # plate, attempt, status, body
    ("FAILS", 1, 500, "<html>"), ("FAILS", 2, None, None), ("FAILS", 3, 200, '{"records": [{"da'), ("FAILS", 4, 200, OK),
    ("LATE", 1, 503, ""), ("LATE", 2, 200, "null"), ("LATE", 3, 200, OK), ("GOOD ", 1, 200, OK), ("GOOD ", 2, 200, OK),
    ("EMPTY", 1, 200, '{"records": []}'), ("EMPTY", 2, 200, OK), ("TWICE", 1, 429, "first"), ("TWICE", 1, 200, OK), ("TWICE", 2, 200, OK),
]


def rounds_of(spark, folder, pauses, transport=None, after_stage=lambda stage: None):
    landed = spark.createDataFrame(
        [(100 + i, "2024-02-01", p, "", "", n, None, status, body) for i, (p, n, status, body) in enumerate(ANSWERS)],
        TABLE_SCHEMAS["stats_attempts"].replace("run_date date", "run_date string")).withColumn("run_date", spark_date("run_date"))
    return RequestRounds(spark, folder, "2024-02-01", transport or replay_transport(landed), Journal(spark, folder, after_stage), pause=lambda: pauses.append(1))


def spark_date(name):
    from pyspark.sql import functions as F

    return F.col(name).cast("date")


def sent(rounds):
    return sorted((r.plate, r.attempt, r.http_status, r.body) for r in rounds.landed().collect())


def expected():
    asked = {"FAILS": 3, "LATE": 3, "GOOD ": 1, "EMPTY": 1, "TWICE": 2}
    first = {}
    for p, n, status, body in ANSWERS:
        first.setdefault((p, n), (status, body))
    return sorted([(p, n, *first[p, n]) for p, times in asked.items() for n in range(1, times + 1)] + [("NEVER", n, None, None) for n in (1, 2, 3)], key=str)


def test_plates_are_asked_until_settled_and_three_times_at_most(spark):
    pauses = []
    rounds = rounds_of(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), pauses)
    plates = spark.createDataFrame([(p,) for p in ("FAILS", "LATE", "GOOD ", "EMPTY", "TWICE", "NEVER")], "plate string")
    rounds.run(plates)
    assert sorted(sent(rounds), key=str) == expected()
    assert len(pauses) == 2
    assert {(r.window_start, r.window_end) for r in rounds.landed().collect()} == {("2024-01-01 00:00:00", "2024-01-31 23:59:59")}


def test_a_restart_repeats_no_finished_round(spark):
    folder, plates = tempfile.mkdtemp(prefix="run-", dir="/tmp"), spark.createDataFrame([("FAILS",), ("LATE",), ("GOOD ",)], "plate string")

    class Stop(Exception):
        pass

    def stop(stage):
        raise Stop(stage)

    asked = []
    for _ in range(4):
        rounds = rounds_of(spark, folder, [], after_stage=stop)
        send = rounds.transport

        def count(requests, send=send):
            asked.extend((r.plate, r.attempt) for r in requests.collect())
            return send(requests)

        rounds.transport = count
        try:
            rounds.run(plates)
        except Stop:
            continue
    assert sorted(asked) == sorted((p, n) for p, n, *_ in expected() if p in ("FAILS", "LATE", "GOOD "))


def test_an_empty_roster_sends_nothing(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_SCHEMAS:
        rows = table(spark, tiny, name)
        (rows.limit(0) if name == "fleet_vehicle" else rows).write.parquet(f"{folder}/{name}.parquet")

    def no_requests(requests):
        raise AssertionError("no request may be sent for an empty roster")

    assert fetch_statistics(spark, folder, f"{folder}/run", no_requests).collect() == []
