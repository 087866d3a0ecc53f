"""Requesting daily statistics per plate, landed round by round.

A *transport* is a function from a DataFrame of requests (run_date, plate,
attempt, window_start, window_end) to a DataFrame of landed attempts with the
``stats_attempts`` schema. :func:`http_transport` calls the statistics API
from the executors; :func:`replay_transport` answers from attempts landed
earlier, which makes every later step replayable.

Each round is written to the landing folder before the next one is planned,
so a recomputed partition never repeats requests of a finished round and a
restarted run skips plates that already have a terminal attempt.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.schemas import GROUP_BY, TABLE_SCHEMAS

Transport = Callable[[DataFrame], DataFrame]
LANDED_COLUMNS = ("attempt_id", "run_date", "plate", "window_start", "window_end", "attempt", "requested_at",
                  "http_status", "body")


def attempt_key() -> F.Column:
    """A stable attempt id from (run_date, plate, attempt)."""
    return F.abs(F.xxhash64("run_date", "plate", "attempt"))


def replay_transport(landed: DataFrame) -> Transport:
    """Answer requests from already landed attempts; a request never landed reads as a transport error.

    Of several landed answers to one request, the one with the lowest attempt id counts.
    """
    keys = ["run_date", "plate", "attempt"]
    first = F.min(F.struct("attempt_id", "requested_at", "http_status", "body")).alias("answer")
    answers = landed.groupBy(*keys).agg(first).select(*keys, "answer.*")

    def send(requests: DataFrame) -> DataFrame:
        return requests.join(answers, keys, "left").select(
            F.coalesce("attempt_id", attempt_key()).alias("attempt_id"), "run_date", "plate", "window_start",
            "window_end", "attempt", F.coalesce("requested_at", F.localtimestamp()).alias("requested_at"),
            "http_status", "body",
        )

    return send


def http_transport(url: str, token_variable: str, timeout: float = 30.0, parallelism: int = 10) -> Transport:
    """Call the statistics API once per request from the executors.

    The bearer token is read from the environment variable ``token_variable``
    on the executor and never enters a column. ``parallelism`` caps the number
    of requests in flight (one per task). Transport errors land with a NULL
    status and body.
    """
    schema = TABLE_SCHEMAS["stats_attempts"]

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as dt

        import requests

        token = os.environ.get(token_variable, "")
        headers = {"Authorization": f"Bearer {token}", "Accept": "application/json"}
        session = requests.Session()
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                params = {"startDate": r.window_start, "endDate": r.window_end,
                          "vehicleIdentification": r.plate, "groupBy": GROUP_BY}
                at = dt.datetime.now()
                try:
                    resp = session.get(url, headers=headers, params=params, timeout=timeout)
                    status, body = resp.status_code, resp.text
                except requests.RequestException:
                    status, body = None, None
                out.append((r.attempt_id, r.run_date, r.plate, r.window_start, r.window_end, r.attempt, at,
                            status, body))
            yield pd.DataFrame.from_records(out, columns=list(LANDED_COLUMNS))

    def send(requests_df: DataFrame) -> DataFrame:
        keyed = requests_df.withColumn("attempt_id", attempt_key())
        return keyed.repartition(parallelism).mapInPandas(fetch, schema)

    return send


def request_rows(plates: DataFrame, run_date: str, attempt: int, window_start: str, window_end: str) -> DataFrame:
    """Requests for attempt ``attempt`` of the given plates."""
    return plates.select(
        F.lit(run_date).cast("date").alias("run_date"), "plate", F.lit(attempt).alias("attempt"),
        F.lit(window_start).alias("window_start"), F.lit(window_end).alias("window_end"),
    )
