"""Attempts that land out of order, and the requests sent to the statistics API."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F
from fleetsync.operators.attempts import classify_attempts
from fleetsync.sources.requests import http_transport, request_rows
from fleetsync.sources.tables import table

RUN = "2024-02-01"

# A stand-in for the HTTP client: it answers with what it was asked.
CLIENT = """
import json
class RequestException(Exception):
    pass
class Answer:
    def __init__(self, status_code, text):
        self.status_code, self.text = status_code, text
class Session:
    def get(self, url, headers, params, timeout):
        if params["vehicleIdentification"] == "DOWN":
            raise RequestException("no route")
        if params["vehicleIdentification"] == "BUSY":
            return Answer(503, "busy")
        return Answer(200, json.dumps([url, headers, params, timeout]))
"""


def test_requests_carry_plate_window_and_token_and_errors_land_as_attempts(spark):
    client = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "requests.py")
    with open(client, "w") as file:
        file.write(CLIENT)
    spark.sparkContext.addPyFile(client)
    plates = spark.createDataFrame([("AAA1",), ("DOWN",), ("BUSY",)], "plate string")
    send = http_transport("https://api.invalid/stats", "NO_SUCH_TOKEN", timeout=5.0, parallelism=2)
    got = {r.plate: r for r in send(request_rows(plates, RUN, 2, "2024-01-01", "2024-01-31")).collect()}
    assert (got["DOWN"].http_status, got["DOWN"].body) == (None, None)
    assert (got["BUSY"].http_status, got["BUSY"].body) == (503, "busy")
    url, headers, params, timeout = json.loads(got["AAA1"].body)
    assert (got["AAA1"].http_status, got["AAA1"].attempt, url, timeout) == (200, 2, "https://api.invalid/stats", 5.0)
    assert headers["Authorization"].startswith("Bearer")
    assert (params["vehicleIdentification"], params["startDate"], params["endDate"]) == ("AAA1", "2024-01-01", "2024-01-31")


# ---------------------------------------------------------------- streams that start without results

def made_up_landings(spark, tables: str, folder: str) -> str:
    """Three landed files: first only attempts to be retried, then only empty answers, then everything else."""
    attempts = table(spark, tables, "stats_attempts")
    kinds = classify_attempts(attempts).select("attempt_id", "outcome").dropDuplicates(["attempt_id"])
    parts = [F.col("outcome").isin("http_error", "failed") & (F.col("attempt") == 1), F.col("outcome") == "empty"]
    parts.append(~parts[0] & ~parts[1])
    rows = attempts.join(kinds, "attempt_id")
    for part in parts:
        rows.where(part).select(*attempts.columns).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
    return f"{folder}/landing"
