"""Request rounds of one run: every answer is landed, and each decides whether its plate is asked again.

The first round asks for every plate of the roster. A later round asks only for plates
without a terminal answer (``ok`` or ``empty``), so a plate gets three requests at most.
Answers are written as they came before anything reads them; their bodies are then read
once, and what they said is kept beside them for the next rounds and for the daily rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import window_of
from fleetsync.operators import attempts as A
from fleetsync.operators.roster import active_roster
from fleetsync.plans import defaults as D
from fleetsync.schemas import MAX_ATTEMPTS, struct_of
from fleetsync.sources.requests import Transport, request_rows
from fleetsync.sources.tables import load_registry


def one_second() -> None:
    """The pause before failed requests are repeated."""
    time.sleep(1.0)


class Journal:
    """The finished stages of a run, so that a restart goes on where it stopped."""

    def __init__(self, spark: SparkSession, folder: str, after_stage: Callable[[str], None] = lambda stage: None):
        self.spark, self.path, self.after_stage = spark, f"{folder}/journal", after_stage

    def done(self) -> set[str]:
        """Stages finished by this run, earlier starts included."""
        try:
            rows = self.spark.read.parquet(self.path).select("stage").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {r["stage"] for r in rows}

    def finish(self, stage: str) -> None:
        self.spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("append").parquet(self.path)
        self.after_stage(stage)


class RequestRounds:
    """Requests of one run, landed under ``folder`` round by round."""

    def __init__(self, spark: SparkSession, folder: str, run_date: str, transport: Transport, journal: Journal,
                 max_attempts: int = MAX_ATTEMPTS, pause: Callable[[], None] = one_second):
        self.spark, self.folder, self.run_date = spark, folder, run_date
        self.transport, self.journal = transport, journal
        self.max_attempts, self.pause = max_attempts, pause
        start, end = window_of(run_date)
        self.window = (f"{start.isoformat()} 00:00:00", f"{end.isoformat()} 23:59:59")

    def _finished(self, kind: str) -> list[str]:
        done = self.journal.done()
        return [f"{self.folder}/{kind}/round_{n}" for n in range(1, self.max_attempts + 1) if f"round_{n}" in done]

    def landed(self) -> DataFrame:
        """Every answer of the finished rounds as it came."""
        schema, paths = struct_of("stats_attempts"), self._finished("landing")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def parsed(self) -> DataFrame:
        """The finished rounds' answers with outcome and typed records (see ``parse_attempts``)."""
        paths = self._finished("parsed")
        return self.spark.read.parquet(*paths) if paths else A.parse_attempts(self.landed())

    def _pending(self, plates: DataFrame, n: int) -> DataFrame:
        if n == 1:
            return plates
        settled = self.parsed().where(F.col("outcome").isin(*A.TERMINAL)).select("plate").distinct()
        return plates.join(settled, "plate", "left_anti")

    def run(self, plates: DataFrame) -> None:
        """Ask for each of the ``plates`` until it is settled or was asked ``max_attempts`` times."""
        for n in range(1, self.max_attempts + 1):
            if f"round_{n}" in self.journal.done():
                continue
            pending = self._pending(plates.select("plate"), n)
            if pending.isEmpty():
                return
            if n > 1 and not self.parsed().where((F.col("attempt") == n - 1) & (F.col("outcome") == "failed")).isEmpty():
                self.pause()
            schema, landing = struct_of("stats_attempts"), f"{self.folder}/landing/round_{n}"
            answers = self.transport(request_rows(pending, self.run_date, n, *self.window))
            answers.select(*schema.fieldNames()).write.mode("overwrite").parquet(landing)
            read = A.parse_attempts(self.spark.read.schema(schema).parquet(landing))
            read.write.mode("overwrite").parquet(f"{self.folder}/parsed/round_{n}")
            self.journal.finish(f"round_{n}")


def fetch_statistics(spark: SparkSession, tables: str, folder: str, transport: Transport, *, run_date: str = D.RUN_DATE,
                     pause: Callable[[], None] = one_second) -> DataFrame:
    """Request every active vehicle's daily statistics for one run; one row per request sent.

    The answers are landed under ``folder``; started again there, the job repeats no finished
    round. An empty roster sends nothing.
    """
    roster = active_roster(load_registry(spark, tables), window_of(run_date)[1])
    rounds = RequestRounds(spark, folder.rstrip("/"), run_date, transport, Journal(spark, folder.rstrip("/")), pause=pause)
    rounds.run(roster.select("plate"))
    return rounds.landed().select("plate", "attempt", F.col("window_start").alias("start_ts"), F.col("window_end").alias("end_ts"), "http_status", "body")
