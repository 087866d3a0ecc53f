"""The month-to-date sync as a restartable run with side effects.

Stages, each persisted under the run folder before the next starts:

1. ``roster``: the active roster at the end of the window;
2. ``round_1..3``: request rounds (:mod:`fleetsync.plans.request_rounds`);
3. ``updates``: the accepted records normalised, idle days dropped, last
   record per plate and day;
4. ``staged``: the merged months, then ``published``: committed to the store.

A journal table records finished stages. Started again with the same run
date, the run skips finished stages, so its final store equals one
uninterrupted run: no request is repeated once a plate has a terminal
attempt, and no month is lost or half written. A stop around the commit is
harmless, because applying a run twice changes nothing. An empty roster stops
before any request; no updates skips the write.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from fleetsync.functions.calendar import window_of
from fleetsync.operators import telemetry as T
from fleetsync.operators.roster import active_roster
from fleetsync.plans.request_rounds import Journal, RequestRounds, one_second
from fleetsync.schemas import DAILY_FACT_COLUMNS, MAX_ATTEMPTS, struct_of
from fleetsync.sources.history_store import HistoryStore
from fleetsync.sources.requests import Transport
from fleetsync.sources.tables import load_registry


class StopRequested(Exception):
    """Raised by a stop hook to interrupt a run after a stage."""


class MonthToDateSync:
    """One run of the month-to-date sync into a shared history store."""

    def __init__(self, spark: SparkSession, tables: str, store: str, run_folder: str, run_date: str,
                 transport: Transport, max_attempts: int = MAX_ATTEMPTS, pause: Callable[[], None] = one_second,
                 after_stage: Callable[[str], None] = lambda stage: None):
        self.spark, self.tables, self.store, self.run_date = spark, tables, store, run_date
        self.folder = run_folder.rstrip("/")
        self.journal = Journal(spark, self.folder, after_stage)
        self.rounds = RequestRounds(spark, self.folder, run_date, transport, self.journal, max_attempts, pause)

    def run(self) -> bool:
        """Run or resume the sync. Returns True when the store was written."""
        done, roster_path, updates_path = self.journal.done(), f"{self.folder}/roster", f"{self.folder}/updates"
        if "roster" not in done:
            roster = active_roster(load_registry(self.spark, self.tables), window_of(self.run_date)[1])
            roster.write.mode("overwrite").parquet(roster_path)
            self.journal.finish("roster")
        roster = self.spark.read.parquet(roster_path)
        if roster.isEmpty():
            return False
        if "updates" not in done:
            self.rounds.run(roster)
            rows = T.daily_rows(T.normalize_records(self.rounds.parsed()), roster, keep=("position",))
            T.last_write_wins(rows).select(*DAILY_FACT_COLUMNS).write.mode("overwrite").parquet(updates_path)
            self.journal.finish("updates")
        if "published" in done:
            return True
        updates = self.spark.read.schema(struct_of("telemetry_history")).parquet(updates_path)
        written = HistoryStore(self.spark, self.store).merge(updates, self.run_date, lambda: self.journal.finish("staged"))
        self.journal.finish("published")
        return written
