"""The version table holds the history before, between and after the runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetsync.operators import versions
from fleetsync.plans import sync_jobs
from fleetsync.schemas import DAILY_FACT_COLUMNS
from fleetsync.session import materialize
from tests.conftest import assert_same


def _files(folder: str) -> set[str]:
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names}


def test_versions_give_back_every_state(spark, tiny, tmp_path):
    rows = materialize(sync_jobs.runs_daily_rows(spark, tiny))
    history, early = sync_jobs.history_of(spark, tiny), F.col("run_date") <= "2024-01-31"
    versions.add_runs(str(tmp_path / "steps"), history, rows.where(early))
    before = _files(tmp_path / "steps")
    table = materialize(versions.add_runs(str(tmp_path / "steps"), history, rows))
    after = _files(tmp_path / "steps")
    assert before < after and versions.add_runs(str(tmp_path / "steps"), history, rows).count() == table.count()
    assert _files(tmp_path / "steps") == after
    assert_same(table, versions.add_runs(str(tmp_path / "once"), history, rows))
    columns = table.select(*DAILY_FACT_COLUMNS, "valid_from", "valid_to")
    assert_same(columns.where("valid_to IS NULL").drop("valid_from", "valid_to"), sync_jobs.replay_runs(spark, tiny))
    assert_same(columns.where("valid_from IS NULL").drop("valid_from", "valid_to"), history.select(*DAILY_FACT_COLUMNS))
    changed = table.groupBy("placa", "data_registro").agg(F.max("version").alias("n"), F.count("*").alias("rows"))
    assert changed.where("n != rows").isEmpty() and not changed.where("n > 2").isEmpty()


def test_the_states_of_a_day_are_built_once(spark, tiny):
    history, runs = sync_jobs.history_of(spark, tiny), materialize(sync_jobs.runs_daily_rows(spark, tiny))
    current = history.select(*DAILY_FACT_COLUMNS, F.lit(1).alias("version"), F.lit(None).cast("date").alias("valid_from"))
    plan = versions.next_versions(current, runs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate posexplode" in plan and "Filter" not in plan.split("Generate posexplode")[1].split("Join")[0]
