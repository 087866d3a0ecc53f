"""The database sink's commit batching and empty-input rule, and the history store's writers."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from fleetsync.sources import database
from fleetsync.sources.history_store import HistoryStore, SharedFiles
from tests.test_sync import HISTORY_SCHEMA

DDL = ("CREATE TABLE h (origem TEXT, ano INTEGER, mes INTEGER, data_registro TEXT, frota TEXT, placa TEXT, "
       "marca TEXT, modelo TEXT, tracao TEXT, grupo_veiculos TEXT, nota_geral REAL, km_total REAL, "
       "velocidade_media REAL, consumo_total REAL, media_computador_bordo REAL, odometro REAL, "
       "UNIQUE (placa, data_registro))")


def logging_factory(db_path: str, log_path: str):
    """A connection factory that appends 'connect' and 'commit' lines to a log file."""

    def connect():
        conn = sqlite3.connect(db_path, timeout=60)

        class Logged:
            def cursor(self):
                return conn.cursor()

            def commit(self):
                conn.commit()
                with open(log_path, "a") as f:
                    f.write("commit\n")

            def close(self):
                conn.close()

        with open(log_path, "a") as f:
            f.write("connect\n")
        return Logged()

    return connect


def rows(spark, n, km):
    day0 = dt.date(2024, 1, 1)
    data = [("TELEMETRY", 2024, 1, day0 + dt.timedelta(days=i % 28), "FROTA", f"P{i // 28:05d}", "B", "M", "T", "G",
             1.0, km, 50.0, 10.0, 2.0, 9.0) for i in range(n)]
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def test_commits_are_bounded_and_empty_input_opens_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    db, log = os.path.join(folder, "h.db"), os.path.join(folder, "log.txt")
    conn = sqlite3.connect(db)
    conn.execute(DDL)
    conn.commit()
    conn.close()
    connect = logging_factory(db, log)
    assert database.upsert_rows(rows(spark, 2001, 1.0).limit(0), connect, "h") is False
    assert not os.path.exists(log)
    assert database.upsert_rows(rows(spark, 2001, 1.0).coalesce(1), connect, "h", writers=1) is True
    assert open(log).read().split() == ["connect", "commit", "commit", "commit"]
    assert database.upsert_rows(rows(spark, 2001, 5.0), connect, "h", writers=3) is True
    conn = sqlite3.connect(db)
    assert conn.execute("SELECT count(*), min(km_total), max(km_total) FROM h").fetchone() == (2001, 5.0, 5.0)
    conn.close()


def new_store(spark, history) -> HistoryStore:
    store = HistoryStore(spark, f"file://{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/store")
    store.create(history)
    return store


def test_only_one_writer_can_claim_a_version(spark):
    store = new_store(spark, rows(spark, 3, 1.0))
    files = SharedFiles(spark, f"{store.folder}/versions")
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda k: files.claim("claimed", str(k)), range(40)))
    assert won.count(True) == 1 and files.read("claimed") == str(won.index(True))
    assert sorted(files.names()) == ["0000000001.json", "claimed"]
    with pytest.raises(FileExistsError):
        store.create(rows(spark, 1, 1.0))


def test_writers_that_overlap_lose_nothing_in_either_order(spark):
    """Both merges see the same version first; the one that commits second merges again."""
    for first, second in (("2024-01-31", "2024-02-01"), ("2024-02-01", "2024-01-31")):
        store = new_store(spark, rows(spark, 3, 1.0))
        runs = {"2024-01-31": rows(spark, 6, 2.0).withColumn("grupo_veiculos", F.lit("early")),
                "2024-02-01": rows(spark, 5, 3.0).withColumn("grupo_veiculos", F.lit("late"))}
        meanwhile = []

        def commit_other():
            if not meanwhile:
                meanwhile.append(HistoryStore(spark, store.folder).merge(runs[first], first))

        before = store.read()
        assert store.merge(runs[second], second, commit_other)
        days = lambda: sorted((r.data_registro.day, r.km_total, r.grupo_veiculos) for r in store.read().collect())
        want = [(k, 3.0 if k <= 5 else 2.0, "G" if k <= 3 else "early") for k in range(1, 7)]
        assert days() == want
        assert {r.km_total for r in before.collect()} == {1.0}
        assert store.latest().number == 3
        assert store.merge(runs[first], first) and days() == want


def test_a_stopped_writer_leaves_the_history_and_blocks_nobody(spark):
    store = new_store(spark, rows(spark, 3, 1.0))

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        store.merge(rows(spark, 2, 2.0), "2024-01-05", stop)
    assert [r.km_total for r in store.read().collect()] == [1.0] * 3
    assert store.merge(rows(spark, 5, 3.0), "2024-01-04") and store.merge(rows(spark, 2, 2.0), "2024-01-05")
    assert sorted(r.km_total for r in store.read().collect()) == [2.0, 2.0, 3.0, 3.0, 3.0]
    assert store.merge(rows(spark, 2, 2.0).limit(0), "2024-01-06") is False and store.latest().number == 3


def test_only_touched_months_are_rewritten(spark):
    january = rows(spark, 3, 1.0)
    march = january.withColumn("data_registro", F.make_date(F.lit(2023), F.lit(3), F.lit(9))).withColumn("ano", F.lit(2023)).withColumn("mes", F.lit(3))
    store = new_store(spark, january.union(march))
    before = store.latest().partitions
    store.merge(rows(spark, 2, 2.0), "2024-02-01")
    after = store.latest().partitions
    assert before.keys() == after.keys() and [k for k in after if after[k] != before[k]] == ["ano=2024/mes=1"]


def test_sync_run_with_an_empty_roster_sends_no_request_and_writes_nothing(spark, tiny):
    from fleetsync.plans.sync_run import MonthToDateSync
    from fleetsync.schemas import TABLE_SCHEMAS
    from fleetsync.sources.tables import table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLE_SCHEMAS:
        df = table(spark, tiny, name)
        if name == "status_history":
            df = df.limit(0)
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    store = new_store(spark, table(spark, tiny, "telemetry_history"))
    before = store.read().count()

    def no_requests(requests):
        raise AssertionError("no request may be sent for an empty roster")

    job = MonthToDateSync(spark, folder, store.folder, os.path.join(folder, "run"), "2024-02-01", no_requests,
                          pause=lambda: None)
    assert job.run() is False
    assert store.read().count() == before and store.latest().number == 1


def test_a_long_slice_is_read_in_parts(spark, tmp_path):
    path = str(tmp_path / "long.db")
    with sqlite3.connect(path) as conn:
        conn.execute("CREATE TABLE numbers (n INTEGER)")
        conn.executemany("INSERT INTO numbers VALUES (?)", [(i,) for i in range(25_000)])

    def connect():
        class Parts(sqlite3.Cursor):
            def fetchall(self):
                raise MemoryError("the whole slice at once")

        class Connection(sqlite3.Connection):
            def cursor(self):
                return super().cursor(Parts)

        return sqlite3.connect(path, factory=Connection)

    rows = database.read_rows(spark, connect, "numbers", "n long", ["n < 24000", "n >= 24000"])
    assert sorted(r.n for r in rows.collect()) == list(range(25_000))
