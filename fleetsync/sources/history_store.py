"""The consolidated history as a versioned Parquet table that several machines may write at once.

A store is a folder on a file system that all of them share::

    data/commit=<id>/ano=<year>/mes=<month>/   immutable files of one commit
    versions/<number>.json                     which folder holds each month, and its days

A writer stages the months its updates touch in a folder of their own and then claims the
next version number. Only one writer can claim a number, so no commit replaces one it has not
seen: the loser merges again into what is there now. Readers take the newest version and keep
it, since files never change. A writer that stops before its claim leaves only files that no
version names, and blocks nobody.

Each row also carries the first and the last run that wrote it. With these the merge gives
the same history in whatever order runs commit, and a run that is applied twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import as_date
from fleetsync.operators.merge import touched_months
from fleetsync.schemas import DAILY_FACT_COLUMNS, KEPT_COLUMNS, MERGE_KEY, TABLE_SCHEMAS

PARTITION_COLUMNS = ("ano", "mes")
STORED_SCHEMA = TABLE_SCHEMAS["telemetry_history"] + ", first_run date, last_run date"
# File systems whose rename is one step and never replaces an existing file.
RENAMING = ("hdfs", "abfs", "abfss")


class SharedFiles:
    """Small text files of a folder, on any file system that Spark can write and claim names on."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._text = spark._jvm.org.apache.commons.io.IOUtils
        conf = spark._jsc.hadoopConfiguration()
        asked = self._path(folder)
        asked.getFileSystem(conf).mkdirs(asked)
        # A mount table is followed to the file system behind it, whose rules count.
        self._folder = asked.getFileSystem(conf).resolvePath(asked)
        self._fs = self._folder.getFileSystem(conf)
        self._scheme = self._fs.getUri().getScheme()
        if self._scheme != "file" and self._scheme not in RENAMING:
            raise ValueError(f"{folder}: {self._scheme} cannot claim a file name in one step")

    def names(self) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._folder)]

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(self._folder, name))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Make the file ``name`` with its whole content in one step; False if it exists already."""
        draft, final = self._path(self._folder, f".{uuid.uuid4().hex}"), self._path(self._folder, name)
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        try:
            if self._scheme != "file":
                return self._fs.rename(draft, final)
            os.link(draft.toUri().getPath(), final.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(draft, False)


@dataclass(frozen=True)
class Version:
    """One state of the store: per month partition, its folder and its first and last day."""

    number: int
    partitions: dict[str, tuple[str, str | None, str | None]]

    def holding(self, months: list[dt.date]) -> list[str]:
        """Partitions with rows of the given months; bounded by the calendar."""
        wanted = {m.isoformat()[:7] for m in months}
        return [name for name, (_, first, last) in self.partitions.items() if first and any(first[:7] <= m <= last[:7] for m in wanted)]


def merge_run(stored: DataFrame, updates: DataFrame, run_date: str) -> DataFrame:
    """Stored rows after a run's updates, as if all runs had been applied in the order of their dates.

    The refreshed columns come from the latest run that wrote the key. The kept columns are
    those of its first insert: of the history as it was created, else of the earliest run.
    """
    run = F.lit(run_date).cast("date")
    t = stored.withColumn("_in_t", F.lit(True)).alias("t")
    u = updates.select(*DAILY_FACT_COLUMNS).withColumn("_in_u", F.lit(True)).alias("u")
    in_t, in_u = F.col("t._in_t").isNotNull(), F.col("u._in_u").isNotNull()
    latest = in_u & (~in_t | F.coalesce(F.col("t.last_run") <= run, F.lit(True)))
    earliest = in_u & (~in_t | F.coalesce(F.col("t.first_run") > run, F.lit(False)))
    picks = {c: ~in_t if c in MERGE_KEY else earliest if c in KEPT_COLUMNS else latest for c in DAILY_FACT_COLUMNS}
    joined = t.join(u, [F.col(f"t.{k}") == F.col(f"u.{k}") for k in MERGE_KEY], "full_outer")
    return joined.select(
        *[F.when(new, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c, new in picks.items()],
        F.when(earliest, run).otherwise(F.col("t.first_run")).alias("first_run"),
        F.when(latest, run).otherwise(F.col("t.last_run")).alias("last_run"))


class HistoryStore:
    """A consolidated history shared by several writers and readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._versions = SharedFiles(spark, f"{self.folder}/versions")

    def latest(self) -> Version | None:
        """The newest committed version, or None before the store is created."""
        numbers = [int(n.removesuffix(".json")) for n in self._versions.names() if n.endswith(".json")]
        if not numbers:
            return None
        partitions = json.loads(self._versions.read(f"{max(numbers):010d}.json"))
        return Version(max(numbers), {name: tuple(where) for name, where in partitions.items()})

    def _stored(self, version: Version, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        base = f"{self.folder}/data"
        folders = [f"{base}/{version.partitions[name][0]}/{name}" for name in names]
        return self.spark.read.schema(STORED_SCHEMA).option("basePath", base).parquet(*folders).drop("commit")

    def read(self) -> DataFrame:
        """The newest version, whole; later commits do not change what this DataFrame reads."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.folder} holds no history")
        return self._stored(version, sorted(version.partitions)).select(*DAILY_FACT_COLUMNS)

    def _stage(self, rows: DataFrame) -> dict[str, tuple[str, str | None, str | None]]:
        """Write rows as month partitions of a new folder; one folder entry per partition written."""
        commit = f"commit={uuid.uuid4().hex}"
        path = f"{self.folder}/data/{commit}"
        rows.hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS]).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
        staged = self.spark.read.schema(STORED_SCHEMA).parquet(path)
        days = staged.groupBy(*PARTITION_COLUMNS).agg(F.min("data_registro").alias("first"), F.max("data_registro").alias("last"))
        name = lambda r: "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if r[c] is None else r[c]}" for c in PARTITION_COLUMNS)
        return {name(r): (commit, r["first"] and r["first"].isoformat(), r["last"] and r["last"].isoformat()) for r in days.collect()}

    def _commit(self, number: int, partitions: dict) -> bool:
        return self._versions.claim(f"{number:010d}.json", json.dumps(partitions, indent=1, sort_keys=True))

    def create(self, history: DataFrame) -> None:
        """Start the store with the given history; fails if there is one already."""
        none = F.lit(None).cast("date")
        rows = history.select(*DAILY_FACT_COLUMNS, none.alias("first_run"), none.alias("last_run"))
        if self.latest() or not self._commit(1, self._stage(rows)):
            raise FileExistsError(f"{self.folder} already holds a history")

    def merge(self, updates: DataFrame, run_date: str, after_staging: Callable[[], None] = lambda: None) -> bool:
        """Commit a run's ``updates`` (one row per plate and day), rewriting only the months they touch.

        Without updates nothing is written, and False is returned. When another writer has
        committed first, the staged months are kept if it left them alone; otherwise they are
        merged again into its result.
        """
        months = [r["_month"] for r in touched_months(updates).collect()]
        if not months:
            return False
        seen = staged = None
        while True:
            now = self.latest()
            if now is None:
                raise FileNotFoundError(f"{self.folder} holds no history")
            held = now.holding(months)
            if staged is None or {n: now.partitions[n] for n in held} != {n: seen.partitions[n] for n in seen.holding(months)}:
                staged, seen = self._stage(merge_run(self._stored(now, held), updates, as_date(run_date).isoformat())), now
                after_staging()
            if self._commit(now.number + 1, {**now.partitions, **staged}):
                return True
