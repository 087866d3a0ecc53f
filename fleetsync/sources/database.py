"""Delivering the history into a relational table by insert-or-update on its key.

Rows are written from the executors with ``foreachPartition``: each task opens
one connection from the caller's factory, sends ``INSERT ... ON CONFLICT (key)
DO UPDATE`` statements and commits every ``batch_size`` rows. Rows are hash
partitioned on the key first, so one key is only ever written by one task.
Reading back runs one query per slice predicate on the executors, like a
partitioned JDBC read. Connection settings come from the caller; nothing here
has defaults for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.schemas import COMMIT_ROWS, DAILY_FACT_COLUMNS, MERGE_KEY, REFRESHED_COLUMNS

Connect = Callable[[], object]
# Rows a reading task takes from the database at once.
FETCH_ROWS = 10_000
PLACEHOLDERS = {"qmark": "?", "format": "%s"}


def upsert_statement(table: str, columns: Sequence[str], key: Sequence[str], update: Sequence[str],
                     paramstyle: str = "qmark") -> str:
    """``INSERT ... ON CONFLICT (key) DO UPDATE SET`` for the given columns (PostgreSQL and SQLite syntax)."""
    mark = PLACEHOLDERS[paramstyle]
    values = ", ".join([mark] * len(columns))
    sets = ", ".join(f"{c} = excluded.{c}" for c in update)
    return (f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({values}) "
            f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {sets}")


def insert_statement(table: str, columns: Sequence[str], paramstyle: str = "qmark") -> str:
    """Plain ``INSERT`` of the given columns."""
    mark = PLACEHOLDERS[paramstyle]
    return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([mark] * len(columns))})"


def _batched_writer(connect: Connect, statement: str, columns: Sequence[str], batch_size: int,
                    nan_text: str | None = None):
    # Runs on the executors: self-contained, so it needs nothing but the connection factory.
    columns = tuple(columns)

    def write(rows: Iterator) -> None:
        def plain(v):
            if isinstance(v, float) and v != v and nan_text is not None:
                return nan_text
            return v.isoformat() if hasattr(v, "isoformat") else v

        conn = None
        batch = []
        try:
            for row in rows:
                if conn is None:
                    conn = connect()
                batch.append(tuple(plain(row[c]) for c in columns))
                if len(batch) >= batch_size:
                    conn.cursor().executemany(statement, batch)
                    conn.commit()
                    batch = []
            if batch:
                conn.cursor().executemany(statement, batch)
                conn.commit()
        finally:
            if conn is not None:
                conn.close()

    return write


def upsert_rows(df: DataFrame, connect: Connect, table: str, key: Sequence[str] = MERGE_KEY,
                update: Sequence[str] = REFRESHED_COLUMNS, columns: Sequence[str] = DAILY_FACT_COLUMNS,
                batch_size: int = COMMIT_ROWS, paramstyle: str = "qmark", writers: int | None = None,
                nan_text: str | None = None) -> bool:
    """Insert-or-update ``df`` into ``table``, at most ``batch_size`` rows per commit.

    Returns False without opening any connection when ``df`` is empty. A task
    that fails leaves its earlier commits in place; re-running repairs them,
    since every statement is an idempotent upsert. ``nan_text`` sends NaN as
    that text, for drivers (SQLite) that would store NaN as NULL.
    """
    if df.isEmpty():
        return False
    statement = upsert_statement(table, columns, key, update, paramstyle)
    parts = df.repartition(writers, *key) if writers else df.repartition(*key)
    parts.select(*columns).foreachPartition(_batched_writer(connect, statement, columns, batch_size, nan_text))
    return True


def insert_rows(df: DataFrame, connect: Connect, table: str, columns: Sequence[str] = DAILY_FACT_COLUMNS,
                batch_size: int = COMMIT_ROWS, paramstyle: str = "qmark", nan_text: str | None = None) -> None:
    """Bulk-load ``df`` into ``table`` with batched inserts from the executors."""
    statement = insert_statement(table, columns, paramstyle)
    df.select(*columns).foreachPartition(_batched_writer(connect, statement, columns, batch_size, nan_text))


def read_rows(spark: SparkSession, connect: Connect, table: str, schema: str, predicates: Sequence[str]) -> DataFrame:
    """Read ``table`` in slices, one query per predicate, on the executors.

    ``predicates`` are SQL conditions that together cover every row once (for
    example ``rowid % 8 = 0`` .. ``rowid % 8 = 7``), as in a partitioned JDBC read.
    A task holds FETCH_ROWS rows at a time, however long its slice is.
    Values travel as text and are cast to the declared types in Spark, so
    floats round-trip exactly and NaN stored as text reads back as NaN.
    """
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    names = struct.fieldNames()
    slices = spark.createDataFrame([(i, p) for i, p in enumerate(predicates)], "slice int, predicate string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for predicate in batch["predicate"]:
                conn = connect()
                try:
                    cur = conn.cursor()
                    cur.execute(f"SELECT {', '.join(names)} FROM {table} WHERE {predicate}")
                    while rows := cur.fetchmany(FETCH_ROWS):
                        text_rows = [tuple(None if v is None else (repr(v) if isinstance(v, float) else str(v)) for v in r)
                                     for r in rows]
                        yield pd.DataFrame.from_records(text_rows, columns=names)
                finally:
                    conn.close()

    text = ", ".join(f"{name} string" for name in names)
    raw = slices.repartition(len(predicates)).mapInPandas(read, text)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])
