"""The status change log as intervals, trips and as-of lookups.

The log is the largest table and one flapping tracker may own a large share
of it, so no operator here windows over all rows of a plate at once.

*Next row per plate* (:func:`with_next_row`) orders rows by (time, id) inside
(plate, hour) buckets, which bounds the work of one window task, and bridges
bucket edges with a second window over one row per non-empty bucket, which is
bounded by the calendar rather than by the data.

*As-of by day* (:func:`status_at_day_end`) first reduces the log to the latest
row per (plate, calendar day) with a map-side-combined aggregate, then carries
the last status forward over the days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.schemas import ON_TRIP_STATUS


def with_next_row(rows: DataFrame, key: str = "plate", time: str = "changed_at", tie: str = "history_id",
                  bucket_format: str = "yyyy-MM-dd HH") -> DataFrame:
    """Add ``next_at``: the ``time`` of the next row of the same ``key`` in (time, tie) order; NULL for the last.

    ``bucket_format`` is a wall-clock pattern whose text sorts like time (hourly by default).
    """
    b = rows.withColumn("_bucket", F.date_format(F.col(time), bucket_format))
    inner = Window.partitionBy(key, "_bucket").orderBy(time, tie)
    b = b.withColumn("_next_in_bucket", F.lead(time).over(inner))
    firsts = b.groupBy(key, "_bucket").agg(F.min(time).alias("_first_at"))
    across = Window.partitionBy(key).orderBy("_bucket")
    bridges = firsts.select(key, "_bucket", F.lead("_first_at").over(across).alias("_next_bucket_at"))
    out = b.join(bridges, [key, "_bucket"], "left")
    return out.withColumn("next_at", F.coalesce("_next_in_bucket", "_next_bucket_at")).drop(
        "_bucket", "_next_in_bucket", "_next_bucket_at"
    )


def status_intervals(history: DataFrame, status: DataFrame) -> DataFrame:
    """Validity interval of every log row: from its time to the plate's next row (NULL for the current one).

    Rows need a plate and a time; unknown status ids keep a NULL label.
    """
    h = history.where(F.col("plate").isNotNull() & F.col("changed_at").isNotNull())
    h = h.join(status.select("status_id", "status"), "status_id", "left")
    n = with_next_row(h)
    return n.select(
        "history_id", "plate", "status_id", "status",
        F.col("changed_at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def minutes_between(start: str, end: str):
    """Minutes from ``start`` to ``end`` as a fraction; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(60_000_000.0)


def trips(intervals: DataFrame, on_trip: str = ON_TRIP_STATUS) -> DataFrame:
    """A trip per on-trip row, ending at the plate's next row whatever its status; open trips end NULL."""
    t = intervals.where(F.col("status") == F.lit(on_trip))
    return t.select(
        "history_id", "plate", F.col("valid_from").alias("started_at"), F.col("valid_to").alias("ended_at"),
    ).withColumn("minutes", minutes_between("started_at", "ended_at"))


def hours_by_month(intervals: DataFrame, until: str) -> DataFrame:
    """Hours each plate spent in each status per calendar month: plate, month, status, hours.

    Intervals are split at the month boundaries they cross. An open interval ends at ``until``,
    and time from that moment on never counts. Rows without a label are one status of their own.
    """
    cut = F.lit(until).cast("timestamp_ntz")
    rows = intervals.select("plate", "status", "valid_from", F.least(F.coalesce("valid_to", cut), cut).alias("end")).where("valid_from < end")
    months = F.sequence(F.trunc("valid_from", "MM"), F.trunc("end", "MM"), F.expr("INTERVAL 1 MONTH"))
    parts = rows.withColumn("month", F.explode(months))
    start = F.greatest("valid_from", F.col("month").cast("timestamp_ntz"))
    end = F.least("end", F.add_months("month", 1).cast("timestamp_ntz"))
    parts = parts.select("plate", "month", "status", F.timestamp_diff("MICROSECOND", start, end).alias("time")).where("time > 0")
    return parts.groupBy("plate", "month", "status").agg((F.sum("time") / 3_600_000_000).alias("hours"))


def share_over_trips(trips: DataFrame, history: DataFrame, until: str) -> DataFrame:
    """Distance and fuel of every trip: history_id, plate, started_at, ended_at, km, fuel.

    A stored day's totals are shared among the plate's trips under way on that day, by the time
    each spent in it. An open trip ends at ``until``, or at its start if that is later. Totals
    that are NULL, NaN, infinite or negative are not shared; a trip without a share has NULL.
    """
    trip = ["history_id", "plate", "started_at", "ended_at"]
    end = F.coalesce("ended_at", F.greatest("started_at", F.lit(until).cast("timestamp_ntz")))
    rows = trips.select(*trip, end.alias("end"))
    rows = rows.select("*", F.explode(F.sequence(F.to_date("started_at"), F.to_date("end"))).alias("day"))
    start, stop = F.greatest("started_at", F.col("day").cast("timestamp_ntz")), F.least("end", F.date_add("day", 1).cast("timestamp_ntz"))
    rows = rows.select(*trip, "day", F.timestamp_diff("MICROSECOND", start, stop).alias("time"))
    totals = {"km": F.col("km_total"), "fuel": F.col("consumo_total")}
    stored = history.groupBy(F.col("placa").alias("plate"), F.col("data_registro").alias("day")).agg(
        *[F.sum(F.when((v >= 0) & (v < float("inf")), v)).alias(f"day_{c}") for c, v in totals.items()])
    busy = rows.where("time > 0").groupBy("plate", "day").agg(F.sum("time").alias("busy"))
    shared = rows.join(busy.join(stored, ["plate", "day"]), ["plate", "day"], "left")
    shares = [F.sum(F.when(F.col("time") > 0, F.col(f"day_{c}") * (F.col("time") / F.col("busy")))).alias(c) for c in totals]
    # Copies of a log row are trips without length; each keeps a row of its own.
    copies = F.count(F.when(F.col("day") == F.to_date("started_at"), True)).alias("copies")
    found = shared.groupBy(*trip).agg(*shares, copies)
    return found.select(*trip, *totals, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def latest_per_day(history: DataFrame, status: DataFrame) -> DataFrame:
    """Latest known-status row per (plate, calendar day of its time)."""
    h = history.where(F.col("plate").isNotNull() & F.col("changed_at").isNotNull())
    h = h.join(status.select("status_id", "status"), "status_id")
    pick = F.max(F.struct("changed_at", "history_id", "status_id", "status")).alias("s")
    return h.groupBy("plate", F.to_date("changed_at").alias("day")).agg(pick)


def status_at_day_end(days: DataFrame, history: DataFrame, status: DataFrame,
                      plate: str = "placa", day: str = "data_registro") -> DataFrame:
    """For each (plate, day) row of ``days``, the latest known status at the end of that day.

    Adds ``status_id`` and ``status``, both NULL when the plate has no status
    row by then. Status days and asked days are unioned and the last status is
    carried forward per plate; per plate that is at most two rows per calendar day.
    """
    s = latest_per_day(history, status).select(
        F.col("plate").alias("_plate"), F.col("day").alias("_day"), F.lit(0).alias("_side"), "s",
        *[F.lit(None).cast(t).alias(c) for c, t in days.dtypes],
    )
    d = days.select(
        F.col(plate).alias("_plate"), F.col(day).alias("_day"), F.lit(1).alias("_side"),
        F.lit(None).cast("struct<changed_at:timestamp_ntz,history_id:bigint,status_id:bigint,status:string>").alias("s"),
        *days.columns,
    )
    w = Window.partitionBy("_plate").orderBy("_day", "_side").rowsBetween(Window.unboundedPreceding, 0)
    u = s.unionByName(d).withColumn("_last", F.last("s", ignorenulls=True).over(w))
    return u.where(F.col("_side") == 1).select(
        *days.columns, F.col("_last.status_id").alias("status_id"), F.col("_last.status").alias("status")
    )


def busiest_days(history: DataFrame, top: int = 20) -> DataFrame:
    """The plate-days with the most log rows, ranked; ties by plate then day ascending."""
    h = history.where(F.col("plate").isNotNull() & F.col("changed_at").isNotNull())
    g = h.groupBy("plate", F.to_date("changed_at").alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("status_id").alias("statuses")
    )
    top_rows = g.orderBy(F.col("n_rows").desc(), "plate", "day").limit(top)
    w = Window.orderBy(F.col("n_rows").desc(), "plate", "day")
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "plate", "day", "n_rows", "statuses")


def ties_at_cutoff(known_rows: DataFrame) -> DataFrame:
    """Plates whose latest time among ``known_rows`` is shared by several rows.

    ``known_rows`` are log rows already cut off and joined to the labels.
    Two map-side-combined aggregates: per (plate, time), then per plate.
    """
    per_time = known_rows.groupBy("plate", "changed_at").agg(
        F.count("*").cast("int").alias("tied_rows"),
        F.max("history_id").alias("winning_history_id"),
        F.sort_array(F.collect_set("status")).alias("statuses"),
    )
    latest = per_time.groupBy("plate").agg(
        F.max(F.struct("changed_at", "tied_rows", "winning_history_id", "statuses")).alias("t")
    )
    return latest.where(F.col("t.tied_rows") > 1).select(
        "plate", "t.changed_at", "t.tied_rows", "t.winning_history_id", "t.statuses"
    )
