"""Typed daily telemetry: from accepted API records to rows of the history.

``normalize_records`` turns every dated record of every accepted ``ok`` attempt
into a day row. ``daily_rows`` joins those rows to the roster of the run,
drops idle days and projects the 16 history columns. ``last_write_wins``
reduces a run's rows to one per plate and day. The record audits below read
the same normalised rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.functions.calendar import window_end, window_start
from fleetsync.functions.parse import positive
from fleetsync.operators.attempts import ATTEMPT_KEYS, accepted_attempts
from fleetsync.operators.records import PROBLEM_FIELDS
from fleetsync.schemas import DAILY_FACT_COLUMNS, METRIC_COLUMNS, SOURCE_TAG

RECORD_COLUMNS = ("run_date", "plate", "attempt_id", "position", "data_registro", *METRIC_COLUMNS)


def explode_records(attempts: DataFrame) -> DataFrame:
    """One row per record of each attempt: attempt columns plus the record's typed fields."""
    keep = [c for c in attempts.columns if c != "records"]
    return attempts.select(*keep, F.explode("records").alias("r")).select(*keep, "r.*")


def normalize_records(parsed: DataFrame, lenient: bool = False) -> DataFrame:
    """Day rows of every dated record of every accepted ``ok`` attempt.

    Columns: run_date, plate, attempt_id, position, data_registro, the six
    metrics, ``km_alias``/``raw_km`` (distance key and value before the
    metres rescale) and ``date_alias`` (the key that gave the day). With ``lenient=True`` bad records are dropped one by one.
    """
    ok = accepted_attempts(parsed).where(F.col("outcome") == "ok")
    rows = explode_records(ok).where(F.col("dated"))
    if lenient:
        rows = rows.where(~F.col("bad"))
    return rows.select(
        "run_date",
        "plate",
        "attempt_id",
        F.col("position").cast("int").alias("position"),
        F.col("day").alias("data_registro"),
        *METRIC_COLUMNS,
        "km_alias",
        "raw_km",
        "date_alias",
    )


def is_active_day(km: str = "km_total", fuel: str = "consumo_total"):
    """Distance or fuel strictly positive; NaN and NULL are not positive."""
    return positive(F.col(km)) | positive(F.col(fuel))


def enrich(records: DataFrame, roster: DataFrame, on_day: bool = False) -> DataFrame:
    """Attach the roster's vehicle attributes to each record of a roster plate (inner join on raw plate).

    With ``on_day=True`` the roster carries a ``day`` column and each record
    meets the roster of its run's cutoff (run_date - 1).
    """
    attrs = roster.select(
        *(["day"] if on_day else []),
        "plate",
        F.col("modality").alias("frota"),
        F.col("brand").alias("marca"),
        F.col("model").alias("modelo"),
        F.col("traction").alias("tracao"),
        F.col("group_name").alias("grupo_veiculos"),
    )
    if on_day:
        return records.withColumn("day", F.date_sub("run_date", 1)).join(attrs, ["day", "plate"]).drop("day")
    return records.join(attrs, "plate")


def daily_rows(records: DataFrame, roster: DataFrame, on_day: bool = False,
               source_tag: str = SOURCE_TAG, keep: tuple[str, ...] = ()) -> DataFrame:
    """History rows of the active days of roster plates, duplicates of a day kept.

    ``keep`` names extra record columns carried after the 16 history columns
    (for instance run_date and position for the last-write-wins pick).
    """
    rows = enrich(records, roster, on_day).where(is_active_day())
    return rows.select(
        F.lit(source_tag).alias("origem"),
        F.year("data_registro").alias("ano"),
        F.month("data_registro").alias("mes"),
        "data_registro",
        "frota",
        F.col("plate").alias("placa"),
        "marca",
        "modelo",
        "tracao",
        "grupo_veiculos",
        "nota_geral",
        "km_total",
        "velocidade_media",
        "consumo_total",
        "media_computador_bordo",
        "odometro",
        *keep,
    )


def last_write_wins(rows: DataFrame, order: tuple[str, ...] = ("position",),
                    keys: tuple[str, ...] = ("placa", "data_registro")) -> DataFrame:
    """One row per key: the one that came last by ``order``.

    A ``max(struct(order..., row...))`` aggregate, combined on the map side, so a
    key repeated many times never piles up in one task. Returns the 16 history
    columns plus the ``order`` columns.
    """
    value_cols = [c for c in DAILY_FACT_COLUMNS if c not in keys]
    best = F.max(F.struct(*order, *value_cols)).alias("w")
    g = rows.groupBy(*keys).agg(best)
    out = g.select(*keys, *[F.col(f"w.{c}").alias(c) for c in (*value_cols, *order)])
    return out.select(*DAILY_FACT_COLUMNS, *order)


# ---------------------------------------------------------------- record audits

def out_of_window(records: DataFrame) -> DataFrame:
    """Records dated before their run's window start or after its end, with the distance in days."""
    ws, we = window_start(F.col("run_date")), window_end(F.col("run_date"))
    d = F.col("data_registro")
    outside = F.when(d < ws, F.datediff(d, ws)).when(d > we, F.datediff(d, we))
    return records.select(
        "run_date", "plate", "attempt_id", "position", "data_registro", outside.cast("int").alias("days_outside")
    ).where(F.col("days_outside").isNotNull())


def inside_window(records: DataFrame) -> DataFrame:
    """Records dated inside their run's window."""
    d = F.col("data_registro")
    return records.where(d.between(window_start(F.col("run_date")), window_end(F.col("run_date"))))


def duplicate_days(records: DataFrame) -> DataFrame:
    """Plate-days one accepted response reports more than once, with first and last distance."""
    g = records.groupBy("run_date", "plate", "data_registro").agg(
        F.count("*").cast("int").alias("copies"),
        F.min(F.struct("position", "km_total")).alias("first"),
        F.max(F.struct("position", "km_total")).alias("last"),
    )
    return g.where(F.col("copies") > 1).select(
        "run_date", "plate", "data_registro", "copies",
        F.col("first.km_total").alias("first_km"), F.col("last.km_total").alias("last_km"),
    )


def first_reports(records: DataFrame) -> DataFrame:
    """Per plate-day inside its window: first reporting run, its lag in days, and the number of runs."""
    g = inside_window(records).groupBy("plate", "data_registro").agg(
        F.min("run_date").alias("first_run"), F.count_distinct("run_date").cast("int").alias("runs")
    )
    lag = (F.datediff("first_run", "data_registro") - 1).cast("int")
    return g.select("plate", "data_registro", "first_run", lag.alias("lag_days"), "runs")


def lag_by_vendor(records: DataFrame) -> DataFrame:
    """Per vendor, how many days passed between a plate-day and the run that first reported it.

    Devices of a vendor date their records under the same key, which stands for the vendor
    here. It is taken from the last record of the day in the first run that reported it, so
    every plate-day counts once. ``share_by_then`` adds up the vendor's shares to this lag.
    """
    first = F.min(F.struct("run_date", (-F.col("position")).alias("before"), "date_alias")).alias("f")
    days = inside_window(records).groupBy("plate", "data_registro").agg(first)
    lag = (F.datediff("f.run_date", "data_registro") - 1).cast("int")
    counts = days.groupBy(F.col("f.date_alias").alias("vendor"), lag.alias("lag_days")).agg(F.count("*").alias("plate_days"))
    vendor = Window.partitionBy("vendor")
    total, so_far = F.sum("plate_days").over(vendor), F.sum("plate_days").over(vendor.orderBy("lag_days"))
    return counts.select("vendor", "lag_days", "plate_days", (F.col("plate_days") / total).alias("share"), (so_far / total).alias("share_by_then"))


def restatements(records: DataFrame) -> DataFrame:
    """Runs whose reported distance or fuel for a day differs from the previous run reporting it.

    Each run's value is its last record of the day. NaN equals NaN.
    """
    last = records.groupBy("run_date", "plate", "data_registro").agg(
        F.max(F.struct("position", "km_total", "consumo_total")).alias("w")
    )
    w = Window.partitionBy("plate", "data_registro").orderBy("run_date")
    seq = last.select(
        "plate", "data_registro", "run_date",
        F.lag("run_date").over(w).alias("previous_run"),
        F.lag("w.km_total").over(w).alias("km_before"),
        F.col("w.km_total").alias("km_after"),
        F.lag("w.consumo_total").over(w).alias("fuel_before"),
        F.col("w.consumo_total").alias("fuel_after"),
    )
    changed = ~F.col("km_before").eqNullSafe(F.col("km_after")) | ~F.col("fuel_before").eqNullSafe(F.col("fuel_after"))
    return seq.where(F.col("previous_run").isNotNull() & changed).select(
        "plate", "data_registro", "run_date", "previous_run", "km_before", "km_after", "fuel_before", "fuel_after"
    )


def rescaled(records: DataFrame, threshold: float = 100000.0) -> DataFrame:
    """Records whose distance was divided as metres, and metre readings left unscaled at or below the threshold."""
    raw = F.col("raw_km")
    above = ~F.isnan(raw) & (raw > threshold)
    metres_below = (F.col("km_alias") == "distance") & (raw <= threshold)
    return records.where(above | metres_below).select(
        "attempt_id", "position", "plate", "data_registro",
        F.col("raw_km"), "km_total", above.alias("rescaled"),
    )


def readable_records(parsed: DataFrame) -> DataFrame:
    """Every record of every distinct readable attempt (200, object body, array of objects).

    The readable test is applied after the de-duplication: a filter there
    cannot be pushed below the projection that reads the records, which would
    make Spark read every body twice.
    """
    att = parsed.select(*ATTEMPT_KEYS, "readable", "records").dropDuplicates(["attempt_id"])
    return explode_records(att.where(F.col("readable")).drop("readable"))


def date_parse_audit(parsed: DataFrame) -> DataFrame:
    """How each dated record's date text reads: raw text and day (NULL when not a day)."""
    recs = readable_records(parsed).where(F.col("dated"))
    return recs.select("attempt_id", F.col("position").cast("int").alias("position"), "raw_date", "day")


def bad_fields(parsed: DataFrame) -> DataFrame:
    """One row per (record, field) that a dated record cannot have read: the quarantine."""
    recs = readable_records(parsed).where(F.col("bad"))
    return recs.select(
        "attempt_id", "run_date", "plate", F.col("position").cast("int").alias("position"),
        F.explode("problems").alias("p"),
    ).select("attempt_id", "run_date", "plate", "position", *[F.col(f"p.{c}").alias(c) for c in PROBLEM_FIELDS])
