"""Checks and repairs of the consolidated history against its own past, the API and the roster.

The history holds one row per plate and calendar day, so a window over a plate's days is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.functions.parse import positive
from fleetsync.operators.telemetry import is_active_day
from fleetsync.schemas import DAILY_FACT_COLUMNS


def _usable(c: str) -> Column:
    """Above 0, and neither NULL, NaN nor infinite."""
    return positive(F.col(c)) & (F.col(c) < float("inf"))


def fuel_outliers(history: DataFrame, days: int = 30, factor: float = 2.0) -> DataFrame:
    """Days whose fuel per km is more than ``factor`` times the vehicle's own median, or less than its inverse share.

    The median is exact, over the plate's days with both distance and fuel among the
    ``days`` calendar days before; a day without any is not judged. At most ``days`` values
    are gathered per row, so the exact median needs no approximation.
    """
    rate = F.col("consumo_total") / F.col("km_total")
    rows = history.where(_usable("km_total") & _usable("consumo_total")).select("placa", "data_registro", rate.alias("fuel_per_km"))
    before = Window.partitionBy("placa").orderBy(F.unix_date("data_registro")).rangeBetween(-days, -1)
    rows = rows.withColumn("past", F.array_sort(F.collect_list("fuel_per_km").over(before))).where(F.size("past") > 0)
    n = F.size("past")
    low, high = F.get("past", F.floor((n - 1) / 2).cast("int")), F.get("past", F.floor(n / 2).cast("int"))
    judged = rows.select("placa", "data_registro", "fuel_per_km", ((low + high) / 2).alias("baseline"), n.alias("baseline_days"))
    direction = F.when(F.col("fuel_per_km") > factor * F.col("baseline"), "high").when(F.col("fuel_per_km") < F.col("baseline") / factor, "low")
    return judged.withColumn("direction", direction).where("direction IS NOT NULL")


def mend_metres(history: DataFrame) -> DataFrame:
    """The whole history, with distances left in metres turned into kilometres.

    A day's distance is in metres if a thousandth of it lies strictly closer to the advance
    of the vehicle's odometer since its last earlier reading, however long ago. Only
    ``km_total`` changes; days without a usable reading, an earlier one, an advance or a
    distance above 0 stay as they are.
    """
    reading = F.when(_usable("odometro"), F.col("odometro"))
    earlier = Window.partitionBy("placa").orderBy("data_registro").rowsBetween(Window.unboundedPreceding, -1)
    km, advance = F.col("km_total"), reading - F.last(reading, ignorenulls=True).over(earlier)
    rows = history.withColumn("_advance", advance)
    closer = F.abs(km / 1000 - F.col("_advance")) < F.abs(km - F.col("_advance"))
    mended = F.when((F.col("_advance") > 0) & positive(km) & closer, km / 1000).otherwise(km)
    return rows.withColumn("km_total", mended).select(*DAILY_FACT_COLUMNS)


def last_words(records: DataFrame) -> DataFrame:
    """What the API said last about each plate and day: the latest run's last record."""
    last = F.max(F.struct("run_date", "position", "km_total", "consumo_total")).alias("w")
    return records.groupBy("plate", "data_registro").agg(last).select(
        "plate", "data_registro", "w.run_date", F.col("w.km_total").alias("reported_km"), F.col("w.consumo_total").alias("reported_fuel"))


def unreflected(words: DataFrame, history: DataFrame) -> DataFrame:
    """Last words that the history does not reflect: days never stored (``missing``) or left ``stale``.

    A day without distance and fuel is not missing, but a stored day since corrected to zero
    is stale. NaN equals NaN.
    """
    stored = history.select(F.col("placa").alias("plate"), "data_registro", F.col("km_total").alias("stored_km"),
                            F.col("consumo_total").alias("stored_fuel"), F.lit(True).alias("_stored"))
    same = F.col("reported_km").eqNullSafe(F.col("stored_km")) & F.col("reported_fuel").eqNullSafe(F.col("stored_fuel"))
    issue = F.when(F.col("_stored") & ~same, "stale").when(F.col("_stored").isNull() & is_active_day("reported_km", "reported_fuel"), "missing")
    joined = words.join(stored, ["plate", "data_registro"], "left").withColumn("issue", issue)
    return joined.where("issue IS NOT NULL").select("plate", "data_registro", "issue", "run_date", "reported_km", "reported_fuel", "stored_km", "stored_fuel")


def utilization(rosters: DataFrame, history: DataFrame) -> DataFrame:
    """Per month and vehicle group: available vehicle-days, and how many were driven, idle or silent.

    ``rosters`` holds one row per (day, plate) a vehicle was available, with its group_name;
    it is the grid against which silent days are counted.
    """
    stored = history.select(F.col("placa").alias("plate"), F.col("data_registro").alias("day"), "km_total", F.lit(True).alias("_stored"))
    driven, known = positive(F.col("km_total")), F.col("_stored").isNotNull()
    grid = rosters.select("day", "plate", "group_name").join(stored, ["day", "plate"], "left")
    sums = grid.groupBy(F.trunc("day", "MM").alias("month"), "group_name").agg(
        F.count_distinct("plate").alias("vehicles"), F.count("*").alias("available_days"), F.count_if(driven).alias("driven_days"),
        F.count_if(known & ~driven).alias("idle_days"), F.count_if(~known).alias("silent_days"),
        F.coalesce(F.sum(F.when(driven, F.col("km_total"))), F.lit(0.0)).alias("km"))
    return sums.withColumn("utilization", F.col("driven_days") / F.col("available_days"))


def forecast_distance(history: DataFrame, known: str, days: int = 31, recent: int = 30) -> DataFrame:
    """Expected distance of each vehicle on each of the ``days`` after ``known``: placa, day, km_forecast, km_actual.

    The forecast is the vehicle's median distance on that weekday from its first row to
    ``known``, days without a row or a valid distance counting as 0; where the weekday has not
    come up yet, it is the median over all its days. Later rows only fill ``km_actual``.
    Vehicles without a row in the ``recent`` days ending on ``known`` are left out.
    """
    cut, km = F.lit(known).cast("date"), F.col("km_total")
    daily = history.where("placa IS NOT NULL").groupBy("placa", F.col("data_registro").alias("day")).agg(
        F.max(F.when((km > 0) & (km < float("inf")), km).otherwise(0.0)).alias("km"))
    past = daily.where(F.col("day") <= cut)
    span = past.groupBy("placa").agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("last") > F.date_sub(cut, recent))
    lived = span.select("placa", F.explode(F.sequence("first", cut)).alias("day")).join(past, ["placa", "day"], "left")
    lived = lived.select("placa", F.dayofweek("day").alias("weekday"), F.coalesce("km", F.lit(0.0)).alias("km"))
    usual = lived.groupBy("placa", "weekday").agg(F.median("km").alias("on_weekday"))
    overall = lived.groupBy("placa").agg(F.median("km").alias("on_any"))
    coming = overall.select("*", F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, days))).alias("day"))
    rows = coming.withColumn("weekday", F.dayofweek("day")).join(usual, ["placa", "weekday"], "left").join(daily, ["placa", "day"], "left")
    return rows.select("placa", "day", F.coalesce("on_weekday", "on_any").alias("km_forecast"), F.coalesce("km", F.lit(0.0)).alias("km_actual"))
