"""Reports over the consolidated daily history.

Each report is one aggregate or one per-vehicle window over the history; the
history is unique on (placa, data_registro), so a per-vehicle window holds at
most one row per calendar day. Every report has its reference SQL beside it,
written for any engine with standard SQL over a ``telemetry_history`` view.
The SQL tests NaN through the value's text (``'nan'``) rather than ``isnan``,
because some engines turn ``isnan`` next to a range test into Parquet
statistics pruning that lets NaN rows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.functions.parse import positive
from fleetsync.operators.history import forecast_distance, fuel_outliers, mend_metres
from fleetsync.plans import defaults as D
from fleetsync.schemas import METRIC_COLUMNS
from fleetsync.session import work_folder
from fleetsync.sources.tables import table


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "telemetry_history")


def _valid(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c)


def _ratio(num: str, den: str):
    return F.when(F.col(den).isNotNull() & (F.col(den) != 0), F.col(num) / F.col(den))


MONTHLY_VEHICLE_TOTALS_SQL = """
SELECT placa, ano, mes, count(*) AS days, sum(km_total) AS km, sum(consumo_total) AS fuel,
       CASE WHEN sum(consumo_total) IS NULL OR sum(consumo_total) = 0 THEN NULL
            ELSE sum(km_total) / sum(consumo_total) END AS km_per_litre
FROM telemetry_history GROUP BY placa, ano, mes
"""


def monthly_vehicle_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Distance, fuel and km per litre per vehicle and month, values used as stored."""
    g = _history(spark, tables).groupBy("placa", "ano", "mes").agg(
        F.count("*").alias("days"), F.sum("km_total").alias("km"), F.sum("consumo_total").alias("fuel")
    )
    return g.withColumn("km_per_litre", _ratio("km", "fuel"))


FLEET_DAILY_TOTALS_SQL = """
SELECT data_registro, count(DISTINCT placa) AS vehicles, sum(km_total) AS km, sum(consumo_total) AS fuel,
       avg(velocidade_media) FILTER (WHERE velocidade_media IS NOT NULL AND lower(CAST(velocidade_media AS VARCHAR)) NOT LIKE '%nan'
                                     AND velocidade_media > 0) AS avg_speed
FROM telemetry_history GROUP BY data_registro
"""


def fleet_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-fleet vehicles, distance, fuel and mean positive speed per calendar day."""
    return _history(spark, tables).groupBy("data_registro").agg(
        F.count_distinct("placa").alias("vehicles"),
        F.sum("km_total").alias("km"),
        F.sum("consumo_total").alias("fuel"),
        F.avg(F.when(positive(F.col("velocidade_media")), F.col("velocidade_media"))).alias("avg_speed"),
    )


GROUP_MONTH_SUMMARY_SQL = """
SELECT grupo_veiculos, ano, mes, count(DISTINCT placa) AS vehicles, count(*) AS days,
       sum(km_total) AS km, sum(consumo_total) AS fuel,
       avg(nota_geral) FILTER (WHERE nota_geral IS NOT NULL AND lower(CAST(nota_geral AS VARCHAR)) NOT LIKE '%nan') AS mean_score
FROM telemetry_history GROUP BY grupo_veiculos, ano, mes
"""


def group_month_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicles, days, distance, fuel and mean score per vehicle group and month."""
    return _history(spark, tables).groupBy("grupo_veiculos", "ano", "mes").agg(
        F.count_distinct("placa").alias("vehicles"),
        F.count("*").alias("days"),
        F.sum("km_total").alias("km"),
        F.sum("consumo_total").alias("fuel"),
        F.avg(F.when(_valid("nota_geral"), F.col("nota_geral"))).alias("mean_score"),
    )


FUEL_EFFICIENCY_BY_MODEL_SQL = """
SELECT marca, modelo, count(*) AS days, count(DISTINCT placa) AS vehicles, sum(km_total) AS km,
       sum(consumo_total) AS fuel, sum(km_total) / sum(consumo_total) AS km_per_litre
FROM telemetry_history
WHERE km_total > 0 AND consumo_total > 0 AND lower(CAST(km_total AS VARCHAR)) NOT LIKE '%nan' AND lower(CAST(consumo_total AS VARCHAR)) NOT LIKE '%nan'
GROUP BY marca, modelo
"""


def fuel_efficiency_by_model(spark: SparkSession, tables: str) -> DataFrame:
    """Kilometres per litre by brand and model over days with both distance and fuel."""
    h = _history(spark, tables).where(positive(F.col("km_total")) & positive(F.col("consumo_total")))
    g = h.groupBy("marca", "modelo").agg(
        F.count("*").alias("days"),
        F.count_distinct("placa").alias("vehicles"),
        F.sum("km_total").alias("km"),
        F.sum("consumo_total").alias("fuel"),
    )
    return g.withColumn("km_per_litre", F.col("km") / F.col("fuel"))


TOP_VEHICLES_BY_DISTANCE_SQL = """
SELECT ano, mes, rank, placa, km FROM (
  SELECT ano, mes, placa, km,
         CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY km DESC, placa) AS INTEGER) AS rank
  FROM (SELECT ano, mes, placa, sum(km_total) AS km FROM telemetry_history
        WHERE km_total IS NOT NULL AND lower(CAST(km_total AS VARCHAR)) NOT LIKE '%nan' GROUP BY ano, mes, placa)
) WHERE rank <= 10
"""


def top_vehicles_by_distance(spark: SparkSession, tables: str, *, top: int = 10) -> DataFrame:
    """The vehicles with the most distance in each month, ranked; ties by plate."""
    h = _history(spark, tables).where(_valid("km_total"))
    sums = h.groupBy("ano", "mes", "placa").agg(F.sum("km_total").alias("km"))
    w = Window.partitionBy("ano", "mes").orderBy(F.col("km").desc(), F.col("placa"))
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("ano", "mes", "rank", "placa", "km")


ODOMETER_REGRESSIONS_SQL = """
SELECT placa, data_registro, previous_day, odometro, previous_odometro FROM (
  SELECT placa, data_registro, odometro,
         lag(data_registro) OVER (PARTITION BY placa ORDER BY data_registro) AS previous_day,
         lag(odometro) OVER (PARTITION BY placa ORDER BY data_registro) AS previous_odometro
  FROM telemetry_history WHERE odometro IS NOT NULL AND lower(CAST(odometro AS VARCHAR)) NOT LIKE '%nan' AND odometro > 0
) WHERE odometro < previous_odometro
"""


def odometer_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which a vehicle's odometer reads lower than on its previous reading."""
    h = _history(spark, tables).where(positive(F.col("odometro")))
    w = Window.partitionBy("placa").orderBy("data_registro")
    s = h.select(
        "placa", "data_registro", "odometro",
        F.lag("data_registro").over(w).alias("previous_day"),
        F.lag("odometro").over(w).alias("previous_odometro"),
    )
    return s.where(F.col("odometro") < F.col("previous_odometro")).select(
        "placa", "data_registro", "previous_day", "odometro", "previous_odometro"
    )


REPORTING_GAPS_SQL = """
SELECT placa, CAST(data_registro + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(next_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(next_day - data_registro - 1 AS INTEGER) AS days
FROM (SELECT placa, data_registro, lead(data_registro) OVER (PARTITION BY placa ORDER BY data_registro) AS next_day
      FROM (SELECT DISTINCT placa, data_registro FROM telemetry_history))
WHERE next_day - data_registro > 1
"""


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing days strictly inside each vehicle's reporting span."""
    days = _history(spark, tables).select("placa", "data_registro").distinct()
    w = Window.partitionBy("placa").orderBy("data_registro")
    s = days.withColumn("next_day", F.lead("data_registro").over(w))
    gap = F.datediff("next_day", "data_registro") - 1
    return s.where(gap > 0).select(
        "placa",
        F.date_add("data_registro", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"),
        gap.cast("int").alias("days"),
    )


VEHICLE_LAST_SEEN_SQL = """
SELECT placa, min(data_registro) AS first_day, max(data_registro) AS last_day, count(*) AS days,
       first(odometro ORDER BY data_registro DESC) AS last_odometer,
       first(origem ORDER BY data_registro DESC) AS last_origem
FROM telemetry_history GROUP BY placa
"""


def vehicle_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Each vehicle's first and last stored day, with the odometer and source of the last day."""
    g = _history(spark, tables).groupBy("placa").agg(
        F.min("data_registro").alias("first_day"),
        F.count("*").alias("days"),
        F.max(F.struct("data_registro", "odometro", "origem")).alias("last"),
    )
    return g.select(
        "placa", "first_day", F.col("last.data_registro").alias("last_day"), "days",
        F.col("last.odometro").alias("last_odometer"), F.col("last.origem").alias("last_origem"),
    )


def score_quantiles_by_group(spark: SparkSession, tables: str, *, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the overall score per vehicle group.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions; its rank error is at most rows / accuracy.
    """
    h = _history(spark, tables).where(_valid("nota_geral"))
    g = h.groupBy("grupo_veiculos").agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx("nota_geral", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("grupo_veiculos", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_plates_by_month(spark: SparkSession, tables: str, *, rsd: float = 0.005) -> DataFrame:
    """Rows and an estimate of distinct vehicles per month (HyperLogLog++, relative error ~rsd)."""
    return _history(spark, tables).groupBy("ano", "mes").agg(
        F.count("*").alias("n_rows"), F.approx_count_distinct("placa", rsd).alias("plates")
    )


IDLE_FUEL_DAYS_SQL = """
SELECT placa, ano, mes, count(*) FILTER (WHERE idle) AS idle_days,
       sum(consumo_total) FILTER (WHERE idle) AS idle_fuel,
       sum(consumo_total) FILTER (WHERE consumo_total > 0 AND lower(CAST(consumo_total AS VARCHAR)) NOT LIKE '%nan') AS total_fuel,
       sum(consumo_total) FILTER (WHERE idle)
         / sum(consumo_total) FILTER (WHERE consumo_total > 0 AND lower(CAST(consumo_total AS VARCHAR)) NOT LIKE '%nan') AS idle_share
FROM (SELECT *, coalesce(consumo_total > 0 AND lower(CAST(consumo_total AS VARCHAR)) NOT LIKE '%nan' AND km_total = 0, false) AS idle
      FROM telemetry_history)
GROUP BY placa, ano, mes HAVING count(*) FILTER (WHERE idle) > 0
"""


def idle_fuel_days(spark: SparkSession, tables: str) -> DataFrame:
    """Fuel burnt on days without distance per vehicle and month, and its share of all fuel."""
    idle = positive(F.col("consumo_total")) & F.coalesce(F.col("km_total") == 0, F.lit(False))
    g = _history(spark, tables).groupBy("placa", "ano", "mes").agg(
        F.count(F.when(idle, True)).alias("idle_days"),
        F.sum(F.when(idle, F.col("consumo_total"))).alias("idle_fuel"),
        F.sum(F.when(positive(F.col("consumo_total")), F.col("consumo_total"))).alias("total_fuel"),
    )
    return g.where(F.col("idle_days") > 0).withColumn("idle_share", F.col("idle_fuel") / F.col("total_fuel"))


ODOMETER_DISTANCE_MISMATCH_SQL = """
SELECT b.placa, b.data_registro, b.odometro - a.odometro AS delta, b.km_total
FROM telemetry_history a JOIN telemetry_history b
  ON a.placa = b.placa AND b.data_registro = a.data_registro + INTERVAL 1 DAY
WHERE a.odometro > 0 AND lower(CAST(a.odometro AS VARCHAR)) NOT LIKE '%nan' AND b.odometro > 0 AND lower(CAST(b.odometro AS VARCHAR)) NOT LIKE '%nan'
  AND b.km_total IS NOT NULL AND lower(CAST(b.km_total AS VARCHAR)) NOT LIKE '%nan'
  AND abs(b.odometro - a.odometro - b.km_total) > 5 + 0.1 * abs(b.km_total)
"""


def odometer_distance_mismatch(spark: SparkSession, tables: str, *, slack_km: float = 5.0,
                               slack_share: float = 0.1) -> DataFrame:
    """Consecutive days whose odometer advance disagrees with the reported distance."""
    h = _history(spark, tables).where(positive(F.col("odometro")))
    w = Window.partitionBy("placa").orderBy("data_registro")
    s = h.select(
        "placa", "data_registro", "odometro", "km_total",
        F.lag("data_registro").over(w).alias("prev_day"), F.lag("odometro").over(w).alias("prev_odometro"),
    )
    s = s.where((F.col("prev_day") == F.date_sub("data_registro", 1)) & _valid("km_total"))
    delta = F.col("odometro") - F.col("prev_odometro")
    s = s.withColumn("delta", delta)
    off = F.abs(F.col("delta") - F.col("km_total")) > F.lit(slack_km) + F.lit(slack_share) * F.abs(F.col("km_total"))
    return s.where(off).select("placa", "data_registro", "delta", "km_total")


_USABLE_SQL = "{0} > 0 AND {0} < 'infinity'::DOUBLE AND lower(CAST({0} AS VARCHAR)) NOT LIKE '%nan'"

FUEL_ANOMALIES_SQL = f"""
WITH d AS (SELECT placa, data_registro, consumo_total / km_total AS fuel_per_km FROM telemetry_history
           WHERE {_USABLE_SQL.format("km_total")} AND {_USABLE_SQL.format("consumo_total")}),
     b AS (SELECT d.placa, d.data_registro, d.fuel_per_km, median(p.fuel_per_km) AS baseline, CAST(count(*) AS INTEGER) AS baseline_days
           FROM d JOIN d p ON p.placa = d.placa AND d.data_registro - p.data_registro BETWEEN 1 AND 30 GROUP BY ALL)
SELECT *, CASE WHEN fuel_per_km > 2 * baseline THEN 'high' ELSE 'low' END AS direction
FROM b WHERE fuel_per_km > 2 * baseline OR fuel_per_km < baseline / 2
"""


def fuel_anomalies(spark: SparkSession, tables: str, *, days: int = 30, factor: float = 2.0) -> DataFrame:
    """Days whose fuel per km departs from the vehicle's own median of the last ``days`` days by more than ``factor``."""
    return fuel_outliers(_history(spark, tables), days, factor)


REPAIR_DISTANCE_UNITS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN {_USABLE_SQL.format("odometro")} THEN odometro END AS reading FROM telemetry_history),
     a AS (SELECT *, reading - (SELECT max_by(e.reading, e.data_registro) FROM r e WHERE e.placa = r.placa AND e.data_registro < r.data_registro
                                AND e.reading IS NOT NULL) AS advance FROM r)
SELECT origem, ano, mes, data_registro, frota, placa, marca, modelo, tracao, grupo_veiculos, nota_geral,
       CASE WHEN advance > 0 AND km_total > 0 AND lower(CAST(km_total AS VARCHAR)) NOT LIKE '%nan'
                 AND abs(km_total / 1000 - advance) < abs(km_total - advance) THEN km_total / 1000 ELSE km_total END AS km_total,
       velocidade_media, consumo_total, media_computador_bordo, odometro FROM a
"""


def repair_distance_units(spark: SparkSession, tables: str, *, out: str | None = None) -> DataFrame:
    """Write the history with distances left in metres mended by the odometer, and return it from there."""
    folder, history = out or work_folder(spark, "repair_distance_units"), _history(spark, tables)
    mend_metres(history).write.mode("overwrite").parquet(folder)
    return spark.read.schema(history.schema).parquet(folder)


def distance_forecast(spark: SparkSession, tables: str, *, known: str = D.LAST_KNOWN_DAY) -> DataFrame:
    """Expected distance of every vehicle for each day of the coming month, next to what was stored."""
    return forecast_distance(repair_distance_units(spark, tables), known)


HISTORY_INTEGRITY_SQL = """
WITH h AS (SELECT *, count(*) OVER (PARTITION BY placa, data_registro) AS n FROM telemetry_history)
SELECT placa, data_registro, 'ano_mes' AS rule FROM h
  WHERE ano <> year(data_registro) OR mes <> month(data_registro)
UNION ALL SELECT placa, data_registro, 'blank_placa' FROM h WHERE placa IS NULL OR trim(placa) = ''
UNION ALL SELECT placa, data_registro, 'untrimmed_placa' FROM h WHERE placa <> trim(placa)
UNION ALL SELECT placa, data_registro, 'duplicate_key' FROM h WHERE n > 1
UNION ALL SELECT placa, data_registro, 'negative_distance' FROM h WHERE km_total < 0
UNION ALL SELECT placa, data_registro, 'nan_metric' FROM h
  WHERE lower(CAST(nota_geral AS VARCHAR)) LIKE '%nan' OR lower(CAST(km_total AS VARCHAR)) LIKE '%nan' OR lower(CAST(velocidade_media AS VARCHAR)) LIKE '%nan' OR lower(CAST(consumo_total AS VARCHAR)) LIKE '%nan'
     OR lower(CAST(media_computador_bordo AS VARCHAR)) LIKE '%nan' OR lower(CAST(odometro AS VARCHAR)) LIKE '%nan'
"""


def history_integrity(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the history that break its own rules, one row per (row, broken rule).

    Duplicate keys are found with a map-side-combined count per key and a
    semi-join back, so a hot key never lands in one window task.
    """
    h = _history(spark, tables)
    dup_keys = h.groupBy("placa", "data_registro").count().where(F.col("count") > 1).select(
        "placa", "data_registro", F.lit(True).alias("_dup"))
    h = h.join(dup_keys, ["placa", "data_registro"], "left")
    any_nan = F.lit(False)
    for c in METRIC_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    rules = [
        ("ano_mes", (F.col("ano") != F.year("data_registro")) | (F.col("mes") != F.month("data_registro"))),
        ("blank_placa", F.col("placa").isNull() | (F.trim("placa") == "")),
        ("untrimmed_placa", F.col("placa") != F.trim("placa")),
        ("duplicate_key", F.col("_dup").isNotNull()),
        ("negative_distance", F.col("km_total") < 0),
        ("nan_metric", any_nan),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return h.select("placa", "data_registro", F.explode(broken).alias("rule"))
