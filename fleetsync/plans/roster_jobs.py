"""Roster and registry jobs: who is active at a cutoff, why others are not, and registry hygiene."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.calendar import cutoff_bound, window_of
from fleetsync.operators import roster as R
from fleetsync.plans import defaults as D
from fleetsync.schemas import GROUP_BY, OWN_FLEET, REGISTRY_TABLES, TRAILER_TERMS
from fleetsync.session import work_folder
from fleetsync.sources.tables import load_registry, table


def active_roster(spark: SparkSession, tables: str, *, cutoff: str = D.CUTOFF) -> DataFrame:
    """Own-fleet, non-trailer vehicles whose latest status at the cutoff contains ATIVO, one row per plate."""
    return R.active_roster(load_registry(spark, tables), cutoff)


def active_roster_strict(spark: SparkSession, tables: str, *, cutoff: str = D.CUTOFF) -> DataFrame:
    """The active roster with ATIVO required as a whole word, so INATIVO and DESATIVADO fail."""
    return R.active_roster(load_registry(spark, tables), cutoff, match="word")


def latest_status_as_of(spark: SparkSession, tables: str, *, cutoff: str = D.CUTOFF) -> DataFrame:
    """Each plate's latest known status at the cutoff, from the status log alone."""
    reg = load_registry(spark, tables)
    return R.latest_status(reg.status_history, reg.status, cutoff).select(
        "plate", "history_id", "status_id", "status", "changed_at"
    )


def status_ties_at_cutoff(spark: SparkSession, tables: str, *, cutoff: str = D.CUTOFF) -> DataFrame:
    """Plates whose latest status at the cutoff is decided only by the history-id tie-break."""
    from fleetsync.operators.status import ties_at_cutoff

    reg = load_registry(spark, tables)
    known = R.known_status_rows(reg.status_history.where(F.col("changed_at") <= cutoff_bound(cutoff)), reg.status)
    return ties_at_cutoff(known)


def request_plan(spark: SparkSession, tables: str, *, run_date: str = D.RUN_DATE) -> DataFrame:
    """The API requests a run makes: one per active plate (untrimmed) with the month-to-date bounds."""
    start, end = window_of(run_date)
    return R.active_roster(load_registry(spark, tables), end).select(
        "plate",
        F.lit(f"{start.isoformat()} 00:00:00").alias("start_ts"),
        F.lit(f"{end.isoformat()} 23:59:59").alias("end_ts"),
        F.lit(GROUP_BY).alias("group_by"),
    )


def roster_by_day(spark: SparkSession, tables: str, *, first: str = D.FIRST_DAY, last: str = D.LAST_DAY) -> DataFrame:
    """Active roster membership for every cutoff day from ``first`` to ``last``."""
    r = R.active_roster_by_day(load_registry(spark, tables), first, last)
    return r.select("day", "plate", "status", "changed_at")


def roster_changes(spark: SparkSession, tables: str, *, before: str = D.CUTOFF,
                   after: str = D.NEXT_MONTH_END) -> DataFrame:
    """Plates that joined or left the active roster between two cutoffs, with the status at each."""
    reg = load_registry(spark, tables)
    days = R.roster_candidates_by_day(reg, before, after).where(F.col("day").isin(F.lit(before).cast("date"),
                                                                                   F.lit(after).cast("date")))
    flagged = days.select("plate", "day", "status", R.active_test().alias("active"))
    g = flagged.groupBy("plate").agg(
        F.max(F.when(F.col("day") == F.lit(before).cast("date"), F.struct("status", "active"))).alias("b"),
        F.max(F.when(F.col("day") == F.lit(after).cast("date"), F.struct("status", "active"))).alias("a"),
    )
    was = F.coalesce(F.col("b.active"), F.lit(False))
    now = F.coalesce(F.col("a.active"), F.lit(False))
    return g.where(was != now).select(
        "plate",
        F.when(now, "joined").otherwise("left").alias("change"),
        F.col("b.status").alias("status_before"),
        F.col("a.status").alias("status_after"),
    )


def roster_exclusions(spark: SparkSession, tables: str, *, cutoff: str = D.CUTOFF,
                      trailer_terms: Sequence[str] = TRAILER_TERMS, modality_value: str = OWN_FLEET) -> DataFrame:
    """Why each registered vehicle is missing from the active roster: the first reason that applies."""
    reg = load_registry(spark, tables)
    roster = R.active_roster(reg, cutoff).select("plate")
    v = reg.vehicle.join(roster, "plate", "left_anti")
    v = v.join(reg.brand.select("brand_id", F.lit(True).alias("_brand")), "brand_id", "left")
    v = v.join(reg.model.select("model_id", F.lit(True).alias("_model")), "model_id", "left")
    v = v.join(reg.body_type.select("body_type_id", "group_id", F.lit(True).alias("_body")), "body_type_id", "left")
    v = v.join(reg.group.select("group_id", "group_name", F.lit(True).alias("_group")), "group_id", "left")
    modality = reg.modality.where(F.col("plate").isNotNull()).groupBy("plate").agg(
        F.lit(True).alias("_modality"),
        F.max(F.col("modality") == F.lit(modality_value)).alias("_own"),
    )
    v = v.join(modality, "plate", "left")
    history = R.known_status_rows(reg.status_history.where(F.col("changed_at") <= cutoff_bound(cutoff)), reg.status)
    v = v.join(history.select("plate").distinct().withColumn("_history", F.lit(True)), "plate", "left")
    reason = (
        F.when(~R.nonblank("plate"), "blank_plate")
        .when(F.col("_brand").isNull(), "no_brand")
        .when(F.col("_model").isNull(), "no_model")
        .when(F.col("_body").isNull(), "no_body_type")
        .when(F.col("_group").isNull(), "no_group")
        .when(~R.free_of("group_name", trailer_terms), "trailer")
        .when(F.col("_modality").isNull(), "no_modality")
        .when(~F.coalesce(F.col("_own"), F.lit(False)), "not_own_fleet")
        .when(F.col("_history").isNull(), "no_history")
        .otherwise("not_active")
    )
    return v.select("vehicle_id", "plate", reason.alias("reason"))


def registry_snapshot(spark: SparkSession, tables: str, *, out: str | None = None) -> DataFrame:
    """Snapshot the eight registry tables (declared schemas) and report the rows written for each."""
    folder = out or work_folder(spark, "registry_snapshot")
    counts = []
    for name in REGISTRY_TABLES:
        path = f"{folder}/{name}"
        table(spark, tables, name).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"), F.lit(1).alias("_one")))
    u = counts[0]
    for c in counts[1:]:
        u = u.unionByName(c)
    return u.groupBy("table_name").agg(F.count("_one").alias("n_rows"))


def registry_duplicate_plates(spark: SparkSession, tables: str) -> DataFrame:
    """Plates registered more than once, or with more than one current-modality row."""
    reg = load_registry(spark, tables)
    vehicles = reg.vehicle.where(F.col("plate").isNotNull()).groupBy("plate").agg(F.count("*").alias("vehicle_rows"))
    modality = reg.modality.where(F.col("plate").isNotNull()).groupBy("plate").agg(
        F.count("*").alias("modality_rows"), F.sort_array(F.collect_set("modality")).alias("modalities")
    )
    j = vehicles.join(modality, "plate", "full_outer")
    out = j.select(
        "plate",
        F.coalesce("vehicle_rows", F.lit(0)).alias("vehicle_rows"),
        F.coalesce("modality_rows", F.lit(0)).alias("modality_rows"),
        F.coalesce("modalities", F.array().cast("array<string>")).alias("modalities"),
    )
    return out.where((F.col("vehicle_rows") > 1) | (F.col("modality_rows") > 1))


def plate_spelling_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Plates written more than one way across registry, log, attempts and history.

    The canonical form is upper case without spaces or hyphens.
    """
    sources = {
        "fleet_vehicle": ("fleet_vehicle", "plate"),
        "fleet_modality": ("fleet_modality", "plate"),
        "status_history": ("status_history", "plate"),
        "stats_attempts": ("stats_attempts", "plate"),
        "telemetry_history": ("telemetry_history", "placa"),
    }
    parts = [
        table(spark, tables, name).select(F.col(col).alias("raw"), F.lit(label).alias("table"))
        .where(F.col("raw").isNotNull()).distinct()
        for label, (name, col) in sources.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.withColumn("canonical", F.upper(F.regexp_replace("raw", "[ -]", ""))).where(F.col("canonical") != "")
    g = u.groupBy("canonical").agg(
        F.sort_array(F.collect_set("raw")).alias("spellings"), F.sort_array(F.collect_set("table")).alias("tables")
    )
    return g.where(F.size("spellings") > 1)


def roster_sql(cutoff: str = D.CUTOFF, active: str = "upper(status) LIKE '%ATIVO%'") -> str:
    """Reference SQL of the active roster at a cutoff, over views named like the tables."""
    return f"""
SELECT plate, brand, model, modality, group_name, status, changed_at, 'NÃO INFORMADO' AS traction FROM (
  SELECT v.plate, b.brand, m.model, mo.modality, g.group_name, s.status, h.changed_at,
         row_number() OVER (PARTITION BY v.plate
                            ORDER BY h.changed_at DESC, h.history_id DESC, v.vehicle_id DESC) AS rn
  FROM fleet_vehicle v
  JOIN fleet_brand b ON b.brand_id = v.brand_id
  JOIN fleet_model m ON m.model_id = v.model_id
  JOIN fleet_modality mo ON mo.plate = v.plate
  JOIN fleet_body_type bt ON bt.body_type_id = v.body_type_id
  JOIN fleet_group g ON g.group_id = bt.group_id
  JOIN status_history h ON h.plate = v.plate
  JOIN fleet_status s ON s.status_id = h.status_id
  WHERE mo.modality = 'FROTA' AND v.plate IS NOT NULL AND trim(v.plate) <> ''
    AND g.group_name IS NOT NULL AND g.group_name NOT LIKE '%SEMI REBOQUE%'
    AND g.group_name NOT LIKE '%SEMI-REBOQUE%' AND g.group_name NOT LIKE '%REBOQUE%'
    AND h.changed_at IS NOT NULL AND h.changed_at <= TIMESTAMP '{cutoff} 23:59:59'
) WHERE rn = 1 AND coalesce({active}, false)
"""


ACTIVE_ROSTER_SQL = roster_sql()

ACTIVE_ROSTER_STRICT_SQL = roster_sql(active="regexp_matches(upper(status), '(^|[^[:alpha:]])ATIVO([^[:alpha:]]|$)')")

LATEST_STATUS_AS_OF_SQL = f"""
SELECT plate, history_id, status_id, status, changed_at FROM (
  SELECT h.plate, h.history_id, h.status_id, s.status, h.changed_at,
         row_number() OVER (PARTITION BY h.plate ORDER BY h.changed_at DESC, h.history_id DESC) AS rn
  FROM status_history h JOIN fleet_status s ON s.status_id = h.status_id
  WHERE h.plate IS NOT NULL AND h.changed_at IS NOT NULL AND h.changed_at <= TIMESTAMP '{D.CUTOFF} 23:59:59'
) WHERE rn = 1
"""

STATUS_TIES_AT_CUTOFF_SQL = f"""
WITH k AS (
  SELECT h.plate, h.history_id, s.status, h.changed_at
  FROM status_history h JOIN fleet_status s ON s.status_id = h.status_id
  WHERE h.plate IS NOT NULL AND h.changed_at IS NOT NULL AND h.changed_at <= TIMESTAMP '{D.CUTOFF} 23:59:59'
), last AS (SELECT plate, max(changed_at) AS changed_at FROM k GROUP BY plate)
SELECT k.plate, k.changed_at, CAST(count(*) AS INTEGER) AS tied_rows, max(k.history_id) AS winning_history_id,
       coalesce(list_sort(list_distinct(list(k.status) FILTER (WHERE k.status IS NOT NULL))), []) AS statuses
FROM k JOIN last USING (plate, changed_at) GROUP BY k.plate, k.changed_at HAVING count(*) > 1
"""

REQUEST_PLAN_SQL = f"""
SELECT plate, '2024-01-01 00:00:00' AS start_ts, '{D.CUTOFF} 23:59:59' AS end_ts, 'DAY' AS group_by
FROM ({ACTIVE_ROSTER_SQL})
"""

REGISTRY_DUPLICATE_PLATES_SQL = """
WITH v AS (SELECT plate, count(*) AS n FROM fleet_vehicle WHERE plate IS NOT NULL GROUP BY plate),
     m AS (SELECT plate, count(*) AS n,
                  coalesce(list_sort(list_distinct(list(modality) FILTER (WHERE modality IS NOT NULL))), []) AS mods
           FROM fleet_modality WHERE plate IS NOT NULL GROUP BY plate)
SELECT coalesce(v.plate, m.plate) AS plate, coalesce(v.n, 0) AS vehicle_rows, coalesce(m.n, 0) AS modality_rows,
       coalesce(m.mods, []) AS modalities
FROM v FULL OUTER JOIN m ON v.plate = m.plate
WHERE coalesce(v.n, 0) > 1 OR coalesce(m.n, 0) > 1
"""

PLATE_SPELLING_CONFLICTS_SQL = """
WITH raw AS (
  SELECT plate AS raw, 'fleet_vehicle' AS tbl FROM fleet_vehicle
  UNION ALL SELECT plate, 'fleet_modality' FROM fleet_modality
  UNION ALL SELECT plate, 'status_history' FROM status_history
  UNION ALL SELECT plate, 'stats_attempts' FROM stats_attempts
  UNION ALL SELECT placa, 'telemetry_history' FROM telemetry_history
), c AS (SELECT DISTINCT raw, tbl, upper(replace(replace(raw, ' ', ''), '-', '')) AS canonical
         FROM raw WHERE raw IS NOT NULL)
SELECT canonical, list_sort(list_distinct(list(raw))) AS spellings, list_sort(list_distinct(list(tbl))) AS tables
FROM c WHERE canonical <> '' GROUP BY canonical HAVING count(DISTINCT raw) > 1
"""

def _candidates_sql(cutoff: str) -> str:
    return roster_sql(cutoff, active="true").replace("'NÃO INFORMADO' AS traction", "'NÃO INFORMADO' AS traction, "
                                                     "coalesce(upper(status) LIKE '%ATIVO%', false) AS active")


ROSTER_CHANGES_SQL = f"""
WITH b AS ({_candidates_sql(D.CUTOFF)}), a AS ({_candidates_sql(D.NEXT_MONTH_END)})
SELECT coalesce(b.plate, a.plate) AS plate,
       CASE WHEN coalesce(a.active, false) THEN 'joined' ELSE 'left' END AS change,
       b.status AS status_before, a.status AS status_after
FROM b FULL OUTER JOIN a ON b.plate = a.plate
WHERE coalesce(b.active, false) <> coalesce(a.active, false)
"""

ROSTER_EXCLUSIONS_SQL = f"""
WITH roster AS (SELECT plate FROM ({ACTIVE_ROSTER_SQL})),
     m AS (SELECT plate, bool_or(modality = 'FROTA') AS own FROM fleet_modality WHERE plate IS NOT NULL GROUP BY plate),
     h AS (SELECT DISTINCT h.plate FROM status_history h JOIN fleet_status s USING (status_id)
           WHERE h.changed_at IS NOT NULL AND h.changed_at <= TIMESTAMP '{D.CUTOFF} 23:59:59')
SELECT v.vehicle_id, v.plate,
  CASE WHEN v.plate IS NULL OR trim(v.plate) = '' THEN 'blank_plate'
       WHEN b.brand_id IS NULL THEN 'no_brand'
       WHEN mo.model_id IS NULL THEN 'no_model'
       WHEN bt.body_type_id IS NULL THEN 'no_body_type'
       WHEN g.group_id IS NULL THEN 'no_group'
       WHEN g.group_name IS NULL OR g.group_name LIKE '%REBOQUE%' THEN 'trailer'
       WHEN m.plate IS NULL THEN 'no_modality'
       WHEN NOT coalesce(m.own, false) THEN 'not_own_fleet'
       WHEN h.plate IS NULL THEN 'no_history'
       ELSE 'not_active' END AS reason
FROM fleet_vehicle v
LEFT JOIN fleet_brand b ON b.brand_id = v.brand_id
LEFT JOIN fleet_model mo ON mo.model_id = v.model_id
LEFT JOIN fleet_body_type bt ON bt.body_type_id = v.body_type_id
LEFT JOIN fleet_group g ON g.group_id = bt.group_id
LEFT JOIN m ON m.plate = v.plate
LEFT JOIN h ON h.plate = v.plate
WHERE v.plate IS NULL OR v.plate NOT IN (SELECT plate FROM roster)
"""

REGISTRY_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in REGISTRY_TABLES)

ROSTER_BY_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '{D.FIRST_DAY}', DATE '{D.LAST_DAY}' + INTERVAL 1 DAY,
                                                        INTERVAL 1 DAY) t(d)),
     base AS (
  SELECT v.plate, v.vehicle_id, h.history_id, h.changed_at, s.status
  FROM fleet_vehicle v
  JOIN fleet_brand b ON b.brand_id = v.brand_id
  JOIN fleet_model m ON m.model_id = v.model_id
  JOIN fleet_modality mo ON mo.plate = v.plate
  JOIN fleet_body_type bt ON bt.body_type_id = v.body_type_id
  JOIN fleet_group g ON g.group_id = bt.group_id
  JOIN status_history h ON h.plate = v.plate
  JOIN fleet_status s ON s.status_id = h.status_id
  WHERE mo.modality = 'FROTA' AND v.plate IS NOT NULL AND trim(v.plate) <> ''
    AND g.group_name IS NOT NULL AND g.group_name NOT LIKE '%REBOQUE%' AND h.changed_at IS NOT NULL)
SELECT day, plate, status, changed_at FROM (
  SELECT d.day, base.plate, base.status, base.changed_at,
         row_number() OVER (PARTITION BY d.day, base.plate
                            ORDER BY base.changed_at DESC, base.history_id DESC, base.vehicle_id DESC) AS rn
  FROM days d JOIN base ON base.changed_at <= d.day + INTERVAL 86399 SECOND
) WHERE rn = 1 AND coalesce(upper(status) LIKE '%ATIVO%', false)
"""
