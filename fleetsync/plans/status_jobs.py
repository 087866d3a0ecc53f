"""Status-log jobs: validity intervals, trips, status of stored days and flapping trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsync.operators import status as S
from fleetsync.plans import defaults as D
from fleetsync.sources.tables import load_registry, table


def status_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Each log row's validity interval, up to the plate's next row; the last row is current."""
    reg = load_registry(spark, tables)
    return S.status_intervals(reg.status_history, reg.status)


def trip_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Trips from each on-trip status row to the plate's next row, with their length in minutes."""
    reg = load_registry(spark, tables)
    return S.trips(S.status_intervals(reg.status_history, reg.status))


def status_hours_by_month(spark: SparkSession, tables: str, *, until: str = D.STATUS_END) -> DataFrame:
    """Hours each vehicle spent in each status per calendar month, for availability and workshop downtime."""
    reg = load_registry(spark, tables)
    return S.hours_by_month(S.status_intervals(reg.status_history, reg.status), until)


def status_as_of_day(spark: SparkSession, tables: str) -> DataFrame:
    """The vehicle's known status at the end of every stored telemetry day."""
    reg = load_registry(spark, tables)
    days = table(spark, tables, "telemetry_history").select("placa", "data_registro")
    return S.status_at_day_end(days, reg.status_history, reg.status)


def busiest_status_days(spark: SparkSession, tables: str, *, top: int = 20) -> DataFrame:
    """The plate-days with the most status rows: flapping trackers and bulk imports."""
    return S.busiest_days(table(spark, tables, "status_history"), top)


STATUS_INTERVALS_SQL = """
SELECT history_id, plate, status_id, status, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current
FROM (SELECT h.*, s.status FROM status_history h LEFT JOIN fleet_status s USING (status_id)
      WHERE h.plate IS NOT NULL AND h.changed_at IS NOT NULL)
WINDOW w AS (PARTITION BY plate ORDER BY changed_at, history_id)
"""

TRIP_SESSIONS_SQL = f"""
SELECT history_id, plate, valid_from AS started_at, valid_to AS ended_at,
       date_diff('microsecond', valid_from, valid_to) / 60000000.0 AS minutes
FROM ({STATUS_INTERVALS_SQL}) WHERE status = 'Ativo em viagem'
"""

STATUS_HOURS_BY_MONTH_SQL = f"""
WITH i AS (SELECT plate, status, valid_from, least(coalesce(valid_to, TIMESTAMP '{D.STATUS_END}'), TIMESTAMP '{D.STATUS_END}') AS until
           FROM ({STATUS_INTERVALS_SQL})),
     m AS (SELECT CAST(d AS DATE) AS month, d AS first, d + INTERVAL 1 MONTH AS next
           FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '{D.STATUS_END}', INTERVAL 1 MONTH) t(d))
SELECT plate, month, status, sum(date_diff('microsecond', greatest(valid_from, first), least(until, next))) / 3600000000.0 AS hours
FROM i JOIN m ON valid_from < next AND until > first WHERE valid_from < until GROUP BY ALL
"""

STATUS_AS_OF_DAY_SQL = """
SELECT t.placa, t.data_registro, s.status_id, s.status
FROM telemetry_history t
LEFT JOIN LATERAL (
  SELECT h.status_id, f.status FROM status_history h JOIN fleet_status f USING (status_id)
  WHERE h.plate = t.placa AND h.changed_at IS NOT NULL AND CAST(h.changed_at AS DATE) <= t.data_registro
  ORDER BY h.changed_at DESC, h.history_id DESC LIMIT 1
) s ON true
"""

BUSIEST_STATUS_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, plate, day) AS INTEGER) AS rank, plate, day, n_rows, statuses
FROM (SELECT plate, CAST(changed_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT status_id) AS statuses
      FROM status_history WHERE plate IS NOT NULL AND changed_at IS NOT NULL GROUP BY 1, 2)
ORDER BY n_rows DESC, plate, day LIMIT 20
"""
