"""The distance forecast beats each vehicle's flat mean and learns from the past alone."""

from __future__ import annotations

import datetime as dt
import math
from statistics import fmean, median

from pyspark.sql import functions as F

from fleetsync.operators.history import forecast_distance
from fleetsync.plans import defaults, history_reports

KNOWN = dt.date.fromisoformat(defaults.LAST_KNOWN_DAY)


def test_forecast_is_the_weekday_median_and_beats_a_flat_one(spark, sf001):
    history = history_reports.repair_distance_units(spark, sf001)
    stored = {}
    for r in history.select("placa", "data_registro", "km_total").collect():
        km = r.km_total if r.km_total is not None and math.isfinite(r.km_total) else 0.0
        stored.setdefault(r.placa, {})[r.data_registro] = max(km, 0.0)
    rows = forecast_distance(history, defaults.LAST_KNOWN_DAY).collect()
    active = {p for p, days in stored.items() if any(KNOWN - dt.timedelta(30) < d <= KNOWN for d in days)}
    assert {r.placa for r in rows} == active and len(rows) == 31 * len(active)
    error, flat = 0.0, 0.0
    for r in rows:
        days = stored[r.placa]
        lived = [min(days) + dt.timedelta(i) for i in range((KNOWN - min(days)).days + 1)]
        same = [days.get(d, 0.0) for d in lived if d.weekday() == r.day.weekday()]
        assert math.isclose(r.km_forecast, median(same or [days.get(d, 0.0) for d in lived]))
        assert r.km_actual == days.get(r.day, 0.0)
        error += abs(r.km_forecast - r.km_actual)
        flat += abs(fmean(days.get(d, 0.0) for d in lived) - r.km_actual)
    assert error < flat, (error, flat)


def test_later_rows_do_not_change_the_forecast(spark, odd):
    history = history_reports.repair_distance_units(spark, odd)
    past = history.where(F.col("data_registro") <= F.lit(KNOWN))
    with_all, with_past = ({(r.placa, r.day): r.km_forecast for r in forecast_distance(h, defaults.LAST_KNOWN_DAY).collect()} for h in (history, past))
    assert with_all and with_all == with_past
