"""A row-at-a-time Python model of the attempt and record rules, used only to check the Spark jobs.

It reads bodies with the standard json module and applies the documented
rules literally: Python truthiness for alias choice, float() for numbers,
strptime for days. It is slow and single-threaded on purpose; tests run it on
small tables and compare its answers with the distributed jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ENVELOPE = ("records", "data")
DATE_KEYS = ("date", "startDate", "period", "data")
METRICS = {
    "km_total": ("totalMileage", "mileage", "distance", "kmTotal"),
    "consumo_total": ("totalConsumption", "consumption", "fuelConsumption"),
    "nota_geral": ("generalScore", "score"),
    "velocidade_media": ("averageSpeed", "avgSpeed"),
    "media_computador_bordo": ("boardComputerAverage", "averageConsumption"),
    "odometro": ("odometer", "endOdometer"),
}
NUMBER = re.compile(r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$")


class Bad(Exception):
    """A record field that cannot be read."""


def first_truthy(obj: dict, keys):
    for k in keys:
        v = obj.get(k)
        if v:
            return k, v
    return None, None


def to_number(v) -> float:
    if v is None:
        return 0.0
    if isinstance(v, bool):
        return 1.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        if not NUMBER.match(s):
            raise Bad(v)
        return float(s)
    raise Bad(v)


def to_day(text: str) -> dt.date:
    head = text[:10]
    if not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", head):
        raise Bad(text)
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").date()
    except ValueError as e:
        raise Bad(text) from e


def as_text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def read_record(rec: dict):
    """(day, metrics dict, km_alias, raw_km) of a dated record, or None when undated; raises Bad."""
    _, date_v = first_truthy(rec, DATE_KEYS)
    if date_v is None:
        return None
    day = to_day(as_text(date_v))
    out, km_alias, raw_km = {}, None, None
    for col, keys in METRICS.items():
        k, v = first_truthy(rec, keys)
        x = to_number(v)
        if col == "km_total":
            km_alias, raw_km = k, x
            if not math.isnan(x) and x > 100000:
                x = x / 1000.0
        out[col] = x
    return day, out, km_alias, raw_km


def classify(http_status, body, lenient: bool = False):
    """(outcome, records list or None) of one attempt."""
    if http_status is None:
        return "failed", None
    if http_status != 200:
        return "http_error", None
    try:
        j = json.loads(body) if body is not None else None
    except ValueError:
        return "failed", None
    if lenient and isinstance(j, list):
        recs = j
    elif isinstance(j, dict):
        recs = j.get("records") or j.get("data")
    else:
        return "failed", None
    if not recs:
        return "empty", None
    if not isinstance(recs, list) or not all(isinstance(r, dict) for r in recs):
        return "failed", None
    if not lenient:
        for r in recs:
            try:
                read_record(r)
            except Bad:
                return "failed", None
    return "ok", recs


def normalize(attempts):
    """Day rows of accepted ok attempts. ``attempts`` is an iterable of dicts with the table's columns."""
    seen = {}
    for a in attempts:
        seen[a["attempt_id"]] = a
    by_plate = {}
    for a in seen.values():
        by_plate.setdefault((a["run_date"], a["plate"]), []).append(a)
    rows = []
    for (run_date, plate), atts in by_plate.items():
        for a in sorted(atts, key=lambda x: (x["attempt"], x["attempt_id"])):
            if not 1 <= a["attempt"] <= 3:
                continue
            outcome, recs = classify(a["http_status"], a["body"])
            if outcome == "empty":
                break
            if outcome == "ok":
                for pos, r in enumerate(recs):
                    got = read_record(r)
                    if got is None:
                        continue
                    day, metrics, _, _ = got
                    rows.append({"run_date": run_date, "plate": plate, "attempt_id": a["attempt_id"],
                                 "position": pos, "data_registro": day, **metrics})
                break
    return rows


def accepted(attempts, lenient: bool = False):
    """Per (run_date, plate): (result, accepted attempt dict or None, attempts_made, outcomes by attempt_id)."""
    seen = {}
    for a in attempts:
        seen[a["attempt_id"]] = a
    pairs = {}
    for a in seen.values():
        pairs.setdefault((a["run_date"], a["plate"]), []).append(a)
    out = {}
    for key, atts in pairs.items():
        result, chosen = "exhausted", None
        made = len({a["attempt"] for a in atts if 1 <= a["attempt"] <= 3})
        for a in sorted(atts, key=lambda x: (x["attempt"], x["attempt_id"])):
            if not 1 <= a["attempt"] <= 3:
                continue
            outcome, recs = classify(a["http_status"], a["body"], lenient)
            if outcome in ("ok", "empty"):
                result, chosen = outcome, dict(a, records=recs)
                break
        out[key] = (result, chosen, made)
    return out


def records_of(attempts, lenient: bool = False):
    """Dated records of accepted ok attempts with run_date, plate, attempt_id, position, day, metrics, km alias."""
    rows = []
    for (run_date, plate), (result, chosen, _) in accepted(attempts, lenient).items():
        if result != "ok":
            continue
        for pos, r in enumerate(chosen["records"]):
            try:
                got = read_record(r)
            except Bad:
                if lenient:
                    continue
                raise
            if got is None:
                continue
            day, metrics, km_alias, raw_km = got
            rows.append({"run_date": run_date, "plate": plate, "attempt_id": chosen["attempt_id"], "position": pos,
                         "data_registro": day, **metrics, "km_alias": km_alias, "raw_km": raw_km})
    return rows


def problems(rec: dict):
    """(field, alias, raw_value) of every unreadable field of a dated record."""
    _, date_v = first_truthy(rec, DATE_KEYS)
    if date_v is None:
        return []
    found = []
    k, _ = first_truthy(rec, DATE_KEYS)
    try:
        to_day(as_text(date_v))
    except Bad:
        found.append(("date", k, as_text(date_v)))
    for col, keys in METRICS.items():
        k, v = first_truthy(rec, keys)
        try:
            to_number(v)
        except Bad:
            found.append((col, k, as_text(v)))
    return found
