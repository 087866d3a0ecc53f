"""Daily rows, last-write-wins and the history merge against an independent pandas build."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from fleetsync.plans import roster_jobs, sync_jobs, telemetry_jobs
from fleetsync.schemas import DAILY_FACT_COLUMNS, REFRESHED_COLUMNS
from tests import model
from tests.conftest import Expected, assert_same, duck
from tests.test_attempts import _fix, landed

HISTORY_SCHEMA = ", ".join(
    f"{c} {t}" for c, t in zip(DAILY_FACT_COLUMNS, ["string", "int", "int", "date", "string", "string", "string",
                                                    "string", "string", "string"] + ["double"] * 6))


def expected_daily(tables: str, run_date: dt.date) -> pd.DataFrame:
    """Daily rows of one run built from the model's records and the roster SQL."""
    cutoff = (run_date - dt.timedelta(days=1)).isoformat()
    roster = duck(tables).execute(roster_jobs.roster_sql(cutoff)).df()
    attempts = [a for a in map(_fix, landed(tables)) if a["run_date"] == run_date]
    recs = pd.DataFrame(model.normalize(attempts))
    if recs.empty:
        return pd.DataFrame(columns=[*DAILY_FACT_COLUMNS, "position"])
    j = recs.merge(roster, on="plate")
    active = ((j.km_total > 0) & j.km_total.notna()) | ((j.consumo_total > 0) & j.consumo_total.notna())
    j = j[active]
    return pd.DataFrame({
        "origem": "TELEMETRY", "ano": [d.year for d in j.data_registro], "mes": [d.month for d in j.data_registro],
        "data_registro": j.data_registro, "frota": j.modality, "placa": j.plate, "marca": j.brand,
        "modelo": j.model, "tracao": j.traction, "grupo_veiculos": j.group_name, "nota_geral": j.nota_geral,
        "km_total": j.km_total, "velocidade_media": j.velocidade_media, "consumo_total": j.consumo_total,
        "media_computador_bordo": j.media_computador_bordo, "odometro": j.odometro, "position": j.position,
    })


def expected_lww(daily: pd.DataFrame) -> pd.DataFrame:
    return daily.sort_values("position").groupby(["placa", "data_registro"], as_index=False).last()


def row_upsert(target_rows: list[dict], updates: pd.DataFrame) -> Expected:
    """The upsert applied row by row to plain dicts (NULLs stay None)."""
    t = {(r["placa"], r["data_registro"]): dict(r) for r in target_rows}
    for row in updates.to_dict("records"):
        key = (row["placa"], row["data_registro"])
        if key in t:
            for c in REFRESHED_COLUMNS:
                t[key][c] = row[c]
        else:
            t[key] = {c: row[c] for c in DAILY_FACT_COLUMNS}
    return Expected(DAILY_FACT_COLUMNS, [tuple(r[c] for c in DAILY_FACT_COLUMNS) for r in t.values()])


RUN = dt.date(2024, 2, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_telemetry_and_last_write_wins(spark, request, folder):
    tables = request.getfixturevalue(folder)
    daily = expected_daily(tables, RUN)
    assert_same(telemetry_jobs.daily_telemetry(spark, tables), daily[list(DAILY_FACT_COLUMNS)])
    assert_same(telemetry_jobs.last_write_wins(spark, tables), expected_lww(daily)[list(DAILY_FACT_COLUMNS)])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sync_month_to_date(spark, request, folder):
    tables = request.getfixturevalue(folder)
    target = [r.asDict() for r in sync_jobs.history_of(spark, tables).collect()]
    expected = row_upsert(target, expected_lww(expected_daily(tables, RUN)))
    assert_same(sync_jobs.sync_month_to_date(spark, tables), expected)


def history_rows(spark, rows):
    full = [("TELEMETRY", d.year, d.month, d, "FROTA", p, b, "M", "NÃO INFORMADO", g, 1.0, km, 50.0, 10.0, 2.0, 9.0)
            for p, d, b, g, km in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)
