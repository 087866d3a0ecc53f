"""The roster family against reference SQL, and the roster rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetsync.operators import roster as R
from fleetsync.plans import attempt_jobs, roster_jobs
from fleetsync.sources.tables import Registry
from tests.conftest import assert_same, duck_rows

SQL_CASES = [
    (roster_jobs.active_roster, roster_jobs.ACTIVE_ROSTER_SQL),
    (roster_jobs.active_roster_strict, roster_jobs.ACTIVE_ROSTER_STRICT_SQL),
    (roster_jobs.latest_status_as_of, roster_jobs.LATEST_STATUS_AS_OF_SQL),
    (roster_jobs.status_ties_at_cutoff, roster_jobs.STATUS_TIES_AT_CUTOFF_SQL),
    (roster_jobs.request_plan, roster_jobs.REQUEST_PLAN_SQL),
    (roster_jobs.registry_duplicate_plates, roster_jobs.REGISTRY_DUPLICATE_PLATES_SQL),
    (roster_jobs.plate_spelling_conflicts, roster_jobs.PLATE_SPELLING_CONFLICTS_SQL),
    (attempt_jobs.requests_outside_roster, attempt_jobs.REQUESTS_OUTSIDE_ROSTER_SQL),
    (roster_jobs.roster_changes, roster_jobs.ROSTER_CHANGES_SQL),
    (roster_jobs.roster_exclusions, roster_jobs.ROSTER_EXCLUSIONS_SQL),
    (roster_jobs.registry_snapshot, roster_jobs.REGISTRY_SNAPSHOT_SQL),
    (roster_jobs.roster_by_day, roster_jobs.ROSTER_BY_DAY_SQL),
    (attempt_jobs.month_to_date_window, attempt_jobs.MONTH_TO_DATE_WINDOW_SQL),
    (attempt_jobs.duplicate_landings, attempt_jobs.DUPLICATE_LANDINGS_SQL),
    (attempt_jobs.landed_attempts, attempt_jobs.LANDED_ATTEMPTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), duck_rows(tables, sql))


def registry(spark, vehicles, history, modality=None, groups=None, statuses=None):
    """A registry from hand-built rows; lookups default to one brand, model and body type."""
    return Registry(
        vehicle=spark.createDataFrame(vehicles, "vehicle_id bigint, plate string, brand_id bigint, model_id bigint, "
                                                "body_type_id bigint"),
        brand=spark.createDataFrame([(1, "VOLVO")], "brand_id bigint, brand string"),
        model=spark.createDataFrame([(1, "FH 540")], "model_id bigint, model string"),
        modality=spark.createDataFrame(modality if modality is not None else
                                       [(v[1], "FROTA", None) for v in vehicles if v[1] is not None],
                                       "plate string, modality string, updated_at timestamp_ntz"),
        body_type=spark.createDataFrame([(1, 1, "CAVALO"), (2, 2, "SEMI"), (3, 3, "LEVE"), (4, 4, "X")],
                                        "body_type_id bigint, group_id bigint, body_type string"),
        group=spark.createDataFrame(groups or [(1, "TRUCK"), (2, "SEMI REBOQUE"), (3, "Reboque leve"), (4, None)],
                                    "group_id bigint, group_name string"),
        status_history=spark.createDataFrame(history, "history_id bigint, plate string, status_id bigint, "
                                                      "changed_at timestamp_ntz"),
        status=spark.createDataFrame(statuses or [(1, "ATIVO"), (2, "INATIVO"), (3, "VENDIDO"), (4, "ativo"),
                                                  (5, "DESATIVADO"), (6, None), (7, "Ativo em viagem")],
                                     "status_id bigint, status string"),
    )


T = dt.datetime


def plates(df):
    return sorted(r["plate"] for r in df.collect())


def test_latest_status_decides_and_cutoff_is_the_last_whole_second(spark):
    vehicles = [(1, "A", 1, 1, 1), (2, "B", 1, 1, 1), (3, "C", 1, 1, 1), (4, "D", 1, 1, 1), (5, "E", 1, 1, 1)]
    history = [
        (1, "A", 1, T(2024, 1, 10)), (2, "A", 3, T(2024, 1, 20)),          # sold before the cutoff
        (3, "B", 1, T(2024, 1, 10)), (4, "B", 3, T(2024, 2, 1)),           # sold after the cutoff
        (5, "C", 1, T(2024, 1, 31, 23, 59, 59)),                            # exactly at the cutoff
        (6, "D", 1, T(2024, 1, 31, 23, 59, 59, 500000)),                    # half a second late
        (7, "E", 1, None),                                                  # no time
    ]
    assert plates(R.active_roster(registry(spark, vehicles, history), "2024-01-31")) == ["B", "C"]


def test_substring_and_word_tests(spark):
    labels = {1: "ATIVO", 2: "INATIVO", 4: "ativo", 5: "DESATIVADO", 6: None, 7: "Ativo em viagem"}
    vehicles = [(i, f"P{i}", 1, 1, 1) for i in labels]
    history = [(i, f"P{i}", i, T(2024, 1, 5)) for i in labels]
    reg = registry(spark, vehicles, history)
    assert plates(R.active_roster(reg, "2024-01-31")) == ["P1", "P2", "P4", "P7"]
    assert plates(R.active_roster(reg, "2024-01-31", match="word")) == ["P1", "P4", "P7"]


def test_unknown_status_is_dropped_before_the_pick_and_ties_go_to_the_highest_id(spark):
    vehicles = [(1, "A", 1, 1, 1), (2, "B", 1, 1, 1)]
    history = [
        (1, "A", 1, T(2024, 1, 5)), (2, "A", 99, T(2024, 1, 6)),            # unknown id: older ATIVO wins
        (3, "B", 1, T(2024, 1, 5)), (4, "B", 3, T(2024, 1, 5)),             # same time: id 4 (VENDIDO) wins
    ]
    assert plates(R.active_roster(registry(spark, vehicles, history), "2024-01-31")) == ["A"]


def test_plates_groups_and_modality(spark):
    vehicles = [(1, None, 1, 1, 1), (2, "", 1, 1, 1), (3, "  ", 1, 1, 1), (4, " A1 ", 1, 1, 1),
                (5, "S", 1, 1, 2), (6, "L", 1, 1, 3), (7, "N", 1, 1, 4), (8, "F", 1, 1, 1),
                (9, "X", 9, 1, 1)]
    history = [(i, v[1], 1, T(2024, 1, 5)) for i, v in enumerate(vehicles, 1) if v[1] is not None]
    modality = [(v[1], "frota" if v[1] == "F" else "FROTA", None) for v in vehicles if v[1] is not None]
    got = R.active_roster(registry(spark, vehicles, history, modality=modality), "2024-01-31")
    assert plates(got) == [" A1 ", "L"]


def test_second_registration_with_higher_id_wins(spark):
    vehicles = [(1, "A", 1, 1, 1), (2, "A", 1, 1, 3)]
    history = [(1, "A", 1, T(2024, 1, 5))]
    rows = R.active_roster(registry(spark, vehicles, history), "2024-01-31").collect()
    assert [(r["plate"], r["group_name"], r["traction"]) for r in rows] == [("A", "Reboque leve", "NÃO INFORMADO")]


def test_roster_by_day_equals_one_roster_per_cutoff(spark, sf001):
    from fleetsync.sources.tables import load_registry

    reg = load_registry(spark, sf001)
    by_day = R.active_roster_by_day(reg, "2024-01-28", "2024-02-02").cache()
    for d in ["2024-01-28", "2024-01-31", "2024-02-01", "2024-02-02"]:
        one = R.active_roster(reg, d).toPandas()
        day = by_day.where(by_day.day == dt.date.fromisoformat(d)).drop("day")
        assert_same(day, one)
