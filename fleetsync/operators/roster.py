"""The active roster: own-fleet, non-trailer vehicles whose latest status reads as active.

The roster is the registry joined as of a cutoff: vehicle, brand, model, body
type, vehicle group, current modality, status history and status labels, all
inner equi-joins on exact key values. Per raw plate the row with the latest
status time wins (ties: highest history id, then highest vehicle id), and only
then is the status tested for the active token.

Plan shape. Only the status history grows quickly, and a single flapping
tracker can own a large share of it. The latest-status pick therefore runs as
a ``max(struct(...))`` aggregate keyed by plate, which Spark pre-aggregates on
the map side before the shuffle, instead of a window that would pull every row
of a hot plate into one task. The vehicle side is reduced to one row per plate
the same way, modality enters as a semi-join, and the two one-row-per-plate
sides meet in a single join. Lookups are tiny and left to Spark's size-checked
broadcast selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.functions.calendar import DayLike, cutoff_bound, cutoff_day_of, day_literal
from fleetsync.schemas import ACTIVE_TOKEN, OWN_FLEET, ROSTER_COLUMNS, TRACTION_PLACEHOLDER, TRAILER_TERMS
from fleetsync.sources.tables import Registry


# ---------------------------------------------------------------- predicates

def filter_modality(df: DataFrame, col: str = "modality", value: str = OWN_FLEET) -> DataFrame:
    """Keep rows whose modality equals ``value`` exactly (case and spaces count)."""
    return df.where(F.col(col) == F.lit(value))


def nonblank(col: str) -> Column:
    """Not NULL and not empty once spaces are trimmed; the value itself stays untrimmed."""
    return F.col(col).isNotNull() & (F.trim(F.col(col)) != F.lit(""))


def filter_nonblank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL, empty or only spaces."""
    return df.where(nonblank(col))


def free_of(col: str, terms: Sequence[str] = TRAILER_TERMS) -> Column:
    """Not NULL and containing none of ``terms`` (case-sensitive)."""
    cond = F.col(col).isNotNull()
    for term in terms:
        cond = cond & ~F.col(col).contains(term)
    return cond


def exclude_substrings(df: DataFrame, col: str, terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """Drop rows whose ``col`` is NULL or contains any of ``terms``."""
    return df.where(free_of(col, terms))


def active_test(col: str = "status", token: str = ACTIVE_TOKEN, match: str = "substring") -> Column:
    """Whether the upper-cased status contains the token.

    ``match='substring'`` accepts any occurrence, so ``INATIVO`` passes.
    ``match='word'`` needs the token as a whole word: not preceded or followed by a letter.
    NULL never passes.
    """
    upper = F.upper(F.col(col))
    if match == "substring":
        test = upper.contains(token)
    elif match == "word":
        test = upper.rlike(rf"(?<!\p{{L}}){token}(?!\p{{L}})")
    else:
        raise ValueError(f"match must be 'substring' or 'word', not {match!r}")
    return F.coalesce(test, F.lit(False))


def filter_active(df: DataFrame, col: str = "status", token: str = ACTIVE_TOKEN, match: str = "substring") -> DataFrame:
    """Keep rows whose status passes :func:`active_test`."""
    return df.where(active_test(col, token, match))


# ---------------------------------------------------------------- joins

def join_brand_model(vehicle: DataFrame, brand: DataFrame, model: DataFrame) -> DataFrame:
    """Attach brand and model names; unmatched or NULL ids drop the vehicle."""
    return vehicle.join(brand, "brand_id").join(model, "model_id")


def join_vehicle_group(df: DataFrame, body_type: DataFrame, group: DataFrame) -> DataFrame:
    """Attach the vehicle group through the body type (two inner lookups)."""
    return df.join(body_type.select("body_type_id", "group_id"), "body_type_id").join(group, "group_id")


def eligible_vehicles(reg: Registry, trailer_terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """Registry rows with a usable plate and all lookups matched, trailers excluded."""
    v = filter_nonblank(reg.vehicle.select("vehicle_id", "plate", "brand_id", "model_id", "body_type_id"), "plate")
    v = join_vehicle_group(join_brand_model(v, reg.brand, reg.model), reg.body_type, reg.group)
    return exclude_substrings(v, "group_name", trailer_terms).select("vehicle_id", "plate", "brand", "model", "group_name")


def own_fleet_plates(modality: DataFrame, value: str = OWN_FLEET) -> DataFrame:
    """Plates with at least one current-modality row equal to ``value``."""
    return filter_modality(modality.select("plate", "modality"), value=value).select("plate")


def vehicle_per_plate(reg: Registry, modality_value: str = OWN_FLEET,
                      trailer_terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """One row per own-fleet plate: the eligible registration with the highest vehicle id."""
    v = eligible_vehicles(reg, trailer_terms).join(own_fleet_plates(reg.modality, modality_value), "plate", "left_semi")
    best = F.max(F.struct("vehicle_id", "brand", "model", "group_name")).alias("v")
    return v.groupBy("plate").agg(best).select(
        "plate", "v.vehicle_id", "v.brand", "v.model", "v.group_name", F.lit(modality_value).alias("modality")
    )


def known_status_rows(history: DataFrame, status: DataFrame) -> DataFrame:
    """Status rows with a plate, a time and a status id known to the label table."""
    h = history.where(F.col("plate").isNotNull() & F.col("changed_at").isNotNull())
    return h.join(status.select("status_id", "status"), "status_id")


def latest_status(history: DataFrame, status: DataFrame, end: DayLike) -> DataFrame:
    """Per raw plate, the latest known-status row at or before ``end 23:59:59``.

    Ties on time go to the highest history id. Rows with an unknown status id
    are dropped before the pick, so an older known row wins over them.
    """
    h = known_status_rows(history.where(F.col("changed_at") <= cutoff_bound(end)), status)
    pick = F.max(F.struct("changed_at", "history_id", "status_id", "status")).alias("s")
    return h.groupBy("plate").agg(pick).select("plate", "s.history_id", "s.status_id", "s.status", "s.changed_at")


def _roster_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("traction", F.lit(TRACTION_PLACEHOLDER)).select(*ROSTER_COLUMNS)


def roster_candidates(reg: Registry, end: DayLike, modality_value: str = OWN_FLEET,
                      trailer_terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """Per plate, the row the roster's joins, filters and latest pick give, before the active test."""
    v = vehicle_per_plate(reg, modality_value, trailer_terms)
    s = latest_status(reg.status_history, reg.status, end)
    return _roster_columns(v.join(s, "plate"))


def active_roster(reg: Registry, end: DayLike, match: str = "substring", token: str = ACTIVE_TOKEN,
                  modality_value: str = OWN_FLEET, trailer_terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """Own-fleet, non-trailer vehicles whose latest status at ``end 23:59:59`` reads as active.

    One row per raw plate, with the columns of :data:`fleetsync.schemas.ROSTER_COLUMNS`.
    """
    return filter_active(roster_candidates(reg, end, modality_value, trailer_terms), token=token, match=match)


# ---------------------------------------------------------------- many cutoffs at once

def status_by_day(history: DataFrame, status: DataFrame, first: DayLike, last: DayLike) -> DataFrame:
    """Latest known status of every plate at each day's ``23:59:59`` cutoff from ``first`` to ``last``.

    One row per (plate, day) from the plate's first status onwards. Each row is
    first assigned to the earliest cutoff that sees it and reduced to the
    latest row per (plate, cutoff day) by a map-side-combined aggregate; the
    per-plate window then runs over at most one row per day.
    """
    first_d, last_d = day_literal(first), day_literal(last)
    h = known_status_rows(history.where(F.col("changed_at") <= cutoff_bound(last)), status)
    h = h.withColumn("from_day", F.greatest(cutoff_day_of(F.col("changed_at")), first_d))
    pick = F.max(F.struct("changed_at", "history_id", "status_id", "status")).alias("s")
    per_day = h.groupBy("plate", "from_day").agg(pick)
    w = Window.partitionBy("plate").orderBy("from_day")
    spans = per_day.withColumn(
        "to_day", F.coalesce(F.date_sub(F.lead("from_day").over(w), 1), last_d)
    )
    return spans.select(
        "plate",
        F.explode(F.sequence("from_day", "to_day")).alias("day"),
        "s.history_id",
        "s.status_id",
        "s.status",
        "s.changed_at",
    )


def roster_candidates_by_day(reg: Registry, first: DayLike, last: DayLike,
                             modality_value: str = OWN_FLEET,
                             trailer_terms: Sequence[str] = TRAILER_TERMS) -> DataFrame:
    """:func:`roster_candidates` at every cutoff day from ``first`` to ``last``, with a ``day`` column."""
    v = vehicle_per_plate(reg, modality_value, trailer_terms)
    s = status_by_day(reg.status_history, reg.status, first, last)
    return v.join(s, "plate").withColumn("traction", F.lit(TRACTION_PLACEHOLDER)).select("day", *ROSTER_COLUMNS)


def active_roster_by_day(reg: Registry, first: DayLike, last: DayLike, match: str = "substring",
                         token: str = ACTIVE_TOKEN) -> DataFrame:
    """:func:`active_roster` at every cutoff day from ``first`` to ``last``, with a ``day`` column."""
    return filter_active(roster_candidates_by_day(reg, first, last), token=token, match=match)
