"""API records (JSON objects) read into typed day fields.

Each record yields its position, whether it is an object, the chosen date
alias and text, the day, the six metrics after alias resolution, and the list
of fields that cannot be read. :func:`read_records` works on a whole record
array with a few chained ``transform`` stages: raw alias values, taken out in one
pass over the record, their types, the chosen alias per field, then the parsed
values. Every stage refers only to fields of the previous one, so each JSON lookup
and type probe runs once per record, aliases after the chosen one are not looked at,
the expression stays small, and the body is never exploded or shuffled.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsync.functions.json import field, json_type, text_typed, truthy_typed
from fleetsync.functions.parse import day_from_text, metric_typed, rescale_distance, strip_spaces
from fleetsync.schemas import DATE_ALIASES, METRIC_ALIASES

# Output field of one problem found in a record: the field, the JSON key chosen
# for it and the offending value as text.
PROBLEM_FIELDS = ("field", "alias", "raw_value")

# Field groups of a record: the day, then the six metrics, each with its aliases in order.
GROUPS: dict[str, tuple[str, ...]] = {"date": DATE_ALIASES, **METRIC_ALIASES}
ALL_KEYS: tuple[str, ...] = tuple(dict.fromkeys(k for keys in GROUPS.values() for k in keys))


def read_records(array: Column) -> Column:
    """Typed fields of every element of an array<variant>; NULL for a NULL array.

    Per element: ``position`` (0-based), ``is_object``, ``dated`` (a truthy date
    alias exists), ``date_alias``, ``raw_date``, ``day``, ``km_alias``,
    ``raw_km`` (before the metres rescale), the six metric columns,
    ``problems`` (array of field/alias/raw_value that cannot be read) and
    ``bad`` (a dated record with any problem). Undated records are never checked.
    """
    members = f"struct<{', '.join(f'{k}: variant' for k in ALL_KEYS)}>"
    raw = F.transform(array, lambda r, i: F.struct(i.alias("position"), F.try_variant_get(r, "$", members).alias("v")))
    typed = F.transform(raw, lambda x: F.struct(
        x["position"], x["v"], F.struct(*[json_type(x["v"][k]).alias(k) for k in ALL_KEYS]).alias("t")))

    def chosen(x: Column) -> Column:
        cols = [x["position"], x["v"].isNotNull().alias("is_object")]
        for g, keys in GROUPS.items():
            given = [F.when(truthy_typed(x["v"][k], x["t"][k]), F.struct(
                F.lit(k).alias("alias"), x["v"][k].alias("value"), x["t"][k].alias("type"))) for k in keys]
            cols.append(F.coalesce(*given).alias(g))
        return F.struct(*cols)

    picked = F.transform(typed, chosen)

    def texts(x: Column) -> Column:
        cols = [x["position"], x["is_object"]]
        for g in GROUPS:
            value, typ = x[g]["value"], x[g]["type"]
            cols += [x[g]["alias"].alias(f"{g}_alias"), value.alias(f"{g}_value"), typ.alias(f"{g}_type")]
            if g == "date":
                cols.append(text_typed(value, typ).alias("raw_date"))
            else:
                cols.append(F.when(typ == "STRING", strip_spaces(F.try_variant_get(value, "$", "string")))
                            .alias(f"{g}_stripped"))
        return F.struct(*cols)

    texted = F.transform(picked, texts)

    def parsed(x: Column) -> Column:
        cols = [x["position"], x["is_object"], x["date_alias"], x["raw_date"],
                x["date_value"].isNotNull().alias("dated"), day_from_text(x["raw_date"]).alias("day")]
        for g in METRIC_ALIASES:
            cols += [x[f"{g}_alias"], x[f"{g}_value"], x[f"{g}_type"],
                     metric_typed(x[f"{g}_value"], x[f"{g}_type"], x[f"{g}_stripped"]).alias(f"{g}_number")]
        return F.struct(*cols)

    numbers = F.transform(texted, parsed)

    def final(x: Column) -> Column:
        dated = x["dated"]
        unreadable = [dated & x["day"].isNull()]
        checks = [F.struct(F.lit("date").alias("field"), x["date_alias"].alias("alias"),
                           x["raw_date"].alias("raw_value"), unreadable[0].alias("bad"))]
        for g in METRIC_ALIASES:
            value, number = x[f"{g}_value"], x[f"{g}_number"]
            broken = dated & value.isNotNull() & number.isNull()
            unreadable.append(broken)
            checks.append(F.struct(F.lit(g).alias("field"), x[f"{g}_alias"].alias("alias"),
                                   F.when(broken, text_typed(value, x[f"{g}_type"])).alias("raw_value"),
                                   broken.alias("bad")))
        # Few records have problems, so the list is only built for those.
        bad = functools.reduce(operator.or_, unreadable)
        found = F.filter(F.when(bad, F.array(*checks)).otherwise(F.slice(F.array(*checks[:1]), 1, 0)), lambda p: p["bad"])
        problems = F.transform(found, lambda p: F.struct(*[p[name].alias(name) for name in PROBLEM_FIELDS]))
        metrics = []
        for g in METRIC_ALIASES:
            if g == "km_total":
                metrics += [x["km_total_alias"].alias("km_alias"), x["km_total_number"].alias("raw_km"),
                            rescale_distance(x["km_total_number"]).alias("km_total")]
            else:
                metrics.append(x[f"{g}_number"].alias(g))
        return F.struct(
            x["position"], x["is_object"], dated, x["date_alias"], x["raw_date"], x["day"], *metrics,
            problems.alias("problems"), bad.alias("bad"),
        )

    return F.transform(numbers, final)
