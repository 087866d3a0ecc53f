"""Landed API attempts: classification, acceptance per plate and run, retry planning.

An attempt is one HTTP request for one plate in one run. Its outcome is

* ``http_error``: a status other than 200, retried at once;
* ``failed``: no status (transport error), or a 200 whose body is not a JSON
  object, whose chosen record list is not an array of objects, or that holds
  a dated record whose day or a metric cannot be read; retried after a pause;
* ``empty``: a 200 object with neither ``records`` nor ``data`` truthy; terminal;
* ``ok``: anything else; terminal, and its dated records become day rows.

Per (run, plate) the accepted attempt is the first terminal one among attempts
1 to 3. Rows of an accepted attempt never mix with those of another attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.json import (array_first_type, as_array, field, is_array_type, is_object_type,
                                     object_first_type, parse_json, truthy_typed)
from fleetsync.operators.records import read_records
from fleetsync.schemas import ENVELOPE_KEYS, MAX_ATTEMPTS

ATTEMPT_KEYS = ("attempt_id", "run_date", "plate", "attempt")
OUTCOMES = ("ok", "empty", "http_error", "failed")
TERMINAL = ("ok", "empty")


def parse_attempts(attempts: DataFrame, lenient: bool = False) -> DataFrame:
    """Classify every landed attempt and read its records.

    Adds ``outcome``, ``n_records`` (records in the chosen array when ok),
    ``readable`` (a 200 object body whose chosen array holds only objects) and
    ``records`` (the typed records, see :func:`fleetsync.operators.records.read_records`);
    drops the raw body. With ``lenient=True`` a body that is itself an array of
    objects is accepted as the record list, and bad records no longer fail the
    attempt (they are dropped one by one by the normaliser).

    Only the bodies of 200 answers are parsed, and each once; each later column refers to the staged ones, so
    no JSON work is repeated.
    """
    status = F.col("http_status")
    df = attempts.withColumn("_body", parse_json(F.when(status == 200, F.col("body"))))
    df = df.withColumn("_body_type", object_first_type(F.col("_body")))
    keys = [(k, f"_env_{k}") for k in ENVELOPE_KEYS]
    df = df.withColumns({name: field(F.col("_body"), k) for k, name in keys})
    df = df.withColumns({f"{name}_type": array_first_type(F.col(name)) for _, name in keys})
    df = df.withColumns({f"{name}_ok": truthy_typed(F.col(name), F.col(f"{name}_type")) for _, name in keys})
    chosen = F.coalesce(*[F.when(F.col(f"{name}_ok"), F.col(name)) for _, name in keys])
    body_is_object = is_object_type(F.col("_body_type"))
    if lenient:
        body_is_array = is_array_type(F.col("_body_type"))
        non_empty = F.try_variant_get(F.col("_body"), "$[0]", "variant").isNotNull()
        chosen = F.when(body_is_array, F.when(non_empty, F.col("_body"))).otherwise(chosen)
        shape_ok = body_is_object | body_is_array
    else:
        shape_ok = body_is_object
    df = df.withColumn("_shape_ok", F.coalesce(shape_ok, F.lit(False)))
    df = df.withColumn("_chosen", chosen)
    df = df.withColumn("_array", as_array(F.col("_chosen")))
    df = df.withColumn("_records", F.when((status == 200) & F.col("_shape_ok"), read_records(F.col("_array"))))
    df = df.withColumn("_all_objects", F.coalesce(F.forall("_records", lambda r: r["is_object"]), F.lit(False)))
    any_bad = F.coalesce(F.exists("_records", lambda r: r["bad"]), F.lit(False))
    outcome = (
        F.when(status.isNull(), "failed")
        .when(status != 200, "http_error")
        .when(~F.col("_shape_ok"), "failed")
        .when(F.col("_chosen").isNull(), "empty")
        .when(~F.col("_all_objects"), "failed")
    )
    outcome = outcome.otherwise("ok") if lenient else outcome.when(any_bad, "failed").otherwise("ok")
    df = df.withColumn("outcome", outcome)
    return df.select(
        *[c for c in attempts.columns if c != "body"],
        "outcome",
        F.when(F.col("outcome") == "ok", F.size("_array")).otherwise(0).cast("int").alias("n_records"),
        ((status == 200) & body_is_object & F.col("_all_objects")).alias("readable"),
        F.when(F.col("_all_objects"), F.col("_records")).alias("records"),
    )


def distinct_attempts(df: DataFrame) -> DataFrame:
    """One row per attempt_id. Landed copies are identical, so any copy is kept.

    Runs as an aggregate with map-side combine, so many copies of one attempt
    collapse before the shuffle.
    """
    return df.dropDuplicates(["attempt_id"])


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """One row per distinct attempt: attempt_id, run_date, plate, attempt, outcome, n_records."""
    parsed = parse_attempts(attempts).select(*ATTEMPT_KEYS, "outcome", "n_records")
    return distinct_attempts(parsed)


def _numbered(max_attempts: int) -> Column:
    return F.col("attempt").between(1, max_attempts)


def _terminal(max_attempts: int) -> Column:
    return F.col("outcome").isin(*TERMINAL) & _numbered(max_attempts)


def resolve_attempts(parsed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (run_date, plate) the accepted attempt: the first terminal one among attempts 1..max.

    ``result`` is its outcome, or ``exhausted`` when none is terminal.
    ``attempts_made`` counts the distinct attempt numbers 1..max landed. One
    map-side-combined aggregate; repeated landings of an attempt collapse in it.
    """
    accepted = F.min(F.when(_terminal(max_attempts), F.struct("attempt", "attempt_id", "outcome"))).alias("acc")
    made = F.bit_or(F.when(_numbered(max_attempts), F.expr("shiftleft(1, attempt - 1)"))).alias("mask")
    g = parsed.groupBy("run_date", "plate").agg(accepted, made)
    return g.select(
        "run_date",
        "plate",
        F.coalesce(F.col("acc.outcome"), F.lit("exhausted")).alias("result"),
        F.col("acc.attempt_id").alias("accepted_attempt_id"),
        F.col("acc.attempt").alias("accepted_attempt"),
        F.coalesce(F.bit_count("mask"), F.lit(0)).cast("int").alias("attempts_made"),
    )


def accepted_attempts(parsed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The accepted attempt of every (run_date, plate) that has one, with its typed records.

    Columns: run_date, plate, attempt_id, attempt, outcome, records.
    """
    accepted = F.min(
        F.when(_terminal(max_attempts), F.struct("attempt", "attempt_id", "outcome", "records"))
    ).alias("acc")
    g = parsed.groupBy("run_date", "plate").agg(accepted).where(F.col("acc").isNotNull())
    return g.select("run_date", "plate", "acc.attempt_id", "acc.attempt", "acc.outcome", "acc.records")


def plates_to_retry(classified: DataFrame) -> DataFrame:
    """Plates whose first attempt needs a second request, and whether to pause first.

    ``pause`` is true after a failed attempt (transport or parse error) and
    false after an HTTP error status, which is retried at once.
    """
    first = classified.where((F.col("attempt") == 1) & F.col("outcome").isin("http_error", "failed"))
    return first.select(
        "run_date",
        "plate",
        F.lit(2).alias("next_attempt"),
        (F.col("outcome") == "failed").alias("pause"),
    ).dropDuplicates(["run_date", "plate"])


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Per (run_date, outcome): distinct attempts, distinct plates and retried attempts."""
    return classified.groupBy("run_date", "outcome").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("plate").alias("plates"),
        F.count(F.when(F.col("attempt") > 1, True)).alias("retried"),
    )
