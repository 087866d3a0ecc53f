"""Every state a stored day has had, and the runs between which it held.

The version table is only ever added to. Each write is a folder ``through=<last run date>``
holding the versions that closed since the write before it and all that are open after it;
the open rows of the latest folder are the current history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.schemas import DAILY_FACT_COLUMNS, MERGE_KEY, REFRESHED_COLUMNS
from fleetsync.session import materialize

VERSION_COLUMNS = (*DAILY_FACT_COLUMNS, "version", "valid_from", "valid_to")


def next_versions(current: DataFrame, run_rows: DataFrame) -> DataFrame:
    """The open versions of ``current`` and those that the given runs begin after them.

    ``run_rows`` has the 16 history columns, ``run_date`` and ``position``; of a run's records
    of a day the last counts. A version begins when a day is first held or a column changes.
    NULL equals NULL and NaN equals NaN. A day has at most one update a run, so its list of
    states is bounded by the number of runs.
    """
    rest = [c for c in DAILY_FACT_COLUMNS if c not in MERGE_KEY]
    last = run_rows.groupBy(*MERGE_KEY, "run_date").agg(F.max(F.struct("position", *rest)).alias("r"))
    updates = last.groupBy(*MERGE_KEY).agg(F.sort_array(F.collect_list(F.struct("run_date", "r"))).alias("updates"))
    held = current.select(*MERGE_KEY, "version", F.struct("valid_from", F.struct(*rest).alias("row")).alias("held"))
    both = held.join(updates, list(MERGE_KEY), "full_outer")
    first = F.coalesce("held.row", F.col("updates")[0]["r"].dropFields("position"))
    both = both.select(*MERGE_KEY, "version", "held", "updates", first.alias("first"))
    state = F.transform("updates", lambda u: F.struct(u["run_date"].alias("valid_from"), F.struct(
        *[(u["r"][c] if c in REFRESHED_COLUMNS else F.col("first")[c]).alias(c) for c in rest]).alias("row")))
    given = F.when(F.col("held").isNotNull(), F.array("held")).otherwise(F.expr("slice(array(held), 1, 0)"))
    both = both.select(*MERGE_KEY, "version", F.concat(given, F.coalesce(state, F.expr("slice(array(held), 1, 0)"))).alias("states"))
    begun = F.expr("filter(states, (s, i) -> i = 0 OR NOT (s.row <=> states[greatest(i - 1, 0)].row))")
    both = both.select(*MERGE_KEY, F.coalesce("version", F.lit(1)).alias("base"), begun.alias("states"))
    both = both.select("*", F.expr("transform(states, (s, i) -> named_struct('valid_from', s.valid_from, 'row', s.row, 'valid_to', try_element_at(states, i + 2).valid_from))").alias("ended"))
    # Every day has a state. A plain explode would make Spark test for that first, by building all lists once more.
    rows = both.select(*MERGE_KEY, "base", F.posexplode_outer("ended").alias("i", "s"))
    return rows.select(*MERGE_KEY, "s.row.*", (F.col("base") + F.col("i")).cast("int").alias("version"), "s.valid_from", "s.valid_to").select(*VERSION_COLUMNS)


def add_runs(folder: str, history: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Add the versions that runs begin to the table in ``folder``, and return the whole table.

    ``history`` starts a table that does not exist yet. Runs up to the last one already in the
    table are passed over, so a repeated call adds nothing.
    """
    spark, run_rows = history.sparkSession, materialize(run_rows)
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    begun = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(files)
    if begun:
        table, done = _stored(spark, folder)
        current, run_rows = table.where("valid_to IS NULL"), run_rows.where(F.col("run_date") > F.lit(done))
    else:
        current = history.select(*DAILY_FACT_COLUMNS, F.lit(1).alias("version"), F.lit(None).cast("date").alias("valid_from"))
    through = run_rows.agg(F.max("run_date")).first()[0]
    if through is not None or not begun:
        rows = next_versions(current, run_rows).withColumn("is_open", F.col("valid_to").isNull())
        rows.write.mode("append").partitionBy("is_open").parquet(f"{folder}/through={through or '1970-01-01'}")
    return _stored(spark, folder)[0]


def _stored(spark: SparkSession, folder: str) -> tuple[DataFrame, object]:
    """The versions in a folder, and the last run they know."""
    rows = spark.read.parquet(folder)
    done = rows.agg(F.max("through")).first()[0]
    return rows.where(~F.col("is_open") | (F.col("through") == F.lit(done))).select(*VERSION_COLUMNS), done
