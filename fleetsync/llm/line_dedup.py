"""Fuzzy line deduplication with MinHash over character shingles, in DataFrame operations alone.

Equal lines are merged first. A line's shingles are the SHINGLE_CHARS characters from every
position, so scripts without spaces and long words count in full. Each of the signature's
values is the shingle hash nearest to one of a set of fixed marks, which is a minimum over a
random order. Lines that agree on a band share a bucket and are compared with a few of its
members, and with more while the bucket spans several components. Pairs are verified on the
full shingle sets, and of each component the earliest line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.components import bucket_components, parity_words
from fleetsync.session import materialize

SHINGLE_CHARS = 8
PERCENT = 80
BANDS, BAND_ROWS = 6, 3
BROADCAST_IDS = 1_000_000
_WIDTH = 4


def wide(line: Column) -> Column:
    """The line at _WIDTH bytes a character, so that a shingle is cut out without reading what stands before it."""
    return F.encode(line, "UTF-32")


def positions(chars: Column) -> Column:
    """Where the shingles of a wide line start; a line shorter than a shingle has one of all."""
    return F.sequence(F.lit(0), F.greatest(F.lit(0), (F.length(chars) / _WIDTH).cast("int") - SHINGLE_CHARS))


def shingle_hash(chars: Column, position: Column) -> Column:
    """64-bit hash of a wide line's shingle at a position."""
    return F.xxhash64(F.substring(chars, position * _WIDTH + 1, F.lit(SHINGLE_CHARS * _WIDTH)))


def shingle_set(line: Column) -> Column:
    """64-bit hashes of a line's distinct shingles."""
    # The outer transform widens the line once and not for each of its shingles.
    return F.transform(F.array(wide(line)), lambda w: F.array_distinct(F.transform(positions(w), lambda i: shingle_hash(w, i))))[0]


def _mark(k: int) -> int:
    """Fixed marks, spread evenly over the signed 64-bit numbers with an irregular rest."""
    return (k * 0x9E3779B97F4A7C15 + 0x7F4A7C15F39CC060) % 2**64 - 2**63


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line_no from 0, line, and a 128-bit name (low, high) equal for equal lines."""
    rows = docs.select("doc_id", F.posexplode(F.split("text", "\\n")).alias("line_no", "line"))
    return rows.select("doc_id", "line_no", "line", F.xxhash64("line").alias("low"), F.xxhash64(F.lit(1), "line").alias("high"))


def line_bands(lines: DataFrame) -> DataFrame:
    """Band keys of each distinct line: low, bands.

    The minima are combined before the shuffle, so equal lines send one row a task and no text.
    """
    spread = lines.select("low", "high", wide(F.col("line")).alias("w")).select("low", "high", "w", F.explode(positions(F.col("w"))).alias("i"))
    spread = spread.select("low", "high", shingle_hash(F.col("w"), F.col("i")).alias("h"))
    least = [F.min(F.expr(f"h ^ ({_mark(k)}L)")).alias(f"m{k}") for k in range(BANDS * BAND_ROWS)]
    bands = [F.xxhash64(F.lit(b), *[f"m{b * BAND_ROWS + r}" for r in range(BAND_ROWS)]) for b in range(BANDS)]
    return spread.groupBy("low", "high").agg(*least).select("low", F.array(*bands).alias("bands"))


def similar_lines(lines: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Columns id and component of the distinct lines that are linked, each named by its low hash."""
    # Both readers of the buckets use the same two columns, so the buckets are shuffled once.
    buckets = line_bands(lines).select(F.col("low").alias("id"), F.explode("bands").alias("bucket")).repartition("bucket")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most").select("bucket")
    members = materialize(buckets.join(shared, "bucket", "left_semi").select("id", "bucket"))
    named = materialize(members.select(F.col("id").alias("low")).distinct())
    # A short list of names travels to the lines; with a long one, both are shuffled.
    named = F.broadcast(named) if named.count() <= BROADCAST_IDS else named
    texts = materialize(lines.select("low", "line").join(named, "low", "left_semi").dropDuplicates(["low"]))

    def confirm(pairs: DataFrame) -> DataFrame:
        # The lines travel and not their shingle sets, which take many times the space.
        both = pairs.join(texts.select(F.col("low").alias("a"), F.col("line").alias("line_a")), "a")
        both = both.join(texts.select(F.col("low").alias("b"), F.col("line").alias("line_b")), "b")
        sets = F.array(F.struct(shingle_set(F.col("line_a")).alias("a"), shingle_set(F.col("line_b")).alias("b")))
        found = F.transform(sets, lambda s: F.struct(F.size(F.array_intersect(s["a"], s["b"])).alias("shared"), (F.size(s["a"]) + F.size(s["b"])).alias("total")))[0]
        return both.select("a", "b", found.alias("n")).where(f"100 * n.shared >= {percent} * (n.total - n.shared)").select("a", "b")

    shingles = texts.select(F.col("low").alias("id"), F.explode(shingle_set(F.col("line"))).alias("h"))
    sets = shingles.groupBy("id").agg(F.count("*").alias("size"), parity_words().alias("parity"))
    return bucket_components(members, sets, percent, confirm)


def duplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per line of every document: doc_id, line_no, keep_doc_id, keep_line_no, kept.

    Lines end at a line feed. Lines whose shingle sets share at least ``percent`` % of their
    union are linked, and of each component the first line by (doc_id, line_no) is kept. A
    blank line is always kept; a null text has no lines. Rows with the same doc_id count as
    copies of one document.
    """
    lines = document_lines(docs.select("doc_id", "text"))
    filled = lines.where(F.col("line").rlike("[^\\x20\\x09-\\x0D]"))
    groups = similar_lines(filled, percent)
    places = lines.select("doc_id", "line_no", "low", "high", F.col("line").rlike("[^\\x20\\x09-\\x0D]").alias("filled"))
    first = places.where("filled").groupBy("low", "high").agg(F.min(F.struct("doc_id", "line_no")).alias("at"), F.count("*").alias("n"))
    # A line that stands once and is like no other keeps itself; only the rest is looked up.
    first = materialize(first.join(groups.withColumnRenamed("id", "low"), "low", "left").where("n > 1 OR component IS NOT NULL"))
    keeper = first.where("component IS NOT NULL").groupBy("component").agg(F.min("at").alias("keep"))
    first = first.join(keeper, "component", "left").select("low", "high", F.coalesce("keep", "at").alias("keep"))
    found = places.join(first, ["low", "high"], "left")
    keep = F.when(F.col("filled") & F.col("keep").isNotNull(), F.col("keep")).otherwise(F.struct("doc_id", "line_no"))
    found = found.select("doc_id", "line_no", keep["doc_id"].alias("keep_doc_id"), keep["line_no"].alias("keep_line_no"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_doc_id")) & (F.col("line_no") == F.col("keep_line_no")))


def without_duplicate_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only the kept lines in ``text``; the other columns and the rows stay."""
    flags = duplicate_lines(docs, percent).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("line_no", "kept"))).alias("_lines")).where("exists(_lines, x -> NOT x.kept)")
    flags = flags.withColumnRenamed("doc_id", "_id")
    joined = docs.join(flags, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    shorter = F.expr("array_join(filter(split(text, '\\\\n'), (x, i) -> coalesce(_lines[i].kept, true)), '\\n')")
    return joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(shorter)).select(*docs.columns)


def duplicate_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Duplicate lines among all documents of a folder of tables."""
    return duplicate_lines(spark.read.parquet(f"{tables}/documents.parquet"))
