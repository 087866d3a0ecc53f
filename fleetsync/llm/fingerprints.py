"""SimHash fingerprints of documents, in DataFrame operations alone.

Every word's 128-bit hash votes on each bit of the fingerprint with the word's weight, so
texts that share much of their wording agree on most bits. Permuted block tables find all
fingerprints within a Hamming radius: of radius + 1 blocks at least one is equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetsync.llm.text import WHITE
from fleetsync.session import materialize

BITS = 128
RADIUS = 3
SLICE_ROWS = 20_000
MAX_SLICES = 1_000
_LANES = 1 | 1 << 32


def fingerprint_texts(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` with the fingerprint (high, low) of ``text``, for every key whose text has a word.

    A word weighs its length less two, from 1 to 10, so that frequent short words do not
    decide. Votes for bits 32 apart are added in the two halves of one number; a half cannot
    overflow, since the weights of a text are at most its length.
    """
    words = texts.select(*keys, F.explode(F.split("text", WHITE)).alias("word")).where("word != ''")
    votes = words.select(*keys, F.greatest(F.lit(1), F.least(F.length("word") - 2, F.lit(10))).cast("long").alias("w"), F.xxhash64("word").alias("h0"), F.xxhash64(F.lit(7), "word").alias("h1"))
    sums = [F.sum(F.expr(f"w * (shiftrightunsigned(h{p}, {i}) & {_LANES}L)")).alias(f"s{p}_{i}") for p in (0, 1) for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("w").alias("total"), *sums)

    def half(p: int) -> str:
        low = [f"if(2 * (s{p}_{i} & 4294967295L) > total, {1 << i}L, 0L)" for i in range(32)]
        high = [f"if(2 * shiftrightunsigned(s{p}_{i}, 32) > total, shiftleft(1L, {i + 32}), 0L)" for i in range(32)]
        return " | ".join(low + high)

    return counted.select(*keys, F.expr(half(0)).alias("high"), F.expr(half(1)).alias("low"))


def distance(high: str, low: str, other_high: str, other_low: str) -> Column:
    """Bits in which two fingerprints differ."""
    return F.expr(f"bit_count({high} ^ {other_high}) + bit_count({low} ^ {other_low})")


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (high, low, other_high, other_low, distance) of distinct fingerprints at most ``radius`` bits apart.

    ``queries`` and ``prints`` hold distinct (high, low). The bits are cut into radius + 1
    blocks; table k joins on block k, and the whole distance decides.
    """
    blocks, width = radius + 1, BITS // (radius + 1)
    bits = "concat(lpad(conv(hex(high), 16, 2), 64, '0'), lpad(conv(hex(low), 16, 2), 64, '0'))"
    ends = [(k * width, width if k < radius else BITS - radius * width) for k in range(blocks)]
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.expr(f"substring({bits}, {a + 1}, {n})").alias("block")) for k, (a, n) in enumerate(ends)])
    tables = lambda df, *names: df.select(*[F.col(c).alias(n) for c, n in zip(("high", "low"), names)], F.explode(keys).alias("at")).select(*names, "at.table", "at.block")
    pairs = tables(queries, "high", "low").join(tables(prints, "other_high", "other_low"), ["table", "block"])
    apart = distance("high", "low", "other_high", "other_low")
    return pairs.withColumn("distance", apart).where(F.col("distance") <= radius).select("high", "low", "other_high", "other_low", "distance").distinct()


def with_next_document(docs: DataFrame) -> DataFrame:
    """doc_id and text of every row with next_id and next_text: the next smaller doc_id, after the smallest the largest.

    Rows are cut into ranges of ids, each ordered on its own; the first row of each range,
    at most MAX_SLICES in all, is handed to the range before it. Null ids form one range.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = max(1, min(MAX_SLICES, docs.count() // SLICE_ROWS))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)] or [0.5], 10 * count)).first()[0] or []
    cuts = sorted(set(cuts)) if count > 1 else []
    place = sum((F.when(F.col("doc_id") > c, 1).otherwise(0) for c in cuts), F.lit(0)).alias("slice")
    heads = {r["slice"]: r["head"] for r in docs.groupBy(place).agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    after = [(s, heads[order[(k + 1) % len(order)]]) for k, s in enumerate(order)]
    firsts = docs.sparkSession.createDataFrame(after, "slice int, head_id long")
    texts = docs.where(F.col("doc_id").isin([h for _, h in after])).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("head_id"), F.col("text").alias("head_text"))
    firsts = firsts.join(texts, "head_id", "left")
    down = Window.partitionBy("slice").orderBy(F.desc("doc_id"))
    rows = docs.select("doc_id", "text", place).withColumns({"next_id": F.lead("doc_id").over(down), "next_text": F.lead("text").over(down)})
    rows = rows.join(firsts, "slice", "left")
    last = F.col("next_text").isNull()
    return rows.select("doc_id", "text", F.when(last, F.col("head_id")).otherwise(F.col("next_id")).alias("next_id"), F.coalesce("next_text", "head_text", F.lit("")).alias("next_text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, and how it compares with an edited text and the next document.

    The edited text has the last half of the characters replaced by the first as many of
    the next document (in descending doc_id, starting over after the last). ``near_edited``
    and ``near_next`` are shares of equal bits. For doc_ids divisible by 50, ``n_near``
    counts the other documents within RADIUS bits, searched among all; else it is null. A
    null text counts as empty, and a text without words has a fingerprint of zeros. Rows
    are told apart by doc_id.
    """
    pairs = with_next_document(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) AS int))"), F.substring(F.col("next_text"), F.lit(1), half))
    pairs = pairs.select("doc_id", "next_id", "text", edited.alias("edited"))
    about = pairs.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    both = pairs.select("doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprint_texts(both, "doc_id", "version").groupBy("doc_id").agg(*[F.max(F.when(F.col("version") == c, F.col(p))).alias(n) for c, p, n in ((0, "high", "h"), (0, "low", "l"), (1, "high", "eh"), (1, "low", "el"))])
    found = about.join(prints, "doc_id", "left").fillna(0, ["h", "l", "eh", "el"])
    found = materialize(found)
    after = found.select(F.col("doc_id").alias("next_id"), F.col("h").alias("nh"), F.col("l").alias("nl")).dropDuplicates(["next_id"])
    groups = found.groupBy(F.col("h").alias("high"), F.col("l").alias("low")).agg(F.count("*").alias("n"))
    queries = found.where("doc_id % 50 = 0").select(F.col("h").alias("high"), F.col("l").alias("low")).distinct()
    near = within_radius(queries, groups).join(groups.select(F.col("high").alias("other_high"), F.col("low").alias("other_low"), "n"), ["other_high", "other_low"])
    near = near.groupBy(F.col("high").alias("h"), F.col("low").alias("l")).agg((F.sum("n") - 1).alias("n_near"))
    found = found.join(after, "next_id", "left").join(near, ["h", "l"], "left")
    text = lambda high, low: F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0"))
    like = lambda a, b, c, d: 1 - distance(a, b, c, d) / BITS
    return found.select("doc_id", "n_chars", "edited_sha256", text("h", "l").alias("fingerprint"), text("eh", "el").alias("edited_fingerprint"), like("h", "l", "eh", "el").alias("near_edited"), F.coalesce(like("h", "l", "nh", "nl"), F.lit(0.0)).alias("near_next"), F.when(F.col("doc_id") % 50 == 0, F.col("n_near")).alias("n_near"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents of a folder of tables."""
    return fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
