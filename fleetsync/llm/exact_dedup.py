"""Exact duplicates by an extendible-hash index kept as files in the shared folder.

Each document's hash, id and digest form one index entry. The directory doubles until no
bucket holds more entries than its capacity; a bucket that cannot be split further, since
its entries share one hash, continues on overflow pages. Buckets are written as files
sorted by key. Hashes held by several entries are then settled by comparing the texts
themselves, so two texts that collide stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.text import one_spaced
from fleetsync.session import work_folder

BUCKET_CAPACITY = 100_000
MAX_DEPTH = 12


def split_directory(counts: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int, int]]:
    """Double the directory until every bucket fits, and list (cell, bucket, pages).

    ``counts`` holds the entries of each cell, the top ``max_depth`` bits of the hash. A
    bucket is named by its depth and prefix; only overfull buckets are split. At full depth
    a bucket gets as many pages as its entries need.
    """
    settled, pending, depth = [], {0: sorted(counts)}, 0
    while pending:
        split: dict[int, list[int]] = {}
        for prefix, cells in pending.items():
            total = sum(counts[c] for c in cells)
            if total <= capacity or depth == max_depth:
                settled += [(c, (1 << depth) | prefix, -(-total // capacity)) for c in cells]
            else:
                for c in cells:
                    split.setdefault(c >> (max_depth - depth - 1), []).append(c)
        pending, depth = split, depth + 1
    return settled


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) and return its entries: bucket, page, key, doc_id, text_sha256.

    The directory has at most 2**max_depth cells, whatever the number of documents, so it
    may pass through the driver and be broadcast.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "text-index")
    text = one_spaced(F.col("text"))
    entries = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    entries = entries.withColumn("cell", F.shiftrightunsigned("key", 64 - max_depth).cast("int"))
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.schema(entries.schema).parquet(f"{folder}/entries")
    counts = {r["cell"]: r["count"] for r in entries.groupBy("cell").count().collect()}
    directory = spark.createDataFrame(split_directory(counts, capacity, max_depth), "cell int, bucket int, pages int")
    paged = entries.join(F.broadcast(directory), "cell").withColumn("page", F.expr("pmod(xxhash64(doc_id), pages)").cast("int"))
    paged = paged.select("bucket", "page", "key", "doc_id", "text_sha256")
    paged.repartition("bucket", "page").sortWithinPartitions("bucket", "page", "key").write.partitionBy("bucket").parquet(f"{folder}/buckets")
    return spark.read.schema(paged.schema).parquet(f"{folder}/buckets")


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space becomes one
    space; a null text counts as empty. The smallest doc_id of a group is kept. Rows that
    repeat a doc_id each count in group_size and each give a row; a null doc_id is only
    kept when no other row has its text.
    """
    docs = docs.select("doc_id", "text")
    index = build_index(docs, capacity, max_depth)
    shared = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    suspects = index.join(shared, "key").select(F.col("doc_id").alias("id"), "key").distinct()
    texts = docs.join(suspects, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "key", one_spaced(F.col("text")).alias("text"))
    texts = texts.where(F.xxhash64("text") == F.col("key"))
    groups = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    copies = texts.join(groups, ["key", "text"]).select(F.col("doc_id").alias("id"), F.sha2("text", 256).alias("sha"), "keep_id", "group_size").distinct()
    match = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_sha256") == F.col("sha"))
    found = index.join(copies, match, "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents of a folder of tables."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
