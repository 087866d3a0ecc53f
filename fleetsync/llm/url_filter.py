"""URL filtering by rules and, where no rule speaks, by boosted trees on lexical features.

The URLs that a rule decides are the labelled ones. Gradient-boosted trees learn from a
bounded sample of them how blocked URLs look: length, depth, digits, entropy, parameters
and how often URLs with the same host ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SAMPLE_URLS = 10_000
TREES, DEPTH = 10, 3
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "suffix_share", "suffix_seen"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path; both empty for a null or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or above it, and whose path begins the URL's; null if none is."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path) with the features that come from the text of the URL alone."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    entropy = F.expr("aggregate(array_distinct(split(_url, '')), 0D, (a, c) -> a - if(c = '', 0D, (_n - length(replace(_url, c, ''))) / _n * log2((_n - length(replace(_url, c, ''))) / _n)))")
    out = pages.withColumns({"_url": url, "_n": n.cast("double")})
    return out.withColumns({
        "length": F.length("_url").cast("double"),
        "host_length": F.length("host").cast("double"),
        "depth": F.size(F.array_remove(F.split("path", "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace("_url", "[^0-9]", "")) / F.col("_n"),
        "entropy": entropy,
        "parameters": F.length(F.regexp_replace("_url", "[^=]", "")).cast("double"),
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
        "labels": F.size(F.split("host", "\\.")).cast("double"),
        "suffix": F.substring_index("host", ".", -2),
    }).drop("_url", "_n")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, sample: int = SAMPLE_URLS) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, block_score.

    ``verdict`` is the rule's, or else that of trees trained on at most ``sample`` URLs
    that rules decide. If these are all of one kind the rest gets that verdict, and if
    there are none it is allowed. ``block_score`` is null unless trees judged the URL.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule])[F.col("rule")] if rules else F.lit(None).cast("string")
    judged = lexical_features(judged.withColumn("ruled", ruled))
    label = (F.col("ruled") == "block").cast("double")
    shares = judged.where("ruled IS NOT NULL").groupBy("suffix").agg(((F.sum(label) + 1) / (F.count("*") + 2)).alias("share"), F.count("*").alias("seen"))
    judged = judged.join(shares, "suffix", "left").withColumns({"suffix_share": F.coalesce("share", F.lit(0.5)), "suffix_seen": F.coalesce(F.log1p("seen"), F.lit(0.0))})
    labelled = judged.where("ruled IS NOT NULL").select(*FEATURES, label.alias("label"), F.xxhash64("page_id", "url").alias("draw"))
    labelled = labelled.orderBy("draw", *FEATURES).limit(sample).drop("draw").persist()
    kinds = [r.label for r in labelled.select("label").distinct().collect()]
    if len(kinds) == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors.transform(labelled))
        judged = model.transform(vectors.transform(judged)).withColumn("score", vector_to_array("probability")[1])
        learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    else:
        judged = judged.withColumn("score", F.lit(None).cast("double"))
        learned = F.lit("block" if kinds == [1.0] else "allow")
    labelled.unpersist()
    score = F.when(F.col("ruled").isNull(), F.col("score"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), score.alias("block_score"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts for every page URL of a folder of tables."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"))
