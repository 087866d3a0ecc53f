"""Connected components over an edge table of any size, by alternating star contraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.session import materialize

CENTRES = 4
GROWTH = 8
PARITY_WORDS = 16


def _stars(pairs: DataFrame) -> DataFrame:
    """Each node u with neighbours v, and the smallest id among u and its neighbours."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
    return pairs.join(smallest, "u")


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every id on an edge.

    Each round hangs the larger neighbours of every node, then the node itself and its
    smaller neighbours, under the smallest one, until the edges form stars. Rounds grow
    with the logarithm of the longest chain. A hub is aggregated before the shuffle, and
    its join is an inner join that adaptive execution may split. Ids may be of any
    ordered type; edges with a null end are ignored.
    """
    now = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), F.isnull(left).alias("l"), F.isnull(right).alias("r"))
    now = materialize(now.where("NOT l AND NOT r AND u != v").select("u", "v").distinct())
    mark = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        stars = _stars(large)
        small = stars.select(F.col("v").alias("u"), F.col("m").alias("v")).union(stars.select("u", F.col("m").alias("v")))
        now = materialize(small.where("u != v").distinct())
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if seen == mark:
            break
        mark = seen
    leaves = now.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return leaves.union(now.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def parity_words(hashes: str = "h") -> Column:
    """Aggregate: how often each of PARITY_WORDS * 64 places is hit by the hashes of a set, odd or even, as 64-bit words."""
    bit = f"shiftleft(1L, cast(({hashes} >> 4) & 63 AS int))"
    return F.array(*[F.expr(f"bit_xor(if({hashes} & {PARITY_WORDS - 1} = {k}, {bit}, 0L))") for k in range(PARITY_WORDS)])


def may_share(percent: int, a: str = "a", b: str = "b") -> Column:
    """Whether two sets, known by ``size`` and ``parity``, may share ``percent`` % of their union. Never false for sets that do.

    Each place whose parity differs takes an element that only one of the sets has.
    """
    apart = " + ".join(f"bit_count({a}.parity[{k}] ^ {b}.parity[{k}])" for k in range(PARITY_WORDS))
    sizes = f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size)"
    return F.expr(f"{sizes} AND {100 + percent} * ({apart}) <= {100 - percent} * ({a}.size + {b}.size)")


def bucket_components(members: DataFrame, sets: DataFrame, percent: int, confirm: Callable[[DataFrame], DataFrame], centres: int = CENTRES) -> DataFrame:
    """Columns ``id`` and ``component`` of all confirmed pairs within buckets, without comparing every pair.

    ``members`` holds (id, bucket), ``sets`` the (id, size, parity) of each member's set, and
    ``confirm`` returns those of the distinct pairs (a, b) that are linked, which takes sets
    that share ``percent`` % of their union. Pairs that size and parity rule out are never
    written. Members with the most company in all their buckets are the first centres: the
    origin of many edited copies is one, and links them at once. Later rounds draw more
    centres and compare them with members of other components. A member that has been a
    centre leaves its bucket; a bucket is done when those left are one component. So a group
    of near copies costs about as many comparisons as it has members.
    """
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket").select("id", "bucket", "n"))
    known = members.groupBy("id").agg(F.sum("n").alias("company")).join(sets, "id")
    known = known.select("id", "company", F.struct("size", "parity").alias("set"))
    turn = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("company"), "id"))
    live = materialize(members.join(known, "id").select("bucket", "id", F.col("id").alias("component"), turn.alias("turn"), "set"))
    until, groups = 1, None
    while True:
        drawn = live.where(F.col("turn") <= until).select("bucket", F.col("id").alias("centre"), F.col("component").alias("own"), F.col("turn").alias("first"), F.col("set").alias("other"))
        pairs = live.join(drawn, "bucket").where("component != own AND turn > first").where(may_share(percent, "set", "other"))
        links = confirm(materialize(pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()))
        groups = connected_components(links if groups is None else links.union(groups))
        now = live.where(F.col("turn") > until).drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        spread = now.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("bucket")
        live = materialize(now.join(spread, "bucket").select(*live.columns))
        if live.isEmpty():
            return groups
        until = until * GROWTH if until > 1 else centres
