"""Choosing documents so that their sources meet target weights.

Sources form a tree, such as domain, language and source. A token budget is
shared out from the root: each node splits its budget among its children by
weight. A child that can't use its share (all its tokens, as often as they may
repeat) passes the rest to its siblings, and only what a whole branch can't use
reaches other branches.

Each leaf then takes its budget from its documents in a seeded order: whole
epochs first, then the beginning of the next epoch, which has an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import checkpointed

BUCKETS = 4096


def shared_out(budget: float, weights: dict, limits: dict) -> dict:
    """Split ``budget`` by weight; what exceeds a limit goes to the others by weight."""
    out, open_ = {}, dict(weights)
    while open_:
        total = sum(open_.values())
        full = [k for k, w in open_.items() if budget * w / total >= limits[k]]
        if not full:
            return out | {k: budget * w / total for k, w in open_.items()}
        for k in full:
            out[k] = limits[k]
            budget -= limits[k]
            del open_[k]
    return out


def target_shares(siblings: list[tuple], totals: dict, weights: dict, temperature: float) -> dict[tuple, float]:
    """The share of each sibling: its weight, or its part of what the weights leave."""
    size = {c: totals[c] ** temperature for c in siblings if c not in weights}
    # Never quite nothing, so that those without a weight can take what the others can't use.
    left = max(1 - sum(weights[c] for c in siblings if c in weights), 1e-9)
    return {c: weights[c] if c in weights else left * size[c] / sum(size.values()) for c in siblings}


def leaf_budgets(supply: dict[tuple, int], budget: float, weights: dict[tuple, float], epochs: int,
                 temperature: float) -> dict[tuple, float]:
    """Tokens to take from each leaf. Keys are paths from the root.

    ``weights`` may give any node its target share among its siblings. The others
    divide what is left, by their supply to the power of ``temperature``.
    """
    depth = len(next(iter(supply), ()))
    totals: dict[tuple, int] = {}
    for path, tokens in supply.items():
        for level in range(depth + 1):
            totals[path[:level]] = totals.get(path[:level], 0) + tokens
    children: dict[tuple, list[tuple]] = {}
    for path in totals:
        if path:
            children.setdefault(path[:-1], []).append(path)
    out = {(): min(budget, epochs * totals.get((), 0))}
    for level in range(depth):
        for node in [p for p in out if len(p) == level]:
            own = [c for c in children[node] if totals[c]]
            out |= shared_out(out[node], target_shares(own, totals, weights, temperature),
                              {c: epochs * totals[c] for c in own})
    return {path: out.get(path, 0.0) for path in supply}


def mixed(docs: DataFrame, levels: list[Column], tokens: Column, key: str = "doc_id", share: float = 0.8,
          weights: dict[tuple, float] | None = None, epochs: int = 4, temperature: float = 0.7,
          seed: int = 0) -> DataFrame:
    """The documents to read, once per epoch: (key, path, epoch, n_tokens, take_tokens).

    ``levels`` are the tree's levels from the root down and ``tokens`` a
    document's size. The budget is ``share`` of all tokens. ``take_tokens`` is
    less than ``n_tokens`` for the document that completes a leaf's budget.
    A missing level reads as an empty name, and documents without tokens are
    never chosen. Only totals per leaf reach the driver, so the tree should have
    far fewer leaves than there are documents.

    A leaf is cut in ``BUCKETS`` parts by the order's hash. Only the part in
    which the budget ends is sorted, so the size of a leaf doesn't matter.
    """
    path = F.array(*(F.coalesce(level.cast("string"), F.lit("")) for level in levels))
    rows = (docs.select(F.col(key).alias("key"), path.alias("path"), F.coalesce(tokens, F.lit(0)).cast("long").alias("n"))
            .where("n > 0"))
    rows = checkpointed(rows)
    supply = {tuple(r["path"]): r["n"] for r in rows.groupBy("path").agg(F.sum("n").alias("n")).collect()}
    spark = docs.sparkSession
    plan = [(list(p), int(b // supply[p]), int(b % supply[p]))
            for p, b in leaf_budgets(supply, share * sum(supply.values()), weights or {}, epochs, temperature).items()]
    plan = spark.createDataFrame(plan, "path array<string>, whole int, rest bigint")

    order = F.xxhash64(F.lit(seed), "whole", "key")
    planned = (rows.join(plan, "path").withColumn("order", order)
               .withColumn("bucket", F.shiftrightunsigned("order", 64 - (BUCKETS.bit_length() - 1))))
    sizes = planned.groupBy("path", "bucket").agg(F.sum("n").alias("size"))
    along = Window.partitionBy("path").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("size").over(along), F.lit(0)))
    cut = (sizes.join(plan.select("path", "rest"), "path")
           .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
           .select("path", F.col("bucket").alias("cut"), "before"))
    planned = planned.join(cut, "path", "left")
    inside = Window.partitionBy("path", "bucket").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, -1)
    last = planned.where(F.col("bucket") == F.col("cut")).withColumn(
        "left", F.col("rest") - F.col("before") - F.coalesce(F.sum("n").over(inside), F.lit(0)))
    partial = (planned.where(F.col("bucket") < F.col("cut")).withColumn("take", F.col("n"))
               .unionByName(last.withColumn("take", F.least("n", "left")).drop("left").where("take > 0"))
               .withColumn("epoch", F.col("whole")))
    whole = (planned.where("whole > 0").withColumn("take", F.col("n"))
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("whole") - 1))))
    return whole.unionByName(partial).select(F.col("key").alias(key), "path", "epoch", F.col("n").alias("n_tokens"),
                                             F.col("take").alias("take_tokens"))
