"""Weighted PageRank and circles on a co-membership graph without materializing the pairs.

Two members are linked with weight w(a, b) = number of groups both belong to. Listing every
pair of a group would square the size of large groups, so the ranks are propagated through the
groups instead: with share(a) = rank(a) / W(a) and W(a) = sum over a's groups of (size - 1),

    sum over a != b of rank(a) * w(a, b) / W(a) = sum over b's groups g of S(g) - deg(b) * share(b)

where S(g) is the sum of the shares of g's members and deg(b) the number of b's groups. Each
iteration is two joins and two grouped sums over the membership table, linear in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.config import checkpoint_root, materialize


def comembership_pagerank(
    membership: DataFrame,
    group: str,
    member: str,
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """``member, rank``: the stationary PageRank of the co-membership graph.

    ``membership`` holds one row per (group, member); duplicates are removed. Members whose
    weights sum to zero (alone in all their groups) spread their rank evenly over all members.
    Iterates until the L1 change of the rank vector is below ``tol``; lineage is cut with
    ``checkpoint()`` into the session's checkpoint folder every ``checkpoint_every`` iterations.
    """
    checkpoint_root(membership.sparkSession)
    pairs = membership.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct().checkpoint()
    sizes = pairs.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    nodes = (
        pairs.join(sizes, "g")
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("deg"), F.sum(F.col("size") - 1).alias("weight"))
        .checkpoint()
    )
    total = nodes.count()
    if total == 0:
        return nodes.select(F.col("m").alias(member), F.lit(None).cast("double").alias("rank"))
    state = nodes.withColumn("rank", F.lit(1.0 / total))
    dangling = nodes.filter(F.col("weight") == 0).count() / total
    # Two copies of the membership table, one partitioned by each side of it, so that an iteration moves only ranks and sums.
    partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_member, by_group = (pairs.repartition(partitions, side).cache() for side in ("m", "g"))
    share = F.when(F.col("weight") > 0, F.col("rank") / F.col("weight")).otherwise(F.lit(0.0))
    previous = None
    for step in range(1, max_iter + 1):
        shares = state.select("m", share.alias("share"))
        group_sums = by_member.join(shares, "m").groupBy("g").agg(F.sum("share").alias("s"))
        inflow = by_group.join(group_sums, "g").groupBy("m").agg(F.sum("s").alias("inflow"))
        # Each member receives the share sums of its groups minus its own share once per group.
        received = F.col("inflow") - F.col("deg") * share
        new = state.join(inflow, "m").select(
            "m",
            "deg",
            "weight",
            (F.lit((1.0 - damping) / total) + F.lit(damping) * (received + F.lit(dangling / total))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = new.checkpoint() if step % checkpoint_every == 0 else new.cache()
        summary = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
            F.sum(F.when(F.col("weight") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = new
        state = new.drop("old")
        dangling = summary["dangling"] or 0.0
        if summary["change"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} iterations (last change {summary['change']:.3g})")
    result = state.select(F.col("m").alias(member), "rank").checkpoint()
    for cached in (previous, by_member, by_group):
        if cached is not None:
            cached.unpersist()
    return result


def comembership_circles(membership: DataFrame, group: str, member: str, circles: int = 12, starts: int = 3, passes: int = 12) -> DataFrame:
    """``member, community``: a division of the co-membership graph into circles of high modularity.

    All members start in one of ``circles`` random circles. In every pass each of them looks for the circle that it fits best, and half
    of those who would gain move there, so that neighbours do not swap places for ever. The search runs from several
    starts side by side, and the best division is returned. The best one into k circles reaches at least 1 - 1/k of the quality
    that any number of circles can reach. A circle is named by its least member; members who share no group are their own circles.

    As in :func:`comembership_pagerank`, links are summed through the groups and pairs are never listed: the work of a pass is at most
    ``circles * starts`` rows for each row of the membership table, whatever the size of a group.
    """
    pairs = materialize(membership.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct(), "circle-pairs")
    sizes = pairs.groupBy("g").agg(F.count("*").alias("size"))
    nodes = materialize(pairs.join(sizes, "g").groupBy("m").agg(F.count("*").alias("deg"), F.sum(F.col("size") - 1).alias("weight")), "circle-members")
    alone = nodes.filter("weight = 0").select("m", F.col("m").alias("community"))
    ends = nodes.agg(F.sum("weight")).first()[0]  # each link counts at both its ends
    if not ends:
        return alone.withColumnRenamed("m", member)
    state = nodes.filter("weight > 0").withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(starts))))
    state = materialize(state.withColumns({"circle": F.pmod(F.xxhash64("m", "start"), F.lit(circles)), "step": F.lit(0), "gains": F.lit(True)}), "circles")

    def fits(state: DataFrame) -> DataFrame:
        """For each member and circle it is linked with: ``there``, ``links`` with the others in it, and their weight ``held``."""
        in_group = pairs.join(state.select("m", "start", F.col("circle").alias("there")), "m").groupBy("g", "start", "there").agg(F.count("*").alias("n"))
        near = pairs.join(in_group, "g").groupBy("m", "start", "there").agg(F.sum("n").alias("links"))
        held = state.groupBy("start", F.col("circle").alias("there")).agg(F.sum("weight").alias("held"))
        own = F.col("there") == F.col("circle")
        found = near.join(state, ["m", "start"]).join(F.broadcast(held), ["start", "there"])  # circles * starts rows at most
        return found.withColumns({"own": own, "links": F.col("links") - F.when(own, F.col("deg")).otherwise(0), "held": F.col("held") - F.when(own, F.col("weight")).otherwise(0)})

    for _ in range(passes):
        gain = F.col("links") - F.col("weight") * F.col("held") / float(ends)
        best = fits(state).groupBy("m", "start", "deg", "weight", "circle", "step").agg(F.max(F.struct(gain.alias("gain"), "own", "there")).alias("best"))
        turn = F.pmod(F.xxhash64("m", "start", "step"), F.lit(2)) == 0
        state = materialize(best.select(
            "m", "deg", "weight", "start", F.when(turn, F.col("best.there")).otherwise(F.col("circle")).alias("circle"),
            (F.col("step") + 1).alias("step"), (~F.col("best.own")).alias("gains"),
        ), "circles")
        if state.filter("gains").isEmpty():
            break
    quality = fits(state).filter("own").groupBy("start").agg(F.sum(F.col("links") - F.col("weight") * (F.col("held") + F.col("weight")) / float(ends)).alias("quality"))
    chosen = state.filter(F.col("start") == quality.agg(F.max_by("start", "quality")).first()[0])
    names = chosen.groupBy("circle").agg(F.min("m").alias("community"))
    return chosen.join(names, "circle").select("m", "community").union(alone).withColumnRenamed("m", member)
