"""Mix sources to target weights by Sainte-Laguë apportionment.

Each source gets a share of the mix by weight, but never more than a set
multiple of its own words.  Sources are dealt into shards of similar size, and
blocks of equal word count go to the shards by highest quotient (target over
1, 3, 5, ...), which gives every shard an integer quota.  A shard lays its
documents out in a seeded order and takes its blocks from the front, once more
from the front when the quota exceeds the shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlab.llm.words import words_of
from cohortlab.operators.indexing import global_index, running_totals
from cohortlab.session import checkpoint


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """Target words of each source: ``(source, source_size, target)``.

    ``sources`` holds one row per source with its size.  Sources in code point
    order, null last, weigh ``weights`` in turn and split ``share`` times all
    words; what exceeds ``repeats`` times a source's own words goes to the
    others by weight, until no source is above.  An empty source has target 0.
    """
    ordered = global_index(sources.select("source", "source_size"), [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    filled = running_totals(
        ordered.select("*", weight.alias("weight"), (F.col("source_size") * F.lit(float(repeats))).alias("cap")).select(
            "*", (F.col("cap") / F.col("weight")).alias("level")), ["level", "place"], ["cap", "weight"])
    total = filled.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    # The sources that fill up first are capped; the level is what the others get per unit of weight.
    level = (F.col("words") * F.lit(float(share)) - (F.col("cap_cum") - F.col("cap"))) / (
        F.col("weights") - (F.col("weight_cum") - F.col("weight")))
    steps = filled.join(F.broadcast(total)).select("source", "source_size", "cap", "weight", "place", "level",
                                                   level.alias("offered"))
    first_open = F.min_by("offered", F.struct("level", "place"))
    final = steps.where("offered <= level").agg(first_open.alias("final"))
    return steps.join(F.broadcast(final)).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), "cap")).alias("target"))


def apportion(cells: DataFrame, votes: str, seats: str, total_seats: int, total_votes: float) -> DataFrame:
    """Add to each cell its integer quota of ``total_seats`` by highest quotients.

    A cell surely gets the seats its votes earn at the largest divisor that
    rounding could lead to; only quotients near the boundary are ranked.  Ties
    go to the cell that comes first by ``cell``.
    """
    n_cells = cells.count()
    if not total_seats or not n_cells or total_votes <= 0:
        return cells.select("*", F.lit(0).cast("long").alias(seats))
    even = F.col(votes) * F.lit(total_seats / total_votes)
    slack = even * F.lit(n_cells / (2.0 * total_seats)) + 1
    cells = cells.select("*", F.greatest(F.lit(0), F.floor(even - slack)).cast("long").alias("_sure"),
                         F.ceil(even + slack).cast("long").alias("_most"))
    left = total_seats - cells.agg(F.sum("_sure")).first()[0]
    quotients = cells.where(F.col(votes) > 0).select(
        "cell", votes, F.explode(F.sequence("_sure", "_most")).alias("_seat")).select(
        "cell", (F.col(votes) / (2 * F.col("_seat") + 1)).alias("_quotient"), "_seat")
    won = global_index(quotients, [F.desc("_quotient"), "cell", "_seat"], "_rank", dtype="long").where(
        F.col("_rank") < left).groupBy("cell").agg(F.count("*").alias("_won"))
    return cells.join(won, "cell", "left").select(
        *[c for c in cells.columns if c[0] != "_"], (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias(seats))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                block_words: int = 64, shard_docs: int = 2000, seed: int = 7, doc_id: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken``, one row per row of
    ``docs``; other columns are ignored.  A null or blank text has size 0 and is
    never taken; a null source is a source of its own.  The result depends only
    on the rows and the seed.
    """
    size = F.size(words_of(F.col(text))).cast("long")
    sized = checkpoint(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size")))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = checkpoint(source_targets(per_source, weights, share, repeats).join(
        per_source.select(F.col("source").alias("_s"), "n_docs"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    dealt = sized.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "source", "size", "source_size", "target", order.alias("_order"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.ceil(F.col("n_docs") / shard_docs)).alias("shard"))
    cell = F.concat_ws("|", F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n")), F.col("shard").cast("string"))
    dealt = dealt.withColumn("cell", cell)
    shards = checkpoint(dealt.groupBy("cell", "source_size", "target").agg(F.sum("size").alias("shard_size")).select(
        "cell", "shard_size", F.coalesce(F.col("target") * F.col("shard_size") / F.nullif("source_size", F.lit(0)),
                                         F.lit(0.0)).alias("votes")))
    total = shards.agg(F.coalesce(F.sum("votes"), F.lit(0.0))).first()[0]
    quotas = apportion(shards, "votes", "blocks", round(total / block_words), total)
    taken = _taken(F.col("size"), F.col("shard_size"), F.col("_before"), F.col("blocks") * block_words, repeats)
    before = F.sum("size").over(Window.partitionBy("cell").orderBy("_order", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size")
    return dealt.join(quotas, "cell").select("*", before.alias("_before")).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _taken(size: Column, shard: Column, before: Column, words: Column, repeats: int) -> Column:
    """Words of a document among the first ``words`` of its shard, laid out ``repeats`` times in a row."""
    return sum((F.greatest(F.lit(0), F.least(size, words - shard * turn - before)) for turn in range(1, repeats)),
               F.greatest(F.lit(0), F.least(size, words - before)))
