"""Distributed numbering, running sums, exact medians and size-checked lookups.

A global row number or running sum over an unpartitioned window sends every
row to one task.  Here the rows are range-partitioned and sorted by a global
sort, materialized once in the checkpoint folder so that partition contents
are fixed, numbered inside each partition, and shifted by the sizes (or
sums) of the partitions before them.  Only one row per partition ever
travels to a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import checkpoint

_PID, _LOCAL = "_cl_pid", "_cl_local"

# Lookup tables up to this many rows are broadcast; larger ones are shuffle-joined.
BROADCAST_ROWS = 2_000_000


def _ordered(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Globally sorted, checkpointed copy tagged with partition id and local position."""
    ordered = checkpoint(df.orderBy(*order))
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    return ordered.select("*", F.spark_partition_id().alias(_PID), local.alias(_LOCAL))


def _partition_offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition, the totals of all earlier partitions (one row per partition)."""
    per_part = tagged.groupBy(_PID).agg(*[expr.alias(name) for name, expr in sums.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(_PID, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_off_{name}")
                                   for name in sums])


def global_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx",
                 start: int | Column = 0, dtype: str = "int") -> DataFrame:
    """Add ``name`` = start + 0-based position of each row in ``order``.

    ``order`` must be a total order on the rows for the numbering to be
    repeatable.
    """
    tagged = _ordered(df, order)
    offsets = _partition_offsets(tagged, {"n": F.count(F.lit(1))})
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = tagged.join(F.broadcast(offsets), _PID)
    return out.select(*[c for c in df.columns],
                      (start_col + F.col("_off_n") + F.col(_LOCAL)).cast(dtype).alias(name))


def running_totals(df: DataFrame, order: Sequence[Column | str], columns: Sequence[str],
                   suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``columns`` in ``order`` (a total order)."""
    tagged = _ordered(df, order)
    offsets = _partition_offsets(tagged, {c: F.sum(c) for c in columns})
    within = Window.partitionBy(_PID).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), _PID)
    return out.select(*df.columns, *[(F.col(f"_off_{c}") + F.sum(c).over(within)).alias(c + suffix)
                                     for c in columns])


def exact_median(values: DataFrame, group_cols: Sequence[str], value_col: str,
                 name: str = "median") -> DataFrame:
    """Exact median of an integer-valued column per group, mean of the two middle values.

    Works from the histogram (group, value, count), whose size is bounded by
    the number of distinct values, instead of buffering every value of a
    group the way ``percentile`` does.
    """
    hist = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(
        F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    ranked = hist.select(*group_cols, value_col, "_n", F.sum("_n").over(upto).alias("_cum"),
                         F.sum("_n").over(whole).alias("_total"))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.ceil((F.col("_total") - 1) / 2)
    prev = F.col("_cum") - F.col("_n")

    def at(pos: Column) -> Column:
        return F.max(F.when((prev <= pos) & (pos < F.col("_cum")), F.col(value_col)))

    return ranked.groupBy(*group_cols).agg(((at(lo) + at(hi)) / F.lit(2.0)).cast("double").alias(name))


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner",
                max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is small enough.

    The count is an action on ``lookup``; callers pass lookups that are
    already materialized (checkpointed vocabularies) so it is cheap.
    """
    if lookup.count() <= max_broadcast_rows:
        lookup = F.broadcast(lookup)
    return df.join(lookup, on, how)
