"""Exact per-group ranks and quotas that stay balanced under skew.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each group in
one task, so a group holding a third of all rows becomes a single straggler.
These helpers split each group into buckets of its ordering key, count rows per
bucket (partial aggregation), take running sums over the small bucket table,
and rank rows only inside their bucket.  The result equals a global
``row_number`` over the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                       bucket: Column, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based rank of each row within ``group`` by ``order``.

    ``bucket`` must be monotone in ``order``: a row with a smaller bucket always
    sorts before a row with a larger one.  Ranks are exact for any data; the
    bucket only spreads the work.
    """
    group = list(group)
    b = "_rk_bucket"
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_rk_n"))
    w = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, b, F.coalesce(F.sum("_rk_n").over(w), F.lit(0)).alias("_rk_off"))
    inner = Window.partitionBy(*group, b).orderBy(*order)
    # Ranked before the join, which then finds the rows in order and doesn't sort them again.
    return (with_b.withColumn("_rk_in", F.row_number().over(inner)).join(offsets, on=[*group, b], how="inner")
                  .withColumn(out, (F.col("_rk_off") + F.col("_rk_in") - 1).cast("bigint"))
                  .drop(b, "_rk_off", "_rk_in"))


def bucketed_take(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  bucket: Column, quota: DataFrame, quota_col: str = "quota",
                  flag: str = "taken") -> DataFrame:
    """Add boolean ``flag``: the row is among the first ``quota`` rows of its
    group in ``order``.  ``quota`` has one row per group; groups without a quota
    take nothing.

    Whole buckets below the boundary are taken outright; only the bucket that
    straddles the quota needs its rank.  The window is partitioned by group and
    bucket, so a hot group is sorted by many tasks.
    """
    group = list(group)
    b = "_tk_bucket"
    with_b = df.withColumn(b, bucket)
    counts = with_b.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_tk_n"))
    w = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    bounds = (counts.join(quota.select(*group, F.col(quota_col).alias("_tk_q")), on=group, how="inner")
                    .withColumn("_tk_before", F.coalesce(F.sum("_tk_n").over(w), F.lit(0)))
                    .withColumn("_tk_need", F.col("_tk_q") - F.col("_tk_before"))
                    .select(*group, b, "_tk_n", "_tk_need"))
    joined = with_b.join(bounds, on=[*group, b], how="left")
    inner = Window.partitionBy(*group, b).orderBy(*order)
    full = F.col("_tk_need") >= F.col("_tk_n")
    partial = (F.col("_tk_need") > 0) & (F.col("_tk_need") < F.col("_tk_n"))
    ranked = joined.withColumn(
        "_tk_rank", F.when(partial, F.row_number().over(inner)))
    taken = F.coalesce(full, F.lit(False)) | F.coalesce(partial & (F.col("_tk_rank") <= F.col("_tk_need")),
                                                        F.lit(False))
    return ranked.withColumn(flag, taken).drop(b, "_tk_n", "_tk_need", "_tk_rank")


def hex_prefix_bucket(hex_col: Column, chars: int = 4) -> Column:
    """Leading hex digits of a digest as an integer bucket (monotone in the text)."""
    return F.conv(F.substring(hex_col, 1, chars), 16, 10).cast("int")


def spread_bucket(hex_col: Column, rows: Column, width: int = 4096) -> Column:
    """Buckets of about ``width`` rows for digests of a group that has ``rows`` rows.

    A small group has one bucket, so there are no more buckets to count than groups of
    ``width`` rows or less.
    """
    buckets = F.least(F.ceil(rows / width), F.lit(1 << 16))
    return F.floor(hex_prefix_bucket(hex_col) * buckets / (1 << 16)).cast("int")


#: Levels of digests; each has a quarter as many as the next.
LEVELS = 16


def digest_level(hex_col: Column) -> Column:
    """Level of a hex digest, from 1, monotone in the text.

    The first rows of a group then fill its lowest levels, with at most about three times as many others,
    whatever the group's size.
    """
    return F.ceil(F.length(F.bin(F.conv(F.substring(hex_col, 1, 8), 16, 10).cast("bigint"))) / 2).cast("int")


def counts_up_to(level: Column) -> Column:
    """Aggregate of a group: its rows up to each level."""
    return F.array(*(F.count_if(level <= n) for n in range(1, LEVELS + 1)))


def last_level(up_to: Column, quota: Column) -> Column:
    """The level at which a group's first ``quota`` rows are complete; 0 if it takes none."""
    return F.when(quota > 0, F.size(F.filter(up_to, lambda n: n < quota)) + 1).otherwise(0)


def value_bucket(col: Column, width: int = 1 << 16) -> Column:
    """``col div width``: monotone buckets of a non-negative integer key."""
    return F.floor(col / F.lit(width)).cast("bigint")
