"""Mixing sources to target weights, split over output shards.

Each source is dealt into a fixed number of blocks by a hash of its documents, so a
block is a random sample of the source.  A source whose target exceeds its size is
passed over several times; the last pass stops inside one block.  The blocks that
the mix takes are a quota per source, and a tree of multivariate hypergeometric
draws splits these quotas exactly among the output shards.  What remains is one row
of numbers a source, from which each document works out its copies and their shards
on its own.  Sources can be as many as web hosts: their rows are a table like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcorpus.operators.ranking import bucketed_positions
from tabcorpus.session import materialize

BLOCKS = 1024
MOST_PASSES = 3
#: Sources whose quotas are split together, by one tree.
TOGETHER = 4096
#: Single documents that fill what the last pass leaves of a target.
FILLERS = 4


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def with_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_PASSES) -> DataFrame:
    """Add ``place`` and ``target``, the words to take, to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, get the weights in turn and share the words of
    all sources by weight.  None gets more than ``most`` times its size; what it can't take
    is shared among the others in the same way.  So there is one level, the words for each
    unit of weight, that all sources below their limit have; it rises until it stands still.
    """
    prefix = F.conv(F.rpad(F.substring(F.hex(F.left("source", F.lit(3))), 1, 6), 6, "0"), 16, 10).cast("int")
    placed = bucketed_positions(sizes.withColumn("_all", F.lit(0)), ["_all"], [F.asc_nulls_last("source")],
                                F.coalesce(prefix, F.lit(2**31 - 1)), "place").drop("_all")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))
    placed = materialize(placed.withColumns({"weight": weight, "limit": most * F.col("source_size")}), "mix-sources")
    level, before = 0.0, None
    while level != before:
        free = F.col("limit") >= F.col("weight") * F.lit(level)
        total, full, open_ = placed.agg(
            F.sum("source_size"), F.sum(F.when(~free, F.col("limit")).otherwise(0)),
            F.sum(F.when(free, F.col("weight")).otherwise(0))).first()
        before, level = level, max(level, (total - full) / open_) if open_ else level
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(level))
    return placed.withColumn("target", target).drop("weight", "limit")


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to shards of near-equal block counts: a row a source, a column a shard.

    Shards are halved again and again; the left half's blocks are one multivariate
    hypergeometric draw from those at the node, as if all blocks had been shuffled.
    """
    if shards == 1:
        return quotas.reshape(-1, 1)
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def with_blocks(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``block`` and ``block_key``, a document's place within its block."""
    key = F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit(""))))
    return (documents.withColumn("block_key", key)
            .withColumn("block", F.pmod(F.shiftrightunsigned("block_key", 40), F.lit(BLOCKS)).cast("int")))


def _of_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to a table of sources; a null source is one like any other."""
    table = table.withColumnRenamed("source", "_source")
    return rows.join(table, rows["source"].eqNullSafe(table["_source"]), how).drop("_source")


def last_pass(sized: DataFrame, blocks: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last, partial pass stops: ``cut_block``, ``cut_key`` and ``fillers``.

    It takes the blocks before ``cut_block`` and that block's documents up to ``cut_key``.
    What is then left of the target is filled with single documents: the one that comes
    nearest, and again while that helps.
    """
    until = Window.partitionBy("source").orderBy("block")
    cut = materialize(
        _of_source(blocks.withColumn("until", F.sum("size").over(until)), sources.select("source", "rest"))
        .where(F.col("until") > F.col("rest")).groupBy("source")
        .agg(F.min(F.struct("block", (F.col("rest") - F.col("until") + F.col("size")).alias("left"))).alias("cut"))
        .select("source", F.col("cut.block").alias("cut_block"), F.col("cut.left").alias("left")), "mix-cuts")
    inside = Window.partitionBy("source").orderBy("block_key").rangeBetween(Window.unboundedPreceding, 0)
    ends = (_of_source(sized, cut).where(F.col("block") == F.col("cut_block"))
            .withColumn("until", F.sum("size").over(inside)).where(F.col("until") <= F.col("left"))
            .groupBy("source").agg(F.max("block_key").alias("cut_key"), F.max("until").alias("until")))
    gaps = _of_source(cut, ends, "left").select(
        "source", "cut_block", "cut_key", (F.col("left") - F.coalesce("until", F.lit(0))).alias("gap"),
        F.array().cast("array<bigint>").alias("fillers"))
    gaps = materialize(gaps, "mix-gaps")
    beyond = (F.col("block") > F.col("cut_block")) | (
        (F.col("block") == F.col("cut_block")) & F.coalesce(F.col("block_key") > F.col("cut_key"), F.lit(True)))
    off = F.abs(F.col("size") - F.col("gap"))
    for _ in range(FILLERS):
        best = (_of_source(sized, gaps).where(beyond & (off < F.col("gap")) & ~F.array_contains("fillers", F.col("block_key")))
                .groupBy("source").agg(F.min(F.struct(off.alias("off"), "block_key", "size")).alias("best")))
        gaps = materialize(_of_source(gaps, best, "left").select(
            "source", "cut_block", "cut_key", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
            F.array_compact(F.array_append("fillers", F.col("best.block_key"))).alias("fillers")), "mix-gaps")
    return gaps.drop("gap")


def mixing_plan(sized: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """One row a source: its target, its passes, where the last pass stops, and its blocks by shard.

    ``sized`` has ``source``, ``size``, ``block`` and ``block_key``.
    """
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), "mix-blocks")
    sources = with_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.when(F.col("source_size") > 0, F.least(F.lit(MOST_PASSES), F.floor(F.col("target") / F.col("source_size"))))
    sources = sources.withColumn("passes", F.coalesce(passes, F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    plan = _of_source(sources, last_pass(sized, blocks, sources), "left").withColumn(
        "quota", (F.col("passes") + F.col("cut_block").isNotNull().cast("int")) * BLOCKS)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        parts = split_quotas(rows["quota"].to_numpy(np.int64), shards, np.random.default_rng([seed, rows["place"].iloc[0]]))
        return pd.DataFrame({"place": rows["place"], "bounds": np.cumsum(parts, 1).tolist()})

    bounds = (plan.select("place", "quota").groupBy(F.floor(F.col("place") / TOGETHER))
              .applyInPandas(split, "place bigint, bounds array<bigint>"))
    strides = [next(x for x in range(int(n * 0.618), n + 2) if math.gcd(x, n) == 1)
               for n in range(BLOCKS, (MOST_PASSES + 1) * BLOCKS + 1, BLOCKS)]
    stride = F.coalesce(F.get(F.array(*map(F.lit, strides)), (F.col("quota") / BLOCKS).cast("int") - 1), F.lit(1))
    return materialize(plan.withColumn("stride", stride).join(bounds, "place").drop("place", "rest"), "mix-plan")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``: the output shard of each time that the mix takes the document.

    ``documents`` has ``source``, ``block`` and ``block_key``.  Block number ``n`` of a source's
    quota stands at ``n * stride`` modulo the quota, which visits every place once.
    """
    no = F.lit(False)
    last = F.coalesce(F.col("block") < F.col("cut_block"), no) | F.coalesce(
        (F.col("block") == F.col("cut_block")) & (F.col("block_key") <= F.col("cut_key")), no
    ) | F.coalesce(F.array_contains("fillers", F.col("block_key")), no)
    times = F.col("passes") + last.cast("int")
    place = lambda n: F.pmod((n * BLOCKS + F.col("block")) * F.col("stride"), F.col("quota"))
    shard = lambda n: F.size(F.filter("bounds", lambda b: b <= place(n)))
    copies = F.when(times > 0, F.transform(F.sequence(F.lit(0), times - 1), shard)).otherwise(
        F.array().cast("array<int>"))
    return _of_source(documents, plan).withColumn("copies", copies).drop(
        "passes", "cut_block", "cut_key", "fillers", "quota", "stride", "bounds")


def in_output_shards(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """The mix: ``output_shard`` and the document as ``row``, once for each time that it is taken.

    Rows of an output shard stand together in a few partitions, shuffled within each.
    """
    base = with_blocks(documents.select("doc_id", "text", "source"), seed).withColumn("size", word_count())
    sized = materialize(base.select("source", "size", "block", "block_key"), "mix-sizes")
    # The documents' own columns stand in one struct, so none of them can clash with the plan's.
    whole = with_blocks(documents.select("doc_id", "text", "source", F.struct("*").alias("row")), seed)
    taken = with_copies(whole.select("source", "block", "block_key", "row"), mixing_plan(sized, shards, seed))
    rows = taken.select("row", "block", "block_key", F.posexplode("copies").alias("copy", "output_shard"))
    return (rows.repartition("output_shard", F.pmod("block", F.lit(16)))
            .sortWithinPartitions("output_shard", F.xxhash64(F.lit(seed), "block_key", "copy")).select("output_shard", "row"))


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix in the documents' own columns, output shard by output shard.

    A null source is one like any other.  Empty and null texts have no words; each is
    taken as often as its block is.
    """
    return in_output_shards(documents, seed=seed).select("row.*")


def write_mix(documents: DataFrame, folder: str, shards: int = 16, seed: int = 0) -> None:
    """Write the mix to a folder for each output shard, each file in shuffled order."""
    in_output_shards(documents, shards, seed).select("output_shard", "row").write.partitionBy("output_shard").parquet(folder)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target.

    Documents of a null source form a source of their own; an empty or null text is
    placed like any other and adds no words.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    sized = materialize(with_blocks(documents).withColumn("size", word_count()).drop("text"), "mix-sizes")
    taken = with_copies(sized, mixing_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("copies")).alias("taken"), "source", "copies")
