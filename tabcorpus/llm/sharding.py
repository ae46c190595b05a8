"""Placing records in shards through a fixed number of virtual slots.

A record's slot is a hash of the record, so it never changes.  Only the small map
from slots to shards decides where data lies: it is built from the bytes of each
slot, stored by version, and edited, not rebuilt, when shards grow uneven or their
number changes.  Everything here is DataFrame functions; tables of slots have at
most as many rows as there are slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcorpus.session import materialize, scratch_folder

SLOTS = 8192


def virtual_slot(*identity: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; nulls in its identity are values like any other."""
    return F.pmod(F.xxhash64(*identity), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """``bytes`` and ``rows`` of each ``virtual_slot`` that has records."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """Give every slot a shard so that shards hold near-equal bytes.

    The result has ``version``, ``virtual_slot``, ``shard``, ``bytes`` and ``rows``.
    With a ``previous`` map, a slot keeps its shard unless that shard no longer
    exists or its larger slots already fill it to its share (plus ``slack``); only
    the slots given up are placed again.  Its slots that have no records now stay in
    the map, so records that return to them find their shard.  Slots are placed by falling size, each
    into the shard with the fewest bytes.  No records give an empty map.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if previous is None:
        owned = sizes.withColumns({"owner": F.lit(None).cast("int"), "version": F.lit(1)})
    else:
        old = previous.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("owner"))
        version = previous.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"))
        owned = sizes.join(old, "virtual_slot", "full").fillna(0, ["bytes", "rows"]).crossJoin(F.broadcast(version))
    by_size = Window.partitionBy("owner").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy("version")) * ((1 + slack) / shards)
    fits = (F.sum("bytes").over(by_size) <= share) | (F.col("bytes") == 0)
    owned = owned.withColumn("kept", F.when(F.col("owner").isNotNull() & fits, F.col("owner")))
    slot = F.struct("bytes", "virtual_slot", "rows", "kept")
    all_slots = owned.groupBy("version").agg(
        F.sort_array(F.collect_list(slot), asc=False).alias("slots"))  # at most one element a slot
    load = "struct<bytes:bigint,shard:int>"
    kept_bytes = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.struct(
        F.aggregate(F.filter("slots", lambda s: s.kept == shard), F.lit(0).cast("bigint"),
                    lambda total, s: total + s.bytes).alias("bytes"), shard.alias("shard")).cast(load))
    start = F.struct(F.array_sort(kept_bytes).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))

    def place(done: Column, s: Column) -> Column:
        least = done.loads[0]
        fuller = F.array(F.struct((least.bytes + s.bytes).alias("bytes"), least.shard.alias("shard")).cast(load))
        return F.struct(
            F.array_sort(F.concat(F.slice(done.loads, 2, shards), fuller)).alias("loads"),
            F.concat(done.shards, F.array(least.shard)).alias("shards"))

    moved = F.filter("slots", lambda s: s.kept.isNull())
    placed = all_slots.select("version", "slots", moved.alias("moved"),
                              F.aggregate(moved, start, place, lambda done: done.shards).alias("to"))
    rows = F.concat(
        F.transform(F.filter("slots", lambda s: s.kept.isNotNull()), lambda s: F.struct(
            s.virtual_slot.alias("virtual_slot"), s.kept.alias("shard"), s.bytes.alias("bytes"), s.rows.alias("rows"))),
        F.transform("moved", lambda s, i: F.struct(
            s.virtual_slot.alias("virtual_slot"), F.get("to", i).alias("shard"), s.bytes.alias("bytes"),
            s.rows.alias("rows"))))
    return placed.select("version", F.inline(rows))


def save_map(slots: DataFrame, folder: str) -> None:
    """Add a map to the folder that keeps every version; an existing version is never replaced."""
    version = slots.select("version").first()
    if version is not None:
        slots.drop("version").coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version[0]}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored map, by default the newest."""
    stored = spark.read.schema("virtual_slot int, shard int, bytes bigint, rows bigint, version int").parquet(folder)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def next_map(sizes: DataFrame, shards: int, folder: str | None = None) -> DataFrame:
    """Edit the newest map of ``folder`` for these sizes, or make the first, and store it there.

    Without a ``folder`` the map goes to a new one under the checkpoint folder.
    """
    spark = sizes.sparkSession
    folder = folder or scratch_folder(spark, "slot-maps")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    stored = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    slots = materialize(slot_map(sizes, shards, load_map(spark, folder) if stored else None), "slot-map")
    save_map(slots, folder)
    return slots


def with_shard(records: DataFrame, slots: DataFrame) -> DataFrame:
    """Add each record's ``shard`` by its ``virtual_slot``; the records are not shuffled."""
    owner = slots.select("virtual_slot", "shard")
    return records.drop("shard").join(F.broadcast(owner), "virtual_slot", "left")


def with_position(records: DataFrame, slots: DataFrame, *order: str) -> DataFrame:
    """Number the records of each shard from 0 without gaps, as ``position``.

    Each slot is numbered on its own and starts where the slots before it in the
    same shard end, so no task sees a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    start = slots.select("virtual_slot", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slot_start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    return (records.drop("slot_start").join(F.broadcast(start), "virtual_slot", "left")
            .withColumn("position", F.col("slot_start") + within - 1).drop("slot_start"))


def text_bytes(text: str = "text") -> Column:
    """Stored size of a text: its UTF-8 bytes (a null has none) and 8 more for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def document_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size``, ``text_crc32`` and ``virtual_slot``; columns of these names are replaced."""
    return (documents
            .withColumns({"size": text_bytes(), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
            .withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"), F.col("size"), slots=slots)))


def with_shards(documents: DataFrame, shards: int = 24, maps: str | None = None) -> DataFrame:
    """The documents with ``virtual_slot`` and ``shard``; their texts are not shuffled.

    ``maps`` is the folder of the slot maps: with the same folder, a later call moves few documents.
    """
    columns = [c for c in documents.columns if c not in ("virtual_slot", "shard")]
    small = materialize(document_slots(documents.select("doc_id", "text")).drop("text"), "sized-documents")
    slots = next_map(slot_sizes(small), shards, maps)
    keyed = documents.withColumn("virtual_slot", virtual_slot(
        F.col("doc_id"), F.crc32(F.coalesce("text", F.lit(""))), text_bytes()))
    return with_shard(keyed, slots).select(*columns, "virtual_slot", "shard")


def shard_documents(spark: SparkSession, folder: str, shards: int = 24, maps: str | None = None) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    A document without an id or text is placed like any other; repeated rows share
    a slot, and each gets a position of its own.  ``slot`` is the position in the shard.  ``maps`` is the folder
    that keeps the slot maps of earlier runs, to be edited and not made anew.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    records = materialize(document_slots(documents).drop("text"), "sized-documents")
    slots = next_map(slot_sizes(records), shards, maps)
    placed = with_position(with_shard(records, slots), slots, "doc_id", "text_crc32", "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
