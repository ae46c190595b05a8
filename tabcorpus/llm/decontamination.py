"""Finding benchmark passages in documents by winnowing.

Of every six consecutive 8-word grams the one of smallest hash is a text's
fingerprint.  Thirteen words hold six such grams, and equal words choose equal grams,
so any 13 words that a document shares with a benchmark item have a fingerprint in
common.  Document fingerprints first pass a bit map of those of the benchmark, whose
size is fixed; what is left joins the benchmark's fingerprints and is extended over
the words around it, which are compared as text.  Items of fewer words than a window
are one gram of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.words import Words, gram_hashes, pieces, window_minima, words_of
from tabcorpus.session import materialize

WINDOW = 13
GRAM = 8
#: The bit map has 2**26 bits: 8 MB, whatever the benchmark's size.
MAP_BITS = 26

#: Words in the gram, its hash, its place in the text, and the words around it in which
#: windows can lie, the nearest first.
PRINTS = "array<struct<length:int,hash:bigint,at:int,before:array<string>,gram:string,after:array<string>>>"
_PRINTS = pa.list_(pa.struct([
    ("length", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("before", pa.list_(pa.string())),
    ("gram", pa.string()), ("after", pa.list_(pa.string()))]))


def _fingerprints(words: Words, lengths: tuple[int, ...], whole: bool, bits: np.ndarray | None) -> list[list[dict]]:
    """Fingerprints of each text: winnowed grams, and all grams of the lengths of short items.

    With ``whole``, a short gram must be its whole text, as for items.
    """
    out: list[list[dict]] = [[] for _ in words.first[1:]]
    hashes = words.hashes()
    for length in (*lengths, WINDOW):
        size = GRAM if length == WINDOW else length
        grams = gram_hashes(hashes, size) ^ np.uint64(length)
        at = window_minima(grams, WINDOW - GRAM + 1) if length == WINDOW else np.arange(len(grams))
        if bits is not None:
            place = (grams[at] >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            at = at[bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1]
        text = np.searchsorted(words.first, at, "right") - 1
        inside = at + size <= words.first[text + 1]
        if whole and length < WINDOW:
            inside &= np.diff(words.first)[text] == length
        reach = WINDOW - size if length == WINDOW else 0
        for i, t in zip(at[inside].tolist(), text[inside].tolist(), strict=True):
            first, last = int(words.first[t]), int(words.first[t + 1])
            before = words.text(max(first, i - reach), i).split(" ")[::-1] if reach and i > first else []
            after = words.text(i + size, min(last, i + size + reach)).split(" ") if reach and i + size < last else []
            out[t].append({"length": length, "hash": int(grams[i].view(np.int64)), "at": i - first,
                           "before": before, "gram": words.text(i, i + size), "after": after})
    return out


def with_fingerprints(texts: DataFrame, lengths: tuple[int, ...] = tuple(range(1, WINDOW)), bits=None) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``prints``; ``id`` and ``text_key`` stay.

    ``lengths`` are those of the benchmark's short items.  ``bits`` is a broadcast bit
    map that prints must pass; without one, the texts are the benchmark's items.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = words_of(batch["text"])
                prints = _fingerprints(words, lengths, bits is None, None if bits is None else bits.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["text_key"], pa.array(np.diff(words.first), pa.int64()),
                     pa.array(prints, _PRINTS)], ["id", "text_key", "n_words", "prints"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "text_key").mapInArrow(
        of, f"id {kind}, text_key string, n_words bigint, prints {PRINTS}")


def text_key(text: str = "text") -> Column:
    """Equal for equal texts; a null text is an empty one."""
    return F.md5(F.coalesce(text, F.lit("")))


def bit_map(prints: DataFrame) -> np.ndarray:
    """Bits of the benchmark's hashes by their leading bits; at most 2**20 numbers reach the driver."""
    place = F.shiftrightunsigned("hash", 64 - MAP_BITS)
    rows = prints.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits"))
    words = np.zeros(2 ** (MAP_BITS - 6), np.int64)
    for word, bits in rows.collect():
        words[word] = bits
    return words.view(np.uint8)


def _equal_words(a: str, b: str) -> Column:
    """Number of leading elements in which two arrays agree."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def shared_passages(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words of each document, and the passages of benchmark items in them.

    Both tables have ``id`` and ``text``.  The first result has ``id``, ``text_key`` and
    ``n_words`` of every document.  The second has one row for each ``text_key`` and
    item passage: ``start`` and ``end`` in words, end exclusive, and ``item_ids``.
    Equal documents, and equal items, are compared once.
    """
    items = materialize(benchmark.select("id", "text", text_key().alias("text_key")), "benchmark-items")
    members = items.groupBy("text_key").agg(F.collect_set(F.col("id").cast("string")).alias("item_ids"))
    prints = materialize(with_fingerprints(items.dropDuplicates(["text_key"]))
                         .select(F.col("text_key").alias("item_key"), F.inline("prints")), "benchmark-prints")
    short = tuple(sorted(r[0] for r in prints.where(F.col("length") < WINDOW).select("length").distinct().collect()))
    bits = documents.sparkSession.sparkContext.broadcast(bit_map(prints))
    scanned = materialize(with_fingerprints(documents.withColumn("text_key", text_key()), short, bits), "scanned")
    found = (scanned.where(F.size("prints") > 0).select("text_key", F.inline("prints")).distinct()
             .withColumnsRenamed({"before": "own_before", "after": "own_after"}))
    before, after = _equal_words("own_before", "before"), _equal_words("own_after", "after")
    size = F.when(F.col("length") == WINDOW, GRAM).otherwise(F.col("length"))
    hits = (found.join(prints.drop("at"), ["length", "hash", "gram"])
            .select("text_key", "item_key", (F.col("at") - before).alias("start"),
                    (F.col("at") + size + after).alias("end"), "length")
            .where(F.col("end") - F.col("start") >= F.col("length")).drop("length").distinct())
    passages = hits.join(members.withColumnRenamed("text_key", "item_key"), "item_key").drop("item_key")
    return scanned.drop("prints"), passages


def contamination(documents: DataFrame, benchmark: DataFrame, share: int = 20) -> DataFrame:
    """``id``, ``text_key``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` of every document.

    A document is contaminated if benchmark windows cover at least one word in
    ``share``.  Null and empty texts have no words and are clean; an item without words
    is in no document.  An item without an id marks words but is not listed.
    """
    scanned, passages = shared_passages(documents, benchmark)
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("until"), F.lit(0).alias("words")),
        lambda done, s: F.struct(F.greatest(done.until, s.end).alias("until"),
                                 (done.words + F.greatest(F.lit(0), s.end - F.greatest(s.start, done.until))).alias("words")),
        lambda done: done.words.cast("bigint"))
    found = materialize(passages.groupBy("text_key").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")),
        "contaminated")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return scanned.join(found, "text_key", "left").select(
        "id", "text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, in their own columns, that are not contaminated; ``benchmark`` has ``item_id`` and ``text``."""
    texts = documents.select(F.lit(0).alias("id"), "text")
    benchmark = benchmark.select(F.col("item_id").alias("id"), "text")
    found = contamination(texts, benchmark).where("contaminated").select("text_key").distinct()
    found = found.withColumnRenamed("text_key", "found_key")
    return documents.join(found, F.md5(F.coalesce(documents["text"], F.lit(""))) == found["found_key"], "left_anti")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in 13-word windows of benchmark items, and in which items."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return contamination(documents, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated", "item_ids")
