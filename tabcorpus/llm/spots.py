"""Document fingerprints from spots: the words that follow very common words.

A spot begins at a common word of running prose and chains the next two longer words.  The hashes of a text's distinct spots are its fingerprint.
Navigation, lists and boilerplate have few such words, so the fingerprint mostly
describes the prose.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Very common English, German, French and Spanish words at which spots begin.
ANCHORS = ("the", "is", "was", "der", "die", "ist", "le", "la", "est", "el", "los", "es")
#: First letters of words that begin a spot as well, so that texts without common words have spots too.
OPENINGS = ("er", "en")
ROWS_TOGETHER = 5000

#: Words of up to three letters are common in all of these languages; chains pass over up to eight at a time.
_PASSED = "(?:[^ ]{1,3}+ ){0,8}+"
_SPOT = rf" (?=((?:{'|'.join(ANCHORS)}|(?:{'|'.join(OPENINGS)})[^ ]*+) {_PASSED}[^ ]++ {_PASSED}[^ ]++))"
_BETWEEN = "(?<= )(?:[^ ]{1,3}+ )++"


def spots(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's spots, and one of the text itself.

    Letter case and punctuation don't matter to spots.  Two end marks stand after the
    last word.  The text's own hash gives texts without spots a fingerprint too, and
    keeps different texts from being wholly alike.  A null text is an empty one.
    """
    words = F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    found = F.regexp_extract_all(F.concat(F.lit(" "), words, F.lit(" .... ....")), F.lit(_SPOT), F.lit(1))
    hashes = F.transform(F.coalesce(found, F.array().cast("array<string>")),
                         lambda spot: F.hash(F.regexp_replace(spot, _BETWEEN, "")))
    return F.sort_array(F.array_distinct(F.array_append(hashes, F.hash(F.coalesce(text, F.lit(""))))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Jaccard similarity of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def as_text(fingerprint: str | Column) -> Column:
    return F.array_join(F.col(fingerprint).cast("array<string>") if isinstance(fingerprint, str)
                        else fingerprint.cast("array<string>"), " ")


def near_duplicates(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at least ``least`` alike, with their ``likeness``.

    ``prints`` has ``id`` and ``spots``.  Equal fingerprints are one class, named by its
    smallest id.  Similar sets differ in length by a factor of ``least`` at most, so only
    neighbouring partitions by length meet.  Of two similar sets, the rarest spots of each,
    up to what ``least`` lets them differ in, have one in common.
    """
    classes = prints.groupBy("spots").agg(F.min("id").alias("id")).withColumn("n", F.size("spots"))
    spread = classes.select("id", "n", F.explode("spots").alias("spot"))
    ranked = spread.join(spread.groupBy("spot").count(), "spot")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("count", "spot"))
    kept = ranked.withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
    part = F.floor(F.log("n") / -F.log(F.lit(least)) + 1e-9)
    left = kept.select("spot", part.alias("part"), F.col("id").alias("a"), F.col("n").alias("n_a"))
    right = kept.select("spot", F.explode(F.array(part, part - 1)).alias("part"), F.col("id").alias("b"),
                        F.col("n").alias("n_b"))
    longer = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
    pairs = (left.join(right, ["spot", "part"]).where(longer & (F.col("n_a") >= least * F.col("n_b") - 1e-9))
             .select("a", "b").distinct())
    sets = classes.select("id", "spots")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("spots").alias("spots_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("spots").alias("spots_b")), "b")
            .withColumn("likeness", likeness("spots_a", "spots_b")).where(F.col("likeness") >= least)
            .select("a", "b", "likeness"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next document by ``doc_id``; the first follows the last.

    Documents fall into ranges of ids that hold about ``ROWS_TOGETHER`` rows, and each
    range is sorted on its own; its last document takes the first text of the next range.
    Equal ids are in order of their texts, and missing ids come first.
    """
    low, high, rows = documents.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1.0, ((high or 0) - (low or 0) + 1) / max(1, rows // ROWS_TOGETHER))
    ranged = documents.withColumn("id_range", F.coalesce(
        F.floor((F.col("doc_id").cast("double") - float(low or 0)) / width), F.lit(-1)))
    firsts = ranged.groupBy("id_range").agg(F.min(F.struct("doc_id", "text")).alias("first"))
    names = ranged.select("id_range").distinct()
    every = Window.orderBy("id_range")
    after = names.select("id_range", F.coalesce(F.lead("id_range").over(every), F.first("id_range").over(every))
                         .alias("next_range"))
    heads = after.join(firsts.withColumnRenamed("id_range", "next_range"), "next_range").select(
        "id_range", F.col("first.text").alias("head_text"))
    order = Window.partitionBy("id_range").orderBy("doc_id", "text")
    last = F.lead(F.lit(True)).over(order).isNull()
    return (ranged.withColumn("own_next", F.lead("text").over(order)).withColumn("is_last", last)
            .join(heads, "id_range")
            .withColumn("next_text", F.coalesce(F.when(F.col("is_last"), F.col("head_text")).otherwise(F.col("own_next")),
                                                F.lit("")))
            .drop("id_range", "own_next", "is_last", "head_text"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose second half comes from the next document.

    The likeness to the edited copy and to the next document shows how well the
    fingerprint tells shared text from other text.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = (with_next_text(documents).withColumn("edited", edited)
            .select("doc_id", size.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    spots(F.col("text")).alias("own"), spots(F.col("edited")).alias("changed"),
                    spots(F.col("next_text")).alias("following")))
    return rows.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                       as_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
                       likeness("own", "following").alias("near_next"))
