"""Labelled examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A document's fold, by a checksum of its id as text; null without an id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def known_targets(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id`` and ``target`` outside the held-out fold; ids with labels of both classes are left out."""
    return (labels.where(F.col(label).isin(0, 1) & (fold(folds) != held_out))
            .groupBy("doc_id").agg(F.min(label).alias("target"), F.max(label).alias("other"))
            .where("target = other").drop("other"))


def chosen_targets(known: DataFrame, most: int) -> DataFrame:
    """At most ``most`` ids of each class with ``target`` and ``part``, which splits them into ten for calibration.

    They are those of smallest id hash, so reruns agree.
    """
    known = known.withColumn("order", F.xxhash64("doc_id"))
    chosen = known.where("target = 0").orderBy("order").limit(most).union(
        known.where("target = 1").orderBy("order").limit(most))
    return chosen.select("doc_id", "target", F.pmod("order", F.lit(10)).cast("int").alias("part"))


def examples(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` labelled documents of each class, outside the held-out fold, with ``target`` and ``part``.

    Only this bounded list of ids is sent to the tasks that read the texts.
    """
    chosen = chosen_targets(known_targets(labels, label, folds, held_out), most)
    return documents.join(F.broadcast(chosen), "doc_id")
