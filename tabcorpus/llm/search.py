"""Ranked search for given queries through an index in strata of equal length.

Documents whose length gives the same normaliser form a stratum.  Within a stratum, what a
word adds to a score depends only on how often it occurs, so it is computed once for each
such number, not for each document.  The largest of these numbers bound what any
document of the stratum can score for a query.  Strata are visited by falling bound, and
one whose bound is below the worst of the best scores so far is skipped.

Spark sorts the documents by stratum, so a task holds long runs of them; each task returns
its best documents for each query, and the best of those are the result.  Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcorpus.llm.decontamination import MAP_BITS, bit_map
from tabcorpus.llm.words import pieces, words_of
from tabcorpus.session import materialize

#: Words of queries sent to the tasks at once; more queries are searched in several passes.
QUERY_WORDS = 500_000


def word_counts(texts: DataFrame, bits=None) -> DataFrame:
    """``id``, ``n_words``, and the distinct words of each text as ``words`` (hashes) and ``times``.

    ``bits`` is a broadcast bit map that words must pass to be listed; all words are counted.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = words_of(batch["text"])
                hashes = words.hashes()
                text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
                if bits is not None:
                    place = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                    listed = bits.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                    hashes, text = hashes[listed], text[listed]
                order = np.lexsort((hashes, text))
                hashes, text = hashes[order].view(np.int64), text[order]
                new = np.ones(len(text), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                offsets = pa.array(np.searchsorted(text[at], np.arange(batch.num_rows + 1)), pa.int32())
                times = np.diff(np.append(at, len(text)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.array(np.diff(words.first), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes[at])),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["id", "n_words", "words", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(of, f"id {kind}, n_words bigint, words array<bigint>, times array<bigint>")


def stratified(counted: DataFrame, documents: int, words: int) -> DataFrame:
    """The index: documents with words, each with its normaliser ``stratum``, sorted by it.

    ``documents`` and ``words`` are totals over all documents.  A very common length is
    dealt to several partitions.
    """
    exact = "decimal(38,0)"
    share = F.lit(90).cast(exact) * F.col("n_words") * F.lit(documents)
    stratum = F.lit(10) + F.floor(share / F.lit(max(1, words)).cast("decimal(20,0)")).cast("bigint")
    return (counted.where("n_words > 0").select("id", stratum.alias("stratum"), "words", "times")
            .repartitionByRange("stratum", "id").sortWithinPartitions("stratum"))


class Queries:
    """Queries as runs of places in a sorted list of their words, each word with its weight."""

    def __init__(self, rows: pa.Table, most: int):
        rows = rows.combine_chunks()
        self.ids, self.most = pa.array(rows["id"].to_pylist(), rows.schema.field("id").type), most
        self.words, first, self.places = np.unique(
            pc.list_flatten(rows["words"]).to_numpy(), return_index=True, return_inverse=True)
        self.weights = pc.list_flatten(rows["weights"]).to_numpy()[first]
        self.first = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["words"]).to_numpy())]).astype(np.int64)

    def best(self, batches: Iterator[pa.RecordBatch]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and document ids of the best documents of some batches of the index, for each query."""
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.ids]
        self.least = np.ones(len(self.ids), np.int64)
        for batch in batches:
            self._read(batch)
        return self.found

    def _read(self, batch: pa.RecordBatch) -> None:
        ids, strata = batch["id"].to_numpy(), batch["stratum"].to_numpy()
        words = batch["words"].flatten().to_numpy()
        times = batch["times"].flatten().to_numpy()
        document = np.repeat(np.arange(len(ids)), batch["words"].value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        known = self.words[place] == words if len(self.words) else np.zeros(len(words), bool)
        place, times, document = place[known], times[known], document[known]
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(strata)) + 1, [len(strata)]]).tolist()
        parts = []
        for i, j in zip(cuts, cuts[1:], strict=False):
            a, b = np.searchsorted(document, [i, j])
            if a == b:
                continue
            counts, of = np.unique(times[a:b], return_inverse=True)
            impact = (1_000_000_000 * counts) // (1000 * counts + 8 * strata[i])
            order = np.lexsort((-times[a:b], place[a:b]))
            listed = place[a:b][order]
            score = impact[of][order] * self.weights[listed]
            start = np.searchsorted(listed, np.arange(len(self.words) + 1))
            highest = np.zeros(len(self.words) + 1, np.int64)
            present = np.flatnonzero(np.diff(start))
            highest[present] = score[start[present]]
            total = np.concatenate([[0], np.cumsum(highest[self.places])])
            bound = total[self.first[1:]] - total[self.first[:-1]]
            parts.append((bound, i, j, start, document[a:b][order] - i, score))
        for bound, i, j, start, documents, score in sorted(parts, key=lambda p: -int(p[0].max(initial=0))):
            for query in np.flatnonzero(bound >= self.least).tolist():
                sums = np.zeros(j - i, np.int64)
                for word in self.places[self.first[query]:self.first[query + 1]].tolist():
                    a, b = start[word], start[word + 1]
                    if a < b:
                        sums[documents[a:b]] += score[a:b]
                good = np.flatnonzero(sums >= self.least[query])
                if len(good):
                    self._keep(query, sums[good], ids[i:j][good])

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(both) for both in zip(self.found[query], (scores, ids), strict=True))
        order = np.lexsort((ids, -scores))[:self.most]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.most:
            self.least[query] = scores[order[-1]]


def search(documents: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents of each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Both tables have ``id`` and ``text``; documents have integer ids.  Scores fall with a
    word's share of documents and with a document's length, and rise with the word's
    occurrences; equal scores stand by document id.  Documents that score 0 are left out.
    Null and empty texts have no words and are neither found nor counted.  A document
    without an id counts but is not found.  Texts of one query id are one query, and
    repeated documents are found each.
    """
    spark = documents.sparkSession
    asked = materialize(word_counts(queries).select("id", F.explode("words").alias("hash")).distinct(), "query-words")
    bits = spark.sparkContext.broadcast(bit_map(asked))
    counted = materialize(word_counts(documents, bits), "counted-words")
    size, total = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = counted.select(F.explode("words").alias("hash")).groupBy("hash").agg(F.count("*").alias("documents"))
    weight = F.floor(1000 * F.log((F.lit(2.0) * size + 2) / (2 * F.col("documents") + 1)))
    passes = 1 + asked.count() // QUERY_WORDS
    weighed = materialize(
        asked.join(holding, "hash").groupBy("id").agg(F.collect_list(F.struct("hash", weight.alias("weight"))).alias("w"))
        .select("id", F.col("w.hash").alias("words"), F.col("w.weight").alias("weights"),
                F.pmod(F.xxhash64("id"), F.lit(passes)).alias("pass")), "weighed-queries")
    index = stratified(counted.where("id is not null"), size, total)
    if passes > 1:
        index = materialize(index, "search-index")
    kind = queries.schema["id"].dataType.simpleString()
    found = None
    for number in range(passes):
        shared = spark.sparkContext.broadcast(Queries(weighed.where(F.col("pass") == number).toArrow(), most))

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            rows = shared.value.best(batches)
            query = np.repeat(np.arange(len(rows)), [len(scores) for scores, _ in rows])
            if len(query):
                yield pa.RecordBatch.from_arrays(
                    [shared.value.ids.take(pa.array(query)), pa.array(np.concatenate([d for _, d in rows])),
                     pa.array(np.concatenate([s for s, _ in rows]))], ["query_id", "doc_id", "score"])

        some = index.mapInArrow(best, f"query_id {kind}, doc_id bigint, score bigint")
        found = some if found is None else found.union(some)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return search(documents, items).select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
