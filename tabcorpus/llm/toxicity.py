"""Toxicity by a small convolutional network over hashed word embeddings.

A word's embedding joins one for the whole word with one for its first letters, so
unseen forms of a known insult are close to it.  Filters of one to three words slide
over the whole text, and the strongest answer of each filter decides.  Words that no
training text taught stay at zero, and so can't add up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabcorpus.llm.labels import chosen_targets, fold, known_targets
from tabcorpus.llm.words import Words, pieces, words_of
from tabcorpus.session import materialize

WORDS, STEMS, HALF = 2 ** 17, 2 ** 15, 8
STEM_BYTES = 4
#: Bins of a score for each unit of its log odds.
BINS = 50
WIDTHS, FILTERS = (1, 2, 3), 8
SCHEMA = "doc_id bigint, target int, part int, words array<int>, stems array<int>"


def word_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Rows of each word, and of its first bytes, in the embedding tables."""
    return ((words.hashes() % np.uint64(WORDS)).astype(np.int32),
            (words.hashes(STEM_BYTES) % np.uint64(STEMS)).astype(np.int32))


@dataclass
class Network:
    """Embeddings, filters (a matrix for each place in each width) and the last layer."""

    words: np.ndarray
    stems: np.ndarray
    filters: np.ndarray
    offset: np.ndarray
    last: np.ndarray
    bias: float = 0.0

    def answers(self, words: np.ndarray, stems: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, each filter's answer at each word; -inf where it would leave the text."""
        embedded = np.hstack([self.words[words], self.stems[stems]])
        parts = embedded @ self.filters
        column = 0
        for k, width in enumerate(WIDTHS):
            out = np.full((len(words), FILTERS), -np.inf, np.float32)
            size = max(0, len(words) - width + 1)
            if size:
                out[:size] = self.offset[k * FILTERS:(k + 1) * FILTERS]
                for step in range(width):
                    out[:size] += parts[step:step + size, column + step * FILTERS:column + (step + 1) * FILTERS]
            for back in range(1, width):
                ends = first[1:] - back
                out[ends[ends >= first[:-1]]] = -np.inf
            column += width * FILTERS
            yield out

    def scores(self, words: np.ndarray, stems: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each text; ``first`` holds where texts begin, and the end."""
        pooled = np.zeros((len(first) - 1, len(self.last)), np.float32)
        full = np.diff(first) > 0
        for k, out in enumerate(self.answers(words, stems, first)):
            if full.any():
                pooled[full, k * FILTERS:(k + 1) * FILTERS] = np.maximum(0, np.maximum.reduceat(out, first[:-1][full]))
        return 1 / (1 + np.exp(-np.clip(pooled @ self.last + self.bias, -30, 30).astype(float)))


def fit(words: list[np.ndarray], stems: list[np.ndarray], targets: np.ndarray, epochs: int = 6, rate: float = 0.1,
        batch: int = 16, seed: int = 0) -> Network:
    """Train on whole texts by stochastic gradients; each class weighs the same."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    size = FILTERS * len(WIDTHS)
    net = Network(normal(WORDS, HALF, scale=0.05), normal(STEMS, HALF, scale=0.05),
                  normal(2 * HALF, FILTERS * sum(WIDTHS), scale=0.4), np.zeros(size, np.float32),
                  np.abs(normal(size, scale=0.3)))
    seen = {name: np.full(getattr(net, name).shape, 1e-4, np.float32)
            for name in ("words", "stems", "filters", "offset", "last")}
    seen_bias = 1e-4
    weight = np.where(targets == 1, 0.5 / max(1, targets.sum()), 0.5 / max(1, (1 - targets).sum())) * len(targets)

    def step(name: str, rows, change: np.ndarray) -> None:
        seen[name][rows] += change ** 2
        getattr(net, name)[rows] -= rate * change / np.sqrt(seen[name][rows])

    for _ in range(epochs):
        order = rng.permutation(len(words))
        for start in range(0, len(order), batch):
            chosen = [i for i in order[start:start + batch] if len(words[i])]
            if not chosen:
                continue
            w, s = np.concatenate([words[i] for i in chosen]), np.concatenate([stems[i] for i in chosen])
            first = np.cumsum([0, *(len(words[i]) for i in chosen)])
            at = np.zeros((len(chosen), size), np.int64)
            pooled = np.zeros((len(chosen), size), np.float32)
            for k, out in enumerate(net.answers(w, s, first)):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                for d, (i, j) in enumerate(zip(first, first[1:], strict=False)):
                    at[d, columns] = i + out[i:j].argmax(0)
                    pooled[d, columns] = out[at[d, columns], range(FILTERS)]
            pooled = np.maximum(pooled, 0)
            score = 1 / (1 + np.exp(-np.clip(pooled @ net.last + net.bias, -30, 30)))
            error = ((score - targets[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * net.last * (pooled > 0)
            step("last", slice(None), error @ pooled)
            seen_bias += error.sum() ** 2
            net.bias -= rate * error.sum() / np.sqrt(seen_bias)
            step("offset", slice(None), back.sum(0))
            moved, change, column = np.zeros_like(net.filters), [], 0
            for k, width in enumerate(WIDTHS):
                d, f = np.nonzero(back[:, k * FILTERS:(k + 1) * FILTERS])
                g = back[d, k * FILTERS + f][:, None]
                for place in range(width):
                    rows, columns = at[d, k * FILTERS + f] + place, column + place * FILTERS + f
                    np.add.at(moved.T, columns, g * np.hstack([net.words[w[rows]], net.stems[s[rows]]]))
                    change.append((rows, g * net.filters.T[columns]))
                column += width * FILTERS
            rows, grads = np.concatenate([r for r, _ in change]), np.concatenate([g for _, g in change])
            for name, table, part in (("words", w, slice(0, HALF)), ("stems", s, slice(HALF, None))):
                unique, inverse = np.unique(table[rows], return_inverse=True)
                total = np.zeros((len(unique), HALF), np.float32)
                np.add.at(total, inverse, grads[:, part])
                step(name, unique, total)
            step("filters", slice(None), moved)
    for name in ("words", "stems"):
        getattr(net, name)[(seen[name] <= 1.001e-4).all(1)] = 0
    return net


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            found = words_of(batch["text"])
            columns = [pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(values))
                       for values in word_places(found)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "target", "part")), *columns],
                ["doc_id", "target", "part", "words", "stems"])


def train(labelled: DataFrame) -> Network:
    """Fit a network on a bounded table of labelled documents: ``doc_id``, ``text``, ``target`` and ``part``.

    Parts 0 and 1 are left for the thresholds.
    """
    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = (labelled.where("part >= 2").select("doc_id", "target", "part", "text").mapInArrow(
        _places, SCHEMA.replace("bigint", kind, 1)).toPandas().sort_values("doc_id", ignore_index=True))
    lists = lambda column: [np.asarray(x, np.int32) for x in rows[column]]
    return fit(lists("words"), lists("stems"), rows["target"].to_numpy())


def with_scores(documents: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` of each document by its whole text; the language has no part in the score.

    Null and empty texts have the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for whole in batches:
            for batch in pieces(whole, "text"):
                found = words_of(batch["text"])
                score = net.scores(*word_places(found), found.first)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(score)], ["doc_id", "lang", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "lang").mapInArrow(of, f"doc_id {kind}, lang string, score double")


def thresholds(scored: DataFrame) -> DataFrame:
    """``lang`` and ``threshold``: the cut that makes the fewest errors when both classes weigh the same.

    ``scored`` has ``lang``, ``score`` and ``target``.  Scores are counted in narrow bins, so a
    language is a short table however many texts it has.  Cuts lie midway between bins;
    of equally good ones, the nearest to one half is taken.  A language without texts of
    both classes, or where no cut beats chance, has no row.
    """
    odds = F.ln(F.col("score") / (1 - F.col("score")))
    bins = scored.groupBy("lang", F.floor(odds * BINS).alias("bin")).agg(
        F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("normal"))
    every, order = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("bin")
    cuts = bins.select(
        "lang", ((F.col("bin") + F.lag("bin").over(order) + 1) / (2 * BINS)).alias("cut"),
        ((F.sum("toxic").over(order) - F.col("toxic")) / F.nullif(F.sum("toxic").over(every), F.lit(0))
         + 1 - (F.sum("normal").over(order) - F.col("normal")) / F.nullif(F.sum("normal").over(every), F.lit(0))).alias("errors"))
    return (cuts.where("cut is not null and errors < 1").groupBy("lang")
            .agg(F.min_by("cut", F.struct("errors", F.abs("cut"), "cut")).alias("cut"))
            .select("lang", (1 / (1 + F.exp(-F.col("cut")))).alias("threshold")))


def toxic_documents(spark: SparkSession, folder: str, most: int = 3000) -> DataFrame:
    """Toxicity of every document, learnt from at most ``most`` labelled documents of each class.

    A document is flagged if its score reaches its language's threshold, or one half if
    the language has none.  Thresholds come from all labelled documents that the network
    did not learn from.  Documents whose fold is 0 are held out: their labels are never read.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    known = known_targets(spark.read.parquet(f"{folder}/labels.parquet"), "toxic", folds=5, held_out=0)
    chosen = materialize(chosen_targets(known, most), "toxicity-examples")
    scores = materialize(with_scores(documents, train(documents.join(F.broadcast(chosen), "doc_id"))), "toxicity-scores")
    unseen = known.join(F.broadcast(chosen.where("part >= 2")), "doc_id", "left_anti")
    cuts = thresholds(scores.join(unseen, "doc_id")).withColumnRenamed("lang", "of_lang")
    return scores.join(cuts, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= F.coalesce("threshold", F.lit(0.5))).alias("flagged"))
