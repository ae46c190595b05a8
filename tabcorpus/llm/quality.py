"""Text quality by attention over passages, learnt from labels of whole documents.

A document is a bag of passages.  Each passage is described by how its words look and
repeat, and encoded by a hidden layer.  Gated attention weighs the passages, and the
weighted mean of their encodings gives the document's score.  A few bad passages can
therefore decide about a long text, though no passage has a label of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.labels import examples, fold
from tabcorpus.llm.words import NOT_SPACE, Words, pieces, words_of

PASSAGE_WORDS = 64
HIDDEN = 16
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
STOPS = np.zeros(256, bool)
STOPS[[ord(c) for c in ".,;:'\"()-"]] = True
SIGNS = ~(LETTER | DIGIT | STOPS | ~NOT_SPACE)


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, a row each, and where each text's passages begin, and the end.

    A text's words fall into runs of ``PASSAGE_WORDS``; a text without words is one
    passage of zeros.
    """
    counts = np.diff(words.first)
    bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(bags)])
    text = np.repeat(np.arange(len(counts)), counts)
    passage = first[text] + (np.arange(len(words)) - words.first[text]) // PASSAGE_WORDS
    total = lambda values: np.bincount(passage, values, first[-1])
    size = (words.end - words.start).astype(float)
    runs = {}
    for name, table in (("letter", LETTER), ("digit", DIGIT), ("upper", UPPER), ("stop", STOPS), ("sign", SIGNS)):
        until = np.concatenate([[0], np.cumsum(table[words.data])])
        runs[name] = until[words.end] - until[words.start]
    hashes = words.hashes()
    again = np.zeros(len(words))
    for back in (1, 2, 3):
        same = (hashes[back:] == hashes[:-back]) & (passage[back:] == passage[:-back])
        again[back:] = np.maximum(again[back:], same)
    order = np.lexsort((hashes, passage))
    new = np.ones(len(words))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    distinct = np.bincount(passage[order], new, first[-1])
    n, chars = np.maximum(total(None), 1), np.maximum(total(size), 1)
    spread = total(size ** 2) / n - (total(size) / n) ** 2
    out = [total(runs[k]) / chars for k in runs]
    out += [total(runs["letter"] == 0) / n, total(runs["sign"] > 0) / n, total(again) / n, distinct / n,
            total(size <= 3) / n, np.log1p(total(size) / n), np.log1p(np.sqrt(np.maximum(spread, 0))),
            n / PASSAGE_WORDS, total(runs["upper"] > 1) / n]
    return np.stack(out, 1), first


@dataclass
class Model:
    """Means and scales of the features, and the weights of each layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (rows - self.mean) / self.scale
        code = np.tanh(x @ w["code"] + w["code_at"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-code @ w["gate"]))
        raw = (view * gate) @ w["pay"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        heat = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        attention = heat / np.add.reduceat(heat, first[:-1])[bag]
        pooled = np.add.reduceat(attention[:, None] * code, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["last"] + w["last_at"], -30, 30)))
        return {"x": x, "code": code, "view": view, "gate": gate, "bag": bag, "attention": attention,
                "pooled": pooled, "score": score}


def fit(rows: np.ndarray, first: np.ndarray, targets: np.ndarray, share: float, rounds: int = 150,
        rate: float = 0.03, seed: int = 0) -> Model:
    """Train on all bags at once; ``share`` is how common class 1 is among documents at large."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
    model = Model(rows.mean(0), rows.std(0) + 1e-3, {
        "code": normal(rows.shape[1], HIDDEN), "code_at": np.zeros(HIDDEN), "view": normal(HIDDEN, HIDDEN),
        "gate": normal(HIDDEN, HIDDEN), "pay": normal(HIDDEN), "last": normal(HIDDEN), "last_at": np.zeros(1)})
    w = model.weights
    first_moment, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    weight = np.where(targets == 1, share / max(1, targets.sum()), (1 - share) / max(1, (1 - targets).sum()))
    for turn in range(1, rounds + 1):
        f = model.forward(rows, first)
        error = (f["score"] - targets) * weight
        pooled = error[:, None] * w["last"]
        spread = pooled[f["bag"]]
        pull = (spread * f["code"]).sum(1)
        raw = f["attention"] * (pull - np.add.reduceat(f["attention"] * pull, first[:-1])[f["bag"]])
        both = raw[:, None] * w["pay"]
        view, gate = both * f["gate"] * (1 - f["view"] ** 2), both * f["view"] * f["gate"] * (1 - f["gate"])
        code = (spread * f["attention"][:, None] + view @ w["view"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        change = {"code": f["x"].T @ code, "code_at": code.sum(0), "view": f["code"].T @ view,
                  "gate": f["code"].T @ gate, "pay": (f["view"] * f["gate"]).T @ raw,
                  "last": f["pooled"].T @ error, "last_at": error.sum(keepdims=True)}
        for k, g in change.items():
            g = g + 1e-5 * w[k]
            first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g ** 2
            w[k] -= rate * first_moment[k] / (1 - 0.9 ** turn) / (np.sqrt(second[k] / (1 - 0.999 ** turn)) + 1e-9)
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            rows, first = passages(words_of(batch["text"], NOT_SPACE))
            bags = pa.ListArray.from_arrays(pa.array(first * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["target"], bags], ["doc_id", "target", "bag"])


def train(labelled: DataFrame, share: float) -> Model | None:
    """Fit on a bounded table of ``doc_id``, ``text`` and ``target``; without both classes there is no model."""
    kind = labelled.schema["doc_id"].dataType.simpleString()
    bags = (labelled.select("doc_id", "target", "text").mapInArrow(_bags, f"doc_id {kind}, target int, bag array<double>")
            .toPandas().sort_values("doc_id", ignore_index=True))
    if bags["target"].nunique() < 2:
        return None
    width = passages(words_of(pa.array([""]), NOT_SPACE))[0].shape[1]
    rows = np.concatenate(bags["bag"].tolist()).reshape(-1, width)
    first = np.cumsum([0, *(len(b) // width for b in bags["bag"])])
    return fit(rows, first, bags["target"].to_numpy(float), share)


def text_scores(texts: pa.Array, model: Model | None) -> np.ndarray:
    """Score of each text; a null has that of an empty one, and without a model all are 1."""
    out = [np.zeros(0)]
    for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        if model is None:
            out.append(np.ones(piece.num_rows))
        else:
            out.append(model.forward(*passages(words_of(piece["text"], NOT_SPACE)))["score"])
    return np.concatenate(out)


def with_scores(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add ``quality_score`` to documents with a ``text``; a column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array(text_scores(texts, shared.value)), "double")
    return documents.withColumn("quality_score", score("text"))


def quality_model(documents: DataFrame, labels: DataFrame, most: int = 1500) -> Model | None:
    """A model from at most ``most`` labelled documents of each class, none of them in the held-out fold 2 of 4."""
    share = labels.where(fold(4) != 2).agg(F.avg(F.when(F.col("quality").isin(0, 1), F.col("quality")))).first()[0]
    return train(examples(documents, labels, "quality", folds=4, held_out=2, most=most), share or 0.5)


def good_documents(documents: DataFrame, labels: DataFrame, cut: float = 0.7) -> DataFrame:
    """The documents, in their own columns, whose score reaches ``cut``.

    A null or empty text has the score of a text without words.  Repeated rows share a
    fate, and whole batches of rows are filtered as they pass, whatever their columns.
    """
    shared = documents.sparkSession.sparkContext.broadcast(quality_model(documents, labels))

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch["text"], shared.value) >= cut))

    return documents.mapInArrow(good, documents.schema)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its whole text; labels of held-out documents are never read."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_scores(documents, model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))
