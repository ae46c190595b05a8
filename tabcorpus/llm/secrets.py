"""Secrets in texts: three fixed patterns, and spans that a conditional random field adds.

A linear-chain conditional random field tags words as outside, beginning or inside a
secret, from their shape, the words and shapes around them, and the make-up of the
whole text.  It learns from places where the fixed patterns match.  Some are shown
again with other words around them and a random key of another make in their place, so that the
field learns what keys look like and not only what the patterns ask for.  So it also finds
secrets that fit no pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.words import Words, pieces, words_of
from tabcorpus.session import materialize

#: Kinds in the order in which spans of equal start are listed.
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
CUES = ("passw", "secret", "token", "apikey", "api_key")

#: Words of the field: letters, digits, and the signs inside encoded keys.
TOKEN = np.zeros(256, bool)
TOKEN[48:58] = TOKEN[65:91] = TOKEN[97:123] = TOKEN[128:] = True
TOKEN[[43, 45, 47, 95]] = True

OUTSIDE, BEGIN, INSIDE = range(3)
REACH = 20
SHAPES, BUCKETS, FILES = 512, 4096, 16
#: Where each feature's weights begin: shapes at -1, 0 and 1, words at -2, -1 and 1, and the text.
STARTS = np.cumsum([0, SHAPES, SHAPES, SHAPES, BUCKETS, BUCKETS, BUCKETS])
WIDTH = int(STARTS[-1]) + FILES
#: Columns of the features that say which words stand around a word.
WORD_COLUMNS = (3, 4, 5)
#: Windows are chosen by a number below this.
CHOSEN_RANGE = 2 ** 48


def pattern_spans(text: str, longest_word: int | None = None) -> list[tuple[int, int, int, int]]:
    """Matches as (start, kind, end, start of the secret itself), in characters, in order.

    ``longest_word`` is a bound on the length of runs of letters and digits; it only
    saves searches that can't succeed.
    """
    found = []
    low = text.lower()
    if any(cue in low for cue in CUES):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in PATTERNS["assign"].finditer(text)
                  if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in PATTERNS["access"].finditer(text)
                  if len(m[0]) >= LEAST["access"]]
    if longest_word is None or longest_word >= LEAST["hex"]:
        found += [(m.start(), 2, m.end(), m.start()) for m in PATTERNS["hex"].finditer(text)
                  if len(m[0]) >= LEAST["hex"]]
    return sorted(found)


def features(words: Words) -> np.ndarray:
    """Weights' places for each word, a column a feature; beyond the ends of a text stands shape 0."""
    n, size = len(words), words.end - words.start
    if not n:
        return np.zeros((0, 7), np.int64)
    digit = (words.data >= 48) & (words.data < 58)
    upper = (words.data >= 65) & (words.data < 91)
    hexed = digit | ((words.data >= 97) & (words.data < 103))
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[np.stack([words.start, words.end])], axis=0)[0]
    digits, uppers, hexes, wides = count(digit), count(upper), count(hexed), count(words.data >= 128)
    length = np.searchsorted([4, 8, 12, 16, 20, 32, 64], size, "right")
    part = lambda c: np.where(c == 0, 0, np.where(c == size, 3, np.where(2 * c < size, 1, 2)))
    shape = 1 + length + 8 * (part(digits) + 4 * (np.minimum(part(uppers), 2) + 3 * ((hexes == size) + 2 * (wides > 0))))
    word = (words.hashes() >> np.uint64(52)).astype(np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    shares = np.diff(np.concatenate([[0], np.cumsum(digits > 0)])[words.first]) / np.maximum(1, np.diff(words.first))
    file = np.searchsorted([0.001, 0.01, 0.05, 0.2], shares) + 5 * (np.diff(words.first) > 200)

    def at(values: np.ndarray, step: int) -> np.ndarray:
        out = np.zeros(n, np.int64)
        a, b = (slice(0, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(0, step))
        same = text[a] == text[b]
        out[a][same] = values[b][same]
        return out

    return np.stack([at(shape, -1), shape, at(shape, 1), at(word, -2), at(word, -1), at(word, 1), file[text]], 1) + STARTS


def tags(words: Words, text: int, spans: list[tuple[int, int]]) -> np.ndarray:
    """Tags of a text's words, given the byte ranges of its secrets."""
    first, last = words.first[text], words.first[text + 1]
    out = np.zeros(last - first, np.int64)
    for a, b in spans:
        i, j = np.searchsorted(words.start[first:last], [a, b])
        out[i:j] = INSIDE
        if i < j:
            out[i] = BEGIN
    return out


@dataclass
class Field:
    """Weights of the features and of moves between tags, a column a tag."""

    weights: np.ndarray
    moves: np.ndarray

    def spans(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Text, first word and end word of each secret on the best path (Viterbi).

        Setting one word's tag to outside changes the score of its two moves by at most
        ``slack``.  A word that prefers outside by more is outside on the best path,
        so only the stretches between such words are decoded.
        """
        places = features(words)
        score = sum(self.weights[places[:, k]] for k in range(places.shape[1])) if len(places) else np.zeros((0, 3))
        slack = 2 * (self.moves.max() - self.moves.min())
        open_ = score[:, OUTSIDE] - score[:, 1:].max(1) <= slack
        breaks = np.zeros(len(words) + 1, bool)
        breaks[words.first] = True
        at = np.flatnonzero(open_)
        if not len(at):
            return
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | breaks[at[1:]]
        starts = np.flatnonzero(new)
        for i, j in zip(at[starts].tolist(), (at[np.append(starts[1:], len(at)) - 1] + 1).tolist(), strict=True):
            path = self._best(score[i:j])
            k = i
            while k < j:
                if path[k - i] == OUTSIDE:
                    k += 1
                    continue
                end = k + 1
                while end < j and path[end - i] == INSIDE:
                    end += 1
                yield int(np.searchsorted(words.first, k, "right")) - 1, k, end
                k = end

    def _best(self, score: np.ndarray) -> list[int]:
        if score[:, OUTSIDE].min() > -np.inf and (score[:, OUTSIDE] >= score[:, 1:].max(1)).all() and \
                self.moves[OUTSIDE, OUTSIDE] >= self.moves.max():
            return [OUTSIDE] * len(score)
        total = self.moves[OUTSIDE] + score[0]
        back = []
        for row in score[1:]:
            step = total[:, None] + self.moves
            back.append(step.argmax(0))
            total = step.max(0) + row
        tag = int((total + self.moves[:, OUTSIDE]).argmax())
        path = [tag]
        for choice in reversed(back):
            tag = int(choice[tag])
            path.append(tag)
        return path[::-1]


def fit(places: np.ndarray, gold: np.ndarray, size: np.ndarray, rounds: int = 80, rate: float = 0.3,
        decay: float = 1e-4) -> Field:
    """Maximise the conditional likelihood of tagged windows, padded to equal length.

    ``places`` is windows by words by features, ``gold`` their tags, ``size`` the words
    of each window.
    """
    weights, moves = np.zeros((WIDTH, 3)), np.zeros((3, 3))
    n, length = gold.shape
    real = np.arange(length) < size[:, None]
    truth = np.eye(3)[gold] * real[..., None]
    pair = (real[:, 1:])[..., None, None]
    true_moves = (truth[:, :-1, :, None] * truth[:, 1:, None, :] * pair).sum((0, 1))
    past = [np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)]
    for _ in range(rounds if n else 0):
        score = weights[places].sum(2) * real[..., None]
        jump = np.exp(moves)
        local = np.exp(score - score.max(2, keepdims=True))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            step = np.where(real[:, t, None], (ahead[:, t - 1] @ jump) * local[:, t], ahead[:, t - 1])
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = np.where(real[:, t + 1, None], (local[:, t + 1] * behind[:, t + 1]) @ jump.T, behind[:, t + 1])
            behind[:, t] = step / step.sum(1, keepdims=True)
        belief = ahead * behind
        belief = belief / belief.sum(2, keepdims=True) * real[..., None]
        both = ahead[:, :-1, :, None] * jump * (local * behind)[:, 1:, None, :]
        both = both / both.sum((2, 3), keepdims=True) * pair
        off = (truth - belief).reshape(-1, 3)
        flat = places.reshape(-1, places.shape[2])
        up = np.stack([sum(np.bincount(flat[:, k], off[:, y], WIDTH) for k in range(flat.shape[1])) for y in range(3)], 1)
        for value, change, seen in ((weights, up / n - decay * weights, past[0]),
                                    (moves, (true_moves - both.sum((0, 1))) / n - decay * moves, past[1])):
            seen += change ** 2
            value += rate * change / np.sqrt(seen)
    return Field(weights, moves)


def _byte_places(text: str, at: list[int]) -> list[int]:
    return [len(text[:i].encode()) for i in at]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of tagged words: around every pattern match, and one at a pseudo-random place in an eighth of the texts."""
    size = 2 * REACH + 1
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = words_of(batch["text"], TOKEN)
            places, rows = features(words), []
            for t, text in enumerate(batch["text"].to_pylist()):
                first, last = int(words.first[t]), int(words.first[t + 1])
                if first == last:
                    continue
                found = pattern_spans(text, int((words.end[first:last] - words.start[first:last]).max()))
                ranges = [tuple(_byte_places(text, [s, e])) for _, _, e, s in found]
                begin = int(words.begin[t])
                gold = tags(words, t, [(a + begin, b + begin) for a, b in ranges])
                centres = np.flatnonzero(gold == BEGIN).tolist()
                order = int(hashlib.md5(text.encode()).hexdigest()[:12], 16)
                for known, c in [*((True, c) for c in centres), (False, order % (last - first))]:
                    if not known and order % 8:
                        continue
                    i, j = max(0, c - REACH), min(last - first, c + REACH + 1)
                    if not known and gold[i:j].any():
                        continue
                    rows.append({"known": known, "size": j - i, "chosen": order ^ c,
                                 "gold": np.pad(gold[i:j], (0, size - j + i)).tolist(),
                                 "places": np.pad(places[first + i:first + j], ((0, size - j + i), (0, 0))).ravel().tolist()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("known", pa.bool_()), ("size", pa.int32()), ("chosen", pa.int64()),
                ("gold", pa.list_(pa.int32())), ("places", pa.list_(pa.int32()))]))


def random_keys(n: int, rng: np.random.Generator) -> list[str]:
    """Strings as key generators make them: letters and digits, with both in any of them."""
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = [list(small + large + digits), list(small + digits), list(large + digits), list("0123456789abcdef")]
    keys = ["".join(rng.choice(kinds[i % len(kinds)], rng.integers(14, 65))) for i in range(n)]
    return [key if any(c in digits for c in key) else f"{key}7" for key in keys]


def with_other_keys(places: np.ndarray, gold: np.ndarray, size: np.ndarray, more: int = 1000, seed: int = 0
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add ``more`` windows: known ones with the words of other windows around random keys."""
    rng = np.random.default_rng(seed)
    known = gold.any(1)
    if known.all():
        return places, gold, size
    others = places[~known][np.arange(gold.shape[1]) < size[~known, None]]
    shown = rng.choice(np.flatnonzero(known), more)
    again = places[shown]
    for column in WORD_COLUMNS:
        again[..., column] = others[rng.integers(0, len(others), again.shape[:2]), column]
    window, word = np.nonzero(gold[shown])
    shape = features(words_of(pa.array(random_keys(len(word), rng)), TOKEN))[:, 1] - STARTS[1]
    for column, step in enumerate((1, 0, -1)):
        inside = (word + step >= 0) & (word + step < gold.shape[1])
        again[window[inside], word[inside] + step, column] = shape[inside] + STARTS[column]
    return np.concatenate([places, again]), np.concatenate([gold, gold[shown]]), np.concatenate([size, size[shown]])


def train(documents: DataFrame, examples: int = 1500) -> Field:
    """Fit the field on at most ``examples`` windows with a pattern match and as many without.

    Windows are chosen by hash from all texts: only those below a bound that about so many
    pass leave the tasks.  Without any match nothing is added to the patterns.
    """
    windows = materialize(documents.select("text").mapInArrow(
        _examples, "known boolean, size int, chosen bigint, gold array<int>, places array<int>"), "secret-windows")
    counts = dict(windows.groupBy("known").count().collect())
    both = []
    for known in (True, False):
        bound = int(CHOSEN_RANGE * min(1, 1.2 * examples / counts.get(known, 1)))
        some = windows.where((F.col("known") == known) & (F.col("chosen") <= bound))
        both.append(some.orderBy("chosen").limit(examples).toPandas())
    if both[0].empty:
        moves = np.zeros((3, 3))
        return Field(np.tile([1.0, 0.0, 0.0], (WIDTH, 1)), moves)
    rows = pd.concat(both)
    places = np.array(rows["places"].tolist()).reshape(len(rows), 2 * REACH + 1, -1)
    return fit(*with_other_keys(places, np.array(rows["gold"].tolist()), rows["size"].to_numpy()))


def find_secrets(documents: DataFrame, field: Field) -> DataFrame:
    """Replace ``text`` with ``secrets``: kind, start and end of each, in characters, end exclusive.

    ``documents`` has ``doc_id`` and ``text``.  Spans are in order of start and kind; the
    field's own have kind ``field`` and never overlap a pattern's.  Null and empty texts
    have none.
    """
    model = documents.sparkSession.sparkContext.broadcast(field)
    kinds = [*PATTERNS, "field"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = words_of(batch["text"], TOKEN)
                added: dict[int, list[tuple[int, int]]] = {}
                for t, i, j in model.value.spans(words):
                    added.setdefault(t, []).append((int(words.start[i]), int(words.end[j - 1])))
                longest = np.zeros(len(words.first) - 1, np.int64)
                full = np.diff(words.first) > 0
                if len(words):
                    longest[full] = np.maximum.reduceat(words.end - words.start, words.first[:-1][full])
                out = []
                for t, text in enumerate(batch["text"].to_pylist()):
                    found = [(s, k, e) for s, k, e, _ in pattern_spans(text or "", int(longest[t]))]
                    raw, begin = None, int(words.begin[t])
                    for a, b in added.get(t, ()):
                        raw = raw or text.encode()
                        s = len(raw[:a - begin].decode())
                        e = s + len(raw[a - begin:b - begin].decode())
                        if all(e <= x or y <= s for x, k, y in found if k < 3):
                            found.append((s, 3, e))
                    out.append([{"kind": kinds[k], "start": s, "end": e} for s, k, e in sorted(found)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(
        of, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
            "secrets array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them lie."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, train(documents))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *(count(kind) for kind in PATTERNS),
        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "field")), 256).alias("base_sha256"),
        joined("secrets").alias("spans"))
