"""Passages of fifty words or more that stand in several documents.

A text is a sequence of five-word grams, hashed by several functions.  In the
Cartesian tree over a function's values, each node is the smallest value of all the
stretches below it; these stretches form one compact window with one signature.  Only
nodes above a passage's length of grams matter, about one in 23.  Two passages alike
have the same smallest gram under most functions, so nodes meet in a join on that gram
and on the smallest gram of another function in the half passage before or after it,
one of which lies within the passage.  Texts that meet are then compared gram by gram.

Two grams also meet by chance, and ever more often as the texts grow in number.  So a key ends
in a short sketch of the half passage, and only texts with like sketches are compared.

Of the texts under one key, each is compared with one other only.  Where that one has the
key but not the half passage around it, the half becomes a key, and where it has the half but
not the whole passage, the whole does.  The texts with the same words meet in these further
joins, so no exact passage is lost, and no group needs all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.components import components
from tabcorpus.llm.words import gram_hashes, mix, pieces, sliding, window_minima, words_of
from tabcorpus.session import materialize

GRAM = 5
LEAST_WORDS = 50
#: Grams of the shortest passage.
LEAST = LEAST_WORDS - GRAM + 1
HASHES = 4
HALF = LEAST // 2
#: A half's sketch: three bits of its smallest gram under each of so many functions.
SKETCHED = 8
SKETCH_BITS = 3 * SKETCHED
#: Equal parts of the sketches of like halves. Like halves, with a Jaccard similarity of 0.8, have fewer in 6 of 1,000
#: cases, halves without a common gram have as many in 1 of 90.
ALIKE = 4
#: Passages of equal length that share 8 of 9 grams have a Jaccard similarity of 0.8.
SHARE = 8 / 9
#: Pairs of one text that a task compares; a text with more is copied.
PAIRS_A_COPY = 500
#: Bits that mark wanted texts: so many for each text, and at most so many in all (16 MB).
MARKS_A_TEXT = 16
MOST_MARKS = 2**27

KEYED = "key bigint, text_id bigint, other_id bigint"


def _salt(number: int) -> np.uint64:
    return np.uint64((number * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)


def half_sketches(grams: np.ndarray) -> np.ndarray:
    """The sketch of each run of ``HALF`` grams."""
    grams, out = grams.astype(np.uint32), np.zeros(len(grams) - HALF + 1, np.uint32)
    for i in range(SKETCHED):
        low = sliding(grams * (_salt(100 + i).astype(np.uint32) | np.uint32(1)), HALF, np.minimum)
        out = out << np.uint32(3) | low & np.uint32(7)
    return out


def alike(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which pairs of keys end in sketches of like halves."""
    differ = keys ^ others
    return SKETCHED - np.bitwise_count((differ | differ >> 1 | differ >> 2) & 0o11111111) >= ALIKE


def passage_keys(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of nodes that stand for whole passages, and their join keys, which end in the half's sketch."""
    if len(grams) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sketches = half_sketches(grams).astype(np.uint64)
    bits = np.uint64(SKETCH_BITS)
    hashed = [mix(grams ^ _salt(i)) for i in range(HASHES)]
    places, keys = [], []
    for i, values in enumerate(hashed):
        at = window_minima(values, LEAST)
        low = sliding(hashed[(i + 1) % HASHES], HALF, np.minimum)
        for side, start in enumerate((at, at - HALF + 1)):
            inside = (start >= 0) & (start < len(low))
            places.append(at[inside])
            key = mix(values[at[inside]] ^ mix(low[start[inside]] + _salt(HASHES + 2 * i + side)))
            keys.append(key >> bits << bits | sketches[start[inside]])
    return np.concatenate(places), np.concatenate(keys)


def _short(grams: np.ndarray) -> np.ndarray:
    """The upper half of each gram's hash, all that is stored of it."""
    return (grams >> np.uint64(32)).astype(np.uint32)


def _linked(ids: np.ndarray, keys: np.ndarray) -> list[pa.Array]:
    """Columns of ``KEYED``: a row for each key, and a link to its text for each other text with that key."""
    keys, first, group = np.unique(keys.view(np.int64), return_index=True, return_inverse=True)
    lead = ids[first][group]
    links = np.unique(np.stack([ids, lead], 1)[ids != lead], axis=0) if len(ids) else np.zeros((0, 2), np.int64)
    return [pa.array(np.concatenate([keys, links[:, 0]])), pa.array(np.concatenate([ids[first], links[:, 0]])),
            pa.array([None] * len(keys) + links[:, 1].tolist(), pa.int64())]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each run of texts, with links among them."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = words_of(batch["text"])
            at, keys = passage_keys(_short(gram_hashes(words.hashes(), GRAM)).astype(np.uint64))
            text = np.searchsorted(words.first, at, "right") - 1
            ids = batch["text_id"].to_numpy()[text] if len(text) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(_linked(ids, keys), ["key", "text_id", "other_id"])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each row of a sorted partition to the first text of its key.

    If their sketches are unlike, the row is linked to the first text with its own sketch instead.
    """
    # The last key so far without its sketch, its first row, and the first texts of sketches unlike that row's.
    last, first, unlike = None, (0, 0), {}
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch["key"].to_numpy(), batch["text_id"].to_numpy()
        ready = np.asarray(batch["other_id"].is_valid())
        others = np.asarray(batch["other_id"].fill_null(0))
        pairs = [np.stack([ids[ready], others[ready]], 1)]
        keys, ids = keys[~ready], ids[~ready]
        if len(keys):
            group = keys >> SKETCH_BITS
            start = np.searchsorted(group, group)
            lead_key, lead = keys[start], ids[start]
            if last == group[0]:
                lead_key[start == 0], lead[start == 0] = first
            if last != group[-1]:
                last, first = group[-1], (lead_key[-1], lead[-1])
                seen, unlike = unlike, {}
            else:
                seen = unlike
            apart = np.flatnonzero(~alike(keys, lead_key))
            own, at, back = np.unique(keys[apart], return_index=True, return_inverse=True)
            own_lead = ids[apart[at]]
            for i in np.flatnonzero((own >> SKETCH_BITS == group[0]) | (own >> SKETCH_BITS == last)):
                own_lead[i] = seen.get(own[i], own_lead[i])
                if own[i] >> SKETCH_BITS == last:
                    unlike[own[i]] = own_lead[i]
            lead[apart] = own_lead[back]
            pairs.append(np.stack([ids, lead], 1))
        both = np.concatenate(pairs)
        both = np.unique(np.sort(both[both[:, 0] != both[:, 1]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``values`` stand in ``others``; for arrays of a text's length faster than ``numpy.isin``."""
    if not len(others):
        return np.zeros(len(values), bool)
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def shared_ranges(same: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges made of passages whose grams, but for one in nine, the other text has too (``same``)."""
    same = np.concatenate([[0], np.cumsum(same)])
    start = np.flatnonzero(same[LEAST:] - same[:-LEAST] >= SHARE * LEAST)
    if not len(start):
        return []
    cut = np.flatnonzero(np.diff(start) > LEAST_WORDS)
    return [(int(a), int(b) + LEAST_WORDS) for a, b in
            zip(start[np.concatenate([[0], cut + 1])], start[np.append(cut, len(start) - 1)], strict=True)]


def open_keys(own: np.ndarray, other: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of halves, and of whole shortest passages, of ``own`` that ``other`` has only in part.

    ``same`` marks the grams of ``own`` that ``other`` has.  A passage's half starts or ends
    at its smallest gram.  A half counts if ``other`` has both grams of its join key but
    not the half; a passage counts if ``other`` has its half but not the passage.
    """
    none = np.zeros(0, np.uint64)
    if len(own) < LEAST or not same.any():
        return none, none
    own = own.astype(np.uint64)
    values, beside = mix(own ^ _salt(0)), mix(own ^ _salt(1))
    kept = lambda v, width: sliding(v, width, np.minimum) == sliding(np.where(same, v, ~np.uint64(0)), width, np.minimum)
    start = np.flatnonzero(kept(values, LEAST))
    if not len(start):
        return none, none
    least = np.lib.stride_tricks.sliding_window_view(values, LEAST)[start].argmin(1)
    half = start + np.where(least <= LEAST - HALF, least, least - HALF + 1)
    both = kept(beside, HALF)[half]
    start, half = start[both], half[both]
    if not len(start):
        return none, none
    other = other.astype(np.uint64)
    halves = gram_hashes(own, HALF)[half]
    had = among(halves, gram_hashes(other, HALF))
    if not had.any():
        return np.unique(halves), none
    wholes = gram_hashes(own, LEAST)[start[had]]
    return np.unique(halves[~had]), np.unique(wholes[~among(wholes, gram_hashes(other, LEAST))])


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = words_of(batch["text"])
            hashes = words.hashes()
            grams = [_short(gram_hashes(hashes[i:j], GRAM)).tobytes() for i, j in
                     zip(words.first, words.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch["text_id"], pa.array(np.diff(words.first), pa.int32()), pa.array(grams, pa.binary())],
                ["text_id", "n_words", "grams"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of each pair of texts that share a passage, and rows of ``KEYED`` for what only one of a pair has."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    names = ["a", "b", "ranges_a", "ranges_b", "key", "whole"]
    for batch in batches:
        out = {"a": [], "b": [], "ranges_a": [], "ranges_b": []}
        ids, keys = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)]), ([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)])
        for a, b, x, y in zip(*(batch[c] for c in ("a", "b", "grams_a", "grams_b")), strict=True):
            a, b, x, y = a.as_py(), b.as_py(), *(np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
            same = among(x, y), among(y, x)
            ranges = shared_ranges(same[0]), shared_ranges(same[1])
            if all(ranges):
                for name, value in zip(out, (a, b, *ranges), strict=True):
                    out[name].append(value)
            for text, found in ((a, open_keys(x, y, same[0])), (b, open_keys(y, x, same[1]))):
                for whole in (0, 1):
                    ids[whole].append(np.full(len(found[whole]), text, np.int64))
                    keys[whole].append(found[whole])
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["a"], pa.int64()), pa.array(out["b"], pa.int64()),
             *(pa.array([[{"start": s, "end": e} for s, e in r] for r in out[c]], kind) for c in ("ranges_a", "ranges_b")),
             pa.nulls(len(out["a"]), pa.int64()), pa.nulls(len(out["a"]), pa.bool_())], names)
        for whole in (0, 1):
            key, text, other = _linked(np.concatenate(ids[whole]), np.concatenate(keys[whole]))
            none = pa.nulls(len(key), kind)
            yield pa.RecordBatch.from_arrays([text, other, none, none, key, pa.array([whole == 1] * len(key), pa.bool_())], names)


def _marked(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``text_id`` is among ``ids``, and a few others.

    The ids are bits of a small table that every task gets, so the rows left out are never shuffled.
    """
    bit = F.pmod("text_id", F.lit(min(MOST_MARKS, MARKS_A_TEXT * ids.count() + 1)))
    part, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marks = ids.select("text_id").groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return table.join(F.broadcast(marks), (part == F.col("part")) & (F.getbit(byte, (place % 8).cast("int")) == 1), "left_semi")


def _with_grams(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Pairs with the grams of both texts.

    A text of very many pairs, such as the first of a common passage, is copied, and its pairs are
    spread over the copies, so that no task gets them all.  The few busy texts are stored
    first: Spark then knows their size, and shuffles neither pairs nor grams to find them.
    """
    sides, found = [], pairs
    for side, other in (("b", "a"), ("a", "b")):
        busy = materialize(pairs.groupBy(side).agg(F.ceil(F.count("*") / PAIRS_A_COPY).cast("int").alias("copies"))
                           .where("copies > 1"), "passage-busy-texts")
        found = found.join(busy, side, "left").withColumn(
            f"copy_{side}", F.pmod(F.xxhash64(other), F.coalesce("copies", F.lit(1))).cast("int")).drop("copies")
        texts = _marked(grams, pairs.select(F.col(side).alias("text_id"))).join(
            busy.withColumnRenamed(side, "text_id"), "text_id", "left")
        sides.append(texts.select(F.col("text_id").alias(side), F.col("grams").alias(f"grams_{side}"), F.explode(
            F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias(f"copy_{side}")))
    for side, texts in zip("ba", sides, strict=True):
        found = found.join(texts, [side, f"copy_{side}"])
    return found.select("a", "b", "grams_a", "grams_b")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``passages`` and ``component_id`` of the documents with a passage that another text has too.

    ``passages`` are ranges of words, end exclusive, in order; a text that stands in
    several rows is one passage from end to end.  ``component_id`` is the smallest
    ``doc_id`` reachable over shared passages.  Documents under fifty words, null and
    empty texts are never listed.  Texts are told apart by a 64-bit hash.
    """
    texts = documents.where(F.length("text") >= 2 * LEAST_WORDS - 1).select(
        "doc_id", "text", F.xxhash64("text").alias("text_id"))
    rows = materialize(texts.select("doc_id", "text_id"), "passage-texts")
    copies = materialize(rows.groupBy("text_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")),
                         "passage-copies")
    unsketched = F.shiftright("key", SKETCH_BITS)
    met = lambda keyed: (keyed.repartition(unsketched).sortWithinPartitions(unsketched, "text_id")
                         .mapInArrow(_met, "a bigint, b bigint").distinct())
    pairs = materialize(met(texts.select("text_id", "text").mapInArrow(_keyed, KEYED)), "passage-pairs")
    ids = materialize(pairs.select(F.col("a").alias("text_id")).union(pairs.select("b"))
                      .union(copies.where("copies > 1").select("text_id")).distinct(), "passage-candidates")
    distinct = _marked(texts, ids).groupBy("text_id").agg(F.first("text").alias("text"))
    grams = materialize(distinct.join(ids, "text_id", "left_semi").mapInArrow(
        _grams, "text_id bigint, n_words int, grams binary"), "passage-grams")
    range_kind = "array<struct<start:int,end:int>>"
    compared = lambda pairs: materialize(
        _with_grams(pairs, grams).mapInArrow(
            _compared, f"a bigint, b bigint, ranges_a {range_kind}, ranges_b {range_kind}, key bigint, whole boolean"),
        "passage-links")
    again = lambda checked, kind: met(checked.where(kind).select("key", F.col("a").alias("text_id"), F.col("b").alias("other_id")))
    checked = compared(pairs)
    halves = materialize(again(checked, "not whole").join(pairs, ["a", "b"], "left_anti"), "passage-pairs")
    checked = checked.union(compared(halves))
    wholes = materialize(again(checked, "whole").join(pairs.union(halves), ["a", "b"], "left_anti"), "passage-pairs")
    links = checked.union(compared(wholes)).where("key is null")
    ranges = links.select(F.col("a").alias("text_id"), F.inline("ranges_a")).union(
        links.select("b", F.inline("ranges_b"))).distinct()
    merged = F.aggregate(
        F.array_sort(F.collect_list(F.struct("start", "end"))), F.array().cast(range_kind),
        lambda done, r: F.when((F.size(done) > 0) & (F.element_at(done, -1).end >= r.start), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, r.end).alias("end")))))
        .otherwise(F.concat(done, F.array(r))))
    found = ranges.groupBy("text_id").agg(merged.alias("passages"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "text_id")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))).cast(range_kind)
    classes = materialize(
        copies.join(grams.select("text_id", "n_words"), "text_id").join(found, "text_id", "left")
        .join(roots, "text_id", "left")
        .where((F.col("copies") > 1) & (F.col("n_words") >= LEAST_WORDS) | F.col("passages").isNotNull())
        .select("text_id", "first_id", "n_words", F.coalesce("root", "text_id").alias("root"),
                F.when(F.col("copies") > 1, whole).otherwise(F.col("passages")).alias("passages")), "passage-classes")
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(names, "root"), "text_id").select("doc_id", "n_words", "passages", "component_id")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of fifty words or more with another, where it lies, and their group."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return repeated_passages(documents)
