"""Near duplicates by 64-bit SimHash fingerprints, found through a Golay code.

The perfect binary Golay code maps any 23 bits to the one codeword within 3 bits.
The codewords of a segment and of all segments one bit away are its keys; two
segments that differ in at most 2 bits have a segment between them and so share a
key.  A fingerprint has three segments.  Of 4 differing bits, the two best segments
hold at most 2 together.  So either one segment agrees fully and another shares a
Golay key, or two segments differ in one bit each, which leaves one half of each
intact, and the third shares a Golay key.  Joining on an intact part with a Golay key
finds every pair, and comparing the fingerprints drops the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.components import components
from tabcorpus.session import materialize

SEGMENTS = ((0, 22), (22, 21), (43, 21))
HALF = 11
MOST_BITS = 4
#: Fingerprints under one key beyond which they are compared through shared midpoints, not in pairs.
DENSE = 2000

_COLUMN = np.arange(8) * 256
_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included; without words it is 0.

    A text of fewer words is one shingle.  Only the letters A to Z are lower-cased,
    and words end at ASCII white space.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], seed) for i, j in
                       zip(starts, ends[min(words, len(parts)) - 1:], strict=False)], np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMN).ravel(), minlength=2048)
    ones = seen.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view(np.int64)[0])


def with_fingerprint(documents: DataFrame, words: int = 4) -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit number, to rows with a ``text``."""
    of = F.arrow_udf(lambda texts: pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64()), "bigint")
    return documents.withColumn("fingerprint", of("text"))


@lru_cache(1)
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each 12-bit head modulo the code's generator, and the error that each remainder stands for."""
    def remainder(v: int) -> int:
        for bit in range(22, 10, -1):
            if v >> bit & 1:
                v ^= 0xC75 << (bit - 11)
        return v

    heads = np.array([remainder(head << 11) for head in range(4096)])
    errors = np.zeros(2048, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            errors[remainder(error)] = error
    return heads, errors


def codeword(segments: np.ndarray) -> np.ndarray:
    """Index of the Golay codeword nearest to each 23-bit number."""
    heads, errors = _corrections()
    return (segments ^ errors[heads[segments >> 11] ^ (segments & 2047)]) >> 11


def golay_keys(segments: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and values of the distinct codewords of each segment and of its neighbours."""
    near = np.stack([codeword(segments), *(codeword(segments ^ (1 << bit)) for bit in range(bits))], 1)
    near.sort(1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    row, column = np.nonzero(new)
    return row, near[row, column]


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that prints that differ in at most 4 bits share one: rows and values."""
    parts = [(prints >> np.uint64(start) & np.uint64((1 << bits) - 1)).astype(np.int64) for start, bits in SEGMENTS]
    rows, keys, kind = [], [], 0
    for k, (_, bits) in enumerate(SEGMENTS):
        row, golay = golay_keys(parts[k], bits)
        i, j = (parts[x][row] for x in range(3) if x != k)
        low, high = (lambda v: v & (1 << HALF) - 1), (lambda v: v >> HALF)
        for intact in (i, j, *(a(i) << HALF | b(j) for a, b in product((low, high), repeat=2))):
            rows.append(row)
            keys.append((kind << 22 | intact) << 12 | golay)
            kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def _pairs(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64(), from_pandas=False) for k, v in columns.items()})


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 2000):
            rows, keys = candidate_keys(prints[i:i + 2000].view(np.uint64))
            yield _pairs(key=keys, fingerprint=prints[i:i + 2000][rows])


def _midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = [1 << bit for bit in range(64)]
    flips = np.array([0, *one, *(a | b for a, b in combinations(one, 2))], np.uint64).view(np.int64)
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
        for i in range(0, len(prints), 50):
            some = prints[i:i + 50]
            yield _pairs(key=(some[:, None] ^ flips).ravel(), fingerprint=np.repeat(some, len(flips)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and prints of sorted batches, cut only between keys, but for runs that are dense already."""
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield keys[:cut], prints[:cut]
        elif len(keys) > 4 * DENSE:
            # The rest of a dense run must still be seen as dense: keep enough of it.
            yield keys[:-DENSE - 1], prints[:-DENSE - 1]
            cut = len(keys) - DENSE - 1
        keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield keys, prints


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of links between numbers, as few as connect the same ones: each number but the smallest gets one.

    Links lead from a number to one that is a step nearer to the smallest that it reaches.
    """
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    half = len(a)
    source = np.concatenate([places[:half], places[half:]])
    target = np.concatenate([places[half:], places[:half]])
    order = np.argsort(-source, kind="stable")
    source, target = source[order], target[order]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, target, low[source])
        new = new[new]
        if (new == low).all():
            break
        low = new
    parent = np.arange(len(nodes))
    reached = low == parent
    while True:
        step = reached[source] & ~reached[target]
        if not step.any():
            break
        # Sources fall, so of several links the one to the smallest number stays.
        parent[target[step]] = source[step]
        reached[target[step]] = True
    child = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[parent[child]], nodes[child]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect prints under one key as all pairs within few enough bits do; of dense keys, each with itself."""
    for keys, prints in _runs(batches):
        _, run, size = np.unique(keys, return_inverse=True, return_counts=True)
        dense = size[run] > DENSE
        yield _pairs(a=prints[dense], b=prints[dense])
        keys, prints = keys[~dense], prints[~dense]
        step, pairs = 1, [np.zeros((2, 0), np.int64)]
        at = np.flatnonzero(keys[step:] == keys[:-step]) if len(keys) > 1 else []
        while len(at):
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= MOST_BITS]
            pairs.append(np.stack([prints[near], prints[near + step]]))
            step += 1
            at = at[at + step < len(keys)]
            at = at[keys[at] == keys[at + step]]
        first, second = spanning_links(*np.concatenate(pairs, axis=1))
        yield _pairs(a=first, b=second)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prints that share a midpoint differ in at most 4 bits: link each to the first."""
    for keys, prints in _runs(batches):
        first = np.searchsorted(keys, keys)
        other = np.flatnonzero(first != np.arange(len(keys)))
        yield _pairs(a=prints[first[other]], b=prints[other])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all pairs within 4 bits would.

    Where more than ``DENSE`` prints meet under one key, their links come from shared
    midpoints instead: each print stands under everything within 2 bits of it, at most
    2,081 prints meet there, and all of them are within 4 bits of each other.
    """
    pair, keyed = "a bigint, b bigint", "key bigint, fingerprint bigint"
    by_key = prints.mapInArrow(_keyed, keyed).repartition("key").sortWithinPartitions("key")
    found = materialize(by_key.mapInArrow(_links, pair).distinct(), "simhash-links")
    dense = found.where("a = b").select(F.col("a").alias("fingerprint"))
    by_midpoint = dense.mapInArrow(_midpoints, keyed).repartition("key").sortWithinPartitions("key")
    return found.where("a <> b").union(by_midpoint.mapInArrow(_stars, pair))


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``root`` of each distinct ``fingerprint``: equal for those that near-equal ones connect."""
    roots = components(fingerprint_links(prints))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over near-equal fingerprints.

    ``documents`` has ``doc_id`` and ``fingerprint``.  Documents of equal fingerprint
    are one node, however many there are.  Documents without words all have
    fingerprint 0 and so are linked.  A component in which no document has an id has a
    null ``component_id``.
    """
    classes = materialize(documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-classes")
    groups = materialize(classes.join(fingerprint_groups(classes.select("fingerprint")), "fingerprint"),
                         "simhash-groups")
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return documents.drop("component_id").join(
        groups.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")


def keep_one(documents: DataFrame, words: int = 4) -> DataFrame:
    """Of each group of near duplicates, keep the row of smallest ``doc_id``, then text hash.

    Columns stay as they are.  Rows that repeat in id and text count as one, and a
    missing id comes last.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    small = materialize(with_fingerprint(documents.select("doc_id", "text"), words)
                        .withColumn("text_key", text_key).drop("text"), "simhash-prints")
    rows = materialize(small.groupBy("fingerprint", "doc_id", "text_key").agg(F.count("*").alias("repeats"))
                       .groupBy("fingerprint").agg(F.min(F.struct(
                           F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "repeats")).alias("kept")),
                       "simhash-classes")
    kept = (rows.join(fingerprint_groups(rows.select("fingerprint")), "fingerprint")
            .groupBy("root").agg(F.min("kept").alias("kept")).select("kept"))
    # The documents' own columns stand in one struct, so none of them can clash with ``kept``.
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row"), text_key.alias("text_key"))
    found = rows.join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key")))
    once = found.where("kept.repeats = 1")
    again = found.where("kept.repeats > 1").dropDuplicates(["kept"])
    return once.union(again).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hexadecimal digits, and its group of near duplicates."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    prints = materialize(with_fingerprint(documents).drop("text"), "simhash-prints")
    return near_duplicates(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
