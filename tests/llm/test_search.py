"""Ranked search against scoring every document for every query; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tabcorpus.llm import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain(documents: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in documents if terms(t)]
    size, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    wanted = {}
    for i, text in queries:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for i, words in wanted.items():
        scores = []
        for doc, c in counts:
            stratum = 10 + 90 * c.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * holding[w] + 1))) *
                        (10**9 * c[w] // (1000 * c[w] + 8 * stratum)) for w in words if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(i, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return out


@pytest.mark.parametrize("query_words", [500_000, 40])
def test_ranks_match_scoring_everything(spark, monkeypatch, query_words):
    monkeypatch.setattr(search, "QUERY_WORDS", query_words)
    rng = random.Random(6)
    words = ["".join(rng.choices("abcÉé7", k=rng.randint(1, 4))) for _ in range(150)]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(150)], k=n))
    documents = [(i, text(int(2 ** rng.uniform(0, 8)))) for i in range(400)]
    documents += [(1000 + i, documents[5][1].upper()) for i in range(30)]
    documents += [(7, documents[7][1]), (None, text(9)), (500, None), (501, ""), (502, "., !"), (503, text(40_000))]
    queries = [(i, text(12)) for i in range(30)] + [(3, text(3)), (3, text(3)), (40, None), (41, "unheardof"), (None, text(4))]
    made = lambda rows: spark.createDataFrame([(i, t, 1) for i, t in rows], "id bigint, text string, score int")
    got = [tuple(r) for r in search.search(made(documents), made(queries), most=7).collect()]
    assert sorted(got, key=str) == sorted(plain(documents, queries, 7), key=str)


def test_empty_tables_give_no_ranks(spark):
    some = spark.createDataFrame([(1, "a b")], "id bigint, text string")
    assert search.search(some.limit(0), some).count() == search.search(some, some.limit(0)).count() == 0
