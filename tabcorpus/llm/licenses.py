"""License notices in texts, misspelt ones included.

A notice of which at most ``k`` letters are wrong, missing or added still holds one of any
``k + 1`` parts of it unchanged.  One automaton finds the parts of all notices in a
single pass over a text.  Only the few characters around a part are then compared with
the whole notice by bounded-error matching, which gives the edits and the span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabcorpus.llm.words import LETTERS, pieces

#: Phrases that name a license; each place where one stands word for word is counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Openings and names of other short notices, as lower-case words, and the license that each stands for.
NOTICES = PHRASES | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "this program is free software you can redistribute it and or modify": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "creative commons attribution": "cc",
    "licensed under cc by": "cc",
    "free and unencumbered software released into the public domain": "unlicense",
}

#: A notice may differ in one letter of each so many.
LETTERS_AN_EDIT = 10

FOUND = "array<struct<label:string,edits:int,first_word:bigint,end_word:bigint>>"
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int64()),
                             ("end_word", pa.int64())]))
_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if LETTERS[b] else 32 for b in range(256))


def spaced_words(text: str) -> str:
    """The words of a text, A to Z in lower case, each with one space before and after it."""
    raw = re.sub(b"  +", b" ", text.encode().translate(_LOWER_WORDS)).strip(b" ")
    return f" {raw.decode()} " if raw else " "


@dataclass(frozen=True)
class Notice:
    """One notice and how it is looked for."""

    text: str
    label: str

    @property
    def edits(self) -> int:
        return len(self.text) // LETTERS_AN_EDIT

    def parts(self) -> list[tuple[int, str]]:
        """``edits + 1`` parts of near-equal length, each with its place."""
        cuts = [len(self.text) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(i, self.text[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]

    @cached_property
    def near(self) -> regex.Pattern:
        return regex.compile(rf"(?e)(?<= )(?:{self.text}){{e<={self.edits}}}(?= )")

    @cached_property
    def exact(self) -> re.Pattern:
        return re.compile(rf"(?<= ){self.text}(?= )")

    @cached_property
    def fixed(self) -> set[str]:
        """Words too short to be recognised with an edit, where the notice is as short as two words."""
        return {w for w in self.text.split() if len(w) <= 3} if self.edits == 1 else set()


@lru_cache(1)
def _automaton() -> tuple[list[Notice], ahocorasick.Automaton]:
    notices = [Notice(text, label) for text, label in NOTICES.items()]
    found: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        for at, part in notice.parts():
            found.setdefault(part, []).append((number, at + len(part) - 1))
    automaton = ahocorasick.Automaton()
    for part, places in found.items():
        automaton.add_word(part, places)
    automaton.make_automaton()
    return notices, automaton


def candidates(words: str) -> dict[int, list[list[int]]]:
    """Stretches of ``words`` in which each notice can stand, in order and apart from each other."""
    notices, automaton = _automaton()
    out: dict[int, list[list[int]]] = {}
    for end, places in automaton.iter(words):
        for number, last in places:
            notice = notices[number]
            first = max(0, end - last - notice.edits - 1)
            until = end - last + len(notice.text) + notice.edits + 1
            out.setdefault(number, []).append([first, until])
    for number, stretches in out.items():
        stretches.sort()
        apart = [stretches[0]]
        for first, until in stretches[1:]:
            if first <= apart[-1][1]:
                apart[-1][1] = max(apart[-1][1], until)
            else:
                apart.append([first, until])
        out[number] = apart
    return out


def notices_in(words: str) -> tuple[list[tuple[str, int, int, int]], list[tuple[str, int]]]:
    """Notices as (label, edits, first word, end word), and word-for-word phrases as (label, first word).

    ``words`` comes from ``spaced_words``.  Matches of one notice don't overlap; those of
    different notices can.
    """
    notices, _ = _automaton()
    near, exact = [], []
    for number, stretches in candidates(words).items():
        notice, seen, counted = notices[number], 0, 0
        for first, until in stretches:
            part = words[first:until]
            counted += words.count(" ", seen, first)
            seen = first
            at = lambda place, part=part, counted=counted: counted + part.count(" ", 0, place) - 1
            for m in notice.near.finditer(part):
                if notice.fixed <= set(m[0].split(" ")):
                    near.append((notice.label, sum(m.fuzzy_counts), at(m.start()), at(m.end()) + 1))
            if notice.text in PHRASES:
                exact += [(notice.label, at(m.start())) for m in notice.exact.finditer(part)]
    return sorted(near, key=lambda n: (n[2], n[3], n[0])), exact


def license_notices(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``notices`` of each row of ``documents``.

    ``phrases`` are the word-for-word places of the license names as label and first
    word; ``notices`` are all notices with their edits and word spans, end exclusive.  A
    null text is an empty one and has neither.  Repeated rows and rows without an id
    are read like any other; other columns are left out.
    """
    phrase = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                counts, exact, near = [], [], []
                for text in batch["text"]:
                    words = spaced_words(text.as_py() or "")
                    found, named = notices_in(words)
                    counts.append(words.count(" ") - 1)
                    exact.append([{"label": label, "first_word": at} for label, at in named])
                    near.append([dict(zip(("label", "edits", "first_word", "end_word"), n, strict=True)) for n in found])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(exact, phrase), pa.array(near, _FOUND)],
                    ["doc_id", "n_words", "phrases", "notices"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        of, f"doc_id {kind}, n_words bigint, phrases array<struct<label:string,first_word:bigint>>, notices {FOUND}")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names, word for word and with misspellings, and where.

    ``score`` is 1 for a notice without edits, less with each edit, and 0 without any
    notice.  A null or empty text has no words and no labels.
    """
    found = license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(c)["label"] for c in of)))), ",")
    place = F.col("phrases")["first_word"]
    likeness = F.transform("notices", lambda n: 1 / (1 + n.edits))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(place).alias("first_word"), F.array_max(place).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "notices")
