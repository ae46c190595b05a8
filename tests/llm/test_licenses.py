"""License notices against edit distances computed for every run of words; all texts are made up."""

import random
import re

from tabcorpus.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def filler(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abdgklmoru", k=rng.randint(2, 8))) for _ in range(n)]


def damaged(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "x", "q" + text[i]]) + text[i + 1:]
    return text


def test_misspelt_notices_are_found_as_by_edit_distance():
    rng = random.Random(4)
    notices = [licenses.Notice(text, label) for text, label in licenses.NOTICES.items()]
    for turn in range(150):
        notice = notices[turn % len(notices)]
        text = " ".join([*filler(rng, 5), damaged(rng, notice.text, rng.randint(0, notice.edits + 2)), *filler(rng, 5)])
        words = text.split()
        size, expected = len(notice.text.split()), False
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + size + 3) + 1):
                some = " ".join(words[i:j])
                expected |= distance(some, notice.text) <= notice.edits and notice.fixed <= set(words[i:j])
        found, _ = licenses.notices_in(licenses.spaced_words(text))
        spans = [(a, b) for label, edits, a, b in found if label == notice.label]
        assert bool(spans) >= expected, text
        for label, edits, a, b in found:
            some = " ".join(words[a:b])
            assert any(distance(some, n.text) <= edits <= n.edits for n in notices if n.label == label)


def test_phrases_are_counted_word_for_word(spark, tmp_path):
    texts = [None, "", "MIT License", "mit-license. The MIT\nLicense mit license permit license MIT licenses",
             "Apache Licence; GNU General Publik License", "é" * 50_000 + " general public license", "mitt license",
             "apache license " * 20_000, "mit license"]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[4])]
    spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, notices int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = licenses.licensed_documents(spark, str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _ in rows)
    for row in got:
        words = WORD.findall((texts[4 if row.doc_id is None else row.doc_id] or "").lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert {r.labels for r in got if r.doc_id in (None, 4)} == {"apache,gpl"}


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.licensed_documents(spark, str(tmp_path)).count() == 0
