"""Phrase mining against a count of every phrase."""

import random
import re
from collections import Counter

import pytest

from transitlake.llm.phrases import collocations, frequent_phrases


def every_phrase(rows):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang, ""] += len(words)
            for size in range(1, 5):
                counts.update((lang, " ".join(words[k : k + size])) for k in range(len(words) - size + 1))
    return counts


def best_phrases(rows, least, covered, top):
    f = every_phrase(rows)
    long = {(lang, p): a for (lang, p), a in f.items() if " " in p and a >= least}
    hidden = set()
    for (lang, p), a in long.items():
        w = p.split(" ")
        for size in range(2, len(w)):
            for k in range(len(w) - size + 1):
                inner = (lang, " ".join(w[k : k + size]))
                if 100 * a >= covered * f[inner]:
                    hidden.add(inner)
    found = []
    for (lang, p), a in long.items():
        if (lang, p) in hidden:
            continue
        w = p.split(" ")
        parts = [(f[lang, " ".join(w[:k])], f[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, p.encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, p, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p.decode(), -a, l, r, f[lang, ""], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: few words in uneven shares, odd spaces, punctuation and capitals; nulls and repeated rows.
    rng = random.Random(5)
    words = ["a", "B", "cé", "dd", "Éé", "x-y", "b", "zz", "\x01", "long-word"]
    glue = [" "] * 12 + ["  ", "\t", ". ", "\n", ",", " ; "]
    rows = [
        ("".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice(glue) for _ in range(rng.randrange(120))), rng.choice(["en", "de", None, ""]))
        for _ in range(150)
    ]
    return [*rows, *rows[:20], (None, "en"), ("", None), ("word", "fr"), ("one phrase only " * 60, "en"), (" \n ", "xx")]


@pytest.mark.parametrize("sample", [0.0, 0.25, 1.0])
def test_counts_equal_a_plain_count(spark, rows, sample):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    got = {(r.lang, r.phrase): r.f for r in frequent_phrases(docs, least=12, sample=sample).collect() if r.f}
    assert got == {key: n for key, n in every_phrase(rows).items() if n and (n >= 12 or not key[1])}


def test_best_phrases_equal_a_plain_search(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, rank int, phrase int")
    got = sorted(map(tuple, collocations(docs, least=8, covered=60, top=25).collect()))
    assert len(got) > 50 and got == sorted(best_phrases(rows, 8, 60, 25))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_very_long_text(spark):
    text = "to be or not to be, " * 250_000
    got = {r.phrase: r.f for r in frequent_phrases(spark.createDataFrame([(text, "en")], "text string, lang string")).collect()}
    assert got["to be"] == 500_000 and got["be or not to"] == 250_000 and got[""] == 1_500_000 and "be to" not in got
