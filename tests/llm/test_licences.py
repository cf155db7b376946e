"""Licence notices and expressions."""

import random
import re

import pytest

from transitlake.llm.licences import GRADES, NAMES, NOTICES, find_licences, parse_expression


def places(text, phrases):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-/:-`{-\x7f]+", text)
    found = [
        (k, phrase) for phrase in phrases for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split(" ")
    ]
    return len(words), sorted(found)


@pytest.fixture(scope="module")
def found(spark):
    # Made-up texts from the words of notices, with other separators and capitals between them.
    rng = random.Random(3)
    words = [w for p in NAMES | NOTICES for w in p.split(" ")] + ["mit", "license", "Été", "x" * 30, "MIT", "LICENSE", "License's"]
    glue = [" "] * 6 + ["\n", ", ", "-", "  (", "é", " ", "_"]
    texts = ["".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randrange(400))) for _ in range(150)]
    texts += [None, "", " . ", "mit license mit license", "MIT License", "The MIT-License.", "mitlicense", texts[0]]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, notices string")
    return texts, {r.doc_id: r for r in find_licences(docs).collect()}


def test_notices_equal_a_plain_search(found):
    texts, rows = found
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        n_words, want = places(text, NAMES | NOTICES)
        assert rows[k].n_words == n_words
        assert sorted((n.word, n.phrase) for n in rows[k].notices) == want
        assert rows[k].grade == max((GRADES[n.label] for n in rows[k].notices), default=0)


@pytest.mark.parametrize(
    "text, labels, grade",
    [
        ("MIT", {"mit"}, 0.1),
        ("MIT OR GPL-2.0-only", {"mit", "gpl"}, 0.1),
        ("MIT AND GPL-2.0-only", {"mit", "gpl"}, 0.7),
        ("MIT or Apache-2.0 and AGPL-3.0+", {"mit", "apache", "agpl"}, 0.1),
        ("(MIT or Apache-2.0) and AGPL-3.0+ */", {"mit", "apache", "agpl"}, 0.8),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause", {"gpl", "bsd"}, 0.7 * 2 / 3),
        ("MIT OR", {"mit"}, 0.1),
        ("MIT OR (", {"mit"}, 0.1),
        ("(MIT OR (GPL-3.0-only AND CC0-1.0", {"mit", "gpl", "public-domain"}, 0.1),
        ("MIT this file", {"mit"}, 0.1),
        ("MIT) OR GPL-3.0-only", {"mit"}, 0.1),
        ("LicenseRef-Ours", {"licenseref-ours"}, 0.5),
    ],
)
def test_expressions(text, labels, grade):
    terms = parse_expression(text.encode())
    assert terms.labels == labels and terms.grade == pytest.approx(grade)


@pytest.mark.parametrize("text", ["", "OR MIT", ")", "(", "()", "((", " \t", "é"])
def test_no_expression(text):
    assert parse_expression(text.encode()) is None


def test_tags_lead_to_expressions(spark):
    # Made-up file headers.
    text = "/* SPDX-License-Identifier: MIT OR MPL-2.0 */\nint x;\n# spdx-license-identifier:\nMIT\nlicense-expression = \"CC-BY-NC-4.0\"\n"
    (row,) = find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert [e.labels for e in row.expressions] == [["mit", "mpl"], ["cc-by-nc"]]
    assert row.grade == 0.9


def test_very_long_text_and_no_documents(spark):
    text = "mit license, " * 400_000 + " " * 5_000_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = find_licences(docs).selectExpr("n_words", "size(notices) AS n", "notices[399999].word AS last").collect()
    assert tuple(row) == (800_000, 400_000, 799_998)
    assert find_licences(docs.limit(0)).count() == 0
