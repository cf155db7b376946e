"""Find licence notices and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a single scan.  It reads
the words of a text, so punctuation, line breaks and letter case between them do not matter.  What
follows a tag is parsed as an expression, such as ``MIT OR (Apache-2.0 AND GPL-2.0-only WITH
Classpath-exception-2.0)``, by the shunting-yard method.

Every licence has a grade, from 0 (no conditions) to 1 (no use by others).  In an expression ``OR``
leaves the user the milder licence, ``AND`` binds to the stricter one, and an exception added by
``WITH`` takes back a third of the grade.  All notices and expressions of a text bind together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Grade of each licence.
GRADES = {
    "public-domain": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.15, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4,
    "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN = 0.5  # grade of a licence without an entry above

#: The plain names of licences, by the words that state them.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices: names of other licences, and phrases that licence texts open with.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "dedicated to the public domain": "public-domain",
    "creative commons zero": "public-domain",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "all-rights-reserved",
}
#: What stands before an expression.
TAGS = ("spdx-license-identifier", "license-expression")
#: Licence identifiers that do not begin with the name used here.
_IDENTIFIERS = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}

_BINDS = {"or": 1, "and": 2, "with": 3}
_EXCEPTION = 2 / 3
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))
_BLANKS = re.compile(b" +")
_TAG = re.compile(rb"(?i)(?:" + "|".join(TAGS).encode() + rb")[\"'\s]*[:=][\"' \t]*")
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")


class Terms(NamedTuple):
    """What an expression asks for: the licences that it names, and how strict it is as a whole."""

    labels: frozenset[str]
    grade: float


def licence_of(identifier: str) -> str:
    """The licence that an identifier such as ``GPL-3.0-or-later`` stands for; itself if unknown."""
    name = identifier.lower()
    known = [k for k in GRADES | _IDENTIFIERS if name == k or name.startswith((f"{k}-", f"{k}+"))]
    found = max(known, key=len, default=name)
    return _IDENTIFIERS.get(found, found)


def _apply(operator: str, values: list[Terms]) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        values.append(Terms(left.labels, left.grade * _EXCEPTION))
    else:
        values.append(Terms(left.labels | right.labels, (min if operator == "or" else max)(left.grade, right.grade)))


def parse_expression(text: bytes) -> Terms | None:
    """Evaluate the licence expression that ``text`` begins with, as far as it goes; None if it is none.

    It ends before the first thing that cannot follow: the end of the line, two names in a row, or a
    closing bracket too many.  Open brackets are closed there.  An operator without a right side
    does not count.
    """
    values: list[Terms] = []
    operators: list[str] = []
    at, after_value = 0, False
    while match := _TOKEN.match(text, at):
        token = match[1].decode()
        word = token.lower()
        if token == "(" and not after_value:
            operators.append(token)
        elif token == ")" and after_value and "(" in operators:
            while (operator := operators.pop()) != "(":
                _apply(operator, values)
        elif word in _BINDS and after_value:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                _apply(operators.pop(), values)
            operators.append(word)
            after_value = False
        elif token not in "()" and word not in _BINDS and not after_value:
            name = licence_of(token)
            values.append(Terms(frozenset([name]), GRADES.get(name, UNKNOWN)))
            after_value = True
        else:
            break
        at = match.end()
    if not after_value:
        while operators and operators.pop() == "(":
            pass
    while operators:
        if (operator := operators.pop()) != "(":
            _apply(operator, values)
    return values[0] if values else None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Finds `` phrase `` in words joined by spaces; gives the phrase, its label and its number of words."""
    machine = ahocorasick.Automaton()
    for phrase, label in (NAMES | NOTICES | {t.replace("-", " "): None for t in TAGS}).items():
        machine.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    machine.make_automaton()
    return machine


def scan_text(text: bytes) -> tuple[int, list[dict], list[dict], float]:
    """Number of words, notices, expressions and the grade of one text in UTF-8."""
    words = _BLANKS.sub(b" ", b" " + text.translate(_WORDS) + b" ").decode("latin-1")
    notices, tagged, seen, spaces = [], False, 0, 0
    for end, (phrase, label, length) in _automaton().iter(words):
        spaces += words.count(" ", seen, end)
        seen = end
        if label is None:
            tagged = True
        else:
            notices.append({"phrase": phrase, "label": label, "word": spaces - length})
    expressions, grades = [], [GRADES[n["label"]] for n in notices]
    for tag in _TAG.finditer(text) if tagged else ():
        end = text.find(b"\n", tag.end())
        terms = parse_expression(text[tag.end() : end if end >= 0 else len(text)])
        if terms:
            expressions.append({"labels": sorted(terms.labels), "grade": terms.grade})
            grades.append(terms.grade)
    return words.count(" ") - 1, notices, expressions, max(grades, default=0.0)


_NOTICE = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
_EXPRESSION = pa.struct([("labels", pa.list_(pa.string())), ("grade", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        found = [scan_text(text.as_buffer().to_pybytes()) for text in texts]
        types = (pa.int64(), pa.list_(_NOTICE), pa.list_(_EXPRESSION), pa.float64())
        columns = [pa.array([f[k] for f in found], t) for k, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "notices", "expressions", "grade"])


def find_licences(docs: DataFrame) -> DataFrame:
    """The licence notices and expressions of every text.

    Returns one row per row of ``docs``: its doc_id; ``n_words``; ``notices``, each with its phrase,
    the licence and the place of its first word, counted from 0; ``expressions``, each with the
    licences named and its grade; and ``grade``, that of the strictest of them, 0 without any.
    A null text counts as empty.  Overlapping notices all count.  Other columns do not matter.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    notices = "array<struct<phrase: string, label: string, word: long>>"
    schema = f"doc_id {key}, n_words long, notices {notices}, expressions array<struct<labels: array<string>, grade: double>>, grade double"
    return docs.select("doc_id", "text").mapInArrow(_scan, schema)
