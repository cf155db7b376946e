"""Personal data: candidate spans, judged by boosted trees on their form and surroundings.

Patterns with high recall propose spans, which may overlap: mail addresses, network
addresses, card numbers and international telephone numbers, telephone numbers without a
country code, and access keys.  The first four kinds have an exact check, and what passes it
is personal data for certain.  The other two have none, only now and then a telling word in
front (``tel``, ``token =``).  All these outcomes label the candidates, and boosted trees
learn from them what personal data looks like, without seeing the checks.  A threshold for
each kind, calibrated on candidates that its trees were not fitted on, then selects telephone
numbers and keys, also those that nothing in the text names.

A candidate's features are yes-or-no questions, so candidates with the same answers are alike
to the trees.  Counting them by their answers gives a small table, however many there are:
the trees are fitted on all candidates, and what they accept is a list of answers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

PRECISION = 0.9
NAMED = 0.25  # telling words must be at least this common in front of a kind to tell anything
CONTEXT = 24  # characters before a candidate that are looked at

_LOCAL, _KEY = "A-Za-z0-9._%+-", "A-Za-z0-9_+/-"
# Possessive repeats and the looks behind change no match; they keep long runs from being read over and over.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+.(-])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "key": rf"(?<![{_KEY}])[{_KEY}]{{20,}}+",
}
CHECKED = ("email", "ip", "card", "phone")
_BYTE_VALUE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice, less 9 beyond 9."""
    back = F.reverse(digits)
    single, double = F.regexp_replace(back, "(.).?", "$1"), F.regexp_replace(back, ".(.?)", "$1")
    both = F.concat(single, F.translate(double, "0123456789", "0246813579"))
    total = reduce(lambda a, b: a + b, [d * (F.length(both) - F.length(F.replace(both, F.lit(str(d)), F.lit("")))) for d in range(1, 10)])
    return total % 10 == 0


def _possible(kind: str, value: Column) -> Column:
    """Leaves out what is no candidate at all: short numbers, and long words without both letters and digits."""
    if kind == "card":
        return F.length(_digits(value)) >= 9
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") if kind == "key" else F.lit(True)


def _passes(kind: str, value: Column, before: Column) -> Column:
    size = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE_VALUE}(?:\.{_BYTE_VALUE}){{3}}$"),
        "card": size.between(16, 19) & _luhn(_digits(value)),
        "phone": size.between(8, 15),
        "local_phone": before.rlike(r"(?i)\b(?:tel|phone|mobile|cell|fax|call)[a-z]*[^a-z0-9]*$"),
        "key": before.rlike(r"(?i)(?:token|key|secret|password|passwd|pwd)[^a-z0-9]*$"),
    }[kind]


def _questions(value: Column, before: Column, after: Column) -> list[Column]:
    size = F.length(_digits(value))
    return [
        size >= 8,
        size >= 10,
        size >= 16,
        F.length(value) >= 32,
        value.contains("@"),
        value.contains("."),
        value.contains("/"),
        value.rlike(r"[\x20()-]"),
        value.rlike("[A-Z]") & value.rlike("[a-z]"),
        value.rlike("[g-zG-Z]"),
        before.rlike(r"[=:][\x20\"']*$"),
        before.rlike(r"[A-Za-z0-9/_.]$") | after.rlike(r"^[A-Za-z0-9/_]"),
    ]


QUESTIONS = 12


def _candidates(kind: str, text: Column, matches: Column) -> Column:
    """Array of candidates of one kind: place in characters, outcome of the check, and answers as bits."""
    pieces = F.split(text, PATTERNS[kind], -1)  # one more than there are matches
    parts = F.arrays_zip(pieces.alias("piece"), matches.alias("value"), F.slice(pieces, 2, F.size(matches)).alias("next"))
    spans = "array<struct<start: int, value: string, before: string, after: string>>"

    def step(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["piece"])
        own = F.struct(start, part["value"], F.right(part["piece"], F.lit(CONTEXT)), F.left(part["next"], F.lit(1)))
        add = F.concat(found["spans"], F.array(own).cast(spans))
        new = F.when(_possible(kind, part["value"]), add).otherwise(found["spans"])
        return F.struct((start + F.length(part["value"])).alias("at"), new.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    found = F.aggregate(F.slice(parts, 1, F.size(matches)), start, step, lambda s: s["spans"])

    def judged(c: Column) -> Column:
        answers = [F.when(q, 1 << k).otherwise(0) for k, q in enumerate(_questions(c["value"], c["before"], c["after"]))]
        return F.struct(
            F.lit(kind).alias("kind"),
            c["start"].alias("start"),
            (c["start"] + F.length(c["value"])).alias("end"),
            _passes(kind, c["value"], c["before"]).alias("passes"),
            reduce(lambda a, b: a + b, answers).alias("answers"),
        )

    return F.when(F.size(matches) > 0, F.transform(found, judged))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``candidates``: by kind in the order of ``PATTERNS``, then by place."""
    text = F.coalesce("text", F.lit(""))
    matches = docs.select("*", *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{kind}") for kind, p in PATTERNS.items()))
    none = F.array().cast("array<struct<kind: string, start: int, end: int, passes: boolean, answers: int>>")
    each = [F.coalesce(_candidates(kind, text, F.col(f"_{kind}")), none) for kind in PATTERNS]
    return matches.select(*(docs[c] for c in docs.columns if c != "candidates"), F.concat(*each).alias("candidates"))


def _trees(rows: DataFrame, half: int) -> GBTClassificationModel:
    """Boosted trees fitted on one half of the candidates, each kind of answers weighted by its number."""
    outcome = F.explode(F.array(*(F.struct(F.lit(label).alias("label"), F.col(of)[half].alias("n")) for label, of in ((1.0, "good"), (0.0, "bad")))))
    rows = rows.select("features", outcome.alias("o")).select("features", "o.label", F.col("o.n").cast("double").alias("weight"))
    return GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, weightCol="weight", seed=7).fit(rows.where("weight > 0"))


def fit_selection(docs: DataFrame, precision: float = PRECISION) -> dict[str, list[int]]:
    """Which answers make an unchecked candidate personal data, for each such kind.

    Fitted on the candidates of all texts, in two halves by text.  The trees say how likely a
    telling word is in front of a candidate, which they do not see.  Personal data often has
    none; how often it has one is what the trees of one half say, on average, of the named
    candidates of the other.  Divided by this share, the trees' answer is the chance of personal
    data, named or not, and is held against ``precision``.  Nothing is selected where a half of
    the candidates has only one outcome to learn from, or where that share is below ``NAMED``.
    """
    half = F.pmod(F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")), F.lit(2)).cast("int")
    found = with_candidates(docs.select("text")).select(half.alias("half"), F.explode("candidates").alias("c")).select("half", "c.*")
    # At most kinds x 2 ** QUESTIONS rows, whatever the input.
    sums = [F.array(*(F.count_if((F.col("half") == h) & (F.col("passes") == passed)) for h in (0, 1))) for passed in (True, False)]
    counts = found.groupBy("kind", "answers").agg(sums[0].alias("good"), sums[1].alias("bad")).collect()
    if not all(any(r[of][h] for r in counts) for of in ("good", "bad") for h in (0, 1)):
        return {}
    table = docs.sparkSession.createDataFrame(counts, "kind string, answers int, good array<long>, bad array<long>").coalesce(1)
    bits = [((F.shiftright("answers", k)) % 2).cast("double").alias(f"q{k}") for k in range(QUESTIONS)]
    table = VectorAssembler(inputCols=[f"q{k}" for k in range(QUESTIONS)], outputCol="features").transform(table.select("*", *bits))
    for h in (0, 1):
        judged = _trees(table, h).transform(table).withColumn(f"p{h}", vector_to_array("probability")[1])
        table = judged.drop("rawPrediction", "probability", "prediction")
    # Few rows: one for each kind and answers.
    rows = table.where(~F.col("kind").isin(*CHECKED)).select("kind", "answers", "good", "bad", "p0", "p1").collect()
    return {kind: chosen for kind in PATTERNS if (chosen := _selected([r for r in rows if r["kind"] == kind], precision))}


def _selected(rows: list[Row], precision: float) -> list[int]:
    """The answers of one kind whose candidates are personal data as often as wanted."""
    named = sum(n for r in rows for n in r["good"])
    if not named:
        return []
    # What the trees of the other half say of named candidates is how often personal data is named at all.
    share = sum(r["good"][h] * r[f"p{1 - h}"] for r in rows for h in (0, 1)) / named
    # Answers that no named candidate gave are beyond what the trees can know.
    return sorted(r["answers"] for r in rows if share >= NAMED and sum(r["good"]) and (r["p0"] + r["p1"]) / 2 >= precision * share)


def find_personal_data(docs: DataFrame, selection: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``spans``: ``kind``, ``start`` and ``end`` (exclusive) in characters of the whole text.

    Spans come by kind in the order of ``PATTERNS``, then by place; those of one kind do not
    overlap.  Candidates that pass an exact check are always there.  Null and empty texts
    have none.  Other columns and repeated rows stay as they are, except that ``spans`` and
    ``candidates`` are replaced.
    """

    def chosen(c: Column) -> Column:
        sure = c["kind"].isin(*CHECKED) & c["passes"]
        return reduce(lambda a, b: a | b, [(c["kind"] == kind) & c["answers"].isin(answers) for kind, answers in selection.items()], sure)

    spans = F.transform(F.filter("candidates", chosen), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return with_candidates(docs.drop("spans")).withColumn("spans", spans).drop("candidates")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first one names them."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], more).otherwise(done["out"]).alias("out")
        )

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, finish)).otherwise(text)
