import datetime as dt
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from transitlake.llm.nearest import nearest_neighbours
from transitlake.llm.personal_data import find_personal_data, fit_selection, redacted
from transitlake.llm.quality_rules import judge_quality, language_references
from transitlake.llm.toxicity import fit_toxicity, score_toxicity, segments
from transitlake.llm.url_filter import filter_urls


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 12))
    vectors[7] = vectors[8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] * 12), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=5).collect()}
    for query in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(300), distance)) if k != query][:5]
        assert [got[query, rank] for rank in range(1, 6)] == order
    assert len(got) == 15
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, F.col("vec_id") == 0, k=5).count() == 2


def test_personal_data_on_odd_texts(spark):
    # Made-up addresses and numbers: chained, broken, valid and invalid ones.
    cases = {
        "a@b.com_x@y.org 😀 a@b@c.co x@y": ["email:0:7", "email:7:15", "email:20:26"],
        "1.2.3.4.5.6.7.8 1.2.3.400 0001.2.3.0255": ["ip:0:7", "ip:8:15", "ip:26:39"],
        "10.0.0.1 0.0.0.0 000.1.2.3 10.20.30.0 0.0.0.256": ["ip:0:8", "ip:9:16", "ip:17:26", "ip:27:37"],
        "4111 1111 1111 1111 é 4111-1111-1111-1112": ["card:0:19"],
        "+1 (555) 123-4567 +12 +49 30 1234567": ["phone:0:17", "phone:22:36"],
    }
    cases[""] = cases["x" * 100_000] = cases["9 " * 20_000] = []
    rows = spark.createDataFrame([(text, "mine") for text in cases] + [(None, None)], "text string, candidates string")
    for row in find_personal_data(rows, {}).collect():
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in row["spans"]] == cases.get(row["text"], [])
    found = find_personal_data(rows, {}).select("text", redacted(F.col("text"), F.col("spans")).alias("out"))
    out = {r["text"]: r["out"] for r in found.collect()}
    assert out["+1 (555) 123-4567 +12 +49 30 1234567"] == "[phone] +12 [phone]"
    assert out[None] is None and out[""] == ""


def test_unnamed_keys_are_learned_from_named_ones(spark):
    # Made-up keys; the last text names none.
    draw = random.Random(5)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(60)]
    texts = [f'token = "{key}" and 1.2.3.{400 + k} or 12-34-56-78-90{k}' for k, key in enumerate(keys)]
    texts.append(f'here: "{keys[0][::-1]}" and the path some/long/path/with-1-number/in/it')
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    last = find_personal_data(rows, fit_selection(rows)).where("text LIKE 'here%'").first()
    assert [s["kind"] for s in last["spans"]] == ["key"]
    assert fit_selection(rows.limit(0)) == {}


def test_trees_find_more_keys_than_telling_words(spark):
    # Made-up keys, half of them named, and paths and product numbers, some behind a telling word by chance.
    draw = random.Random(8)
    texts, secret = [], {}
    for k in range(400):
        key = "".join(draw.choices("0123456789abcdef", k=40))
        front = draw.choice(['token = "', 'value = "'])
        path = "/".join(["data", "x" * draw.randrange(5, 9), f"part-{k}", "of", "the-long-list"])
        texts.append(f'{front}{key}" in {draw.choice(["key", "file", "file", "file", "file", "file"])} {path} and 1.2.3.{k}')
        secret[texts[-1]] = (len(front), len(front) + 40)
    fitted, others = (spark.createDataFrame([(t,) for t in part], "text string") for part in (texts[:300], texts[300:]))
    for row in find_personal_data(others, fit_selection(fitted)).collect():
        assert [(s["start"], s["end"]) for s in row["spans"] if s["kind"] == "key"] == [secret[row["text"]]]


def test_quality_measures(docs, texts):
    rows = {r["doc_id"]: r for r in judge_quality(docs, language_references(docs)).collect()}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        found = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if found[w] > 1 for j in range(3)}
        row = rows[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert row["base_failed"] == (len(words) < 50 or len(inside) > len(words) / 2)
        assert not (row["base_failed"] and row["kept"])


def test_every_language_has_a_reference(spark):
    # Made-up languages, each with one text of words and one of digits.
    texts = {0: "word " * 120, 1: "12345 " * 120}
    rows = [(2 * k + kind, text, f"l{k}") for k in range(230) for kind, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = judge_quality(docs, language_references(docs)).collect()
    assert len(judged) == len(rows) and all(r["character_distance"] > 0 and r["word_distance"] > 0 for r in judged)


def test_words_count_however_the_texts_are_dealt(spark):
    # Made-up texts that have each word once: eight alike, and one with other words.
    texts = [" ".join(f"w{k}" for k in range(60))] * 8 + [" ".join(f"v{k}" for k in range(60))]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    for dealt in (docs.repartition(9, "doc_id"), docs.coalesce(1)):
        far = {r["doc_id"]: r["word_distance"] for r in judge_quality(docs, language_references(dealt)).collect()}
        assert far[8] == 1 and all(far[k] < 0.01 for k in range(8))


def test_texts_of_uncommon_words_are_far(spark):
    # Made-up language of 60 common and many rare words; the last text is random letters with some common words.
    draw = random.Random(4)
    common, rare = [f"c{k}" for k in range(60)], [f"r{k}" for k in range(20_000)]
    texts = [" ".join(draw.choice(common) if draw.random() < 0.4 else draw.choice(rare) for _ in range(400)) for _ in range(200)]
    noise = common + ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(2000)]
    draw.shuffle(noise)
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, " ".join(noise)])], "doc_id long, text string, lang string")
    judged = {r["doc_id"]: r for r in judge_quality(docs, language_references(docs)).collect()}
    assert not judged[200]["base_failed"] and not judged[200]["kept"]
    assert all(judged[k]["kept"] and judged[k]["common_distance"] < 0.15 for k in range(200))


def test_segments_are_the_best_passages():
    scores = np.array([0, 3, 0, 2, 0, 0, 0, 0, 0, 0, 4, 0], float)
    assert segments(scores, 1.0) == [(1, 4, 4.0), (10, 11, 4.0)]


def test_toxicity_on_held_out_texts(spark):
    # Made-up documents: toxic ones hold a few words that others never do.
    draw = random.Random(1)
    plain, bad = [f"word{k}" for k in range(300)], [f"nasty{k}" for k in range(6)]
    rows = []
    for doc_id in range(600):
        words = draw.choices(plain, k=80)
        if doc_id % 4 == 0:
            words[30:36] = draw.choices(bad, k=6)
        rows.append((doc_id, " ".join(words), int(doc_id % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    held = score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 4 == 0) for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in score_toxicity(odd, model).collect())
    unlabelled = fit_toxicity(table, table.limit(0).select("doc_id", "toxic"))
    assert score_toxicity(odd, unlabelled).count() == 3


def test_captures_are_held_against_the_list_of_their_time(spark):
    day = dt.datetime(2024, 1, 1)
    # Made-up list: one domain comes, goes and comes again.
    changes = [("Bad.example", 10, True), ("bad.example", 20, False), ("bad.example", 30, True), ("http://ok.example/x", 0, True), (None, 1, True)]
    changes = spark.createDataFrame([(e, day + dt.timedelta(d), k) for e, d, k in changes], "entry string, changed_at timestamp, listed boolean")
    cases = [
        ("http://a.bad.example/p", 5, False), ("http://a.bad.example/p", 10, True), ("https://u@BAD.example:80/", 19, True),
        ("http://bad.example", 20, False), ("http://bad.example", 99, True), ("http://notbad.example", 15, False),
        ("http://ok.example/x", 1, True), ("http://ok.example/y", 1, False), (None, 15, False), ("no url", 15, False),
    ]
    captures = spark.createDataFrame([(u, day + dt.timedelta(d), want) for u, d, want in cases], "url string, fetched_at timestamp, want boolean")
    got = filter_urls(captures, changes).collect()
    assert len(got) == len(cases) and all(r["blocked"] == r["want"] for r in got)
