import random

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES, run

DRAW = random.Random(6)
WORDS = ["".join(DRAW.choices("abcdefghijklmnoprstu", k=DRAW.randrange(3, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up documents: 0-59 clean, 60-89 toxic, then copies, a shared passage, personal data and empty texts.
    passage, original = prose(70), prose(200)
    texts = {k: prose(150) for k in range(60)}
    texts |= {k: prose(60) + " vileword nastyword" * 12 + " " + prose(60) for k in range(60, 90)}
    texts |= {100: original, 101: original, 102: original + " more", 110: f"{prose(80)} {passage}", 111: f"{passage} {prose(80)}"}
    texts |= {120: prose(40) + " write to some.one@example.com  or\n10.0.0.1", 130: "", 131: None}
    path = tmp_path_factory.mktemp("corpus")
    rows = [(k, t, "en", "made up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(60 <= k < 90)) for k in range(90) if k % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path), texts, passage


def test_every_stage_takes_effect(spark, folder):
    path, texts, passage = folder
    docs, after = corpus_pipeline.read_table(spark, path, "documents"), {}
    for name, stage in STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
        assert docs.columns == list(COLUMNS)
        after[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean = set(texts) - set(range(60, 90))
    assert set(after["toxicity"]) == clean
    assert set(after["near duplicates"]) == clean - {101, 102}
    cut = after["repeated passages"]
    assert cut[110] == texts[110] and cut[111] == texts[111].removeprefix(passage).strip()
    assert {k: t for k, t in cut.items() if k != 111} == {k: texts[k] for k in clean - {101, 102, 111}}
    redacted = after["personal data"]
    assert redacted[120] == texts[120].replace("some.one@example.com", "[email]").replace("10.0.0.1", "[ip]")
    assert {k: t for k, t in redacted.items() if k != 120} == {k: t for k, t in cut.items() if k != 120}
    packed = STAGES[-1][1](spark, docs, path).collect()
    assert {r["doc_id"] for r in packed} == set(redacted)
    room = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == room.get(r["sequence_id"], 0)
        room[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(room.values()) <= 1024


def test_the_whole_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        corpus_pipeline.read_table(spark, folder[0], name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert run(spark, str(tmp_path)).count() == 0
