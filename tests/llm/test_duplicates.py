import re

from transitlake.llm.near_duplicates import near_duplicates
from transitlake.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _components(texts, size, percent):
    sets = {}
    for doc_id, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    name = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {d: low if n == high else n for d, n in name.items()}
    return {(d, len(sets[d]), name[d]) for d in sets}


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    # Made-up chains: each text differs from the one before by a few words.
    words = [f"c{k}" for k in range(100)]
    chain = [(100 + k, " ".join([*(f"n{j}" for j in range(3 * k)), *words[3 * k :]])) for k in range(12)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    got = near_duplicates(rows).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == _components(texts + chain, 4, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert len(got) == len(texts) + len(chain)


def test_texts_inside_slightly_larger_ones_are_found(spark):
    # Made-up pairs of 64 and 80 shingles, 64 of them shared: a similarity of exactly 0.8.
    rows = []
    for pair in range(200):
        words = [f"p{pair}w{k}" for k in range(83)]
        rows += [(2 * pair, " ".join(words[:67])), (2 * pair + 1, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["n_shingles"] for r in got} == {64, 80}
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in got)


def test_repeated_windows_are_removed(docs, texts):
    window, seen, want = 20, set(), set()
    for doc_id, text in sorted(texts):
        words = WORD.findall(text)
        gone, own = set(), set()
        for k in range(len(words) - window + 1):
            piece = tuple(words[k : k + window])
            if piece in seen or piece in own:
                gone.update(range(k, k + window))
            own.add(piece)
        seen |= own
        want.add((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = remove_repeated_passages(docs, window).collect()
    assert {(r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want
    assert len(got) == len(texts)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
