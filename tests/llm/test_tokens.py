import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from transitlake.llm.packing import pack_documents, plan_packing
from transitlake.llm.piece_sampling import MergeSampler, _draw, sample_pieces
from transitlake.llm.token_counts import PrefixCounter, count_tokens
from transitlake.llm.words import mix


def test_counts_equal_the_tokenizer(docs, texts, tokenizer):
    library = tokenizers.Tokenizer.from_file(tokenizer)
    want = sorted((d, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for d, t in texts)
    got = count_tokens(docs, tokenizer, budget=100).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)


def test_counts_at_every_prefix(tokenizer):
    library, counter = tokenizers.Tokenizer.from_file(tokenizer), PrefixCounter(tokenizer)
    for text in ("it's they'll   go\n\n 12 été 😀 ", "a  b\t\tc don'tx", "antidisestablishmentarianism"):
        want = [len(library.encode(text[: k + 1], add_special_tokens=False).ids) for k in range(len(text))]
        assert counter(text).tolist() == want


def test_packing_keeps_every_token_once(docs, texts, tokenizer):
    library = tokenizers.Tokenizer.from_file(tokenizer)
    rows = pack_documents(docs, tokenizer, capacity=64).collect()
    want = []
    for doc_id, text in texts:
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = sorted({(r["start"], r["length"]) for r in rows if r["doc_id"] == doc_id})
        assert sum(n for _, n in own) == len(ids)
        want += [(doc_id, s, zlib.crc32(ids[s : s + n].tobytes())) for s, n in own]
    assert sorted((r["doc_id"], r["start"], r["ids_crc32"]) for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_is_as_small_as_can_be_on_known_cases():
    assert plan_packing({6: 3, 4: 3}, 10)[1] == 3
    assert plan_packing({7: 2, 3: 1, 2: 2, 1: 1}, 10)[1] == 3
    assert plan_packing({}, 10)[1] == 0


@pytest.fixture(scope="module")
def model(tokenizer):
    return tokenizer.replace("byte_bpe_50k.json", "piece_bpe_32k.model")


def test_sampled_pieces_decode_and_vary(docs, texts, model):
    rows = sample_pieces(docs, model, dropout=0.3).collect()
    assert len(rows) == len(texts) and all(r["restored"] for r in rows)
    sampler = MergeSampler(model)
    text = "the weather was remarkably unpleasant"
    varied = sampler.encode([text] * 20, list(range(20)), 0.3)
    assert len({tuple(ids) for ids in varied}) > 5 and all(sampler.decode(ids) == text for ids in varied)


def test_pieces_without_dropout_equal_the_library(texts, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    plain = [t for _, t in texts if "\n" not in t and "\t" not in t] + ["x" * 500 + " end", "a 漢字 \U0001f9ff."]
    got = MergeSampler(model).encode(plain, [0] * len(plain))
    assert [ids.tolist() for ids in got] == [library.encode(t) for t in plain]


def merged(word, pieces, skip):
    """The pieces of one word: the best neighbours merge first, unless the draw for that merge says no."""
    parts, refused = [(c, k) for k, c in enumerate(word)], set()
    turn = 0
    while True:
        pairs = [
            (pieces[a[0] + b[0]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a[0] + b[0] in pieces and (a, b) not in refused
        ]
        if not pairs:
            return [part for part, _ in parts]
        k = min(pairs)[1]
        if skip(turn):
            refused.add((parts[k], parts[k + 1]))
        else:
            parts[k : k + 2] = [(parts[k][0] + parts[k + 1][0], parts[k][1])]
        turn += 1


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_pieces_equal_a_plain_merge_loop(model, dropout):
    sampler = MergeSampler(model)
    pieces = {sampler.bytes[k].decode(): r for r, k in enumerate(sampler.id.tolist())}
    words = [" remarkably", " unpleasant", " antidisestablishmentarianism", " it's", "  12,000", " " + "unpleasant" * 9, " a"]
    for word in words:
        for key in range(60):
            (ids,) = sampler.encode([word[1:]], [key], dropout)
            draws = mix(np.array([key], np.uint64))

            def skip(turn):
                return int(_draw(draws, turn)[0]) < round(dropout * 2**32)

            assert [sampler.bytes[k].decode() for k in ids] == merged(word, pieces, skip)


def test_a_word_splits_anew_wherever_it_occurs(spark, model):
    word, long = " unpleasant", " " + "unpleasant" * 9
    rows = spark.createDataFrame([(k, t * 200) for t in (word, long) for k in (1, 2, 3, 3)], "doc_id long, text string")
    got, sampler = sample_pieces(rows, model).collect(), MergeSampler(model)
    assert all(r["restored"] for r in got)
    for own in (got[:4], got[4:]):
        assert len({tuple(r["ids"]) for r in own}) == 3  # one for each doc_id
    pieces = [sampler.bytes[k].decode() for k in got[0]["ids"]]
    splits = {tuple(w.split("|")) for w in "|".join(pieces).replace("| ", "\n ").split("\n")}
    assert len(splits) > 5


@pytest.mark.parametrize("text", [" " * 1_000_000 + "x", "\n" * 1_000_000, "a" * 1_000_000, "b\n" + "\t" * 20_000 + "<|endoftext|>" + " " * 20_000 + "."])
def test_very_long_runs(spark, tokenizer, model, text):
    library = tokenizers.Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
    pieces = {r["start"]: r for r in pack_documents(docs, tokenizer).collect()}
    assert sum(r["length"] for r in pieces.values()) == len(ids)
    assert all(zlib.crc32(ids[a : a + r["length"]].tobytes()) == r["ids_crc32"] for a, r in pieces.items())
    assert sample_pieces(docs, model).first()["restored"]


def test_empty_tables(docs, tokenizer):
    none = docs.limit(0)
    assert count_tokens(none, tokenizer).count() == 0
    assert pack_documents(none, tokenizer).count() == 0
