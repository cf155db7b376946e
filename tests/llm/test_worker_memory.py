"""What a Python worker holds is bounded by a slice of texts, not by a batch of them."""

import tracemalloc

import numpy as np
import pyarrow as pa

from transitlake.llm import byte_bpe
from transitlake.llm.packing import _pieces
from transitlake.llm.repeated_passages import _without, window_labels
from transitlake.llm.words import SLICE_BYTES, words_of


def _texts(n, words):
    # Made-up texts without repeats.
    return [" ".join(f"t{k}w{j}" for j in range(words)) for k in range(n)]


def test_cleaned_texts_leave_slice_by_slice():
    texts = [*_texts(400, 500), None, ""]
    spans = pa.array([None] * len(texts), pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32(), "tag": pa.int32()})))
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts), spans], names=["doc_id", "text", "spans"])
    out = list(_without(iter([batch]), 20))
    assert max(part.get_total_buffer_size() - batch.get_total_buffer_size() for part in out) < 2 * SLICE_BYTES
    rows = pa.Table.from_batches(out).to_pylist()
    assert [(r["doc_id"], r["text"], r["kept_text"]) for r in rows] == [(k, t, t or "") for k, t in enumerate(texts)]


def test_labelling_a_slice_takes_little_memory():
    data = np.frombuffer(" ".join(_texts(1, 60_000)).encode(), np.uint8)
    words = words_of(data, np.array([0, len(data)]))
    tracemalloc.start()
    labels = window_labels(words, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(labels) == 60_000
    assert peak < 16 << 20


def test_packing_leaves_no_vocabulary_behind(tokenizer):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words"]})
    assert sum(part.num_rows for part in _pieces(iter([batch]), tokenizer, 1024, 2)) == 1
    assert byte_bpe.encoder.cache_info().currsize == byte_bpe.load.cache_info().currsize == 0
