"""Packing: exact token ids, gapless sequences, and as few of them as an exhaustive search finds."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm.bins import best_fit, lower_bound, pack_counts
from cadenza.llm.packing import pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_bins(items: list[int], capacity: int) -> int:
    """The least number of bins, over all orders of filling them."""
    best = [(0, capacity)] + [(len(items) + 1, 0)] * (2 ** len(items) - 1)
    for chosen in range(1, len(best)):
        for k, size in enumerate(items):
            if chosen >> k & 1:
                bins, filled = best[chosen ^ 1 << k]
                best[chosen] = min(best[chosen], (bins, filled + size) if filled + size <= capacity else (bins + 1, size))
    return best[-1][0]


def test_bins_are_as_few_as_possible():
    rng, improved = np.random.default_rng(0), 0
    for k in range(300):
        capacity = int(rng.integers(5, 40))
        items = rng.integers(max(1, capacity // 6) if k % 2 else 1, capacity // 2 + 1 if k % 2 else capacity + 1,
                             rng.integers(1, 11)).tolist()
        counts = Counter(items)
        packed, bins = Counter(), 0
        for filling, times in pack_counts(counts, capacity):
            assert sum(size * n for size, n in filling) <= capacity
            packed.update({size: n * times for size, n in filling})
            bins += times
        assert packed == counts
        assert lower_bound(counts, capacity) <= bins == fewest_bins(items, capacity)
        improved += bins < sum(times for _, times in best_fit(counts, capacity))
    assert improved, "no case needed more than best fit"


@pytest.mark.parametrize("capacity", [16, 2048])
def test_sequences_hold_all_ids(spark, capacity):
    library = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", " \n", "x <|endoftext|> y", "it's I'LL 've", "é é ΟΔΟΣ İ x y\x1cz\x85", "日本語 テスト", "²½ a1b2 %%$", "Same text."]
    texts += ["Same text."] * 40 + [f"Document {k}, with some words: " * (k % 12) for k in range(150)]
    docs = spark.createDataFrame([(k % 190, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_documents(docs.repartition(5), TOKENIZER, capacity).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= capacity and r.start == r.piece * capacity
        got[r.doc_id, r.piece].append(ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), capacity):
            want[k % 190, start // capacity].append(ids[start:start + capacity])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= capacity
    lengths = Counter(r.length for r in rows)
    assert len(sequences) <= sum(times for _, times in best_fit(lengths, capacity))


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
