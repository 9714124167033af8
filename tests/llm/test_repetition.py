"""Periodic runs against a search of every period."""

import numpy as np

from cadenza.llm.repetition import find_runs, longest_run, periodic_runs


def every_run(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Runs found by trying each period at each place; a stretch keeps its smallest period."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(shortest, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(3)
    for shortest in (1, 2, 5, 12):
        for _ in range(200):
            texts = []
            for _ in range(rng.integers(1, 5)):
                words = rng.integers(0, rng.integers(1, 4), rng.integers(0, 60))
                if len(words) and rng.random() < 0.5:
                    start, period = rng.integers(0, len(words)), rng.integers(1, len(words) + 1)
                    words[start:] = np.resize(words[start:start + period], len(words) - start)
                texts.append(words)
            sizes = np.array([len(t) for t in texts])
            want, before = [], 0
            for words in texts:
                want += [[s + before, length, q] for s, length, q in every_run(words.tolist(), shortest)]
                before += len(words)
            assert find_runs(np.concatenate(texts).astype(np.int64), sizes, shortest).tolist() == want


def test_texts_keep_one_period(spark):
    texts = {1: "x " + "a b c " * 5 + "d", 2: None, 3: "", 4: " \t", 5: "no\x0brepeats\nhere", 6: "é " * 12, 7: "é " * 11}
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id long, text string, Runs int")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    rows = {r.doc_id: r for r in found.withColumn("longest", longest_run()).collect()}
    assert {k: [tuple(x) for x in r.runs] for k, r in rows.items() if r.runs} == {1: [(1, 15, 3)], 6: [(0, 12, 1)]}
    assert [rows[k].collapsed for k in range(1, 8)] == ["x a b c d", "", "", "", "no repeats here", "é", " ".join("é" * 11)]
    assert tuple(rows[1].longest) == (1, 15, 3) and rows[2].longest is None
    assert periodic_runs(docs.limit(0)).count() == 0
