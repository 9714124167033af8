"""SimHash grouping against brute force over all pairs, on small made-up texts."""

import numpy as np
import pytest
import xxhash

from cadenza.llm import simhash
from cadenza.llm.components import connected_components


def slow_print(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, max_bits=3):
    """rows: (id, fingerprint); the smallest id reachable of each."""
    label = {p: min(i for i, q in rows if q == p) for _, p in rows}
    changed = True
    while changed:
        changed = False
        for p in label:
            for q in label:
                if (p ^ q).bit_count() <= max_bits and label[q] < label[p]:
                    label[p], changed = label[q], True
    return {(i, f"{p:016x}", label[p]) for i, p in rows}


def test_documents_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = []
    for _ in range(40):
        words = list(rng.choice(vocabulary, 120))
        texts.append(" ".join(words))
        for _ in range(4):  # near copies: one word changed
            words[rng.integers(120)] = "changed"
            texts.append("\t ".join(words).upper())
    texts += [None, "", " \n", "one", "One ", "one two", "a b c", "x" * 100_000, texts[0], texts[0]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.duplicate_groups(docs).collect()}
    assert got == slow_groups([(i, slow_print(t)) for i, t in rows])
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted({c for _, _, c in got})


@pytest.mark.parametrize("crowded", [False, True])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(x) for x in rng.choice(64, k)) for b in base for k in (1, 2, 3, 4)]
    if crowded:  # one part value that most fingerprints have
        near += [int(base[0]) & (1 << 40) - 1 | int(x) << 40 for x in rng.integers(0, 2**20, 400)]
    prints = sorted({int(b) for b in base} | set(near))
    df = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    root = {r.node: r.root for r in connected_components(simhash.near_links(df)).collect()}
    signed = {p: int(np.uint64(p).astype(np.int64)) for p in prints}
    got = {}
    for p in prints:
        got.setdefault(root.get(signed[p], signed[p]), set()).add(p)
    want = {}
    for i, _, c in slow_groups(list(enumerate(prints))):
        want.setdefault(c, set()).add(prints[i])
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_blocks_of_crowded_values():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 64, 3000, dtype=np.uint64) << np.uint64(3) | rng.integers(0, 2**40, 3000, dtype=np.uint64) << np.uint64(20)
    prints = np.unique(np.concatenate([prints, prints[:500] ^ np.uint64(1 << 9 | 1 << 33)]))
    layout = simhash.plan_layout(prints, 60_000_000, 3)  # as if each value were much more common
    assert sum(m.bit_count() for m in layout.masks) == 64
    assert (simhash.allot(layout, prints).sum(axis=1) == layout.total).all()
    keys, who, role = simhash._entries(layout, prints)
    order = np.argsort(keys)
    a, b = simhash._verified(keys[order], who[order], role[order], 3)
    near = {(int(x), int(y)) for x in prints[:300] for y in prints if 0 < (int(x) ^ int(y)).bit_count() <= 3}
    group = {}
    for x, y in zip(a.tolist(), b.tolist()):
        group[x] = y
    assert all(group.get(x, x) == group.get(y, y) for x, y in near) and near


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, print string, row int")
    assert simhash.duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).columns == ["doc_id", "text", "print", "row"]
    rows = [(None, "same text here now", "p", 1), (4, "same text here now", None, 2), (None, "another one, all alone", "q", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, row int")
    assert sorted(r.row for r in simhash.drop_near_duplicates(docs).collect()) == [2, 3]
