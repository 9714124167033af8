"""Links between vectors against brute force, on made-up groups of near copies."""

import numpy as np

from cadenza.llm import neighbours
from cadenza.llm.neighbours import comparable, group_tightly, near_duplicate_vectors


def brute(rows, threshold=0.9):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = sorted(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = x @ x.T >= threshold
    label = {i: i for i, _ in rows}
    while True:
        new = dict(label)
        for a, i in enumerate(ids):
            new[i] = min(label[ids[b]] for b in np.flatnonzero(near[a]))
        if new == label:
            break
        label = new
    links = {i: int(near[a].sum()) - 1 for a, i in enumerate(ids)}
    return {(i, links.get(i, 0), label[i], label[i] == i) for i, _ in rows}


def test_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((300, 24))
    vectors = [c for c in centres]
    for c in centres[:40]:  # chains and pairs at all distances around the threshold
        for _ in range(3):
            c = c + rng.standard_normal(24) * rng.uniform(0, 0.45)
            vectors.append(c)
    vectors += [centres[50] + rng.standard_normal(24) * 0.04 for _ in range(400)]  # one large group
    vectors += [centres[50] * 7, centres[51], centres[51] * 1e-30]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.permutation(np.array(vectors)))]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [1.0] * 23 + [None]), (5003, [float("nan")] + [1.0] * 23), (5004, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in near_duplicate_vectors(df).collect()}
    want = brute(rows)
    assert len(got & want) >= 0.99 * len(want), sorted(got ^ want)[:10]


def test_empty_and_single(spark):
    schema = "label int, vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    one = near_duplicate_vectors(spark.createDataFrame([(1, 7, [1.0, 0.0]), (1, 8, None)], schema)).collect()
    assert sorted(map(tuple, one)) == [(7, 0, 7, True), (8, 0, 8, True)]


def loose(rng, centre, n, cosine=0.94):
    """Made-up vectors whose cosine to each other is about ``cosine``."""
    away = rng.standard_normal((n, len(centre)))
    centre = centre / np.linalg.norm(centre)
    away -= np.outer(away @ centre, centre)
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return np.sqrt(cosine) * centre + np.sqrt(1 - cosine) * away


def as_rows(rng, vectors):
    return [(i, [float(x) for x in v]) for i, v in enumerate(rng.permutation(vectors))]


def test_loose_groups_keep_all_links(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((1500, 64))
    rows = as_rows(rng, np.concatenate([centres] + [loose(rng, centres[k], n) for k, n in enumerate((40, 150, 400, 1000))]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_duplicate_vectors(df).collect()} == brute(rows)


def test_a_poor_graph_is_not_relied_on(spark):
    rng = np.random.default_rng(6)
    vectors = loose(rng, rng.standard_normal(32), 60)
    leaders = spark.createDataFrame([(i, v.tobytes(), 0.0) for i, v in enumerate(vectors)], "id long, v binary, radius double")
    pools = spark.createDataFrame([(0, 0), (1, 0), (2, 2), (3, 2)], "id long, pool long")
    got = comparable(pools, leaders, float(np.arccos(0.9))).collect()
    assert len(got) == 60 and len({r.pool for r in got}) == 1


def test_links_between_crowds(spark):
    """Two groups in which everyone has many nearer neighbours than those in the other group."""
    rng = np.random.default_rng(7)
    one, across = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    other = 0.89 * one + np.sqrt(1 - 0.89**2) * across
    rows = as_rows(rng, np.concatenate([loose(rng, one, 150, 0.97), loose(rng, other, 150, 0.97), rng.standard_normal((300, 64))]))
    want = brute(rows)
    assert max(r[1] for r in want) < 200 and len({r[2] for r in want if r[1]}) == 1  # few links join the two
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_duplicate_vectors(df).collect()} == want


def test_lone_pairs_are_found(spark):
    """Pairs just within reach that no other vectors lead to."""
    rng = np.random.default_rng(10)
    vectors = rng.standard_normal((30000, 64))
    for k in range(40):
        vectors[-1 - k] = loose(rng, vectors[k], 1, 0.905**2)[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    linked = {r.vec_id: r.component_id for r in near_duplicate_vectors(df).filter("n_links > 0").collect()}
    assert linked == {i: k for k in range(40) for i in (k, 29999 - k)}


def test_grouping_keeps_up_with_the_table(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((25000, 16))
    vectors = np.concatenate([centres, centres + rng.standard_normal(centres.shape) * 0.01])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(vectors)], "id long, v binary")
    assert group_tightly(df).filter("id != leader").count() > 0.9 * len(centres)


def test_large_groups_are_compared_in_cells(spark, monkeypatch):
    """Two tight groups at about the threshold, whose members have to be compared one by one."""
    monkeypatch.setattr(neighbours, "CELL", 64)
    seen, links = [], neighbours._links
    monkeypatch.setattr(neighbours, "_links", lambda *args: seen.append(links(*args)) or seen[-1])
    rng = np.random.default_rng(9)
    one, across = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    other = 0.905 * one + np.sqrt(1 - 0.905**2) * across
    rows = as_rows(rng, np.concatenate([loose(rng, one, 300, 0.995), loose(rng, other, 300, 0.995)]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in near_duplicate_vectors(df).collect()} == brute(rows)
    assert len(seen) == 2 and 0 < seen[1].count() < 600 * 20  # counts of cells, not 90,000 pairs
