import numpy as np

from topicflow.llm import vectors

TABLE = "vec_id long, embedding array<float>, label int, node long"


def plain(rows, cosine):
    links = {i: set() for i, *_ in rows}
    good = [(i, np.array(v, float)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    for i, a in good:
        for j, b in good:
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    root = {i: i for i in links}
    for _ in links:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    return {i: (len(links[i]), root[i]) for i in links}


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(12)
    found = [v for c in rng.normal(size=(30, 16)) for v in c + rng.normal(size=(rng.integers(1, 12), 16)) * rng.choice([0.05, 0.15, 0.3])]
    found = [v.astype(np.float32).tolist() for v in found] + [found[0].astype(np.float32).tolist()] * 5 + [(found[1] * 3).astype(np.float32).tolist()]
    found += [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e30] * 16, [1e-30] * 16]
    rows = [(int(i), v, None, 1) for i, v in zip(rng.permutation(len(found)), found)]
    table = spark.createDataFrame(rows, TABLE)
    for block_rows in (4096, 30):  # one tree, and several that meet in pairs
        monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
        result = {r["id"]: (r["n_links"], r["component_id"]) for r in vectors.cosine_groups(table).collect()}
        assert result == plain(rows, 0.95)


def test_pairs_of_blocks_are_made_in_tasks(spark, monkeypatch):
    rng = np.random.default_rng(18)
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(rng.normal(size=(200, 4)).astype(np.float32))]
    table, sent = spark.createDataFrame(rows, TABLE), []
    make = type(spark).createDataFrame
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 20)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **b: sent.append(data) or make(self, data, *a, **b))
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in vectors.cosine_groups(table).collect()} == plain(rows, 0.95)
    assert not sent


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None, 1, 1), (2, [0.0], 1, 1)], TABLE)
    assert sorted(map(tuple, vectors.cosine_groups(table).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert vectors.cosine_groups(table.where("vec_id > 5")).collect() == []


def test_clustered_trees_prune_and_find_every_pair():
    rng = np.random.default_rng(17)
    units = vectors.units_of(np.repeat(rng.normal(size=(6, 8)), 120, axis=0) + rng.normal(size=(720, 8)) * 0.1)
    order, levels = vectors.plant(units)
    tree = vectors.CoverTree(units[order], levels)
    assert len(levels[0]) * 8 < len(units)
    found = sorted((int(a), int(b)) for i, j in vectors.near_pairs(tree, tree, 0.95) for a, b in zip(i, j))
    assert found == [(i, j) for i, j in np.argwhere(np.triu(tree.units @ tree.units.T >= 0.95, 1)).tolist()]


def test_sketches_never_lower_a_cosine():
    units = vectors.units_of(np.random.default_rng(19).normal(size=(300, 20)))
    short = vectors.sketches(units, vectors.sketch_axes(20)).astype(float)
    assert short.shape == (300, 9) and np.allclose(np.linalg.norm(short, axis=1), 1)
    assert (short @ short.T >= units @ units.T - 1e-6).all()


def test_flat_and_dense_vectors_compared_at_once_lose_no_pair():
    rng = np.random.default_rng(20)
    dense = np.repeat(rng.normal(size=(2, 8)), 200, axis=0) + rng.normal(size=(400, 8)) * 0.1
    for units, cosine in ((vectors.units_of(rng.normal(size=(600, 40))), 0.3), (vectors.units_of(dense), 0.95)):
        order, levels = vectors.plant(units)
        one = vectors.CoverTree(units[order], levels)
        found = sorted((min(a, b), max(a, b)) for i, j in vectors.near_pairs(one, one, cosine) for a, b in zip(i.tolist(), j.tolist()))
        assert found == [(i, j) for i, j in np.argwhere(np.triu(one.units @ one.units.T >= cosine, 1)).tolist()]
