"""Exact search, dataset manifests and centroid clusters against direct versions on small tables."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm import clustering, exact_search, manifest
from crashlens.llm.integer_vectors import integer_vectors

EMBEDDINGS = "vec_id long, embedding array<double>, id string, vector int"


def clustered(rng, rows: int, size: int, centres: int) -> np.ndarray:
    return rng.normal(size=(centres, size))[rng.integers(0, centres, rows)] + rng.normal(size=(rows, size)) / 10


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0)
                                  for i, v in enumerate(vectors)], EMBEDDINGS)


def test_integer_vectors_leave_out_what_has_no_exact_product(spark):
    nan, inf = float("nan"), float("inf")
    rows = table(spark, [[0.5, -0.001], None, [1.0, None], [nan, 1.0], [inf, 1.0], [1e300, 1.0], [], [1.0], [3.0, 0.0]])
    assert {r.id: list(r.vector) for r in integer_vectors(rows, 1024).collect()} == {0: [512, -2], 6: [], 7: [1024], 8: [3072, 0]}
    assert {r.id for r in integer_vectors(rows, 1024, 2).collect()} == {0, 8}


def test_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    vectors = list(np.floor(clustered(rng, 700, 6, 12) * 20))
    vectors[200:420] = [vectors[200]] * 220  # a third are copies, which tie
    vectors += [np.zeros(6), None, [1.0, None], np.array([5.0, -3.0])]  # the last one ends in zeros
    rows = table(spark, vectors)
    data = integer_vectors(rows.union(rows.limit(50)), 1)
    found = {tuple(r) for r in exact_search.best_products(data, data.where("id % 7 = 0"), 5).collect()}
    whole = {i: np.pad(v, (0, 6 - len(v))).astype(int) for i, v in enumerate(vectors) if v is not None and None not in list(v)}
    expected = set()
    for query in (i for i in whole if i % 7 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert found == expected


def test_search_of_few_or_no_vectors(spark):
    few = integer_vectors(table(spark, [[1, 2], [2, 1], [0, 0]]), 1)
    assert {tuple(r) for r in exact_search.best_products(few, few.where("id = 0"), 10).collect()} == {(0, 1, 1, 4), (0, 2, 2, 0)}
    none = few.where("id < 0")
    assert exact_search.best_products(none, few, 10).isEmpty() and exact_search.best_products(few, none, 10).isEmpty()


def test_trees_cover_their_vectors_and_rule_out_most_of_them():
    rng = np.random.default_rng(2)
    vectors = np.floor(clustered(rng, 900, 8, 30) * 100).astype(int)
    data, asked = exact_search.CoverTree(vectors), exact_search.CoverTree(vectors[:60])
    for level in data.levels:
        gaps = np.linalg.norm(vectors - vectors[level.centre[level.owner]], axis=1)
        assert (gaps <= level.radius[level.owner] + 1e-9).all()
    alive = exact_search.within_reach(asked, data, np.full(60, -np.inf), 10)
    best = np.argsort(-(vectors[:60] @ vectors.T), axis=1, kind="stable")[:, :10]
    assert alive[np.arange(60)[:, None], best].all() and alive.mean() < 0.05
    upper = data.levels[2]
    assert len(upper.centre) < len(vectors) / 10 and len(data.levels[-1].centre) == len(vectors)


def encoded(row) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def direct_manifest(groups: list[list[str]]):
    """(subroot, root, digests of each proof) by plain reduction of whole lists."""
    def reduced(nodes):
        paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
            for pair in pairs:
                for i in pair:
                    for leaf in members[i]:
                        paths[leaf] += [nodes[j] for j in pair if j != i]
            members = [sum((members[i] for i in pair), []) for pair in pairs]
            nodes = [sha256("".join(nodes[i] for i in pair).encode()).hexdigest() for pair in pairs]
        return nodes[0], paths
    done = [reduced(leaves) for leaves in groups]
    root, above = reduced([x[0] for x in done])
    return root, [(sub, [p + up for p in paths]) for (sub, paths), up in zip(done, above)]


def test_manifest_equals_plain_reduction(spark):
    # made-up rows; the first group spans several superblocks, the others have one row, three rows and no name
    rows = [(i, "a", f"text {i}é", i) for i in range(9001)] + [(1, "b", None, None)] + [(i, "é", "", 0) for i in (9, 3, 3)] + [
        (7, None, "x", 1), (None, None, "x" * 100000, 2)]
    docs = spark.createDataFrame(rows, "doc long, lang string, leaf string, tree int").withColumn("seen", F.expr("tree + if(doc % 10 = 3, 1, 0)"))
    out = manifest.dataset_manifest(docs, "doc", "lang", ["doc", "lang", "leaf", "tree"], {"tree": "seen"})
    found = out.withColumn("proof", manifest.proof_digest(F.col("path"))).collect()
    leaf = lambda r: sha256(encoded(r).encode()).hexdigest()
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    groups = [sorted((r for r in rows if r[1] == g), key=order) for g in (None, "a", "b", "é")]
    root, proofs = direct_manifest([[leaf(r) for r in g] for g in groups])
    expected = sorted((leaf(r), sub, sha256("".join(path).encode()).hexdigest())
                      for g, (sub, paths) in zip(groups, proofs) for r, path in zip(g, paths))
    assert sorted((r.leaf, r.subroot, r.proof) for r in found) == expected
    assert {r.root for r in found} == {root}
    for r in found:
        changed = r.doc is not None and r.doc % 10 == 3
        assert r.verified == (not changed) == (r.folded_root == root)
        assert changed or manifest.climb(r.leaf, r.path) == root


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "doc long, lang string")
    assert manifest.dataset_manifest(none, "doc", "lang", ["doc"]).isEmpty()


def plain_clusters(ids, vectors, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: (sha256(f"0:{ids[i]}".encode()).hexdigest(), vectors[i].tolist()))[:clusters]
    centroids = vectors[first].copy()
    nearest = lambda: ((vectors[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = nearest().argmin(1)
        for c in set(own.tolist()):
            centroids[c] = vectors[own == c].sum(0) // (own == c).sum()
    return nearest().argmin(1), nearest().min(1), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(clustered(rng, 500, 5, 9) * 30).astype(int)
    vectors[:170] = vectors[0]
    rows = integer_vectors(table(spark, vectors), 1)
    for clusters, rounds in ((7, 6), (3, 0), (1, 2)):
        found, centroids = clustering.cluster_vectors(rows, clusters, rounds)
        own, gaps, expected = plain_clusters(np.arange(500), vectors, clusters, rounds)
        assert [tuple(r) for r in found.orderBy("vec_id").collect()] == list(zip(range(500), own.tolist(), gaps.tolist()))
        assert (centroids == expected).all()


def test_clusters_of_few_or_no_vectors(spark):
    rows = integer_vectors(table(spark, [[0, 0], [9, 9]]), 1)
    found, centroids = clustering.cluster_vectors(rows, 8, 3)
    assert {r.distance for r in found.collect()} == {0} and len(centroids) == 2
    assert clustering.cluster_vectors(rows.where("id < 0"), 8, 3)[0].isEmpty()


def test_bounds_never_hold_a_vector_that_should_move():
    rng = np.random.default_rng(4)
    vectors = np.floor(clustered(rng, 2000, 6, 8) * 50).astype(int)
    history = [vectors[:8]]
    gaps = np.sqrt(clustering.squared_distances(vectors, history[0]))
    cluster = gaps.argmin(1)
    for _ in range(4):
        history.append(history[-1] + rng.integers(-4, 5, (8, 6)))
        stays = clustering.settled(gaps, np.zeros(2000, int), cluster, np.array(history))
        now = clustering.squared_distances(vectors, history[-1]).argmin(1)
        assert (now[stays] == cluster[stays]).all() and stays.mean() > 0.3
