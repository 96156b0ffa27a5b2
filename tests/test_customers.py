"""Fuzzy search, similarity join and identity components."""

import itertools
import random


def test_components_chain(spark):
    from hirestack.operators.components import connected_components
    ents = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    # 1-2 share k1, 2-3 share k2, 3-4 share k3 (a chain); 5-6 share k4; 7 alone
    edges = spark.createDataFrame([(1, "k1"), (2, "k1"), (2, "k2"), (3, "k2"), (3, "k3"), (4, "k3"),
                                   (5, "k4"), (6, "k4")], "id long, key string")
    got = {r.id: r.component for r in connected_components(ents, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7}


def test_components_long_chain_and_random_graph_match_union_find(spark):
    from hirestack.operators.components import connected_components
    rnd = random.Random(5)
    n = 400
    # a 250-link chain plus random sparse links among the rest
    edges = [(i, f"c{i}") for i in range(1, 251)] + [(i + 1, f"c{i}") for i in range(1, 251)]
    for k in range(120):
        a, b = rnd.randint(252, n), rnd.randint(252, n)
        edges += [(a, f"r{k}"), (b, f"r{k}")]
    parent = list(range(n + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        by_key.setdefault(k, []).append(i)
    for ids in by_key.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for i in range(1, n + 1):
        want[i] = min(j for j in range(1, n + 1) if find(j) == find(i))
    ents = spark.createDataFrame([(i,) for i in range(1, n + 1)], "id long")
    got = {r.id: r.component for r in
           connected_components(ents, spark.createDataFrame(edges, "id long, key string")).collect()}
    assert got == want


def test_components_of_a_long_chain_with_shuffled_ids(spark):
    from hirestack.operators.components import linked_components
    ids = list(range(3000))
    random.Random(7).shuffle(ids)
    links = [*zip(ids, ids[1:]), (5000, 5001), (5001, 5000), (6000, 6000), (None, 1)]
    got = {r.id: r.component for r in linked_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in ids}, 5000: 5000, 5001: 5000}
