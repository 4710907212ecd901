"""Connected components on made-up graphs."""

import random

from ledgerlake.operators.components import bipartite_components, connected_components


def test_long_chain_is_one_component(spark):
    chain = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")
    got = connected_components(edges, "a", "b").collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}


def test_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    label = list(range(400))
    for _ in range(400):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    rows = edges + edges[:20] + [(None, 3), (3, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()}
    assert got == {x: label[x] for a, b in edges if a != b for x in (a, b)}


def test_owners_of_shared_accounts(spark):
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, None), (None, 12)]
    got = bipartite_components(spark.createDataFrame(rows, "client long, account long"), "client", "account").collect()
    assert {r.client: r.component for r in got} == {1: 1, 2: 1, 3: 1, 4: 4}
