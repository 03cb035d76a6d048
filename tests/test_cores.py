"""Cores of made-up graphs, compared with taking nodes away one by one."""

from __future__ import annotations

import random

from postlens.operators import graph
from postlens.operators.graph import cores


def plain_cores(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    degree = {node: len(others) for node, others in near.items()}
    found, deepest = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        deepest = max(deepest, len(near[node]))
        found[node] = (degree[node], deepest)
        for other in near.pop(node):
            near[other].discard(node)
    return found


def test_cores_equal_peeling(spark):
    chance = random.Random(3)
    # Made up for the test: a dense group, a sparse crowd, a hub, a path, a loop and repeated links both ways.
    links = [(a, b) for a in range(15) for b in range(a) if chance.random() < 0.7]
    links += [(chance.randrange(80), chance.randrange(80)) for _ in range(150)]
    links += [(500, k) for k in range(60)] + [(600 + k, 601 + k) for k in range(8)] + [(700, 700), (1, 2), (2, 1), (2, 1)]
    got = {r.node: (r.links, r.core) for r in cores(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == plain_cores(links)


def test_no_links_no_cores(spark):
    assert cores(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_the_driver_never_gathers_the_accounts(spark, monkeypatch):
    plans, stored = [], graph.materialize

    def noted(rows, path):
        plans.append(rows._jdf.queryExecution().toString())
        return stored(rows, path)

    monkeypatch.setattr(graph, "materialize", noted)
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "a long, b long")
    assert {(r.node, r.core) for r in graph.cores(links).collect()} == {(1, 2), (2, 2), (3, 2), (4, 1)}
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)
