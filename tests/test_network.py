"""Core numbers and separation against brute force; hubs are spread."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from tallyspark.plans import heroes as h
from tests.helpers import assert_same_rows, duck_rows


def hero_edges(data_dir):
    edges = duck_rows(f"WITH {h.GRAPH_CTE} SELECT src, dst FROM edges", data_dir)
    heads = duck_rows(f"WITH {h.GRAPH_CTE} SELECT hero_id FROM graph", data_dir)
    return edges, {x for edge in edges for x in edge} | {x for x, in heads}


def peeled(nodes, edges):
    """Core numbers by removing a node of fewest neighbours again and again."""
    near = {n: set() for n in nodes}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    rows, core = {n: len(near[n]) for n in nodes}, 0
    out = []
    while near:
        node = min(near, key=lambda n: len(near[n]))
        core = max(core, len(near[node]))
        out.append((node, core, rows[node]))
        for other in near.pop(node):
            near[other].discard(node)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_core_numbers(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, nodes = hero_edges(data_dir)
    assert_same_rows(h.hero_core_numbers(spark, data_dir), peeled(nodes, edges))


def test_separation_curve(spark, sf_medium):
    edges, nodes = hero_edges(sf_medium)
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
    exact = [0] * 10
    for start in nodes:
        seen = frontier = {start}
        for hop in range(10):
            frontier = set().union(*(near[n] for n in frontier)) - seen
            seen = seen | frontier
            exact[hop] += len(seen) - 1
    rows = h.separation_curve_approx(spark, sf_medium).orderBy("hops").collect()
    assert [r["hops"] for r in rows] == list(range(1, 11))
    for row, true, before in zip(rows, exact, [None, *rows]):
        assert abs(row["pairs_est"] - true) <= 0.05 * true
        assert abs(row["share_est"] * len(nodes) * (len(nodes) - 1) - row["pairs_est"]) < 1
        assert before is None or row["pairs_est"] >= before["pairs_est"]


def betweenness(nodes, edges):
    """Share of shortest paths through each node, one source at a time."""
    near = {n: {b for a, b in edges if a == n and b != n} for n in nodes}
    out = dict.fromkeys(nodes, 0.0)
    for source in nodes:
        paths, levels, seen = {source: 1}, [[source]], {source}
        while levels[-1]:
            reached = []
            for node in levels[-1]:
                for other in near[node] - seen:
                    if other not in paths:
                        reached.append(other)
                    paths[other] = paths.get(other, 0) + paths[node]
            seen.update(reached)
            levels.append(reached)
        behind = dict.fromkeys(paths, 0.0)
        for level, further in zip(levels[-2::-1], levels[::-1]):
            further = set(further)
            for node in level:
                behind[node] = sum(paths[node] / paths[o] * (1 + behind[o]) for o in near[node] & further)
                if node != source:
                    out[node] += behind[node]
    scale = max((len(nodes) - 1) * (len(nodes) - 2), 1)
    return {node: value / scale for node, value in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_betweenness(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, nodes = hero_edges(data_dir)
    want = betweenness(nodes, set(edges))
    got = {r["hero_id"]: r["betweenness"] for r in h.hero_betweenness_approx(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[n] - want[n]) < 1e-9 for n in nodes)
    starts = len(nodes) * 3 // 4
    drawn = h.hero_betweenness_approx(spark, data_dir, max_sources=starts).collect()
    error = 0.13 * (1 / starts - 1 / len(nodes)) ** 0.5  # 0.13: how much one start differs from another
    assert max(abs(r["betweenness"] - want[r["hero_id"]]) for r in drawn) < 4 * error
