"""Graph jobs against DuckDB statements and brute-force Python references."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from tallyspark.plans import heroes as h
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (h.ingest_hero_graph, h.INGEST_HERO_GRAPH_SQL),
    (h.ingest_hero_names, h.INGEST_HERO_NAMES_SQL),
    (h.hero_degree, h.HERO_DEGREE_SQL),
    (h.most_popular_heroes, h.MOST_POPULAR_HEROES_SQL),
    (h.bfs_distances, h.BFS_DISTANCES_SQL),
    (h.degrees_of_separation, h.DEGREES_OF_SEPARATION_SQL),
    (h.hero_in_degree, h.HERO_IN_DEGREE_SQL),
    (h.hero_degree_distribution, h.HERO_DEGREE_DISTRIBUTION_SQL),
    (h.undirected_hero_edges, h.UNDIRECTED_HERO_EDGES_SQL),
    (h.reciprocal_hero_pairs, h.RECIPROCAL_HERO_PAIRS_SQL),
    (h.hero_triangles, h.HERO_TRIANGLES_SQL),
    (h.distance_to_hubs, h.DISTANCE_TO_HUBS_SQL),
    (h.hero_name_coverage, h.HERO_NAME_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck_rows(sql, data_dir),
                     allow_empty=job is h.degrees_of_separation)


def _edges(data_dir):
    rows = duck_rows(f"WITH {h.GRAPH_CTE} SELECT src, dst FROM edges", data_dir)
    nodes = {r[0] for r in duck_rows(f"WITH {h.GRAPH_CTE} SELECT hero_id FROM graph", data_dir)}
    nodes |= {d for _, d in rows}
    return rows, nodes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, nodes = _edges(data_dir)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = []
    for group in members.values():
        label = min(group)
        expected += [(n, label, len(group)) for n in group]
    assert_same_rows(h.hero_components(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_pagerank_matches_dense_solution(spark, data_root, folder):
    import numpy as np
    data_dir = os.path.join(data_root, folder)
    edges, nodes = _edges(data_dir)
    ids = sorted(nodes)
    index = {n: i for i, n in enumerate(ids)}
    distinct = {(a, b) for a, b in edges if a != b}
    out = defaultdict(int)
    for a, _ in distinct:
        out[a] += 1
    n = len(ids)
    m = np.zeros((n, n))
    for a, b in distinct:
        m[index[b], index[a]] = 1.0 / out[a]
    dangling = np.array([1.0 if out[x] == 0 else 0.0 for x in ids])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * (m @ r + dangling @ r / n)
    got = {row.hero_id: row.rank for row in h.hero_pagerank(spark, data_dir).collect()}
    assert set(got) == set(ids)
    worst = max(abs(got[x] - r[index[x]]) / r[index[x]] for x in ids)
    assert worst < 1e-4


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_hop_reach_is_close(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, _ = _edges(data_dir)
    heads = {r[0] for r in duck_rows(f"WITH {h.GRAPH_CTE} SELECT hero_id FROM graph", data_dir)}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    truth = {}
    for v in heads:
        reach = set(out[v])
        for u in out[v]:
            reach |= out[u]
        reach.discard(v)
        truth[v] = len(reach)
    got = {r.hero_id: r.reach_est for r in h.hero_two_hop_reach_approx(spark, data_dir).collect()}
    assert set(got) == heads
    for v, t in truth.items():
        if t <= 100:
            assert got[v] == t, (v, got[v], t)
        else:
            assert abs(got[v] - t) <= 0.1 * t


def test_bfs_progress_small_graph(spark, tmp_path):
    import pandas as pd
    # Hand-made adjacency lines for the test.
    lines = ["1 2", "1 3", "2 1 4", "3 1 4 4", "4 5", "6"]
    folder = tmp_path / "graph"
    folder.mkdir()
    pd.DataFrame({"line_no": range(len(lines)), "value": lines}).to_parquet(
        folder / "hero_graph_lines.parquet")
    got = [tuple(r) for r in h.bfs_progress(spark, str(folder), source=1, target=5).collect()]
    assert got == [(1, 8), (2, 10), (3, 6)]
    got = [r.n_values for r in h.bfs_progress(spark, str(folder), source=1, target=6).collect()]
    assert got == [8, 10] + [6] * 8
    hops = [tuple(r) for r in h.degrees_of_separation(spark, str(folder), 1, 4).collect()]
    assert hops == [(2, 3)]
    assert [tuple(r) for r in h.degrees_of_separation(spark, str(folder), 1, 1).collect()] == [(2, 2)]
    assert h.degrees_of_separation(spark, str(folder), 1, 6).collect() == []
    assert h.degrees_of_separation(spark, str(folder), 1, 5, max_depth=2).collect() == []
