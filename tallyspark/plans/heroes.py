"""Hero graph jobs: landing, degrees, search, components, ranks, triangles.

Heroes 1-8 are hubs with very many lines and neighbours.  Degrees and
edge counts are hash aggregates that merge partially per map task; the
search and component jobs iterate with checkpointed state; triangle
counting orients edges by degree so a hub never expands its whole
neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import graph as g
from tallyspark.operators.lookup import attach_to_bounded
from tallyspark.operators.network import core_numbers, pairs_within, path_dependencies
from tallyspark.operators.ranking import top_k
from tallyspark.runs import add_run
from tallyspark.session import output_dir
from tallyspark.sources import heroes as src
from tallyspark.sources.tables import read_table

# Hub heroes, the sources of the multi-source search.
HUBS = [1, 2, 3, 4, 5, 6, 7, 8]


def graph_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept graph lines ``(line_no, hero_id, neighbors)``."""
    return src.graph_lines(read_table(spark, data_dir, "hero_graph_lines"))


def edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges ``(src, dst)``, one per neighbour occurrence."""
    return src.edges_of(graph_of(spark, data_dir))


def names_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero names ``(hero_id, name)``, first kept line wins."""
    return src.hero_names(read_table(spark, data_dir, "hero_name_lines"))


def ingest_hero_graph(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Parse adjacency lines into one neighbour list per line, write the
    directed edge table (repeats kept) and quarantine lines holding a
    non-integer token.  Returns the landed graph lines."""
    out_dir = out_dir or output_dir(spark, "hero_graph", source=data_dir)
    lines = read_table(spark, data_dir, "hero_graph_lines")
    parsed = src.parse_graph_lines(lines).persist()
    try:
        graph = add_run(parsed.filter(F.col("reason").isNull()).select("line_no", "hero_id", "neighbors"),
                        f"{out_dir}/lines")
        add_run(parsed.filter(F.col("reason").isNotNull())
                .select("line_no", F.col("value").alias("raw"), "reason"), f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    landed = spark.read.schema("line_no bigint, hero_id bigint, neighbors array<bigint>").parquet(graph)
    add_run(src.edges_of(landed), f"{out_dir}/edges")
    return landed


def ingest_hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per hero id from the quoted name lines."""
    return names_of(spark, data_dir)


def degree_of(graph: DataFrame) -> DataFrame:
    """Out-degree per hero heading a line, summed over its lines."""
    return (graph.groupBy("hero_id")
            .agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree")))


def hero_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour entries per hero over all of its lines (repeats count)."""
    return degree_of(graph_of(spark, data_dir))


def most_popular_heroes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k heroes of highest degree with their names and rank."""
    best = top_k(degree_of(graph_of(spark, data_dir)), k,
                 [F.desc("degree"), F.asc("hero_id")])
    return (attach_to_bounded(best, names_of(spark, data_dir), "hero_id")
            .select("rank", "hero_id", "name", "degree").orderBy("rank"))


def bfs_distances(spark: SparkSession, data_dir: str, source: int = 12,
                  max_depth: int = 10) -> DataFrame:
    """Least hop count from ``source`` to every hero within ``max_depth``."""
    edges = edges_of(spark, data_dir)
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("node"),
                                  F.lit(source).cast("bigint").alias("nearest"))
    return g.bfs(edges, start, max_depth).select(F.col("node").alias("hero_id"), "distance")


def _search_to_target(spark: SparkSession, data_dir: str, source: int, target: int,
                      max_depth: int) -> tuple[DataFrame, DataFrame]:
    """Distances from ``source`` up to ``max_depth - 1`` (stopping at the
    first level that holds a predecessor of ``target``) and the
    predecessors of ``target`` with their edge multiplicity."""
    edges = edges_of(spark, data_dir).persist()
    into_target = (edges.filter(F.col("dst") == target).groupBy("src")
                   .agg(F.count(F.lit(1)).alias("hits"))
                   .withColumnRenamed("src", "node").checkpoint())
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("node"),
                                  F.lit(source).cast("bigint").alias("nearest"))
    dist = g.bfs(edges, start, max_depth - 1, stop_nodes=into_target.select("node"))
    edges.unpersist()
    return dist, into_target


def degrees_of_separation(spark: SparkSession, data_dir: str, source: int = 12,
                          target: int = 40, max_depth: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` (least ``d(u) + 1`` over edges
    ``u -> target``) and the edge occurrences that reach it at that depth;
    no row when the target is out of reach.  With ``source == target`` this
    is the shortest cycle through it."""
    dist, into_target = _search_to_target(spark, data_dir, source, target, max_depth)
    reach = (into_target.join(dist, "node")
             .select((F.col("distance") + 1).alias("hops"), "hits"))
    best = reach.agg(F.min("hops").alias("hops"))
    return (reach.join(best, "hops").groupBy("hops")
            .agg(F.sum("hits").cast("bigint").alias("hits"))
            .select(F.col("hops").cast("int"), "hits"))


def bfs_progress(spark: SparkSession, data_dir: str, source: int = 12, target: int = 40,
                 max_depth: int = 10) -> DataFrame:
    """Records that a level-by-level search processes in each round:
    the node records it holds plus one message per out-edge of the round's
    frontier.  Round 1 holds the raw lines; later rounds hold one record per
    hero that heads a line or has been reached.  Rounds stop after the
    first round whose frontier has an edge into ``target``, else run to
    ``max_depth``."""
    graph = graph_of(spark, data_dir).persist()
    lines = graph.count()
    degree = degree_of(graph)
    heads = degree.select(F.col("hero_id").alias("node"), F.lit(True).alias("head"))
    source_heads = not degree.filter(F.col("hero_id") == source).isEmpty()
    rounds = list(range(1, max_depth + 1))
    if not source_heads:
        n_heads = degree.count()
        counts = [(1, lines)] + [(r, n_heads) for r in rounds[1:]]
        graph.unpersist()
        return spark.createDataFrame(counts, "iteration int, n_values bigint")
    dist, into_target = _search_to_target(spark, data_dir, source, target, max_depth)
    per_level = (dist.join(heads, "node", "left")
                 .join(degree.withColumnRenamed("hero_id", "node"), "node", "left")
                 .join(into_target.select("node", F.lit(True).alias("pred")), "node", "left")
                 .groupBy("distance").agg(
                     F.count_if(F.col("head").isNull()).alias("new_records"),
                     F.coalesce(F.sum("degree"), F.lit(0)).alias("messages"),
                     F.count_if(F.col("pred").isNotNull()).alias("preds")))
    n_heads = degree.count()
    levels = {r["distance"]: r for r in per_level.collect()}
    graph.unpersist()
    out, records = [], n_heads
    for r in rounds:
        level = levels.get(r - 1)
        messages = level["messages"] if level else 0
        if r == 1:
            out.append((r, lines + messages))
        else:
            prev = levels.get(r - 1)
            records += prev["new_records"] if prev else 0
            out.append((r, records + messages))
        if level and level["preds"] > 0:
            break
    return spark.createDataFrame(out, "iteration int, n_values bigint")


def hero_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge occurrences into each hero and the distinct heroes listing it."""
    return (edges_of(spark, data_dir).groupBy(F.col("dst").alias("hero_id"))
            .agg(F.count(F.lit(1)).alias("in_edges"),
                 F.countDistinct("src").alias("in_heroes")))


def hero_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many heroes have each out-degree."""
    return (degree_of(graph_of(spark, data_dir)).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("heroes")))


def undirected_edges_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple undirected graph ``(hero_a, hero_b, mentions)``, a < b."""
    return (g.undirected_pairs(edges_of(spark, data_dir))
            .select(F.col("a").alias("hero_a"), F.col("b").alias("hero_b"), "mentions"))


def undirected_hero_edges(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the distinct unordered co-appearance pairs (self-loops dropped)
    for reuse and return the written table."""
    written = add_run(undirected_edges_of(spark, data_dir),
                      out_dir or output_dir(spark, "undirected_hero_edges", source=data_dir))
    return spark.read.schema("hero_a bigint, hero_b bigint, mentions bigint").parquet(written)


def reciprocal_hero_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs listing each other, with the occurrences of each direction.
    Both directions meet in one grouped pass; no join."""
    e = edges_of(spark, data_dir).filter(F.col("src") != F.col("dst"))
    return (e.groupBy(F.least("src", "dst").alias("hero_a"),
                      F.greatest("src", "dst").alias("hero_b"))
            .agg(F.count_if(F.col("src") < F.col("dst")).alias("ab"),
                 F.count_if(F.col("src") > F.col("dst")).alias("ba"))
            .filter((F.col("ab") > 0) & (F.col("ba") > 0)))


def hero_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected component (smallest hero id) and component size of every
    hero heading a line or listed as a neighbour."""
    graph = graph_of(spark, data_dir)
    nodes = src.graph_heroes(graph).withColumnRenamed("hero_id", "node")
    labels = g.connected_components(nodes, g.undirected_pairs(src.edges_of(graph))).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("hero_id"), "component", "size"))


def hero_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank over the distinct directed edges without self-loops."""
    graph = graph_of(spark, data_dir)
    nodes = src.graph_heroes(graph).withColumnRenamed("hero_id", "node")
    edges = src.edges_of(graph).filter(F.col("src") != F.col("dst")).distinct()
    return (g.pagerank(nodes, edges, damping)
            .select(F.col("node").alias("hero_id"), "rank"))


def hero_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each hero and its distinct undirected neighbours."""
    pairs = g.undirected_pairs(edges_of(spark, data_dir)).select("a", "b").checkpoint()
    tri = g.triangles(pairs)
    per_hero = (tri.select(F.explode(F.array("x", "y", "z")).alias("hero_id"))
                .groupBy("hero_id").agg(F.count(F.lit(1)).alias("triangles")))
    neighbours = (pairs.select(F.explode(F.array("a", "b")).alias("hero_id"))
                  .groupBy("hero_id").agg(F.count(F.lit(1)).alias("neighbors")))
    return (neighbours.join(per_hero, "hero_id", "left")
            .select("hero_id", "neighbors",
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def distance_to_hubs(spark: SparkSession, data_dir: str, sources: list[int] | None = None,
                     max_depth: int = 10) -> DataFrame:
    """Hop distance from the nearest hub and which hub (smallest id on ties)."""
    ids = sources or HUBS
    start = spark.createDataFrame([(s, s) for s in ids], "node bigint, nearest bigint")
    return (g.bfs(edges_of(spark, data_dir), start, max_depth)
            .select(F.col("node").alias("hero_id"), "distance", "nearest"))


def hero_two_hop_reach_approx(spark: SparkSession, data_dir: str,
                              lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct heroes reachable in one or two hops, per hero
    heading a line.

    Each hero gets a mergeable HLL sketch of its direct neighbours; a
    hero's two-hop sketch is the union of its own sketch and those of its
    neighbours, so no hub ever lists its neighbours' neighbours.  Sketches
    are exact for small sets.  A hero reaching itself (self-loop or
    reciprocal edge) is subtracted exactly.
    """
    graph = graph_of(spark, data_dir)
    edges = src.edges_of(graph).distinct().checkpoint()
    first = edges.groupBy("src").agg(F.hll_sketch_agg("dst", lg_config_k).alias("sk"))
    via = (edges.join(first.withColumnRenamed("src", "dst"), "dst")
           .select("src", "sk"))
    union = (first.unionByName(via).groupBy("src")
             .agg(F.hll_union_agg("sk").alias("sk")))
    back = (edges.alias("e1").join(edges.alias("e2"),
                                   (F.col("e1.dst") == F.col("e2.src"))
                                   & (F.col("e2.dst") == F.col("e1.src")))
            .select(F.col("e1.src").alias("src")))
    self_reach = (edges.filter(F.col("src") == F.col("dst")).select("src")
                  .unionByName(back).distinct().withColumn("self", F.lit(1)))
    heads = graph.select(F.col("hero_id").alias("src")).distinct()
    return (heads.join(union, "src", "left").join(self_reach, "src", "left")
            .select(F.col("src").alias("hero_id"),
                    (F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0))
                     - F.coalesce("self", F.lit(0))).cast("bigint").alias("reach_est")))


def hero_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each hero sits in the core of the undirected network, with
    its number of distinct neighbours; 0 for heroes without any."""
    graph = graph_of(spark, data_dir)
    cores = core_numbers(g.undirected_pairs(src.edges_of(graph)))
    heroes = src.graph_heroes(graph).withColumnRenamed("hero_id", "node")
    return heroes.join(cores, "node", "left").select(
        F.col("node").alias("hero_id"), F.coalesce("core", F.lit(0)).cast("int").alias("core"),
        F.coalesce("neighbors", F.lit(0)).cast("bigint").alias("neighbors"))


def separation_curve_approx(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """How many ordered pairs of heroes lie within 1, 2, ... ``max_depth``
    hops along directed edges, and their share of all pairs."""
    graph = graph_of(spark, data_dir)
    heroes = src.graph_heroes(graph).withColumnRenamed("hero_id", "node")
    count = heroes.count()
    found = pairs_within(heroes, src.edges_of(graph), max_depth)
    rows = [(hops, int(pairs), pairs / max(count * (count - 1), 1)) for hops, pairs in enumerate(found, 1)]
    return spark.createDataFrame(rows, "hops int, pairs_est bigint, share_est double")


def hero_betweenness_approx(spark: SparkSession, data_dir: str, max_sources: int = 2000) -> DataFrame:
    """Share of all shortest directed connections that run through each hero.

    Estimated from the paths that start at ``max_sources`` heroes, drawn by a
    hash of their ids, and exact when there are no more heroes than that.
    The paths through a busy hero vary much from start to start: 2000 starts
    keep its error near 0.0025 at one standard error.
    """
    graph = graph_of(spark, data_dir)
    heroes = src.graph_heroes(graph).withColumnRenamed("hero_id", "node").checkpoint()
    count = heroes.count()
    edges = src.edges_of(graph).filter("src != dst").distinct()
    passing = path_dependencies(edges, heroes.orderBy(F.xxhash64("node"), "node").limit(max_sources))
    scale = count / max(min(max_sources, count), 1) / max((count - 1) * (count - 2), 1)
    return heroes.join(passing, "node", "left").select(
        F.col("node").alias("hero_id"), (F.coalesce("dependency", F.lit(0.0)) * scale).alias("betweenness"))


def hero_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heroes in the graph or the names file: which side has them, the
    name and the out-degree (0 when heading no line)."""
    graph = graph_of(spark, data_dir)
    in_graph = src.graph_heroes(graph).withColumn("in_graph", F.lit(True))
    names = names_of(spark, data_dir)
    both = in_graph.join(names, "hero_id", "full_outer")
    return (both.join(degree_of(graph), "hero_id", "left")
            .select("hero_id",
                    F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
                    F.col("name").isNotNull().alias("has_name"),
                    "name",
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


# DuckDB statements of the jobs above, used by tests as independent checks.
GRAPH_CTE = r"""toks AS (
  SELECT line_no, regexp_extract_all(value, '\S+') AS t FROM hero_graph_lines),
graph AS (
  SELECT line_no, CAST(t[1] AS BIGINT) AS hero_id,
         list_transform(t[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
  FROM toks
  WHERE len(t) > 0 AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '-?[0-9]+')))),
edges AS (SELECT hero_id AS src, unnest(neighbors) AS dst FROM graph)"""

NAMES_CTE = r"""named AS (
  SELECT line_no, CAST(regexp_extract(value, '^(-?[0-9]+)\s+"(.*)"$', 1) AS BIGINT) AS hero_id,
         rtrim(regexp_extract(value, '^(-?[0-9]+)\s+"(.*)"$', 2)) AS name
  FROM hero_name_lines WHERE regexp_full_match(value, '(-?[0-9]+)\s+"(.+)"')),
names AS (SELECT hero_id, arg_min(name, line_no) AS name FROM named GROUP BY hero_id)"""

INGEST_HERO_GRAPH_SQL = f"WITH {GRAPH_CTE} SELECT line_no, hero_id, neighbors FROM graph"
INGEST_HERO_NAMES_SQL = f"WITH {NAMES_CTE} SELECT hero_id, name FROM names"
HERO_DEGREE_SQL = f"""WITH {GRAPH_CTE}
SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM graph GROUP BY hero_id"""
MOST_POPULAR_HEROES_SQL = f"""WITH {GRAPH_CTE}, {NAMES_CTE},
d AS (SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM graph GROUP BY hero_id)
SELECT CAST(row_number() OVER (ORDER BY degree DESC, d.hero_id) AS INTEGER) AS rank,
       d.hero_id, n.name, degree
FROM d LEFT JOIN names n USING (hero_id) ORDER BY degree DESC, d.hero_id LIMIT 10"""
BFS_DISTANCES_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
walk(node, d) AS (
  SELECT CAST(12 AS BIGINT), 0
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < 10)
SELECT node AS hero_id, CAST(min(d) AS INTEGER) AS distance FROM walk GROUP BY node"""
DEGREES_OF_SEPARATION_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
walk(node, d) AS (
  SELECT CAST(12 AS BIGINT), 0
  UNION
  SELECT e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < 9),
dist AS (SELECT node, min(d) AS d FROM walk GROUP BY node),
reach AS (SELECT dist.d + 1 AS hops FROM edges JOIN dist ON edges.src = dist.node
          WHERE edges.dst = 40)
SELECT CAST(hops AS INTEGER) AS hops, count(*) AS hits FROM reach
WHERE hops = (SELECT min(hops) FROM reach) GROUP BY hops"""
HERO_IN_DEGREE_SQL = f"""WITH {GRAPH_CTE}
SELECT dst AS hero_id, count(*) AS in_edges, count(DISTINCT src) AS in_heroes
FROM edges GROUP BY dst"""
HERO_DEGREE_DISTRIBUTION_SQL = f"""WITH {GRAPH_CTE},
d AS (SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM graph GROUP BY hero_id)
SELECT degree, count(*) AS heroes FROM d GROUP BY degree"""
UNDIRECTED_HERO_EDGES_SQL = f"""WITH {GRAPH_CTE}
SELECT least(src, dst) AS hero_a, greatest(src, dst) AS hero_b, count(*) AS mentions
FROM edges WHERE src <> dst GROUP BY 1, 2"""
RECIPROCAL_HERO_PAIRS_SQL = f"""WITH {GRAPH_CTE},
p AS (SELECT least(src, dst) AS hero_a, greatest(src, dst) AS hero_b,
             count(*) FILTER (WHERE src < dst) AS ab, count(*) FILTER (WHERE src > dst) AS ba
      FROM edges WHERE src <> dst GROUP BY 1, 2)
SELECT * FROM p WHERE ab > 0 AND ba > 0"""
HERO_TRIANGLES_SQL = f"""WITH {GRAPH_CTE},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM u x JOIN u y ON x.a = y.a AND x.b < y.b
      JOIN u z ON z.a = x.b AND z.b = y.b),
per AS (SELECT h, count(*) AS triangles FROM
          (SELECT p AS h FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t) GROUP BY h),
nb AS (SELECT h, count(*) AS neighbors FROM
          (SELECT a AS h FROM u UNION ALL SELECT b FROM u) GROUP BY h)
SELECT nb.h AS hero_id, neighbors, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles
FROM nb LEFT JOIN per USING (h)"""
DISTANCE_TO_HUBS_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
walk(node, d, s) AS (
  SELECT CAST(i AS BIGINT), 0, CAST(i AS BIGINT) FROM range(1, 9) r(i)
  UNION
  SELECT e.dst, w.d + 1, w.s FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < 10),
best AS (SELECT node, min(d) AS d FROM walk GROUP BY node)
SELECT b.node AS hero_id, CAST(b.d AS INTEGER) AS distance, min(w.s) AS nearest
FROM best b JOIN walk w ON w.node = b.node AND w.d = b.d GROUP BY b.node, b.d"""
HERO_NAME_COVERAGE_SQL = f"""WITH {GRAPH_CTE}, {NAMES_CTE},
heroes AS (SELECT hero_id FROM graph UNION SELECT dst FROM edges),
d AS (SELECT hero_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM graph GROUP BY hero_id)
SELECT coalesce(h.hero_id, n.hero_id) AS hero_id, h.hero_id IS NOT NULL AS in_graph,
       n.name IS NOT NULL AS has_name, n.name, coalesce(d.degree, 0) AS degree
FROM heroes h FULL OUTER JOIN names n ON h.hero_id = n.hero_id
LEFT JOIN d ON d.hero_id = coalesce(h.hero_id, n.hero_id)"""


def hero_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero ids whose kept name lines disagree: the winning (first) name,
    how many kept lines and distinct names the id has, and the first later
    name that differs from the winner."""
    kept = (src.parse_name_lines(read_table(spark, data_dir, "hero_name_lines"))
            .filter(F.col("reason").isNull()).select("hero_id", "line_no", "name"))
    per_id = kept.groupBy("hero_id").agg(
        F.min_by("name", "line_no").alias("name"),
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("name").alias("n_names"))
    conflicted = per_id.filter(F.col("n_names") > 1)
    later = (kept.join(conflicted.select("hero_id", F.col("name").alias("winner")), "hero_id")
             .filter(F.col("name") != F.col("winner"))
             .groupBy("hero_id").agg(F.min_by("name", "line_no").alias("later_name")))
    return conflicted.join(later, "hero_id").select("hero_id", "name", "n_lines", "n_names",
                                                    "later_name")


HERO_NAME_CONFLICTS_SQL = r"""
WITH named AS (
  SELECT line_no, CAST(regexp_extract(value, '^(-?[0-9]+)\s+"(.*)"$', 1) AS BIGINT) AS hero_id,
         rtrim(regexp_extract(value, '^(-?[0-9]+)\s+"(.*)"$', 2)) AS name
  FROM hero_name_lines WHERE regexp_full_match(value, '(-?[0-9]+)\s+"(.+)"')),
kept AS (SELECT * FROM named),
per_id AS (SELECT hero_id, arg_min(name, line_no) AS name, count(*) AS n_lines,
                  count(DISTINCT name) AS n_names FROM kept GROUP BY hero_id)
SELECT p.hero_id, p.name, p.n_lines, p.n_names,
       (SELECT arg_min(k.name, k.line_no) FROM kept k
        WHERE k.hero_id = p.hero_id AND k.name <> p.name) AS later_name
FROM per_id p WHERE n_names > 1
"""
