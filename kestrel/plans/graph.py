"""Follower-graph jobs over the ``links`` and ``accounts`` tables.

The graph is the set of distinct ordered pairs ``(src, dst)`` with
``src <> dst``; its vertices are all accounts plus every id seen in a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.clustering import segment_rows
from kestrel.operators.friends import suggest_friends
from kestrel.plans.posts import first_copies
from kestrel.session import materialize, new_run_dir
from kestrel.sources.tables import read_table


def _graph(spark: SparkSession, tables_dir: str, run_dir: str):
    """Write the distinct edge and vertex tables once; return scans of them."""
    links = read_table(spark, tables_dir, "links")
    accounts = read_table(spark, tables_dir, "accounts")
    edges = materialize(G.simple_edges(links), run_dir + "/edges")
    vertices = materialize(G.graph_vertices(accounts, edges), run_dir + "/vertices")
    return vertices, edges


def follow_edges_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current edge per ordered account pair, written as the current-edge table."""
    links = read_table(spark, tables_dir, "links")
    return materialize(G.latest_edges(links), new_run_dir(spark, "follow_edges_latest") + "/edges")


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers and followees of every vertex."""
    links = read_table(spark, tables_dir, "links")
    accounts = read_table(spark, tables_dir, "accounts")
    return G.degrees(accounts, G.simple_edges(links))


def connected_components(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Component of every vertex, named by its smallest account id.

    Pass the same ``state_dir`` again to resume an interrupted run.
    """
    run = new_run_dir(spark, "connected_components")
    vertices, edges = _graph(spark, tables_dir, run)
    return G.connected_components(vertices, edges, state_dir or run + "/rounds")


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices and edges of every connected component."""
    run = new_run_dir(spark, "component_sizes")
    vertices, edges = _graph(spark, tables_dir, run)
    labels = materialize(
        G.connected_components(vertices, edges, run + "/rounds"), run + "/labels"
    )
    return G.component_sizes(labels, edges)


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of mutually linked accounts through every vertex."""
    run = new_run_dir(spark, "triangle_count")
    vertices, edges = _graph(spark, tables_dir, run)
    return G.triangle_counts(vertices, edges)


def pagerank(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """PageRank of every vertex with reset probability 0.15; ranks sum to N.

    Pass the same ``state_dir`` again to resume an interrupted run.
    """
    run = new_run_dir(spark, "pagerank")
    vertices, edges = _graph(spark, tables_dir, run)
    return G.pagerank(vertices, edges, state_dir or run + "/iterations", reset=0.15)


def pagerank_personalized(
    spark: SparkSession, tables_dir: str, sources: DataFrame | None = None, state_dir: str | None = None, n_sources: int = 20
) -> DataFrame:
    """PageRank restarted from ``sources`` (``account_id``): how close every vertex is to them; ranks sum to 1.

    By default the sources are the ``n_sources`` vertices with the most followers.
    """
    run = new_run_dir(spark, "pagerank_personalized")
    vertices, edges = _graph(spark, tables_dir, run)
    if sources is None:
        followed = G.degrees(vertices, edges).orderBy(F.desc("in_degree"), "account_id").limit(n_sources)
        sources = materialize(followed.select("account_id"), run + "/sources")
    return G.pagerank(vertices, edges, state_dir or run + "/iterations", reset=0.15, tol=1e-6, sources=sources)


def account_activity(accounts: DataFrame, links: DataFrame, posts: DataFrame) -> DataFrame:
    """``account_id, in_degree, out_degree, n_posts`` of every row of ``accounts``; a redelivered post counts once."""
    degrees = G.degrees(accounts, G.simple_edges(links))
    written = first_copies(posts.select("post_id", "received_at", "account_id")).groupBy("account_id").agg(F.count("*").alias("n_posts"))
    counted = accounts.select("account_id").join(degrees, "account_id", "left").join(written, "account_id", "left")
    return counted.select("account_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("in_degree", "out_degree", "n_posts")])


def account_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Accounts in ``k`` segments by followers, accounts followed and posts."""
    tables = (read_table(spark, tables_dir, name) for name in ("accounts", "links", "posts"))
    activity = materialize(account_activity(*tables), new_run_dir(spark, "account_segments") + "/activity")
    return segment_rows(activity, ["in_degree", "out_degree", "n_posts"], k)


def top_accounts_by_rank(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The highest-PageRank accounts with their handles and display names."""
    ranks = pagerank(spark, tables_dir)
    order = [F.col("rank").desc(), F.col("account_id").asc()]
    best = ranks.orderBy(*order).limit(top)
    accounts = read_table(spark, tables_dir, "accounts").select(
        "account_id", "handle", "display_name"
    )
    # The top rows (at most ``top``) are shipped to every task to pick their
    # accounts out of the full table; only those rows meet in the final join.
    picked = accounts.join(F.broadcast(best.select("account_id")), "account_id", "left_semi")
    return best.join(picked, "account_id", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_pos"),
        "account_id",
        "handle",
        "display_name",
        "rank",
    )


def friend_suggestions(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Up to ``top`` accounts that each account may know, by the friends they share."""
    edges = G.simple_edges(read_table(spark, tables_dir, "links"))
    accounts = read_table(spark, tables_dir, "accounts")
    return suggest_friends(edges, accounts, new_run_dir(spark, "friend_suggestions"), top)


def power_iteration_clustering(
    spark: SparkSession, tables_dir: str, k: int = 2
) -> DataFrame:
    """Split the weighted follower graph into ``k`` groups by power iteration.

    Affinities are the current weights of follow edges (see
    ``follow_edges_latest``); a pair followed both ways adds both weights, and
    an edge whose weight was lost counts with weight 1.
    """
    links = read_table(spark, tables_dir, "links")
    accounts = read_table(spark, tables_dir, "accounts")
    current = G.latest_edges(links).select(
        "src", "dst", F.coalesce("weight", F.lit(1.0)).alias("weight")
    )
    vertices = G.graph_vertices(accounts, G.simple_edges(links))
    return G.power_iteration_clusters(vertices, current, k=k)


# --------------------------------------------------------------- checks ----

# DuckDB: the simple directed graph and its vertices.
_GRAPH_CTE = """
e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
v AS (SELECT account_id FROM accounts UNION SELECT src FROM e UNION SELECT dst FROM e)
"""

FOLLOW_EDGES_LATEST_SQL = """
SELECT src, dst,
  arg_max_null(weight, (created_at, weight IS NOT NULL, weight)) AS weight,
  max(created_at) AS created_at,
  count(*)::BIGINT AS n_rows
FROM links WHERE src <> dst GROUP BY src, dst
"""

VERTEX_DEGREES_SQL = f"""
WITH {_GRAPH_CTE}
SELECT v.account_id,
  (SELECT count(*) FROM e WHERE e.dst = v.account_id)::BIGINT AS in_degree,
  (SELECT count(*) FROM e WHERE e.src = v.account_id)::BIGINT AS out_degree
FROM v
"""

# DuckDB: friends of friends, counted pair by pair.
FRIEND_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
f AS (SELECT a.src AS u, a.dst AS v FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src),
c AS (
  SELECT x.u AS account_id, y.u AS suggested_id, count(*) AS n_common
  FROM f x JOIN f y ON x.v = y.v AND x.u <> y.u
  WHERE y.u IN (SELECT account_id FROM accounts)
    AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = x.u AND e.dst = y.u)
  GROUP BY 1, 2
)
SELECT account_id, (row_number() OVER best)::INTEGER AS rank, suggested_id, n_common
FROM c WINDOW best AS (PARTITION BY account_id ORDER BY n_common DESC, suggested_id)
QUALIFY row_number() OVER best <= 10
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {_GRAPH_CTE},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(account_id, c) AS (
  SELECT account_id, account_id FROM v
  UNION
  SELECT r.account_id, u.b FROM reach r JOIN u ON u.a = r.c
)
SELECT account_id, min(c) AS component FROM reach GROUP BY account_id
"""

COMPONENT_SIZES_SQL = f"""
WITH c AS ({CONNECTED_COMPONENTS_SQL}),
e AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst)
SELECT c.component, count(*)::BIGINT AS n_vertices,
  coalesce((SELECT count(*) FROM e JOIN c c2 ON e.src = c2.account_id WHERE c2.component = c.component), 0)::BIGINT AS n_edges
FROM c GROUP BY c.component
"""

TRIANGLE_COUNT_SQL = f"""
WITH {_GRAPH_CTE},
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
t AS (
  SELECT x.a AS p, x.b AS q, y.b AS r FROM u x
  JOIN u y ON y.a = x.b
  JOIN u z ON z.a = x.a AND z.b = y.b
),
k AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t)
SELECT v.account_id, (SELECT count(*) FROM k WHERE k.id = v.account_id)::BIGINT AS triangles FROM v
"""
