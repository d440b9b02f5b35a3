"""Graph algorithms on DataFrames of edges: degrees, components, triangles, PageRank.

The follower graph is a table of ``(src, dst)`` pairs. Every algorithm here is
a sequence of joins and grouped aggregates, so it runs on any number of
executors, and the iterative ones write their state after each round into a
state folder: a long run that stops can resume from the last finished round,
and a lost executor never forces a replay of earlier rounds.

Hot vertices (a handful of accounts receive a large share of all follows) are
handled by aggregating before shuffling (per-vertex sums and minima are
partially aggregated in every task) and by joining per-vertex tables, which
hold one row per vertex, against edge tables, so adaptive execution can split
a hot key's edge partition without duplicating more than one row.
"""

from __future__ import annotations

import re
import uuid

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.session import list_dir, materialize, new_run_dir, path_exists

# ------------------------------------------------------------ the graph ----


def simple_edges(links: DataFrame) -> DataFrame:
    """Distinct ordered pairs ``(src, dst)`` with ``src <> dst``."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def graph_vertices(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Every account id and every id that appears in an edge: ``account_id``."""
    return (
        accounts.select(F.col("account_id"))
        .union(edges.select(F.col("src").alias("account_id")))
        .union(edges.select(F.col("dst").alias("account_id")))
        .where(F.col("account_id").isNotNull())
        .distinct()
    )


def latest_edges(links: DataFrame) -> DataFrame:
    """One current edge per ordered pair, self-loops dropped.

    The current edge is the row with the largest ``created_at``; among those a
    non-NULL weight beats NULL, then the larger weight wins. ``n_rows`` counts
    the pair's rows, duplicates included.
    """
    pick = F.max(
        F.struct(
            F.col("created_at"),
            F.col("weight").isNotNull().alias("has_weight"),
            F.col("weight"),
        )
    ).alias("m")
    return (
        links.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(pick, F.count(F.lit(1)).alias("n_rows"))
        .select(
            "src",
            "dst",
            F.col("m.weight").alias("weight"),
            F.col("m.created_at").alias("created_at"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
        )
    )


def degrees(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """``account_id, in_degree, out_degree`` for every vertex (0 without edges).

    Each edge is counted once for its source and once for its target in a
    single grouped aggregate; the full outer join with the accounts adds
    accounts without edges and keeps ids that have no account row.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("account_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("account_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    per_vertex = ends.groupBy("account_id").agg(
        F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree")
    )
    ids = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return ids.join(per_vertex, "account_id", "full_outer").select(
        "account_id",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


# ------------------------------------------------------- iteration state ----


class RoundStore:
    """Per-round tables of an iterative job under one state folder.

    Round ``i`` lives in ``<state_dir>/round=<i>``; a round counts as finished
    once its Parquet commit marker is there. ``resume()`` returns the last
    finished round, so a restarted job continues from it.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    def path(self, i: int) -> str:
        return f"{self.state_dir}/round={i:05d}"

    def finished(self) -> list[int]:
        done = []
        for name in list_dir(self.spark, self.state_dir):
            m = re.fullmatch(r"round=(\d+)", name)
            if m and path_exists(self.spark, f"{self.state_dir}/{name}/_SUCCESS"):
                done.append(int(m.group(1)))
        return sorted(done)

    def resume(self) -> tuple[int, DataFrame] | None:
        done = self.finished()
        if not done:
            return None
        return done[-1], self.spark.read.parquet(self.path(done[-1]))

    def claim(self, *inputs: tuple[DataFrame, list[str]]) -> None:
        """Tie the folder to the rows of ``inputs``; fail if it holds rounds of other rows.

        Each input is a table and the columns that matter. Kept are their row counts and
        the XOR of their row hashes, in any row order.
        """
        seen = [
            str(tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).first())) for df, columns in inputs
        ]
        path = f"{self.state_dir}/input"
        if path_exists(self.spark, path + "/_SUCCESS"):
            if [r["rows"] for r in self.spark.read.parquet(path).orderBy("i").collect()] != seen:
                raise ValueError(f"{self.state_dir} holds rounds for other input; use a new folder")
        elif not self.finished():
            self.spark.createDataFrame(list(enumerate(seen)), "i int, rows string").coalesce(1).write.mode("overwrite").parquet(path)

    def write(self, i: int, df: DataFrame, *observed) -> tuple[DataFrame, dict]:
        """Write round ``i``; aggregates in ``observed`` are computed by the same job."""
        obs = Observation(f"round{i}")
        if observed:
            df = df.observe(obs, *observed)
        df.write.mode("overwrite").parquet(self.path(i))
        metrics = obs.get if observed else {}
        return self.spark.read.schema(df.schema).parquet(self.path(i)), metrics


# -------------------------------------------------- connected components ----


def _fingerprint_columns():
    """Edge count and XOR of edge hashes: equal sets of edges give equal values."""
    return (
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(F.xxhash64("hi", "lo")), F.lit(0)).alias("h"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of ``v`` to the smallest of ``v``'s
    neighbourhood (``v`` included)."""
    nbrs = edges.select(F.col("hi").alias("v"), F.col("lo").alias("u")).union(
        edges.select(F.col("lo").alias("v"), F.col("hi").alias("u"))
    )
    m = nbrs.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    return (
        edges.join(m, edges["lo"] == m["v"])
        .select(F.col("hi"), F.col("m").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``v`` and every smaller neighbour of ``v`` to the smallest of them."""
    m = edges.groupBy(F.col("hi").alias("v")).agg(F.min("lo").alias("m"))
    moved = (
        edges.join(m, edges["hi"] == m["v"])
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return moved.union(m.select(F.col("v").alias("hi"), F.col("m").alias("lo"))).distinct()


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    state_dir: str,
    max_rounds: int = 100,
) -> DataFrame:
    """``account_id, component``: the smallest id of each vertex's component.

    Edge direction is ignored. Alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    turn every component into a star around its smallest vertex in
    O(log^2 n) rounds. Each round's edge table is written to ``state_dir``;
    a job restarted with the same folder resumes from the last finished round, and fails
    if the links have changed since.
    """
    spark = vertices.sparkSession
    store = RoundStore(spark, state_dir)
    resumed = store.resume()
    start = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()
    if resumed is None:
        current, fp = store.write(0, start, *_fingerprint_columns())
        first = 1
    else:
        # Round 0 holds the links that the earlier run began with.
        if start.agg(*_fingerprint_columns()).first() != spark.read.parquet(store.path(0)).agg(*_fingerprint_columns()).first():
            raise ValueError(f"{state_dir} holds rounds for other links; use a new folder")
        first, current = resumed[0] + 1, resumed[1]
        fp = current.agg(*_fingerprint_columns()).first().asDict()
    for i in range(first, first + max_rounds):
        current, nxt_fp = store.write(i, _small_star(_large_star(current)), *_fingerprint_columns())
        if nxt_fp == fp:
            break
        fp = nxt_fp
    else:
        raise RuntimeError(f"components unfinished after {max_rounds} rounds; run again with {state_dir} to go on")
    parent = current.groupBy(F.col("hi").alias("account_id")).agg(F.min("lo").alias("p"))
    return vertices.join(parent, "account_id", "left").select(
        "account_id", F.coalesce(F.col("p"), F.col("account_id")).alias("component")
    )


def component_sizes(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``component, n_vertices, n_edges`` from component labels and the edge table."""
    nv = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = (
        edges.join(labels.withColumnRenamed("account_id", "src"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return nv.join(ne, "component", "left").select(
        "component",
        F.col("n_vertices").cast("bigint"),
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
    )


# ------------------------------------------------------------ triangles ----


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``account_id, triangles``: triangles of the undirected simple graph per vertex.

    Each undirected edge is oriented from the endpoint of lower (degree, id)
    to the higher one. In that orientation a vertex has at most sqrt(2m)
    out-neighbours, so the out-neighbour lists are bounded. Every triangle
    has exactly one oriented edge (u, v) whose third vertex w is an
    out-neighbour of both, so intersecting the two lists per oriented edge
    finds each triangle once, and only triangles are ever produced: no pair of
    neighbours is enumerated.
    """
    und = edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    deg = (
        und.select(F.col("a").alias("v"))
        .union(und.select(F.col("b").alias("v")))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("d"))
    )
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    forward = F.struct(F.col("da"), F.col("a")) < F.struct(F.col("db"), F.col("b"))
    oriented = (
        und.join(da, "a")
        .join(db, "b")
        .select(
            F.when(forward, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(forward, F.col("b")).otherwise(F.col("a")).alias("v"),
        )
    )
    out_lists = oriented.groupBy("u").agg(F.collect_list("v").alias("nu"))
    nv = out_lists.select(F.col("u").alias("v"), F.col("nu").alias("nv"))
    common = (
        oriented.join(out_lists, "u")
        .join(nv, "v")
        .select("u", "v", F.array_intersect("nu", "nv").alias("w"))
        .where(F.size("w") > 0)
    )
    credits = (
        common.select(F.col("u").alias("account_id"), F.size("w").alias("t"))
        .union(common.select(F.col("v").alias("account_id"), F.size("w").alias("t")))
        .union(common.select(F.explode("w").alias("account_id"), F.lit(1).alias("t")))
        .groupBy("account_id")
        .agg(F.sum("t").alias("triangles"))
    )
    return vertices.join(credits, "account_id", "left").select(
        "account_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


# ------------------------------------------------------------- PageRank ----

LINKS_PER_PART = 2_000_000


def _session_of_parts(spark: SparkSession, parts: int) -> SparkSession:
    """A session for steps over kept links in ``parts`` partitions.

    All its joins and sums use these partitions, so the links never move again, and no
    table of vertices is gathered on the driver.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _rank_step(ranks: DataFrame, links: DataFrame, parts: int, restart: float, damp: float) -> DataFrame:
    """One power-iteration step on ``account_id, out_deg, base, y, delta``; ``restart`` times ``base`` goes to every vertex.

    One partitioning of the current table serves both the outgoing shares
    (joined to the edges on src) and the update (joined to the incoming sums
    on account_id).
    """
    cur = ranks.repartition(parts, "account_id")
    share = cur.where(F.col("out_deg") > 0).select(
        F.col("account_id").alias("src"), (F.col("y") / F.col("out_deg")).alias("share")
    )
    inflow = (
        links.join(share, "src")
        .groupBy(F.col("dst").alias("account_id"))
        .agg(F.sum("share").alias("inflow"))
    )
    new_y = F.lit(restart) * F.col("base") + F.lit(damp) * F.coalesce(F.col("inflow"), F.lit(0.0))
    return cur.join(inflow, "account_id", "left").select(
        "account_id", "out_deg", "base", new_y.alias("y"), (new_y - F.col("y")).alias("delta")
    )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    state_dir: str,
    reset: float = 0.15,
    tol: float = 1e-5,
    max_iter: int = 300,
    partitions: int | None = None,
    sources: DataFrame | None = None,
) -> DataFrame:
    """``account_id, rank`` solving ``rank(v) = reset + (1 - reset) * (in(v) + D / N)``.

    ``in(v)`` sums ``rank(u) / out(u)`` over edges ``u -> v``; ``D`` is the
    rank held by vertices without out-edges, spread evenly, so ranks sum to ``N``.

    Each step of the power iteration is a job that writes the ranks to ``state_dir``
    and, through an observation of the same job, reports ``D`` for the next step and the
    largest relative change. The total distance to the solution shrinks by ``1 - reset``
    or more in every step, from any start and on any graph. The iteration stops when a
    step changes no rank by more than ``tol`` relative to itself, after two steps at the earliest.

    The edge table is partitioned by source once and kept; an iteration
    shuffles only the per-vertex table and the partially aggregated
    contributions. With ``sources`` (``account_id``), both the restarts and the rank of
    vertices without out-edges go to these vertices alone, and ranks sum to 1; a vertex
    that no path from them reaches has rank 0. A job restarted with the same ``state_dir`` resumes from
    the last written iteration, and fails if the vertices, edges or sources have changed since.
    """
    out_deg = edges.groupBy(F.col("src").alias("account_id")).agg(
        F.count(F.lit(1)).alias("out_deg")
    )
    base = vertices.select("account_id", F.lit(1.0).alias("base"))
    if sources is not None:
        base = vertices.join(sources.select("account_id", F.lit(1.0).alias("base")).distinct(), "account_id", "left")
    nodes = base.join(out_deg, "account_id", "left").select(
        "account_id", F.coalesce("out_deg", F.lit(0)).alias("out_deg"), F.coalesce("base", F.lit(0.0)).alias("base")
    )
    graph_dir = f"{state_dir.rstrip('/')}/graph-{uuid.uuid4().hex[:10]}"
    nodes = materialize(nodes, graph_dir + "/nodes")
    links = materialize(edges.select("src", "dst"), graph_dir + "/links")
    parts = partitions or max(vertices.sparkSession.sparkContext.defaultParallelism, links.count() // LINKS_PER_PART, 1)
    spark = _session_of_parts(vertices.sparkSession, parts)
    nodes = spark.read.schema(nodes.schema).parquet(graph_dir + "/nodes")
    links = spark.read.schema(links.schema).parquet(graph_dir + "/links").repartition(parts, "src").persist()
    store = RoundStore(spark, state_dir)
    damp = 1.0 - reset
    watch = (
        # A vertex that is reached for the first time has changed without limit.
        F.max(F.when(F.col("delta") == 0, 0.0).otherwise(
            F.coalesce(F.try_divide(F.abs("delta"), F.col("y") - F.col("delta")), F.lit(float("inf")))
        )).alias("change"),
        F.sum(F.when(F.col("out_deg") == 0, F.col("y"))).alias("held"),
    )
    try:
        store.claim((nodes, ["account_id", "base"]), (links, ["src", "dst"]))
        total = nodes.agg(F.sum("base")).first()[0] or 1.0
        resumed = store.resume()
        if resumed is None:
            it = 0
            start = nodes.select("*", F.col("base").alias("y"), F.lit(None).cast("double").alias("delta"))
            ys, seen = store.write(0, start, watch[1])
            last_change = None
        else:
            it, ys = resumed
            seen = ys.agg(*watch).first().asDict()
            last_change = seen["change"] if it else None
        while it < max_iter and (it < 2 or last_change > tol):
            it += 1
            restart = reset + damp * (seen["held"] or 0.0) / total
            ys, seen = store.write(it, _rank_step(ys, links, parts, restart, damp), *watch)
            last_change = seen["change"] or 0.0  # there is none without vertices
    finally:
        links.unpersist()
    if last_change is not None and last_change > tol:
        raise RuntimeError(f"ranks still change after {max_iter} steps; raise max_iter and run again with {state_dir}")
    totals = ys.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")).first()
    n, sy = int(totals["n"]), float(totals["sy"] or 0.0)
    scale = (n if sources is None else 1.0) / sy if sy else 0.0
    ranked = vertices.sparkSession.read.schema(ys.schema).parquet(store.path(it))
    return ranked.select("account_id", (F.col("y") * F.lit(scale)).alias("rank"))


# ----------------------------------------------- power iteration clustering ----


def power_iteration_clusters(
    vertices: DataFrame, weighted_edges: DataFrame, k: int = 2, max_iter: int = 20
) -> DataFrame:
    """``account_id, cluster``: power iteration clustering of an affinity graph (Lin and Cohen, 2010).

    ``weighted_edges`` holds ``src, dst, weight`` in either direction; the
    affinity of an unordered pair is the sum of its weights. Vertices without
    any positive affinity to another get a NULL cluster.

    Every vertex starts from its share of all affinities. A step gives it the mean of its
    neighbours' values, weighted by affinity; steps end when the values change as much as in
    the step before, or after ``max_iter``. Then k-means groups the values. Each step
    is a job that writes one row per vertex; the links stay where they are.
    """
    spark = vertices.sparkSession
    folder = new_run_dir(spark, "power_iteration")
    pairs = (
        weighted_edges.where((F.col("weight") > 0) & (F.col("src") != F.col("dst")))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
    ends = F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst")))
    links = materialize(pairs.select(F.explode(ends).alias("end"), "weight").select("end.*", "weight"), folder + "/links")
    parts = max(spark.sparkContext.defaultParallelism, links.count() // LINKS_PER_PART, 1)
    session = _session_of_parts(spark, parts)
    links = session.read.schema(links.schema).parquet(folder + "/links").repartition(parts, "src").persist()
    store = RoundStore(session, folder + "/steps")
    try:
        affinities = links.groupBy(F.col("src").alias("account_id")).agg(F.sum("weight").alias("affinity"))
        start = affinities.select("*", F.col("affinity").alias("y"), F.lit(None).cast("double").alias("before"))
        ys, seen = store.write(0, start, F.sum("y").alias("total"), F.count("*").alias("n"))
        n, last = seen["n"], float("inf")
        if not n:
            return vertices.select("*", F.lit(None).cast("int").alias("cluster"))
        for i in range(1, max_iter + 1):
            values = ys.select("account_id", "affinity", (F.col("y") / seen["total"]).alias("before")).repartition(parts, "account_id")
            sums = (
                links.join(values.select(F.col("account_id").alias("src"), "before"), "src")
                .groupBy(F.col("dst").alias("account_id"))
                .agg(F.sum(F.col("weight") * F.col("before")).alias("sum"))
            )
            step = values.join(sums, "account_id").select("account_id", "affinity", (F.col("sum") / F.col("affinity")).alias("y"), "before")
            ys, seen = store.write(i, step, F.sum("y").alias("total"))
            change = ys.agg(F.sum(F.abs(F.col("y") / seen["total"] - F.col("before")))).first()[0]
            if abs(change - last) <= max(1e-5 / n, 1e-8):
                break
            last = change
    finally:
        links.unpersist()
    # The values have a mean of 1, so that k-means can tell them apart in graphs of any size.
    value = F.col("y") * (n / seen["total"])
    points = spark.read.schema(ys.schema).parquet(store.path(i)).select("account_id", array_to_vector(F.array(value)).alias("value"))
    clusters = KMeans(k=k, seed=0, featuresCol="value", predictionCol="cluster").fit(points).transform(points)
    return vertices.join(clusters.select("account_id", "cluster"), "account_id", "left")
