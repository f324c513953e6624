"""Job behaviour on the given tables: bounds, failures, reruns, round trips, plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from trigon import session
from trigon.operators import triangles
from trigon.operators.edges import bad_lines, canonical_edges, parse_edges
from trigon.operators.sampling import bucket_edges, trial_blocks, trial_params
from trigon.operators.triangles import by_tail, count_in_groups, orient, out_neighbors
from trigon.plans import estimator_jobs, ingest, triangle_jobs
from trigon.plans.ingest import SEEN_EDGES, merge_into_edge_table, read_edge_table
from trigon.sources.tables import tables
from trigon.sources.text import read_lines, write_lines


def co_purchase(spark, folder):
    """Two parts are linked when one order holds both (a graph derived from lineitem)."""
    li = spark.read.parquet(f"{folder}/lineitem.parquet").select("l_orderkey", "l_partkey")
    a, b = li.alias("a"), li.alias("b")
    pairs = a.join(b, (F.col("a.l_orderkey") == F.col("b.l_orderkey")) & (F.col("a.l_partkey") < F.col("b.l_partkey")))
    return pairs.select(F.lit(1).cast("bigint").alias("graph_id"),
                        F.col("a.l_partkey").alias("src"), F.col("b.l_partkey").alias("dst"))


def test_partition_estimates_within_bounds(spark, sf_mid):
    exact = {r.graph_id: r.triangles for r in triangle_jobs.triangle_count_exact(spark, sf_mid).collect()}
    runs = estimator_jobs.approx_triangles_partitions(spark, sf_mid, colors=4, repetitions=5).collect()
    for r in runs:
        t = exact[r.graph_id]
        assert abs(r.estimate - t) <= 6 * math.sqrt(t * 15) + 1e-9
        assert r.estimate % 16 == 0


def test_bucket_sizes_are_uniform(spark, sf_mid):
    buckets = estimator_jobs.edge_random_buckets(spark, sf_mid, colors=4, repetitions=3)
    sizes = buckets.groupBy("run", "graph_id", "grp").count()
    m = buckets.where("run = 0").groupBy("graph_id").count().withColumnRenamed("count", "m")
    for r in sizes.join(m, "graph_id").collect():
        assert abs(r["count"] - r.m / 4) <= 6 * math.sqrt(r.m / 4)


def test_balanced_groups_per_graph(spark, sf_mid):
    groups = estimator_jobs.edge_balanced_partitions(spark, sf_mid, colors=4)
    sizes = groups.groupBy("graph_id", "grp").count()
    m = groups.groupBy("graph_id").agg(F.count(F.lit(1)).alias("m"))
    for r in sizes.join(m, "graph_id").collect():
        assert 0.99 * r.m / 4 - 10 <= r["count"] <= 1.01 * r.m / 4 + 10
    assert groups.count() == groups.select("graph_id", "u", "v").distinct().count()


def test_text_ingest_rerun_replaces(spark, sf_small):
    out = session.fresh_dir(spark, "test_ingest")
    first = sorted(ingest.edge_text_ingest(spark, sf_small, out=out).collect())
    second = sorted(ingest.edge_text_ingest(spark, sf_small, out=out).collect())
    assert first == second and len(first) == len(set(first))


def test_merge_in_batches_is_order_free_and_idempotent(spark, sf_small):
    rows = tables(spark, sf_small).edge_pairs()
    whole = sorted(ingest.edge_table_merge(spark, sf_small).collect())
    out = session.fresh_dir(spark, "test_merge")
    older = rows.where(F.xxhash64("src", "dst") % 3 == 0)
    newer = rows.where(F.xxhash64("src", "dst") % 3 != 0)
    merge_into_edge_table(spark, newer, f"{out}/edges", f"{out}/q1")
    merge_into_edge_table(spark, older, f"{out}/edges", f"{out}/q2")
    again = merge_into_edge_table(spark, older, f"{out}/edges", f"{out}/q3")
    assert sorted(again.collect()) == whole
    assert sorted(read_edge_table(spark, f"{out}/edges", SEEN_EDGES).collect()) == whole


def test_text_round_trip(spark, sf_small):
    back = ingest.edge_list_scan(spark, sf_small)
    t = tables(spark, sf_small)
    sent = t.text_lines().select("graph_id", F.regexp_replace("value", "\r$", "").alias("value"))
    assert sorted(back.collect()) == sorted(sent.collect())


def test_exported_lines_parse_back(spark, sf_small):
    exported = ingest.edge_list_write(spark, sf_small)
    lines = exported.withColumn("line_id", F.monotonically_increasing_id())
    assert bad_lines(lines).count() == 0
    assert exported.count() == exported.distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_folder_is_taken_from_the_session(spark):
    root = session.shared_root(spark)
    assert root and spark.sparkContext.getCheckpointDir()
    assert session.fresh_dir(spark, "x") != session.fresh_dir(spark, "x")


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_tables(spark, data_root, folder):
    root = data_root / folder
    if not root.exists():
        pytest.skip("no odd tables")
    got = {r.graph_id: r.triangles for r in triangle_jobs.triangle_count_exact(spark, str(root)).collect()}
    pairs = tables(spark, str(root)).edge_pairs().collect()
    by_graph = {}
    for r in pairs:
        if r.src is not None and r.dst is not None and r.src != r.dst:
            by_graph.setdefault(r.graph_id, set()).add((min(r.src, r.dst), max(r.src, r.dst)))
    for g, count in got.items():
        edges = by_graph.get(g, set())
        adj = {}
        for u, v in edges:
            adj.setdefault(u, set()).add(v)
        brute = sum(len(adj.get(u, set()) & adj.get(v, set())) for u, v in edges)
        assert count == brute


def test_large_trial_tables_are_crossed_in_blocks(spark, sf_small):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    broadcast = rows(estimator_jobs.approx_triangles_node_colors_explicit(spark, sf_small))
    trials = estimator_jobs.grid_trials(tables(spark, sf_small).trial_grid())
    spark.conf.set(session.MAX_BROADCAST_TRIALS_CONF, "1")
    try:
        assert len(trial_blocks(trials)) > 1
        in_blocks = rows(estimator_jobs.approx_triangles_node_colors_explicit(spark, sf_small))
    finally:
        spark.conf.unset(session.MAX_BROADCAST_TRIALS_CONF)
    assert in_blocks == broadcast


def test_trials_expand_after_the_only_shuffle_of_the_edges(spark, sf_small):
    t = tables(spark, sf_small)
    oriented = orient(canonical_edges(t.edge_pairs()))
    trials = trial_params(spark, 3, 7).withColumn("colors", F.lit(2)).withColumn("seed", F.lit(7))
    plan = _plan(out_neighbors(bucket_edges(by_tail(oriented), trials), ["graph_id", "run", "grp"])).splitlines()
    # Below each per-tail aggregate, the trial cross join must come before any exchange.
    aggregates = [i for i, ln in enumerate(plan) if "ObjectHashAggregate" in ln]
    assert aggregates
    for i in aggregates:
        below = [ln for ln in plan[i + 1:] if "Exchange" in ln or "BroadcastNestedLoopJoin" in ln]
        assert below and "BroadcastNestedLoopJoin" in below[0]


def test_an_edge_of_two_graphs_gets_independent_buckets(spark):
    edges = spark.range(200).selectExpr("id % 2 AS graph_id", "id div 2 AS x", "id div 2 + 1 AS y")
    trial = spark.sql("SELECT 0 AS run, 7L AS seed, 64 AS colors")
    per_edge = bucket_edges(edges, trial).groupBy("x").agg(F.count_distinct("grp").alias("n"))
    assert per_edge.where("n = 2").count() > 80


def test_long_runs_of_digit_groups_parse(spark):
    zeros, big = "0" + "_0" * 9000, "1" + "_1" * 9000
    lines = spark.createDataFrame([(f"{zeros},5",), (f"{big},5",)], "value string")
    assert [tuple(r) for r in parse_edges(lines).select("src", "dst").collect()] == [(0, 5)]


def test_a_merge_of_only_null_ends_is_quarantined_and_adds_up(spark, tmp_path):
    rows = spark.createDataFrame([(1, None, 5, None)], "graph_id long, src long, dst long, seen_at timestamp")
    table, quarantine = str(tmp_path / "edges"), str(tmp_path / "quarantine")
    for _ in range(2):
        assert merge_into_edge_table(spark, rows, table, quarantine).count() == 0
    assert spark.read.parquet(quarantine).count() == 2


def test_folder_names_keep_their_zeros(spark, tmp_path):
    out = str(tmp_path / "lists")
    write_lines(spark.createDataFrame([("007", "1,2"), ("7", "3,4")], "dataset string, value string"), out, ["dataset"])
    assert {tuple(r) for r in read_lines(spark, out, "dataset STRING").select("dataset", "value").collect()} == {("007", "1,2"), ("7", "3,4")}


def test_error_report_counts_whole_graphs_once(spark, sf_small, monkeypatch):
    whole = []

    def watched(oriented, *rest, **named):
        whole.append(not rest and not named)
        return count_in_groups(oriented, *rest, **named)

    for module in (triangles, estimator_jobs):
        monkeypatch.setattr(module, "count_in_groups", watched)
    estimator_jobs.estimator_error_report(spark, sf_small)
    assert sum(whole) == 1
