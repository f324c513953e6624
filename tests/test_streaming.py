"""Streaming jobs over files that land in several waves, and counts that grow with a graph."""

from __future__ import annotations

import itertools
import os
import random

from pyspark.sql import functions as F

from trigon.operators.incremental import closed_by_batch
from trigon.streaming import jobs
from trigon.streaming.sources import LINE_SCHEMA


def land(spark, folder, file_id, day, values, graph_id=1):
    """One delivered file of made-up lines."""
    rows = [(graph_id, file_id, f"2026-01-{day:02d} 00:00:00", 100 * file_id + i, i, v) for i, v in enumerate(values)]
    text = spark.createDataFrame(rows, LINE_SCHEMA.replace("TIMESTAMP", "STRING"))
    text.withColumn("landed_at", F.to_timestamp("landed_at")).coalesce(1).write.mode("append").parquet(folder)


def test_files_count_whenever_they_land(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    graphs = spark.createDataFrame([(1,), (2,), (3,)], "graph_id long")

    def run():
        jobs.await_all(jobs.start_edge_ingest(spark, landing, f"{out}/edges"))
        jobs.await_all(jobs.start_line_counts(spark, landing, f"{out}/lines"))
        jobs.await_all(jobs.start_triangle_counts(spark, landing, f"{out}/triangles"))

    land(spark, landing, 7, 20, ["1,2", "2,3", "2,2", "not an edge"])
    run()
    land(spark, landing, 8, 10, ["2,1", "3,1", "1,4"])  # dated before the first, but lands after it
    land(spark, landing, 9, 25, ["5,6"], graph_id=2)
    for path in (tmp_path / "landing").glob("*.parquet"):
        os.utime(path, (1e9, 1e9))  # an old modification time keeps no file out
    run()
    run()

    edges = {tuple(r) for r in jobs.read_edge_ingest(spark, f"{out}/edges").collect()}
    assert edges == {(1, 1, 2, 8), (1, 2, 3, 7), (1, 1, 3, 8), (1, 1, 4, 8), (2, 5, 6, 9)}
    lines = {tuple(r) for r in jobs.read_line_counts(spark, f"{out}/lines", graphs).collect()}
    assert lines == {(1, 7, 6, 1), (2, 1, 1, 0), (3, 0, 0, 0)}
    triangles = {tuple(r) for r in jobs.read_triangle_counts(spark, f"{out}/triangles", graphs).collect()}
    assert triangles == {(1, 4, 1), (2, 1, 0), (3, 0, 0)}


def test_triangles_closed_by_each_batch_add_up(spark):
    draw = random.Random(5)
    batch_of = {pair: draw.randrange(3) for pair in itertools.combinations(range(14), 2) if draw.random() < 0.6}
    edges = spark.createDataFrame([(1, u, v, b) for (u, v), b in batch_of.items()], "graph_id long, u long, v long, batch long")
    expected = [0, 0, 0]
    for x, y, z in itertools.combinations(range(14), 3):
        sides = [(x, y), (x, z), (y, z)]
        if all(side in batch_of for side in sides):
            expected[max(batch_of[side] for side in sides)] += 1
    found = [closed_by_batch(edges, b).agg(F.sum("triangles")).first()[0] or 0 for b in range(3)]
    assert found == expected and min(expected) > 0


def test_triangles_are_dated_by_the_file_that_closes_them(spark, tmp_path):
    draw = random.Random(8)
    files = {i: [f"{draw.randrange(9)},{draw.randrange(9)}" for _ in range(12)] for i in range(1, 7)}
    files[4] = files[2]  # delivered again
    seen, expected, total = set(), set(), 0
    for i, lines in files.items():
        new = {tuple(sorted(map(int, line.split(",")))) for line in lines if len(set(line.split(","))) > 1} - seen
        before, seen = seen, seen | new
        closed = sum({(x, y), (x, z), (y, z)} <= seen and not {(x, y), (x, z), (y, z)} <= before for x, y, z in itertools.combinations(range(9), 3))
        total += closed
        expected.add((1, i, len(new), closed, total))
    catalogue = spark.createDataFrame([(1, i, f"2026-01-{i:02d}") for i in [*files, 9]], "graph_id long, file_id long, landed_at string")
    expected.add((1, 9, 0, 0, total))
    for name, groups in {"one": [files], "many": [[1], [2, 3], [4], [5, 6]]}.items():
        landing, out = str(tmp_path / name / "landing"), str(tmp_path / name / "out")
        for group in groups:
            for i in group:
                land(spark, landing, i, i, files[i])
            jobs.await_all(jobs.start_file_triangles(spark, landing, out))
        assert {tuple(r) for r in jobs.read_file_triangles(spark, out, catalogue).collect()} == expected


def test_a_batch_that_ran_twice_counts_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, 1, 1, ["1,2", "2,3", "3,1"])
    jobs.await_all(jobs.start_triangle_counts(spark, landing, out))
    for table in ("edge_log", "counts"):  # as after a failure between the writes and the commit
        rows = spark.createDataFrame(spark.read.parquet(f"{out}/{table}").collect(), spark.read.parquet(f"{out}/{table}").schema)
        rows.write.mode("append").parquet(f"{out}/{table}")
    land(spark, landing, 2, 2, ["1,4", "2,4"])
    jobs.await_all(jobs.start_triangle_counts(spark, landing, out))
    graphs = spark.createDataFrame([(1,)], "graph_id long")
    assert [tuple(r) for r in jobs.read_triangle_counts(spark, out, graphs).collect()] == [(1, 5, 2)]


def test_stored_edges_are_the_only_memory_of_seen_pairs(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for day, lines in enumerate((["1,2", "2,3", "2,1"], ["3,2", "3,1", "1,3"], ["1,2", "1,1"]), 1):
        land(spark, landing, day, day, lines)
        jobs.await_all(jobs.start_triangle_counts(spark, landing, out))
    stored = spark.read.parquet(f"{out}/edge_log").select("u", "v", "batch").collect()
    assert sorted(map(tuple, stored)) == [(1, 2, 0), (1, 3, 1), (2, 3, 0)]
    assert not (tmp_path / "out/_checkpoints/edges/state").exists()
    assert [tuple(r) for r in jobs.read_triangle_counts(spark, out, spark.createDataFrame([(1,)], "graph_id long")).collect()] == [(1, 3, 1)]
