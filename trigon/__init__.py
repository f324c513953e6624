"""trigon: triangle counting for large undirected graphs on Spark.

Edge lists arrive as text lines or typed rows. They are reduced to simple
graphs, then triangles are counted exactly (degree-ordered neighbour
intersection) or estimated by node colouring or random edge buckets. Every
step is a DataFrame transformation; results are DataFrames.

Sub-packages:

* ``functions`` - Column expressions: the edge-line grammar, seeded hashes,
  the colour hash.
* ``sources`` - reading the graph tables and text edge lists, writing text
  and table snapshots.
* ``operators`` - DataFrame-to-DataFrame building blocks: canonical edges,
  degrees, skew-safe joins, triangle counting, sampling, estimators,
  profiles and validation.
* ``plans`` - the jobs users run, one function per query, each taking a
  SparkSession and the folder holding the tables.
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
