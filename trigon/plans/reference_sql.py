"""DuckDB reference SQL stating what each query returns, used by the tests.

The SQL reads the tables as views named after them (``graphs``,
``edge_files``, ``edge_lines``, ``edge_pairs``, ``trial_grid``,
``colorings``). It is deliberately naive - triangles by a three-way self-join,
estimates by testing every triangle - so that it states the result
independently of the Spark plans. Queries whose output is not a fixed
function of the tables (balanced splits, strict parsing, physical
partitions) have no entry.

The parameters equal the jobs' defaults: ``C = 4``, ``R = 5`` (``R = 3`` for
buckets), seed 42, ``k = 10``.
"""

from __future__ import annotations

# White space around numbers and one number field, as in trigon.functions.parse.
_WHITE = r"[ \t\n\x0B\f\r]"
_FIELD = r"\A" + _WHITE + r"*([+-]?[0-9]+(?:_[0-9]+)*)" + _WHITE + r"*\z"


def _checked_lines(min_fields: str) -> str:
    """CTEs ``split_lines`` and ``checked``: every line with reason, src, dst."""
    return f"""
split_lines AS (
  SELECT line_id, file_id, line_no, value,
         len(string_split(value, ',')) AS n_fields,
         regexp_extract(string_split(value, ',')[1], '{_FIELD}', 1) AS t1,
         regexp_extract(string_split(value, ',')[2], '{_FIELD}', 1) AS t2
  FROM edge_lines
),
checked AS (
  SELECT line_id, file_id, line_no, value,
         TRY_CAST(replace(t1, '_', '') AS BIGINT) AS src,
         TRY_CAST(replace(t2, '_', '') AS BIGINT) AS dst,
         CASE
           WHEN regexp_full_match(value, '{_WHITE}*') THEN 'blank'
           WHEN {min_fields} THEN 'field_count'
           WHEN coalesce(t1, '') = '' OR coalesce(t2, '') = '' THEN 'not_integer'
           WHEN TRY_CAST(replace(t1, '_', '') AS BIGINT) IS NULL
             OR TRY_CAST(replace(t2, '_', '') AS BIGINT) IS NULL THEN 'out_of_range'
         END AS reason
  FROM split_lines
)"""


CHECKED = _checked_lines("n_fields <> 2")

TEXT_LINES = """
text_lines AS (
  SELECT c.*, f.graph_id
  FROM checked c
  JOIN edge_files f USING (file_id)
  JOIN graphs g ON g.graph_id = f.graph_id AND g.source = 'text'
),
text_edges AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM text_lines WHERE reason IS NULL AND src <> dst
)"""

TABLE_EDGES = """
table_edges AS (
  SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
)"""

ALL_EDGES = f"""{CHECKED},{TEXT_LINES},{TABLE_EDGES},
all_edges AS (
  SELECT * FROM text_edges
  UNION ALL
  SELECT e.* FROM table_edges e JOIN graphs g ON g.graph_id = e.graph_id AND g.source = 'table'
)"""


def _triangles(edges: str, name: str = "tri") -> str:
    return f"""
{name} AS (
  SELECT a.graph_id, a.u, a.v, b.v AS w
  FROM {edges} a
  JOIN {edges} b ON b.graph_id = a.graph_id AND b.u = a.v
  JOIN {edges} c ON c.graph_id = a.graph_id AND c.u = a.u AND c.v = b.v
)"""


def _hash(*parts: str) -> str:
    """The seeded hash: first 32 bits of md5 of the parts joined by ':'."""
    return f"('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 8))::BIGINT"


def _color(x: str, colors: str = "colors", a: str = "a", b: str = "b") -> str:
    return f"((({a} * ((({x}) % 8191 + 8191) % 8191) + {b}) % 8191) % {colors})"


VALID_COLORINGS = """
valid_colorings AS (
  SELECT coloring_id, colors, a, b FROM colorings
  WHERE colors BETWEEN 1 AND 8191 AND a BETWEEN 1 AND 8190 AND b BETWEEN 0 AND 8190
)"""


def _runs(repetitions: int, seed: int) -> str:
    return f"""
runs AS (
  SELECT CAST(r AS INTEGER) AS run,
         1 + {_hash(str(seed), 'r', '1')} % 8190 AS a,
         {_hash(str(seed), 'r', '2')} % 8191 AS b
  FROM range({repetitions}) t(r)
)"""


EDGE_PARSE = f"""WITH {CHECKED}
SELECT line_id, file_id, line_no, src, dst FROM checked WHERE reason IS NULL"""

EDGE_PARSE_IGNORE_EXTRA = f"""WITH {_checked_lines("n_fields < 2")}
SELECT line_id, file_id, line_no, src, dst FROM checked WHERE reason IS NULL"""

EDGE_LINE_VALIDATION = f"""WITH {CHECKED}
SELECT line_id, file_id, line_no, reason, value FROM checked WHERE reason IS NOT NULL"""

EDGE_CANONICALIZE = f"""WITH {TABLE_EDGES}
SELECT graph_id, u, v FROM table_edges"""

EDGE_COUNT = """SELECT g.graph_id, count(p.graph_id) AS edges
FROM graphs g LEFT JOIN edge_pairs p ON p.graph_id = g.graph_id
WHERE g.source = 'table' GROUP BY g.graph_id"""

EDGE_COUNT_TEXT = f"""WITH {CHECKED},{TEXT_LINES}
SELECT g.graph_id,
       count(t.line_id) AS lines,
       count(t.line_id) FILTER (WHERE t.reason IS NULL) AS edges,
       count(t.line_id) FILTER (WHERE t.reason IS NOT NULL) AS bad_lines
FROM graphs g LEFT JOIN text_lines t ON t.graph_id = g.graph_id
WHERE g.source = 'text' GROUP BY g.graph_id"""

ADJACENCY_SETS = f"""WITH {TABLE_EDGES},
both_ways AS (SELECT graph_id, u AS vertex, v AS other FROM table_edges
              UNION ALL SELECT graph_id, v, u FROM table_edges)
SELECT graph_id, vertex, list_sort(list(other)) AS neighbors FROM both_ways GROUP BY graph_id, vertex"""

ORDERED_WEDGES = f"""WITH {TABLE_EDGES}
SELECT a.graph_id, a.u, a.v, b.v AS w
FROM table_edges a JOIN table_edges b ON b.graph_id = a.graph_id AND b.u = a.v"""

TRIANGLE_COUNT_EXACT = f"""WITH {TABLE_EDGES},{_triangles("table_edges")}
SELECT g.graph_id, count(t.u) AS triangles
FROM graphs g LEFT JOIN tri t ON t.graph_id = g.graph_id
WHERE g.source = 'table' GROUP BY g.graph_id"""

TRIANGLE_COUNT_EXACT_TEXT = f"""WITH {CHECKED},{TEXT_LINES},{_triangles("text_edges")},
sizes AS (SELECT graph_id, count(*) AS edges FROM text_edges GROUP BY graph_id),
verts AS (SELECT graph_id, count(DISTINCT x) AS vertices
          FROM (SELECT graph_id, u AS x FROM text_edges UNION ALL SELECT graph_id, v FROM text_edges)
          GROUP BY graph_id),
counts AS (SELECT graph_id, count(*) AS triangles FROM tri GROUP BY graph_id)
SELECT g.graph_id, coalesce(s.edges, 0) AS edges, coalesce(vv.vertices, 0) AS vertices,
       coalesce(c.triangles, 0) AS triangles
FROM graphs g LEFT JOIN sizes s USING (graph_id) LEFT JOIN verts vv USING (graph_id)
LEFT JOIN counts c USING (graph_id)
WHERE g.source = 'text'"""

CLOSED_TRIANGLES = f"""WITH {TABLE_EDGES},{_triangles("table_edges")}
SELECT graph_id, u, v, w FROM tri"""

CLOSED_TRIANGLES_TEXT = f"""WITH {CHECKED},{TEXT_LINES},{_triangles("text_edges")}
SELECT graph_id, u, v, w FROM tri"""

_PER_VERTEX = f"""{TABLE_EDGES},{_triangles("table_edges")},
degs AS (SELECT graph_id, x AS vertex, count(*) AS degree
         FROM (SELECT graph_id, u AS x FROM table_edges UNION ALL SELECT graph_id, v FROM table_edges)
         GROUP BY graph_id, x),
tv AS (SELECT graph_id, x AS vertex, count(*) AS triangles
       FROM (SELECT graph_id, u AS x FROM tri UNION ALL SELECT graph_id, v FROM tri
             UNION ALL SELECT graph_id, w FROM tri)
       GROUP BY graph_id, x),
per_vertex AS (SELECT d.graph_id, d.vertex, d.degree, coalesce(t.triangles, 0) AS triangles
               FROM degs d LEFT JOIN tv t USING (graph_id, vertex))"""

TRIANGLES_PER_VERTEX = f"""WITH {_PER_VERTEX}
SELECT graph_id, vertex, triangles FROM per_vertex"""

LOCAL_CLUSTERING_COEFFICIENT = f"""WITH {_PER_VERTEX}
SELECT graph_id, vertex, degree, triangles,
       CASE WHEN degree > 1 THEN triangles / (degree * (degree - 1) / 2.0) END AS coefficient
FROM per_vertex"""

TRIANGLES_PER_EDGE = f"""WITH {TABLE_EDGES},{_triangles("table_edges")},
sides AS (SELECT graph_id, u, v FROM tri UNION ALL SELECT graph_id, u, w FROM tri
          UNION ALL SELECT graph_id, v, w FROM tri),
support AS (SELECT graph_id, u, v, count(*) AS triangles FROM sides GROUP BY graph_id, u, v)
SELECT e.graph_id, e.u, e.v, coalesce(s.triangles, 0) AS triangles
FROM table_edges e LEFT JOIN support s USING (graph_id, u, v)"""

_WEDGES = """
wedge_sums AS (
  SELECT graph_id, sum(d * (d - 1) // 2) AS wedges, sum(lo * hi) AS ordered_wedges
  FROM (SELECT graph_id, x, count(*) AS d, count(*) FILTER (WHERE side = 'hi') AS lo,
               count(*) FILTER (WHERE side = 'lo') AS hi
        FROM (SELECT graph_id, u AS x, 'lo' AS side FROM all_edges
              UNION ALL SELECT graph_id, v, 'hi' FROM all_edges)
        GROUP BY graph_id, x)
  GROUP BY graph_id
)"""

WEDGE_COUNT = f"""WITH {ALL_EDGES},{_WEDGES}
SELECT g.graph_id, CAST(coalesce(w.wedges, 0) AS BIGINT) AS wedges,
       CAST(coalesce(w.ordered_wedges, 0) AS BIGINT) AS ordered_wedges
FROM graphs g LEFT JOIN wedge_sums w USING (graph_id)"""

GLOBAL_CLUSTERING_COEFFICIENT = f"""WITH {ALL_EDGES},{_WEDGES},{_triangles("all_edges")},
counts AS (SELECT graph_id, count(*) AS triangles FROM tri GROUP BY graph_id)
SELECT g.graph_id, coalesce(c.triangles, 0) AS triangles, CAST(coalesce(w.wedges, 0) AS BIGINT) AS wedges,
       CASE WHEN coalesce(w.wedges, 0) > 0 THEN 3.0 * coalesce(c.triangles, 0) / w.wedges END AS transitivity
FROM graphs g LEFT JOIN counts c USING (graph_id) LEFT JOIN wedge_sums w USING (graph_id)"""

CONGRUENT_EDGE_COUNT = f"""WITH {ALL_EDGES},
congruent AS (SELECT * FROM all_edges WHERE ((u % 8191) + 8191) % 8191 = ((v % 8191) + 8191) % 8191),
{_triangles("congruent", "ctri")[1:]},
sizes AS (SELECT graph_id, count(*) AS congruent_edges FROM congruent GROUP BY graph_id),
counts AS (SELECT graph_id, count(*) AS congruent_triangles FROM ctri GROUP BY graph_id)
SELECT g.graph_id, coalesce(s.congruent_edges, 0) AS congruent_edges,
       coalesce(c.congruent_triangles, 0) AS congruent_triangles
FROM graphs g LEFT JOIN sizes s USING (graph_id) LEFT JOIN counts c USING (graph_id)"""

DEGREE_DISTRIBUTION = f"""WITH {TABLE_EDGES},
degs AS (SELECT graph_id, x, count(*) AS degree
         FROM (SELECT graph_id, u AS x FROM table_edges UNION ALL SELECT graph_id, v FROM table_edges)
         GROUP BY graph_id, x)
SELECT graph_id, degree, count(*) AS vertices FROM degs GROUP BY graph_id, degree"""

_TEXT_DEGREES = """
text_degs AS (
  SELECT graph_id, x AS vertex, count(*) AS degree
  FROM (SELECT graph_id, u AS x FROM text_edges UNION ALL SELECT graph_id, v FROM text_edges)
  GROUP BY graph_id, x
)"""

VERTEX_DEGREES = f"""WITH {CHECKED},{TEXT_LINES},{_TEXT_DEGREES},
raw AS (
  SELECT graph_id, x AS vertex, count(*) AS raw_lines
  FROM (SELECT graph_id, line_id, src AS x FROM text_lines WHERE reason IS NULL
        UNION SELECT graph_id, line_id, dst FROM text_lines WHERE reason IS NULL)
  GROUP BY graph_id, x
)
SELECT d.graph_id, d.vertex, d.degree, r.raw_lines FROM text_degs d JOIN raw r USING (graph_id, vertex)"""

HUB_VERTICES = f"""WITH {CHECKED},{TEXT_LINES},{_TEXT_DEGREES},
sizes AS (SELECT graph_id, count(*) AS m FROM text_edges GROUP BY graph_id),
ranked AS (SELECT graph_id, vertex, degree,
                  row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, vertex) AS rank
           FROM text_degs)
SELECT r.graph_id, CAST(r.rank AS INTEGER) AS rank, r.vertex, r.degree, r.degree / s.m AS share
FROM ranked r JOIN sizes s USING (graph_id) WHERE r.rank <= 10"""

GRAPH_SUMMARY = f"""WITH {TABLE_EDGES},
raw AS (
  SELECT graph_id, count(*) AS rows,
         count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_rows,
         count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst) AS self_loops
  FROM edge_pairs GROUP BY graph_id
),
proper AS (SELECT graph_id, src, dst FROM edge_pairs
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
dups AS (SELECT graph_id, count(*) - count(DISTINCT (src, dst)) AS duplicate_rows FROM proper GROUP BY graph_id),
rev AS (SELECT a.graph_id, count(*) AS reversed_pairs
        FROM (SELECT DISTINCT graph_id, src, dst FROM proper WHERE src < dst) a
        JOIN (SELECT DISTINCT graph_id, src, dst FROM proper WHERE src > dst) b
          ON b.graph_id = a.graph_id AND b.src = a.dst AND b.dst = a.src
        GROUP BY a.graph_id),
degs AS (SELECT graph_id, x, count(*) AS degree
         FROM (SELECT graph_id, u AS x FROM table_edges UNION ALL SELECT graph_id, v FROM table_edges)
         GROUP BY graph_id, x),
shape AS (SELECT graph_id, count(*) AS vertices, max(degree) AS max_degree FROM degs GROUP BY graph_id),
sizes AS (SELECT graph_id, count(*) AS canonical_edges FROM table_edges GROUP BY graph_id)
SELECT g.graph_id, coalesce(r.rows, 0) AS rows, coalesce(r.null_rows, 0) AS null_rows,
       coalesce(r.self_loops, 0) AS self_loops, coalesce(d.duplicate_rows, 0) AS duplicate_rows,
       coalesce(rv.reversed_pairs, 0) AS reversed_pairs, coalesce(s.canonical_edges, 0) AS canonical_edges,
       coalesce(sh.vertices, 0) AS vertices, coalesce(sh.max_degree, 0) AS max_degree
FROM graphs g LEFT JOIN raw r USING (graph_id) LEFT JOIN dups d USING (graph_id)
LEFT JOIN rev rv USING (graph_id) LEFT JOIN shape sh USING (graph_id) LEFT JOIN sizes s USING (graph_id)
WHERE g.source = 'table'"""

FILE_MANIFEST_CHECK = f"""WITH {CHECKED},
per_file AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines,
                    min(line_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_line
             FROM checked GROUP BY file_id),
ordered AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) AS k FROM edge_files)
SELECT o.file_id, o.graph_id, o.path, coalesce(p.lines, 0) AS lines,
       coalesce(p.lines, 0) - coalesce(p.bad_lines, 0) AS good_lines, coalesce(p.bad_lines, 0) AS bad_lines,
       CAST(p.first_bad_line AS INTEGER) AS first_bad_line, o.k > 1 AS redelivery,
       coalesce(p.bad_lines, 0) = 0 AS accepted
FROM ordered o LEFT JOIN per_file p USING (file_id)"""

EDGE_TEXT_INGEST = f"""WITH {CHECKED},{TEXT_LINES}
SELECT graph_id, u, v FROM text_edges"""

EDGE_STREAM_INGEST = f"""WITH {CHECKED},{TEXT_LINES},
arrivals AS (
  SELECT t.graph_id, least(t.src, t.dst) AS u, greatest(t.src, t.dst) AS v, t.file_id, f.landed_at
  FROM text_lines t JOIN edge_files f USING (file_id)
  WHERE t.reason IS NULL AND t.src <> t.dst
)
SELECT graph_id, u, v, first(file_id ORDER BY landed_at, file_id) AS first_file_id
FROM arrivals GROUP BY graph_id, u, v"""

EDGE_TABLE_MERGE = """SELECT graph_id, least(src, dst) AS u, greatest(src, dst) AS v,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM edge_pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
GROUP BY graph_id, least(src, dst), greatest(src, dst)"""

EDGE_LIST_SCAN = """SELECT f.graph_id, regexp_replace(l.value, '\\r\\z', '') AS value
FROM edge_lines l JOIN edge_files f USING (file_id)
JOIN graphs g ON g.graph_id = f.graph_id AND g.source = 'text'"""

EDGE_LIST_WRITE = f"""WITH {ALL_EDGES}
SELECT g.name AS dataset, CAST(e.u AS VARCHAR) || ',' || CAST(e.v AS VARCHAR) AS value
FROM all_edges e JOIN graphs g USING (graph_id)"""

COLORING_VALIDATION = """SELECT coloring_id,
       CASE WHEN NOT coalesce(colors BETWEEN 1 AND 8191, false) THEN 'bad_colors'
            WHEN NOT coalesce(a BETWEEN 1 AND 8190, false) THEN 'bad_a'
            WHEN NOT coalesce(b BETWEEN 0 AND 8190, false) THEN 'bad_b' END IS NULL AS valid,
       CASE WHEN NOT coalesce(colors BETWEEN 1 AND 8191, false) THEN 'bad_colors'
            WHEN NOT coalesce(a BETWEEN 1 AND 8190, false) THEN 'bad_a'
            WHEN NOT coalesce(b BETWEEN 0 AND 8190, false) THEN 'bad_b' END AS reason
FROM colorings"""

_GRID = r"""
normalized AS (
  SELECT config_id, lower(regexp_replace(method, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS method_norm,
         colors, repetitions, seed
  FROM trial_grid
),
checked_grid AS (
  SELECT *, CASE
      WHEN method_norm IS NULL OR method_norm NOT IN ('node_colors', 'partitions') THEN 'unknown_method'
      WHEN colors < 1 OR (colors > 8191 AND method_norm = 'node_colors') THEN 'bad_colors'
      WHEN repetitions < 1 THEN 'bad_repetitions' END AS reason
  FROM normalized
)"""

SWEEP_GRID_VALIDATION = f"""WITH {_GRID}
SELECT config_id, method_norm, colors, repetitions, reason IS NULL AS valid, reason FROM checked_grid"""

VERTEX_COLOR = f"""WITH {TABLE_EDGES},{VALID_COLORINGS},
verts AS (SELECT DISTINCT graph_id, x AS vertex
          FROM (SELECT graph_id, u AS x FROM table_edges UNION ALL SELECT graph_id, v FROM table_edges))
SELECT c.coloring_id, v.graph_id, v.vertex, CAST({_color("v.vertex", "c.colors", "c.a", "c.b")} AS INTEGER) AS color
FROM verts v CROSS JOIN valid_colorings c"""

MONOCHROMATIC_EDGES = f"""WITH {TABLE_EDGES},{VALID_COLORINGS}
SELECT c.coloring_id, e.graph_id, e.u, e.v, CAST({_color("e.u", "c.colors", "c.a", "c.b")} AS INTEGER) AS grp
FROM table_edges e CROSS JOIN valid_colorings c
WHERE {_color("e.u", "c.colors", "c.a", "c.b")} = {_color("e.v", "c.colors", "c.a", "c.b")}"""

_MONO_TRIANGLES = f"""{TABLE_EDGES},{VALID_COLORINGS},{_triangles("table_edges")},
mono_tri AS (
  SELECT c.coloring_id, t.graph_id, {_color("t.u", "c.colors", "c.a", "c.b")} AS grp
  FROM tri t CROSS JOIN valid_colorings c
  WHERE {_color("t.u", "c.colors", "c.a", "c.b")} = {_color("t.v", "c.colors", "c.a", "c.b")}
    AND {_color("t.u", "c.colors", "c.a", "c.b")} = {_color("t.w", "c.colors", "c.a", "c.b")}
),
explicit AS (
  SELECT c.coloring_id, g.graph_id, c.colors,
         (SELECT count(*) FROM mono_tri m WHERE m.coloring_id = c.coloring_id AND m.graph_id = g.graph_id)
           AS triangles_kept
  FROM valid_colorings c CROSS JOIN graphs g WHERE g.source = 'table'
)"""

TRIANGLES_PER_COLOR = f"""WITH {_MONO_TRIANGLES},
groups AS (SELECT DISTINCT c.coloring_id, e.graph_id, {_color("e.u", "c.colors", "c.a", "c.b")} AS grp
           FROM table_edges e CROSS JOIN valid_colorings c
           WHERE {_color("e.u", "c.colors", "c.a", "c.b")} = {_color("e.v", "c.colors", "c.a", "c.b")})
SELECT gr.coloring_id, gr.graph_id, CAST(gr.grp AS INTEGER) AS grp,
       (SELECT count(*) FROM mono_tri m WHERE m.coloring_id = gr.coloring_id AND m.graph_id = gr.graph_id
          AND m.grp = gr.grp) AS triangles
FROM groups gr"""

APPROX_TRIANGLES_NODE_COLORS_EXPLICIT = f"""WITH {_MONO_TRIANGLES}
SELECT coloring_id, graph_id, CAST(colors AS INTEGER) AS colors, triangles_kept,
       CAST(colors AS BIGINT) * colors * triangles_kept AS estimate
FROM explicit"""

TRIALS_MEDIAN = f"""WITH {_MONO_TRIANGLES}
SELECT graph_id, CAST(colors AS INTEGER) AS colors, count(*) AS trials,
       CAST(median(CAST(colors AS BIGINT) * colors * triangles_kept) AS DOUBLE) AS median
FROM explicit GROUP BY graph_id, colors"""

TRIALS_FLOOR_MEAN = f"""WITH {_MONO_TRIANGLES}
SELECT graph_id, CAST(colors AS INTEGER) AS colors, count(*) AS trials,
       CAST(sum(CAST(colors AS BIGINT) * colors * triangles_kept) // count(*) AS BIGINT) AS floor_mean
FROM explicit GROUP BY graph_id, colors"""

COLOR_CLASS_SIZES = f"""WITH {TABLE_EDGES},{VALID_COLORINGS},
verts AS (SELECT DISTINCT graph_id, x AS vertex
          FROM (SELECT graph_id, u AS x FROM table_edges UNION ALL SELECT graph_id, v FROM table_edges)),
vc AS (SELECT c.coloring_id, v.graph_id, {_color("v.vertex", "c.colors", "c.a", "c.b")} AS color, count(*) AS vertices
       FROM verts v CROSS JOIN valid_colorings c GROUP BY ALL),
ec AS (SELECT c.coloring_id, e.graph_id, {_color("e.u", "c.colors", "c.a", "c.b")} AS color, count(*) AS edges
       FROM table_edges e CROSS JOIN valid_colorings c
       WHERE {_color("e.u", "c.colors", "c.a", "c.b")} = {_color("e.v", "c.colors", "c.a", "c.b")}
       GROUP BY ALL)
SELECT vc.coloring_id, vc.graph_id, CAST(vc.color AS INTEGER) AS color, vc.vertices, coalesce(ec.edges, 0) AS edges
FROM vc LEFT JOIN ec USING (coloring_id, graph_id, color)"""


def _color_runs(edges: str, graphs: str, colors: int, repetitions: int, seed: int,
                name: str = "color_runs") -> str:
    """CTE ``name``: ``graph_id, run, a, b, estimate`` of node colouring; needs ``tri``."""
    c = str(colors)
    return f"""{_runs(repetitions, seed)},
{name} AS (
  SELECT g.graph_id, r.run, r.a, r.b,
         CAST({colors * colors} AS BIGINT) * (
           SELECT count(*) FROM tri t WHERE t.graph_id = g.graph_id
             AND {_color("t.u", c, "r.a", "r.b")} = {_color("t.v", c, "r.a", "r.b")}
             AND {_color("t.u", c, "r.a", "r.b")} = {_color("t.w", c, "r.a", "r.b")}) AS estimate
  FROM {graphs} g CROSS JOIN runs r
)"""


def _bucket(u: str, v: str, seed: str, run: str, colors: str) -> str:
    graph = u.split(".")[0] + ".graph_id"
    return f"({_hash(seed, run, graph, u, v)} % {colors})"


def _bucket_runs(graphs: str, colors: int, runs: str, seed: int, name: str = "bucket_runs") -> str:
    """CTE ``name``: ``graph_id, run, estimate`` of random edge buckets; needs ``tri``."""
    c, s = str(colors), str(seed)
    return f"""
{name} AS (
  SELECT g.graph_id, r.run,
         CAST({colors * colors} AS BIGINT) * (
           SELECT count(*) FROM tri t WHERE t.graph_id = g.graph_id
             AND {_bucket("t.u", "t.v", s, "r.run", c)} = {_bucket("t.v", "t.w", s, "r.run", c)}
             AND {_bucket("t.u", "t.v", s, "r.run", c)} = {_bucket("t.u", "t.w", s, "r.run", c)}) AS estimate
  FROM {graphs} g CROSS JOIN {runs} r
)"""


TABLE_GRAPHS = """
table_graphs AS (SELECT graph_id, name FROM graphs WHERE source = 'table')"""

TEXT_GRAPHS = """
text_graphs AS (SELECT graph_id, name FROM graphs WHERE source = 'text')"""

APPROX_TRIANGLES_NODE_COLORS = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},{_triangles("table_edges")},
{_color_runs("table_edges", "table_graphs", 4, 5, 42)[1:]}
SELECT graph_id, run, a, b, estimate FROM color_runs"""

APPROX_TRIANGLES_PARTITIONS = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},{_triangles("table_edges")},
runs AS (SELECT CAST(r AS INTEGER) AS run FROM range(5) t(r)),
{_bucket_runs("table_graphs", 4, "runs", 42)[1:]}
SELECT graph_id, run, estimate FROM bucket_runs"""

EDGE_RANDOM_BUCKETS = f"""WITH {TABLE_EDGES},
runs AS (SELECT CAST(r AS INTEGER) AS run FROM range(3) t(r))
SELECT r.run, e.graph_id, e.u, e.v, CAST({_bucket("e.u", "e.v", "42", "r.run", "4")} AS INTEGER) AS grp
FROM table_edges e CROSS JOIN runs r"""

TRIANGLES_PER_PARTITION = f"""WITH {TABLE_EDGES},{_triangles("table_edges")},
runs AS (SELECT CAST(r AS INTEGER) AS run FROM range(3) t(r)),
grps AS (SELECT CAST(k AS INTEGER) AS grp FROM range(4) t(k)),
present AS (SELECT DISTINCT graph_id FROM table_edges),
sizes AS (SELECT r.run, e.graph_id, {_bucket("e.u", "e.v", "42", "r.run", "4")} AS grp, count(*) AS edges
          FROM table_edges e CROSS JOIN runs r GROUP BY ALL),
kept AS (SELECT r.run, t.graph_id, {_bucket("t.u", "t.v", "42", "r.run", "4")} AS grp, count(*) AS triangles
         FROM tri t CROSS JOIN runs r
         WHERE {_bucket("t.u", "t.v", "42", "r.run", "4")} = {_bucket("t.v", "t.w", "42", "r.run", "4")}
           AND {_bucket("t.u", "t.v", "42", "r.run", "4")} = {_bucket("t.u", "t.w", "42", "r.run", "4")}
         GROUP BY ALL)
SELECT r.run, p.graph_id, g.grp, coalesce(s.edges, 0) AS edges, coalesce(k.triangles, 0) AS triangles
FROM present p CROSS JOIN runs r CROSS JOIN grps g
LEFT JOIN sizes s ON s.run = r.run AND s.graph_id = p.graph_id AND s.grp = g.grp
LEFT JOIN kept k ON k.run = r.run AND k.graph_id = p.graph_id AND k.grp = g.grp"""

SCALED_GROUP_SUM = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},{_triangles("table_edges")},
runs AS (SELECT CAST(r AS INTEGER) AS run FROM range(3) t(r)),
kept AS (SELECT r.run, t.graph_id, {_bucket("t.u", "t.v", "42", "r.run", "4")} AS grp, count(*) AS triangles
         FROM tri t CROSS JOIN runs r
         WHERE {_bucket("t.u", "t.v", "42", "r.run", "4")} = {_bucket("t.v", "t.w", "42", "r.run", "4")}
           AND {_bucket("t.u", "t.v", "42", "r.run", "4")} = {_bucket("t.u", "t.w", "42", "r.run", "4")}
         GROUP BY ALL)
SELECT g.graph_id, r.run, count(k.grp) AS groups_with_triangles,
       CAST(coalesce(sum(k.triangles), 0) AS BIGINT) AS triangles_kept,
       CAST(16 * coalesce(sum(k.triangles), 0) AS BIGINT) AS estimate
FROM table_graphs g CROSS JOIN runs r
LEFT JOIN kept k ON k.graph_id = g.graph_id AND k.run = r.run
GROUP BY g.graph_id, r.run"""

REPEATED_TRIALS = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},{_triangles("table_edges")},
{_color_runs("table_edges", "table_graphs", 4, 5, 42)[1:]},
bucket_run_ids AS (SELECT CAST(r AS INTEGER) AS run FROM range(5) t(r)),
{_bucket_runs("table_graphs", 4, "bucket_run_ids", 42)[1:]}
SELECT graph_id, 'node_colors' AS method, run, a, b, estimate // 16 AS triangles_kept, estimate
FROM color_runs
UNION ALL
SELECT graph_id, 'partitions', run, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), estimate // 16, estimate
FROM bucket_runs"""

_REPORT_ESTIMATES = f"""{_color_runs("edges", "report_graphs", 4, 5, 42)[1:]},
first_run AS (SELECT 0 AS run),
{_bucket_runs("report_graphs", 4, "first_run", 42)[1:]},
est AS (
  SELECT c.graph_id, CAST(median(c.estimate) AS DOUBLE) AS color_median,
         CAST(sum(c.estimate) // count(*) AS BIGINT) AS color_floor_mean,
         any_value(b.estimate) AS partition_estimate
  FROM color_runs c JOIN bucket_runs b USING (graph_id) GROUP BY c.graph_id
)"""

RUN_REPORT = f"""WITH {CHECKED},{TEXT_LINES},{TEXT_GRAPHS},
report_graphs AS (SELECT graph_id FROM text_graphs),
{_triangles("text_edges")[1:]},
{_REPORT_ESTIMATES},
counts AS (SELECT graph_id, count(*) FILTER (WHERE reason IS NULL) AS edges,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
           FROM text_lines GROUP BY graph_id)
SELECT g.graph_id, g.name AS dataset, coalesce(c.edges, 0) AS edges, coalesce(c.bad_lines, 0) AS bad_lines,
       4 AS colors, 5 AS repetitions, e.color_median, e.color_floor_mean, e.partition_estimate
FROM text_graphs g LEFT JOIN counts c USING (graph_id) LEFT JOIN est e USING (graph_id)"""

RUN_REPORT_TABLE = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},
report_graphs AS (SELECT graph_id FROM table_graphs),
{_triangles("table_edges")[1:]},
{_REPORT_ESTIMATES},
counts AS (SELECT graph_id, count(*) AS edges FROM edge_pairs GROUP BY graph_id)
SELECT g.graph_id, g.name AS dataset, coalesce(c.edges, 0) AS edges,
       4 AS colors, 5 AS repetitions, e.color_median, e.color_floor_mean, e.partition_estimate
FROM table_graphs g LEFT JOIN counts c USING (graph_id) LEFT JOIN est e USING (graph_id)"""


def _grid_estimates(graphs: str) -> str:
    """CTE ``grid_estimates``: ``config, method, graph_id, run, estimate``; needs ``tri``, ``cells``."""
    cell_runs = f"""
cell_runs AS (
  SELECT c.*, CAST(r.r AS INTEGER) AS run,
         1 + {_hash("c.seed", "r.r", "1")} % 8190 AS a, {_hash("c.seed", "r.r", "2")} % 8191 AS b
  FROM cells c CROSS JOIN range(c.repetitions) r(r)
)"""
    return f"""{cell_runs},
grid_estimates AS (
  SELECT cr.config, cr.method, cr.colors, cr.repetitions, g.graph_id, cr.run,
         CAST(cr.colors AS BIGINT) * cr.colors * (
           SELECT count(*) FROM tri t WHERE t.graph_id = g.graph_id AND CASE cr.method
             WHEN 'node_colors' THEN
               {_color("t.u", "cr.colors", "cr.a", "cr.b")} = {_color("t.v", "cr.colors", "cr.a", "cr.b")}
               AND {_color("t.u", "cr.colors", "cr.a", "cr.b")} = {_color("t.w", "cr.colors", "cr.a", "cr.b")}
             ELSE
               {_bucket("t.u", "t.v", "cr.seed", "cr.run", "cr.colors")} = {_bucket("t.v", "t.w", "cr.seed", "cr.run", "cr.colors")}
               AND {_bucket("t.u", "t.v", "cr.seed", "cr.run", "cr.colors")} = {_bucket("t.u", "t.w", "cr.seed", "cr.run", "cr.colors")}
             END) AS estimate
  FROM cell_runs cr CROSS JOIN {graphs} g
)"""


ESTIMATOR_SWEEP = f"""WITH {CHECKED},{TEXT_LINES},{TEXT_GRAPHS},
{_triangles("text_edges")[1:]},
cells AS (
  SELECT m.method, s.config, s.colors, s.repetitions, CAST(42 + 1000003 * s.colors + 1009 * s.repetitions AS BIGINT) AS seed
  FROM (VALUES ('node_colors'), ('partitions')) m(method)
  CROSS JOIN (VALUES ('c1r1', 1, 1), ('c2r5', 2, 5), ('c4r5', 4, 5), ('c8r5', 8, 5)) s(config, colors, repetitions)
),
{_grid_estimates("text_graphs")},
cell_means AS (SELECT graph_id, method, config, CAST(sum(estimate) // count(*) AS BIGINT) AS floor_mean
               FROM grid_estimates GROUP BY ALL)
SELECT graph_id, method,
       max(floor_mean) FILTER (WHERE config = 'c1r1') AS c1r1,
       max(floor_mean) FILTER (WHERE config = 'c2r5') AS c2r5,
       max(floor_mean) FILTER (WHERE config = 'c4r5') AS c4r5,
       max(floor_mean) FILTER (WHERE config = 'c8r5') AS c8r5
FROM cell_means GROUP BY graph_id, method"""

ESTIMATOR_GRID_RUNS = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},{_GRID},
{_triangles("table_edges")[1:]},
cells AS (
  SELECT config_id AS config, method_norm AS method, colors, repetitions, coalesce(seed, config_id) AS seed
  FROM checked_grid WHERE reason IS NULL
),
{_grid_estimates("table_graphs")}
SELECT config AS config_id, graph_id, method, CAST(colors AS INTEGER) AS colors,
       CAST(repetitions AS INTEGER) AS repetitions, CAST(median(estimate) AS DOUBLE) AS median,
       CAST(sum(estimate) // count(*) AS BIGINT) AS floor_mean
FROM grid_estimates GROUP BY ALL"""

ESTIMATOR_ERROR_REPORT = f"""WITH {TABLE_EDGES},{TABLE_GRAPHS},
{_triangles("table_edges")[1:]},
cells AS (
  SELECT m.method, CAST(c.colors AS VARCHAR) AS config, c.colors, 5 AS repetitions, CAST(42 AS BIGINT) AS seed
  FROM (VALUES ('node_colors'), ('partitions')) m(method) CROSS JOIN (VALUES (1), (2), (4), (8)) c(colors)
),
{_grid_estimates("table_graphs")},
exact AS (SELECT graph_id, count(*) AS exact FROM tri GROUP BY graph_id),
medians AS (SELECT graph_id, method, colors, CAST(median(estimate) AS DOUBLE) AS median_estimate
            FROM grid_estimates GROUP BY ALL)
SELECT m.graph_id, m.method, CAST(m.colors AS INTEGER) AS colors, e.exact, m.median_estimate,
       (m.median_estimate - e.exact) / e.exact AS rel_error
FROM medians m JOIN exact e USING (graph_id) WHERE e.exact > 0"""

EDGE_COUNT_STREAM = EDGE_COUNT_TEXT

TRIANGLE_COUNT_STREAM = f"""WITH {CHECKED},{TEXT_LINES},{_triangles("text_edges")},
sizes AS (SELECT graph_id, count(*) AS edges FROM text_edges GROUP BY graph_id),
counts AS (SELECT graph_id, count(*) AS triangles FROM tri GROUP BY graph_id)
SELECT g.graph_id, coalesce(s.edges, 0) AS edges, coalesce(c.triangles, 0) AS triangles
FROM graphs g LEFT JOIN sizes s USING (graph_id) LEFT JOIN counts c USING (graph_id)
WHERE g.source = 'text'"""

EDGE_PAIRS_STREAM_MERGE = EDGE_TABLE_MERGE

APPROX_TRIANGLES_STREAM_COLORS = f"""WITH {TABLE_EDGES},{_triangles("table_edges")},
chosen AS (
  SELECT coloring_id, colors, a, b FROM colorings
  WHERE colors BETWEEN 2 AND 8191 AND a BETWEEN 1 AND 8190 AND b BETWEEN 0 AND 8190
  ORDER BY coloring_id LIMIT 1
),
present AS (SELECT DISTINCT graph_id FROM edge_pairs),
kept AS (
  SELECT p.graph_id, c.colors, (
    SELECT count(*) FROM tri t WHERE t.graph_id = p.graph_id
      AND {_color("t.u", "c.colors", "c.a", "c.b")} = {_color("t.v", "c.colors", "c.a", "c.b")}
      AND {_color("t.u", "c.colors", "c.a", "c.b")} = {_color("t.w", "c.colors", "c.a", "c.b")}) AS triangles_kept
  FROM present p CROSS JOIN chosen c
)
SELECT graph_id, triangles_kept, CAST(colors AS BIGINT) * colors * triangles_kept AS estimate FROM kept"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "edge_parse": EDGE_PARSE,
        "edge_parse_ignore_extra": EDGE_PARSE_IGNORE_EXTRA,
        "edge_line_validation": EDGE_LINE_VALIDATION,
        "edge_canonicalize": EDGE_CANONICALIZE,
        "edge_count": EDGE_COUNT,
        "edge_count_text": EDGE_COUNT_TEXT,
        "adjacency_sets": ADJACENCY_SETS,
        "ordered_wedges": ORDERED_WEDGES,
        "triangle_count_exact": TRIANGLE_COUNT_EXACT,
        "triangle_count_exact_text": TRIANGLE_COUNT_EXACT_TEXT,
        "closed_triangles": CLOSED_TRIANGLES,
        "closed_triangles_text": CLOSED_TRIANGLES_TEXT,
        "triangles_per_vertex": TRIANGLES_PER_VERTEX,
        "triangles_per_edge": TRIANGLES_PER_EDGE,
        "local_clustering_coefficient": LOCAL_CLUSTERING_COEFFICIENT,
        "wedge_count": WEDGE_COUNT,
        "global_clustering_coefficient": GLOBAL_CLUSTERING_COEFFICIENT,
        "congruent_edge_count": CONGRUENT_EDGE_COUNT,
        "degree_distribution": DEGREE_DISTRIBUTION,
        "vertex_degrees": VERTEX_DEGREES,
        "hub_vertices": HUB_VERTICES,
        "graph_summary": GRAPH_SUMMARY,
        "file_manifest_check": FILE_MANIFEST_CHECK,
        "edge_text_ingest": EDGE_TEXT_INGEST,
        "edge_stream_ingest": EDGE_STREAM_INGEST,
        "edge_table_merge": EDGE_TABLE_MERGE,
        "edge_list_scan": EDGE_LIST_SCAN,
        "edge_list_write": EDGE_LIST_WRITE,
        "coloring_validation": COLORING_VALIDATION,
        "sweep_grid_validation": SWEEP_GRID_VALIDATION,
        "vertex_color": VERTEX_COLOR,
        "monochromatic_edges": MONOCHROMATIC_EDGES,
        "triangles_per_color": TRIANGLES_PER_COLOR,
        "approx_triangles_node_colors_explicit": APPROX_TRIANGLES_NODE_COLORS_EXPLICIT,
        "trials_median": TRIALS_MEDIAN,
        "trials_floor_mean": TRIALS_FLOOR_MEAN,
        "color_class_sizes": COLOR_CLASS_SIZES,
        "approx_triangles_node_colors": APPROX_TRIANGLES_NODE_COLORS,
        "approx_triangles_partitions": APPROX_TRIANGLES_PARTITIONS,
        "edge_random_buckets": EDGE_RANDOM_BUCKETS,
        "triangles_per_partition": TRIANGLES_PER_PARTITION,
        "scaled_group_sum": SCALED_GROUP_SUM,
        "repeated_trials": REPEATED_TRIALS,
        "run_report": RUN_REPORT,
        "run_report_table": RUN_REPORT_TABLE,
        "estimator_sweep": ESTIMATOR_SWEEP,
        "estimator_grid_runs": ESTIMATOR_GRID_RUNS,
        "estimator_error_report": ESTIMATOR_ERROR_REPORT,
        "edge_count_stream": EDGE_COUNT_STREAM,
        "triangle_count_stream": TRIANGLE_COUNT_STREAM,
        "edge_pairs_stream_merge": EDGE_PAIRS_STREAM_MERGE,
        "approx_triangles_stream_colors": APPROX_TRIANGLES_STREAM_COLORS,
    }
