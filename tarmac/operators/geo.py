"""Time-zone assignment by point-in-polygon over a zone table.

Zones are closed rings of (lon, lat) vertices. Each zone's bounding box is
spread over a coarse grid of cells and points are keyed by their cell, so
candidate (point, zone) pairs come from an equi-join, never a cross
product. The exact even-odd test then joins each candidate with the zone's
edges in the point's latitude band and counts crossings with plain,
code-generated column arithmetic. Distinct points are resolved once and
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.lookup import bounded_broadcast

#: Grid cell size in degrees for the candidate join.
CELL_DEGREES = 2.0

def zone_edges(zones: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """One row per (zone, edge, latitude band the edge spans).

    Edge i joins vertex i to vertex i + 1, the last joining the first. A
    horizontal ray from a point only meets edges whose latitude range holds
    the point, so banding the edges lets each point see only the edges of
    its own band.
    """
    v = zones.select("zone", F.posexplode("ring").alias("_i", "_v"), F.size("ring").alias("_n"), "ring")
    nxt = F.element_at(F.col("ring"), ((F.col("_i") + 1) % F.col("_n")) + 1)
    e = v.select("zone", F.col("_v.lon").alias("x1"), F.col("_v.lat").alias("y1"),
                 nxt["lon"].alias("x2"), nxt["lat"].alias("y2"))
    band = F.sequence(F.floor(F.least("y1", "y2") / cell), F.floor(F.greatest("y1", "y2") / cell))
    return e.withColumn("_cy", F.explode(band))


def edge_tests() -> dict[str, Column]:
    """Per (point, edge) row: does a ray toward +lon cross the edge, and is the point on it.

    Edges count as inside: a point on an edge (zero cross product within the
    edge's box) belongs to the zone; otherwise an odd number of crossings does.
    """
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    spans = (y1 > py) != (y2 > py)
    crosses = spans & (px < x1 + F.try_divide((x2 - x1) * (py - y1), y2 - y1))
    on_edge = (((x2 - x1) * (py - y1) == (y2 - y1) * (px - x1))
               & px.between(F.least(x1, x2), F.greatest(x1, x2))
               & py.between(F.least(y1, y2), F.greatest(y1, y2)))
    return {"_cross": F.when(crosses, 1).otherwise(0), "_on_edge": on_edge}


def zone_cells(zones: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Zones with their bounding box, one row per grid cell the box touches."""
    lons, lats = F.col("ring.lon"), F.col("ring.lat")
    boxed = zones.select("zone",
                         F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
                         F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"))
    return (boxed
            .withColumn("_cx", F.explode(F.sequence(F.floor(F.col("min_lon") / cell), F.floor(F.col("max_lon") / cell))))
            .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("min_lat") / cell), F.floor(F.col("max_lat") / cell)))))


def zone_index(zones: DataFrame, cell: float = CELL_DEGREES) -> tuple[DataFrame, DataFrame]:
    """The zone grid cells and banded edges, each marked for broadcast once its size is checked.

    Build it once per job and pass it to every lookup of that job.
    """
    return bounded_broadcast(zone_cells(zones, cell)), bounded_broadcast(zone_edges(zones, cell))


def locate_points(points: DataFrame, zones: DataFrame, cell: float = CELL_DEGREES,
                  index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """For distinct (_px, _py) points, the zone containing each; absent if none.

    Several containing zones (a point on a shared edge) resolve to the
    smallest zone name, so each point gets exactly one zone. ``index`` may
    pass in an already checked :func:`zone_index`.
    """
    cells, edges = index if index is not None else zone_index(zones, cell)
    keyed = points.withColumns({"_cx": F.floor(F.col("_px") / cell), "_cy": F.floor(F.col("_py") / cell)})
    cand = keyed.join(cells, ["_cx", "_cy"])
    cand = cand.where(F.col("_px").between(F.col("min_lon"), F.col("max_lon"))
                      & F.col("_py").between(F.col("min_lat"), F.col("max_lat")))
    cand = cand.select("_px", "_py", "_cy", "zone")
    tested = cand.join(edges, ["zone", "_cy"]).withColumns(edge_tests())
    per_zone = tested.groupBy("_px", "_py", "zone").agg(F.sum("_cross").alias("_crossings"),
                                                       F.max("_on_edge").alias("_on"))
    inside = per_zone.where(F.col("_on") | (F.col("_crossings") % 2 == 1))
    return inside.groupBy("_px", "_py").agg(F.min("zone").alias("zone"))


def assign_timezone(df: DataFrame, lon: Column, lat: Column, zones: DataFrame, out: str = "zone",
                    cell: float = CELL_DEGREES, index: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Add ``out``: the IANA zone of each row's coordinates; NULL in, NULL out.

    Coordinates repeat heavily (one station or airport, many rows), so only
    distinct points are tested. The point-to-zone table is joined back
    without a hint: its size is only known at run time, so AQE broadcasts it
    when its measured size is under the adaptive threshold (which also keeps
    a hot coordinate out of a shuffle) and otherwise keeps a sort-merge join
    whose skewed partitions it splits.
    """
    with_pt = df.withColumns({"_px": lon, "_py": lat})
    points = with_pt.select("_px", "_py").where(F.col("_px").isNotNull() & F.col("_py").isNotNull()).distinct()
    located = locate_points(points, zones, cell, index).withColumnRenamed("zone", out)
    return with_pt.join(located, ["_px", "_py"], "left").drop("_px", "_py")
