"""Single-linkage clustering of points within a distance threshold, without comparing all pairs.

The plane is divided into cells small enough that all points in a cell are within the threshold of each other, as
in grid-based DBSCAN (Gan and Tao, 2015). Two nearby cells are linked if any pair of their points is within the
threshold. One sample point per cell often confirms a link, and their bounding boxes often rule it out. Only
unresolved pairs are subdivided and re-evaluated, so a dense cell costs an aggregation instead of a quadratic join.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.geo import (
    EARTH_RADIUS_METRES,
    LATITUDE_RANGE,
    haversine_metres,
)
from wellspark.operators.graph import connected_components
from wellspark.operators.years import union_all
from wellspark.workspace import materialize

# Cell side as a fraction of the distance threshold: just under 1/sqrt(2), so the diagonal is within the threshold.
CELL_SIDE = 0.7
# Each refinement halves both sides of a box this many times.
HALVINGS = 3
# Cell id = row * ROW_STRIDE + column.
ROW_STRIDE = 1 << 32


@dataclass(frozen=True)
class _Grid:
    metres: float

    @property
    def lat_step(self) -> float:
        return math.degrees(CELL_SIDE * self.metres / EARTH_RADIUS_METRES)

    @property
    def long_step(self) -> float:
        return self.lat_step / math.cos(math.radians(min(LATITUDE_RANGE)))

    def box(self, level: int) -> Column:
        """Return the row and column of a point's box. Level 0 is the cell; power-of-two scales nest exactly."""
        scale = float(1 << (HALVINGS * level))
        return F.struct(
            F.floor(F.col("lat") / self.lat_step * scale).alias("row"),
            F.floor(F.col("long") / self.long_step * scale).alias("column"),
        )

    def cell(self) -> Column:
        """Return the id of a point's cell."""
        box = self.box(level=0)
        return box["row"] * ROW_STRIDE + box["column"]

    def neighbour_offsets(self) -> list[int]:
        """Return id offsets of the cells that may contain a point within the threshold, counting each pair once."""
        cos_south, cos_north = (math.cos(math.radians(lat)) for lat in LATITUDE_RANGE)
        row_radius = math.ceil(1 / CELL_SIDE)
        col_radius = math.ceil(cos_south / cos_north / CELL_SIDE)
        offsets = (
            r * ROW_STRIDE + c
            for r in range(row_radius + 1)
            for c in range(-col_radius, col_radius + 1)
        )
        return [offset for offset in offsets if offset > 0]


def with_proximity_cluster(points: DataFrame, threshold_metres: float) -> DataFrame:
    """Add a numeric ``cluster`` id shared by points connected by great-circle hops of at most ``threshold_metres``.

    ``lat`` must lie within ``LATITUDE_RANGE``. The input is read several times, so pass a materialized DataFrame.
    """
    grid = _Grid(threshold_metres)
    indexed_points = points.withColumn("cell", grid.cell())
    components = connected_components(
        _find_linked_cells(indexed_points.select("cell", "lat", "long"), grid)
    )
    return indexed_points.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    ).select(*points.columns, F.coalesce("component", "cell").alias("cluster"))


def _find_linked_cells(points: DataFrame, grid: _Grid) -> DataFrame:
    """Return the cell pairs ``(a, b)`` that have a pair of points within the distance threshold."""
    cells = _build_bounding_boxes(points, grid, level=0, parent=F.col("cell"))
    candidates = (
        cells.toDF("a", "box_a")
        .withColumn("offset", F.explode(F.lit(grid.neighbour_offsets())))
        .withColumn("b", F.col("a") + F.col("offset"))
        .join(cells.toDF("b", "box_b"), "b")
    )
    edges = []
    for level in count(1):
        evaluated = materialize(
            _evaluate_candidate_pairs(candidates, grid.metres), "box-pairs"
        )
        edges.append(evaluated.filter("linked").select("a", "b"))
        unresolved = evaluated.filter(~F.col("linked")).join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        candidates = _refine_box_pairs(unresolved, points, grid, level)
    return union_all(edges)


def _build_bounding_boxes(
    points: DataFrame, grid: _Grid, level: int, parent: Column
) -> DataFrame:
    """Return ``(parent, box)`` per non-empty box, with its id, bounds and the longitude of a southernmost point."""
    return (
        points.groupBy(parent.alias("parent"), grid.box(level).alias("id"))
        .agg(
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
            F.min("long").alias("west"),
            F.max("long").alias("east"),
            F.min_by("long", "lat").alias("south_long"),
        )
        .withColumn("has_extent", F.expr("south < north OR west < east"))
        .selectExpr(
            "parent",
            "struct(id, south, north, west, east, south_long, has_extent) AS box",
        )
    )


def _evaluate_candidate_pairs(
    candidates: DataFrame, threshold_metres: float
) -> DataFrame:
    """Return one row per cell pair confirmed as ``linked``, and one per unresolved box pair."""
    sample_distance = haversine_metres(
        F.expr("box_a.south - box_b.south"),
        F.expr("box_a.south_long - box_b.south_long"),
        F.col("box_a.south"),
        F.col("box_b.south"),
    )
    # Meridians converge northwards, so the northern edges give the lower bound.
    lower_bound = haversine_metres(
        F.expr("greatest(box_a.south - box_b.north, box_b.south - box_a.north, 0)"),
        F.expr("greatest(box_a.west - box_b.east, box_b.west - box_a.east, 0)"),
        F.col("box_a.north"),
        F.col("box_b.north"),
    )
    has_other_points = F.expr("box_a.has_extent OR box_b.has_extent")
    is_linked = F.col("linked")
    return (
        candidates.withColumn("linked", sample_distance <= threshold_metres)
        .filter(is_linked | (has_other_points & (lower_bound <= threshold_metres)))
        .selectExpr(
            "a",
            "b",
            "linked",
            "if(linked, NULL, box_a.id) AS id_a",
            "if(linked, NULL, box_b.id) AS id_b",
        )
        .distinct()
    )


def _refine_box_pairs(
    pairs: DataFrame, points: DataFrame, grid: _Grid, level: int
) -> DataFrame:
    """Replace both boxes of each pair with their non-empty child boxes, at most 64 each."""
    parent_boxes = pairs.select(F.explode(F.array("id_a", "id_b")).alias("parent"))
    contained_points = points.withColumn("parent", grid.box(level - 1)).join(
        parent_boxes, "parent", "left_semi"
    )
    child_boxes = _build_bounding_boxes(
        contained_points, grid, level, parent=F.col("parent")
    )
    return pairs.join(child_boxes.toDF("id_a", "box_a"), "id_a").join(
        child_boxes.toDF("id_b", "box_b"), "id_b"
    )
