"""Exact nearest-neighbour search across groups, without a search radius.

Runs a branch-and-bound search for all points at once over a hierarchical grid, with one join per level. A sample
point from each box gives an upper bound on the nearest distance, and the box's edges give a lower bound for all
points inside it. Boxes are pruned if they cannot improve the upper bound or contain only the query point's own
group. Each point is therefore compared with a few boxes per level, regardless of point density.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.geo import haversine_metres
from wellspark.operators.years import union_all
from wellspark.workspace import materialize, scratch_tables

# The initial box size in degrees, and the number of subdivisions per axis at each level. Powers of two
# make the boxes nest exactly.
ROOT_BOX_DEGREES = 16
SPLITS_PER_AXIS = 4

LOCATION_COLUMNS = ["lat", "long", "group"]


def find_nearest_in_other_group(points: DataFrame) -> DataFrame:
    """Find each point's nearest neighbour in a different group.

    Takes ``(id, lat, long, group)`` and returns ``(id, nearest_id, metres)``. The last two are null if there is no
    other group. The input is read twice, so pass a materialized DataFrame.
    """
    with scratch_tables(points.sparkSession, "nearest") as checkpoint:
        locations = checkpoint(
            points.groupBy(*LOCATION_COLUMNS).agg(F.min("id").alias("id"))
        )
        frontier = locations.select(
            F.struct(*LOCATION_COLUMNS).alias("origin"),
            _box_index(0).alias("box"),
            F.lit(None).alias("bound"),
        )
        candidates = []
        for level in count(1):
            evaluated = checkpoint(_expand_and_prune_boxes(frontier, locations, level))
            candidates.append(
                evaluated.select(
                    "origin", F.struct("metres", "nearest_id").alias("best")
                )
            )
            frontier = evaluated.filter("is_open").select("origin", "box", "bound")
            if frontier.isEmpty():
                break
        nearest = (
            union_all(candidates)
            .groupBy("origin")
            .agg(F.min("best").alias("best"))
            .select("origin.*", "best.*")
        )
        return points.join(
            materialize(nearest, "nearest"), LOCATION_COLUMNS, "left"
        ).select("id", "nearest_id", "metres")


def _box_index(level: int) -> Column:
    """Return the grid row and column of a location's box. Level 0 is a single box containing all points."""
    scale = float(SPLITS_PER_AXIS**level / ROOT_BOX_DEGREES if level else 0)
    return F.struct(
        F.floor(F.col("lat") * scale).alias("row"),
        F.floor(F.col("long") * scale).alias("column"),
    )


def _expand_and_prune_boxes(
    frontier: DataFrame, locations: DataFrame, level: int
) -> DataFrame:
    """Expand each origin's boxes into child boxes, keeping those that set its ``bound`` or could improve it."""
    point = F.struct("group", "id", "lat", "long")
    child_boxes = (
        locations.withColumn("box", _box_index(level - 1))
        .join(frontier.select("box").distinct(), "box", "left_semi")
        .groupBy("box", _box_index(level).alias("part"))
        .agg(
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
            F.min("long").alias("west"),
            F.max("long").alias("east"),
            F.min(point).alias("first"),
            F.max(point).alias("last"),
        )
    )
    origin = F.col("origin")
    # If a child box contains any group other than the origin's, its minimum or maximum group must be one of them.
    sample = F.when(F.col("first.group") != origin.group, F.col("first")).otherwise(
        F.col("last")
    )
    sample_distance = haversine_metres(
        sample.lat - origin.lat, sample.long - origin.long, origin.lat, sample.lat
    )
    # Meridians converge towards the poles, so the edge further from the equator gives the lower bound.
    lower_bound = haversine_metres(
        F.expr("greatest(south - origin.lat, origin.lat - north, 0)"),
        F.expr("greatest(west - origin.long, origin.long - east, 0)"),
        origin.lat,
        F.expr("greatest(north, -south)"),
    )
    return (
        frontier.join(child_boxes, "box")
        .filter(sample.group != origin.group)
        .select(
            "origin",
            F.col("part").alias("box"),
            sample.id.alias("nearest_id"),
            sample_distance.alias("metres"),
            F.when(F.expr("south < north OR west < east"), lower_bound).alias(
                "at_least"
            ),
            "bound",
        )
        .filter("bound IS NULL OR least(metres, at_least) < bound")
        .withColumn(
            "bound",
            F.least("bound", F.min("metres").over(Window.partitionBy("origin"))),
        )
        .withColumn("is_open", F.col("at_least") < F.col("bound"))
        .filter("is_open OR metres = bound")
    )
