"""Surface sites, inferred from the data because facility numbers change over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.geo import has_valid_coordinates
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.operators.graph import connected_components
from wellspark.operators.joins import prepare_for_skew_join
from wellspark.operators.nearest import find_nearest_in_other_group
from wellspark.operators.proximity import with_proximity_cluster
from wellspark.operators.years import union_all
from wellspark.plans.directory import well_directory
from wellspark.workspace import materialize


def facility_identity(completions: DataFrame) -> DataFrame:
    """Resolve each facility number to a site. Facility numbers that ever shared a well belong to the same site."""
    facility_wells = completions.filter(F.col("facility_num").isNotNull()).select(
        "facility_num", "api_num"
    )
    facility_wells = materialize(facility_wells.distinct(), "listings")
    # Linking each of a well's facility numbers to the smallest gives the same components as linking all pairs.
    anchors = (
        filter_identified_wells(facility_wells)
        .groupBy("api_num")
        .agg(F.min("facility_num").alias("anchor"))
    )
    edges = (
        facility_wells.join(materialize(anchors, "anchors"), "api_num", "left")
        .groupBy(
            F.col("facility_num").alias("a"),
            F.coalesce("anchor", "facility_num").alias("b"),
        )
        .agg(
            F.count_if(F.col("anchor") == F.col("facility_num")).alias("anchored_wells")
        )
    )
    edges = materialize(edges, "facility-links")
    facilities = (
        edges.groupBy(F.col("a").alias("node"))
        .agg(F.sum("anchored_wells").alias("anchored_wells"))
        .join(connected_components(edges.select("a", "b")), "node")
    )
    facilities = materialize(
        facilities.withColumnRenamed("node", "facility_num"), "facilities"
    )
    sites = facilities.groupBy("component").agg(
        F.min("facility_num").alias("site_id"),
        F.count("*").alias("site_numbers"),
        F.sum("anchored_wells").alias("site_wells"),
    )
    return facilities.join(prepare_for_skew_join(sites), "component").drop(
        "component", "anchored_wells"
    )


def well_pad_clusters(completions: DataFrame, max_distance_m: float = 50) -> DataFrame:
    """Cluster wells into pads by single linkage within ``max_distance_m``. Wells with no valid location get nulls."""
    unlocated_wells, clustered_wells = _cluster_wells(completions, max_distance_m)
    pads = clustered_wells.groupBy("cluster").agg(
        F.min("api_num").alias("pad_id"), F.count("*").alias("pad_wells")
    )
    well_pads = clustered_wells.join(prepare_for_skew_join(pads), "cluster").select(
        "api_num", "pad_id", "pad_wells"
    )
    return union_all([well_pads, unlocated_wells])


def nearest_offset_well(
    completions: DataFrame, pad_distance_m: float = 50
) -> DataFrame:
    """Find each well's nearest neighbour on another pad and the distance to it, with no limit on search radius.

    Both are null if the well has no valid location or there is no other pad.
    """
    unlocated_wells, clustered_wells = _cluster_wells(completions, pad_distance_m)
    nearest = find_nearest_in_other_group(
        clustered_wells.withColumnsRenamed({"api_num": "id", "cluster": "group"})
    )
    return union_all(
        [nearest.toDF("api_num", "offset_api_num", "distance_m"), unlocated_wells]
    )


def _cluster_wells(
    completions: DataFrame, max_distance_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of wells with no valid location, and the remaining wells with coordinates and ``cluster``."""
    wells = well_directory(completions, ["lat", "long"]).select(
        "api_num", "lat", "long"
    )
    wells = materialize(wells, "well-locations")
    has_location = has_valid_coordinates(F.col("lat"), F.col("long"))
    clustered_wells = materialize(
        with_proximity_cluster(wells.filter(has_location), max_distance_m),
        "pad-members",
    )
    return wells.filter(~has_location).select("api_num"), clustered_wells
