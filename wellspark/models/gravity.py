"""Impute oil gravity from peer wells, since many filings do not report it.

Gravity correlates with gas-oil ratio, more strongly with formation, and with location within a formation. The
estimate uses hierarchical shrinkage: it starts at the global mean and is updated towards each peer group's mean in
turn, with larger groups given more weight.

Averages use relative density rather than degrees API, as in oil blending. Density stays positive however high a
misreported gravity is, so outliers do not need to be clipped or dropped.

Estimates are leave-one-out: a well's own measurements are subtracted from each group's totals. This allows each
estimate to be evaluated against the well's measurement while sharing one aggregation across all wells. Totals are
fixed-point integers, so the subtraction is exact.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numeric import is_positive, log_volume
from wellspark.functions.text import normalize_label
from wellspark.operators.cleaning import filter_identified_wells, with_api_number
from wellspark.workspace import materialize, run_concurrently

PEER_GROUPS = (("ratio_class",), ("formation",), ("formation", "county"))

# Weight of the prior (the previous level's estimate), as a pseudo-count of wells.
PRIOR_WELLS = 2
# Degrees API are defined as API_SCALE / relative density - API_OFFSET.
API_SCALE, API_OFFSET = 141.5, 131.5
DENSITY_SCALE = 1e9


def impute_oil_gravity(production_df: DataFrame) -> DataFrame:
    """Return the measured and estimated gravity for each well and formation that has produced oil."""
    zones_df = materialize(_aggregate_oil_zones(production_df), "oil-zones")
    density = _density_units(F.col("measured_gravity"))
    zones_df = zones_df.withColumns(
        {"units": F.coalesce(density, F.lit(0)), "n": density.isNotNull().cast("int")}
    )

    well_totals = {
        f"own_{name}_{level}": F.sum(name).over(Window.partitionBy("api_num", *keys))
        for level, keys in enumerate(((), *PEER_GROUPS))
        for name in ("units", "n")
    }
    global_totals = zones_df.agg(
        F.struct(F.sum("units").alias("units"), F.sum("n").alias("n"))
    ).scalar()
    estimates_df = zones_df.withColumns(well_totals).withColumn(
        "estimate",
        F.try_divide(
            global_totals["units"] - F.col("own_units_0"),
            global_totals["n"] - F.col("own_n_0"),
        ),
    )
    group_totals = run_concurrently(
        zones_df.sparkSession, partial(_aggregate_peer_groups, zones_df), PEER_GROUPS
    )
    for level, (keys, totals_df) in enumerate(zip(PEER_GROUPS, group_totals), start=1):
        peer_density_sum = F.col("group_units") - F.col(f"own_units_{level}")
        peer_count = F.col("group_n") - F.col(f"own_n_{level}")
        smoothed_mean = (peer_density_sum + PRIOR_WELLS * F.col("estimate")) / (
            peer_count + PRIOR_WELLS
        )
        estimates_df = (
            estimates_df.join(totals_df, list(keys), "left")
            .withColumn("estimate", F.coalesce(smoothed_mean, "estimate"))
            .drop("group_units", "group_n")
        )
    return estimates_df.select(
        "api_num",
        "formation",
        "measured_gravity",
        F.round(API_SCALE * DENSITY_SCALE / F.col("estimate") - API_OFFSET, 4).alias(
            "estimated_gravity"
        ),
    )


def _density_units(gravity: Column) -> Column:
    """Convert API gravity to relative density as a fixed-point integer of at least 1."""
    return F.floor(API_SCALE * DENSITY_SCALE / (gravity + API_OFFSET)) + 1


def _aggregate_peer_groups(zones_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals_df = zones_df.groupBy(*keys).agg(
        F.sum("units").alias("group_units"), F.sum("n").alias("group_n")
    )
    return materialize(totals_df, "gravity-peers")


def _aggregate_oil_zones(production_df: DataFrame) -> DataFrame:
    """Aggregate to one row per well and formation, with its peer group keys and mean measured gravity."""
    zone_keys = ["api_num", "county", "formation"]
    log_ratio = log_volume(F.col("gas_prod")) - log_volume(F.col("oil_prod"))
    return (
        filter_identified_wells(with_api_number(production_df))
        .filter(F.col("oil_prod") > 0)
        .withColumns(
            {
                "county": F.substring_index("api_num", "-", 2),
                "formation": normalize_label(F.col("formation_code")),
                "gravity": F.when(
                    is_positive(F.col("oil_gravity")), F.col("oil_gravity")
                ),
            }
        )
        .groupBy(*zone_keys)
        .agg(
            F.try_divide(F.sum_distinct("gravity"), F.count_distinct("gravity")).alias(
                "measured_gravity"
            ),
            F.round(F.avg(F.round(log_ratio))).cast("int").alias("ratio_class"),
        )
    )
