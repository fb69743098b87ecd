"""Production aggregates by operator, county, formation, facility, location, age and rate.

``rates`` is the output of ``formation_rates`` and ``summary`` is the output of ``production_summary``. Either
can be computed in the same plan or read from a stored table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.geo import has_valid_coordinates
from wellspark.functions.numeric import is_positive, safe_ratio, sum_columns
from wellspark.functions.text import normalize_label
from wellspark.functions.wells import (
    INACTIVE,
    barrels_oil_equivalent,
    gas_equivalent,
    is_placeholder_date,
    surface_api_number,
)
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.operators.ordering import mean_and_median, with_descending_rank
from wellspark.operators.rollup import (
    well_days,
    with_classification,
    with_oil_equivalent,
)
from wellspark.plans.directory import with_well_details
from wellspark.plans.report import formation_rates
from wellspark.workspace import materialize

VOLUMES = ("oil_prod", "gas_prod", "water_prod", "flared_vented", "boe_prod")
UNKNOWN_COUNTY = "UNKNOWN"

# Upper bounds of the rate bands in barrels of oil equivalent per day. Wells at or below 15 are considered marginal.
RATE_BAND_LIMITS = (1, 15, 100)


def operator_year_totals(rates: DataFrame) -> DataFrame:
    """Compute annual totals and ranks per operator, attributing production to the operator that filed it."""
    operator_totals = rates.groupBy("report_year", "operator_num").agg(
        F.count_distinct("api_num").alias("wells"), *sum_columns(*VOLUMES)
    )
    operator_totals = materialize(operator_totals, "operator-totals")
    # One row per year, so this is safe to broadcast.
    year_totals = operator_totals.groupBy("report_year").agg(
        F.sum("boe_prod").alias("year_boe")
    )
    shares = operator_totals.join(F.broadcast(year_totals), "report_year").select(
        *operator_totals.columns,
        safe_ratio(F.col("flared_vented"), F.col("gas_prod")).alias("flare_share"),
        safe_ratio(F.col("boe_prod"), F.col("year_boe")).alias("boe_share"),
        gas_equivalent(F.col("oil_prod"), F.col("gas_prod")).alias("output"),
    )
    return with_descending_rank(shares, ["report_year"], "output", "boe_rank").drop(
        "output"
    )


def county_type_rollup(summary: DataFrame, completions: DataFrame) -> DataFrame:
    """Aggregate well counts and volumes by year, county and well type. A null county or type marks a subtotal."""
    base_totals = (
        _with_county(summary, completions)
        .groupBy("report_year", "county", "well_type")
        .agg(F.count("*").alias("wells"), *sum_columns(*VOLUMES))
    )
    grouping_sets = [
        ["report_year", *keys]
        for keys in (["county", "well_type"], ["county"], ["well_type"], [])
    ]
    return base_totals.groupingSets(
        grouping_sets, "report_year", "county", "well_type"
    ).agg(*sum_columns("wells", *VOLUMES))


def top_wells_by_county(
    summary: DataFrame, completions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` wells per county and year, with each one's share of the county's producing-well total."""
    producers = _with_county(
        filter_identified_wells(summary).filter(is_positive(F.col("boe_prod"))),
        completions,
    )
    producers = materialize(
        producers.select(
            "report_year",
            "county",
            "api_num",
            "well_type",
            "oil_prod",
            "gas_prod",
            "boe_prod",
        ),
        "county-producers",
    )
    county_totals = producers.groupBy("report_year", "county").agg(
        F.sum("boe_prod").alias("county_boe")
    )
    rank_window = Window.partitionBy("report_year", "county").orderBy(
        gas_equivalent(F.col("oil_prod"), F.col("gas_prod")).desc(), "api_num"
    )
    # Spark also applies the row_number limit before the shuffle, so each task sends only its local top N.
    top_wells = producers.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    return top_wells.join(county_totals, ["report_year", "county"]).select(
        "report_year",
        "county",
        "place",
        "api_num",
        "well_type",
        "boe_prod",
        safe_ratio(F.col("boe_prod"), F.col("county_boe")).alias("county_share"),
    )


def _with_county(summary: DataFrame, completions: DataFrame) -> DataFrame:
    county = normalize_label(F.col("county"))
    return with_well_details(summary, completions, "county").withColumn(
        "county", F.when(county != "", county).otherwise(UNKNOWN_COUNTY)
    )


def formation_year_totals(production: DataFrame) -> DataFrame:
    """Aggregate production by formation and year, with sales-weighted means of oil gravity and gas heat content."""
    normalized = production.withColumn(
        "formation", normalize_label(F.col("formation_code"))
    )
    return (
        formation_rates(normalized, scope=["formation"])
        .groupBy("report_year", "formation")
        .agg(
            F.count_distinct("api_num").alias("wells"),
            *sum_columns("oil_prod", "gas_prod", "water_prod"),
            _weighted_mean(F.col("oil_gravity"), F.col("oil_sales")).alias(
                "mean_gravity"
            ),
            _weighted_mean(F.col("gas_btu_sales"), F.col("gas_sales")).alias(
                "mean_btu"
            ),
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    is_valid = (value > 0) & (weight > 0)
    return F.sum(F.when(is_valid, value * weight)) / F.sum(F.when(is_valid, weight))


def facility_year_totals(summary: DataFrame, completions: DataFrame) -> DataFrame:
    """Compute annual totals per surface facility, classified like a well. Wells with no facility form one group."""
    facility_totals = (
        with_well_details(summary, completions, "facility_num")
        .groupBy("report_year", "facility_num")
        .agg(
            F.count("*").alias("wells"),
            F.count_if(F.col("well_type") != INACTIVE).alias("active_wells"),
            *sum_columns("oil_prod", "gas_prod", "water_prod", "flared_vented"),
        )
    )
    return with_classification(with_oil_equivalent(facility_totals), "facility_type")


def surface_well_summary(production: DataFrame) -> DataFrame:
    """Compute annual totals and type per surface well, combining sidetracks that the report counts separately."""
    surface_api = surface_api_number(F.col("api_county_code"), F.col("api_seq_num"))
    surface_totals = (
        filter_identified_wells(
            formation_rates(
                production.withColumn("surface_api", surface_api), scope=["surface_api"]
            )
        )
        .groupBy("report_year", "surface_api")
        .agg(
            F.count_distinct("api_num").alias("wellbores"),
            *sum_columns("oil_prod", "gas_prod", "water_prod"),
            barrels_oil_equivalent(F.sum("oil_prod"), F.sum("gas_prod")).alias(
                "boe_prod"
            ),
            well_days(),
        )
    )
    return with_classification(surface_totals)


def production_grid(
    summary: DataFrame, completions: DataFrame, cell_degrees: float = 0.125
) -> DataFrame:
    """Aggregate annual production and flaring by grid cell.

    Cells are keyed by their south-west corner, which is null for wells with no valid location.
    """
    has_location = has_valid_coordinates(F.col("lat"), F.col("long"))
    cell_keys = [
        F.when(
            has_location, F.floor(F.col(axis) / cell_degrees) * float(cell_degrees)
        ).alias(f"cell_{axis}")
        for axis in ("lat", "long")
    ]
    return (
        with_well_details(summary, completions, "lat", "long")
        .groupBy("report_year", *cell_keys)
        .agg(
            F.count("*").alias("wells"),
            *sum_columns("oil_prod", "gas_prod", "flared_vented"),
        )
    )


def vintage_type_curves(summary: DataFrame, completions: DataFrame) -> DataFrame:
    """Compute mean and exact median production of producing wells by vintage (first production year) and age."""
    cohort_keys = ["vintage", "age_years"]
    vintage = F.year("first_prod_date")
    cohort_production = (
        with_well_details(
            summary.filter(is_positive(F.col("boe_prod"))),
            completions,
            "first_prod_date",
        )
        .filter(
            ~is_placeholder_date(F.col("first_prod_date"))
            & (vintage <= F.col("report_year"))
        )
        .select(
            vintage.alias("vintage"),
            (F.col("report_year") - vintage).alias("age_years"),
            "boe_prod",
        )
    )
    return mean_and_median(cohort_production, cohort_keys, "boe_prod").toDF(
        *cohort_keys, "wells", "mean_boe", "median_boe"
    )


def rate_band_distribution(summary: DataFrame) -> DataFrame:
    """Aggregate wells and production by year, well type and daily rate band, with each row's share of that year's wells."""
    boe = barrels_oil_equivalent(F.col("oil_prod"), F.col("gas_prod"))
    days = F.col("prod_days")
    band = F.when(boe <= 0, "not_producing").when(
        days.isNull() | (days <= 0), "no_days"
    )
    for limit in RATE_BAND_LIMITS:
        band = band.when(boe / days <= limit, f"up_to_{limit}")
    return (
        filter_identified_wells(summary)
        .groupBy(
            "report_year",
            "well_type",
            band.otherwise(f"above_{RATE_BAND_LIMITS[-1]}").alias("band"),
        )
        .agg(F.count("*").alias("wells"), *sum_columns("boe_prod", "flared_vented"))
        # After aggregation, each window partition has one row per type and band, at most 36 rows.
        .withColumn(
            "well_share",
            F.col("wells") / F.sum("wells").over(Window.partitionBy("report_year")),
        )
    )
