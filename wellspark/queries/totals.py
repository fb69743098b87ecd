"""Production aggregates and rankings."""

from pyspark.sql import DataFrame, SparkSession

from wellspark.plans import estimates, totals
from wellspark.queries.report import formation_rates, production_summary
from wellspark.sources.tables import read_table


def operator_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute well count, volumes, production share, flaring intensity and rank per operator and year."""
    return totals.operator_year_totals(formation_rates(spark, data_dir))


def county_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly well counts and volumes by county and well type, with subtotals."""
    completions_df = read_table(spark, data_dir, "completions")
    return totals.county_type_rollup(
        production_summary(spark, data_dir), completions_df
    )


def top_wells_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wells by production per county and year."""
    completions_df = read_table(spark, data_dir, "completions")
    return totals.top_wells_by_county(
        production_summary(spark, data_dir), completions_df
    )


def formation_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly production, mean oil gravity and mean heat content per formation."""
    return totals.formation_year_totals(read_table(spark, data_dir, "production"))


def facility_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly totals and type of each surface facility."""
    completions_df = read_table(spark, data_dir, "completions")
    return totals.facility_year_totals(
        production_summary(spark, data_dir), completions_df
    )


def surface_well_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly totals and type of each well, aggregated across its sidetracks."""
    return totals.surface_well_summary(read_table(spark, data_dir, "production"))


def production_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly production and flaring on a 1/8-degree grid."""
    completions_df = read_table(spark, data_dir, "completions")
    return totals.production_grid(production_summary(spark, data_dir), completions_df)


def vintage_type_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical yearly well production by vintage (first production year) and age."""
    completions_df = read_table(spark, data_dir, "completions")
    return totals.vintage_type_curves(
        production_summary(spark, data_dir), completions_df
    )


def rate_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate well counts and production by daily rate band to show how many wells are marginal."""
    return totals.rate_band_distribution(production_summary(spark, data_dir))


def approx_producing_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of producing wells per operator, both yearly and cumulative."""
    return estimates.approx_producing_wells(read_table(spark, data_dir, "production"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the daily rate per year and well type."""
    return estimates.approx_rate_quantiles(production_summary(spark, data_dir))
