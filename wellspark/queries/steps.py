"""Individual report steps, with inputs alongside results, for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions import wells
from wellspark.functions.numeric import float_divide
from wellspark.functions.text import concat_strict, zero_pad
from wellspark.operators import cleaning, rollup, years
from wellspark.operators.joins import join_completions
from wellspark.options import DEFAULT_OPTIONS, DEFAULT_YEARS
from wellspark.plans.report import clean_completions
from wellspark.queries.report import formation_rates, production_summary
from wellspark.schemas import MEASURES, WELL_KEY_PARTS
from wellspark.sources.tables import read_table

WELL_YEAR_KEY = ("report_year", "api_num")


def filings_of_report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw filings to the default report years."""
    return years.select_report_years(
        read_table(spark, data_dir, "production"), DEFAULT_YEARS
    )


def padded_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and zero-padded parts of each filing's well key."""
    padded_cols = (
        zero_pad(F.col(part), width).alias(f"padded_{part}")
        for part, width in zip(
            WELL_KEY_PARTS,
            (wells.COUNTY_WIDTH, wells.SEQUENCE_WIDTH, wells.SIDETRACK_WIDTH),
        )
    )
    return read_table(spark, data_dir, "production").select(
        "report_year", *WELL_KEY_PARTS, *padded_cols
    )


def keys_as_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's unpadded well key, or null if any part is missing."""
    raw_key = concat_strict("-", *map(F.col, WELL_KEY_PARTS)).alias("filed_key")
    return read_table(spark, data_dir, "production").select(
        "report_year", *WELL_KEY_PARTS, raw_key
    )


def well_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's well key (API number)."""
    production_df = cleaning.with_api_number(read_table(spark, data_dir, "production"))
    return production_df.select("report_year", *WELL_KEY_PARTS, "api_num")


def kept_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from the filings without deduplicating."""
    production_df = cleaning.with_api_number(read_table(spark, data_dir, "production"))
    return cleaning.keep_columns(
        production_df, ["report_year", *DEFAULT_OPTIONS.production_keep]
    )


def distinct_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the filings on the report columns, preserving nulls."""
    return cleaning.distinct_rows(kept_filings(spark, data_dir))


def filled_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null measures with 0 in the deduplicated filings."""
    return cleaning.fill_null_zero(distinct_filings(spark, data_dir), MEASURES)


def oil_equivalents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's oil and gas volumes and their total in barrels of oil equivalent (BOE)."""
    return formation_rates(spark, data_dir).select(
        *WELL_YEAR_KEY, "oil_prod", "gas_prod", "boe_prod"
    )


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's BOE, production days and daily rate."""
    return formation_rates(spark, data_dir).select(
        *WELL_YEAR_KEY, "boe_prod", "prod_days", "boed"
    )


def filing_gas_oil_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gas-oil ratio per filing to show which formation drives a well's ratio."""
    ratio = float_divide(F.col("gas_prod"), F.col("oil_prod")).alias("gor")
    return formation_rates(spark, data_dir).select(
        *WELL_YEAR_KEY, "gas_prod", "oil_prod", ratio
    )


def well_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measures per well and year."""
    sum_exprs = rollup.well_totals([*MEASURES, "boe_prod", "boed"])
    return rollup.group_by_well(formation_rates(spark, data_dir)).agg(*sum_exprs)


def well_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator that the report assigns to each well and year."""
    return rollup.group_by_well(kept_filings(spark, data_dir)).agg(
        *rollup.well_operator()
    )


def well_production_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production days per well and year."""
    return rollup.group_by_well(kept_filings(spark, data_dir)).agg(rollup.well_days())


def well_gas_oil_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gas volume, oil volume and gas-oil ratio per well and year."""
    return production_summary(spark, data_dir).select(
        *WELL_YEAR_KEY, "gas_prod", "oil_prod", "gor"
    )


def well_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's yearly type and the inputs used to classify it."""
    input_cols = ("boe_prod", "oil_prod", "gas_prod", "gor")
    return production_summary(spark, data_dir).select(
        *WELL_YEAR_KEY, *input_cols, "well_type"
    )


def producing_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well summaries that pass the production-days filter."""
    return cleaning.filter_producing_wells(production_summary(spark, data_dir))


def newest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw completions snapshot for the latest available year."""
    return years.get_latest_snapshot(read_table(spark, data_dir, "completions"))


def summary_with_newest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unfiltered well summaries for all years to the latest completions snapshot."""
    snapshot_df = clean_completions(newest_completions(spark, data_dir))
    return join_completions(production_summary(spark, data_dir), snapshot_df)
