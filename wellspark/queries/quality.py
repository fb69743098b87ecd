"""Data quality: validation, profiling, and impact audits of the report's simplifications."""

from pyspark.sql import DataFrame, SparkSession

from wellspark.plans import audits, history, reissues, repair, validation
from wellspark.queries.report import formation_rates, production_summary
from wellspark.schemas import DATABASE_TABLES
from wellspark.sources.tables import read_table
from wellspark.workspace import new_folder


def validate_production(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined filings separately, and return the quarantined rows with failure reasons."""
    return validation.validate_and_quarantine(
        read_table(spark, data_dir, "production"),
        validation.production_validation_rules(),
        output_dir or new_folder(spark, "screened-production"),
    ).quarantined


def validate_completions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined completions separately, and return the quarantined rows with failure reasons."""
    return validation.validate_and_quarantine(
        read_table(spark, data_dir, "completions"),
        validation.completion_validation_rules(),
        output_dir or new_folder(spark, "screened-completions"),
    ).quarantined


def repair_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all completions with malformed keys, swapped coordinates and invalid dates repaired."""
    return repair.repair_completions(read_table(spark, data_dir, "completions"))


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells listed as producing in a year's snapshot that have no filing for that year."""
    return history.missing_filings(
        *(read_table(spark, data_dir, name) for name in ("production", "completions"))
    )


def reissue_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filings retained, added and removed by each reissue."""
    production_df = read_table(spark, data_dir, "production")
    return reissues.reissue_churn(
        production_df, read_table(spark, data_dir, "production_reissues")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's nulls, distinct values and range by year to detect bad source data."""
    return audits.column_profile(
        {name: read_table(spark, data_dir, name) for name in DATABASE_TABLES}
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well production joins to the latest completions and how much fan-out inflates totals."""
    return audits.join_coverage(
        production_summary(spark, data_dir), read_table(spark, data_dir, "completions")
    )


def co2_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what the production-days filter removes and which CO2 wells it misses."""
    return audits.co2_filter_audit(
        production_summary(spark, data_dir), read_table(spark, data_dir, "completions")
    )


def collapsed_formation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volumes lost to deduplication when different formations report identical measures."""
    return audits.collapsed_formation_losses(read_table(spark, data_dir, "production"))


def daily_rate_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported daily rate with two alternative day-count methods for wells with multiple filings."""
    return audits.daily_rate_discrepancy(formation_rates(spark, data_dir))


def flared_gas_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how adding or subtracting flared gas would change the gas-oil ratio and well type."""
    return audits.flared_gas_reclassification(production_summary(spark, data_dir))


def gas_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gas produced against gas sold, lost, used and flared per operator and year."""
    return audits.gas_balance(formation_rates(spark, data_dir))


def production_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier years in which a well's gas rate is far above its own baseline."""
    return history.production_spikes(production_summary(spark, data_dir))
