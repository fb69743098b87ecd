"""Historical queries on wells, operators and sites."""

from pyspark.sql import DataFrame, SparkSession

from wellspark.plans import directory, history, ownership, sites, snapshots
from wellspark.queries.report import formation_rates, production_summary
from wellspark.sources.tables import read_table


def well_production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's yearly production with year-over-year change and running totals."""
    return history.well_production_history(production_summary(spark, data_dir))


def well_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year well type transitions, including entries and exits."""
    return history.well_type_transitions(production_summary(spark, data_dir))


def idle_well_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each well's periods of consecutive inactive years and whether production resumed."""
    completions_df = read_table(spark, data_dir, "completions")
    return history.idle_well_spells(production_summary(spark, data_dir), completions_df)


def well_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each well's status was unchanged."""
    return history.well_status_history(read_table(spark, data_dir, "completions"))


def completions_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells added, removed or changed between consecutive completions snapshots."""
    return snapshots.completions_snapshot_diff(
        read_table(spark, data_dir, "completions")
    )


def summary_with_completions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add status, facility and county to each well's yearly production and type using an as-of join."""
    summary_df = production_summary(spark, data_dir).select(
        "report_year", "api_num", "boe_prod", "well_type"
    )
    completions_df = read_table(spark, data_dir, "completions")
    return directory.with_details_as_of(
        summary_df, completions_df, "well_bore_status", "facility_num", "county"
    )


def operator_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants and name changes to one current name per operator number."""
    return ownership.operator_directory(formation_rates(spark, data_dir))


def operator_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well transfers between operators, with seller, buyer and year."""
    return ownership.operator_transfers(formation_rates(spark, data_dir))


def operator_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each operator's final successor by following acquisitions transitively."""
    return ownership.operator_succession(formation_rates(spark, data_dir))


def operator_output_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each operator's yearly production change to retained, new, resumed, bought, sold and stopped wells."""
    return ownership.operator_output_bridge(formation_rates(spark, data_dir))


def facility_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each facility number to a site ID that is stable across renumberings."""
    return sites.facility_identity(read_table(spark, data_dir, "completions"))


def well_pad_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wells into pads by transitively linking wells at most 50 metres apart."""
    return sites.well_pad_clusters(read_table(spark, data_dir, "completions"))


def nearest_offset_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each well's nearest neighbour on another pad, for spacing studies and attributing emissions to a site."""
    return sites.nearest_offset_well(read_table(spark, data_dir, "completions"))
