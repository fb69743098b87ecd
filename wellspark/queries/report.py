"""The annual well report and its intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.operators.years import select_report_years, union_all
from wellspark.options import DEFAULT_OPTIONS, ReportOptions
from wellspark.plans import report
from wellspark.sources.report_csv import csv_reader, read_yearly_csv, write_yearly_csv
from wellspark.sources.tables import read_table
from wellspark.sources.versioned import YearlyTable
from wellspark.workspace import new_folder, run_concurrently

# Spreadsheet row limit, minus one for the header.
MAX_SPREADSHEET_ROWS = 2**20 - 1

# A narrow flaring report. Keeping formation_code prevents deduplication of identical measures across formations.
FLARING_OPTIONS = ReportOptions(
    years=(2016, 2019, 2021),
    production_keep=(
        "api_num",
        "name",
        "operator_num",
        "prod_days",
        "formation_code",
        "flared_vented",
        "gas_prod",
        "oil_prod",
    ),
    production_fill=("flared_vented", "gas_prod", "oil_prod"),
    completions_keep=("api_num", "county", "gas_type"),
    completions_fill=(),
)

# An alternative set of report years, starting with the earliest published year.
LONG_RANGE_OPTIONS = ReportOptions(years=(1999, 2021, 2024))


def formation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned filings for all years, with barrels of oil equivalent and daily rate."""
    return report.formation_rates(read_table(spark, data_dir, "production"))


def production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, daily rate, gas-oil ratio and well type per well and year."""
    return report.production_summary(read_table(spark, data_dir, "production"))


def clean_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report columns from every completions snapshot and deduplicate the rows."""
    return report.clean_completions(read_table(spark, data_dir, "completions"))


def annual_well_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write each well's yearly totals, type and latest completion details as CSV partitioned by year.

    Existing reports in ``output_dir`` remain readable, and the write is skipped if they are up to date.
    """
    return report.write_annual_well_report(
        read_table(spark, data_dir, "production"),
        read_table(spark, data_dir, "completions"),
        output_dir or new_folder(spark, "report"),
        options,
    )


def annual_well_report_unfiltered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the report for all wells, including completions with no matching production."""
    return annual_well_report(
        spark, data_dir, output_dir, ReportOptions(remove_co2_wells=False)
    )


def annual_well_report_custom(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report with custom years and columns: oil, gas and flaring by county."""
    return annual_well_report(spark, data_dir, output_dir, FLARING_OPTIONS)


def export_yearly_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the report as CSV files within the spreadsheet row limit, then read them back."""
    df = report.annual_well_report(
        *(read_table(spark, data_dir, name) for name in ("production", "completions"))
    )
    output_dir = output_dir or new_folder(spark, "export")
    write_yearly_csv(df, output_dir, rows_per_file=MAX_SPREADSHEET_ROWS)
    return read_yearly_csv(spark, output_dir, df.schema)


def maintain_report_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the report against one directory, once for the default years and twice for the long-range years.

    Returns the header and control totals for each version and year, read from the CSV files.
    """
    output_dir = output_dir or new_folder(spark, "report")
    for options in (DEFAULT_OPTIONS, LONG_RANGE_OPTIONS, LONG_RANGE_OPTIONS):
        annual_well_report(spark, data_dir, output_dir, options)
    table = report.open_report_table(spark, output_dir)
    version_years = [
        (version, year)
        for version in table.log.versions()
        for year in table.folders(version)
    ]
    return union_all(
        run_concurrently(
            spark, lambda entry: _report_totals(spark, table, *entry), version_years
        )
    )


def _report_totals(
    spark: SparkSession, table: YearlyTable, version: int, year: int
) -> DataFrame:
    return select_report_years(table.read(version), [year]).agg(
        F.lit(version).alias("version_no"),
        F.lit(year).alias("report_year"),
        F.lit(version == table.log.get()["version"]).alias("is_current"),
        F.lit(
            ",".join(csv_reader(spark).load(table.folders(version)[year]).columns)
        ).alias("header"),
        F.count("*").alias("n_rows"),
        F.count("api_num_right").alias("matched_rows"),
        F.zeroifnull(F.sum("boe_prod")).alias("boe_prod"),
    )
