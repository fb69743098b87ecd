"""Streaming jobs for production filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.functions.numeric import sum_columns
from wellspark.functions.wells import has_production_days
from wellspark.operators.cleaning import filter_identified_wells
from wellspark.operators.joins import (
    find_hot_keys,
    join_completions,
    null_safe_join_condition,
)
from wellspark.operators.years import get_latest_snapshot, select_report_years
from wellspark.options import DEFAULT_OPTIONS, ReportOptions
from wellspark.plans.reissues import newest_issues, select_issues
from wellspark.plans.report import (
    clean_completions,
    formation_rates,
    production_summary,
)
from wellspark.schemas import PRODUCTION, PRODUCTION_REISSUES
from wellspark.sources.versioned import KeyedTable, YearlyTable, empty_dataframe
from wellspark.streaming.runtime import LandingZone, reads_batch_repeatedly
from wellspark.workspace import new_work_folder


def ingest_production(
    spark: SparkSession, landing: LandingZone, table_dir: str
) -> StreamingQuery:
    """Clean and deduplicate incoming filings, and append them exactly once to a year-partitioned Parquet table."""
    rates_df = formation_rates(landing.read(spark, PRODUCTION))
    writer = (
        rates_df.writeStream.format("parquet")
        .partitionBy("report_year")
        .option("path", table_dir)
    )
    return landing.start(writer)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the rows committed by :func:`ingest_production`."""
    schema = formation_rates(empty_dataframe(spark, PRODUCTION)).schema
    return spark.read.schema(schema).parquet(table_dir).select(*schema.names)


def report_table(
    spark: SparkSession, table_dir: str, buckets: int | None = None
) -> KeyedTable:
    """Return the output table of :func:`maintain_annual_well_report`."""
    return KeyedTable(spark, table_dir, ("report_year", "api_num"), buckets=buckets)


def maintain_annual_well_report(
    completions_df: DataFrame,
    landing: LandingZone,
    table_dir: str,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Incrementally update the annual well report using a static completions snapshot.

    Running totals are held in streaming state. Each micro-batch looks up completions for the affected wells only,
    upserts their report rows, and deletes the rows of wells that no longer pass the production days filter.
    """
    if not options.remove_co2_wells:
        raise ValueError(
            "completions without production can only be listed once all filings are in"
        )
    spark = completions_df.sparkSession
    target_table = report_table(spark, table_dir, landing.state_partitions)
    snapshot = KeyedTable(
        spark,
        new_work_folder(spark, "snapshot"),
        ["api_num"],
        buckets=landing.state_partitions,
    )
    snapshot.rewrite(
        filter_identified_wells(
            clean_completions(
                get_latest_snapshot(completions_df, options.years), options
            )
        )
    )
    hot_wells = find_hot_keys(snapshot.read(), ["api_num"])

    @reads_batch_repeatedly
    def write_batch(batch_df: DataFrame) -> None:
        report_df = join_completions(
            batch_df, snapshot.lookup(batch_df), hot_wells=hot_wells
        )
        target_table.upsert(
            report_df, delete_if=~has_production_days(F.col("prod_days"))
        )

    filings_df = select_report_years(landing.read(spark, PRODUCTION), options.years)
    return landing.start_updates(production_summary(filings_df, options), write_batch)


def maintain_reissue_totals(
    spark: SparkSession, landing: LandingZone, totals_table: YearlyTable
) -> StreamingQuery:
    """Maintain operator totals for each year's latest issue, allowing rows to arrive out of order.

    The stream aggregates each issue separately. A micro-batch's totals replace the stored year if their issue is
    newer, are merged into it if the issue is the same, and are ignored if it is older.
    """
    keys = ("report_year", "operator_num", "issued_at")

    @reads_batch_repeatedly
    def write_batch(batch_df: DataFrame) -> None:
        stored_issues = totals_table.issues()
        updated_issues = {
            year: issued_at
            for year, issued_at in newest_issues(batch_df).items()
            if issued_at >= stored_issues.get(year, issued_at)
        }
        if stored_issues:
            unchanged_df = (
                totals_table.read()
                .alias("old")
                .join(
                    batch_df.alias("new"),
                    null_safe_join_condition("old", "new", keys),
                    "anti",
                )
            )
            batch_df = batch_df.unionByName(unchanged_df)
        if updated_issues or not stored_issues:
            totals_table.publish(
                totals_table.write(
                    select_issues(batch_df, updated_issues), issued_at=updated_issues
                )
            )

    rates_df = formation_rates(
        landing.read(spark, PRODUCTION_REISSUES), scope=["issued_at"]
    )
    totals_df = rates_df.groupBy(*keys).agg(
        F.count("*").alias("n_filings"),
        *sum_columns("oil_prod", "gas_prod", "boe_prod")
    )
    return landing.start_updates(totals_df, write_batch)
