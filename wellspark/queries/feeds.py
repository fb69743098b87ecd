"""Jobs for feed runs, downloaded archives and manifests, including the end-to-end refresh."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wellspark.options import DEFAULT_NAMING, ArchiveNaming
from wellspark.refresh import audit, inventory, layouts, lineage, runs
from wellspark.refresh.job import RefreshSettings, refresh
from wellspark.refresh.store import CONVERT, EXTRACT, FeedStore
from wellspark.sources import archives
from wellspark.sources.tables import read_table
from wellspark.workspace import new_folder

logger = logging.getLogger(__name__)


def scan_yearly_archives(
    spark: SparkSession,
    data_dir: str,
    naming: ArchiveNaming = DEFAULT_NAMING,
    archive_dir: str | None = None,
) -> DataFrame:
    """Match each run's requested years to its downloads by file name and flag missing archives.

    Args:
        archive_dir: Read downloads from this directory's ``run_id=<number>`` partitions instead of the archives table.
    """
    if archive_dir:
        archives_df = archives.read_archive_folder(spark, archive_dir)
    else:
        archives_df = read_table(spark, data_dir, "archives")
    return runs.scan_yearly_archives(
        read_table(spark, data_dir, "refresh_runs"), archives_df, naming
    )


def validate_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's validation result, with the failure reason for aborted runs."""
    return runs.validate_refresh_runs(*_read_runs_and_archives(spark, data_dir))


def fingerprint_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each requested archive and the database it contains."""
    return runs.fingerprint_files(*_read_runs_and_archives(spark, data_dir))


def expand_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all downloaded zip members to Parquet and return their names, sizes and hashes."""
    archives_df = read_table(spark, data_dir, "archives").select(
        "run_id", "file_name", "content"
    )
    members_df = archives.expand_archives(archives_df)
    output_dir = output_dir or new_folder(spark, "members")
    members_df.write.parquet(output_dir)
    return spark.read.schema(members_df.schema).parquet(output_dir).drop("content")


def database_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the downloaded databases."""
    return layouts.database_schema_drift(*_read_runs_and_archives(spark, data_dir))


def stack_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union each feed's latest production tables and write the list of rejected years to ``output_dir``."""
    result = layouts.stack_latest_years(
        *_read_runs_and_archives(spark, data_dir), "production"
    )
    output_dir = output_dir or new_folder(spark, "rejected-years")
    result.rejected.write.json(output_dir)
    logger.info("the rejected years are listed in %s", output_dir)
    return result.rows


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON manifest entries of all stages into one typed DataFrame."""
    return lineage.read_manifests(read_table(spark, data_dir, "manifests"))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives each run adds or removes relative to its feed's stored manifest."""
    return lineage.detect_changes(
        *_read_runs_and_archives(spark, data_dir),
        read_table(spark, data_dir, "manifests")
    )


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives pending extraction, deduplicated across downloads."""
    return lineage.pending_archives(
        *_read_runs_and_archives(spark, data_dir),
        read_table(spark, data_dir, "manifests")
    )


def derive_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the manifests that stale stages will publish when rebuilt, and return their entries."""
    manifests_df = read_table(spark, data_dir, "manifests")
    return lineage.write_derived_manifests(
        manifests_df, output_dir or new_folder(spark, "manifests")
    )


def export_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each exported report file to its stored source database."""
    return lineage.export_lineage(read_table(spark, data_dir, "manifests"))


def extract_databases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract a new version whenever a feed's archives change, and list the databases of all versions."""
    store = _open_feed_store(spark, output_dir)
    refresh(
        *_read_runs_and_archives(spark, data_dir),
        store,
        RefreshSettings(strict=False, last_stage=EXTRACT)
    )
    return inventory.extracted_databases(store)


def convert_databases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each feed's latest databases to Parquet and return control totals for the output."""
    store = _open_feed_store(spark, output_dir)
    refresh(
        *_read_runs_and_archives(spark, data_dir),
        store,
        RefreshSettings(last_stage=CONVERT, last_run_only=True)
    )
    return inventory.control_totals(store)


def archives_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each feed's latest ``with_transform`` run from archives to CSV and return the reports."""
    store = _open_feed_store(spark, output_dir)
    runs_df, archives_df = _read_runs_and_archives(spark, data_dir)
    refresh(
        runs_df.filter("with_transform"),
        archives_df,
        store,
        RefreshSettings(last_run_only=True),
    )
    return inventory.current_reports(store)


def refresh_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all runs, rebuilding a stage when its set of hashes changes, and return the rebuild decisions."""
    return refresh(
        *_read_runs_and_archives(spark, data_dir),
        _open_feed_store(spark, output_dir),
        RefreshSettings(strict=False)
    )


def refresh_reports_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all runs, also rebuilding on swapped years or changed options, and return the rebuild decisions."""
    return refresh(
        *_read_runs_and_archives(spark, data_dir), _open_feed_store(spark, output_dir)
    )


def audit_refresh_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh with one directory per version, then list the store's manifests and report-to-database lineage."""
    store = _open_feed_store(spark, output_dir)
    refresh(
        *_read_runs_and_archives(spark, data_dir),
        store,
        RefreshSettings(strict=False, folder_per_feed=True)
    )
    return audit.audit_store(store)


def _read_runs_and_archives(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "refresh_runs"), read_table(
        spark, data_dir, "archives"
    )


def _open_feed_store(spark: SparkSession, output_dir: str | None) -> FeedStore:
    return FeedStore(spark, output_dir or new_folder(spark, "feeds"))
