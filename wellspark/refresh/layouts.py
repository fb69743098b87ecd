"""Detect schema drift in yearly databases and union their tables across differing schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.joins import prepare_for_skew_join
from wellspark.options import DEFAULT_NAMING, ArchiveNaming
from wellspark.refresh.runs import (
    ARCHIVE_KEY,
    decode_databases,
    inspect_requested,
    last_per_feed,
    sound_runs,
)
from wellspark.schemas import DATABASE_TABLES, REQUIRED_COLUMNS
from wellspark.sources.databases import DRIFT, MISSING_REQUIRED, lacking_columns
from wellspark.workspace import materialize

UNREADABLE = "unreadable"


class StackedYears(NamedTuple):
    """The unioned rows of all valid years, and one row per rejected year with its rejection reason."""

    rows: DataFrame
    rejected: DataFrame


def database_schema_drift(
    runs_df: DataFrame, archives_df: DataFrame, naming: ArchiveNaming = DEFAULT_NAMING
) -> DataFrame:
    """Return one row per missing or unexpected column in each distinct database, or one row if it is unreadable."""
    unreadable_drift = F.array(
        F.struct(F.lit(None), F.lit(None), F.lit(UNREADABLE))
    ).cast(DRIFT)
    files_df = materialize(
        inspect_requested(runs_df, archives_df, naming).dropna(subset="db_sha256"),
        "inspected-archives",
    )
    return (
        files_df.join(
            prepare_for_skew_join(decode_databases(files_df, archives_df).drift()),
            "db_sha256",
        )
        .select(
            "feed_id",
            "report_year",
            "db_sha256",
            F.inline(F.coalesce("drift", unreadable_drift)),
        )
        .distinct()
    )


def stack_latest_years(
    runs_df: DataFrame,
    archives_df: DataFrame,
    table: str,
    naming: ArchiveNaming = DEFAULT_NAMING,
) -> StackedYears:
    """Union a table by column name across all years of each feed's latest valid run.

    A year with an unreadable database or a missing required column is rejected without affecting other years.
    """
    missing_cols = lacking_columns(F.col("drift"), table, REQUIRED_COLUMNS[table])
    reason = F.when(missing_cols.isNull(), UNREADABLE).when(
        F.size(missing_cols) > 0, MISSING_REQUIRED
    )
    files_df = last_per_feed(sound_runs(runs_df, archives_df, naming)).select(
        "feed_id", "run_id", F.inline("files")
    )
    files_df = materialize(
        files_df.select("feed_id", "report_year", *ARCHIVE_KEY, "db_sha256"),
        "latest-archives",
    )
    databases = decode_databases(files_df, archives_df)
    years_df = files_df.join(prepare_for_skew_join(databases.drift()), "db_sha256")
    years_df = materialize(
        years_df.select(
            *files_df.columns,
            reason.alias("reason"),
            missing_cols.alias("missing_columns")
        ),
        "years",
    )
    valid_df = databases.rows(table).join(
        years_df.filter(F.isnull("reason")), "db_sha256"
    )
    return StackedYears(
        rows=valid_df.select("feed_id", "report_year", *DATABASE_TABLES[table]),
        rejected=years_df.filter(F.col("reason").isNotNull()),
    )
