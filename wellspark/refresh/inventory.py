"""Query a feed store's extracted databases, table control totals and reports."""

from collections.abc import Iterator
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wellspark.operators.years import union_all
from wellspark.plans.report import annual_well_report
from wellspark.refresh.store import VERSION_YEAR, FeedStore
from wellspark.schemas import (
    COMPLETIONS,
    DATABASE_TABLES,
    MEASURES,
    PRODUCTION,
    build_schema,
)
from wellspark.sources.archives import database_name
from wellspark.sources.blobs import decode_files
from wellspark.sources.databases import EXTRA_COLUMNS, listed_columns
from wellspark.sources.versioned import empty_dataframe

_CONTROL_TOTALS_SCHEMA = (
    "feed_id bigint, report_year int, table_name string, column_name string, "
    "n_rows bigint, n_filled bigint, total double"
)


def extracted_databases(store: FeedStore) -> DataFrame:
    """List the extracted databases by version and year, flagging each feed's current version."""
    current_df = store.extract.current_versions().select(
        "run_id", F.lit(True).alias("is_current")
    )
    return (
        store.extract.versions()
        .join(current_df, "run_id", "left")
        .fillna({"is_current": False})
        .select("feed_id", "run_id", F.inline("files"), "is_current")
        .select(*VERSION_YEAR, "db_name", "db_sha256", "fetched_at", "is_current")
    )


def save_current_databases(
    store: FeedStore, feed_id: int, output_dir: str
) -> dict[int, str]:
    """Save a feed's current databases as files for JDBC access and return their paths by year.

    The files are written on the executors, so ``output_dir`` must be an absolute path or URI they can all access.
    """

    def write_database(report_year: int, content: bytes) -> Iterator[tuple]:
        # Use a unique file name per attempt so that output from a failed task is never returned.
        file_name = f"{report_year}-{uuid4().hex}.mdb"
        fs, base_path = FileSystem.from_uri(output_dir)
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{file_name}") as file:
            file.write(content)
        yield (f"{output_dir}/{file_name}",)

    databases_df = (
        store.extract.read_current("members")
        .filter(
            (F.col("feed_id") == feed_id)
            & (F.col("member") == database_name(F.col("file_name")))
        )
        .select("report_year", "content")
    )
    return dict(
        decode_files(
            databases_df,
            write_database,
            databases_df.columns,
            build_schema(path=StringType()),
        ).collect()
    )


def control_totals(store: FeedStore) -> DataFrame:
    """Compute the row count, non-null count and sum (measures only) per source column of the current converted tables.

    The totals are computed from the written Parquet so they can be reconciled against the source databases.
    """
    if not store.convert.exists():
        return store.spark.createDataFrame([], _CONTROL_TOTALS_SCHEMA)
    return union_all(_table_control_totals(store, table) for table in DATABASE_TABLES)


def _table_control_totals(store: FeedStore, table: str) -> DataFrame:
    df = store.convert.read_current(table)
    count_entries = ", ".join(
        f"'{name}', count({name})" for name in DATABASE_TABLES[table]
    )
    sum_entries = ", ".join(
        f"'{name}', sum({name})" for name in DATABASE_TABLES[table] if name in MEASURES
    )
    yearly_totals_df = df.groupBy(*VERSION_YEAR).agg(
        F.count("*").alias("n_rows"),
        F.expr(f"map({count_entries}) AS filled"),
        F.expr(f"CAST(map({sum_entries}) AS map<string, double>) AS summed"),
    )
    extra_column_counts_df = (
        df.select(*VERSION_YEAR, F.explode(EXTRA_COLUMNS).alias("column_name", "value"))
        .groupBy(*VERSION_YEAR, "column_name")
        .agg(F.count("value").alias("count"))
    )
    column_name = F.col("column_name")
    return (
        store.convert.current_versions()
        .select("feed_id", "run_id", F.inline("files"))
        .select(
            *VERSION_YEAR,
            F.explode(listed_columns(F.col("drift"), table)).alias("column_name"),
        )
        .join(yearly_totals_df, list(VERSION_YEAR), "left")
        .join(extra_column_counts_df, [*VERSION_YEAR, "column_name"], "left")
        .select(
            "feed_id",
            "report_year",
            F.lit(table).alias("table_name"),
            "column_name",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce(F.col("filled")[column_name], "count", F.lit(0)).alias(
                "n_filled"
            ),
            F.when(
                column_name.isin(*MEASURES),
                F.coalesce(F.col("summed")[column_name], F.lit(0.0)),
            ).alias("total"),
        )
    )


def current_reports(store: FeedStore) -> DataFrame:
    """Read each feed's current annual well report from its CSV files."""
    if not store.export.exists():
        df = annual_well_report(
            empty_dataframe(store.spark, PRODUCTION),
            empty_dataframe(store.spark, COMPLETIONS),
        )
        return df.select(F.lit(None).cast("long").alias("feed_id"), "*")
    return store.export.read_current("reports").drop("run_id")
