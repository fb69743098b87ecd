"""Streaming change detection for downloaded archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellspark.operators.ordering import with_previous_value
from wellspark.schemas import ARCHIVES
from wellspark.sources.archives import zip_files
from wellspark.sources.versioned import KeyedTable
from wellspark.streaming.runtime import LandingZone, reads_batch_repeatedly

ARCHIVE_KEY = ["feed_id", "file_name"]
DOWNLOAD_ORDER = ("fetched_at", "run_id")


def archive_changes(downloads_df: DataFrame) -> DataFrame:
    """Summarize how often and when each archive's hash changed between consecutive downloads, per feed."""
    hash_changed = F.col("sha256") != F.col("previous")
    return (
        with_previous_value(
            downloads_df, ARCHIVE_KEY, DOWNLOAD_ORDER, F.col("sha256"), "previous"
        )
        .groupBy(*ARCHIVE_KEY)
        .agg(
            F.count("*").alias("downloads"),
            F.count_if(hash_changed).alias("changes"),
            F.max(F.when(hash_changed, F.col("fetched_at"))).alias("changed_at"),
            F.max_by("sha256", F.struct(*DOWNLOAD_ORDER)).alias("sha256"),
        )
    )


def changes_table(
    spark: SparkSession, state_dir: str, buckets: int | None = None
) -> KeyedTable:
    """Return the output table of :func:`watch_archive_changes`."""
    return KeyedTable(spark, f"{state_dir}/changes", ARCHIVE_KEY, buckets=buckets)


def watch_archive_changes(
    runs_df: DataFrame, landing: LandingZone, state_dir: str
) -> StreamingQuery:
    """Track content changes in each feed's yearly archives, ordered by download time rather than arrival time.

    Downloads can arrive out of order, so every hash is stored in a history table, and each micro-batch looks up
    and recomputes only the affected archives. Contents are hashed on read.
    """
    spark = runs_df.sparkSession
    download_key = (*ARCHIVE_KEY, "run_id")
    history_table = KeyedTable(
        spark,
        f"{state_dir}/downloads",
        download_key,
        ARCHIVE_KEY,
        landing.state_partitions,
    )
    target_table = changes_table(spark, state_dir, landing.state_partitions)

    @reads_batch_repeatedly
    def write_batch(batch_df: DataFrame) -> None:
        history_table.upsert(batch_df)
        target_table.upsert(archive_changes(history_table.lookup(batch_df)))

    hashed_df = (
        zip_files(landing.read(spark, ARCHIVES))
        .withColumn("sha256", F.sha2("content", 256))
        .drop("content")
    )
    return landing.start_updates(
        hashed_df.join(runs_df.select("run_id", "feed_id"), "run_id"), write_batch
    )
