"""Shared file source, trigger and state store configuration for the streaming jobs."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# State grows with the data, so keep it on executor disks with RocksDB and use changelog checkpointing.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A landing directory for Parquet files and the settings of one streaming job that consumes it.

    Attributes:
        folder: The input directory.
        checkpoint_dir: Shared storage for the job's progress and state. Reuse it to resume the job.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all new files.
        interval: The processing-time trigger interval, such as ``"1 minute"``. By default the job
            processes all available files and then stops.
        state_partitions: The number of state partitions and keyed table buckets. Defaults to
            ``spark.sql.shuffle.partitions``. Fixed by the first run, so choose it for the eventual data size.
    """

    folder: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream incoming files in a new session that copies the config of ``spark`` without modifying it."""
        settings = STATE_STORE_DEFAULTS | spark.conf.getAll
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        session = spark.newSession()
        for key, value in settings.items() - session.conf.getAll.items():
            # The config can include application-level settings, which Spark does not allow setting per session.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        reader_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            session.readStream.schema(schema)
            .options(**reader_options)
            .parquet(self.folder)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query with the configured trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint_dir)

    def start_updates(
        self, df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's updated rows to ``write_batch``, which must be idempotent to handle retries."""
        writer = df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        )
        return self.start(writer)


def reads_batch_repeatedly(
    write_batch: Callable[[DataFrame], None],
) -> Callable[[DataFrame], None]:
    """Cache each micro-batch while ``write_batch`` runs to avoid recomputing it."""

    def write_cached_batch(batch_df: DataFrame) -> None:
        try:
            write_batch(batch_df.persist())
        finally:
            batch_df.unpersist()

    return write_cached_batch
