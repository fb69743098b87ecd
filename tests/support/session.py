"""Spark session setup for tests."""

from pyspark.sql import SparkSession

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def create_local_session(scratch_dir: str) -> SparkSession:
    """Create a local session tuned for many small jobs, storing its files under ``scratch_dir``."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", f"{scratch_dir}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch_dir}/warehouse")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.system.home={scratch_dir}",
        )
        # Use a non-UTC time zone to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/Denver")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
