"""Streaming job for well completion records."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wellspark.plans.directory import directory_table, well_directory
from wellspark.schemas import COMPLETIONS
from wellspark.streaming.runtime import LandingZone


def maintain_well_directory(
    spark: SparkSession, landing: LandingZone, table_dir: str
) -> StreamingQuery:
    """Upsert incoming completion records into the table returned by ``directory_table``.

    The state holds the top-ranked record per well, so late data from an older snapshot never overwrites newer data.
    """
    wells_df = well_directory(landing.read(spark, COMPLETIONS))
    return landing.start_updates(
        wells_df, directory_table(spark, table_dir, landing.state_partitions).upsert
    )
