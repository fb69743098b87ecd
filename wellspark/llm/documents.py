"""Reader for the documents table."""

from pyspark.sql import DataFrame, SparkSession

from wellspark.sources.files import Folder
from wellspark.sources.tables import read_table

ROW_GROUP_BYTES = 128 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``.

    Processing text is far more expensive than reading it. A table small enough to be a single row group would run
    on one core, so it is repartitioned across all cores. Other tables keep their input partitioning.
    """
    docs_df = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(docs_df.inputFiles()) == 1
        and Folder(spark, data_dir).size_of("documents.parquet") <= ROW_GROUP_BYTES
    ):
        return docs_df.repartition(parallelism, "doc_id")
    return docs_df
