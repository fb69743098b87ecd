"""Utilities for materializing intermediate data on shared storage and running Spark actions concurrently."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wellspark.sources.files import Folder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="wellspark-")).as_uri()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path for a job that does not specify one."""
    return f"{shared_folder(spark)}/wellspark/output/{prefix}-{uuid4().hex}"


def work_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory. It holds no output and can be deleted once the application ends."""
    return f"{shared_folder(spark)}/wellspark/work/{spark.sparkContext.applicationId}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path for an intermediate table."""
    return f"{work_folder(spark)}/{prefix}-{uuid4().hex}"


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to an intermediate Parquet table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer the on-disk size.
    Repetitive data compresses well, so its in-memory size can be much larger.
    """
    return _read_materialized(df, new_work_folder(df.sparkSession, prefix))


def materialize_partitioned(
    df: DataFrame, partition_column: str, prefix: str
) -> DataFrame:
    """Like :func:`materialize`, but partition by ``partition_column`` to enable partition pruning.

    The partition column comes last in the result. Each task sorts its rows by it unless they are already sorted.
    """
    path = new_work_folder(df.sparkSession, prefix)
    df.write.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, prefix: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    with Folder(spark, work_folder(spark)).temporary_folder(prefix) as temp_dir:
        yield lambda df: _read_materialized(df, f"{temp_dir}/{uuid4().hex}")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
