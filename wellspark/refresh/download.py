"""Download each run's requested yearly archives on the executors."""

from collections.abc import Iterator
from datetime import UTC, datetime
from http import HTTPStatus
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wellspark.options import DEFAULT_NAMING, ArchiveNaming
from wellspark.refresh.runs import ARCHIVE_KEY, requested_years
from wellspark.schemas import ARCHIVES
from wellspark.workspace import materialize

TIMEOUT_SECONDS = 60


def download_archives(
    runs_df: DataFrame, naming: ArchiveNaming = DEFAULT_NAMING, parallelism: int = 8
) -> DataFrame:
    """Download each run's archives from its ``base_url`` and return them with the ``archives`` table schema.

    A missing archive produces no row, which later aborts only that run. Any other error fails the task so
    that Spark retries it. The result is materialized eagerly because recomputing it could download different content.

    Args:
        parallelism: Maximum number of concurrent downloads.
    """
    df = (
        requested_years(runs_df, naming)
        .where(F.col("report_year").isNotNull())
        .select(*ARCHIVE_KEY, "base_url")
    )
    return materialize(
        df.repartition(parallelism).mapInArrow(_fetch_all, ARCHIVES), "downloads"
    )


def _fetch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for request in (row for batch in batches for row in batch.to_pylist()):
        content = _fetch(
            f"{request['base_url'].rstrip('/')}/{quote(request['file_name'])}"
        )
        if content is not None:
            record = {
                **request,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "content": content,
            }
            yield pa.RecordBatch.from_pylist([record], to_arrow_schema(ARCHIVES))


def _fetch(url: str) -> bytes | None:
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.read()
    except URLError as error:
        not_found = isinstance(error, HTTPError) and error.code == HTTPStatus.NOT_FOUND
        if not_found or isinstance(error.reason, FileNotFoundError):
            return None
        raise
