"""Builders for small test inputs. All names, keys and values are synthetic."""

import io
import json
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellspark.schemas import ARCHIVES, DATABASE_TABLES, REFRESH_RUNS

START = datetime(2025, 3, 9, 2, 30, 0, 123456)


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows keyed by column name. Missing columns default to null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[Mapping], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, so tests can verify that nothing was written or modified."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def make_filing(well: int = 1, year: int = 2023, **overrides) -> dict:
    key = {"api_county_code": "1", "api_seq_num": str(well), "sidetrack_num": "0"}
    return {
        "report_year": year,
        **key,
        "name": "ACME",
        "operator_num": 10,
        "prod_days": 10,
        **overrides,
    }


def make_api_number(well: int) -> str:
    return f"05-001-{well:05}-00"


def make_completion(well: int = 1, year: int = 2023, **overrides) -> dict:
    return {"report_year": year, "api_num": make_api_number(well), **overrides}


def make_database(
    production: Sequence[Mapping] = (),
    completions: Sequence[Mapping] = (),
    without: Sequence[str] = (),
    extra: Sequence[str] = (),
) -> bytes:
    """Return a serialized annual database with the standard columns, omitting ``without`` and adding ``extra``."""
    tables = {}
    for table, rows in (("production", production), ("completions", completions)):
        columns = [
            *extra,
            *(name for name in DATABASE_TABLES[table] if name not in without),
        ]
        tables[table] = {
            "columns": columns,
            "rows": [[row.get(name) for name in columns] for row in rows],
        }
    return json.dumps(tables, default=str, ensure_ascii=False).encode()


def archive_name(year: int) -> str:
    return f"co {year} Annual Production Summary-{'XP' if year in (1999, 2000) else 'xp'}.zip"


def database_name(year: int) -> str:
    return archive_name(year).replace(".zip", ".mdb")


def make_zip(*members: tuple[str, bytes], comment: bytes = b"") -> bytes:
    """Build a deterministic ZIP archive. Vary ``comment`` to get different bytes for the same members."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        archive.comment = comment
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_archive(year: int, content: bytes, comment: bytes = b"") -> bytes:
    return make_zip((database_name(year), content), comment=comment)


class DownloadHistoryBuilder:
    """Builder for a history of refresh runs and their downloaded files."""

    def __init__(self, first_run_id: int = 1) -> None:
        self.runs: list[dict] = []
        self.archives: list[dict] = []
        self._first_run_id = first_run_id

    def run(
        self, feed_id: int, archives_by_year: Mapping[int, bytes], **overrides
    ) -> int:
        run = {
            "run_id": self._first_run_id + len(self.runs),
            "feed_id": feed_id,
            "started_at": START + timedelta(minutes=25 * len(self.runs)),
            "report_years": list(archives_by_year),
            "with_transform": True,
            **overrides,
        }
        self.runs.append(run)
        for year, content in archives_by_year.items():
            self.file(archive_name(year), content)
        return run["run_id"]

    def file(self, name: str, content: bytes, **overrides) -> None:
        """Add a file to the latest run's downloads."""
        run = self.runs[-1]
        fetch_metadata = {
            "run_id": run["run_id"],
            "fetched_at": run["started_at"] + timedelta(seconds=1),
        }
        self.archives.append(
            {**fetch_metadata, "file_name": name, "content": content, **overrides}
        )

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return create_df(spark, self.runs, REFRESH_RUNS), create_df(
            spark, self.archives, ARCHIVES
        )
