"""Versioned tables backed by a manifest log.

Each write goes to its own directory. It is then committed by creating a numbered JSON manifest that lists the
directories in that version::

    <root>/data/write_id=<id>/report_year=2023/part-*.parquet
    <root>/manifests/0000000002.json

Partial writes from failed jobs are never visible to readers, and previous versions remain readable. Each table
supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wellspark.functions.text import quoted
from wellspark.operators.joins import null_safe_join_condition, prepare_for_skew_join
from wellspark.sources.files import Folder
from wellspark.sources.report_csv import csv_reader, header_line, write_yearly_csv

Manifest = dict[str, Any]

MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class FileFormat:
    """Format-specific functions to write partitioned data, read it back, and write empty partitions.

    ``write`` takes the DataFrame, output path and partition columns. Unless ``append`` is set, the path must
    not already exist.
    """

    write: Callable[..., None]
    reader: Callable[[SparkSession], DataFrameReader]
    write_empty: Callable[[Folder, Sequence[str]], None]

    def read(
        self,
        spark: SparkSession,
        base_path: str,
        paths: Iterable[str],
        schema: StructType,
    ) -> DataFrame:
        """Read published partitions under ``base_path`` in a single scan, with ``write_id`` as the last column."""
        schema = StructType(
            [*schema, StructField("write_id", StringType())]
        ).toNullable()
        if not (full_paths := [f"{base_path}/{path}" for path in paths]):
            return empty_dataframe(spark, schema)
        return (
            self.reader(spark)
            .schema(schema)
            .load(full_paths, basePath=base_path)
            .to(schema)
        )


def _write_parquet(
    rows: DataFrame, path: str, partition_columns: Sequence[str], append: bool = False
) -> None:
    rows.write.partitionBy(*partition_columns).parquet(
        path, "append" if append else None
    )


PARQUET = FileFormat(
    write=_write_parquet,
    reader=lambda spark: spark.read.format("parquet"),
    write_empty=lambda folder, columns: folder.create_text("_SUCCESS", ""),
)
CSV = FileFormat(
    write=write_yearly_csv,
    reader=csv_reader,
    write_empty=lambda folder, columns: folder.create_text(
        "part-00000.csv", header_line(columns)
    ),
)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty, so it launches no tasks."""
    return (
        spark.range(0)
        .filter("false")
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def unique_write_folder_name() -> str:
    """Generate a directory name that is unique across committed and aborted writes."""
    return f"write_id={uuid4().hex}"


class ManifestLog:
    """A table's commit log, stored as sequentially numbered JSON manifests."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._folder = Folder(spark, f"{root}/manifests")
        self._last_seen = 0

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order, starting at 1."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._folder.names()
            if name[0].isdigit()
        )

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty dict if nothing has been published."""
        # Streaming tables accumulate thousands of manifests, so list them once and then probe for newer versions.
        self._last_seen = self._last_seen or max(self.versions(), default=0)
        while self._folder.has(_manifest_file_name(self._last_seen + 1)):
            self._last_seen += 1
        return self.get(self._last_seen) if self._last_seen else {}

    def get(self, version: int | None = None) -> Manifest:
        """Return the manifest for a published version (default: latest)."""
        if version is None and (latest_manifest := self.latest()):
            return latest_manifest
        if version is None or not self._folder.has(_manifest_file_name(version)):
            raise LookupError(f"{self._root} has no version {version or 'yet'}")
        return json.loads(self._folder.read_text(_manifest_file_name(version)))

    def read(self, schema: str) -> DataFrame:
        """Read the log as a DataFrame with one row per published manifest and the fields in ``schema``."""
        return self._spark.read.json(f"{self._root}/manifests", schema, mode="FAILFAST")

    def publish(self, prev_manifest: Manifest, **fields: Any) -> int:
        """Commit the version after ``prev_manifest``. Fails if another writer has already committed it."""
        version = prev_manifest.get("version", 0) + 1
        self._folder.create_text(
            _manifest_file_name(version), json.dumps({"version": version, **fields})
        )
        return version


def _manifest_file_name(version: int) -> str:
    return f"{version:010}.json"


@dataclass(frozen=True)
class StagedWrite:
    """Year partitions that have been written but not yet published."""

    paths: Mapping[int, str]
    issued_at: Mapping[int, datetime]
    schema: StructType


class YearlyTable:
    """A versioned table partitioned by report year and updated by replacing whole partitions."""

    def __init__(
        self, spark: SparkSession, root: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.log = ManifestLog(spark, root)
        self._spark = spark
        self._data = f"{root}/data"
        self._format = file_format

    def write(
        self,
        rows: DataFrame,
        issued_at: Mapping[int, datetime] | None = None,
        years: Iterable[int] = (),
    ) -> StagedWrite:
        """Stage rows by year without publishing them. There is no shuffle, so many tasks can write each year.

        Args:
            issued_at: The source issue timestamp for each reissued year.
            years: Years that get a partition even if they have no rows, to distinguish empty from missing data.
        """
        write_dir = unique_write_folder_name()
        self._format.write(rows, f"{self._data}/{write_dir}", ["report_year"])
        written_years = self._years_in(write_dir)
        paths = {
            year: f"{write_dir}/report_year={year}"
            for year in sorted({*written_years, *years})
        }
        columns = rows.drop("report_year").columns
        for year in paths.keys() - written_years:
            self._format.write_empty(
                Folder(self._spark, f"{self._data}/{paths[year]}"), columns
            )
        return StagedWrite(paths, issued_at or {}, rows.schema)

    def write_issues(self, rows: DataFrame) -> list[StagedWrite]:
        """Stage all issues in a single job and return one staged write per ``issued_at``, oldest first."""
        prefix = f"{unique_write_folder_name()}-"
        timestamp_suffix = F.translate(F.col("issued_at").cast("string"), " -:", "T")
        output_df = rows.withColumn(
            "write_id",
            F.concat(F.lit(prefix.removeprefix("write_id=")), timestamp_suffix),
        )
        self._format.write(
            output_df.drop("issued_at"),
            self._data,
            ["write_id", "report_year"],
            append=True,
        )
        write_dirs = (
            name
            for name in Folder(self._spark, self._data).names()
            if name.startswith(prefix)
        )
        staged_writes = []
        schema = rows.drop("issued_at").schema
        for issued_at, write_dir in sorted(
            (datetime.fromisoformat(name.removeprefix(prefix)), name)
            for name in write_dirs
        ):
            paths = {
                year: f"{write_dir}/report_year={year}"
                for year in sorted(self._years_in(write_dir))
            }
            staged_writes.append(
                StagedWrite(paths, dict.fromkeys(paths, issued_at), schema)
            )
        return staged_writes

    def _years_in(self, write_dir: str) -> set[int]:
        names = Folder(self._spark, f"{self._data}/{write_dir}").names()
        return {
            int(name.removeprefix("report_year="))
            for name in names
            if name.startswith("report_year=")
        }

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        """Read the rows staged by :meth:`write`."""
        return self._format.read(
            self._spark, self._data, staged.paths.values(), staged.schema
        ).drop("write_id")

    def publish(
        self,
        staged: StagedWrite,
        fingerprint: str | None = None,
        keep_other_years: bool = True,
    ) -> int:
        """Commit the staged year partitions and return the new version number.

        Args:
            fingerprint: Identifies the input so that a later refresh can detect changes.
            keep_other_years: Whether to retain existing years that are not in the staged write.
        """
        prev_manifest = self.log.latest()
        prev_entries = prev_manifest.get("years", []) if keep_other_years else []
        retained_entries = [
            entry for entry in prev_entries if entry["year"] not in staged.paths
        ]
        issue_timestamps = {
            year: timestamp.isoformat() for year, timestamp in staged.issued_at.items()
        }
        new_entries = [
            {"year": year, "path": path, "issued_at": issue_timestamps.get(year)}
            for year, path in staged.paths.items()
        ]
        schema = (
            _merge_schemas(StructType.fromJson(prev_manifest["schema"]), staged.schema)
            if retained_entries
            else staged.schema
        )
        return self.log.publish(
            prev_manifest,
            years=retained_entries + new_entries,
            fingerprint=fingerprint,
            schema=schema.jsonValue(),
        )

    def replace_years(self, rows: DataFrame) -> int:
        """Replace the year partitions present in ``rows``, leaving all other partitions untouched."""
        return self.publish(self.write(rows))

    def years(self) -> list[int]:
        """Return the years in the latest version, in ascending order."""
        return sorted(entry["year"] for entry in self.log.latest().get("years", []))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Return each year's partition path in a version (default: latest), for tools that read files directly."""
        return {
            entry["year"]: f"{self._data}/{entry['path']}"
            for entry in self.log.get(version)["years"]
        }

    def fingerprint(self) -> str | None:
        """Return the input fingerprint of the latest version, or None if there is none."""
        return self.log.latest().get("fingerprint")

    def issues(self, version: int | None = None) -> dict[int, datetime]:
        """Return the issue timestamp for each reissued year."""
        manifest = self.log.latest() if version is None else self.log.get(version)
        entries = [entry for entry in manifest.get("years", []) if entry["issued_at"]]
        return {
            entry["year"]: datetime.fromisoformat(entry["issued_at"])
            for entry in entries
        }

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (default: latest). Year filters benefit from partition pruning."""
        manifest = self.log.get(version)
        paths = [entry["path"] for entry in manifest["years"]]
        schema = StructType.fromJson(manifest["schema"])
        return self._format.read(self._spark, self._data, paths, schema).drop(
            "write_id"
        )

    def aggregate_history(self, *aggregates: Column) -> DataFrame:
        """Return one row per ``version`` and ``report_year``, with its ``issued_at`` and the given aggregates.

        Each partition is scanned once using the latest schema, even if multiple versions reference it.
        """
        schema = StructType.fromJson(self.log.get()["schema"])
        manifests_df = self.log.read(
            "version int, years array<struct<path: string, issued_at: string>>"
        )
        entries_df = manifests_df.select("version", F.inline("years"))
        paths = [row.path for row in entries_df.select("path").distinct().collect()]
        agg_df = (
            self._format.read(self._spark, self._data, paths, schema)
            .groupBy("write_id", "report_year")
            .agg(*aggregates)
        )
        issued_at = F.col("issued_at").cast("timestamp_ntz")
        join_condition = F.col("path") == F.format_string(
            "write_id=%s/report_year=%s", "write_id", "report_year"
        )
        return entries_df.join(agg_df, join_condition).select(
            "version", "report_year", issued_at, *agg_df.columns[2:]
        )


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Reject type changes, which would make retained years unreadable."""
    types = {field.name: field.dataType for field in existing}
    if conflicts := [
        field.name
        for field in incoming
        if types.get(field.name, field.dataType) != field.dataType
    ]:
        raise TypeError(f"the stored table has another type for {', '.join(conflicts)}")
    return StructType(
        [*existing, *(field for field in incoming if field.name not in types)]
    )


class KeyedTable:
    """A versioned, merge-on-read Parquet table for frequent small upserts, such as streaming micro-batches.

    Rows are hash-bucketed. An upsert writes only the incoming rows, and reads filter out superseded rows. A bucket
    is compacted into one directory once it accumulates ``max_writes`` of them. Compaction and lookups read only
    the affected buckets, so their cost scales with the keys involved rather than the table size.

    Args:
        bucket_by: The lookup columns. Defaults to the key columns. Rows with the same key must have the same
            values in these columns.
        buckets: The number of buckets. Defaults to ``spark.sql.shuffle.partitions``. Fixed by the first write,
            so choose it for the table's eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        max_writes: int = 16,
    ) -> None:
        self.log = ManifestLog(spark, root)
        self._spark = spark
        self._data = f"{root}/data"
        self._keys = keys
        self._bucket_by = list(bucket_by or keys)
        self._first_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._max_writes = max_writes

    def upsert(self, rows: DataFrame, delete_if: Column | None = None) -> None:
        """Replace all existing rows for each key in ``rows``. Idempotent, with null-safe key matching.

        Rows matching ``delete_if`` are tombstones: they delete the existing rows for their key.
        """
        self._publish(rows, replaced=(), delete_if=delete_if)
        if buckets_to_compact := [
            name
            for name, writes in self.log.get()["writes"].items()
            if len(writes) >= self._max_writes
        ]:
            self._publish(self._read(buckets_to_compact), replaced=buckets_to_compact)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._publish(rows, replaced=self.log.latest().get("writes", ()))

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._read(None)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on the ``bucket_by`` columns. Null keys never match.

        Only the relevant buckets are read, and they are not shuffled unless there are too many keys to broadcast.
        """
        keys_df = lookup_df.select(*self._bucket_by)
        bucket_counts = dict(
            keys_df.groupBy(self._bucket(self.log.get()["buckets"])).count().collect()
        )
        keys_df = (
            F.broadcast(keys_df)
            if sum(bucket_counts.values()) <= MAX_BROADCAST_KEYS
            else prepare_for_skew_join(keys_df.distinct())
        )
        rows = self._read([f"_bucket={bucket}" for bucket in bucket_counts])
        return rows.join(keys_df, self._bucket_by, "left_semi").select(
            *map(quoted, rows.columns)
        )

    def _bucket(self, buckets: int) -> Column:
        # Cast to string so that lookup keys with a narrower numeric type hash to the same bucket.
        return F.pmod(
            F.xxhash64(*(F.col(name).cast("string") for name in self._bucket_by)),
            F.lit(buckets),
        )

    def _read(self, buckets: Sequence[str] | None) -> DataFrame:
        manifest = self.log.get()
        writes = manifest["writes"]

        def scan_buckets(skip_writes: int) -> DataFrame:
            selected_buckets = writes if buckets is None else buckets
            paths = [
                f"{write}/{bucket}"
                for bucket in selected_buckets
                for write in writes.get(bucket, [])[skip_writes:]
            ]
            return PARQUET.read(
                self._spark, self._data, paths, StructType.fromJson(manifest["schema"])
            )

        # A bucket's base write (its oldest and largest) supersedes no rows, so exclude it from the aggregation.
        latest_versions_df = (
            scan_buckets(skip_writes=1)
            .groupBy(*self._keys)
            .agg(F.max("_version").alias("_newest"))
        )
        is_superseded = null_safe_join_condition("stored", "newest", self._keys) & (
            F.col("_version") < F.col("_newest")
        )
        rows = (
            scan_buckets(skip_writes=0)
            .alias("stored")
            .join(latest_versions_df.alias("newest"), is_superseded, "left_anti")
        )
        return rows.filter(~F.col("_deleted")).drop(
            "_version", "_deleted", "_bucket", "write_id"
        )

    def _publish(
        self, rows: DataFrame, replaced: Iterable[str], delete_if: Column | None = None
    ) -> None:
        prev_manifest = self.log.latest()
        write_dir = unique_write_folder_name()
        buckets = prev_manifest.get("buckets", self._first_buckets)
        output_df = rows.withColumns(
            {
                "_version": F.lit(prev_manifest.get("version", 0) + 1),
                "_deleted": (
                    F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
                ),
                "_bucket": self._bucket(buckets),
            }
        )
        PARQUET.write(
            output_df.repartition(buckets, "_bucket"),
            f"{self._data}/{write_dir}",
            ["_bucket"],
        )
        writes = prev_manifest.get("writes", {}) | {bucket: [] for bucket in replaced}
        for name in Folder(self._spark, f"{self._data}/{write_dir}").names():
            if name.startswith("_bucket="):
                writes[name] = [*writes.get(name, []), write_dir]
        self.log.publish(
            prev_manifest,
            buckets=buckets,
            writes=writes,
            schema=output_df.schema.jsonValue(),
        )
